"""Loading deliveries again must change nothing."""

from pyspark.sql import functions as F
from vaultweave.functions.casting import cast_integer, parse_source_time
from vaultweave.functions.render import render_decimal
from vaultweave.plans import movies
from vaultweave.plans.common import new_vault
from vaultweave.sources.lines import clean_line
from vaultweave.sources.tables import read_table


def counts(vault, model, rejects):
    return {name: vault.read(name).count() for name in [*(t.name for t in model.tables), rejects]}


def test_movie_deliveries_loaded_again_insert_nothing(spark, small):
    vault = new_vault(spark, "movies_again")
    files, lines = movies.movie_deliveries(spark, small), read_table(spark, small, "movie_lines")
    movies.load_movie_deliveries(vault, lines, files)
    first = counts(vault, movies.MOVIE_MODEL, movies.QUARANTINE)
    oldest = files.orderBy("delivered_at", "file_id").limit(1)
    movies.load_movie_deliveries(vault, lines.join(oldest, "file_id", "left_semi"), oldest)
    assert counts(vault, movies.MOVIE_MODEL, movies.QUARANTINE) == first
    movies.load_movie_deliveries(vault, lines, files)
    assert counts(vault, movies.MOVIE_MODEL, movies.QUARANTINE) == first


def test_final_line_breaks_are_not_overlooked(spark):
    row = spark.range(1).select(cast_integer(F.lit("12\n")), parse_source_time(F.lit("2024\n")), clean_line(F.lit("abc\r\r"), F.lit(2))).first()
    assert tuple(row) == (None, None, "abc\r")


def test_decimals_are_plain_digits_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        texts = ["0", "0.00000012", "-4.50", "1234567.000000001", "100"]
        row = spark.range(1).select([render_decimal(F.lit(t).cast("decimal(38,9)")) for t in texts]).first()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert tuple(row) == ("0", "0.00000012", "-4.5", "1234567.000000001", "100")
