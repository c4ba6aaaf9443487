"""Movie catalogue vault: delivered CSV files, held as raw lines, into six vault tables.

Deliveries declare each file's code page, separator and preamble.  Lines are
decoded, records rebuilt (quoted cells may span lines), cells mapped to
columns by header name, cast to the model's declared types, and loaded:

* hubs ``movie_hub`` (name), ``genre_hub`` (genre), ``cert_hub`` (certificate);
* links ``movie_genre_link`` and ``movie_cert_link``, keyed on both parents'
  business keys;
* satellite ``movie_sat`` on the movie key with rank, year, rating, run_time,
  tagline, budget and box_office.

Malformed records and failed casts go to a quarantine table with the raw text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultweave.functions.audit import LoadStamp
from vaultweave.functions.casting import cast_declared, cast_failures
from vaultweave.functions.hashing import with_hashes
from vaultweave.model import Field, Model, Table
from vaultweave.operators.checks import key_collisions
from vaultweave.operators.delta import latest_rows
from vaultweave.operators.sequence import numbered
from vaultweave.operators.staging import stage, target_rows
from vaultweave.plans.common import new_vault, stamp
from vaultweave.plans.load import computed_once, load_batch, load_deliveries, quarantine, stored_rows
from vaultweave.session import prepare
from vaultweave.sinks.vault import Vault, full_refresh
from vaultweave.sources.files import list_files, read_lines, stream_files
from vaultweave.sources.lines import decode_lines, parse_records, skip_preamble
from vaultweave.sources.tables import read_table

RSRC = "kaggle.imdb"
FEED = "movies"

# Columns of a movie file, in their usual header order.
MOVIE_COLUMNS = ("rank", "name", "year", "rating", "genre", "certificate", "run_time", "tagline", "budget",
                 "box_office", "casts", "directors", "writers")

# Declared types of the model fields; casts, directors and writers are undeclared.
MOVIE_TYPES = {
    "rank": "INTEGER", "name": "STRING", "year": "INTEGER", "rating": "FLOAT", "genre": "STRING",
    "certificate": "STRING", "run_time": "STRING", "tagline": "STRING", "budget": "INTEGER", "box_office": "INTEGER",
}

SAT_FIELDS = ("rank", "year", "rating", "run_time", "tagline", "budget", "box_office")

MOVIE_MODEL = Model(
    record_source=RSRC,
    fields=tuple(
        Field(name, kind, ("movie_sat",) if name in SAT_FIELDS else
              {"name": ("movie_hub",), "genre": ("genre_hub",), "certificate": ("cert_hub",)}[name])
        for name, kind in MOVIE_TYPES.items()
    ),
    tables=(
        Table("movie_hub", "hub", "hk_rkggl_movie", hkey=("name",)),
        Table("genre_hub", "hub", "hk_rkggl_genre", hkey=("genre",)),
        Table("cert_hub", "hub", "hk_rkggl_cert", hkey=("certificate",)),
        Table("movie_sat", "sat", "hk_rkggl_movie", parent="movie_hub"),
        Table("movie_genre_link", "link", "lk_rkggl_movie_genre", link_objects=("movie_hub", "genre_hub")),
        Table("movie_cert_link", "link", "lk_rkggl_movie_cert", link_objects=("movie_hub", "cert_hub")),
    ),
    schema_name="rvlt_test",
)

QUARANTINE = "movie_rejects"

# Search expression of delivered movie files.
MOVIE_FILES = "movies_*.csv"


# ------------------------------------------------------------------ inputs
def movie_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    d = read_table(spark, folder, "deliveries")
    return d.where(F.col("feed") == FEED)


def movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_lines").select("file_id", "line_no", "raw")


def decoded_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie line decoded from its file's code page (BOM and final CR removed)."""
    prepare(spark)
    return decode_lines(movie_lines(spark, folder), movie_deliveries(spark, folder))


def movie_lines_after_preamble(spark: SparkSession, folder: str) -> DataFrame:
    """Movie lines without each file's declared preamble lines."""
    prepare(spark)
    return skip_preamble(movie_lines(spark, folder), movie_deliveries(spark, folder))


# ----------------------------------------------------------------- records
def records_from_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed records with their raw text: file_id, line_no, malformed, record, 13 text columns."""
    return parse_records(lines, files, MOVIE_COLUMNS)


def parsed_movie_records(spark: SparkSession, folder: str) -> DataFrame:
    """Movie records parsed by each file's dialect, cells mapped by header name."""
    prepare(spark)
    recs = records_from_lines(movie_lines(spark, folder), movie_deliveries(spark, folder))
    return recs.drop("record")


def scan_movie_files(spark: SparkSession, base: str, deliveries: DataFrame, pattern: str = MOVIE_FILES) -> DataFrame:
    """Movie records read from the files under ``base/<file_id>/`` whose names match ``pattern``.

    The columns and rules are those of :func:`parsed_movie_records`; each file's
    code page, separator and preamble come from its row in ``deliveries``.
    """
    prepare(spark)
    return records_from_lines(read_lines(spark, base, pattern), deliveries).drop("record")


def file_record_counts(files: DataFrame, lines: DataFrame, dialects: DataFrame) -> DataFrame:
    """(file_id, file_name, n_records) of ``files``, malformed records included; a file without lines counts 0."""
    counts = records_from_lines(lines, dialects).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records"))
    return files.select("file_id", "file_name").join(counts, "file_id", "left").select(
        "file_id", "file_name", F.coalesce(F.col("n_records"), F.lit(0)).alias("n_records"))


def scan_file_set(spark: SparkSession, base: str, deliveries: DataFrame, pattern: str) -> DataFrame:
    """Record counts of only the files whose names match ``pattern``; other files are never opened."""
    prepare(spark)
    return file_record_counts(list_files(spark, base, pattern), read_lines(spark, base, pattern), deliveries)


def stream_movie_file_counts(spark: SparkSession, base: str, deliveries: DataFrame, sink: str, checkpoint: str,
                             pattern: str = MOVIE_FILES, max_files: int = 1000) -> None:
    """Process the movie files not seen before under ``base`` and stop.

    Each micro-batch takes at most ``max_files`` files and writes (file_id, n_records)
    of them to ``sink/batch_id=<n>``, replacing that folder, so a replayed batch is not
    counted twice.  The checkpoint remembers processed paths: a restart picks up
    only new files, and a re-delivered file at a new path is new.
    """
    prepare(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in batch.select("path").collect()]  # no more than max_files
        if paths:
            counts = file_record_counts(batch, read_lines(spark, paths), deliveries).select("file_id", "n_records")
            counts.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    q = (stream_files(spark, base, pattern, max_files).writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def record_rejects(records: DataFrame) -> DataFrame:
    """One row per failure: malformed records, then failed casts per field."""
    malformed = records.where("malformed").select(
        "file_id", "line_no", F.lit("malformed").alias("reason"), F.lit(None).cast("string").alias("field"),
        F.col("record").alias("raw_value"),
    )
    casts = cast_failures(records.where(~F.col("malformed")), MOVIE_TYPES, ["file_id", "line_no"])
    return malformed.unionByName(casts)


def typed_records(records: DataFrame) -> DataFrame:
    """Accepted records (not malformed, no failed cast) with the declared fields typed."""
    # exploding a one-element array casts each field once, for its value and its check alike
    casts = F.struct(*[cast_declared(F.col(n), k).alias(n) for n, k in MOVIE_TYPES.items() if k != "STRING"])
    cast = records.where(~F.col("malformed")).select("file_id", "line_no", *MOVIE_TYPES, F.explode(F.array(casts)).alias("_typed"))
    ok, values = F.lit(True), []
    for name, kind in MOVIE_TYPES.items():
        value = F.col(name if kind == "STRING" else f"_typed.{name}")
        ok = ok & (F.col(name).isNull() | value.isNotNull())
        values.append(value.alias(name))
    return cast.where(ok).select("file_id", "line_no", *values)


def movie_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed movie records and failed casts; returns the quarantine table."""
    vault = new_vault(spark, "movie_rejects")
    recs = records_from_lines(movie_lines(spark, folder), movie_deliveries(spark, folder))
    quarantine(vault, QUARANTINE, record_rejects(recs), "file_id")
    return vault.read(QUARANTINE).select("file_id", "line_no", "reason", "field", "raw_value")


def typed_movie_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted movie records cast to the model's declared types."""
    prepare(spark)
    return typed_records(records_from_lines(movie_lines(spark, folder), movie_deliveries(spark, folder)))


def movie_hash_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The movie satellite's change hash of every accepted record."""
    typed = typed_movie_records(spark, folder)
    return with_hashes(typed, {"HDIFF": list(SAT_FIELDS)}).select("file_id", "line_no", "HDIFF")


def staged_deliveries(typed: DataFrame, files: DataFrame, rsrc: str = RSRC) -> DataFrame:
    """Typed records with every model key and their delivery's audit stamp."""
    with_time = typed.join(files.select("file_id", "delivered_at"), "file_id")
    return stage(with_time, MOVIE_MODEL, LoadStamp.of_delivery("delivered_at", rsrc))


def stage_movie_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records with all five model keys and their delivery's audit columns."""
    files = movie_deliveries(spark, folder)
    staged = staged_deliveries(typed_movie_records(spark, folder), files)
    keys = ["hk_rkggl_movie", "hk_rkggl_genre", "hk_rkggl_cert", "lk_rkggl_movie_genre", "lk_rkggl_movie_cert"]
    return staged.select("file_id", "line_no", *keys, "LDTS", "RSRC", "META_IS_DELETED", "META_JOB_INSTANCE_ID")


# ------------------------------------------------------------- initial load
def _initial_staged(spark: SparkSession, folder: str) -> DataFrame:
    return stage(typed_movie_records(spark, folder), MOVIE_MODEL, stamp(RSRC))


def initial_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Rows one model table receives from the initial load of all accepted records."""
    return target_rows(_initial_staged(spark, folder), MOVIE_MODEL, table)


def movie_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Movie hub of the initial load."""
    return initial_table(spark, folder, "movie_hub")


def genre_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Genre hub of the initial load."""
    return initial_table(spark, folder, "genre_hub")


def cert_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Certificate hub of the initial load."""
    return initial_table(spark, folder, "cert_hub")


def movie_genre_link(spark: SparkSession, folder: str) -> DataFrame:
    """Movie-genre link of the initial load."""
    return initial_table(spark, folder, "movie_genre_link")


def movie_cert_link(spark: SparkSession, folder: str) -> DataFrame:
    """Movie-certificate link of the initial load."""
    return initial_table(spark, folder, "movie_cert_link")


def load_initial(vault: Vault, lines: DataFrame, files: DataFrame, load: LoadStamp) -> None:
    """Quarantine rejects, create the six tables if missing, and load all records as one batch."""
    with computed_once(records_from_lines(lines, files)) as recs:
        quarantine(vault, QUARANTINE, record_rejects(recs), "file_id")
        load_batch(vault, MOVIE_MODEL, stage(typed_records(recs), MOVIE_MODEL, load))


def first_load_movie_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Initial load of all delivered movie files; returns the stored rows."""
    vault = new_vault(spark, "movies_first")
    load_initial(vault, movie_lines(spark, folder), movie_deliveries(spark, folder), stamp(RSRC))
    return stored_rows(vault, MOVIE_MODEL)


def refresh_movie_vault(vault: Vault, lines: DataFrame, files: DataFrame, load: LoadStamp) -> None:
    """Rebuild only the movie model's tables and its quarantine from the source, partitioned.

    The old tables stay in use until all new ones are complete; a refresh that stops changes nothing for readers.
    """
    tables = [t.name for t in MOVIE_MODEL.tables]
    with (computed_once(records_from_lines(lines, files)) as recs,
          computed_once(stage(typed_records(recs), MOVIE_MODEL, load)) as staged,
          vault.rebuilt([*tables, QUARANTINE]) as new):
        full_refresh(new, MOVIE_MODEL, staged.schema, {t: target_rows(staged, MOVIE_MODEL, t) for t in tables})
        quarantine(new, QUARANTINE, record_rejects(recs), "file_id")


# ---------------------------------------------------------- per-delivery loads
def load_movie_deliveries(vault: Vault, lines: DataFrame, files: DataFrame, tables: Sequence[str] | None = None) -> None:
    """Load the given deliveries as separate loads in (delivered_at, file_id) order.

    Each delivery's rejects are quarantined; its rows carry LDTS = delivered_at and
    the epoch seconds of it as job id.  Loading a delivery again inserts nothing.
    """
    with computed_once(records_from_lines(lines, files)) as recs:
        quarantine(vault, QUARANTINE, record_rejects(recs), "file_id")
        load_deliveries(vault, MOVIE_MODEL, staged_deliveries(typed_records(recs), files), "file_id", tables)


def load_movie_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie delivery loaded in arrival order; returns the stored rows."""
    vault = loaded_movie_vault(spark, folder)
    return stored_rows(vault, MOVIE_MODEL)


def loaded_movie_vault(spark: SparkSession, folder: str) -> Vault:
    vault = new_vault(spark, "movies")
    load_movie_deliveries(vault, movie_lines(spark, folder), movie_deliveries(spark, folder))
    return vault


def movie_sat_history(spark: SparkSession, folder: str) -> DataFrame:
    """The movie satellite as stored after all deliveries: the full attribute history."""
    vault = loaded_movie_vault(spark, folder)
    return vault.read("movie_sat").select(
        "hk_rkggl_movie", *SAT_FIELDS, "HDIFF", "LDTS", "RSRC", "META_IS_DELETED", "META_JOB_INSTANCE_ID"
    )


def current_movie_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's current satellite rows (those at its latest LDTS), read back with the hub."""
    vault = loaded_movie_vault(spark, folder)
    return current_attributes(vault)


def current_attributes(vault: Vault) -> DataFrame:
    sat = vault.read("movie_sat")
    hub = vault.read("movie_hub").select("hk_rkggl_movie", "name")
    cur = latest_rows(sat, "hk_rkggl_movie", "LDTS")
    return cur.join(hub, "hk_rkggl_movie", "left").select("hk_rkggl_movie", "name", *SAT_FIELDS, "LDTS")


def movie_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hash keys that stand for more than one business-key tuple, per model target."""
    staged = _initial_staged(spark, folder)
    targets = [t for t in MOVIE_MODEL.tables if t.stereotype != "sat"]
    return key_collisions(staged, MOVIE_MODEL, [t.name for t in targets])


# ------------------------------------------------------- deletions at source
STATUS_SAT = "movie_status_sat"


def presence_changes(held: DataFrame, files: DataFrame) -> DataFrame:
    """Each movie with the files at which it appears, disappears or returns: (name, file_id, delivered_at, deleted).

    ``held`` has the distinct movies of each file.  Every file counts as the complete list of movies at its
    time, in (delivered_at, file_id) order; one without any movie is skipped.  A movie's changes come from the
    gaps between the numbers of the files that hold it.
    """
    order = numbered(files.select("file_id", "delivered_at").join(held, "file_id", "left_semi"), ["delivered_at", "file_id"], "_n")
    w = Window.partitionBy("name").orderBy("_n")
    seen = held.join(order.select("file_id", "_n"), "file_id").select("name", "_n", F.lag("_n").over(w).alias("_before"), F.lead("_n").over(w).alias("_after"))
    appears = F.when(F.col("_before").isNull() | (F.col("_before") < F.col("_n") - 1), F.struct(F.col("_n").alias("n"), F.lit(False).alias("deleted")))
    ends = F.when(F.col("_after").isNull() | (F.col("_after") > F.col("_n") + 1), F.struct((F.col("_n") + 1).alias("n"), F.lit(True).alias("deleted")))
    changes = seen.select("name", F.explode(F.array_compact(F.array(appears, ends))).alias("_c"))
    # there is no file after the last one, so a movie in the last file is not deleted
    return changes.join(order, F.col("_c.n") == F.col("_n")).select("name", "file_id", "delivered_at", F.col("_c.deleted").alias("deleted"))


def load_movie_status(vault: Vault, records: DataFrame, files: DataFrame) -> None:
    """Store the movies' presence in the source as a satellite of the movie hub, built anew from all files."""
    named = records.where(~F.col("malformed") & F.col("name").isNotNull()).select("file_id", "name").distinct()
    with computed_once(named) as held:
        changes = with_hashes(presence_changes(held, files), {"hk_rkggl_movie": ["name"]})
        rows = changes.withColumns(LoadStamp.of_delivery("delivered_at", RSRC).columns() | {"META_IS_DELETED": F.col("deleted")})
        rows = rows.select("hk_rkggl_movie", "file_id", "LDTS", "RSRC", "META_IS_DELETED", "META_JOB_INSTANCE_ID")
        if not vault.exists(STATUS_SAT):
            vault.create(STATUS_SAT, rows.schema, partition=None)
        vault.rewrite(STATUS_SAT, rows)


def track_deleted_movies(spark: SparkSession, folder: str) -> DataFrame:
    """When each movie appeared in the source, disappeared from it or returned."""
    vault, files = new_vault(spark, "movie_status"), movie_deliveries(spark, folder)
    load_movie_status(vault, records_from_lines(movie_lines(spark, folder), files), files)
    return vault.read(STATUS_SAT).select("hk_rkggl_movie", "file_id", "LDTS", "META_IS_DELETED")


def quarantine_summary(files: DataFrame, records: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per delivery, how many records it holds, how many are malformed or rejected, and failed casts by field.

    A record that fails in two fields counts in both, but once as rejected.
    """
    fields = [n for n, kind in MOVIE_TYPES.items() if kind != "STRING"]
    failed = rejects.groupBy("file_id").agg(
        F.count_if(F.col("reason") == "malformed").alias("n_malformed"), F.count_distinct("line_no").alias("n_rejected"),
        *[F.count_if(F.col("field") == n).alias(f"failed_{n}") for n in fields])
    counts = records.groupBy("file_id").agg(F.count("*").alias("n_records"))
    found = files.select("file_id", "delivered_at").join(counts, "file_id", "left").join(failed, "file_id", "left").fillna(0)
    order = ["rank", "year", "rating", "budget", "box_office"]
    return found.select("file_id", "delivered_at", "n_records", "n_malformed", "n_rejected", *[f"failed_{n}" for n in order])


def movie_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Feed quality of every movie delivery, from the quarantine of rejected records."""
    vault, files = new_vault(spark, "movie_quality"), movie_deliveries(spark, folder)
    records = records_from_lines(movie_lines(spark, folder), files).persist()
    quarantine(vault, QUARANTINE, record_rejects(records), "file_id")
    return quarantine_summary(files, records, vault.read(QUARANTINE))
