"""Reports over stored vaults agree with the tables they are made from."""

from datetime import date, datetime

from pyspark.sql import functions as F
from vaultweave.plans.movies import quarantine_summary


def test_a_record_with_two_failures_is_rejected_once(spark):
    files = spark.range(1, 4).select(F.col("id").alias("file_id"), F.lit(date(2024, 1, 1)).alias("delivered_at"))
    records = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (2, 2)], "file_id long, line_no long")
    rejects = spark.createDataFrame([(1, 2, "cast", "rank"), (1, 2, "cast", "year"), (1, 3, "malformed", None)], "file_id long, line_no long, reason string, field string")
    rows = {r["file_id"]: tuple(r)[2:] for r in quarantine_summary(files, records, rejects).collect()}
    assert rows == {1: (3, 1, 2, 1, 1, 0, 0, 0), 2: (1, 0, 0, 0, 0, 0, 0, 0), 3: (0,) * 8}
