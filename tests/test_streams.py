"""Streams give the same rows however their input is cut into batches."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vaultweave.plans import streams
from vaultweave.plans.common import new_vault
from vaultweave.session import new_run_dir
from vaultweave.streaming.dedup import read_stream_table, run_distinct, windowed_keys

SCHEMA = "msg_id long, received_at timestamp, name string, address string, ldts string"


def at(text):
    return datetime.fromisoformat(text)


def deliver(spark, folder, rows):
    """Adds one file to a feed; its messages are made up for the test."""
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_files_and_restarts_lose_and_repeat_no_row(spark):
    run = new_run_dir(spark, "late")
    files = [
        [(1, at("2024-05-01 10:00:00"), "a", "x", "2024"), (2, at("2024-05-01 10:00:14"), None, "x", "2024")],
        [(3, at("2024-03-01 09:00:00"), "a", None, "2024"), (1, at("2024-05-01 10:00:20"), "a", "x", "2024")],
        [(4, at("2024-01-01 00:00:00"), "b", "y", "2024"), (2, at("2024-05-01 10:00:14"), None, "x", "2024")],
    ]
    for rows in files:
        deliver(spark, f"{run}/in", rows)
        feed = read_stream_table(spark, f"{run}/in", SCHEMA, max_files=1)
        run_distinct(feed, ["msg_id"], "received_at", "1 minute", f"{run}/ids", f"{run}/c1")
        run_distinct(windowed_keys(feed, "received_at", ["name"]), ["window_start", "name"], "window_start", "15 seconds",
                     f"{run}/windows", f"{run}/c2")
    assert sorted(r.msg_id for r in spark.read.parquet(f"{run}/ids").collect()) == [1, 2, 3, 4]
    windows = spark.read.parquet(f"{run}/windows").select(F.date_format("window_start", "MM-dd HH:mm:ss"), "name").collect()
    assert sorted(map(tuple, windows), key=str) == sorted(
        [("05-01 10:00:00", "a"), ("05-01 10:00:00", None), ("03-01 09:00:00", "a"), ("05-01 10:00:15", "a"), ("01-01 00:00:00", "b")], key=str)


def test_late_addresses_are_set_aside_and_stored(spark):
    run, vault = new_run_dir(spark, "addresses"), new_vault(spark, "late_addresses")
    days = [("Hamburg", "2021-01-01"), ("Hamburg", "2023-01-01"), ("Berlin", "2022-01-01")]
    for k, (city, source_time) in enumerate(days):
        deliver(spark, f"{run}/in", [(k, at(f"2024-01-0{k + 1} 00:00:00"), "a", city, source_time)])
        streams.load_address_stream(vault, read_stream_table(spark, f"{run}/in", SCHEMA), f"{run}/checkpoint")
    assert [r.address for r in vault.read("address_sat").collect()] == ["Hamburg"]
    assert [r.address for r in vault.read("stale_addresses").collect()] == ["Berlin"]
    for k in range(3):  # batches replayed after a failure
        streams.load_messages(vault, spark.read.schema(SCHEMA).parquet(f"{run}/in").where(F.col("msg_id") == k), k)
    tables = ["address_sat", "stale_addresses", "address_messages"]
    assert [vault.read(t).count() for t in tables] == [1, 1, 3]


def test_appends_refuse_columns_the_table_lacks(spark):
    vault = new_vault(spark, "columns")
    rows = spark.range(1)
    vault.create("t", rows.schema, partition=None)
    with pytest.raises(ValueError, match="extra"):
        vault.append("t", rows.withColumn("extra", F.lit(1)))
    assert vault.read("t").count() == 0
