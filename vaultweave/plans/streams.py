"""Streaming jobs over the event and address feeds."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.functions.audit import LoadStamp
from vaultweave.plans.addresses import ADDRESS_MODEL, RSRC, _stored_form, loadable, message_rejects, with_event_time
from vaultweave.plans.common import new_vault
from vaultweave.plans.load import load_batch, quarantine
from vaultweave.operators.delta import null_safe_semi_join
from vaultweave.operators.staging import stage
from vaultweave.session import new_run_dir, prepare
from vaultweave.sinks.vault import Vault
from vaultweave.streaming.dedup import read_stream_table, run_batches, run_distinct, unseen, windowed_keys

# Copies of one message arrive within this time of each other.
MESSAGE_DELAY = "1 minute"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _source(spark: SparkSession, folder: str, name: str) -> tuple[str, object]:
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return path, spark.read.parquet(path).schema


def event_window_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (15-second window of event time, event_type), from the events table read as a stream."""
    prepare(spark)
    path, schema = _source(spark, folder, "events")
    run = new_run_dir(spark, "event_windows")
    stream = read_stream_table(spark, path, schema).withColumn("ts", F.col("ts").cast("timestamp"))
    run_distinct(windowed_keys(stream, "ts", ["event_type"]), ["window_start", "event_type"], "window_start",
                 "15 seconds", f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def address_window_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (15-second window of arrival time, name, address), from the address feed as a stream."""
    prepare(spark)
    path, schema = _source(spark, folder, "address_feed")
    run = new_run_dir(spark, "address_windows")
    stream = read_stream_table(spark, path, schema)
    run_distinct(windowed_keys(stream, "received_at", ["name", "address"]), ["window_start", "name", "address"],
                 "window_start", "15 seconds", f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def message_id_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each address message id once, with its payload, written to a sink table by a checkpointed stream."""
    prepare(spark)
    path, schema = _source(spark, folder, "address_feed")
    run = new_run_dir(spark, "message_ids")
    stream = read_stream_table(spark, path, schema)
    run_distinct(stream.select("msg_id", "name", "address", "ldts", "received_at"), ["msg_id"], "received_at",
                 MESSAGE_DELAY, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").drop("received_at")


def load_messages(vault: Vault, batch: DataFrame, batch_id: int) -> None:
    """Load one micro-batch of address messages; the same batch again adds nothing.

    ``address_messages`` keeps every message taken in, with its batch: a batch skips
    the messages of earlier ones, and an address is stale when its source time is not
    after all that they held.  Stale addresses are stored in ``stale_addresses``, and
    rejects in ``address_rejects``.
    """
    batch = batch.select("msg_id", "name", "address", "ldts", "received_at").persist()
    try:
        taken = with_event_time(batch).select(
            "msg_id", "received_at", F.when(F.col("name").isNotNull(), F.col("src_ts")).alias("src_ts"),
            F.lit(batch_id).cast("long").alias("batch_id"))
        vault.create("address_messages", taken.schema, partition=None)
        stored = vault.read("address_messages")
        earlier = stored.where(F.col("batch_id") < batch_id)
        ids = unseen(batch, earlier, ["msg_id"], "received_at", MESSAGE_DELAY).select("msg_id").checkpoint()
        fresh = null_safe_semi_join(batch, ids, ["msg_id"])
        last = fresh.agg(F.unix_micros(F.max("received_at"))).first()[0]
        if last is None:
            return
        through = earlier.agg(F.unix_micros(F.max("src_ts"))).first()[0]
        quarantine(vault, "address_rejects", message_rejects(fresh))
        load = LoadStamp(ldts=EPOCH + timedelta(microseconds=last), rsrc=RSRC, job_id=batch_id)
        # stale rows are stored ahead of the satellite's, so a batch that has left those has left both
        again = vault.exists("address_sat") and not vault.read("address_sat").where(
            F.col(ADDRESS_MODEL.audit.job_instance) == batch_id).isEmpty()
        load_batch(vault, ADDRESS_MODEL, stage(loadable(fresh), ADDRESS_MODEL, load),
                   loaded_through=None if through is None else F.timestamp_micros(F.lit(through)),
                   set_aside=None if again else lambda _, rows: quarantine(vault, "stale_addresses", rows))
        new = null_safe_semi_join(taken, ids, ["msg_id"])
        vault.append("address_messages", new.exceptAll(stored.where(F.col("batch_id") == batch_id)))
    finally:
        batch.unpersist()


def load_address_stream(vault: Vault, stream: DataFrame, checkpoint: str) -> None:
    """Load all available messages of ``stream``, each micro-batch as one load.  A vault keeps to one checkpoint."""
    run_batches(stream.withWatermark("received_at", MESSAGE_DELAY), lambda batch, k: load_messages(vault, batch, k), checkpoint)


def stream_address_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous address vault load; returns the stored and the stale rows as (target, hash_key, hdiff, src_ts, LDTS)."""
    prepare(spark)
    path, schema = _source(spark, folder, "address_feed")
    vault = new_vault(spark, "address_stream")
    load_address_stream(vault, read_stream_table(spark, path, schema), f"{new_run_dir(spark, 'address_stream')}/checkpoint")
    stale = vault.read("stale_addresses").select(F.lit("stale_addresses").alias("target"), F.col("hk_customer").alias("hash_key"),
                                                 F.col("HDIFF").alias("hdiff"), "src_ts", "LDTS")
    return _stored_form(vault).unionByName(stale)
