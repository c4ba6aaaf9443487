"""Corrections of a loaded vault: take a delivery back out, and load what an earlier rule rejected.

Both touch only what they must.  A withdrawal replays the keys that the delivery held from the other
deliveries, and rewrites the storage partitions in which that makes a difference.  Either can be run again
after a stop, and a second run changes nothing.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.functions.audit import LoadStamp
from vaultweave.functions.casting import Cast, cast_widened
from vaultweave.model import SAT, Model
from vaultweave.operators.staging import key_fields_present, target_rows
from vaultweave.plans import reviews as R
from vaultweave.plans.common import new_vault, stamp
from vaultweave.plans.load import computed_once, inserted_rows, stored_rows
from vaultweave.session import shared_root
from vaultweave.sinks.vault import Vault


# -------------------------------------------------------------- withdrawals
def withdraw_load(vault: Vault, model: Model, withdrawn: DataFrame, others: DataFrame, stage, load_id: str) -> None:
    """Leave the model's tables as if the ``withdrawn`` rows had never been loaded.

    ``withdrawn`` and ``others`` are the accepted source rows of that load and of all the other ones;
    ``stage`` adds keys and audit columns to such rows.  Only rows of ``others`` that share a business key
    with a withdrawn one are staged at all.
    """
    a, sharing = model.audit, {}
    with ExitStack() as until_done:
        gone = until_done.enter_context(computed_once(stage(withdrawn)))
        gone.count()  # once its size is known, a small load is sent to the other rows, which then stay where they are
        for t in reversed(model.load_order()):  # satellites first, so that none is ever left without its parent
            fields = model.business_key(t.name)
            present = gone.where(key_fields_present(model, t.name))
            touched, keys = present.select(*fields).distinct(), present.select(t.key_column).distinct()
            again = sharing.get(tuple(fields))
            if again is None:
                again = stage(others.join(touched, fields, "left_semi"))
                if t.stereotype == SAT:  # read several times, and by its parent
                    again = sharing[tuple(fields)] = until_done.enter_context(computed_once(again))
            stored = vault.read(t.name)
            right = inserted_rows(again, model, t.name, stored.limit(0), load_id).withColumn(a.load_date, F.to_date(a.ldts))
            identity = [t.key_column, a.ldts, a.job_instance, *([a.hdiff] if t.stereotype == SAT else [])]
            with computed_once(right) as right, computed_once(stored.join(keys, t.key_column, "left_semi")) as held:
                differing = held.join(right, identity, "left_anti").select(a.load_date).union(right.join(held, identity, "left_anti").select(a.load_date))
                days = [row[0] for row in differing.distinct().collect()]  # no more than the table has partitions
                if not days:
                    continue
                inside = F.col(a.load_date).isin(days)
                rows = stored.where(inside).join(keys, t.key_column, "left_anti").unionByName(right.where(inside))
                vault.replace(t.name, a.load_date, rows, days)


def withdraw_delivery(vault: Vault, rows: DataFrame, files: DataFrame, file_id: int) -> None:
    """Take one review delivery out of the five tables and the quarantine; ``rows`` and ``files`` are all deliveries'."""
    acc = R.accepted(rows)
    withdraw_load(vault, R.REVIEW_MODEL, acc.where(F.col("file_id") == file_id), acc.where(F.col("file_id") != file_id),
                  lambda some: R.staged_deliveries(some, files), "file_id")
    vault.drop_partition(R.QUARANTINE, "file_id", file_id)


def withdraw_review_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Withdraw the first delivery of the later half from the loaded review vault; returns the rows stored afterwards."""
    vault, files = R.loaded_review_vault(spark, folder), R.review_deliveries(spark, folder)
    corrupt = R.delivery_halves(files)[1].orderBy("delivered_at", "file_id").first()
    if corrupt:
        withdraw_delivery(vault, R.review_rows(spark, folder), files, corrupt["file_id"])
    return stored_rows(vault, R.REVIEW_MODEL)


# ------------------------------------------------------------------ replays
def replay_rejects(vault: Vault, rows: DataFrame, load: LoadStamp, cast: Cast = cast_widened) -> DataFrame:
    """Load the quarantined review rows whose fields all pass the rules of ``cast``; returns the vault rows added.

    ``rows`` is the source that the quarantine refers to; only the rows named there are read again.  Recovered
    rows leave the quarantine after they are stored, so a stop in between loses none.
    """
    shared_root(vault.spark)
    model, rejected, row_id = R.REVIEW_MODEL, vault.read(R.QUARANTINE), ["file_id", "row_no"]
    again = rows.join(rejected.select(*row_id).distinct(), row_id, "left_semi")
    added = []
    with computed_once(R.staged_batch(R.accepted(again, cast), load)) as staged:
        for t in model.load_order():
            key = [t.key_column, model.audit.hdiff] if t.stereotype == SAT else [t.key_column]
            new = target_rows(staged, model, t.name).join(vault.read(t.name).select(*key), key, "left_anti").checkpoint()
            vault.append(t.name, new)
            added.append(new.select(F.lit(t.name).alias("target"), F.col(t.key_column).alias("hash_key"),
                                    (F.col(model.audit.hdiff) if t.stereotype == SAT else F.lit(None).cast("string")).alias("hdiff")))
        recovered = staged.select(*row_id).distinct()
        loads = [row[0] for row in recovered.select("file_id").distinct().collect()]  # no more than the quarantine has partitions
        left = rejected.where(F.col("file_id").isin(loads)).join(recovered, row_id, "left_anti")
        if loads:
            vault.replace(R.QUARANTINE, "file_id", left, loads)
    return reduce(DataFrame.unionByName, added)


def replay_review_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load all accepted reviews, then what the wider rules recover from the quarantine; returns the rows that adds."""
    vault, rows = new_vault(spark, "review_replay"), R.review_rows(spark, folder)
    R.load_initial(vault, rows, stamp(R.RSRC))
    return replay_rejects(vault, rows, stamp(R.RSRC))
