"""Insert filters: which batch rows a vault table does not hold yet.

All filters are equi-joins against the stored table, pruned to the columns they
need.  Spark chooses broadcast or sort-merge from the measured sizes (adaptive
execution); the stored side is never forced into a broadcast, because a vault
table grows without bound.  Every stored partition is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.operators.dedup import set_fingerprint
from vaultweave.operators.sequence import day_bucket, previous_value


def hub_delta(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Batch hub rows whose key is not stored yet."""
    return batch.join(stored.select(key), key, "left_anti")


def link_delta(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Batch link rows whose relationship is not stored yet."""
    return batch.join(stored.select(key), key, "left_anti")


def latest_rows(stored: DataFrame, key: str, ldts: str) -> DataFrame:
    """Stored rows at each key's latest LDTS (a grouped max, then a join)."""
    latest = stored.groupBy(key).agg(F.max(ldts).alias("_latest"))
    return stored.join(latest, key).where(F.col(ldts) == F.col("_latest")).drop("_latest")


def judged_in_order(batch: DataFrame, stored: DataFrame, key: str, order_by: Sequence[str], hdiff: str,
                    loaded_through: Column | None = None) -> DataFrame:
    """The batch with ``_outcome`` by the rules of :func:`satellite_ordered_delta`: insert, stale, or null if unchanged.

    Batch rows must be distinct by key and order, and their order values non-null.  Each key's latest stored
    row is set ahead of them, so one sorted pass judges them all.
    """
    head, fields = order_by[0], list(dict.fromkeys([*order_by, hdiff]))
    last = stored.groupBy(key).agg(F.max(F.struct(*fields)).alias("_last")).select(key, "_last.*", F.lit(True).alias("_stored"))
    w = Window.partitionBy(key).orderBy(F.desc("_stored"), *order_by)
    state = F.struct(F.col(head).alias("at"), F.col(hdiff).alias("hdiff"))
    seq = batch.withColumn("_stored", F.lit(False)).unionByName(last, allowMissingColumns=True).withColumns({
        "_last": F.first(F.when(F.col("_stored"), state)).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_prev": F.lag(F.when(~F.col("_stored"), state)).over(w)})

    def is_stale(at: Column) -> Column:
        known = F.coalesce(at <= F.col("_last.at"), F.lit(False))
        return known if loaded_through is None else known | F.coalesce(at <= loaded_through, F.lit(False))

    before = F.when(F.col("_prev").isNotNull() & ~is_stale(F.col("_prev.at")), F.col("_prev.hdiff")).otherwise(F.col("_last.hdiff"))
    outcome = F.when(is_stale(F.col(head)), "stale").when(before.isNull() | (before != F.col(hdiff)), "insert")
    return seq.where(~F.col("_stored")).select(*batch.columns, outcome.alias("_outcome"))


def satellite_set_delta(batch: DataFrame, stored: DataFrame, key: str, hdiff: str, ldts: str) -> DataFrame:
    """Satellite delta without an ordering column.

    A key's distinct batch rows form a set; the whole set is inserted when its
    HDIFF set differs from the newest stored set that is not later than the batch's
    own LDTS, else nothing; so loading an earlier batch again inserts nothing.
    Sets are compared through fingerprints, never collected.  Repeated batch rows
    stay repeated.
    """
    new_fp = set_fingerprint(batch, [key], hdiff, "n")
    until = batch.groupBy(key).agg(F.max(ldts).alias("_until"))
    before = stored.select(key, hdiff, ldts).join(until, key).where(F.col(ldts) <= F.col("_until")).drop("_until")
    old_fp = set_fingerprint(latest_rows(before, key, ldts), [key], hdiff, "o")
    changed = (
        new_fp.join(old_fp, key, "left")
        .where(
            F.col("o_n").isNull()
            | (F.col("n_n") != F.col("o_n"))
            | (F.col("n_x1") != F.col("o_x1"))
            | (F.col("n_x2") != F.col("o_x2"))
        )
        .select(key)
    )
    return batch.join(changed, key, "left_semi")


def satellite_ordered_delta(
    batch: DataFrame,
    stored: DataFrame,
    key: str,
    order_by: Sequence[str],
    hdiff: str,
    loaded_through: Column | None = None,
    bucket: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Satellite delta with an ordering column; returns (inserts, stale).

    A batch row is stale when its order value is not after its key's latest
    stored row, or not after ``loaded_through`` (the highest source time of
    earlier loads).  Among the others, the predecessor of a key's first row is
    its latest stored row; a row is inserted when its HDIFF differs from its
    predecessor's.
    """
    order_by = list(order_by)
    head = order_by[0]
    last_fields = list(dict.fromkeys([*order_by, hdiff]))
    latest = stored.groupBy(key).agg(F.max(F.struct(*last_fields)).alias("_last"))
    b = batch.join(latest, key, "left")
    stale_cond = F.col(head) <= F.col(f"_last.{head}")
    if loaded_through is not None:
        stale_cond = stale_cond | (F.col(head) <= loaded_through)
    stale_cond = F.coalesce(stale_cond, F.lit(False))
    flagged = b.withColumn("_stale", stale_cond)
    stale = flagged.where("_stale").drop("_last", "_stale")
    fresh = flagged.where(~F.col("_stale"))
    # the latest stored row stands ahead of the key's fresh rows as their predecessor
    pred = latest.join(fresh.select(key).distinct(), key, "left_semi").select(
        key, *[F.col(f"_last.{c}").alias(c) for c in last_fields], F.lit(True).alias("_stored"),
    )
    seq_cols = [key, *last_fields]
    seq = fresh.select(*seq_cols, F.lit(False).alias("_stored")).unionByName(pred)
    if bucket is None:
        bucket = day_bucket(head)
    marked = previous_value(seq, [key], order_by, hdiff, bucket, "_prev", "_has_prev")
    keep = marked.where(
        ~F.col("_stored") & (~F.col("_has_prev") | ~F.col(hdiff).eqNullSafe(F.col("_prev")))
    ).select(*seq_cols)
    inserts = null_safe_semi_join(fresh.drop("_last", "_stale"), keep, seq_cols)
    return inserts, stale


def null_safe_semi_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with a match in ``right`` on ``cols``, nulls matching nulls."""
    r = right.select(*[F.col(c).alias(f"_r_{i}") for i, c in enumerate(cols)])
    cond = None
    for i, c in enumerate(cols):
        e = left[c].eqNullSafe(r[f"_r_{i}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left_semi")
