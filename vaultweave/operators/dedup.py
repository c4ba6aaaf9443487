"""Deduplication and change compression.

* :func:`dedup_rows` keeps one row per key with an aggregate, so the work is
  combined map-side before the shuffle and a hot key never lands whole in one
  task.
* :func:`satellite_changes` compresses an ordered history to the rows where
  the attributes change, keeping moves back (A, B, A).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.functions.audit import load_date
from vaultweave.model import AUDIT
from vaultweave.operators.sequence import day_bucket, previous_value


def dedup_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the first in ``order_by``, or any when no order is given.

    With no order and no other columns this is ``distinct()``.  Otherwise it is a
    grouped ``min`` over a struct led by the order columns, so the earliest row
    wins and ties break on the remaining columns deterministically.
    """
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    if not order_by and not rest:
        return df.distinct()
    if not order_by:
        return df.dropDuplicates(keys)
    first = df.groupBy(*keys).agg(F.min(F.struct(*order_by, *rest)).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.`{c}`").alias(c) for c in [*order_by, *rest]]).select(*df.columns)


def dedup_wide_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of :func:`dedup_rows` without order, for rows with long texts.

    They are dealt out by key as they are and sorted only there; an aggregate over texts
    sorts them ahead of the shuffle as well.
    """
    rest = [c for c in df.columns if c not in keys]
    ahead = F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(*rest))
    return df.withColumn("_ahead", ahead).where(F.col("_ahead").isNull()).drop("_ahead")


def rows_of_sets(rows: DataFrame, sets: DataFrame, keys: Sequence[str], member: str, ldts: str, most: int = 1_000_000) -> DataFrame:
    """The ``rows`` whose ``keys`` are in ``sets``, one per ``member`` value, with their storage day.

    ``sets`` holds each set's keys and LDTS.  The sets travel as marks among the rows, so that the rows are
    shuffled once, to where their day is written.  Days of more than ``most`` rows are split by key.
    """
    day, keys = AUDIT.load_date, list(keys)
    largest = rows.select(load_date().alias(day)).groupBy(day).count().agg(F.max("count")).first()[0] or 0
    marks = sets.select(*dict.fromkeys([*keys, ldts]), F.lit(True).alias("_mark"))
    both = rows.withColumn("_mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    dealt = [day, "_part"]
    both = both.withColumns({day: load_date(), "_part": F.pmod(F.hash(keys[0]), F.lit(1 + largest // most))}).repartition(*dealt)
    rest = [c for c in rows.columns if c not in (*keys, member, ldts, day)]
    w = Window.partitionBy(*dealt, *keys).orderBy(F.desc("_mark"), member, *rest)  # a set's mark stands ahead of its rows
    both = both.withColumns({"_in": F.first("_mark").over(w.rowsBetween(Window.unboundedPreceding, 0)), "_ahead": F.lag(member).over(w)})
    kept = both.where(F.col("_in") & ~F.col("_mark") & ~F.col(member).eqNullSafe(F.col("_ahead")))
    return kept.drop("_mark", "_part", "_in", "_ahead")


def satellite_changes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    compare: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Rows whose ``compare`` value differs from the previous row of the same key.

    A key's first row is always kept; nulls compare equal to nulls.  ``order_by``
    must be a total order per key.  ``bucket`` splits long histories (default: the
    day of the first order column) so that hot keys stay balanced.
    """
    if bucket is None:
        bucket = day_bucket(order_by[0])
    with_prev = previous_value(df, keys, order_by, compare, bucket, "_prev_value", "_has_prev")
    changed = ~F.col("_has_prev") | ~F.col(compare).eqNullSafe(F.col("_prev_value"))
    return with_prev.where(changed).drop("_prev_value", "_has_prev")


def set_fingerprint(df: DataFrame, keys: Sequence[str], member: str, prefix: str = "fp") -> DataFrame:
    """Order-independent fingerprint of the set of ``member`` values per key.

    Members are made distinct, then combined with a count and two XORs of
    independent 64-bit hashes.  It is a plain aggregate with map-side combine,
    so no set is ever collected into memory.
    """
    keys = list(keys)
    d = df.select(*keys, member).distinct()
    return d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{prefix}_n"),
        F.bit_xor(F.xxhash64(member)).alias(f"{prefix}_x1"),
        F.bit_xor(F.xxhash64(F.lit("set-fingerprint"), member)).alias(f"{prefix}_x2"),
    )
