"""Ordered-sequence primitives that stay balanced when one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task.  Here each key's sequence is cut into buckets (a caller-supplied column
that grows with the order, such as the day of a timestamp).  Rows are windowed per (key, bucket); a small
per-bucket summary, one row per (key, bucket), carries the value across bucket
borders.  Results equal the unbucketed window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_seq_bucket"


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_B, bucket)


def _join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``cols`` where nulls match nulls; keeps the left copies of ``cols``."""
    renamed = right.select(*[F.col(f"`{c}`").alias(f"_r{i}") if c in cols else F.col(f"`{c}`")
                             for i, c in enumerate(right.columns)])
    cond = None
    for i, c in enumerate(right.columns):
        if c in cols:
            e = left[f"`{c}`"].eqNullSafe(renamed[f"_r{i}"])
            cond = e if cond is None else cond & e
    dropped = [f"_r{i}" for i, c in enumerate(right.columns) if c in cols]
    return left.join(renamed, cond).drop(*dropped)


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
    has_prev: str,
) -> DataFrame:
    """Add ``out`` = ``value`` of the preceding row of the same key in ``order``.

    ``has_prev`` is false for a key's first row, so a null predecessor value is
    told apart from no predecessor.  ``order`` must be a total order per key.
    """
    keys, order = list(keys), list(order)
    b = _with_bucket(df, bucket)
    w_in = Window.partitionBy(*keys, _B).orderBy(*order)
    local = b.withColumn("_seq_lag", F.lag(value).over(w_in)).withColumn("_seq_rn", F.row_number().over(w_in))
    last = b.groupBy(*keys, _B).agg(F.max(F.struct(*dict.fromkeys([*order, value]))).alias("_seq_last"))
    w_b = Window.partitionBy(*keys).orderBy(_B)
    carry = last.select(
        *keys,
        _B,
        F.lag(F.col(f"_seq_last.{value}")).over(w_b).alias("_seq_carry"),
        (F.row_number().over(w_b) > 1).alias("_seq_carry_ok"),
    )
    joined = _join_null_safe(local, carry, [*keys, _B])
    first = F.col("_seq_rn") == 1
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.when(first, F.col("_seq_carry")).otherwise(F.col("_seq_lag")).alias(out),
        F.when(first, F.col("_seq_carry_ok")).otherwise(F.lit(True)).alias(has_prev),
    )


def day_bucket(ts: str) -> Column:
    """Bucket of a timestamp sequence: its day."""
    return F.date_trunc("day", F.col(ts))


def numbered(df: DataFrame, order: Sequence[str], out: str, bucket: Column | None = None) -> DataFrame:
    """Add ``out``: each row's number from 1 in ``order`` over the whole frame.

    Rows are numbered within buckets (default: the day of the first order column), and
    one row per bucket carries the count across, so no task sorts all rows.
    """
    b = _with_bucket(df, day_bucket(order[0]) if bucket is None else bucket)
    earlier = Window.partitionBy(F.lit(0)).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    before = b.groupBy(_B).agg(F.count(F.lit(1)).alias("_seq_n")).select(_B, F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias("_seq_before"))
    local = b.withColumn("_seq_rn", F.row_number().over(Window.partitionBy(_B).orderBy(*order)))
    joined = _join_null_safe(local, before, [_B])
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_seq_before") + F.col("_seq_rn")).alias(out))
