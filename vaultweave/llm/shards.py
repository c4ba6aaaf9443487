"""Shards of near-equal size by sampled splitters, in DataFrame functions only.

Documents are laid on one line, ordered by a hash of the text and then of the id, so equal texts stand
together and even a very common text can be cut.  A sample in which long documents are likelier gives the
splitters that cut the line into many ranges of about equal bytes.  Exact range totals then place every
range on the line, and a range that reaches past the end of its shard is subdivided row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.llm.frames import saved

RANGES = 1024  # a power of two
SAMPLES_PER_RANGE = 48


def splitters(rows: DataFrame, total: int) -> list[tuple[int, int]]:
    """At most RANGES - 1 keys that cut the sorted rows into ranges of about equal size, from a bounded sample."""
    rate = RANGES * SAMPLES_PER_RANGE / max(total, 1)
    chance = F.pmod(F.xxhash64("high", "low", F.lit(1)), F.lit(1 << 32)) / float(1 << 32)
    sample = rows.where(chance < F.col("size") * rate).select("high", "low", F.greatest(F.lit(1.0), F.col("size") * rate).alias("weight"))
    before = F.sum("weight").over(Window.orderBy("high", "low").rowsBetween(Window.unboundedPreceding, -1))
    step = lambda c: F.floor(F.coalesce(c, F.lit(0.0)) / SAMPLES_PER_RANGE)
    cuts = sample.withColumn("before", before).where(step(F.col("before")) < step(F.col("before") + F.col("weight")))
    return sorted({(r["high"], r["low"]) for r in cuts.select("high", "low").limit(2 * RANGES).collect()})


def range_of(cuts: list[tuple[int, int]]) -> Column:
    """The number of splitters at or before a row's key, by binary search."""
    if not cuts:
        return F.lit(0)
    high, low = F.lit([a for a, _ in cuts]), F.lit([b for _, b in cuts])
    steps = F.lit([1 << k for k in reversed(range(len(cuts).bit_length()))])

    def narrow(found: Column, step: Column) -> Column:
        at = found + step
        a, b = F.get(high, at - 1), F.get(low, at - 1)
        return F.when((a < F.col("high")) | ((a == F.col("high")) & (b <= F.col("low"))), at).otherwise(found)

    return F.aggregate(steps, F.lit(0), narrow)


def size_shards(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document: ``id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``.

    Shards differ from an equal share of all bytes by less than one document.  Slots count the rows of a
    shard from 0 without gaps.  A null text has size 1; rows with null or repeated ids are rows like any other.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = saved(docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                             F.xxhash64(text).alias("high"), F.xxhash64(F.col(id_column), F.lit(0)).alias("low")))
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranged = rows.withColumn("range", range_of(splitters(rows, total)))

    line = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over at most 2 * RANGES rows
    ranges = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("range", F.coalesce(F.sum("bytes").over(line), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("rows").over(line), F.lit(0)).alias("rows_before")))
    ranges = saved(ranges)  # a small table of its own, so the optimizer can't move the join's expressions below its windows
    within = Window.partitionBy("range").orderBy("high", "low", "id")
    middle = F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = ranged.join(F.broadcast(ranges), "range").select(
        "id", "size", "text_crc32", F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("place"))
    placed = saved(placed)
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select("id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot"))
