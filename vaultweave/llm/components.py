"""Connected components of a large graph, by union-find in tasks and joins between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.frames import saved

STARS = "node long, root long"
FOREST_NODES = 2_000_000


def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups a task's links: each node once with the smallest node it reaches here.

    The forest holds at most about FOREST_NODES nodes; a fuller one is given out and begun anew, which
    leaves more stars for the next joins but loses no link.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def stars() -> pa.RecordBatch:
        nodes = [x for x in parent if root(x) != x]
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([root(x) for x in nodes], pa.int64())], names=["node", "root"])

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(parent.setdefault(a, a) if a not in parent else a), root(parent.setdefault(b, b) if b not in parent else b)
            parent[max(a, b)] = min(a, b)
        if len(parent) > FOREST_NODES:
            yield stars()
            parent.clear()
    yield stars()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that links reach, for every node but the smallest of each component.

    ``links`` has two long columns without nulls.  Each round groups links inside tasks, ties the roots
    that tasks gave one node to the smallest of them, and shortens paths by one join.
    """
    edges = links.toDF("node", "root")
    while True:
        stars = saved(edges.mapInArrow(union_find, STARS))
        low = stars.groupBy("node").agg(F.min("root").alias("low"))
        hooks = stars.join(low, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        above = low.select(F.col("node").alias("low"), F.col("low").alias("top"))
        short = low.join(above, "low", "left").select("node", F.coalesce("top", "low").alias("root"), F.col("top").isNotNull().alias("open"))
        edges = saved(short.unionByName(hooks.withColumn("open", F.lit(True))).distinct())
        if edges.where("open").isEmpty():
            return edges.select("node", F.col("root").alias("label"))
        edges = edges.select("node", "root")
