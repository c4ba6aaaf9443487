"""A Merkle manifest of a dataset: one digest that vouches for every row, and short proofs for single rows.

Rows are leaves, in order within their group (a source, a shard); every 16 neighbouring nodes have one parent,
up to the group's root; the groups' roots, in order, are the leaves of a last tree with the dataset's root.

A tree is cut into aligned subtrees of 4,096 leaves.  Each is built by one task and stored as one row, its
nodes in van Emde Boas order: the upper half of its levels first, then each subtree below, every part laid out
the same way.  So a walk from a leaf to the root touches few stretches of memory, whatever their size.  The
roots of a tree's subtrees are the leaves of the next tier, until one subtree is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.llm.frames import packed, saved

FAN = 16  # children of a node
LEVELS = 4  # of nodes in a subtree, leaves included
HEX = 64  # characters of a digest
PIECE = 8 << 20  # characters of proofs in one record batch


def digest_of(*parts: Column) -> Column:
    """SHA-256 of the parts' texts one after another, in lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: of each value ``-`` if null, else its size in bytes, a colon and its text."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest_of(*[framed(v) for v in values])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to, given the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, step: digest_of(step["before"], node, step["after"]))


# ------------------------------------------------------------------ layout
def size_of(levels: int) -> int:
    """Nodes of a complete tree with so many levels."""
    return (FAN**levels - 1) // (FAN - 1)


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of each level stand, root first, in van Emde Boas order."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    below = size_of(len(upper)) + np.arange(FAN ** len(upper))[:, None] * size_of(len(lower))
    return [*upper, *[(below + level).reshape(-1) for level in lower]]


def built(leaves: list[str], levels: int) -> bytes:
    """The nodes of a subtree with the given leaves, up to the last one in use; places without a node are zero."""
    places = addresses(levels)
    nodes = np.zeros((size_of(levels), HEX // 2), np.uint8)
    count, last = len(leaves), 0
    nodes[places[-1][:count]] = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, HEX // 2)
    for depth in range(levels - 1, 0, -1):
        last = max(last, int(places[depth][count - 1]))
        below = nodes[places[depth][:count]].tobytes().hex().encode()
        parents = b"".join(hashlib.sha256(below[at:at + FAN * HEX]).digest() for at in range(0, len(below), FAN * HEX))
        count = len(parents) * 2 // HEX
        nodes[places[depth - 1][:count]] = np.frombuffer(parents, np.uint8).reshape(-1, HEX // 2)
    return nodes[:last + 1].tobytes()


def siblings(stored: bytes, leaves: int, levels: int) -> list[tuple[list[str], list[str]]]:
    """For each level below the root, from the leaves up: each leaf's siblings before and after its way up."""
    nodes, found, count = np.frombuffer(stored, np.uint8).reshape(-1, HEX // 2), [], leaves
    for up in range(levels - 1):
        text = nodes[addresses(levels)[levels - 1 - up][:count]].tobytes().hex()
        before = [text[i // FAN * FAN * HEX:i * HEX] for i in range(count)]
        after = [text[(i + 1) * HEX:(i // FAN + 1) * FAN * HEX] for i in range(count)]
        way = [i // FAN**up for i in range(leaves)]
        found.append(([before[i] for i in way], [after[i] for i in way]))
        count = -(-count // FAN)
    return found


def levels_for(block: int, leaves: int, most: int) -> int:
    """Levels of a subtree: ``most``, except that a tree with a single subtree is no higher than it must be."""
    levels = 1
    while FAN ** (levels - 1) < leaves:
        levels += 1
    return most if block else levels


# ------------------------------------------------------------------- trees
def numbered(rows: DataFrame) -> DataFrame:
    """Adds ``place``, each row's number within its ``tree`` in the order of ``rank`` and digest, from 0.

    Rows are sorted by ranges, so a large tree spreads over many tasks; a range that goes on with the tree of
    the range before it starts counting where that one stopped.
    """
    order = [F.col("tree"), F.col("rank").asc_nulls_first(), F.col("digest")]
    ranges = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("part", "tree").agg(F.count("*").alias("n")).select("part", F.sum("n").over(earlier).alias("start"))
    starts = counts.where("start > 0")  # at most one for each range
    joined = ranges.join(F.broadcast(starts), "part", "left").select("tree", "digest", "row", F.coalesce("start", F.lit(0)).cast("long").alias("place"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, reached = None, 0  # the tree of the last row and the number after it
        for batch in batches:
            if not batch.num_rows:
                continue
            trees = batch.column(0)
            change = np.append(True, pc.not_equal(trees[1:], trees[:-1]).to_numpy(zero_copy_only=False)) if batch.num_rows > 1 else np.array([True])
            first = np.flatnonzero(change)
            run = np.cumsum(change) - 1
            start = np.zeros(len(first), np.int64)  # a tree that opens within this range starts at 0
            start[0] = reached if trees[0].as_py() == tree else batch.column(3)[0].as_py() if tree is None else 0
            place = np.arange(batch.num_rows) - first[run] + start[run]
            tree, reached = trees[-1].as_py(), int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(place)], schema=batch.schema)

    return joined.mapInArrow(count, joined.schema)


def subtrees(leaves: DataFrame, levels: int) -> DataFrame:
    """Rows ``tree``, ``place``, ``digest`` and ``row`` as subtrees: ``tree``, ``block``, ``nodes``, ``digest`` (of the root) and ``rows``."""
    kind = leaves.schema["row"].dataType.simpleString()
    dealt = (leaves.select("tree", F.expr(f"place div {FAN ** (levels - 1)}").alias("block"), "place", "digest", "row")
             .repartition("tree", "block").sortWithinPartitions("tree", "block", "place"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            ends = ends_of_blocks(held)
            yield from rows_of(held, ends[:-1])  # the last one may go on in the next batch
            held = held.slice(ends[-2] if len(ends) > 1 else 0)
        if held is not None:
            yield from rows_of(held, ends_of_blocks(held))

    def ends_of_blocks(rows: pa.Table) -> list[int]:
        if not rows.num_rows:
            return []
        differs = lambda name: pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy() if rows.num_rows > 1 else np.zeros(0, bool)
        return [*(np.flatnonzero(differs("tree") | differs("block")) + 1).tolist(), rows.num_rows]

    def rows_of(rows: pa.Table, ends: list[int]) -> Iterator[pa.RecordBatch]:
        if not ends:
            return
        starts, digests, blocks = [0, *ends[:-1]], rows["digest"].to_pylist(), rows["block"].to_pylist()
        nodes = [built(digests[a:b], levels_for(blocks[a], b - a, levels)) for a, b in zip(starts, ends)]
        first = pa.array(starts, pa.int32())
        whole = rows.slice(0, ends[-1]).combine_chunks()
        lists = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), whole["row"].combine_chunks())
        yield pa.RecordBatch.from_arrays([whole["tree"].combine_chunks().take(first), whole["block"].combine_chunks().take(first), pa.array(nodes, pa.binary()),
                                          pa.array([n[:HEX // 2].hex() for n in nodes]), lists], names=["tree", "block", "nodes", "digest", "rows"])

    return dealt.mapInArrow(build, f"tree string, block long, nodes binary, digest string, rows array<{kind}>")


def tiers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The subtrees over the leaves, those over their roots, and so on until every tree has a single one."""
    found = [saved(subtrees(leaves, levels))]
    while not found[-1].where("block > 0").isEmpty():
        roots = found[-1].select("tree", F.col("block").alias("place"), "digest", F.struct("tree", "block").alias("row"))
        found.append(saved(subtrees(roots, levels)))
    return found


STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def opened(blocks: DataFrame, above: DataFrame, most: int) -> DataFrame:
    """Every leaf of the subtrees with its ``path`` to the top; ``above`` has the paths of the subtrees' own roots."""
    joined = blocks.join(above, ["tree", "block"]).select("block", "nodes", "rows", "path", "top")
    element = blocks.schema["rows"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows, path = batch.column(2)[k].values, batch.column(3)[k].as_py()
                levels = levels_for(batch.column(0)[k].as_py(), len(rows), most)
                steps = siblings(batch.column(1)[k].as_py(), len(rows), levels)
                steps += [([s["before"]] * len(rows), [s["after"]] * len(rows)) for s in path]
                each = max(1, PIECE // (FAN * HEX * max(len(steps), 1)))
                for at in range(0, len(rows), each):
                    some = rows.slice(at, each)
                    sides = [[s[side][i] for i in range(at, at + len(some)) for s in steps] for side in (0, 1)]
                    paths = pa.StructArray.from_arrays([pa.array(x, pa.string()) for x in sides], fields=list(STEP))
                    offsets = pa.array(np.arange(len(some) + 1) * len(steps), pa.int32())
                    yield pa.RecordBatch.from_arrays([some, pa.ListArray.from_arrays(offsets, paths), pa.array([batch.column(4)[k].as_py()] * len(some), pa.string())],
                                                     names=["row", "path", "top"])

    return joined.mapInArrow(run, f"row {element}, path array<struct<before:string,after:string>>, top string")


def proofs(rows: DataFrame, leaf: Column, order_column: str, group_column: str, levels: int = LEVELS) -> DataFrame:
    """Each row as struct ``row`` with its ``leaf``, its group's ``subroot``, the dataset's ``root`` and its ``path``.

    ``leaf`` is the row's digest, such as :func:`row_digest` makes.  ``path`` lists the siblings level by level up
    to the root, those ``before`` and those ``after`` the row's own way, as joined hex digests; :func:`folded`
    leads from a leaf along a path to the root.  Groups are ordered by their text, null first, and rows by
    ``order_column``, null first; rows that tie are ordered by digest, so repeated rows don't make the root
    depend on chance.  ``levels`` is the height of the subtrees that tasks build.  An empty table has no root and gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("1"), F.col(group_column).cast("string")), F.lit("0"))
    leaves = packed(rows, tree=key, rank=F.col(order_column), digest=leaf)
    leaves = leaves.select("tree", "rank", "digest", F.struct("row", F.col("digest").alias("leaf")).alias("row"))
    groups = tiers(numbered(leaves), levels)
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.struct("tree", "block", "digest").alias("row"))
    dataset = tiers(numbered(roots), levels)
    top = dataset[-1].select("digest").first()
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    above = dataset[-1].select("tree", "block", no_steps.alias("path"), F.lit(None).cast("string").alias("top"))
    for blocks in reversed(dataset[1:]):
        above = opened(blocks, above, levels).select("row.*", "path", "top")
    above = opened(dataset[0], above, levels).select("row.tree", "row.block", "path", F.col("row.digest").alias("top"))
    for blocks in reversed(groups[1:]):
        above = opened(blocks, above, levels).select("row.*", "path", "top")
    found = opened(groups[0], above, levels)
    return found.select("row.row", "row.leaf", F.col("top").alias("subroot"), F.lit(top["digest"] if top else None).cast("string").alias("root"), "path")
