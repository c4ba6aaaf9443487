"""Benchmark passages in training documents: found word by word, then cut out or dropped with their document.

The benchmark's windows of ``size`` words are hashed and broadcast as sorted arrays; every document's
windows are looked up there and each hit is compared with the benchmark's own words.  A benchmark larger
than one broadcast may be is split into blocks of items, which the documents pass one after another.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.llm.frames import field, packed, saved, slices
from vaultweave.llm.words import LOWER, PLAIN, find_words, text_bytes, windows

BROADCAST_BYTES = 8 << 20  # of benchmark text in one block; finding its windows takes about 40 times as much memory


class BenchmarkWindows:
    """The windows of benchmark items as flat arrays: by window length, sorted hashes with each window's first word and item."""

    def __init__(self, items: list[tuple], size: int):
        data, offsets = text_bytes(pa.array([text for _, text in items], pa.large_string()))
        words = find_words(data, offsets, PLAIN)
        self.text, self.starts, self.ends = LOWER[data].tobytes(), words.starts.astype(np.uint32), words.ends.astype(np.uint32)
        self.names = [str(name) for name, _ in items]
        hashes, at = windows(words, size)
        item = np.searchsorted(words.first, at, side="right") - 1
        lengths = np.minimum(words.counts[item], size)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for n in np.unique(lengths):
            some = np.flatnonzero(lengths == n)
            some = some[np.argsort(hashes[some], kind="stable")]
            self.windows[int(n)] = hashes[some], at[some].astype(np.uint32), item[some].astype(np.uint32)

    def words_at(self, first: int, n: int) -> tuple[bytes, ...]:
        return tuple(self.text[a:b] for a, b in zip(self.starts[first:first + n].tolist(), self.ends[first:first + n].tolist()))

    def items_with(self, words: tuple[bytes, ...], window_hash: np.uint64) -> frozenset[str]:
        """Names of the items in which exactly these words follow each other."""
        hashes, first, item = self.windows[len(words)]
        a, b = np.searchsorted(hashes, window_hash), np.searchsorted(hashes, window_hash, side="right")
        return frozenset(self.names[i] for f, i in zip(first[a:b].tolist(), item[a:b].tolist()) if self.words_at(f, len(words)) == words)


def benchmark_blocks(benchmark: DataFrame, id_column: str, text_column: str, size: int) -> Iterator[BenchmarkWindows]:
    """The benchmark's windows in blocks of about ``BROADCAST_BYTES`` of text, one in memory at a time."""
    items = benchmark.select(F.col(id_column), F.col(text_column)).where(F.col(text_column).isNotNull())
    total = items.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = max(1, math.ceil(total / BROADCAST_BYTES))
    for k in range(blocks):
        yield BenchmarkWindows([tuple(r) for r in items.where(F.pmod(F.xxhash64(*items.columns), F.lit(blocks)) == k).collect()], size)


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 10, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id") -> DataFrame:
    """Documents with ``n_words``, the benchmark items found in them (``items``, sorted) and the words hit (``hits``).

    The result has the whole document as struct ``row``.  ``hits`` are maximal runs of hit words: index of
    the first word, one past the last, and the byte range in the text.  Words are runs of digits, letters
    and any characters beyond ASCII, lower-cased in A-Z.  An item of fewer than ``size`` words is one
    window; an item without words or text is never found.  A null text has no words and no hits.
    """
    spark = docs.sparkSession
    found = packed(docs).withColumns({
        "n_words": F.lit(None).cast("long"), "items": F.array().cast("array<string>"),
        "hits": F.array().cast("array<struct<first:int,last:int,start:int,stop:int>>")})
    for k, block in enumerate(benchmark_blocks(benchmark, item_column, text_column, size)):
        found = saved(found) if k else found  # so that a task holds one block at a time
        found = found.mapInArrow(scanner(spark.sparkContext.broadcast(block), size, text_column), found.schema)
    return found


def scanner(shared, size: int, text_column: str):
    """A task function that adds one block's hits to those that earlier blocks found."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, known = shared.value, {}
        for batch in slices(batches, text_column):
            data, offsets = text_bytes(field(batch, text_column))
            words = find_words(data, offsets, PLAIN)
            hit = np.zeros(len(words.hashes) + 1, np.int32)
            names: dict[int, set[str]] = defaultdict(set)
            low = None
            for n, (hashes, *_) in block.windows.items():
                mine, at = windows(words, n, whole_if_shorter=False)
                place = np.minimum(np.searchsorted(hashes, mine), len(hashes) - 1)
                found = np.flatnonzero(hashes[place] == mine)
                for first, window_hash in zip(at[found].tolist(), mine[found]):
                    low = LOWER[data].tobytes() if low is None else low
                    key = tuple(low[a:b] for a, b in zip(words.starts[first:first + n].tolist(), words.ends[first:first + n].tolist()))
                    if key not in known:
                        known[key] = block.items_with(key, window_hash)
                    if known[key]:
                        hit[first] += 1
                        hit[first + n] -= 1
                        names[int(np.searchsorted(words.first, first, side="right")) - 1] |= known[key]
            covered = np.cumsum(hit[:-1]) > 0
            before = batch.column(3)
            spans, items = before.to_pylist(), batch.column(2).to_pylist()
            for doc, new in names.items():
                first = int(words.first[doc])
                mark = covered[first:words.first[doc + 1]].copy()
                for span in spans[doc]:
                    mark[span["first"]:span["last"]] = True
                spans[doc] = runs(mark, words.starts[first:], words.ends[first:], int(offsets[doc]))
                items[doc] = sorted({*items[doc], *new})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words.counts, pa.int64()), pa.array(items, batch.column(2).type),
                                              pa.array(spans, before.type)], schema=batch.schema)

    return scan


def runs(mark: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> list[dict]:
    """Maximal runs of marked words, with their byte range counted from ``base``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mark, [False]])))
    return [{"first": int(a), "last": int(b), "start": int(starts[a]) - base, "stop": int(ends[b - 1]) - base}
            for a, b in zip(edges[::2], edges[1::2])]


def drop_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 10, **columns) -> DataFrame:
    """The documents in which no benchmark window occurs, with their columns as they were."""
    return find_leaks(docs, benchmark, size, **columns).where(F.size("hits") == 0).select("row.*")


def cut_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 10, text_column: str = "text", **columns) -> DataFrame:
    """All documents, each without the byte ranges that benchmark windows cover; the rest of the text is untouched."""
    found = find_leaks(docs, benchmark, size, text_column=text_column, **columns)
    at = F.expr("""concat_ws('', transform(sequence(0, size(hits)), i -> decode(substring(encode(old, 'UTF-8'),
        if(i = 0, 0, element_at(hits, i).stop) + 1,
        if(i = size(hits), 2147483647, get(hits, i).start - if(i = 0, 0, element_at(hits, i).stop))), 'UTF-8')))""")
    names = [f.name for f in found.schema["row"].dataType]
    cut = found.withColumn("old", F.col("row")[text_column]).withColumn("new", F.when(F.size("hits") == 0, F.col("old")).otherwise(at))
    return cut.select(*[F.col("new").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in names])
