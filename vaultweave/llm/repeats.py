"""Passages that occur more than once in a corpus, found to the byte by merging Burrows-Wheeler transforms.

A byte is repeated when a string of ``length`` bytes that covers it also starts somewhere else.

1. Every string of ``length`` bytes has an *anchor*, the smallest hash of 40 bytes in it.  Equal strings
   have equal anchors, and neighbouring strings mostly share theirs, so a text falls into runs.  Runs
   whose anchor stands nowhere else hold nothing repeated and go no further.
2. Runs that are equal as a whole are repeated as a whole.
3. What is left shares an anchor with different surroundings.  Those surroundings are gathered by anchor.
   Of each batch, the stretches whose strings have a hash that occurs again become shards, each with a
   Burrows-Wheeler transform of its own, and the shards are merged by refining how their sorted suffixes
   interleave.  After as many rounds as ``length`` has
   symbols, suffixes in one interval share that many bytes.  The alphabet is words of 8 bytes: a text is
   read as 8 strings, one from each of its first 8 bytes on, so 25 rounds decide 200 bytes.
4. An anchor with more surroundings than one task should hold is counted by hashes of whole strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.frames import packed, saved, slices
from vaultweave.llm.words import BYTE_VALUES, WORD_BASE, mix, text_bytes

ANCHOR = 40  # bytes
WORD = 8  # bytes in one symbol
SHARD = 1 << 20  # bytes of surroundings in one transform
MERGED = 4 << 20  # bytes of surroundings merged at once
CROWDED = 8000  # different surroundings of one anchor


def rolling(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size, a hash of so many bytes from each position on (fewer at the end), built by doubling."""
    n, part, length, factor = len(data), BYTE_VALUES[data], 1, int(WORD_BASE)
    totals: list[np.ndarray | None] = [None] * len(sizes)
    while length <= max(sizes):
        for k, size in enumerate(sizes):
            if size & length:
                total = part.copy()
                if totals[k] is not None and length < n:
                    total[:n - length] += totals[k][length:] * np.uint64(factor)
                totals[k] = total
        longer = part.copy()
        if length < n:
            longer[:n - length] += part[length:] * np.uint64(factor)
        part, length, factor = longer, 2 * length, factor * factor % 2**64
    return [mix(t) for t in totals]


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of the ``size`` values from each position on, for the positions that have so many."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % size, np.uint64(2**64 - 1))]).reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n - size + 1], ahead[size - 1:n])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, bodies: bool = True) -> list[np.ndarray]:
    """Runs of neighbouring starts whose strings of ``length`` bytes share their anchor's place.

    Returns each run's text, first start, number of starts, anchor, and with ``bodies`` a hash of all bytes it covers.
    """
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * (1 + bodies)
    anchors, *strings = rolling(data, ANCHOR, *[length] * bodies)
    low = np.uint64(2**32 - 1)
    ranked = (anchors & ~low) | np.arange(len(data), dtype=np.uint64)  # of equal hashes, the first counts
    place = (sliding_minimum(ranked[:len(data) - ANCHOR + 1], length - ANCHOR + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    fits = np.arange(len(place)) + length <= offsets[1:][text]
    change = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(fits & np.append(True, change))
    ends = np.flatnonzero(fits & np.append(change | ~fits[1:], True))
    # a run has fewer starts than a string has bytes, so its first and last string cover all its bytes
    body = [mix(s[begins] + mix(s[ends] + (ends - begins).astype(np.uint64))) for s in strings]
    return [text[begins], begins - offsets[text[begins]], ends - begins + 1, anchors[place[begins]], *body]


def dense(values: np.ndarray) -> np.ndarray:
    """Ranks of values from 1 on, equal for equal ones."""
    return np.unique(values, return_inverse=True)[1].reshape(-1).astype(np.int64) + 1


class Shard:
    """The Burrows-Wheeler transform of some texts over 8-byte symbols.

    ``origin`` is where each suffix starts, in sorted order; ``before`` the symbol in front of it, and
    ``opens`` where there is none because the suffix is a whole string.  The empty suffixes, eight for
    each text, come first.
    """

    def __init__(self, texts: list[bytes], rounds: int):
        sizes = np.array([len(t) + 1 for t in texts])  # one place more, for the empty suffix at the very end
        data = np.frombuffer(b"\0".join([*texts, bytes(WORD)]), np.uint8)
        self.first = np.cumsum(sizes) - sizes
        n = int(sizes.sum())
        here, start = np.arange(n), np.repeat(self.first, sizes)
        end = start + np.repeat(sizes, sizes) - 1
        word = np.zeros(n, np.uint64)
        for k in range(WORD):
            word = (word << np.uint64(8)) | data[k:n + k]
        whole = here + WORD <= end
        rank, depth = np.where(whole, dense(word), 0), 1
        while depth < rounds:  # order by twice as many symbols each time
            step = min(depth, rounds - depth)
            later = np.zeros(n, np.int64)
            later[:max(n - WORD * step, 0)] = rank[WORD * step:]
            later[here + WORD * step > end] = 0
            rank, depth = np.where(whole, dense((rank << 32) | later), 0), depth + step
        self.origin = np.argsort(rank, kind="stable")
        self.empty = n - int(whole.sum())
        self.opens = self.origin - start[self.origin] < WORD
        self.before = np.where(self.opens, np.uint64(0), word[self.origin - WORD])


def repeated_starts(shards: list[Shard], rounds: int) -> list[np.ndarray]:
    """Of each shard, where a string of ``rounds`` symbols starts that starts elsewhere in the shards too.

    The merge keeps every shard's own order and only refines how the shards interleave.  Each round puts
    the symbol before every suffix in front of it, so suffixes come to be ordered by one symbol more.
    Those that still agree form an interval.
    """
    sizes = [len(s.origin) for s in shards]
    symbols = dense(np.concatenate([s.before for s in shards]))
    symbols[np.concatenate([s.opens for s in shards])] = 0
    n, front = len(symbols), np.repeat(np.arange(len(shards)), [s.empty for s in shards])
    shard, interval = np.repeat(np.arange(len(shards)), sizes), np.zeros(n, np.int64)
    places = lambda: np.concatenate([np.flatnonzero(shard == k) for k in range(len(shards))])
    for _ in range(rounds):
        key = np.empty(n, np.int64)
        key[places()] = symbols << 32
        key |= np.arange(n)
        key.sort()
        source, symbol = key & (2**32 - 1), key >> 32
        interval = interval[source]
        opens = np.append(True, (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1]))
        shard = shard[source]
        shard[:len(front)] = front  # the empty suffixes, each an interval of its own
        opens[:len(front) + 1] = True
        interval = np.cumsum(opens[:n]) - 1
    shared = (np.bincount(interval)[interval] > 1)[places()]
    return [np.sort(s.origin[part]) for s, part in zip(shards, np.split(shared, np.cumsum(sizes)[:-1]))]


def ranges_of(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last of each run of consecutive numbers in a sorted array."""
    breaks = np.flatnonzero(np.diff(numbers) != 1)
    return numbers[np.append(0, breaks + 1)], numbers[np.append(breaks, len(numbers) - 1)] + 1


FOUND = "key long, first long, last long"


def recurring(texts: list[bytes], keys: list[int], starts: list[int], length: int) -> tuple[list[bytes], list[int], list[int]]:
    """The stretches of the texts in which every string of ``length`` bytes has a hash that occurs again among them.

    Equal strings have equal hashes, so no repeated string is lost.
    """
    sizes = np.array([len(t) for t in texts])
    hashes = rolling(np.frombuffer(b"".join(texts), np.uint8), length)[0]
    first = np.cumsum(sizes) - sizes
    within = np.arange(len(hashes)) - np.repeat(first, sizes)
    whole = np.flatnonzero(within <= np.repeat(sizes, sizes) - length)
    order = whole[np.argsort(hashes[whole])]
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(hashes) + 1, bool)
    again[order[np.append(False, same) | np.append(same, False)]] = True
    opens = again[:-1] & ~(np.append(False, again[:-2]) & (within > 0))
    begins = np.flatnonzero(opens)
    ends = np.flatnonzero(again[:-1] & (~again[1:] | np.append(within[1:] == 0, True))) + 1
    text = np.searchsorted(first, begins, side="right") - 1
    places = [(t, int(a - first[t]), int(b - first[t])) for t, a, b in zip(text.tolist(), begins, ends)]
    return [texts[t][a:b + length - 1] for t, a, b in places], [keys[t] for t, _, _ in places], [starts[t] + a for t, a, _ in places]


def merge_surroundings(length: int):
    """A task function: surroundings sorted by anchor in, ranges of repeated starts out."""

    def shared(texts: list[bytes], keys: list[int], starts: list[int]) -> Iterator[pa.RecordBatch]:
        texts, keys, starts = recurring(texts, keys, starts, length)
        if not texts:
            return
        cuts = np.searchsorted(np.cumsum([len(t) for t in texts]), np.arange(SHARD, sum(map(len, texts)), SHARD)) + 1
        bounds = np.unique([0, *cuts[cuts < len(texts)], len(texts)])
        shards = [Shard(texts[a:b], length // WORD) for a, b in zip(bounds, bounds[1:])]
        keys, starts = np.array(keys), np.array(starts)
        for base, shard, found in zip(bounds, shards, repeated_starts(shards, length // WORD)):
            if len(found):
                first, last = ranges_of(found)
                text = np.searchsorted(shard.first, first, side="right") - 1
                moved = starts[base + text] - shard.first[text]
                yield pa.RecordBatch.from_arrays([pa.array(keys[base + text]), pa.array(first + moved), pa.array(last + moved)], names=["key", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, keys, starts, held, current = [], [], [], 0, None
        for batch in batches:
            for anchor, key, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held > MERGED and anchor != current:
                    yield from shared(texts, keys, starts)
                    texts, keys, starts, held = [], [], [], 0
                texts.append(text), keys.append(key), starts.append(start)
                held, current = held + len(text), anchor
        if texts:
            yield from shared(texts, keys, starts)

    return run


def repeated_ranges(texts: DataFrame, length: int, text_column: str) -> DataFrame:
    """``key``, ``first`` and ``last``: ranges of starts (last excluded) of strings that start elsewhere too.

    ``texts`` has a long ``key``, equal only for equal texts, and whole documents as struct ``row``.  Every
    join takes just these two columns, so Spark shuffles the documents once for all of them.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, 1 << 20):
            yield pa.RecordBatch.from_arrays([pa.array(anchored_runs(*text_bytes(batch.column(0)), length, bodies=False)[3].view(np.int64))], names=["anchor"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 20):
            text, *found, anchor, body = anchored_runs(*text_bytes(batch.column(1)), length)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), *map(pa.array, found), pa.array(anchor.view(np.int64)), pa.array(body.view(np.int64))],
                                             names=["key", "start", "starts", "anchor", "body"])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).field(text_column), batch.column(2).to_pylist()):
                text = text.as_buffer().to_pybytes()
                rows = [(w["anchor"], w["kinds"], key, w["start"], text[w["start"]:w["start"] + w["starts"] + length - 1]) for w in wanted]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == 4 else pa.int64()) for k, c in enumerate(zip(*rows))],
                                                 names=["anchor", "kinds", "key", "start", "text"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = rolling(np.frombuffer(text, np.uint8), length)[0][:len(text) - length + 1].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), key)), pa.array(start + np.arange(len(found)))], names=["string", "key", "first"])

    plain = texts.select("key", F.coalesce(F.col("row")[text_column], F.lit("")).cast("binary").alias("text"))
    found = plain.mapInArrow(runs, "key long, start long, starts long, anchor long, body long")
    twice = plain.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    live = saved(found.join(twice, "anchor", "left_semi"))
    bodies = live.groupBy("anchor", "body").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "starts")).alias("at"))
    whole = live.join(bodies.where("n > 1").select("anchor", "body"), ["anchor", "body"], "left_semi").select("key", F.col("start").alias("first"), (F.col("start") + F.col("starts")).alias("last"))

    mixed = bodies.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").join(bodies, "anchor")
    wanted = mixed.groupBy(F.col("at.key").alias("key")).agg(F.collect_list(F.struct("anchor", "kinds", "at.start", "at.starts")).alias("wanted"))
    cut = texts.join(wanted, "key").select("key", "row", "wanted").mapInArrow(surroundings, "anchor long, kinds long, key long, start long, text binary")
    merged = (cut.where(F.col("kinds") <= CROWDED).select("anchor", "key", "start", "text").repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(merge_surroundings(length), FOUND))
    if mixed.where(F.col("kinds") > CROWDED).isEmpty():
        return whole.unionByName(merged)
    single = cut.where(F.col("kinds") > CROWDED).select("key", "start", "text").mapInArrow(strings, "string long, key long, first long")
    crowded = single.join(single.groupBy("string").agg(F.count("*").alias("n")).where("n > 1"), "string", "left_semi").select("key", "first", (F.col("first") + 1).alias("last"))
    return whole.unionByName(merged).unionByName(crowded)


def cut_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document as struct ``row`` with ``n_bytes``, the ``spans`` removed (start and stop in bytes) and the bytes ``kept``.

    A byte goes when a string of ``length`` bytes (a multiple of 8) that covers it also starts at another
    place, in the same text or any other.  All occurrences go, judged on the texts as given.  ``kept`` is
    binary, as a cut can part the bytes of one character.  A null text counts as empty.
    """
    if length % WORD or length <= ANCHOR:
        raise ValueError(f"length must be a multiple of {WORD} above {ANCHOR}")
    texts = packed(docs, key=F.xxhash64(F.coalesce(F.col(text_column), F.lit("")), F.col(id_column)))
    ranges = repeated_ranges(texts, length, text_column).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 16 << 20):
            spans, kept, sizes = [], [], []
            for old, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                gone: list[list[int]] = []
                for first, last in sorted((r["first"], r["last"] + length - 1) for r in ranges or ()):
                    if gone and first <= gone[-1][1]:
                        gone[-1][1] = max(last, gone[-1][1])
                    else:
                        gone.append([first, last])
                edges = [0, *[x for span in gone for x in span], len(old)]
                spans.append([{"start": a, "stop": b} for a, b in gone])
                kept.append(b"".join(old[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(old))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                                              pa.array(kept, pa.binary())], names=["row", "n_bytes", "spans", "kept"])

    text = F.coalesce(F.col("row")[text_column], F.lit("")).cast("binary")
    rows = texts.join(ranges, "key", "left").select("row", text.alias("text"), "ranges")
    schema = rows.select("row", F.lit(0).cast("long").alias("n_bytes"), F.array().cast("array<struct<start:long,stop:long>>").alias("spans"), F.lit(b"").alias("kept")).schema
    return rows.mapInArrow(cut, schema)
