"""Stupid-backoff language-model scores of documents, from n-gram counts of the corpus itself.

Documents are dealt into chunks.  Each chunk lists its distinct n-grams with their counts, cut by hash
into parts; each part is summed over all chunks, which makes one table of counts partitioned by hash; and
each chunk gets the totals of its own n-grams back to score its documents.  A document's own occurrences
are taken out of the counts before it is scored, so it can't vouch for itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.frames import slices
from vaultweave.llm.words import PLAIN, WINDOW_BASE, Words, find_words, mix, text_bytes

CHUNK_BYTES = 6 << 20  # of text in one chunk
PART_BYTES = 6 << 20  # of text whose n-grams fall into one part
BACKOFF = 0.4


def pack(values: np.ndarray) -> bytes:
    """Non-negative 64-bit values byte plane by byte plane, compressed; small values take little room."""
    return zlib.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<u8").reshape(-1)


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted values as steps from one to the next."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def grams_of(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For n = 1 to ``order``: the 56-bit hash of the n words that end at each word, and whether the text has so many."""
    total, place = np.zeros(len(words.hashes), np.uint64), np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
    rows = []
    for n in range(order):
        total = words.hashes if n == 0 else words.hashes + WINDOW_BASE * np.append(np.uint64(0), total[:-1])[:len(total)]
        rows.append(mix(total + np.uint64(n)) >> np.uint64(8))
    return np.stack(rows), place >= np.arange(order)[:, None]


def words_of(chunk: pa.Table) -> Words:
    return find_words(*text_bytes(chunk.column("text").combine_chunks()), PLAIN)


def own_counts(grams: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """How often each word's n-gram, given by its number, occurs in its own document."""
    key = (doc << 32) | grams
    order = np.argsort(key)
    run = np.cumsum(np.diff(key[order], prepend=-1) != 0) - 1
    counts = np.empty(len(grams), np.int64)
    counts[order] = np.bincount(run)[run]
    return counts


def scores(words: Words, place: np.ndarray, fits: np.ndarray, totals: np.ndarray, corpus_words: int) -> np.ndarray:
    """Each document's summed log probability.

    A word gets the relative count of the longest n-gram that other documents hold, times 0.4 for each
    word of context given up; a word found nowhere else counts as seen once in the whole corpus.  ``place`` is
    where ``totals`` has the count of each n-gram that ``fits``.
    """
    if not len(words.hashes):
        return np.zeros(len(words.counts))
    doc = np.repeat(np.arange(len(words.counts)), words.counts)
    elsewhere = totals[place].astype(np.int64) - np.stack([own_counts(g, doc) for g in place])
    rest, longest = np.maximum(corpus_words - words.counts[doc], 1), fits.sum(axis=0)
    result = np.log(1 / (rest + 1)) + np.log(BACKOFF) * (longest - 1)
    for n in range(len(place)):
        context = rest if n == 0 else np.append(1, elsewhere[n - 1][:-1])
        seen = fits[n] & (elsewhere[n] > 0)
        result[seen] = np.log(elsewhere[n][seen] / context[seen]) + np.log(BACKOFF) * (longest[seen] - n - 1)
    return np.bincount(doc, weights=result, minlength=len(words.counts))


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes and words of each slice of texts."""
    for batch in slices(batches, 0):
        data, offsets = text_bytes(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([len(data)], pa.int64()), pa.array([len(find_words(data, offsets, PLAIN).hashes)], pa.int64())], names=["bytes", "words"])


def backoff_scores(docs: DataFrame, order: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document: ``id``, ``n_words``, ``log_score`` (natural logarithm, summed) and ``perplexity``.

    Words are runs of digits, letters and characters beyond ASCII, lower-cased in A-Z.  A null text or one
    without words scores 0 with perplexity null.  Rows with repeated ids are scored each for itself.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    all_texts = docs.select(text.alias("text")).mapInArrow(counted, "bytes long, words long").agg(F.sum("bytes"), F.sum("words")).first()
    size, corpus_words = (n or 0 for n in all_texts)
    chunks, parts = size // CHUNK_BYTES + 1, size // PART_BYTES + 1
    key = F.col(id_column)
    chunked = docs.select(F.pmod(F.xxhash64(key, text), F.lit(chunks)).alias("chunk"), key.alias("id"), text.alias("text"))
    edges = np.array([k * 2**56 // parts for k in range(1, parts)], np.uint64)

    def ask(chunk: pa.Table) -> pa.Table:
        grams, fits = grams_of(words_of(chunk), order)
        distinct, counts = np.unique(grams[fits], return_counts=True)
        cuts = np.searchsorted(distinct, edges)
        rows = [(k, pack_sorted(g), pack(c)) for k, (g, c) in enumerate(zip(np.split(distinct, cuts), np.split(counts, cuts))) if len(g)]
        part, packed_grams, packed_counts = zip(*rows) if rows else ((), (), ())
        return pa.table([pa.array(part, pa.int64()), pa.array([chunk["chunk"][0].as_py()] * len(part), pa.int64()),
                         pa.array(packed_grams, pa.binary()), pa.array(packed_counts, pa.binary())], names=["part", "chunk", "grams", "counts"])

    def total(part: pa.Table) -> pa.Table:
        arrays = [unpack_sorted(g) for g in part["grams"].to_pylist()]
        place = np.unique(np.concatenate(arrays), return_inverse=True)[1]
        counts = np.bincount(place, np.concatenate([unpack(c) for c in part["counts"].to_pylist()])).astype(np.uint64)
        answers = [pack(counts[p]) for p in np.split(place, np.cumsum([len(a) for a in arrays])[:-1])]
        return pa.table([part["part"], part["chunk"], pa.array(answers, pa.binary())], names=["part", "chunk", "totals"])

    def answer(chunk: pa.Table, found: pa.Table) -> pa.Table:
        words = words_of(chunk)
        grams, fits = grams_of(words, order)
        totals = [unpack(t) for t in found.sort_by("part")["totals"].to_pylist()] if found.num_rows else []
        place = np.full(grams.shape, len(words.hashes) * order)  # a number of its own for what is no whole n-gram
        place[fits] = np.unique(grams[fits], return_inverse=True)[1]
        known = np.zeros(place.max(initial=0) + 1, np.uint64)
        known[:sum(map(len, totals))] = np.concatenate([np.zeros(0, np.uint64), *totals])
        sums = scores(words, place, fits, known, corpus_words)
        perplexity = np.exp(-sums / np.maximum(words.counts, 1))
        return pa.table([chunk["id"], pa.array(words.counts, pa.int64()), pa.array(sums), pa.array(perplexity, mask=words.counts == 0)],
                        names=["id", "n_words", "log_score", "perplexity"])

    counts = (chunked.groupBy("chunk").applyInArrow(ask, "part long, chunk long, grams binary, counts binary")
              .groupBy("part").applyInArrow(total, "part long, chunk long, totals binary"))
    kind = docs.schema[id_column].dataType.simpleString()
    return chunked.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(answer, f"id {kind}, n_words long, log_score double, perplexity double")
