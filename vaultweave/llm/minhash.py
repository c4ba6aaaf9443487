"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find grouping.

A document's set is its distinct five-word shingles.  Two documents are linked when their sets' Jaccard
similarity is at least ``threshold``; a component is all documents that links connect.

1. Documents with equal sets form one class at once, however many they are; one of them stands for it.
2. Each class gets a SuperMinHash signature of 200 slots in 40 bands of 5; classes that agree on a band
   share a bucket.  A pair at similarity 0.75 misses every bucket with probability 2e-5.
3. In each bucket every member is compared with one hub, the member that shares the most buckets; the
   links found are grouped.
4. Buckets that still hold several components are compared member against member, in blocks, by
   signature.  Only pairs from different components that look similar go on.

Every link is confirmed on the full shingle sets, and no bucket, partner or candidate is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.components import components
from vaultweave.llm.frames import packed, saved, slices
from vaultweave.llm.words import SPACED, WINDOW_BASE, find_words, mix, powers, text_bytes, windows

SHINGLE, BANDS, ROWS = 5, 40, 5
LINKED = 0.75  # similarity at which the signature filters still let all but 3 in 100,000 pairs through
SLOTS = BANDS * ROWS
ELEMENTS = 1 << 17  # elements whose permutations are held at once, 200 bytes each
TEXT_BYTES = 1 << 20  # bytes of text hashed at once; numpy needs about 50 times as much
BLOCK = 1024  # members of a bucket in one block of comparisons
UNION_SIZES = np.array([2, 10, 100, 200, 300, 500, 700, 1000, 2000, 4000, 10_000])
FULL = np.uint64(2**64 - 1)


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text end to end, and each text's first index (one more than texts)."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, SPACED)
    hashes, at = windows(words, size)
    if len(column) == 1:  # as many bits as below, so that a text has the same set wherever it stands
        found = np.unique(hashes >> np.uint64(16)) << np.uint64(16)
        return found, np.array([0, len(found)])
    doc = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(np.searchsorted(at, words.first)))
    found = np.sort((doc << np.uint64(48)) | (hashes >> np.uint64(16)))  # at most 65,536 texts a block
    found = found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
    first = np.searchsorted(found, np.arange(len(column), dtype=np.uint64) << np.uint64(48))
    return found << np.uint64(16), np.append(first, len(found))


def spread(unions: np.ndarray, similarity: float, slots: int = SLOTS) -> np.ndarray:
    """Standard deviation of the share of equal slots, for sets whose union has so many elements.

    It is that of independent slots times a factor below 1, which the correlated permutations bring; the
    factor is exact at UNION_SIZES and interpolated between.
    """
    k, known = np.arange(1, slots), []
    for u in UNION_SIZES - 1:
        steps = ((k + 1) / (slots - 1)) ** u * (k + 1) + ((k - 1) / (slots - 1)) ** u * (k - 1) - 2 * (k / (slots - 1)) ** u * k
        known.append(1 - (np.exp((u + 1) * np.log(k / slots)) * steps).sum() / u)
    return np.sqrt(similarity * (1 - similarity) / slots * np.interp(unions, UNION_SIZES, known))


def superminhash(hashes: np.ndarray, first: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures of several sets at once.

    Each element visits the slots in the order of its own random permutation; its value in the slot it
    visits at step j lies between j and j + 1.  A slot keeps the smallest value.  A set is finished once
    all its slots hold values below j + 1, as later steps can only bring larger ones.
    """
    hashes = mix(hashes >> np.uint64(16))
    signature = np.full((len(first) - 1, slots), FULL, np.uint64)
    sets = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for at in range(0, len(hashes), ELEMENTS):
        some = sets[at:at + ELEMENTS]
        visit(signature[some[0]:some[-1] + 1], hashes[at:at + ELEMENTS], some - some[0])
    return signature


def visit(signature: np.ndarray, hashes: np.ndarray, sets: np.ndarray) -> None:
    """Lets elements visit the slots of their sets' signatures."""
    slots = signature.shape[1]
    order, steps = None, mix(np.arange(1, slots + 1, dtype=np.uint64))
    for step in range(slots):
        if not len(hashes):
            return
        random = mix(hashes + steps[step])
        pick = step + (random % np.uint64(slots - step)).astype(np.int64)
        every = np.arange(len(hashes))
        slot = pick if order is None else order[every, pick].astype(np.int64)
        np.minimum.at(signature.reshape(-1), sets * slots + slot, (np.uint64(step) << np.uint64(56)) | (random >> np.uint64(8)))
        left = ((signature >> np.uint64(56)).max(axis=1) > step)[sets]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8), (int(left.sum()), 1))
        else:
            order = order[left]
        order[np.arange(len(order)), pick[left]] = order[:, step]
        hashes, sets = hashes[left], sets[left]


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text: set size, two fingerprints of the set, a hash of each band, and one byte of each slot."""
    for batch in slices(batches, 1, TEXT_BYTES):
        hashes, first = shingle_sets(batch.column(1))
        sizes = np.diff(first)
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ salt), dtype=np.uint64)]) for salt in (WINDOW_BASE, ~WINDOW_BASE)]
        signature = superminhash(hashes, first)
        bands = mix((signature.reshape(-1, BANDS, ROWS) * powers(WINDOW_BASE, ROWS)).sum(axis=2, dtype=np.uint64)
                    + np.arange(BANDS, dtype=np.uint64))
        bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))
        slots = pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), *[pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums],
                                          bands, slots], names=["id", "n_shingles", "set_a", "set_b", "bands", "slots"])


def set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1, TEXT_BYTES):
        hashes, first = shingle_sets(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([hashes[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                                         names=["id", "shingles"])


def confirmed(pairs: DataFrame, docs: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold (in hundredths)."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = saved(docs.join(wanted, "id", "left_semi").mapInArrow(set_rows, "id long, shingles binary"))
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b").select("a", "b", "one", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= threshold * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def cross_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows of one block that have different labels, fitting set sizes and similar signatures.

    Rows come sorted by block; one block is held at a time.  A pair counts only in the first bucket it shares.
    """
    held = None
    names = ["a", "b"]
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        keys = np.stack([table.column(k).to_numpy() for k in range(3)])
        last = int(np.flatnonzero((keys != keys[:, -1:]).any(axis=0))[-1]) + 1 if (keys != keys[:, -1:]).any() else 0
        held = table.slice(last)
        yield from (pa.RecordBatch.from_arrays(x, names=names) for x in block_pairs(table.slice(0, last), keys[:, :last]))
    if held is not None:
        keys = np.stack([held.column(k).to_numpy() for k in range(3)])
        yield from (pa.RecordBatch.from_arrays(x, names=names) for x in block_pairs(held, keys))


def block_pairs(rows: pa.Table, keys: np.ndarray) -> Iterator[list[pa.Array]]:
    if rows.num_rows < 2:
        return
    ids, labels, sizes, part = (rows.column(k).to_numpy() for k in (3, 4, 5, 6))
    bands = pc.list_flatten(rows.column(7)).to_numpy().reshape(-1, BANDS)
    slots = np.frombuffer(b"".join(rows.column(8).to_pylist()), np.uint8).reshape(-1, SLOTS)
    for gap in range(1, rows.num_rows):
        same = (keys[:, gap:] == keys[:, :-gap]).all(axis=0)
        if not same.any():
            return
        i = np.flatnonzero(same & (labels[gap:] != labels[:-gap]))
        # a pair within one part of a bucket is compared only in the block of that part with itself
        i = i[(part[i] != part[i + gap]) | (keys[1, i] == keys[2, i])]
        i = i[4 * np.minimum(sizes[i], sizes[i + gap]) >= 3 * np.maximum(sizes[i], sizes[i + gap])]
        if len(i):
            least = LINKED - 4 * spread((sizes[i] + sizes[i + gap]) / (1 + LINKED), LINKED)
            i = i[(slots[i] == slots[i + gap]).mean(axis=1) >= least]
            first = (bands[i] == bands[i + gap]).argmax(axis=1)  # by whole hashes, as single bytes also agree by chance
            i = i[bands[i, first] == keys[0, i]]
        if len(i):
            yield [pa.array(np.minimum(ids[i], ids[i + gap])), pa.array(np.maximum(ids[i], ids[i + gap]))]


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: int = 75) -> DataFrame:
    """For each document: ``id``, ``n_shingles``, ``component_id`` (the smallest id that links reach) and its ``set_hash``.

    Words are runs between white space, lower-cased in A-Z.  A text of one to four words has its whole
    sequence as only shingle; a null text or one without words has none and is linked with nothing.  Rows
    with a null id are left out, as no link can name them; repeated ids are one document in the grouping.
    ``threshold`` is the least similarity in hundredths, 75 or more, which is what the filters are made for.
    """
    if threshold < 100 * LINKED:
        raise ValueError("threshold must be 75 or more")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    sketches = saved(texts.mapInArrow(sketch, "id long, n_shingles long, set_a long, set_b long, bands array<long>, slots binary"))
    some = sketches.where("n_shingles > 0")
    classes = some.groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("rep"), F.first("bands").alias("bands"), F.first("slots").alias("slots"))

    in_bands = classes.select("rep", F.explode("bands").alias("bucket"))
    shared = in_bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = saved(in_bands.join(shared, "bucket").distinct())
    popular = members.groupBy("rep").agg(F.sum("members").alias("popularity"))
    hubs = members.join(popular, "rep").groupBy("bucket").agg(F.max(F.struct("popularity", -F.col("rep"))).alias("hub"))
    starred = (members.join(hubs.select("bucket", (-F.col("hub.col2")).alias("hub")), "bucket").where("rep <> hub")
               .select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b")).distinct())
    starred = saved(starred)
    links = saved(confirmed(starred, texts, threshold))
    labels = components(links)

    placed = members.join(labels.withColumnRenamed("node", "rep"), "rep", "left").withColumn("label", F.coalesce("label", "rep"))
    split = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("bucket")
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    blocks = (placed.join(split, "bucket").join(classes.select("rep", "n_shingles", "bands", "slots"), "rep")
              .withColumn("part", F.pmod(F.xxhash64("rep"), parts).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("bucket", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "rep", "label", "n_shingles", "part", "bands", "slots"))
    more = (blocks.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y")
            .mapInArrow(cross_pairs, "a long, b long").distinct().join(starred, ["a", "b"], "left_anti"))
    labels = components(links.unionByName(confirmed(saved(more), texts, threshold)))

    grouped = classes.join(labels.withColumnRenamed("node", "rep"), "rep", "left")
    grouped = grouped.select("set_a", "set_b", "n_shingles", F.coalesce("label", "rep").alias("component"))
    return (sketches.join(grouped, ["set_a", "set_b", "n_shingles"], "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"), F.col("set_a").alias("set_hash")))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: int = 75) -> DataFrame:
    """The documents with one left of each component, the one with the smallest id; columns stay as they are.

    Documents without words, and rows with a null id, all stay.  So do rows whose id names texts with different
    shingles, as one of them may be unique.
    """
    ids = near_groups(docs, id_column, text_column, threshold).groupBy("id").agg(
        F.min("component_id").alias("component_id"), F.min("set_hash").alias("low"), F.max("set_hash").alias("high"))
    gone = ids.where("id <> component_id and low = high").select("id")
    return packed(docs, id=F.col(id_column).cast("long")).join(gone, "id", "left_anti").select("row.*")
