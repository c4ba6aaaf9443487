import random
import re

import numpy as np
import pyarrow as pa
from rows import documents, sentence
from vaultweave.llm import minhash
from vaultweave.llm.components import components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
        if label == [label[x] for x in label]:
            break
    return [(len(s), x) for s, x in zip(sets, label)]


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "one two", "ONE two", "one two three", " \t", sentence(0, 5), sentence(0, 5)]
    for k in range(6):  # a base text, copies with a few changed words, and copies of copies
        base = sentence(1000 * k, 120).split()
        for _ in range(9):
            copy = list(base)
            for i in rng.sample(range(len(copy)), k):
                copy[i] = f"new{rng.random()}"
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.4 else base
    found = minhash.near_groups(documents(spark, texts)).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == dict(enumerate(brute_force(texts)))


def test_one_of_each_group_stays(spark):
    docs = documents(spark, [sentence(0, 50), sentence(0, 49), sentence(0, 50), sentence(900, 50), None, None]).withColumnRenamed("lang", "component_id")
    left = minhash.drop_near_copies(docs)
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [0, 3, 4, 5]
    assert minhash.near_groups(docs.limit(0)).count() == 0


def test_a_text_has_one_set_alone_and_among_others():
    texts = [sentence(0, 40), "one two", sentence(20, 40)]
    together, first = minhash.shingle_sets(pa.array(texts))
    for k, text in enumerate(texts):
        alone, ends = minhash.shingle_sets(pa.array([text]))
        assert alone.tolist() == together[first[k]:first[k + 1]].tolist() and ends.tolist() == [0, len(alone)]


def test_long_texts_are_linked_with_shorter_copies(spark):
    long = sentence(100_000, 140_000)
    short = long[:900_000].rsplit(" ", 1)[0]
    assert len(short) < minhash.TEXT_BYTES < len(long)
    docs = documents(spark, [sentence(0, 50), sentence(0, 49), short, long]).coalesce(1)
    assert {r["id"]: r["component_id"] for r in minhash.near_groups(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 2}


def test_a_pair_counts_in_the_first_bucket_it_shares():
    one = np.random.default_rng(6).integers(0, 256, minhash.SLOTS).astype(np.uint8)
    other = one.copy()
    other[3 * minhash.ROWS::minhash.ROWS] += 1  # bands 0 to 2 agree in one byte of each slot, band 0 by chance only
    bands = np.arange(2 * minhash.BANDS).reshape(2, -1) + 100
    bands[:, 1], bands[:, 2] = 7, 8
    for bucket, pairs in ((7, [[{"a": 3, "b": 5}]]), (8, [])):
        rows = pa.RecordBatch.from_pydict({"bucket": [bucket] * 2, "x": [0, 0], "y": [0, 0], "rep": [5, 3], "label": [5, 3], "n_shingles": [90, 100],
                                           "part": [0, 0], "bands": bands.tolist(), "slots": [one.tobytes(), other.tobytes()]})
        assert [b.to_pylist() for b in minhash.cross_pairs([rows])] == pairs


def test_signatures_estimate_similarity():
    values = np.random.default_rng(4).integers(0, 2**63, 1500).astype(np.uint64)
    sets = [np.sort(values[:1000]), np.sort(values[200:1200]), np.sort(values[1200:1203]), values[:0]]
    signature = minhash.superminhash(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 200)
    assert abs((signature[0] == signature[1]).mean() - 800 / 1200) < 0.12
    assert (signature[0] == signature[2]).mean() == 0
    assert (signature[2] < minhash.FULL).all() and (signature[3] == minhash.FULL).all()


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 2000), (3000, 2000), (3000, 4000)]
    random.Random(5).shuffle(links)
    found = components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert {r["node"]: r["label"] for r in found} == {**{i: 0 for i in range(1, 301)}, 2000: 1000, 3000: 1000, 4000: 1000}


def test_a_unique_text_that_shares_an_id_stays(spark):
    near, unique = sentence(0, 60), sentence(500, 60)
    docs = documents(spark, [near, f"{near} end", f"{near} stop"]).unionByName(documents(spark, [unique], first=1))
    left = sorted((r["doc_id"], r["text"]) for r in minhash.drop_near_copies(docs).collect())
    assert left == [(0, near), (1, f"{near} end"), (1, unique)]
