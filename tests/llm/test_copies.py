import hashlib
import random

from rows import documents
from vaultweave.llm.copies import RadixTrie, copy_groups, drop_copies, mark_copies

TEXTS = ["Same text", "same TEXT", "", None, "É", "é", "a", "ab", "abc", "x" * 300_000, "X" * 300_000, "x" * 299_999 + "y", "same text "]


def expected(rows):
    low = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = {}
    for key, text in rows:
        groups.setdefault(low(text), []).append(key)
    return {key: (max(groups[low(t)]), len(groups[low(t)]), hashlib.sha256(low(t).encode()).hexdigest()) for key, t in rows}


def test_groups_equal_brute_force(spark):
    rows = list(enumerate(TEXTS * 3))
    found = mark_copies(documents(spark, TEXTS * 3).repartition(5)).collect()
    assert {r["id"]: (r["best"], r["copies"], r["digest"]) for r in found} == expected(rows)
    assert len(found) == len(rows)


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, TEXTS * 2)
    docs = docs.unionByName(docs).withColumnsRenamed({"lang": "digest", "source": "copies"})  # repeated rows, clashing names
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({v[0] for v in expected(list(enumerate(TEXTS * 2))).values()})
    assert drop_copies(docs.limit(0)).count() == 0


def test_null_ids_lose(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "A"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert {(r["best"], r["copies"]) for r in copy_groups(docs).collect()} == {(3, 2), (None, 2)}
    assert drop_copies(docs).count() == 2


def test_trie_with_spilled_subtrees_keeps_every_text():
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(0, 14))) + b"c" * rng.randrange(3) for _ in range(4000)]
    trie, counts = RadixTrie(budget=20_000), {}
    for i, text in enumerate(texts):
        trie.add(text, ["", i, 1, 1])
        counts[text] = (i, counts.get(text, (0, 0))[1] + 1)
    found = list(trie.results())
    assert {text: (entry[1], entry[3]) for text, entry in found} == counts
    assert len(found) == len(counts)
