import random
import re

from rows import documents
from vaultweave.llm import leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
low = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")


def brute_force(text, items, size=10):
    words, hit, names = WORD.findall(low(text)), set(), set()
    for name, item in items:
        want = WORD.findall(low(item))
        n = min(size, len(want))
        for passage in {tuple(want[i:i + n]) for i in range(len(want) - n + 1)} if want else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) == passage:
                    hit.update(range(i, i + n))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def test_hits_equal_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    words = ["the", "cat", "Élan", "über", "a1", "x"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([2, 5, 11, 14])))) for i in range(12)] + [(12, None), (13, "..."), (14, ""), (3, "the the the")]
    texts = [", ".join(rng.choices(words, k=60)) for _ in range(60)] + [None, "", "the", items[5][1].upper(), "-" + items[7][1] + " "]
    texts += [" ".join(rng.choices(words, k=20_000))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (64 << 20, 60):  # one broadcast, and several blocks of items
        monkeypatch.setattr(leaks, "BROADCAST_BYTES", limit)
        found = leaks.find_leaks(documents(spark, texts), benchmark).collect()
        assert len(found) == len(texts)
        for r in found:
            got = r["n_words"], sum(h["last"] - h["first"] for h in r["hits"]), r["items"]
            assert got == brute_force(texts[r["row"]["doc_id"]], items)


def test_cut_keeps_the_rest(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = documents(spark, [f"Éa {passage}, b", f"{passage} c {passage}", "clean", None]).withColumnRenamed("lang", "items")
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    assert [r["text"] for r in leaks.cut_leaks(docs, benchmark).orderBy("doc_id").collect()] == ["Éa , b", " c ", "clean", None]
    kept = leaks.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.orderBy("doc_id").collect()] == [2, 3]
    assert leaks.drop_leaks(docs, benchmark.limit(0)).count() == 4
