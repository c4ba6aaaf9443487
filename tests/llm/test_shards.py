import zlib
from collections import defaultdict

from rows import documents

from vaultweave.llm.shards import size_shards


def test_shards_hold_equal_bytes_and_gapless_slots(spark):
    texts = ["copy " * 20] * 300 + [f"text {i} é" * (i % 40) for i in range(600)] + [None, ""]
    found = size_shards(documents(spark, texts).withColumnRenamed("lang", "size"), 4).collect()
    assert len(found) == len(texts)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        data = (texts[r["id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in found)


def test_odd_tables(spark):
    assert size_shards(documents(spark, ["a"]).limit(0)).count() == 0
    same = spark.createDataFrame([(None, "a"), (None, "a"), (1, None)], "doc_id long, text string")
    assert size_shards(same, 2).count() == 3
