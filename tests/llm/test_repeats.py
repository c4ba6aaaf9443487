import random

import pytest
from rows import documents

from vaultweave.llm import repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for i, text in enumerate(data):
        for s in range(len(text) - length + 1):
            seen.setdefault(text[s:s + length], []).append((i, s))
    gone = [set() for _ in texts]
    for places in seen.values():
        if len(places) > 1:
            for i, s in places:
                gone[i].update(range(s, s + length))
    return [(len(t), bytes(b for k, b in enumerate(t) if k not in g), sum(k - 1 not in g for k in g)) for t, g in zip(data, gone)]


def invented(rng):
    noise = lambda n: "".join(rng.choices("abcdefghij é", k=n))
    passage, long_text = noise(300), noise(1500)
    texts = [noise(200) + passage + noise(50), passage[:230] + noise(90), noise(70) + passage[40:260], long_text, long_text, "x" + long_text[:-1] + "y"]
    texts += ["ab" * 400, "b" * 199, "c" * 200, "c" * 200, "d" * 201, noise(199), None, "", noise(100) + "ab" * 130]
    for _ in range(30):  # copies with a few changed places
        copy = list(long_text)
        for k in rng.sample(range(len(copy)), 5):
            copy[k] = "Z"
        texts.append("".join(copy)[rng.randrange(300):])
    return texts


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 3])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "SHARD", 3000)  # several transforms to merge
    texts = invented(random.Random(7))
    docs = documents(spark, texts).withColumnRenamed("lang", "kept")
    found = repeats.cut_repeats(docs).collect()
    assert len(found) == len(texts)
    assert {r["row"]["doc_id"]: (r["n_bytes"], bytes(r["kept"]), len(r["spans"])) for r in found} == dict(enumerate(brute_force(texts, 200)))
    assert repeats.cut_repeats(docs.limit(0)).count() == 0


def test_merged_transforms_find_what_single_texts_share():
    rng = random.Random(8)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(40, 90))) for _ in range(40)]
    shards = [repeats.Shard(texts[k:k + 10], 2) for k in range(0, 40, 10)]
    starts = [(i, s) for i, t in enumerate(texts) for s in range(len(t) - 15)]
    strings = [texts[i][s:s + 16] for i, s in starts]
    want = sorted(p for p, x in zip(starts, strings) if strings.count(x) > 1)
    got = []
    for k, (shard, found) in enumerate(zip(shards, repeats.repeated_starts(shards, 2))):
        for p in found:
            i = int((shard.first <= p).sum()) - 1
            got.append((10 * k + i, int(p - shard.first[i])))
    assert sorted(got) == want
