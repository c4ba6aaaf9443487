"""Every corpus job over small invented tables, against plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
from rows import documents

from vaultweave.llm import jobs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
sha = lambda data: hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
ITEMS = {3: " ".join(f"q{k}" for k in range(14)), 11: "Short Item", 20: "", 21: None, 30: " ".join(f"q{k}" for k in range(4, 15))}
URLS = {1: "http://a.com/x?y", 2: "https://WWW.example.com/en/1", 3: "http://example.com/en/", 4: "http://b.example.com/en/x#y", 5: "http://q.net/es/2",
        6: "http://q.net/de/2", 7: "no address", 8: None, 9: "http://notexample.org", 10: "http://sub.www.example.com/en/?q", 11: "http://z.net/fr/"}


def made_up_texts():
    rng = random.Random(11)
    text = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    long_text, passage = text(150), text(60)
    near = long_text.split()
    near[70] = "changed"
    texts = [long_text, long_text.upper(), " ".join(near), f"{text(30)} {passage} {text(9)}", f"{text(8)}\n{passage}", f"{text(20)} {ITEMS[3]} {text(5)}",
             f"x, {' '.join(f'q{k}' for k in range(2, 13))}!", "a short ITEM here", "short item", None, "", "one", "One", "é Ü ñ É", text(4), text(5)]
    return texts + [text(rng.randrange(1, 90)) for _ in range(24)]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, TEXTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(len(TEXTS))], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(i, u, f"<nav>menu</nav><article><p>Text {i}</article>") for i, u in URLS.items()], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def by_id(df, *columns):
    rows = df.select(df.columns[0], *columns).collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: tuple(r)[1:] for r in rows}


def test_exact_copies(spark, folder):
    plain = [(t or "").translate(LOWER) for t in TEXTS]
    last = {t: i for i, t in enumerate(plain)}
    want = {i: (last[t], plain.count(t), last[t] == i, sha(t)) for i, t in enumerate(plain)}
    assert by_id(jobs.exact_copies(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == want


def test_near_copies(spark, folder):
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) for t in TEXTS]
    sets = [{tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set() for w in words]
    group = list(range(len(sets)))
    for _ in sets:  # labels move along links until nothing changes
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert group[1] == group[2] == 0
    assert by_id(jobs.near_copies(spark, folder), "n_shingles", "component_id", "kept") == {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}


def leaks_of(text):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    found, hit, items = words(text), set(), set()
    for item, passage in ITEMS.items():
        passage = words(passage)
        size = min(10, len(passage))
        windows = {tuple(passage[k:k + size]) for k in range(len(passage) - size + 1)} if size else set()
        for k in range(len(found)):
            if tuple(found[k:k + size]) in windows:
                hit.update(range(k, k + size))
                items.add(str(item))
    return len(found), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)


def test_benchmark_leaks(spark, folder):
    want = {i: leaks_of(t) for i, t in enumerate(TEXTS)}
    assert sum(w[4] for w in want.values()) == 4
    assert by_id(jobs.benchmark_leaks(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_repeated_passages(spark, folder):
    data = [(t or "").encode() for t in TEXTS]
    starts = Counter(t[k:k + 200] for t in data for k in range(len(t) - 199))
    want = {}
    for i, t in enumerate(data):
        gone = {p for k in range(len(t) - 199) if starts[t[k:k + 200]] > 1 for p in range(k, k + 200)}
        want[i] = len(t), len(gone), sum(p - 1 not in gone for p in gone), sha(bytes(b for p, b in enumerate(t) if p not in gone))
    assert sum(w[1] > 0 for w in want.values()) >= 4
    assert by_id(jobs.repeated_passages(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_byte_shards(spark, folder):
    rows = by_id(jobs.byte_shards(spark, folder), "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    assert {i: r[:3] for i, r in rows.items()} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "bytes") for i, t in enumerate(TEXTS)}
    slots = {}
    for _, _, _, shard, slot, grown in rows.values():
        slots.setdefault(shard, []).append(slot)
        assert grown is None
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_url_verdicts(spark, folder):
    want = {1: ("a.com", "/x", "com/"), 2: ("www.example.com", "/en/1", "www.example.com/en/"), 3: ("example.com", "/en/", "example.com/en/"),
            4: ("b.example.com", "/en/x", "example.com/en/"), 5: ("q.net", "/es/2", "net/es/"), 6: ("q.net", "/de/2", None), 7: ("", "", None), 8: ("", "", None),
            9: ("notexample.org", "", None), 10: ("sub.www.example.com", "/en/", "www.example.com/en/"), 11: ("z.net", "/fr/", "net/fr/")}
    found = by_id(jobs.url_verdicts(spark, folder), "host", "path", "rule", "verdict")
    assert {i: r[:3] for i, r in found.items()} == want
    assert all(r[3] == jobs.URL_RULES.get(r[2], r[3]) and r[3] in ("allow", "block") for r in found.values())


def test_toxicity_and_backoff_scores(spark, folder):
    scores = by_id(jobs.toxicity_scores(spark, folder), "held_out", "score", "predicted")
    assert {i: r[0] for i, r in scores.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(TEXTS))}
    assert all(0 <= s <= 1 and p == (s >= 0.5) for _, s, p in scores.values())
    assert set(by_id(jobs.backoff_scores(spark, folder))) == set(range(len(TEXTS)))


def test_page_texts(spark, folder):
    assert by_id(jobs.page_texts(spark, folder), "url", "text", "n_chars") == {i: (u, f"Text {i}", len(f"Text {i}")) for i, u in URLS.items()}


def test_token_digests(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    own, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), {}
    for i, t in enumerate(TEXTS):
        ids = own.encode(t or "", add_special_tokens=False).ids
        want[i] = len(ids), sha(b"".join(k.to_bytes(4, "little") for k in ids)), sha(own.decode(ids, skip_special_tokens=False))
    assert by_id(jobs.token_digests(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == want
