import math
import random

import numpy as np
from pyspark.sql import functions as F
from vaultweave.llm import negatives


def brute_force(rows, every=100):
    usable = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows
              if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        scored = sorted((-dot(vector, v), i, l) for i, l, v in usable)
        for p_score, p_id, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fits = [(i, -s) for s, i, l in scored if l != label and 30 * -p_score <= 100 * -s <= 90 * -p_score][:10]
            out += [(anchor, p_id, k + 1, i, -p_score, s) for k, (i, s) in enumerate(fits)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    near = lambda c: [float(np.float32(c[k] + rng.gauss(0, 0.4))) for k in range(7)]
    centres = [[rng.gauss(0, 0.5) for _ in range(7)] for _ in range(4)]
    rows = [(i, i % 4, near(centres[rng.randrange(4)])) for i in range(700)]
    rows[10:60] = [(i, i % 4, rows[0][2]) for i in range(10, 60)]  # ties
    rows += [(1000, None, rows[0][2]), (1001, 1, None), (1100, 1, []), (1003, 1, [0.1, None]), (1004, 1, [float("nan")] * 7), (1005, 0, [float("inf")] * 7),
             (1200, 9, rows[3][2]), (None, 1, rows[0][2]), (1006, 0, [1.0, 2.0])]
    want = brute_force(rows)
    assert len(want) > 100
    for block in (32 << 20, 2500):  # one broadcast, and several
        monkeypatch.setattr(negatives, "BLOCK_BYTES", block)
        found = negatives.hard_negatives(table(spark, rows).withColumn("rank", F.lit("odd")).repartition(5), F.col("vec_id") % 100 == 0)
        assert sorted(tuple(r) for r in found.collect()) == want


def test_strassen_is_exact_up_to_64_bits():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-2**28, 2**28, (97, 45)), rng.integers(-2**28, 2**28, (45, 130))
    for leaf in (2, 32, 200):
        assert (negatives.strassen(a, b, leaf) == a.astype(object) @ b.astype(object)).all()


def test_without_anchors(spark):
    for rows in ([], [(1, 1, [0.5])]):
        found = negatives.hard_negatives(table(spark, rows), F.col("vec_id") % 100 == 0)
        assert found.count() == 0 and found.columns[:3] == ["anchor_id", "positive_id", "rank"]
