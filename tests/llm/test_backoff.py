import math
import random
from collections import Counter

from rows import documents

from vaultweave.llm import backoff


def brute_force(texts, order):
    words = [(t or "").lower().replace(",", " ").split() for t in texts]
    grams = lambda w: Counter(tuple(w[i - n + 1:i + 1]) for n in range(1, order + 1) for i in range(n - 1, len(w)))
    every, total, scores = sum((grams(w) for w in words), Counter()), sum(map(len, words)), []
    for w in words:
        other, score = every - grams(w), 0.0
        for i in range(len(w)):
            longest = min(order, i + 1)
            for n in range(longest, 0, -1):
                gram = tuple(w[i - n + 1:i + 1])
                if other[gram]:
                    score += math.log(other[gram] / (other[gram[:-1]] if n > 1 else max(total - len(w), 1)) * 0.4 ** (longest - n))
                    break
            else:
                score += math.log(0.4 ** (longest - 1) / (max(total - len(w), 1) + 1))
        scores.append((len(w), score))
    return scores


def test_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(backoff, "CHUNK_BYTES", 700)
    monkeypatch.setattr(backoff, "PART_BYTES", 900)
    rng = random.Random(9)
    texts = [", ".join(rng.choices(["a", "B", "ç", "dd", "e1", *map(str, range(40))], k=rng.randrange(1, 60))) for _ in range(60)]
    texts += [texts[0], None, "", ", ", "once", "a " * 3000]
    for order in (1, 3):
        found = backoff.backoff_scores(documents(spark, texts), order).collect()
        assert len(found) == len(texts)
        want = brute_force(texts, order)
        for r in found:
            assert r["n_words"] == want[r["id"]][0] and math.isclose(r["log_score"], want[r["id"]][1], rel_tol=1e-9, abs_tol=1e-9)
            assert (r["perplexity"] is None) == (r["n_words"] == 0)
    assert backoff.backoff_scores(documents(spark, texts).limit(0)).count() == 0
