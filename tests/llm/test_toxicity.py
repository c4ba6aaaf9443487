import random

from rows import documents
from vaultweave.llm import toxicity


def made_up_corpus(spark, n=600):
    """Invented filler; every fourth document holds two invented insults, some of them disguised."""
    rng = random.Random(6)
    filler = [f"{a}{b}" for a in ("mer", "sol", "tan", "vik") for b in ("ona", "ari", "ul", "est", "ed")]
    texts, labels = [], []
    for i in range(n):
        words = rng.choices(filler, k=rng.randrange(5, 80))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grobnik", "GROBNIK", "gr0bnik", "grоbnik"])
            words[0] = f"zlurp{rng.choice(filler)}"
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    return documents(spark, [*texts, None, ""]), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_documents_are_told_apart(spark):
    docs, labels = made_up_corpus(spark)
    lexicon = toxicity.learn(docs, labels.where("doc_id % 5 <> 0"))
    scored = {r["id"]: r["score"] for r in toxicity.score(docs, lexicon).select("row.doc_id", "score").toDF("id", "score").collect()}
    held = [i for i in range(600) if i % 5 == 0]
    assert len(scored) == 602 and all(0 <= s <= 1 for s in scored.values())
    assert sum((scored[i] >= 0.5) == (i % 4 == 0) for i in held) / len(held) > 0.97
    assert scored[600] == scored[601] < 0.5
    kept = toxicity.drop_toxic(docs.withColumnRenamed("lang", "score"), lexicon)
    assert "score" in kept.columns and kept.count() < 480


def test_harmless_phrases_cancel_matches():
    lexicon = toxicity.Lexicon({" trash ": 5.0})
    assert lexicon.score("take out the trash can now") < 0.5 < lexicon.score("you TR4SH")


def test_without_labels_nothing_is_toxic(spark):
    docs, labels = made_up_corpus(spark, 20)
    lexicon = toxicity.learn(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, lexicon).count() == docs.count()
