"""The whole corpus pipeline over planted documents: what it keeps is what plain rules keep."""

import os
import random

import numpy as np
import pytest
from rows import documents

import corpus_pipeline


def test_planted_documents_go_and_clean_ones_stay(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(12)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage = " ".join(f"q{k}" for k in range(12))
    texts, gone = [], set()
    for i in range(400):
        words = text(rng.randrange(40, 120))
        kind = i % 8
        if kind in (1, 5):  # an insult made up for the test
            words[3:5] = ["grobnik", "Grobnik"]
            gone.add(i)
        elif kind == 2:  # equal to the next document but for case, which stays as its id is larger
            gone.add(i)
        elif kind == 3:
            words = texts[-1].upper().split()
        elif kind == 4 and i % 16 == 4:  # one word more than the document before
            words = [*texts[-1].split(), "more"]
            gone.add(i)
        elif kind == 6:
            words.insert(9, passage)
            gone.add(i)
        texts.append(" ".join(words))
    texts += [None, ""]  # equal texts, of which the last stays
    gone.add(400)
    documents(spark, texts).withColumnRenamed("lang", "token_ids").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 8 in (1, 5))) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in kept) == [i for i in range(len(texts)) if i not in gone]
    assert all(r["text"] == texts[r["doc_id"]] for r in kept)
    assert all(len(np.frombuffer(r["token_ids"], "<u4")) >= len((r["text"] or "").split()) for r in kept)
