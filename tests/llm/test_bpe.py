import os

import numpy as np
import pytest
from rows import documents

from vaultweave.llm import bpe

TEXTS = ["Hello WORLD, it's   we'll'd!", "", None, "aaaaaaaaa aaaa", "naïve café café ÉÈ Σίσυφος ΣΑΣ İstanbul ß ﬁ", "a<|endoftext|>b <|startoftext|>",
         "1234 5⅔ ٣ 你好，世界 🎉🎉‍", "\x1c\x00\x85  x　y", "x" * 5000, "the " * 20_000, "«»…—''s 's"]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_ids_and_text_equal_the_tokenizers_library(spark, path):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(path)
    docs = documents(spark, TEXTS).withColumnRenamed("lang", "ids")
    found = bpe.decode(bpe.encode(docs, path).select("row.doc_id", "ids"), path).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        want = own.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        assert r["decoded"] == own.decode(want, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), path).count() == 0
