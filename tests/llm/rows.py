"""Small invented documents with odd rows, shared by the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0):
    """Documents with running ids over the given texts."""
    return spark.createDataFrame([(first + i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def sentence(start, n):
    return " ".join(f"w{start + i}" for i in range(n))
