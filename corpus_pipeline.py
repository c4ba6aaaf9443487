"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with their columns as they
were; the last adds their token ids (packed little-endian unsigned 32-bit integers).

Null texts count as empty ones.  An empty text is clean, and holds no benchmark passage and no near copy; of
several empty texts, as of all equal ones, the row with the largest id stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vaultweave.llm import bpe, copies, leaks, minhash, toxicity
from vaultweave.session import new_run_dir
from vaultweave.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a lexicon learned from the labels finds toxic."""
    lexicon = toxicity.learn(docs, read_table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, lexicon)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return minhash.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    return leaks.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def with_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids of each document's text as ``token_ids``, in place of any such column; a null text has none."""
    encoded = bpe.encode(docs.drop("token_ids"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("row.*", encoded["ids"].alias("token_ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("token ids", with_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; each result is written as Parquet and read again."""
    docs, work = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
