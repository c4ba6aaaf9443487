"""Jobs over the corpus tables: each takes ``(spark, folder)`` and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm import backoff, bpe, copies, extract, leaks, minhash, repeats, shards, toxicity, urls
from vaultweave.sources.tables import read_table

HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which document of its group of equal texts stays."""
    marked = copies.mark_copies(read_table(spark, folder, "documents"))
    return marked.select(F.col("id").alias("doc_id"), F.col("best").alias("keep_id"), F.col("copies").alias("group_size"),
                         F.col("id").eqNullSafe(F.col("best")).alias("kept"), F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the group of near-duplicates it belongs to."""
    groups = minhash.near_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words benchmark passages cover, and which items they come from."""
    found = leaks.find_leaks(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    hit = F.expr("aggregate(hits, 0L, (n, h) -> n + h.last - h.first)")
    return found.select("row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text they decode to."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer).select("row.doc_id", "ids")
    return bpe.decode(ids, tokenizer).select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                                             F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out fifth of the labels."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    lexicon = toxicity.learn(docs, labels.where(f"not ({HELD_OUT})"))
    return toxicity.score(docs, lexicon).select("row.doc_id", F.expr(HELD_OUT.replace("doc_id", "row.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = shards.size_shards(read_table(spark, folder, "documents"), 16)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
                         F.lit(None).cast("int").alias("grown_shard"))


# Hosts and paths whose pages the corpus takes or refuses outright.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address lets it into the corpus, by rule or by lexical features."""
    return urls.judge(read_table(spark, folder, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return backoff.backoff_scores(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, what passages of 200 bytes and more that repeat anywhere take from it."""
    cut = repeats.cut_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), 200)
    return cut.select("row.doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without what surrounds it."""
    found = extract.extracted(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
