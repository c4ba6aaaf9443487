"""Text-heavy tables exchanged as CSV files: a lossless write and typed read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultweave.session import new_run_dir, prepare
from vaultweave.sources.csv_files import read_csv, write_csv
from vaultweave.sources.tables import read_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def csv_roundtrip(spark: SparkSession, df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write ``df`` as CSV under ``path`` and read it back with ``schema``."""
    write_csv(df, path)
    return read_csv(spark, path, schema)


def documents_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table written to CSV files and read back with declared types, values intact."""
    prepare(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    return csv_roundtrip(spark, docs, f"{new_run_dir(spark, 'documents_csv')}/documents", DOCUMENT_SCHEMA)
