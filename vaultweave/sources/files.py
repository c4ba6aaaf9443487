"""Delivered files read from storage, one folder per delivery, many tasks per file.

Files sit at ``<base>/<file_id>/<file_name>``; the folder name is the delivery
id that links a file to its row in the delivery manifest.  Files are selected
by a search expression over the file name (Hadoop glob: ``*`` any run of
characters, ``?`` one character, ``[..]`` one of a set, matched against the
whole name, case-sensitive), so files that do not match are never opened.

Spark cuts large files into byte ranges, and each range is read by a task of its
own.  A line's number is its place within its range plus the lines of the ranges
before it.  The lines are written to the shared work folder in between, so that
both counts stand on the same ranges even if the cluster changes meanwhile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.session import new_run_dir

# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def file_id_of(path: Column) -> Column:
    """The delivery id of a file: the name of its folder."""
    return F.regexp_extract(path, r"/([0-9]+)/[^/]+$", 1).cast("bigint")


def _listed(reader, base: str, pattern: str) -> DataFrame:
    found = reader.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(base)
    return found.select(file_id_of(F.col("path")).alias("file_id"), F.regexp_extract("path", r"/([^/]+)$", 1).alias("file_name"), "path")


def list_files(spark: SparkSession, base: str, pattern: str) -> DataFrame:
    """Every file under ``base`` whose name matches ``pattern``: (file_id, file_name, path).  No file is opened."""
    return _listed(spark.read, base, pattern)


def stream_files(spark: SparkSession, base: str, pattern: str, max_files: int | None = None) -> DataFrame:
    """New files under ``base`` matching ``pattern``, as a stream of (file_id, file_name, path)."""
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA)
    return _listed(reader.option("maxFilesPerTrigger", max_files) if max_files else reader, base, pattern)


def read_lines(spark: SparkSession, base: str | Sequence[str], pattern: str = "*") -> DataFrame:
    """The physical lines of files as (file_id, line_no, raw): bytes between line feeds, numbered from 1.

    ``base`` is a folder, of which files matching ``pattern`` are read, or the paths of single files.  An
    empty piece after a file's last line feed is no line.
    """
    text = (spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
            .text(base if isinstance(base, str) else list(base)))
    pieces = text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("range"),
                         F.monotonically_increasing_id().alias("n"), F.col("value").cast("binary").alias("raw"))
    stored = f"{new_run_dir(spark, 'lines')}/lines"
    pieces.write.parquet(stored)
    pieces = spark.read.parquet(stored)
    earlier = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = pieces.groupBy("path", "range").agg(F.min("n").alias("first"), F.count("*").alias("lines")).select(
        "path", "range", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return pieces.join(ranges, ["path", "range"]).select(file_id_of(F.col("path")).alias("file_id"), (F.col("n") + F.col("shift")).alias("line_no"), "raw")
