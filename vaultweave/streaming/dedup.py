"""Streaming deduplication that does not depend on how the stream is cut into batches.

Each micro-batch is compared with the rows its sink already holds, so a row that
arrives late, out of order, after a restart or in a replayed batch is neither lost
nor written twice.  The watermark's length bounds how far apart copies may lie, and
with it the part of the sink that a batch is compared with; no row is dropped for
being older than the watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def windowed_keys(stream: DataFrame, time_col: str, keys: Sequence[str], width: str = "15 seconds") -> DataFrame:
    """The tumbling window and the keys of each row: window_start, window_end, ``keys``.

    Windows are aligned to the epoch, start inclusive and end exclusive.
    """
    w = F.window(F.col(time_col), width)
    return stream.select(w.start.alias("window_start"), w.end.alias("window_end"), *keys)


def unseen(batch: DataFrame, stored: DataFrame, keys: Sequence[str], time_col: str, delay: str) -> DataFrame:
    """One row per key of ``batch`` that ``stored`` does not hold; null keys equal each other.

    Copies lie at most ``delay`` apart in ``time_col``, so only that stretch of
    ``stored`` is read.  Rows without a time may match any row, and then all of it is.
    """
    t = F.col(time_col).cast("timestamp")
    lo, hi, untimed = batch.agg(F.unix_micros(F.min(t)), F.unix_micros(F.max(t)), F.count_if(t.isNull())).first()
    if lo is not None and not untimed:
        span = F.expr(f"INTERVAL {delay}")
        near = t.between(F.timestamp_micros(F.lit(lo)) - span, F.timestamp_micros(F.lit(hi)) + span)
        stored = stored.where(near | t.isNull())
    one = batch.dropDuplicates(list(keys)).alias("b")
    held = stored.select(*keys).alias("s")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"b.{k}").eqNullSafe(F.col(f"s.{k}"))
    return one.join(held, same, "left_anti")


def run_distinct(stream: DataFrame, keys: Sequence[str], time_col: str, delay: str, sink: str, checkpoint: str) -> None:
    """Write one row per key of all available input to a Parquet folder, then stop.

    A restart resumes from ``checkpoint``; ``delay`` is the watermark on ``time_col``.
    """
    stream.sparkSession.createDataFrame([], stream.schema).write.mode("ignore").parquet(sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            stored = batch.sparkSession.read.schema(stream.schema).parquet(sink)
            unseen(batch, stored, keys, time_col, delay).write.mode("append").parquet(sink)
        finally:
            batch.unpersist()

    run_batches(stream.withWatermark(time_col, delay), write, checkpoint)


def run_batches(frame: DataFrame, handler, checkpoint: str) -> None:
    """Process all available input, handing each micro-batch to ``handler(batch_df, batch_id)``."""
    q = (frame.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_stream_table(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet folder, or a single Parquet file, read as a stream.

    The file stream source watches folders, so a single file is read as its
    folder filtered to that file name.
    """
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if _is_folder(spark, path):
        return r.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return r.option("pathGlobFilter", name).parquet(folder or ".")
