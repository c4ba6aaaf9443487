"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.session import shared_root


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the cluster's shared checkpoint folder, so a lost executor costs no recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def packed(docs: DataFrame, **columns) -> DataFrame:
    """The whole row as one struct ``row`` beside computed columns, so no column name can clash."""
    return docs.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in columns.items()])


def field(batch: pa.RecordBatch, column: int | str) -> pa.Array:
    """A column by its place, or by name a column of the documents packed in the first one."""
    return pc.struct_field(batch.column(0), column) if isinstance(column, str) else batch.column(column)


def slices(batches: Iterator[pa.RecordBatch], column: int | str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that a text or binary column holds about ``limit`` bytes in each; a longer text stands alone."""
    try:
        for batch in batches:
            ends = value_offsets(field(batch, column))[1:]
            start = 0
            while start < batch.num_rows:
                base = ends[start - 1] if start else 0
                stop = max(start + 1, int(ends.searchsorted(base + limit, side="right")))
                yield batch.slice(start, min(stop, start + 60_000) - start)
                start = min(stop, start + 60_000)
    finally:
        release_memory()


def release_memory() -> None:
    """Gives the system back what freed arrays took, as Spark keeps idle Python workers for later stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def value_offsets(column: pa.Array):
    """Offsets of a string column's values, from 0; nulls count as empty."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
