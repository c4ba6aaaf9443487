"""Delimited text files written and read back without loss.

Spark's CSV defaults are lossy for free text: the writer escapes quotes with a
backslash and trims leading and trailing blanks, and the reader turns both the
empty field and the quoted empty string into null.  The options below keep
every value as it was:

* quotes inside a cell are doubled (RFC 4180), cells holding the separator,
  quotes or line breaks are quoted, and no blank is trimmed;
* a null is written as an empty unquoted field, an empty string as ``""``;
* on reading, the empty unquoted field is mapped to the NUL character and that
  to null, while ``""`` stays the empty string.  (A cell whose whole text is a
  single NUL character therefore reads back as null.)

Files are read with ``multiLine`` so quoted line breaks survive; each file is
then parsed by one task, so large tables should be written as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\u0000"


def write_options(sep: str = ",") -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
        "encoding": "UTF-8",
    }


def read_options(sep: str = ",") -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": NULL_MARK,
        "mode": "FAILFAST",
        "encoding": "UTF-8",
        "enforceSchema": "false",
    }


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header line under ``path``."""
    df.write.mode(mode).options(**write_options(sep)).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """Read CSV files with a header; columns are matched by name, whatever their order, and cast to ``schema``."""
    fields = T.StructType.fromDDL(schema).fields if isinstance(schema, str) else schema.fields
    text = spark.read.options(**read_options(sep)).csv(path)
    return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in fields])
