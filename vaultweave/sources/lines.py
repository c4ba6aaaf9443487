"""Delimited files held as raw lines: decode, skip preambles, rebuild records, split cells.

Input is one row per physical line ``(file_id, line_no, raw bytes)`` plus one row
per file with its dialect (code page, separator, preamble length).  Everything
is distributed over lines, never over whole files, so one huge file is spread
over many tasks:

* each line passes the quote state on, flips it or sets it; these effects are combined
  in buckets of line numbers, and one row per bucket carries the state across borders;
* a record is the run of lines from a line that starts outside quotes to the next
  such line; only those few lines are grouped together;
* cells are split by one regular expression with possessive quantifiers, so very
  long quoted cells cannot exhaust the regex engine's stack.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_BUCKET = 4096


def normalise_codepage(cp: Column) -> Column:
    """'UTF_8', 'utf-8', 'Utf8' mean UTF-8; ISO-8859-1 / Latin-1 spellings mean Latin-1."""
    k = F.upper(F.regexp_replace(cp, r"[-_ ]", ""))
    return (F.when(k.isin("UTF8"), F.lit("UTF-8"))
            .when(k.isin("ISO88591", "LATIN1", "L1"), F.lit("ISO-8859-1"))
            .otherwise(cp))


def decode_text(raw: Column, codepage: Column) -> Column:
    """Bytes to text in the given code page (null: UTF-8); undecodable UTF-8 becomes U+FFFD, an unknown page is an error."""
    cp = normalise_codepage(codepage)
    return (F.when(cp == "ISO-8859-1", F.decode(raw, "ISO-8859-1"))
            .when(cp.isNull() | (cp == "UTF-8"), F.make_valid_utf8(raw.cast("string")))
            .otherwise(F.raise_error(F.concat(F.lit("unknown code page "), codepage)).cast("string")))


def decode_lines(lines: DataFrame, files: DataFrame, file_id: str = "file_id", codepage: str = "codepage") -> DataFrame:
    """One row per line: (file_id, line_no, text).

    The line is decoded from its file's code page; a byte order mark at the start
    of line 1 and one carriage return at the end of the line are removed.
    Nothing else changes.
    """
    joined = lines.join(files.select(file_id, codepage), file_id)
    text = decode_text(F.col("raw"), F.col(codepage))
    return joined.select(file_id, "line_no", clean_line(text, F.col("line_no")).alias("text"))


def clean_line(text: Column, line_no: Column) -> Column:
    """A decoded line without the byte order mark of line 1 and without one final carriage return."""
    text = F.when(line_no == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def skip_preamble(lines: DataFrame, files: DataFrame, file_id: str = "file_id", skip: str = "skip_first_rows") -> DataFrame:
    """Drop each file's lines numbered up to its declared preamble length."""
    n = F.coalesce(F.trim(F.col(skip)).try_cast("bigint"), F.lit(0))
    sel = lines.join(files.select(file_id, n.alias("_skip")), file_id)
    return sel.where(F.col("line_no") > F.col("_skip")).select(*lines.columns)


def _separator(sep: Column) -> tuple[Column, Column]:
    """Regexes for the separator and for a run of other characters."""
    literal = F.concat(F.lit(r"\Q"), sep, F.lit(r"\E"))
    return literal, F.concat(F.lit("[^"), literal, F.lit("]*+"))


def _cell_pattern(sep: Column) -> Column:
    """Regex for one cell preceded by the separator: quoted (with doubled quotes) or bare."""
    literal, others = _separator(sep)
    return F.concat(literal, F.lit(r'("(?:[^"]++|"")*+(?:"'), others, F.lit(r"|\z)|"), others, F.lit(")"))


def ends_in_quotes(text: Column, sep: Column) -> Column:
    """Whether a quoted cell is still open where ``text`` ends.

    Only a quote at the start of a cell opens it, and the next single quote closes it; other quotes are text.
    """
    literal, others = _separator(sep)
    whole_cells = F.concat(F.lit(r'\A(?:(?:"(?:[^"]++|"")*+"'), others, F.lit(r'|(?!")'), others, F.lit(")"), literal, F.lit(")*+"))
    return F.regexp_count(text, F.concat(whole_cells, F.lit(r'"(?:[^"]++|"")*+\z'))) > 0


def split_cells(text: Column, sep: Column) -> Column:
    """Array of raw cells of one record (quotes still on)."""
    return F.regexp_extract_all(F.concat(sep, text), _cell_pattern(sep), 1)


def unquote(cell: Column) -> Column:
    """Cell text: outer quotes removed and doubled quotes made single, then what follows the quotes; empty is null."""
    parts = r'(?s)\A"((?:[^"]++|"")*+)(?:"(.*))?\z'
    inner = F.replace(F.regexp_extract(cell, parts, 1), F.lit('""'), F.lit('"'))
    ends_at_next_quote = F.locate('"', cell, 2) == F.length(cell)  # most quoted cells, which need no regular expression
    return (F.when(cell.isin("", '"', '""'), F.lit(None)).when(~cell.startswith('"'), cell)
            .when(ends_at_next_quote, F.substring(cell, F.lit(2), F.length(cell) - 2))
            .otherwise(F.concat(inner, F.regexp_extract(cell, parts, 2))))


def assemble_records(text_lines: DataFrame, header_line: Column, sep: Column, file_id: str = "file_id") -> DataFrame:
    """Group data lines into records: (file_id, line_no of first line, record text, n_lines).

    ``text_lines`` holds (file_id, line_no, text) after the preamble; lines for
    which ``header_line`` is true are headers and not data.  A line starts a record
    when it begins outside quotes; blank lines outside quotes are not records.
    Lines of one record are joined by LF.
    """
    text = F.col("text")
    quoted = text.contains('"')
    inside_after = F.when(quoted & ends_in_quotes(text, sep), 1).otherwise(0)  # if the line begins outside quotes
    still_inside = F.when(quoted & ~ends_in_quotes(F.concat(F.lit('"'), text), sep), 0).otherwise(2)  # if it begins inside
    lines = text_lines.where(~header_line).select(
        file_id, "line_no", "text", F.floor(F.col("line_no") / LINE_BUCKET).alias("_bucket"),
        (inside_after + still_inside).alias("_effect"))  # 0: outside after it, 1: flips, 2: stays as it was, 3: inside after it
    # Buckets and records both need the texts from here on, so Spark decodes, judges and deals out the lines once for both.
    lines = lines.repartition(file_id, "_bucket").withColumn("_blank", F.trim(text) == "")

    # The state before a line is the last one set plus the flips since, modulo 2.  ``_set`` keeps that sum
    # without its flips, behind the number of the line, so that a maximum finds the last.
    here = Window.partitionBy(file_id, "_bucket").orderBy("line_no")
    before = here.rowsBetween(Window.unboundedPreceding, -1)
    flip = F.when(F.col("_effect") == 1, 1)
    lines = lines.withColumn("_flips", F.count(flip).over(before))
    lines = lines.withColumn("_set", F.when(F.col("_effect").isin(0, 3), F.col("line_no") * 2 + (F.col("_effect") + F.col("_flips")) % 2))
    lines = lines.withColumn("_last_set", F.max("_set").over(before))

    def start(entry: Column) -> Column:
        """The line's number if it starts a record, given the state its bucket is entered in."""
        outside = (F.coalesce(F.col("_last_set"), entry) + F.col("_flips")) % 2 == 0
        return F.when(outside & ~F.col("_blank"), F.col("line_no"))

    buckets = lines.groupBy(file_id, "_bucket").agg(
        F.count(flip).alias("_flips"), F.max("_set").alias("_set"),
        F.max(start(F.lit(0))).alias("_start_0"), F.max(start(F.lit(1))).alias("_start_1"))
    earlier = Window.partitionBy(file_id).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_past", F.coalesce(F.sum("_flips").over(earlier), F.lit(0)))
    last_set = F.max(F.col("_set") - F.col("_set") % 2 + (F.col("_set") + F.col("_past")) % 2).over(earlier)
    buckets = buckets.withColumn("_entry", (F.coalesce(last_set, F.lit(0)) + F.col("_past")) % 2)
    last_start = F.max(F.when(F.col("_entry") == 0, F.col("_start_0")).otherwise(F.col("_start_1"))).over(earlier)
    buckets = buckets.select(file_id, "_bucket", "_entry", last_start.alias("_open"))

    # every line has its bucket; an inner join would add a filter below one of the two uses of the lines and part them
    lines = lines.join(buckets, [file_id, "_bucket"], "left").withColumn("_start", start(F.col("_entry")))
    lines = lines.withColumn("_rec", F.greatest(F.max("_start").over(here), F.col("_open")))
    outside = (F.coalesce(F.col("_last_set"), F.col("_entry")) + F.col("_flips")) % 2 == 0
    recs = lines.where(~(outside & F.col("_blank"))).groupBy(file_id, "_rec").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_lines")
    )
    return recs.select(
        file_id,
        F.col("_rec").alias("line_no"),
        F.array_join(F.transform("_lines", lambda x: x["text"]), "\n").alias("record"),
        F.size("_lines").alias("n_lines"),
    )


def parse_records(
    lines: DataFrame,
    files: DataFrame,
    columns: Sequence[str],
    file_id: str = "file_id",
    sep_col: str = "column_sep",
    skip_col: str = "skip_first_rows",
    codepage_col: str = "codepage",
) -> DataFrame:
    """Parse raw file lines into records mapped to ``columns`` by header name.

    Output: file_id, line_no (first line of the record), malformed, record (its
    text), and one text column per name in ``columns`` (null when the header
    lacks the name, the cell is empty, or the record is malformed).  A record is
    malformed when its cell count differs from its header's.
    """
    text = decode_lines(lines, files, file_id, codepage_col)
    kept = skip_preamble(text, files, file_id, skip_col)
    meta = files.select(
        file_id,
        F.col(sep_col).alias("_sep"),
        (F.coalesce(F.trim(F.col(skip_col)).try_cast("bigint"), F.lit(0)) + 1).alias("_header_no"),
    )
    kept = kept.join(meta, file_id)
    header_line = F.col("line_no") == F.col("_header_no")
    headers = kept.where(header_line).select(
        file_id, F.transform(split_cells(F.col("text"), F.col("_sep")), lambda c: F.trim(unquote(c))).alias("_header")
    )
    # where each column stands is found once per file; position 0 is an absent column
    headers = headers.select(file_id, F.size("_header").alias("_width"), F.array(
        *[F.coalesce(F.array_position("_header", F.lit(name)), F.lit(0)).cast("int") for name in columns]).alias("_at"))
    records = assemble_records(kept, header_line, F.col("_sep"), file_id)
    recs = records.join(meta.select(file_id, "_sep"), file_id).join(headers, file_id, "left")
    # Exploding a one-element array computes the cells once per record: later
    # projections and pushed-down filters refer to the result, instead of Catalyst
    # inlining the regular expressions into every column that reads a cell.
    cells = F.transform(split_cells(F.col("record"), F.col("_sep")), unquote)
    recs = recs.select(*recs.columns, F.explode(F.array(cells)).alias("_cells"))
    recs = recs.withColumn("malformed", F.col("_width").isNull() | (F.size("_cells") != F.col("_width")))
    recs = recs.withColumn("_cells", F.when(~F.col("malformed"), F.col("_cells")))
    cols = {name: F.get("_cells", F.get("_at", F.lit(i)) - 1) for i, name in enumerate(columns)}
    return recs.select(file_id, "line_no", "malformed", "record", *[v.alias(k) for k, v in cols.items()])
