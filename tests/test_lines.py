import csv
import io
import random

from vaultweave.sources import lines as line_files
from vaultweave.sources.lines import decode_lines, parse_records, skip_preamble

COLUMNS = ("a", "b", "c")


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, codepage string, column_sep string, skip_first_rows string")


def _lines(spark, file_id, data: bytes):
    parts = data.split(b"\n")
    return [(file_id, i + 1, p) for i, p in enumerate(parts)]


def test_decode_and_preamble(spark):
    files = _files(spark, [(1, "UTF_8", ",", "2"), (2, "ISO-8859-1", ";", "0")])
    lines = spark.createDataFrame(
        _lines(spark, 1, "﻿junk\r\nmore\na,b\r\n1,Zürich\r".encode("utf-8"))
        + _lines(spark, 2, "a;b\nx;caf\xe9".encode("latin-1")),
        "file_id bigint, line_no bigint, raw binary")
    text = {(r.file_id, r.line_no): r.text for r in decode_lines(lines, files).collect()}
    assert text[(1, 1)] == "junk" and text[(1, 4)] == "1,Zürich" and text[(2, 2)] == "x;café"
    kept = sorted((r.file_id, r.line_no) for r in skip_preamble(lines, files).collect())
    assert kept == [(1, 3), (1, 4), (2, 1), (2, 2)]


def test_records_match_python_csv(spark):
    # made-up files: a quoted cell spanning lines, doubled quotes, a blank line,
    # a header in another order, a short row and a tab-separated file
    f1 = 'pre\na,b,c\n1,"x, ""y""",z\n2,"line one\nline two",w\n\n3,,\n4,only'
    f2 = 'c\tb\ta\n"q"\t"p\tq"\tr'
    files = _files(spark, [(1, "UTF-8", ",", "1"), (2, "UTF-8", "\t", "0")])
    lines = spark.createDataFrame(_lines(spark, 1, f1.encode()) + _lines(spark, 2, f2.encode()),
                                  "file_id bigint, line_no bigint, raw binary")
    recs = parse_records(lines, files, COLUMNS).orderBy("file_id", "line_no").collect()
    got = [(r.file_id, r.malformed, r.a, r.b, r.c) for r in recs]

    def expected(file_id, text, sep, skip):
        body = "\n".join(text.split("\n")[skip:])
        rows = [r for r in csv.reader(io.StringIO(body), delimiter=sep) if r]
        header, out = rows[0], []
        for r in rows[1:]:
            if len(r) != len(header):
                out.append((file_id, True, None, None, None))
                continue
            cell = dict(zip(header, r))
            out.append((file_id, False, *[cell.get(c) or None for c in COLUMNS]))
        return out

    assert got == expected(1, f1, ",", 1) + expected(2, f2, "\t", 0)
    assert [r.line_no for r in recs if r.file_id == 1] == [3, 4, 7, 8]


def test_quotes_across_buckets_match_python_csv(spark, monkeypatch):
    # made-up files of random cells: quotes inside bare cells, text after closing quotes, cells over many lines
    monkeypatch.setattr(line_files, "LINE_BUCKET", 3)
    draw = random.Random(5)
    cells = ["x", "", '5" disk', '"a, b"', '"say ""hi"""', '"one\ntwo"', '"\n\n,\n"', '"q"tail', '"', '""', 'a"b"c', " ", '"1\n""\n2"']
    texts = {n: "a,b,c\n" + "\n".join(",".join(draw.choice(cells) for _ in range(draw.choice([1, 3, 3, 3]))) for _ in range(40)) for n in range(12)}
    lines = spark.createDataFrame([row for n, t in texts.items() for row in _lines(spark, n, t.encode())], "file_id bigint, line_no bigint, raw binary")
    recs = parse_records(lines, _files(spark, [(n, None, ",", "0") for n in texts]), COLUMNS).orderBy("file_id", "line_no").collect()
    for n, text in texts.items():
        expected = [r for r in csv.reader(io.StringIO(text, newline="")) if r not in ([], [" "])][1:]  # without blank lines
        got = [[r.a, r.b, r.c] if not r.malformed else None for r in recs if r.file_id == n]
        assert got == [[c or None for c in r] if len(r) == 3 else None for r in expected]


def test_lines_are_read_once_for_headers_buckets_and_records(spark):
    # made-up file of one-line records, one with a quoted line feed and carriage returns at the line ends
    data = "a,b,c\r\n" + "".join(f'{n},"x, {n}",""\r\n' for n in range(20)) + '20,"one\r\ntwo","say ""hi"" "now\r'
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            read.add(1)
            yield row

    given = _lines(spark, 1, data.encode())
    lines = spark.createDataFrame(spark.sparkContext.parallelize(given, 2).mapPartitions(counted), "file_id bigint, line_no bigint, raw binary")
    recs = parse_records(lines, _files(spark, [(1, "UTF-8", ",", "0")]), COLUMNS).collect()
    assert read.value == len(given)
    assert sorted((int(r.a), r.b, r.c) for r in recs) == [(n, f"x, {n}", None) for n in range(20)] + [(20, "one\ntwo", 'say "hi" now')]
