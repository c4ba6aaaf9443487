"""Lossless CSV, files read by name pattern, and repair of tables filled by unfiltered appends."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from vaultweave.operators.cleanup import changed_sets, earliest_rows
from vaultweave.plans.movies import MOVIE_COLUMNS, records_from_lines, scan_file_set
from vaultweave.sources.csv_files import read_csv, write_csv
from vaultweave.sources.files import read_lines


def test_csv_roundtrip_keeps_every_value(spark):
    # made-up text values that CSV writers commonly damage
    rows = [
        (1, None), (2, ""), (3, "a\nb"), (4, ' x "q" ,|\r\n'), (5, "  padded  "), (6, "Ünïcödé ✓ 漢字"),
        (7, '"'), (8, "\\N"), (9, ","), (10, "line\r\nbreak"),
    ]
    df = spark.createDataFrame(rows, "id bigint, t string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, "id bigint, t string")
    assert sorted(back.collect()) == sorted(df.collect())
    turned = read_csv(spark, path, "t string, id int")
    assert turned.columns == ["t", "id"] and sorted(r["id"] for r in turned.collect()) == list(range(1, 11))


def test_changed_sets_keep_first_and_changed_sets_only(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [
        ("k", "a", t[0]), ("k", "b", t[0]),
        ("k", "b", t[1]), ("k", "a", t[1]),  # same set again: dropped
        ("k", "a", t[2]),                    # smaller set: kept
        ("k", "a", t[3]), ("k", "b", t[3]),  # back to the first set: kept
        ("j", "x", t[4]),
    ]
    sat = spark.createDataFrame(rows, "hk string, HDIFF string, LDTS timestamp")
    kept = {(r.hk, r.HDIFF, r.LDTS) for r in changed_sets(sat, "hk", "HDIFF", "LDTS").collect()}
    want = {("k", "a", t[0]), ("k", "b", t[0]), ("k", "a", t[2]), ("k", "a", t[3]), ("k", "b", t[3]),
            ("j", "x", t[4])}
    assert kept == want
    again = changed_sets(changed_sets(sat, "hk", "HDIFF", "LDTS"), "hk", "HDIFF", "LDTS")
    assert {(r.hk, r.HDIFF, r.LDTS) for r in again.collect()} == want


def test_earliest_rows_keep_first_load_of_each_key(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    hub = spark.createDataFrame([("k", "n", t2), ("k", "n", t1), ("j", "m", t2)], "hk string, name string, LDTS timestamp")
    assert sorted((r.hk, r.LDTS) for r in earliest_rows(hub, "hk", "LDTS").collect()) == [("j", t2), ("k", t1)]


# made-up movie files: a Latin-1 file with a preamble and CRLF lines, a UTF-8 file with a
# byte order mark and a quoted cell spanning two lines, and files the pattern must skip
HEADER = ",".join(MOVIE_COLUMNS)
FILES = {
    (11, "movies_20240101_0000002.csv", "ISO-8859-1", ",", "1"): (
        "preamble line\r\n" + HEADER + "\r\n1,Café,1999,8.1,Drama,PG,100,ok,5,6,a,b,c\r\n"
    ).encode("latin-1"),
    (12, "movies_20240102_0000004.csv", "UTF-8", ";", "0"): (
        "﻿" + HEADER.replace(",", ";") + '\n2;"Multi\nLine";2001;7;Comedy;R;90;"say ""hi""";1;2;x;y;z\n\n'
    ).encode("utf-8"),
    (13, "movies_20240103_0000001.csv", "UTF-8", ",", "0"): (HEADER + "\n3,Odd,2002,6,Drama,G,80,t,1,2,x,y,z\n").encode(),
    (14, "reviews_20240103_0000002.csv", "UTF-8", ",", "0"): (HEADER + "\n4,Other,2003,6,Drama,G,80,t,1,2,x,y,z\n").encode(),
}


def _write_files():
    base = tempfile.mkdtemp(prefix="files-")
    for (fid, name, *_), data in FILES.items():
        os.makedirs(f"{base}/{fid}")
        with open(f"{base}/{fid}/{name}", "wb") as fh:
            fh.write(data)
    return base


def _dialects(spark):
    return spark.createDataFrame(
        [(fid, name, cp, sep, skip) for (fid, name, cp, sep, skip) in FILES],
        "file_id bigint, file_name string, codepage string, column_sep string, skip_first_rows string",
    )


def test_files_parse_like_their_lines(spark):
    base = _write_files()
    dialects = _dialects(spark)
    from_files = records_from_lines(read_lines(spark, base, "movies_*.csv"), dialects)
    lines = [(fid, i + 1, bytearray(part)) for (fid, *_), data in FILES.items() if fid != 14
             for i, part in enumerate(data.split(b"\n"))]
    from_lines = records_from_lines(spark.createDataFrame(lines, "file_id bigint, line_no bigint, raw binary"),
                                    dialects)
    assert sorted(from_files.collect()) == sorted(from_lines.collect())
    got = {r.file_id: r for r in from_files.where(~F.col("malformed")).collect()}
    assert got[11]["name"] == "Café"
    assert got[12]["name"] == "Multi\nLine" and got[12]["tagline"] == 'say "hi"'


def test_lines_of_a_file_read_in_ranges(spark):
    folder = f"{tempfile.mkdtemp(prefix='ranges-')}/7"
    os.makedirs(folder)
    lines = [f"{i} é".encode("latin-1") + b"x" * (i % 90) + b"\r" * (i % 2) for i in range(3000)] + [b"", b"last"]
    with open(f"{folder}/long.csv", "wb") as fh:
        fh.write(b"\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = read_lines(spark, os.path.dirname(folder))
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r["file_id"], r["line_no"], bytes(r["raw"])) for r in found.orderBy("line_no").collect()] == [(7, i + 1, line) for i, line in enumerate(lines)]


def test_file_pattern_reads_only_matching_names(spark):
    base = _write_files()
    counts = scan_file_set(spark, base, _dialects(spark), "movies_*[02468].csv")
    assert sorted((r.file_id, r.n_records) for r in counts.collect()) == [(11, 1), (12, 1)]
    assert scan_file_set(spark, base, _dialects(spark), "movies_*[9].csv").count() == 0
