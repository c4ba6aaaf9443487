import gzip

from vaultweave.llm.warc import derivatives, derive, digest, headers, read_page


def response(body, http="Content-Type: text/html; charset=latin-1\r\n", kind="response"):
    """A response record made up for the test."""
    block = b"HTTP/1.1 200 OK\r\n" + http.encode() + b"\r\n" + body
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Target-URI: http://a.b/\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_records_refer_to_their_response(spark):
    page = "<head><title>T</title></head><p>Caf\xe9 &amp; <b>bar</b></p><script>x<y</script><p>2 < 3</p>".encode("latin-1")
    zipped = response(gzip.compress(page), "Content-Encoding: gzip\r\nContent-Type: text/html; charset=latin-1\r\n")
    chunked = response(b"5\r\n<p>ab\r\n1\r\nc\r\n0\r\n\r\n", "Transfer-Encoding: chunked\r\n")
    records = [response(page), zipped, chunked, response(b""), response(page, kind="request"), b"junk", b"", None]
    rows = derivatives(spark.createDataFrame([(r,) for r in records], "record binary").coalesce(1)).collect()
    assert [r["type"] for r in rows] == ["metadata", "conversion"] * 4
    assert [r["text"] for r in rows if r["type"] == "conversion"] == ["Café & bar\n2 < 3", "Café & bar\n2 < 3", "abc", ""]
    assert "title: T\r\n" in rows[0]["text"] and rows[0]["source_digest"] == digest(page)
    for r in rows:
        _, fields, rest = headers(bytes(r["record"]))
        body = rest[:int(fields["content-length"])]
        assert fields["warc-refers-to"] == r["refers_to"] == "<urn:uuid:1>" and r["target_uri"] == "http://a.b/"
        assert fields["warc-block-digest"] == r["block_digest"] == digest(body) and rest[len(body):] == b"\r\n\r\n"


def test_repeated_fields_and_all_gzip_members_are_kept():
    long = " ".join(f"w{i}" for i in range(40_000))
    body = gzip.compress(b"<p>one</p>") + gzip.compress(f"<p>{long}</p>".encode()) + gzip.compress(b"<p>end</p>")
    for tail in (b"", b"no member"):  # a damaged end, made up for the test
        about, text = (row[7] for row in derive(response(body + tail, "Content-Encoding: gzip\r\nVia: 1.1 a\r\nLink: <b>\r\nVia: 1.1 c\r\n")))
        assert text == f"one\n{long}\nend"
        assert "http-via: 1.1 a\r\nhttp-link: <b>\r\nhttp-via: 1.1 c\r\n" in about


def test_broken_pages_are_read_in_one_scan():
    assert read_page("<head><title>A &amp; B</title><p>text<a href=x>y</a><template>n<template>o</template>o</template>z") == ("A & B", "text y z", 1)
    for tag in ("<script ", "<script>", "<title>", "<!--", "<a ", "<template>"):  # large pages made up for the test, with tags that nothing closes
        title, text, _ = read_page("<p>seen</p>" + tag * 500_000)
        assert text == "seen"
