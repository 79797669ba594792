"""Archives: every page comes back, and equal payloads are stored once."""

import glob
import hashlib
import tempfile

import zstandard

from turnstile.llm import warc as W


def test_pages_round_trip(spark, monkeypatch):
    monkeypatch.setattr(W, "SAMPLE_BYTES", 20_000)
    long = "<p>Zürich &amp; 東京</p>\r\n\r\nWARC/1.1\r\n" * 60
    pages = [(i, f"https://example.com/{i}?q=a b\r\nX: y", f"<html>{i}{long}</html>", 0) for i in range(200)]
    pages += [(1000 + i, "u", long * 3, 1) for i in range(300)]  # one payload that most pages share
    pages += [(2000, None, None, 1), (2001, "", "", 1), (2002, "é", "short", 1), (2003, "é", "short", 1), (2004, "u", "x" * 999, 1), (2005, "u", "x" * 999, 1),
              (2006, "u", "x" * 1000, 1), (2007, "u", "x" * 1000, 1), (2008, "u", "long" * 500_000, 1), (None, "u", "no id", 1)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, refers_to int").repartition(5)
    path = tempfile.mkdtemp(prefix="warc-") + "/a"
    W.write_archives(df, path)
    got = {r.page_id: r for r in W.read_archives(spark, path).collect()}
    pages = [p for p in pages if p[0] is not None]
    assert len(got) == len(pages)
    for i, _, html, _ in pages:
        payload = (html or "").encode()
        first = max(j for j, _, h, _ in pages if h == html) if len(payload) >= 1000 else i
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.payload == (payload if first == i else None)
    assert got[0].url == "https://example.com/0?q=a%20b%0D%0AX:%20y" and got[2000].url == "urn:page:2000"
    # every file is plain Zstandard for a decoder that has its dictionary, with one frame for each record
    for name in glob.glob(f"{path}/part-*"):
        content = open(name, "rb").read()
        size = int.from_bytes(content[4:8], "little")
        assert int.from_bytes(content[:4], "little") == 0x184D2A5D
        d = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:8 + size]))
        frame = content[8 + size + 8:]
        assert d.decompress(frame).startswith(b"WARC/1.1\r\n") and d.decompress(frame).count(b"WARC-Record-ID") == 1


def test_no_pages_and_a_single_one(spark):
    for rows in ([], [(1, "u", "<p>only</p>")]):
        path = tempfile.mkdtemp(prefix="warc-") + "/a"
        W.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
        assert [bytes(r.payload).decode() for r in W.read_archives(spark, path).collect()] == [r[2] for r in rows]
