import base64
import gzip
import hashlib

from pyspark.sql import functions as F

import pytest

from lineworks.llm.queries import archived_pages
from lineworks.llm.warc import ID_PREFIX, gzip_member, measure_payloads, payload_digest, read_warc, record, write_warc

# Pages made up for the test.
PAGES = [
    (1, "http://a.example/1", "<p>same é</p>"),
    (2, "http://a.example/2", "<p>other</p>\r\n\r\nWARC/1.1\r\n"),
    (9, None, "<p>same é</p>"),
    (4, "http://b.example/\r\nx", None),
    (5, "", ""),
    (6, "http://b.example/6", "long " * 1_000_000),
    (None, "http://b.example/7", "<p>no id</p>"),
]


def expected(pages, least=0):
    kept = {}
    for page_id, _, html in pages:
        kept[html or ""] = max(kept.get(html or "", -1), -1 if page_id is None else page_id)
    out = set()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = kept[html or ""]
        revisit = page_id is not None and page_id != first and len(payload) >= least
        out.add((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response", first if revisit else None))
    return out


def test_round_trip_and_pushdown(spark, tmp_path):
    folder = f"file://{tmp_path}/archive"
    write_warc(spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, digest int"), folder)
    records = read_warc(spark, folder)
    got = {r.record_id: r for r in records.collect()}
    for page_id, url, html in PAGES:
        r = got[ID_PREFIX + ("" if page_id is None else str(page_id))]
        assert (r.payload is None) == (r.record_type == "revisit")
        assert r.payload is None or bytes(r.payload).decode() == (html or "")
        assert (r.target_uri or "") == (url or "").replace("\r", "%0D").replace("\n", "%0A")
    assert {r.record_id for r in records.where("record_type = 'revisit'").collect()} == {ID_PREFIX + "1", ID_PREFIX + "4"}
    assert records.where(F.col("target_uri").startswith("http://b") & (F.col("payload_length") > 20)).count() == 1
    assert records.where("record_type in ('response', 'x') and target_uri is null").count() == 2


def test_reads_plain_archives_without_lengths(spark, tmp_path):
    block = b"a: b\r\n"
    text = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    (tmp_path / "x.warc.gz").write_bytes(gzip.compress(text) + gzip.compress(text.replace(b"warcinfo", b"metadata")))
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [(r.record_type, bytes(r.payload), r.payload_length) for r in rows] == [("warcinfo", block, 6), ("metadata", block, 6)]


def test_damaged_payloads_are_noticed(spark, tmp_path):
    # Payloads corrupted on purpose for the test; the headers still describe the sound ones.
    sound = record(1, "http://a.example/1", b"<p>sound</p>", None, "2024-01-01T00:00:00Z")
    (tmp_path / "x.warc.gz").write_bytes(gzip_member(sound.replace(b"<p>sound", b"<p>other")) + gzip_member(sound[:-8]))
    got = measure_payloads(read_warc(spark, str(tmp_path))).collect()
    assert [(r.payload_length, r.payload_digest) for r in got] == [(len(p), payload_digest(p)) for p in (b"<p>other</p>", b"<p>sound")]


def test_cut_off_archives_fail_at_once(spark, tmp_path):
    # Archives cut off on purpose for the test, with and without stored lengths.
    sound = [record(k, "http://a.example/", bytes(range(256)) * 40, None, "2024-01-01T00:00:00Z") for k in (1, 2)]
    for name, pack in ("lengths", gzip_member), ("plain", gzip.compress):
        whole = b"".join(map(pack, sound))
        second = len(pack(sound[0]))
        for cut in (second + 10, second + 40, len(whole) - 9, len(whole) - 1):
            folder = tmp_path / f"{name}-{cut}"
            folder.mkdir()
            (folder / "x.warc.gz").write_bytes(whole[:cut])
            for payload in (True, False):
                with pytest.raises(Exception, match=f"x.warc.gz is cut off in its record at byte {second}"):
                    read_warc(spark, str(folder), payload).collect()


def test_empty_table(spark, tmp_path):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/archive")
    assert read_warc(spark, f"{tmp_path}/archive").collect() == []


def test_query_on_pages(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pages = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    got = archived_pages(spark, folder).collect()
    assert len(got) == len(pages)
    assert {tuple(r) for r in got} == expected(pages)
