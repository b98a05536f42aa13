import base64
import hashlib
import io

from clearwatch.llm.warc import DICTIONARY_MAGIC, archive_pages, archive_records, archived_pages, with_originals, write_archives


def expected(pages):
    first = {}
    for page, html in sorted(pages.items()):
        first.setdefault(html or "", page)
    out = {}
    for page, html in pages.items():
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        original = first[html or ""]
        out[page] = (len(data), digest, "response" if original == page else "revisit", None if original == page else original)
    return out


def test_round_trip_of_the_stored_pages(spark, small_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    assert {r[0]: tuple(r)[1:] for r in archived_pages(spark, small_dir).collect()} == expected(pages)


def test_odd_pages(spark, scratch):
    rows = [(4, "http://a/b c\r\nX: y", "é\r\n\r\n"), (2, None, None), (3, "u", ""), (9, "u", "é\r\n\r\n"), (1, "v", "x" * 3_000_000), (7, "v", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame([(*r, "other") for r in rows], "page_id long, url string, html string, payload string")
    got = {r.page_id: r for r in archive_pages(pages, scratch).collect()}
    wanted = expected({page: html for page, _, html in rows})
    assert {k: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for k, r in got.items()} == wanted
    assert all(bytes(r.payload).decode() == dict((p, h or "") for p, _, h in rows)[k] for k, r in got.items() if r.record_type == "response")
    assert got[4].url == "http://a/b%20c%0D%0AX:%20y" and got[2].url is None
    assert archive_pages(pages.limit(0), scratch + "-none").collect() == []


def test_dictionary_comes_first_and_records_stand_alone(spark, small_dir, scratch):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    listed = write_archives(with_originals(pages).coalesce(1), scratch).collect()
    assert [r.records for r in listed] == [pages.count()]
    with open(listed[0].path, "rb") as file:
        data = file.read()
    assert int.from_bytes(data[:4], "little") == DICTIONARY_MAGIC
    records = list(archive_records(io.BytesIO(data)))
    assert len(records) == listed[0].records and all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records)
    assert len(data) < sum(map(len, records)) * 0.6
