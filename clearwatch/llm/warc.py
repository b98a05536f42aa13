"""Web archives in WARC format, compressed record by record with a dictionary of their own."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwatch.session import ensure_checkpoint_dir, new_run_dir
from clearwatch.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 1 << 22
LEVEL = 6
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def with_originals(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html`` (null: empty) and ``refers_to``: the smallest id of a page with the same html, if there is a smaller one."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.unhex(F.sha1(F.col("html").cast("binary"))).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "refers_to")
    return pages.join(copies, "page_id", "left")


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with the whole payload, or a revisit with the original's headers only."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: {digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}" if m[0] != "%" else "%", url))
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` of one record; a revisit has no payload, so its size is the one its headers give."""
    head, block = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: int(fields[name][len("<urn:page:") : -1]) if name in fields else None
    original = fields["WARC-Type"] == "response"
    size = len(payload) if original else int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if original else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), digest, size, payload if original else None


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of the strings that the records share, or their last bytes when they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write one archive for each partition of ``with_originals`` below ``folder``.

    The dictionary comes from the archive's first records, up to
    ``SAMPLE_BYTES``, and stands uncompressed in a skippable frame at its
    start; every record is a frame of its own. Returns ``path`` and
    ``records`` of the archives. An attempt that is run again writes to a new
    path, and only the archives listed in the result count.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                columns = [batch.column(c) for c in ("page_id", "url", "html", "refers_to")]
                for page, url, html, original in zip(*columns):
                    yield record_bytes(page.as_py(), url.as_py(), html.as_py().encode(), original.as_py(), date)

        source, held, size = records(), [], 0
        for record in source:
            held.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not held:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path = f"{root}/{uuid.uuid4().hex}.warc.zst"
        shared = train_dictionary(held)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        count = 0
        with store.open_output_stream(path, compression=None) as out:
            content = shared.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
            for part in (held, source):
                for record in part:
                    out.write(packer.compress(record))
                    count += 1
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count], pa.int64())], ["path", "records"])

    ensure_checkpoint_dir(pages.sparkSession)
    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, records long").checkpoint()


def archive_records(file) -> Iterator[bytes]:
    """The decompressed records of an open archive, one at a time."""
    _, size = struct.unpack("<II", file.read(8))
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
    rest = file.read(1 << 16)
    while rest:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := file.read(1 << 16)):
                raise EOFError("the archive ends inside a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data
        yield b"".join(parts)
        rest = rest or file.read(1 << 16)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives that ``write_archives`` lists, with the columns of ``RECORD``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = [field.split()[0] for field in RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with store.open_input_stream(path, compression=None) as file:
                rows, size = [], 0
                for record in archive_records(file):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size >= SAMPLE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return archives.select("path").mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (unique ``page_id``, ``url``, ``html``) to archives and read them back.

    A page whose html equals that of a page with a smaller id becomes a
    revisit of the page with the smallest one. Null html counts as empty.
    Other columns are ignored.
    """
    return read_archives(write_archives(with_originals(pages), folder), folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all pages hold of each page, read back from them."""
    records = archive_pages(read_table(spark, data_dir, "pages"), new_run_dir(spark, "warc"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
