"""Parallel reader for dBASE (``.dbf``) attribute tables.

Spark has no dBASE reader, so this is a Python data source: the files are
listed with their sizes and dealt out in ranges of bytes, without opening them.
Each task reads the header of its file (record count, header and record length,
field descriptors), seeks to the records that begin in its range and decodes
the wanted fields into Arrow record batches. A large file is therefore read by
many tasks, and many files by many more.

Layout (dBASE III and later): bytes 4-7 hold the record count, 8-9 the
header length and 10-11 the record length, little-endian. Field descriptors
of 32 bytes follow from byte 32 up to a 0x0D terminator: name (11 bytes,
NUL-padded), type (byte 11), length (byte 16) and decimal count (byte 17).
Character fields longer than 255 bytes keep the high byte of the length in
the decimal-count byte. Each record starts with a flag byte, ``*`` marking a
deleted record, which is skipped.

Decoding: ``C`` text (trailing blanks removed; blank is null), ``N``/``F``
numbers (integers when the decimal count is 0; blank is null), ``D`` dates
(``yyyyMMdd``; blank is null), ``L`` logicals (``YyTt``/``NnFf``, else null),
``M`` memos (read like ``C`` text from the blocks of the ``.dbt`` file beside
the table, in the layout of dBASE III or IV; blank is null).
Files are read through ``pyarrow.fs``, so local, HDFS and object-store paths
work alike; executors must be able to import this module.
"""

from __future__ import annotations

import struct
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pyspark import cloudpickle

FILE_NAME_COLUMN = "file_name"
BYTES_PER_SPLIT = 64 * 1024 * 1024

# The reader classes run in Python workers; shipping this module by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class DbfField:
    name: str
    kind: str
    length: int
    decimals: int
    offset: int


@dataclass(frozen=True)
class DbfHeader:
    records: int
    header_length: int
    record_length: int
    fields: tuple[DbfField, ...]


def parse_header(head: bytes) -> DbfHeader:
    """Header of a dBASE file from its first bytes (at least the header)."""
    records, header_length, record_length = struct.unpack("<IHH", head[4:12])
    fields = []
    offset = 1
    pos = 32
    while pos + 32 <= header_length and head[pos] != 0x0D:
        d = head[pos : pos + 32]
        name = d[:11].split(b"\x00", 1)[0].decode("ascii", "replace").strip().lower()
        kind = chr(d[11]).upper()
        length, decimals = d[16], d[17]
        if kind == "C" and decimals:
            length, decimals = length + 256 * decimals, 0
        fields.append(DbfField(name, kind, length, decimals, offset))
        offset += length
        pos += 32
    return DbfHeader(records, header_length, record_length, tuple(fields))


def spark_type(field: DbfField):
    if field.kind == "C":
        return StringType()
    if field.kind in ("N", "F"):
        return LongType() if field.kind == "N" and field.decimals == 0 else DoubleType()
    if field.kind == "D":
        return DateType()
    if field.kind == "L":
        return BooleanType()
    return StringType()


def header_schema(header: DbfHeader) -> StructType:
    cols = [StructField(f.name, spark_type(f), True) for f in header.fields]
    return StructType(cols + [StructField(FILE_NAME_COLUMN, StringType(), True)])


def _filesystem(path: str):
    """File system and in-filesystem path for a local path or URI."""
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def _read_head(path: str) -> bytes:
    fs, p = _filesystem(path)
    with fs.open_input_file(p) as f:
        first = f.read(32)
        header_length = struct.unpack("<H", first[8:10])[0]
        return first + f.read(header_length - 32)


def list_files(path: str) -> list[tuple[str, int]]:
    """``.dbf`` files at ``path`` (a file, or a folder searched recursively) with their sizes; raises when there are none."""
    fs, p = _filesystem(path)
    info = fs.get_file_info(p)
    prefix = "file://" if path.startswith("file:") else (path[: len(path) - len(p)] if "://" in path else "")
    if info.type == pafs.FileType.File:
        return [(path, info.size)]
    found = fs.get_file_info(pafs.FileSelector(p, recursive=True)) if info.type == pafs.FileType.Directory else []
    files = sorted((prefix + i.path, i.size) for i in found if i.path.lower().endswith(".dbf"))
    if not files:
        raise FileNotFoundError(f"no .dbf files at {path}")
    return files


class DbfPartition(InputPartition):
    """The records of a file that begin in a range of its bytes."""

    def __init__(self, path: str, start: int, stop: int):
        super().__init__((path, start, stop))
        self.path, self.start, self.stop = path, start, stop


def _text(column: np.ndarray, encoding: str) -> pa.Array:
    raw = pa.array(column.tolist(), pa.binary())
    if encoding.lower().replace("-", "") in ("utf8",):
        text = raw.cast(pa.string())
    else:
        text = pa.array([None if b is None else b.decode(encoding, "replace") for b in raw.to_pylist()], pa.string())
    text = pc.utf8_rtrim(text, characters=" \x00")
    return pc.if_else(pc.equal(text, ""), pa.scalar(None, pa.string()), text)


def _decode(field: DbfField, column: np.ndarray, encoding: str) -> pa.Array:
    if field.kind == "C":
        return _text(column, encoding)
    ascii_text = pc.utf8_trim(pa.array(column.tolist(), pa.binary()).cast(pa.string()), characters=" \x00*")
    blank = pc.equal(ascii_text, "")
    if field.kind in ("N", "F"):
        target = pa.int64() if field.kind == "N" and field.decimals == 0 else pa.float64()
        cleaned = pc.if_else(blank, pa.scalar(None, pa.string()), ascii_text)
        if target == pa.int64():
            return pc.cast(cleaned, pa.int64())
        return pc.cast(cleaned, pa.float64())
    if field.kind == "D":
        cleaned = pc.if_else(blank, pa.scalar(None, pa.string()), ascii_text)
        stamps = pc.strptime(cleaned, format="%Y%m%d", unit="s", error_is_null=True)
        # strptime rolls impossible days over (20230230 -> 2 March); keep a
        # date only when it prints back as the same text.
        exact = pc.equal(pc.strftime(stamps, format="%Y%m%d"), cleaned)
        return pc.cast(pc.if_else(exact, stamps, pa.scalar(None, stamps.type)), pa.date32())
    if field.kind == "L":
        upper = pc.utf8_upper(ascii_text)
        true = pc.is_in(upper, value_set=pa.array(["Y", "T"]))
        false = pc.is_in(upper, value_set=pa.array(["N", "F"]))
        return pc.if_else(true, True, pc.if_else(false, False, pa.scalar(None, pa.bool_())))
    return _text(column, encoding)


def memo_path(table_path: str) -> str:
    """The file with a table's memos; its ending keeps the case: .dbf and .dbt, .DBF and .DBT."""
    return table_path[:-1] + ("T" if table_path.endswith("F") else "t")


class MemoFile:
    """The texts of the ``.dbt`` file beside a table, by the number of their first block."""

    def __init__(self, table_path: str):
        fs, p = _filesystem(memo_path(table_path))
        self.file = fs.open_input_file(p)
        self.size = struct.unpack("<H", self.file.read(22)[20:22].ljust(2, b"\x00"))[0] or 512

    def text(self, block: bytes) -> bytes:
        if not block.strip(b" \x00"):
            return b""
        self.file.seek(int(block) * self.size)
        text = self.file.read(self.size)
        if text[:4] == b"\xff\xff\x08\x00":
            length = struct.unpack("<I", text[4:8])[0]
            return (text + self.file.read(max(0, length - self.size)))[8:length]
        while b"\x1a" not in text and (more := self.file.read(self.size)):
            text += more
        return text.split(b"\x1a")[0]


def decode_records(header: DbfHeader, block: bytes, names: list[str], file_name: str, encoding: str, memos: MemoFile | None = None) -> pa.RecordBatch:
    """Decode a block of whole records into a record batch with ``names``."""
    n = len(block) // header.record_length
    arr = np.frombuffer(block, dtype=np.uint8, count=n * header.record_length).reshape(n, header.record_length)
    live = arr[:, 0] != ord("*")
    arr = arr[live]
    by_name = {f.name: f for f in header.fields}
    columns = []
    for name in names:
        if name == FILE_NAME_COLUMN and name not in by_name:
            columns.append(pa.array([file_name] * len(arr), pa.string()))
            continue
        f = by_name[name]
        raw = np.ascontiguousarray(arr[:, f.offset : f.offset + f.length]).view(f"S{f.length}").ravel()
        if f.kind == "M":
            raw = np.array([memos.text(at) for at in raw.tolist()], object)
        columns.append(_decode(f, raw, encoding))
    return pa.RecordBatch.from_arrays(columns, names=names)


class DbfReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.encoding = options.get("encoding", "utf-8")
        self.bytes_per_split = int(options.get("bytesPerSplit", BYTES_PER_SPLIT))
        self.records_per_batch = int(options.get("recordsPerBatch", 20_000))

    def partitions(self):
        step = self.bytes_per_split
        return [DbfPartition(path, start, start + step) for path, size in list_files(self.path) for start in range(0, size, step)]

    def read(self, partition: DbfPartition):
        fs, p = _filesystem(partition.path)
        names = [f.name for f in self.schema.fields]
        file_name = partition.path.rsplit("/", 1)[-1]
        with fs.open_input_file(p) as f:
            head = f.read(32)
            header = parse_header(head + f.read(struct.unpack("<H", head[8:10])[0] - 32))
            memos = MemoFile(partition.path) if any(field.kind == "M" and field.name in names for field in header.fields) else None
            # The first record that begins at or after a byte.
            first, stop = (
                min(header.records, max(0, -(-(at - header.header_length) // header.record_length)))
                for at in (partition.start, partition.stop)
            )
            for start in range(first, stop, self.records_per_batch):
                count = min(self.records_per_batch, stop - start)
                f.seek(header.header_length + start * header.record_length)
                block = f.read(count * header.record_length)
                yield decode_records(header, block, names, file_name, self.encoding, memos)


class DbfDataSource(DataSource):
    """``spark.read.format("dbf")``: options ``encoding``, ``bytesPerSplit`` and ``columns`` (comma-separated; default all)."""

    @classmethod
    def name(cls) -> str:
        return "dbf"

    def schema(self):
        every = header_schema(parse_header(_read_head(list_files(self.options["path"])[0][0])))
        wanted = self.options.get("columns")
        return StructType([every[c] for c in wanted.split(",")]) if wanted else every

    def reader(self, schema: StructType) -> DataSourceReader:
        return DbfReader(schema, self.options)


def read_dbf(
    spark: SparkSession, path: str, encoding: str = "utf-8", bytes_per_split: int = BYTES_PER_SPLIT, columns: list[str] | None = None,
) -> DataFrame:
    """Every ``.dbf`` file at ``path`` as one typed DataFrame plus ``file_name``; a path without files raises.

    With ``columns``, only these fields are decoded. All files must have the
    fields of the first one; their lengths and order may differ.
    """
    spark.dataSource.register(DbfDataSource)
    reader = spark.read.format("dbf").option("encoding", encoding).option("bytesPerSplit", bytes_per_split)
    return (reader.option("columns", ",".join(columns)) if columns else reader).load(path)
