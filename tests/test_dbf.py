import datetime as dt
import struct

import pytest

from clearwatch.sources.dbf import memo_path, parse_header, read_dbf


def _width(field):
    _, kind, length, decimals = field
    return length + 256 * decimals if kind == "C" else length


def dbf_bytes(fields, records):
    """Hand-assembled dBASE III bytes. ``fields``: (name, type, length byte,
    decimal byte); ``records``: (deleted, [field texts])."""
    desc = b"".join(
        n.encode().ljust(11, b"\x00") + t.encode() + b"\x00" * 4 + bytes([ln, dec]) + b"\x00" * 14
        for n, t, ln, dec in fields
    )
    reclen = 1 + sum(_width(f) for f in fields)
    body = b""
    for deleted, values in records:
        rec = b"*" if deleted else b" "
        for f, v in zip(fields, values):
            raw = v.encode("utf-8")
            rec += raw.rjust(_width(f)) if f[1] in "NF" else raw.ljust(_width(f))
        body += rec
    head = struct.pack("<BBBBIHH", 3, 124, 1, 1, len(records), 32 + len(desc) + 1, reclen) + b"\x00" * 20
    return head + desc + b"\x0d" + body + b"\x1a"


FIELDS = [("NAME", "C", 20, 0), ("COUNT", "N", 6, 0), ("AREA", "N", 10, 3), ("DAY", "D", 8, 0), ("OK", "L", 1, 0)]
RECORDS = [
    (False, ["Pará", "12", "1.500", "20220816", "T"]),
    (True, ["apagado", "1", "1.000", "20220101", "F"]),
    (False, ["mineração", "", "", "", "?"]),
    (False, ["  lead", "-3", "-0.250", "20230230", "n"]),
]


@pytest.mark.parametrize("split", [20, 100, 1_000_000])
def test_reader_skips_deleted_and_decodes_for_any_split(spark, scratch, split):
    import os

    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/a.dbf", "wb") as f:
        f.write(dbf_bytes(FIELDS, RECORDS))
    df = read_dbf(spark, scratch, bytes_per_split=split)
    assert df.rdd.getNumPartitions() == -(-os.path.getsize(f"{scratch}/a.dbf") // split)
    assert [f.name for f in df.schema.fields] == ["name", "count", "area", "day", "ok", "file_name"]
    rows = sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])
    assert rows == sorted([
        ("Pará", 12, 1.5, dt.date(2022, 8, 16), True, "a.dbf"),
        ("mineração", None, None, None, None, "a.dbf"),
        ("  lead", -3, -0.25, None, False, "a.dbf"),
    ], key=lambda r: r[0])


def test_long_character_fields_use_the_high_length_byte(spark, scratch):
    import os

    long_text = "nota " * 140
    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/long.dbf", "wb") as f:
        f.write(dbf_bytes([("NOTE", "C", 700 % 256, 700 // 256)], [(False, [long_text])]))
    header = parse_header(open(f"{scratch}/long.dbf", "rb").read())
    assert header.fields[0].length == 700 and header.record_length == 701
    assert read_dbf(spark, scratch).first().note == long_text.rstrip()


@pytest.mark.parametrize("ending", ["dbf", "DBF"])
def test_memos_come_from_the_file_beside_the_table(spark, scratch, ending):
    import os

    # Block 1 has the layout of dBASE III, block 3 that of dBASE IV.
    long_text = "área " * 110
    body = long_text.encode()
    memos = b"\x03".rjust(17, b"\x00").ljust(512, b"\x00") + (b"a" * 600 + b"\x1a\x1arest").ljust(1024, b"\x00")
    memos += b"\xff\xff\x08\x00" + struct.pack("<I", len(body) + 8) + body
    records = [(False, ["1", "1"]), (False, ["2", ""]), (True, ["3", "1"]), (False, ["4", "3"])]
    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/a.{ending}", "wb") as f:
        f.write(dbf_bytes([("ID", "N", 2, 0), ("NOTE", "M", 10, 0)], records))
    df = read_dbf(spark, scratch)
    with pytest.raises(Exception, match="a.(dbt|DBT)"):
        df.collect()
    assert [r.id for r in read_dbf(spark, scratch, columns=["id"]).collect()] == [1, 2, 4]
    with open(memo_path(f"{scratch}/a.{ending}"), "wb") as f:
        f.write(memos)
    assert [(r.id, r.note) for r in df.collect()] == [(1, "a" * 600), (2, None), (4, long_text.rstrip())]


def test_only_the_wanted_fields_are_decoded(spark, scratch):
    import os

    os.makedirs(scratch, exist_ok=True)
    # COUNT holds no number, which fails where it is decoded.
    with open(f"{scratch}/a.dbf", "wb") as f:
        f.write(dbf_bytes(FIELDS, [(False, ["Pará", "many", "1.500", "20220816", "T"])]))
    assert [tuple(r) for r in read_dbf(spark, scratch, columns=["area", "name"]).collect()] == [(1.5, "Pará")]
    with pytest.raises(Exception, match="many"):
        read_dbf(spark, scratch).collect()


def test_silver_from_files_takes_four_columns(spark, scratch):
    import os

    from clearwatch.jobs.alerts import silver_from_files

    os.makedirs(scratch, exist_ok=True)
    fields = [("UID", "N", 4, 0), ("STATE", "C", 4, 0), ("SUB_CLASS", "C", 12, 0), ("IMAGE_DATE", "C", 10, 0), ("AREA_KM", "F", 12, 0)]
    rows = [
        (False, ["?", "MT ", " mineração", "20220816", "0.25"]), (False, ["1", "MT", " mineração", "2022-08-16", "0.25"]),
        (False, ["1", "MT", "d2020 ", "2022-08-16", "1"]), (True, ["1", "MT", "corte", "2022-08-16", "1"]), (False, ["1", "MT", "corte", "2022-08-16", ""]),
    ]
    with open(f"{scratch}/a.dbf", "wb") as f:
        f.write(dbf_bytes(fields, rows))
    day = (dt.date(2022, 8, 16), 0.25, 2022, 8, 16, "2022-08", 2)
    for _ in range(2):
        silver = silver_from_files(spark, scratch, scratch + "/silver")
        assert [tuple(r) for r in silver.collect()] == [("MT", " mineração", *day)] * 2
    with pytest.raises(Exception, match="no .dbf files"):
        silver_from_files(spark, scratch + "/absent", scratch + "/silver")
