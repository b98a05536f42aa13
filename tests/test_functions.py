import datetime as dt

import pytest
from pyspark.sql import functions as F

from clearwatch.functions import (
    label_degradation_type,
    parse_brazilian_number,
    parse_image_date,
    plain_decimal_text,
    semester,
    state_to_region,
)


def test_image_dates_parse_two_formats_and_null_the_rest(spark):
    df = spark.createDataFrame(
        [("2022-08-16",), ("20220904",), ("2023-02-30",), ("2021-13-01",), ("0000-00-00",),
         ("31/12/2022",), ("sem data",), ("",), (None,), (" 2022-01-05",), ("20230230",)],
        "s string",
    )
    got = [r.d for r in df.select(parse_image_date("s").alias("d")).collect()]
    assert got == [dt.date(2022, 8, 16), dt.date(2022, 9, 4)] + [None] * 9


def test_semester_boundaries(spark):
    df = spark.createDataFrame([(6,), (7,), (None,)], "m int")
    assert [r.s for r in df.select(semester("m").alias("s")).collect()] == [1, 2, None]


def test_brazilian_numbers(spark):
    df = spark.createDataFrame([("11.814,00",), ("0,00",), ("1.5",), (" 385,00 ",), (None,), ("  ",)], "t string")
    got = [r.v for r in df.select(parse_brazilian_number("t").alias("v")).collect()]
    assert got == [11814.0, 0.0, 15.0, 385.0, None, None]


def test_brazilian_number_garbage_fails_the_job(spark):
    df = spark.createDataFrame([("abc",)], "t string")
    with pytest.raises(Exception, match="unparseable"):
        df.select(parse_brazilian_number("t")).collect()
    assert df.select(parse_brazilian_number("t", strict=False).alias("v")).first().v is None


def test_plain_decimal_text(spark):
    df = spark.createDataFrame([(-0.5,), (-2.0,), (-3e-05,), (12345678.9,), (None,), (float("-inf"),)], "x double")
    got = [r.t for r in df.select(plain_decimal_text("x").alias("t")).collect()]
    assert got == ["-0.5", "-2", "-0.00003", "12345678.9", None, "-Infinity"]


def test_regions_are_exact(spark):
    df = spark.createDataFrame([("PA",), ("MT",), ("XX",), ("pa",), ("PARA",), ("BA",)], "s string")
    got = [r.r for r in df.select(state_to_region("s").alias("r")).collect()]
    assert got == ["Norte", "Centro-Oeste", "Não Identificado", "Não Identificado", "Não Identificado", "Nordeste"]


def test_type_labels_are_exact(spark):
    df = spark.createDataFrame([("mineração",), ("MINERAÇÃO",), ("x",), (" mineração",), (None,)], "t string")
    got = [r.l for r in df.select(label_degradation_type("t").alias("l")).collect()]
    assert got == ["Mineração", "Outros", "Outros", "Outros", "Outros"]


def test_decomposed_unicode_is_another_type(spark):
    import unicodedata

    nfd = unicodedata.normalize("NFD", "mineração")
    df = spark.createDataFrame([(nfd,)], "t string")
    assert df.select(label_degradation_type("t").alias("l")).first().l == "Outros"
    assert df.select(F.char_length("t").alias("n")).first().n == len(nfd)


def test_plain_decimal_text_of_every_size(spark):
    from clearwatch.functions.numeric import plain_decimal_text

    values = {-1e35: "-1" + "0" * 35, -12345678.1234567: "-12345678.1234567", 3e-05: "0.00003", -0.5: "-0.5", -2.0: "-2", 0.0: "0", 1e7: "10000000", 120.25: "120.25"}
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert {r.x: r.t for r in df.select("x", plain_decimal_text("x").alias("t")).collect()} == values


def test_brazilian_numbers_take_digits_only(spark):
    df = spark.createDataFrame([("12d",), ("NaN",), ("1e3",), ("-1.234,5",), ("Infinity",)], "t string")
    assert [r.v for r in df.select(parse_brazilian_number("t", strict=False).alias("v")).collect()] == [None, None, None, -1234.5, None]
