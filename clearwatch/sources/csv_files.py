"""Readers and writers for the delivered text formats and the CSV layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearwatch import schemas


def read_annual_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    """The yearly clearing-rate file: ``;``-separated, header, areas kept as text.

    Columns are taken by position (``year``, ``area_km2``, ``uf``), so the
    file's own header names (with spaces and accents) do not matter.
    """
    return (
        spark.read.schema(schemas.ANNUAL_RATES)
        .option("sep", ";")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_fire_matrix_csv(spark: SparkSession, path: str) -> DataFrame:
    """The monthly fire matrix: blank first header, empty cells, footer rows.

    Columns are taken by position as label, twelve months and total; empty
    cells read as null.
    """
    return (
        spark.read.schema(schemas.FIRE_MONTHS)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_csv_layer(df: DataFrame, path: str) -> None:
    """A layer as comma-separated text with a header; dates as yyyy-MM-dd."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_layer(spark: SparkSession, path: str, schema=schemas.SILVER) -> DataFrame:
    """A CSV layer with its declared types; a missing path raises.

    Quoted fields keep their exact characters, including blanks at either
    end; an empty quoted field is the empty string, an empty field is null.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
