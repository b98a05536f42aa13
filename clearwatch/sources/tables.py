"""Read the stored tables of a data folder with their declared schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with the declared schema skips schema inference, keeps column types
stable across deliveries, and lets Spark prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearwatch import schemas

DECLARED = {
    "alert_records": schemas.ALERT_RECORDS,
    "annual_rates": schemas.ANNUAL_RATES,
    "fire_months": schemas.FIRE_MONTHS,
    "wh_dim_time": schemas.DIM_TIME,
    "wh_dim_location": schemas.DIM_LOCATION,
    "wh_fact_alerts": schemas.FACT_ALERTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of ``data_dir``; fails when it is missing."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))


def alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_records")


def annual_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annual_rates")


def fire_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_months")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wh_dim_time")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wh_dim_location")


def fact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wh_fact_alerts")
