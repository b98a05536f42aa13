"""The two delivered history files, yearly clearing rates and monthly fires, as one series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwatch.operators.annual import parse_annual_rates
from clearwatch.operators.fires import fire_months_long, fire_years
from clearwatch.sources.csv_files import read_annual_rates_csv, read_fire_matrix_csv


def history_series(spark: SparkSession, rates_path: str, fires_path: str, out_path: str) -> DataFrame:
    """Read both text files into one typed series for trend charts, stored at ``out_path``.

    ``area_km2`` has one row per rate line, ``focos`` one per year and month with
    a fire count. A missing file and an area that is no number fail the job.
    """
    rates = parse_annual_rates(read_annual_rates_csv(spark, rates_path)).select(
        F.lit("area_km2").alias("series"), "ano", F.lit(None).cast("int").alias("mes"), "estado", F.col("area_km2").alias("value")
    )
    fires = fire_months_long(fire_years(read_fire_matrix_csv(spark, fires_path))).select(
        F.lit("focos").alias("series"), "ano", "mes", F.lit(None).cast("string").alias("estado"), F.col("focos").alias("value")
    )
    rates.unionByName(fires).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
