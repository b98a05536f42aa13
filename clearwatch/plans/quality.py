"""Integrity checks over the stored star schema, as report DataFrames.

Every report is a small DataFrame of ``(check_name, severity, observed,
passed)`` rows. The fact table is scanned once for all fact-level checks:
facts are left-joined to the broadcast key sets of both dimensions and one
aggregation counts rows, orphans per key and invalid areas together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



class IntegrityError(RuntimeError):
    """An error-level check failed."""


def fact_check_counts(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    """One row: facts, orphans per foreign key, and null-or-zero areas."""
    t = dim_time.select("id_tempo").distinct().withColumn("_t", F.lit(True))
    l = dim_location.select("id_localidade").distinct().withColumn("_l", F.lit(True))
    joined = fact.select("id_tempo", "id_localidade", "area_km").join(t, "id_tempo", "left").join(l, "id_localidade", "left")
    area = F.col("area_km")
    return joined.agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(F.col("_t").isNull()).alias("orphan_id_tempo"),
        F.count_if(F.col("_l").isNull()).alias("orphan_id_localidade"),
        F.count_if(area.isNull() | F.isnan(area) | (area == 0)).alias("invalid_area"),
    )


def orphan_facts(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    c = fact_check_counts(fact, dim_time, dim_location)
    return c.select(
        F.stack(
            F.lit(2),
            F.lit("id_tempo"), F.col("orphan_id_tempo"),
            F.lit("id_localidade"), F.col("orphan_id_localidade"),
        ).alias("foreign_key", "orphans")
    )


def check_invalid_area(fact: DataFrame) -> DataFrame:
    area = F.col("area_km")
    c = fact.agg(F.count_if(area.isNull() | F.isnan(area) | (area == 0)).alias("invalid_area"))
    return c.select("invalid_area", F.lit("warning").alias("severity"), (F.col("invalid_area") == 0).alias("passed"))


def fact_stats(fact: DataFrame) -> DataFrame:
    a = F.when(~F.isnan("area_km"), F.col("area_km"))
    return fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(a).alias("area_total"),
        F.avg(a).alias("area_mean"),
        F.min(a).alias("area_min"),
        F.max(a).alias("area_max"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table and whether it has rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("not_empty", F.col("row_count") > 0)


def integrity_report(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    """The seven checks: three non-empty tables, two orphan counts, invalid areas, overall."""
    c = fact_check_counts(fact, dim_time, dim_location)
    # The three counts run as branches of one job and come back as one list.
    counts = {
        r["name"]: r
        for r in c.select(F.lit("fact").alias("name"), "*")
        .unionByName(
            dim_time.agg(F.count(F.lit(1)).alias("facts")).select(F.lit("dim_time").alias("name"), "*"),
            allowMissingColumns=True,
        )
        .unionByName(
            dim_location.agg(F.count(F.lit(1)).alias("facts")).select(F.lit("dim_location").alias("name"), "*"),
            allowMissingColumns=True,
        )
        .collect()
    }
    row = counts["fact"]
    n_time = counts["dim_time"]["facts"]
    n_loc = counts["dim_location"]["facts"]
    checks = [
        ("dim_time_not_empty", "error", n_time, n_time > 0),
        ("dim_location_not_empty", "error", n_loc, n_loc > 0),
        ("fact_not_empty", "error", row["facts"], row["facts"] > 0),
        ("orphan_id_tempo", "error", row["orphan_id_tempo"], row["orphan_id_tempo"] == 0),
        ("orphan_id_localidade", "error", row["orphan_id_localidade"], row["orphan_id_localidade"] == 0),
        ("invalid_area", "warning", row["invalid_area"], row["invalid_area"] == 0),
    ]
    failed = sum(1 for _, sev, _, ok in checks if sev == "error" and not ok)
    checks.append(("overall", "error", failed, failed == 0))
    spark: SparkSession = fact.sparkSession
    return spark.createDataFrame(
        [(n, s, int(o), bool(p)) for n, s, o, p in checks],
        "check_name string, severity string, observed bigint, passed boolean",
    )


def assert_passed(report: DataFrame) -> None:
    """Raise ``IntegrityError`` when an error-level check failed."""
    failed = report.filter((F.col("severity") == "error") & ~F.col("passed")).collect()
    if failed:
        raise IntegrityError("integrity checks failed: " + ", ".join(f"{r.check_name}={r.observed}" for r in failed))


def fact_batch_audit(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per stored delivery batch: facts, area, years covered and orphans.

    Shows what a batch replacement would remove and where orphans come from.
    One pass over the fact, with both dimensions' key sets broadcast.
    """
    t = dim_time.select("id_tempo").distinct().withColumn("_t", F.lit(True))
    l = dim_location.select("id_localidade").distinct().withColumn("_l", F.lit(True))
    joined = fact.join(t, "id_tempo", "left").join(l, "id_localidade", "left")
    return joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("area_km").alias("area_km"),
        F.min("ano").alias("first_year"),
        F.max("ano").alias("last_year"),
        F.count_if(F.col("_t").isNull()).alias("orphan_id_tempo"),
        F.count_if(F.col("_l").isNull()).alias("orphan_id_localidade"),
    )
