"""Delivery-level operators: redeliveries, corrections, lateness, batch audit.

These work on alert records as delivered (one row per delivered record,
including repeats and corrections of the same ``uid``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwatch import schemas
from clearwatch.functions import label_degradation_type, nan_to_null, parse_image_date, utc_date
from clearwatch.functions.lookups import VALID_STATE_CODES, suggested_state_code
from clearwatch.operators.contract import passes_contract
from clearwatch.operators.silver import candidate_rows, is_year_code, parse_alerts

# Columns that make up an alert's content; delivery metadata is excluded.
CONTENT_COLUMNS = [c for c in schemas.ALERT_COLUMNS if c not in ("delivered_at", "batch_id", "file_name")]


def version_order(latest: bool, columns: list[str] = schemas.ALERT_COLUMNS) -> list[Column]:
    """Delivery order of the versions of one uid; remaining columns break ties."""
    ts = F.col("delivered_at").desc() if latest else F.col("delivered_at").asc()
    rest = [F.col(c).asc_nulls_last() for c in columns if c not in ("uid", "delivered_at", "area_km")]
    return [ts, F.col("area_km").desc_nulls_last(), *rest]


def one_version_per_uid(records: DataFrame, latest: bool = True) -> DataFrame:
    """The latest (or first) delivered version of each alert id.

    Among versions delivered at the same time the largest area wins, nulls
    last; the other columns only make the choice deterministic. Records are
    dealt by uid before they are sorted: ids seldom repeat within a file, and
    sorting whole files first would take memory for every record of one.
    """
    w = Window.partitionBy("uid").orderBy(*version_order(latest))
    return (
        records.repartition("uid").withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def alert_corrections(records: DataFrame) -> DataFrame:
    """Alert ids delivered with differing content, and their first/last areas.

    Two grouped passes. Per (uid, content) a hash aggregation collapses
    exact repeats, keeping their count and first and last delivery times;
    since the area is part of the content, each version has one area. Per
    uid, ``min``/``max`` over (delivery time, area order) structs then pick
    the boundary areas from the few versions. NaN counts as the largest area.
    Both groupings share one shuffle on the id.
    """
    per_version = records.select(*CONTENT_COLUMNS, "delivered_at").repartition("uid").groupBy(*CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_ts"),
        F.max("delivered_at").alias("last_ts"),
    )
    area = F.col("area_km")
    per_uid = per_version.groupBy("uid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.min(F.struct(F.col("first_ts").alias("ts"), area.isNull().alias("null_area"), (~F.isnan(area)).alias("number"), (-area).alias("neg"), area.alias("area"))).alias("first"),
        F.max(F.struct(F.col("last_ts").alias("ts"), area.isNotNull().alias("has_area"), area.alias("area"))).alias("last"),
    )
    return per_uid.filter(F.col("versions") >= 2).select(
        "uid", "versions", "deliveries",
        F.col("first.ts").alias("first_delivered"),
        F.col("last.ts").alias("last_delivered"),
        F.col("first.area").alias("first_area"),
        F.col("last.area").alias("last_area"),
    )


def late_alert_report(records: DataFrame, late_days: int = 60) -> DataFrame:
    """Per delivery batch: rows, dated rows, rows more than ``late_days`` late, max lag."""
    lag = F.datediff(utc_date("delivered_at"), parse_image_date("image_date"))
    return (
        records.select("batch_id", lag.alias("lag_days"))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("lag_days").alias("dated_rows"),
            F.count_if(F.col("lag_days") > late_days).alias("late_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def delivery_batch_summary(records: DataFrame) -> DataFrame:
    """Per batch: rows and files received, year-code, Silver and quarantined rows.

    Rows are classified with the Silver rules, aggregated per (batch, file)
    and then per batch, so distinct files are counted without a separate
    distinct aggregation.
    """
    parsed = parse_alerts(records, lineage=True)
    year_code = is_year_code("tipo_degradacao")
    silver = ~year_code & passes_contract()
    per_file = parsed.groupBy("batch_id", "file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(year_code).alias("year_code_rows"),
        F.count_if(silver).alias("silver_rows"),
        F.min(F.when(silver, F.col("data_imagem"))).alias("first_date"),
        F.max(F.when(silver, F.col("data_imagem"))).alias("last_date"),
    )
    per_batch = per_file.groupBy("batch_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("year_code_rows").cast("long").alias("year_code_rows"),
        F.sum("silver_rows").cast("long").alias("silver_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    quarantined = F.col("rows") - F.col("year_code_rows") - F.col("silver_rows")
    return per_batch.select(
        "batch_id", "rows", "files", "year_code_rows", "silver_rows",
        quarantined.alias("quarantined_rows"), "first_date", "last_date",
    )


def state_code_audit(records: DataFrame) -> DataFrame:
    """Raw state values that are not valid codes, with counts and a suggested fix."""
    counts = records.groupBy("state").agg(F.count(F.lit(1)).alias("rows"))
    valid = F.col("state").isin(*VALID_STATE_CODES)
    return counts.filter(F.col("state").isNull() | ~valid).select(
        "state", "rows", suggested_state_code("state").alias("suggested")
    )


def double_count_report(records: DataFrame) -> DataFrame:
    """Alerts and area per month, state and type over all records, and over the current record of each alert id only.

    One pass marks the record that counts for each id. Columns that can't
    change a figure are left out before the shuffle on the id.
    """
    used = ["uid", "state", "main_class", "sub_class", "image_date", "area_km", "delivered_at"]
    records = records.withColumn("area_km", nan_to_null("area_km")).select(*used)
    order = Window.partitionBy("uid").orderBy(*version_order(latest=True, columns=used))
    marked = records.withColumn("current", F.row_number().over(order) == 1)
    silver = candidate_rows(marked, lineage=False, keep=["current"]).filter(passes_contract())
    current = F.when(F.col("current"), F.col("area_km"))
    sums = silver.groupBy("ano", "ano_mes", "estado", label_degradation_type("tipo_degradacao").alias("tipo_desmatamento")).agg(
        F.count(F.lit(1)).alias("alerts_all"), F.count(current).alias("alerts_current"),
        F.sum("area_km").alias("area_all"), F.coalesce(F.sum(current), F.lit(0.0)).alias("area_current"),
    )
    return sums.withColumn("area_ratio", F.try_divide("area_all", "area_current"))
