"""How alerts changed over time: versions, maturity of monthly figures, redeliveries.

An alert may be delivered again with another content. These operators take
records as delivered and compare each version with the one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwatch.functions import nan_to_null, utc_date
from clearwatch.operators.contract import passes_contract
from clearwatch.operators.silver import is_year_code, parse_alerts
from clearwatch.session import ensure_checkpoint_dir

CONTENT = ["state", "sub_class", "image_date", "area_km"]


def version_history(records: DataFrame) -> DataFrame:
    """Every version of each alert id with the time span in which it was valid.

    A version is a run of deliveries with equal content; content that returns
    later starts a new one. Of records delivered at the same time the one with
    the largest area counts. Both groupings share one shuffle on the id.
    """
    area = nan_to_null("area_km")
    content = F.struct(area.isNotNull().alias("has_area"), area.alias("area_km"), *CONTENT[:3])
    delivered = records.select("uid", "delivered_at", content.alias("c")).repartition("uid")
    delivered = delivered.groupBy("uid", "delivered_at").agg(F.max("c").alias("c"))
    w = Window.partitionBy("uid").orderBy("delivered_at")
    starts = delivered.withColumn("continues", F.col("c").eqNullSafe(F.lag("c").over(w))).where("NOT continues")
    until = F.lead("delivered_at").over(w)
    return starts.select(
        "uid", F.row_number().over(w).alias("version"), *[F.col(f"c.{x}").alias(x) for x in CONTENT],
        F.col("delivered_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"),
    )


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def area_maturity(records: DataFrame) -> DataFrame:
    """Alerts and area known for each image month at the end of that month and of each later one.

    The figures come from signed changes: in each month of delivery the last
    version of an alert adds its area to its image month and takes away that of
    the version known before. Changes are summed per image month and month of
    delivery, and then added up over the months; alerts are never joined with
    months. Sums are decimal, so that what was added and taken away leaves
    exactly nothing.
    """
    silver = ~is_year_code("tipo_degradacao") & passes_contract()
    rows = parse_alerts(records, lineage=True).select(
        "uid", _month_number(utc_date("delivered_at")).alias("month"),
        F.struct("delivered_at", F.col("area_km").isNotNull().alias("has_area"), "area_km", F.when(silver, F.col("ano_mes")).alias("ano_mes")).alias("v"),
    )
    known = rows.repartition("uid").groupBy("uid", "month").agg(F.max("v").alias("v"))
    before = F.lag("v").over(Window.partitionBy("uid").orderBy("month"))

    def change(version: str, sign: int) -> Column:
        area = F.col(f"{version}.area_km").cast("decimal(38,18)")
        return F.struct(F.col(f"{version}.ano_mes"), F.lit(sign).alias("alerts"), (area if sign > 0 else -area).alias("area"))

    changes = known.withColumn("before", before).select("month", F.inline(F.array(change("v", 1), change("before", -1)))).where("ano_mes IS NOT NULL")
    image_month = F.substring("ano_mes", 1, 4).cast("int") * 12 + F.substring("ano_mes", 6, 2).cast("int") - 1
    # From here on there is at most one row per image month and month of delivery.
    changes = changes.groupBy("ano_mes", F.greatest(F.lit(0), F.col("month") - image_month).alias("delay_months")).agg(
        F.sum("alerts").alias("alerts"), F.sum("area").alias("area")
    )
    last = records.agg(_month_number(utc_date(F.max("delivered_at"))).alias("last"))
    months = changes.select("ano_mes").distinct().join(F.broadcast(last), image_month <= F.col("last"))
    grid = months.select("ano_mes", F.explode(F.sequence(F.lit(0), F.col("last") - image_month)).alias("delay_months"))
    so_far = Window.partitionBy("ano_mes").orderBy("delay_months")
    full = grid.join(changes, ["ano_mes", "delay_months"], "left").select(
        "ano_mes", "delay_months",
        F.coalesce(F.sum("alerts").over(so_far), F.lit(0)).alias("alerts"),
        F.coalesce(F.sum("area").over(so_far), F.lit(0)).cast("double").alias("area_km"),
    )
    latest = F.last("area_km").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return full.withColumn("pct_of_latest", F.try_divide(F.col("area_km"), latest) * 100)


def nowcast(maturity: DataFrame) -> DataFrame:
    """The area each image month will show once late and corrected alerts have come in.

    ``maturity`` is what ``area_maturity`` returns. Only what had arrived by
    the end of the latest image month is used. The growth from one month of
    delay to the next, summed over the months for which both are known, is
    carried on to the age of the oldest month. ``latest_area_km`` is what the
    month shows in the whole input.
    """
    ensure_checkpoint_dir(maturity.sparkSession)
    # A row per image month and month of delay, so a few hundred squared at most.
    rows = maturity.select("ano_mes", "delay_months", "area_km").checkpoint()
    month = F.substring("ano_mes", 1, 4).cast("int") * 12 + F.substring("ano_mes", 6, 2).cast("int")
    known = month + F.col("delay_months") <= F.lit(rows.agg(F.max(month)).first()[0])
    later = F.lead("area_km").over(Window.partitionBy("ano_mes").orderBy("delay_months"))
    steps = rows.where(known).withColumn("later", later).where("later IS NOT NULL").groupBy("delay_months").agg(
        F.coalesce(F.try_divide(F.sum("later"), F.sum("area_km")), F.lit(1.0)).alias("growth")
    )
    growth = steps.select("delay_months", F.product("growth").over(Window.orderBy(F.desc("delay_months"))).alias("growth"))
    now = rows.groupBy("ano_mes").agg(
        F.max(F.when(known, F.col("delay_months"))).alias("delay_months"),
        F.max_by("area_km", F.when(known, F.col("delay_months"))).alias("known_area_km"), F.max_by("area_km", "delay_months").alias("latest_area_km"),
    )
    estimate = F.col("known_area_km") * F.coalesce("growth", F.lit(1.0))
    return now.join(growth, "delay_months", "left").select("ano_mes", "delay_months", "known_area_km", estimate.alias("estimated_area_km"), "latest_area_km")


def redelivery_changes(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Alerts that a delivery adds to, withdraws from or changes in the one it replaces.

    Each record counts for its own delivery and as the old side of the next
    delivery of the batch. Grouping by content first tells which contents stand
    on one side only, so no set of contents is gathered.
    """
    records = records.withColumn("area_km", nan_to_null("area_km"))
    order = Window.partitionBy("batch_id").orderBy("delivery_seq")
    filled = deliveries.join(records.select("delivery_seq").distinct(), "delivery_seq", "left_semi")
    pairs = filled.select("delivery_seq", "batch_id", F.lag("delivery_seq").over(order).alias("replaced_seq")).where("replaced_seq IS NOT NULL")
    sides = pairs.select(
        "batch_id", "replaced_seq", F.col("delivery_seq").alias("pair"),
        F.inline(F.array(F.struct(F.col("delivery_seq"), F.lit(True).alias("new")), F.struct(F.col("replaced_seq").alias("delivery_seq"), F.lit(False).alias("new")))),
    )
    per_content = records.join(sides, "delivery_seq").groupBy("pair", "batch_id", "replaced_seq", "uid", *CONTENT).agg(
        F.bool_or("new").alias("after"), F.bool_or(~F.col("new")).alias("before")
    )
    area = F.col("area_km")
    per_alert = per_content.groupBy("pair", "batch_id", "replaced_seq", "uid").agg(
        F.bool_or("after").alias("after"), F.bool_or("before").alias("before"), F.bool_and(F.col("after") & F.col("before")).alias("equal"),
        F.max(F.when(F.col("before"), area)).alias("area_before"), F.max(F.when(F.col("after"), area)).alias("area_after"),
    )
    change = F.when(~F.col("before"), "added").when(~F.col("after"), "withdrawn").otherwise("changed")
    return per_alert.where("NOT equal").select(
        F.col("pair").alias("delivery_seq"), "uid", "batch_id", "replaced_seq", change.alias("change"), "area_before", "area_after"
    )
