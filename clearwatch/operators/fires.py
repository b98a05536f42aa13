"""Analytics over the monthly fire-count matrix (one row per year)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwatch.schemas import MONTH_COLUMNS

# Display names of the months, January to December, as used for peak months.
MONTH_NAMES = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]


def fire_years(matrix: DataFrame) -> DataFrame:
    """Year rows only: the label is digits; summary footers are dropped."""
    return matrix.filter(F.col("rotulo").rlike(r"^[0-9]+\z")).select(
        F.col("rotulo").try_cast("int").alias("ano"), *MONTH_COLUMNS, "total"
    )


def fire_months_long(years: DataFrame) -> DataFrame:
    """One row per year and present month: ``ano``, ``mes``, ``focos``."""
    pairs = F.stack(
        F.lit(12), *[x for i, m in enumerate(MONTH_COLUMNS) for x in (F.lit(i + 1), F.col(m))]
    ).alias("mes", "focos")
    return years.select("ano", pairs).filter(F.col("focos").isNotNull())


def fire_year_metrics(years: DataFrame) -> DataFrame:
    """Monthly mean, peak month, change of the total and trailing 3-year mean.

    The change and the rolling mean go by previous rows in year order; the
    window is unpartitioned but runs over one row per year.
    """
    months = F.array(*MONTH_COLUMNS)
    present = F.array_compact(months)
    mean = F.try_divide(F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x), F.size(present))
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    peak = F.try_element_at(names, F.array_position(months, F.array_max(months)).cast("int"))
    w = Window.orderBy("ano")
    prev = F.lag("total").over(w)
    yoy = (F.try_divide(F.col("total"), prev) - F.lit(1.0)) * F.lit(100.0)
    frame = w.rowsBetween(-2, 0)
    rolling = F.when(F.count("total").over(frame) == 3, F.avg("total").over(frame))
    return years.select(
        "ano", "total",
        mean.alias("media_mensal"),
        F.when(F.size(present) > 0, peak).alias("mes_pico"),
        yoy.alias("yoy_total"),
        rolling.alias("rolling3_total"),
    )


def fire_monthly_climatology(years: DataFrame) -> DataFrame:
    """Mean count of each calendar month across years, and its share of the cycle."""
    long = fire_months_long(years)
    g = long.groupBy("mes").agg(F.count("focos").alias("years"), F.avg("focos").alias("mean_focos"))
    months = years.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("mes"))
    full = months.join(g, "mes", "left").select(
        "mes", F.coalesce("years", F.lit(0)).cast("long").alias("years"), "mean_focos"
    )
    pct = F.try_divide(F.col("mean_focos"), F.sum("mean_focos").over(Window.partitionBy())) * F.lit(100.0)
    return full.withColumn("pct_of_cycle", pct)
