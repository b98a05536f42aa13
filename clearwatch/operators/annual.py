"""Analytics over the yearly clearing-rate file (one line per year and state).

The file is small and fixed in size (one line per year and state), but every
operator is still written as grouped aggregates and windows partitioned by
their keys, so the same code runs unchanged over a longer history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwatch.functions import parse_brazilian_number
from clearwatch.operators.alerts import top_n_per_group


def parse_annual_rates(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Standard names and numeric areas: ``ano``, ``area_km2``, ``estado``.

    ``strict`` fails the job on an area text that is not a number.
    """
    return raw.select(
        F.col("year").cast("int").alias("ano"),
        parse_brazilian_number("area_km2", strict=strict).alias("area_km2"),
        F.col("uf").alias("estado"),
    )


def yearly_totals(rates: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sum of non-null areas per year (and ``keys``); 0 when all are null."""
    keys = keys or []
    return rates.groupBy(*keys, "ano").agg(F.coalesce(F.sum("area_km2"), F.lit(0.0)).alias("area_km2"))


def pct_change(value: str, order: str, partition: list[str] | None = None) -> F.Column:
    """Percent change from the previous row; null first and on a zero or null divisor."""
    w = Window.partitionBy(*(partition or [])).orderBy(order)
    return (F.try_divide(F.col(value), F.lag(value).over(w)) - F.lit(1.0)) * F.lit(100.0)


def annual_total(rates: DataFrame) -> DataFrame:
    """Total per year with the percent change from the previous present year.

    The window is unpartitioned but runs over one row per year.
    """
    t = yearly_totals(rates)
    return t.withColumn("yoy", pct_change("area_km2", "ano")).select("ano", "area_km2", "yoy")


def annual_state_ranking(rates: DataFrame) -> DataFrame:
    t = yearly_totals(rates, ["estado"])
    order = Window.partitionBy("ano").orderBy(F.col("area_km2").desc(), F.col("estado").asc())
    return t.select("ano", "estado", "area_km2", F.row_number().over(order).alias("position"))


def share_within_year(rates: DataFrame) -> DataFrame:
    w = Window.partitionBy("ano")
    pct = F.try_divide(F.col("area_km2"), F.sum("area_km2").over(w)) * F.lit(100.0)
    return rates.select("ano", "estado", "area_km2", pct.alias("percentual"))


def annual_stats(rates: DataFrame) -> DataFrame:
    """Mean, exact median and sample deviation of the year's lines."""
    return rates.groupBy("ano").agg(
        F.avg("area_km2").alias("media"),
        F.median("area_km2").cast("double").alias("mediana"),
        F.stddev_samp("area_km2").alias("desvio_padrao"),
    )


def _cagr(first_year, last_year, first_area, last_area):
    years = (last_year - first_year).cast("double")
    ratio = F.try_divide(last_area, first_area)
    value = F.pow(ratio, F.lit(1.0) / years) - F.lit(1.0)
    return F.when((years > 0) & (first_area != 0), value)


def cagr(rates: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Compound annual growth between the first and last year of each group.

    Yearly totals come first (one row per group and year); ``min_by`` and
    ``max_by`` then pick the boundary totals in the same aggregation.
    """
    keys = keys or []
    t = yearly_totals(rates, keys)
    g = t.groupBy(*keys).agg(
        F.min("ano").alias("first_year"),
        F.max("ano").alias("last_year"),
        F.min_by("area_km2", "ano").alias("first_area"),
        F.max_by("area_km2", "ano").alias("last_area"),
    )
    return g.withColumn(
        "cagr", _cagr(F.col("first_year"), F.col("last_year"), F.col("first_area"), F.col("last_area"))
    )


def boundary_year_rows(rates: DataFrame) -> DataFrame:
    """Lines of the first and of the last year, labelled ``first`` / ``last``.

    The bounds are one row; each side is an equi-join on ``ano`` with it.
    """
    bounds = rates.agg(F.min("ano").alias("first"), F.max("ano").alias("last"))
    out = None
    for label in ("first", "last"):
        side = rates.join(F.broadcast(bounds.select(F.col(label).alias("ano"))), "ano").select(
            F.lit(label).alias("boundary"), "ano", "estado", "area_km2"
        )
        out = side if out is None else out.unionByName(side)
    return out


def linear_trend(totals: DataFrame, keys: list[str], x: str = "ano", y: str = "area_km2") -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group."""
    n = F.count(F.lit(1))
    return totals.groupBy(*keys).agg(
        n.alias("years"),
        F.when(n >= 2, F.regr_slope(y, x)).alias("slope"),
        F.when(n >= 2, F.regr_intercept(y, x)).alias("intercept"),
        F.max(x).alias("last_x"),
    )


def annual_trend_slope_by_state(rates: DataFrame) -> DataFrame:
    t = linear_trend(yearly_totals(rates, ["estado"]), ["estado"])
    return t.select("estado", "years", F.col("slope").alias("slope_km2_per_year"), "intercept")


def forecast_annual_area(rates: DataFrame, window_years: int = 10) -> DataFrame:
    """Next year's area per state from a line fitted to its latest years."""
    t = yearly_totals(rates, ["estado"])
    recent = top_n_per_group(t, ["estado"], [F.col("ano").desc()], window_years, out="recency")
    fit = linear_trend(recent, ["estado"])
    nxt = F.col("last_x") + 1
    return fit.select(
        "estado",
        F.col("last_x").cast("int").alias("last_year"),
        nxt.cast("int").alias("forecast_year"),
        (F.col("intercept") + F.col("slope") * nxt).alias("forecast_km2"),
    )
