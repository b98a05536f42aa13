"""Analytics over alert rows: totals, shares, profiles, rankings and series.

Inputs are either parsed raw rows (``silver.parse_alerts``; used for the
totals taken before type cleaning) or Silver rows (``silver.silver_rows``).
Every operator aggregates first, with partial aggregation on each task, so
the shuffles carry per-group partial sums rather than alert rows; windows
run only over the aggregated rows, partitioned by their group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwatch.functions import label_degradation_type, state_to_region
from clearwatch.operators.quantiles import exact_quantiles
from clearwatch.operators.silver import drop_year_coded_types


def _area_sum(column: str = "area_km") -> Column:
    """Sum of the non-null areas; 0 when the group has none."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def share_of_total(value: str, partition: list[str] | None = None) -> Column:
    """``value`` as a percentage of its sum over ``partition`` (all rows if None).

    Null when that sum is 0. Meant for aggregated rows: an empty partition
    puts every row in one window, which is fine for a few thousand groups.
    """
    w = Window.partitionBy(*(partition or []))
    return F.try_divide(F.col(value), F.sum(value).over(w)) * F.lit(100.0)


def totals_by(parsed: DataFrame, key: str, out: str = "area_km") -> DataFrame:
    """Area per non-null ``key`` value, 0 when all areas of a group are null."""
    return parsed.filter(F.col(key).isNotNull()).groupBy(key).agg(_area_sum().alias(out))


def area_by_year(parsed: DataFrame) -> DataFrame:
    return totals_by(parsed, "ano")


def area_by_month(parsed: DataFrame) -> DataFrame:
    return totals_by(parsed, "ano_mes")


def area_by_state(parsed: DataFrame) -> DataFrame:
    """Area per raw state value (exact text) and its share of the total."""
    t = totals_by(parsed, "estado", "area_total_estado_km2")
    return t.withColumn("pct_estado", share_of_total("area_total_estado_km2"))


def area_by_type(parsed: DataFrame) -> DataFrame:
    """Area per degradation type after the year-code drop, with its share."""
    t = totals_by(drop_year_coded_types(parsed), "tipo_degradacao", "area_total_tipo_km2")
    return t.withColumn("pct_tipo", share_of_total("area_total_tipo_km2"))


def describe_area(silver: DataFrame, column: str = "area_km", accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of one column.

    Quartiles are exact by default (linear interpolation between order
    statistics), computed with a distributed sort (``exact_quantiles``).
    With ``accuracy`` they come from ``percentile_approx`` in the same single
    aggregation instead, with a rank error of at most ``n / accuracy``.
    """
    c = F.col(column)
    probs = [0.25, 0.5, 0.75]
    moments = [
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    ]
    if accuracy is not None:
        agg = silver.agg(*moments, F.percentile_approx(c, probs, accuracy).alias("q"))
        return agg.select(
            "n", "mean", "std", "min",
            *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["q25", "q50", "q75"])],
            "max",
        )
    m = silver.agg(*moments).first()
    q = exact_quantiles(silver, column, probs) if m["n"] else [None, None, None]
    return silver.sparkSession.createDataFrame(
        [(m["n"], m["mean"], m["std"], m["min"], q[0], q[1], q[2], m["max"])],
        "n bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double",
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, and rows that repeat an earlier row in every column.

    Grouping by every column compares nulls as equal; each group of k equal
    rows contributes k - 1 duplicates. Nothing is removed.
    """
    groups = df.groupBy(*df.columns).count()
    return groups.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicates"),
    )


def date_range(silver: DataFrame, column: str = "data_imagem") -> DataFrame:
    return silver.agg(F.min(column).alias("first_date"), F.max(column).alias("last_date"))


def sorted_state_list(silver: DataFrame) -> DataFrame:
    """Number of distinct state codes and their sorted, comma-joined list.

    Distinct states are found with a grouped aggregation first, so only the
    few distinct values reach the final one-row aggregate.
    """
    states = silver.select("estado").distinct()
    return states.agg(
        F.count("estado").alias("n_states"),
        F.array_join(F.sort_array(F.collect_list("estado")), ", ").alias("states"),
    )


def with_type_label(df: DataFrame, source: str = "tipo_degradacao", out: str = "label") -> DataFrame:
    return df.withColumn(out, label_degradation_type(source))


def type_mix_by_state(silver: DataFrame) -> DataFrame:
    """Share of each labelled type in a state's area."""
    g = with_type_label(silver).groupBy("estado", "label").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("area_km").alias("area_km")
    )
    return g.withColumn("pct_of_state", share_of_total("area_km", ["estado"]))


def semester_area_by_state(silver: DataFrame) -> DataFrame:
    return silver.groupBy("estado", "ano", "semestre").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("area_km").alias("area_km")
    )


def region_year_summary(silver: DataFrame) -> DataFrame:
    """Alerts, area and contributing states per region and year.

    States are counted from per-(region, year, state) partial results, so
    the distinct count never needs a second pass over alert rows.
    """
    per_state = (
        silver.withColumn("regiao", state_to_region("estado"))
        .groupBy("regiao", "ano", "estado")
        .agg(F.count(F.lit(1)).alias("alerts"), F.sum("area_km").alias("area_km"))
    )
    return per_state.groupBy("regiao", "ano").agg(
        F.sum("alerts").cast("long").alias("alerts"),
        F.sum("area_km").alias("area_km"),
        F.count("estado").alias("states"),
    )


def daily_alert_counts_by_state(silver: DataFrame) -> DataFrame:
    return silver.groupBy("data_imagem", "estado").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("area_km").alias("area_km")
    )


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, out: str = "position") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1.

    Spark plans ``row_number() <= n`` with a partial per-task group limit
    before the shuffle, so a hot group ships at most ``n`` rows per task
    instead of all its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= n)


def largest_alerts_per_state(silver: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("area_km").desc(), F.col("data_imagem").asc(), F.col("tipo_degradacao").asc()]
    ranked = top_n_per_group(silver.select("estado", "area_km", "data_imagem", "tipo_degradacao"), ["estado"], order, n)
    return ranked.select("estado", "position", "area_km", "data_imagem", "tipo_degradacao")


def monthly_area(silver: DataFrame, keys: list[str]) -> DataFrame:
    return silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("alerts"), F.sum("area_km").alias("area_km"))


def monthly_area_anomalies(silver: DataFrame, threshold: float = 3.0) -> DataFrame:
    """State-months more than ``threshold`` sample deviations from the state mean."""
    m = monthly_area(silver, ["estado", "ano_mes"])
    w = Window.partitionBy("estado")
    z = F.try_divide(F.col("area_km") - F.avg("area_km").over(w), F.stddev_samp("area_km").over(w))
    m = m.withColumn("z", F.when(F.stddev_samp("area_km").over(w) != 0, z))
    return m.select(
        "estado", "ano_mes", "area_km", "z",
        F.coalesce(F.abs("z") > F.lit(threshold), F.lit(False)).alias("anomaly"),
    )


def peak_month_by_state_year(silver: DataFrame) -> DataFrame:
    """Month with the largest area per state and year; the earliest wins a tie."""
    m = monthly_area(silver, ["estado", "ano", "ano_mes"])
    best = F.min(F.struct((-F.col("area_km")).alias("neg_area"), F.col("ano_mes").alias("ano_mes")))
    g = m.groupBy("estado", "ano").agg(
        F.count(F.lit(1)).alias("months"),
        best.alias("best"),
        F.sum("area_km").alias("year_area_km"),
    )
    return g.select(
        "estado", "ano", "months",
        F.col("best.ano_mes").alias("peak_month"),
        (-F.col("best.neg_area")).alias("peak_area_km"),
        "year_area_km",
    )


def state_month_yoy(silver: DataFrame) -> DataFrame:
    """Per state and calendar month: change against the same month a year earlier."""
    m = monthly_area(silver, ["estado", "ano", "mes"])
    w = Window.partitionBy("estado", "mes").orderBy("ano")
    prev_year, prev_area = F.lag("ano").over(w), F.lag("area_km").over(w)
    yoy = F.try_divide(F.col("area_km"), prev_area) * F.lit(100.0) - F.lit(100.0)
    return m.withColumn(
        "yoy_pct", F.when((prev_year == F.col("ano") - 1) & (prev_area != 0), yoy)
    ).select("estado", "ano", "mes", "alerts", "area_km", "yoy_pct")


def rolling_12m_area_by_state(silver: DataFrame) -> DataFrame:
    """Trailing twelve calendar months of area per state, at each month present.

    The window ranges over a month index (year * 12 + month), so missing
    months count as zero rather than shifting the window.
    """
    m = silver.groupBy("estado", "ano_mes").agg(
        F.sum("area_km").alias("area_month"), F.first("ano").alias("y"), F.first("mes").alias("m")
    )
    idx = F.col("y") * 12 + F.col("m") - 1
    w = Window.partitionBy("estado").orderBy("idx").rangeBetween(-11, 0)
    return m.withColumn("idx", idx).select(
        "estado", "ano_mes", "area_month", F.sum("area_month").over(w).alias("area_12m")
    )


def cumulative_area_by_state(silver: DataFrame) -> DataFrame:
    y = silver.groupBy("estado", "ano").agg(F.sum("area_km").alias("area_km"))
    w = Window.partitionBy("estado").orderBy("ano").rowsBetween(Window.unboundedPreceding, 0)
    return y.withColumn("cumulative_area_km", F.sum("area_km").over(w))


def top_states_per_month(silver: DataFrame, n: int = 3) -> DataFrame:
    m = silver.groupBy("ano_mes", "estado").agg(F.sum("area_km").alias("area_km"))
    ranked = top_n_per_group(m, ["ano_mes"], [F.col("area_km").desc(), F.col("estado").asc()], n)
    return ranked.select("ano_mes", "position", "estado", "area_km")


def approx_median_by(silver: DataFrame, key: str = "estado", column: str = "area_km", accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median per group, rank error at most n / accuracy."""
    return silver.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(column, 0.5, accuracy).alias("median_area"),
    )


def approx_distinct_by(df: DataFrame, keys: list[str], column: str, out: str = "distinct_uids") -> DataFrame:
    """Approximate distinct count of ``column`` per group, from one sketch each.

    A sketch has a fixed size however many values it has seen, and sketches
    of one group are merged across tasks, so a large group is no burden.
    """
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, 14)).alias(out))


def clearing_year(date: Column | str) -> Column:
    """Clearing year of a date: 1 August of Y-1 to 31 July of Y is year Y."""
    d = F.col(date) if isinstance(date, str) else date
    return F.year(F.add_months(d, 5))


def monthly_profiles(silver: DataFrame) -> DataFrame:
    """Per state: share of its area in each calendar month (12 values, sum 1)."""
    per_month = silver.groupBy("estado", "mes").agg(F.sum("area_km").alias("area_km"))
    share = F.try_divide(F.col("area_km"), F.sum("area_km").over(Window.partitionBy("estado")))
    return per_month.withColumn("share", F.coalesce(share, F.lit(0.0)))


def preview_rows(df: DataFrame, order: list[str] | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` rows under ``order`` (all columns by default).

    A sorted limit: Spark keeps the top ``n`` per task before merging, so
    only ``n`` rows per task move.
    """
    return df.orderBy(*(order or df.columns)).limit(n)
