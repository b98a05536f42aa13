"""Jobs over the yearly clearing-rate file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearwatch.jobs.common import RATES_CTE, annual_rates
from clearwatch.operators import annual as ops


def read_annual_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard column names and numeric areas; fails on an unparseable area."""
    return annual_rates(spark, data_dir)


def annual_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cleared area per year and its percent change from the previous year."""
    return ops.annual_total(annual_rates(spark, data_dir))


def annual_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked within each year by cleared area, no cut-off."""
    return ops.annual_state_ranking(annual_rates(spark, data_dir))


def share_within_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rate line as a percentage of its year's total."""
    return ops.share_within_year(annual_rates(spark, data_dir))


def annual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and sample deviation of the year's rate lines."""
    return ops.annual_stats(annual_rates(spark, data_dir))


def cagr_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound annual growth of the total area between the first and last year."""
    return ops.cagr(annual_rates(spark, data_dir)).select("first_year", "last_year", "first_area", "last_area", "cagr")


def cagr_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound annual growth of each state's area between its first and last year."""
    return ops.cagr(annual_rates(spark, data_dir), ["estado"]).select(
        "estado", "first_year", "last_year", "first_area", "last_area", "cagr"
    )


def boundary_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate lines of the first and of the last year, labelled first/last."""
    return ops.boundary_year_rows(annual_rates(spark, data_dir))


def annual_trend_slope_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope and intercept of each state's yearly area."""
    return ops.annual_trend_slope_by_state(annual_rates(spark, data_dir))


def forecast_annual_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's area per state from a line fitted to its latest ten years."""
    return ops.forecast_annual_area(annual_rates(spark, data_dir))


# DuckDB statements of what the jobs above return.
READ_ANNUAL_RATES_SQL = f"WITH {RATES_CTE} SELECT ano, area_km2, estado FROM rates"

_YEAR_TOTALS = f"""WITH {RATES_CTE},
t AS (SELECT ano, CAST(coalesce(sum(area_km2), 0) AS DOUBLE) AS area_km2 FROM rates GROUP BY ano)"""

_STATE_TOTALS = f"""WITH {RATES_CTE},
t AS (SELECT estado, ano, CAST(coalesce(sum(area_km2), 0) AS DOUBLE) AS area_km2 FROM rates GROUP BY estado, ano)"""

ANNUAL_TOTAL_SQL = _YEAR_TOTALS + """
SELECT ano, area_km2, (area_km2 / nullif(lag(area_km2) OVER (ORDER BY ano), 0) - 1) * 100 AS yoy FROM t"""

ANNUAL_STATE_RANKING_SQL = _STATE_TOTALS + """
SELECT ano, estado, area_km2,
       CAST(row_number() OVER (PARTITION BY ano ORDER BY area_km2 DESC, estado ASC) AS INTEGER) AS position FROM t"""

SHARE_WITHIN_YEAR_SQL = f"""WITH {RATES_CTE}
SELECT ano, estado, area_km2, area_km2 / nullif(sum(area_km2) OVER (PARTITION BY ano), 0) * 100 AS percentual FROM rates"""

ANNUAL_STATS_SQL = f"""WITH {RATES_CTE}
SELECT ano, avg(area_km2) AS media, quantile_cont(area_km2, 0.5) AS mediana, stddev_samp(area_km2) AS desvio_padrao
FROM rates GROUP BY ano"""

_CAGR = """CASE WHEN last_year > first_year AND first_area <> 0
  THEN pow(last_area / first_area, 1.0 / (last_year - first_year)) - 1 END"""

CAGR_TOTAL_SQL = _YEAR_TOTALS + f""",
b AS (SELECT min(ano) AS first_year, max(ano) AS last_year FROM t)
SELECT first_year, last_year, f.area_km2 AS first_area, l.area_km2 AS last_area, {_CAGR} AS cagr
FROM b JOIN t f ON f.ano = b.first_year JOIN t l ON l.ano = b.last_year"""

CAGR_BY_STATE_SQL = _STATE_TOTALS + f""",
b AS (SELECT estado, min(ano) AS first_year, max(ano) AS last_year FROM t GROUP BY estado)
SELECT b.estado, first_year, last_year, f.area_km2 AS first_area, l.area_km2 AS last_area, {_CAGR} AS cagr
FROM b JOIN t f ON f.estado = b.estado AND f.ano = b.first_year JOIN t l ON l.estado = b.estado AND l.ano = b.last_year"""

BOUNDARY_YEAR_ROWS_SQL = f"""WITH {RATES_CTE}
SELECT 'first' AS boundary, ano, estado, area_km2 FROM rates WHERE ano = (SELECT min(ano) FROM rates)
UNION ALL
SELECT 'last' AS boundary, ano, estado, area_km2 FROM rates WHERE ano = (SELECT max(ano) FROM rates)"""

ANNUAL_TREND_SLOPE_BY_STATE_SQL = _STATE_TOTALS + """
SELECT estado, CAST(count(*) AS BIGINT) AS years,
       CASE WHEN count(*) >= 2 THEN regr_slope(area_km2, ano) END AS slope_km2_per_year,
       CASE WHEN count(*) >= 2 THEN regr_intercept(area_km2, ano) END AS intercept
FROM t GROUP BY estado"""

FORECAST_ANNUAL_AREA_SQL = _STATE_TOTALS + """,
r AS (SELECT *, row_number() OVER (PARTITION BY estado ORDER BY ano DESC) AS rn FROM t),
f AS (SELECT estado, max(ano) AS last_year, count(*) AS n, regr_slope(area_km2, ano) AS b,
             regr_intercept(area_km2, ano) AS a FROM r WHERE rn <= 10 GROUP BY estado)
SELECT estado, CAST(last_year AS INTEGER) AS last_year, CAST(last_year + 1 AS INTEGER) AS forecast_year,
       CASE WHEN n >= 2 THEN a + b * (last_year + 1) END AS forecast_km2
FROM f"""
