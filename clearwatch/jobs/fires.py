"""Jobs over the monthly fire-count matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearwatch.jobs.common import FIRE_YEARS_CTE, fire_year_rows
from clearwatch.operators import fires as ops


def read_fire_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year rows of the fire matrix; summary footers dropped."""
    return fire_year_rows(spark, data_dir)


def fire_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: monthly mean, peak month, change of the total and 3-year rolling mean."""
    return ops.fire_year_metrics(fire_year_rows(spark, data_dir))


def fire_months_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fire matrix as one row per year and present month."""
    return ops.fire_months_long(fire_year_rows(spark, data_dir))


def fire_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fire count of each calendar month across years and its share of the cycle."""
    return ops.fire_monthly_climatology(fire_year_rows(spark, data_dir))


# DuckDB statements of what the jobs above return.
_MONTHS = "janeiro, fevereiro, marco, abril, maio, junho, julho, agosto, setembro, outubro, novembro, dezembro"

READ_FIRE_MATRIX_SQL = f"WITH {FIRE_YEARS_CTE} SELECT * FROM fy"

FIRE_MONTHS_LONG_SQL = f"""WITH {FIRE_YEARS_CTE},
u AS (UNPIVOT (SELECT ano, {_MONTHS} FROM fy) ON {_MONTHS} INTO NAME m VALUE focos)
SELECT ano, CAST(list_position(['janeiro', 'fevereiro', 'marco', 'abril', 'maio', 'junho', 'julho', 'agosto',
       'setembro', 'outubro', 'novembro', 'dezembro'], m) AS INTEGER) AS mes, focos
FROM u WHERE focos IS NOT NULL"""

FIRE_YEAR_METRICS_SQL = f"""WITH {FIRE_YEARS_CTE},
m AS (SELECT ano, total, [{_MONTHS}] AS v FROM fy),
x AS (SELECT ano, total, list_avg(list_filter(v, lambda e: e IS NOT NULL)) AS media_mensal,
             ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
              'Outubro', 'Novembro', 'Dezembro'][list_position(v, list_max(v))] AS mes_pico
      FROM m)
SELECT ano, total, media_mensal, mes_pico,
       (total / nullif(lag(total) OVER (ORDER BY ano), 0) - 1) * 100 AS yoy_total,
       CASE WHEN count(total) OVER w = 3 THEN avg(total) OVER w END AS rolling3_total
FROM x WINDOW w AS (ORDER BY ano ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

FIRE_MONTHLY_CLIMATOLOGY_SQL = f"""WITH {FIRE_YEARS_CTE},
u AS (UNPIVOT (SELECT ano, {_MONTHS} FROM fy) ON {_MONTHS} INTO NAME m VALUE focos),
l AS (SELECT list_position(['janeiro', 'fevereiro', 'marco', 'abril', 'maio', 'junho', 'julho', 'agosto',
       'setembro', 'outubro', 'novembro', 'dezembro'], m) AS mes, focos FROM u WHERE focos IS NOT NULL),
g AS (SELECT CAST(mes AS INTEGER) AS mes, CAST(count(focos) AS BIGINT) AS years, avg(focos) AS mean_focos FROM l GROUP BY mes)
SELECT mes, years, mean_focos, mean_focos / sum(mean_focos) OVER () * 100 AS pct_of_cycle FROM g"""
