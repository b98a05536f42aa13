"""Inputs shared by the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from clearwatch.operators.annual import parse_annual_rates
from clearwatch.operators.fires import fire_years
from clearwatch.operators.silver import parse_alerts, silver_rows
from clearwatch.sources import tables

log = logging.getLogger("clearwatch")


def raw_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.alert_records(spark, data_dir)


def parsed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row, typed, before the year-code drop and the contract."""
    return parse_alerts(raw_alerts(spark, data_dir), lineage=False)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows, derived from the raw records on the fly."""
    return silver_rows(raw_alerts(spark, data_dir))


def annual_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_annual_rates(tables.annual_rates(spark, data_dir))


def fire_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fire_years(tables.fire_months(spark, data_dir))


# DuckDB SQL used as an independent statement of what the jobs compute, over
# views named like the stored tables. Parsed raw rows: dates read as
# yyyy-MM-dd or yyyyMMdd when they name a real day, NaN areas as null.
ALERT_PARTS_CTE = """
parsed AS (
  SELECT state AS estado, sub_class AS tipo_degradacao,
         CASE WHEN regexp_full_match(image_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(image_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(image_date, '[0-9]{8}')
                THEN CAST(try_strptime(image_date, '%Y%m%d') AS DATE) END AS data_imagem,
         CASE WHEN isnan(area_km) THEN NULL ELSE area_km END AS area_km,
         uid, batch_id, file_name, delivered_at
  FROM alert_records
),
parts AS (
  SELECT *, CAST(year(data_imagem) AS INTEGER) AS ano, CAST(month(data_imagem) AS INTEGER) AS mes,
         CAST(day(data_imagem) AS INTEGER) AS dia, strftime(data_imagem, '%Y-%m') AS ano_mes,
         CASE WHEN month(data_imagem) <= 6 THEN 1 WHEN month(data_imagem) > 6 THEN 2 END AS semestre
  FROM parsed
)"""

# Silver rows: year codes dropped, then the column contract.
SILVER_CTE = ALERT_PARTS_CTE + """,
candidates AS (
  SELECT * FROM parts WHERE NOT coalesce(regexp_full_match(tipo_degradacao, 'd[0-9]{4}'), false)
),
silver AS (
  SELECT estado, tipo_degradacao, data_imagem, area_km, ano, mes, dia, ano_mes, semestre, batch_id
  FROM candidates
  WHERE estado IS NOT NULL AND length(estado) = 2
    AND tipo_degradacao IS NOT NULL AND length(tipo_degradacao) >= 1
    AND area_km IS NOT NULL AND area_km >= 0
    AND data_imagem IS NOT NULL AND ano BETWEEN 1980 AND 2030
)"""

# The same for the numbered deliveries.
DELIVERED_SILVER_CTE = SILVER_CTE.replace(
    "FROM alert_records",
    "FROM (SELECT a.*, d.batch_id, '' AS file_name, d.received_at AS delivered_at FROM delivered_alerts a JOIN deliveries d USING (delivery_seq))",
).replace("uid, batch_id, file_name", "uid, delivery_seq, batch_id, file_name").replace("semestre, batch_id\n", "semestre, batch_id, delivery_seq\n")

# Parsed yearly clearing rates.
RATES_CTE = """
rates AS (
  SELECT CAST(year AS INTEGER) AS ano,
         CAST(replace(replace(trim(area_km2), '.', ''), ',', '.') AS DOUBLE) AS area_km2,
         uf AS estado
  FROM annual_rates
)"""

# Year rows of the fire matrix.
FIRE_YEARS_CTE = """
fy AS (
  SELECT CAST(rotulo AS INTEGER) AS ano, janeiro, fevereiro, marco, abril, maio, junho, julho,
         agosto, setembro, outubro, novembro, dezembro, total
  FROM fire_months WHERE regexp_full_match(rotulo, '[0-9]+')
)"""

TYPE_LABEL_SQL = """CASE {c}
  WHEN 'corte raso com solo exposto' THEN 'Corte Raso com Solo Exposto'
  WHEN 'corte raso com vegetação' THEN 'Corte Raso com Vegetação'
  WHEN 'desmatamento por degradação progressiva' THEN 'Desmatamento por Degradação Progressiva'
  WHEN 'mineração' THEN 'Mineração'
  WHEN 'floresta inundada' THEN 'Floresta Inundada'
  ELSE 'Outros' END"""

# The valid code that a state text stands for.
STATE_CODE_SQL = """CASE WHEN upper(trim({c})) IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI',
    'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO') THEN upper(trim({c}))
  WHEN {c} = 'Acre' THEN 'AC' WHEN {c} = 'Amapá' THEN 'AP' WHEN {c} = 'Amazonas' THEN 'AM' WHEN {c} = 'Maranhão' THEN 'MA' WHEN {c} = 'Mato Grosso' THEN 'MT'
  WHEN {c} = 'Pará' THEN 'PA' WHEN {c} = 'Rondônia' THEN 'RO' WHEN {c} = 'Roraima' THEN 'RR' WHEN {c} = 'Tocantins' THEN 'TO' END"""

REGION_SQL = """CASE
  WHEN {c} IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
  WHEN {c} IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
  WHEN {c} IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste'
  WHEN {c} IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
  WHEN {c} IN ('PR', 'RS', 'SC') THEN 'Sul'
  ELSE 'Não Identificado' END"""
