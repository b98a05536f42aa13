"""Jobs of the Gold layer over the stored star schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwatch.jobs.common import REGION_SQL, SILVER_CTE, TYPE_LABEL_SQL, log, raw_alerts
from clearwatch.jobs.warehouse import UPDATED_FACTS_CTE, seeded_warehouse, updated_warehouse
from clearwatch.plans import gold as ops
from clearwatch.plans.layers import LayerPaths, build_layers
from clearwatch.plans.quality import integrity_report
from clearwatch.plans.warehouse import load_dim_location, load_dim_time, load_fact_batches
from clearwatch.session import new_run_dir
from clearwatch.sources import tables


def _star(spark: SparkSession, data_dir: str):
    return tables.fact_alerts(spark, data_dir), tables.dim_time(spark, data_dir), tables.dim_location(spark, data_dir)


def _paths(data_dir: str) -> tuple[str, str, str]:
    return (
        tables.table_path(data_dir, "wh_fact_alerts"),
        tables.table_path(data_dir, "wh_dim_time"),
        tables.table_path(data_dir, "wh_dim_location"),
    )


def gold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and cleared area per year, month, state, region and type label."""
    return ops.gold_aggregate(*_star(spark, data_dir))


def gold_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold rows summed per region and month, so that regional figures add up to the published ones."""
    gold = ops.gold_aggregate(*_star(spark, data_dir))
    return gold.groupBy("ano", "safra_ocorrido", "regiao").agg(
        F.sum("qtd_ocorrencias").alias("qtd_ocorrencias"),
        F.round(F.sum("total_area_desmatada_km"), 2).alias("total_area_desmatada_km"),
    )


def publish_gold_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace both Gold views; return the rows of the first."""
    ops.publish_gold_views(spark, *_paths(data_dir))
    return spark.table(ops.GOLD_VIEWS[0])


def export_gold_csv(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Write the Brazilian-format export; return its data lines read back."""
    path = new_run_dir(spark, "export_gold_csv") + "/gold_csv"
    ops.export_gold_csv(ops.gold_aggregate(*_star(spark, data_dir)), path, single_file=single_file)
    return ops.read_gold_export(spark, path)


def validate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and the export, then check both; a failed check raises."""
    path = new_run_dir(spark, "validate_gold") + "/gold_csv"
    ops.publish_gold_views(spark, *_paths(data_dir))
    ops.export_gold_csv(spark.table(ops.GOLD_VIEWS[0]), path)
    report = ops.validate_gold(spark, path)
    ops.assert_gold(report)
    return report


def build_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate, publish both views, export and validate; return the Gold rows."""
    return _publish(spark, ops.gold_aggregate(*_star(spark, data_dir)), new_run_dir(spark, "build_gold_layer"))


def _publish(spark: SparkSession, gold: DataFrame, folder: str) -> DataFrame:
    """Store the Gold rows once; the views, the export, the checks and the caller read them there."""
    gold.write.parquet(f"{folder}/gold")
    ops.publish_stored_gold(spark, f"{folder}/gold")
    stored = spark.table(ops.GOLD_VIEWS[0])
    ops.export_gold_csv(stored, f"{folder}/gold_csv", single_file=True)
    ops.assert_gold(ops.validate_gold(spark, f"{folder}/gold_csv"))
    log.info("Gold exported to %s", f"{folder}/gold_csv")
    return stored


def gold_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold figures that loading the new deliveries adds, removes or restates."""
    wh = updated_warehouse(spark, data_dir, None, "gold_restatement_report")
    return ops.gold_restatements(wh.compare_facts(until=0), wh.read("dim_time"), wh.read("dim_location"))


def refresh_gold_from_raw(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """From raw alert records to the published Gold figures in one run; returns the Gold rows.

    Writes the layers, loads dimensions and facts into the warehouse, reports
    integrity problems without stopping, and publishes as ``build_gold_layer`` does.
    """
    run = new_run_dir(spark, "refresh_gold_from_raw")
    silver = build_layers(raw_alerts(spark, data_dir), LayerPaths(f"{run}/layers"))
    wh = seeded_warehouse(spark, data_dir, warehouse_dir or f"{run}/warehouse")
    # New members take no id that a stored fact carries, so orphan facts stay orphans.
    load_dim_time(wh, silver, wh.last_key("id_tempo"))
    load_dim_location(wh, silver, wh.last_key("id_localidade"))
    log.info("fact load: %s", load_fact_batches(wh, silver))
    star = wh.read("fact"), wh.read("dim_time"), wh.read("dim_location")
    for r in integrity_report(*star).collect():
        log.log(logging.INFO if r.passed else logging.WARNING, "integrity %s (%s): observed %d, passed %s", r.check_name, r.severity, r.observed, r.passed)
    return _publish(spark, ops.gold_aggregate(*star), run)


# DuckDB statements of what the jobs above return.
GOLD_AGGREGATE_SQL = f"""SELECT t.ano, strftime(t.data_completa, '%Y-%m') AS safra_ocorrido, l.estado, l.regiao,
       {TYPE_LABEL_SQL.format(c='f.tipo_degradacao')} AS tipo_desmatamento,
       CAST(count(f.area_km) AS BIGINT) AS qtd_ocorrencias, round(sum(f.area_km), 2) AS total_area_desmatada_km
FROM wh_fact_alerts f JOIN wh_dim_time t ON f.id_tempo = t.id_tempo
JOIN wh_dim_location l ON f.id_localidade = l.id_localidade
GROUP BY 1, 2, 3, 4, 5"""

BUILD_GOLD_LAYER_SQL = GOLD_AGGREGATE_SQL

PUBLISH_GOLD_VIEWS_SQL = GOLD_AGGREGATE_SQL

EXPORT_GOLD_CSV_SQL = f"""SELECT CAST(ano AS VARCHAR) AS ano, safra_ocorrido, estado, regiao, tipo_desmatamento,
       CAST(qtd_ocorrencias AS VARCHAR) AS qtd_ocorrencias,
       replace(printf('%.2f', total_area_desmatada_km), '.', ',') AS total_area_desmatada_km
FROM ({GOLD_AGGREGATE_SQL})"""

VALIDATE_GOLD_SQL = f"""WITH g AS (SELECT count(*) AS n FROM ({GOLD_AGGREGATE_SQL}))
SELECT 'view_exists' AS check_name, CAST(1 AS BIGINT) AS observed, true AS passed
UNION ALL SELECT 'view_has_rows', n, n > 0 FROM g
UNION ALL SELECT 'export_exists', 1, true
UNION ALL SELECT 'export_has_rows', n, n > 0 FROM g
UNION ALL SELECT 'overall', CAST(n = 0 AS BIGINT) * 2, n > 0 FROM g"""


GOLD_RESTATEMENT_REPORT_SQL = f"""WITH {UPDATED_FACTS_CTE},
new_gold AS (
  SELECT year(data_completa) AS ano, strftime(data_completa, '%Y-%m') AS safra_ocorrido, u.estado, coalesce(regiao, {REGION_SQL.format(c='u.estado')}) AS regiao,
         {TYPE_LABEL_SQL.format(c='tipo_degradacao')} AS tipo_desmatamento, count(*) AS qtd_after, round(sum(area_km), 2) AS area_after
  FROM updated u LEFT JOIN wh_dim_location l ON l.estado = u.estado WHERE data_completa IS NOT NULL AND u.estado IS NOT NULL GROUP BY 1, 2, 3, 4, 5),
old_gold AS (SELECT * RENAME (qtd_ocorrencias AS qtd_before, total_area_desmatada_km AS area_before) FROM ({GOLD_AGGREGATE_SQL}))
SELECT CAST(ano AS INTEGER) AS ano, safra_ocorrido, estado, regiao, tipo_desmatamento,
       CASE WHEN qtd_before IS NULL THEN 'new' WHEN qtd_after IS NULL THEN 'removed' ELSE 'restated' END AS change,
       qtd_before, qtd_after, area_before, area_after
FROM old_gold FULL JOIN new_gold USING (ano, safra_ocorrido, estado, regiao, tipo_desmatamento)
WHERE (qtd_before, area_before) IS DISTINCT FROM (qtd_after, area_after)"""


REFRESH_GOLD_FROM_RAW_SQL = f"""WITH {SILVER_CTE},
facts AS (
  SELECT t.data_completa, l.estado, l.regiao, f.tipo_degradacao, f.area_km FROM wh_fact_alerts f
  JOIN wh_dim_time t ON f.id_tempo = t.id_tempo JOIN wh_dim_location l ON f.id_localidade = l.id_localidade
  WHERE f.batch_id NOT IN (SELECT batch_id FROM silver)
  UNION ALL
  SELECT data_imagem, s.estado, coalesce(l.regiao, {REGION_SQL.format(c='s.estado')}), tipo_degradacao, area_km
  FROM silver s LEFT JOIN wh_dim_location l ON l.estado = s.estado)
SELECT CAST(year(data_completa) AS INTEGER) AS ano, strftime(data_completa, '%Y-%m') AS safra_ocorrido, estado, regiao,
       {TYPE_LABEL_SQL.format(c='tipo_degradacao')} AS tipo_desmatamento,
       CAST(count(*) AS BIGINT) AS qtd_ocorrencias, round(sum(area_km), 2) AS total_area_desmatada_km
FROM facts GROUP BY 1, 2, 3, 4, 5"""
