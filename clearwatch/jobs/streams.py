"""Streaming jobs over the delivered alert records.

Each job streams the stored ``alert_records`` table (oldest delivery file
first), runs until everything present has been processed
(``availableNow``), and returns the resulting table. Checkpoints and output
live in a fresh run folder below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwatch import schemas
from clearwatch.jobs.common import REGION_SQL, SILVER_CTE, TYPE_LABEL_SQL, log
from clearwatch.jobs.warehouse import seeded_warehouse
from clearwatch.operators.joins import facts_with_members
from clearwatch.session import new_run_dir, path_exists, shuffle_partitions
from clearwatch.sources import tables
from clearwatch.streaming import pipelines
from clearwatch.streaming.sinks import read_epochs
from clearwatch.streaming.sources import alert_stream


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_stream(spark, tables.table_path(data_dir, "alert_records"))


def _state_partitions(spark: SparkSession) -> int:
    """State partitions for aggregations whose groups are bounded by the
    calendar (months or days x states x types): one per core is plenty."""
    return spark.sparkContext.defaultParallelism


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver table built by the streaming ingest."""
    run = new_run_dir(spark, "stream_silver_ingest")
    q = pipelines.start_silver_ingest(_stream(spark, data_dir), f"{run}/silver", f"{run}/quarantine", f"{run}/checkpoint")
    q.awaitTermination()
    return pipelines.read_stream_silver(spark, f"{run}/silver")


def stream_gold_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold-style aggregate kept up to date by the stream."""
    run = new_run_dir(spark, "stream_gold_update")
    with shuffle_partitions(spark, _state_partitions(spark)):
        q = pipelines.start_gold_update(_stream(spark, data_dir), f"{run}/gold", f"{run}/checkpoint")
    q.awaitTermination()
    if not path_exists(spark, f"{run}/gold"):
        return spark.createDataFrame([], schemas.GOLD)
    return spark.read.schema(schemas.GOLD).parquet(f"{run}/gold")


def stream_late_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts per state of rows delivered at most 30 days late."""
    run = new_run_dir(spark, "stream_late_alert_counts")
    with shuffle_partitions(spark, _state_partitions(spark)):
        q = pipelines.start_late_alert_counts(_stream(spark, data_dir), f"{run}/counts", f"{run}/checkpoint")
    q.awaitTermination()
    if not path_exists(spark, f"{run}/counts"):
        return spark.createDataFrame([], "data_imagem date, estado string, alerts bigint, area_km double")
    counts = spark.read.parquet(f"{run}/counts")
    dropped = counts.filter("too_late").agg(F.coalesce(F.sum("alerts"), F.lit(0))).first()[0]
    log.info("stream_late_alert_counts: %d rows dropped as too late", dropped)
    return counts.filter(~F.col("too_late")).select("data_imagem", "estado", "alerts", "area_km")


def stream_dedup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivered version of each alert id, as emitted by the stream."""
    run = new_run_dir(spark, "stream_dedup_alerts")
    q = pipelines.start_dedup_alerts(_stream(spark, data_dir), f"{run}/alerts_first", f"{run}/checkpoint")
    q.awaitTermination()
    out = read_epochs(spark, f"{run}/alerts_first", schemas.ALERT_RECORDS)
    if out is None:
        return spark.createDataFrame([], schemas.ALERT_RECORDS)
    return out.select(*schemas.ALERT_COLUMNS)


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact content after the streaming load, joined to the final dimensions.

    The stored alert table holds one delivery of each batch, however many
    files it came in.
    """
    run = new_run_dir(spark, "stream_warehouse_load")
    wh = seeded_warehouse(spark, data_dir, f"{run}/warehouse")
    records = _stream(spark, data_dir).withColumn("delivery_seq", F.lit(1).cast("long"))
    pipelines.start_warehouse_load(records, wh, f"{run}/checkpoint").awaitTermination()
    return facts_with_members(wh.read("fact"), wh.read("dim_time"), wh.read("dim_location"))


# DuckDB statements of the final result of each stream once every row has arrived.
STREAM_SILVER_INGEST_SQL = f"""WITH {SILVER_CTE}
SELECT estado, tipo_degradacao, data_imagem, area_km, ano, mes, dia, ano_mes, semestre FROM silver"""

STREAM_GOLD_UPDATE_SQL = f"""WITH {SILVER_CTE}
SELECT ano, ano_mes AS safra_ocorrido, estado, {REGION_SQL.format(c='estado')} AS regiao,
       {TYPE_LABEL_SQL.format(c='tipo_degradacao')} AS tipo_desmatamento,
       CAST(count(*) AS BIGINT) AS qtd_ocorrencias, round(sum(area_km), 2) AS total_area_desmatada_km
FROM silver GROUP BY 1, 2, 3, 4, 5"""

STREAM_LATE_ALERT_COUNTS_SQL = f"""WITH {SILVER_CTE.replace("area_km, ano, mes, dia, ano_mes, semestre, batch_id", "area_km, ano, mes, dia, ano_mes, semestre, batch_id, delivered_at")}
SELECT data_imagem, estado, CAST(count(*) AS BIGINT) AS alerts, sum(area_km) AS area_km
FROM silver WHERE CAST(timezone('UTC', delivered_at) AS DATE) - data_imagem <= 30
GROUP BY 1, 2"""

STREAM_DEDUP_ALERTS_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY delivered_at ASC, area_km DESC NULLS LAST,
    state, main_class, sub_class, image_date, satellite, sensor, path_row, observacao, file_name, batch_id) AS rn
  FROM alert_records) WHERE rn = 1"""

STREAM_WAREHOUSE_LOAD_SQL = f"""WITH {SILVER_CTE}
SELECT t.data_completa, l.estado, f.tipo_degradacao, f.area_km, f.batch_id, f.ano
FROM wh_fact_alerts f LEFT JOIN wh_dim_time t ON f.id_tempo = t.id_tempo
LEFT JOIN wh_dim_location l ON f.id_localidade = l.id_localidade
WHERE f.batch_id NOT IN (SELECT batch_id FROM silver)
UNION ALL
SELECT data_imagem, estado, tipo_degradacao, area_km, batch_id, ano FROM silver"""
