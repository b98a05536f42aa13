"""Jobs over the star-schema warehouse.

Loading jobs take a warehouse folder that lasts between runs. It begins with
copies of the stored dimensions and with the stored facts, which stay where they
are and are never modified; later runs go on from what is there. Without a
folder, a job uses a fresh one below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwatch import schemas
from clearwatch.jobs.common import DELIVERED_SILVER_CTE, REGION_SQL, SILVER_CTE, STATE_CODE_SQL, log, raw_alerts, silver
from clearwatch.operators import joins
from clearwatch.operators.silver import silver_with_batch
from clearwatch.plans import quality
from clearwatch.plans import warehouse as wh_ops
from clearwatch.plans.layers import LayerPaths, build_layers, read_silver, write_silver
from clearwatch.plans.layout import read_fact_layout, write_fact_layout
from clearwatch.plans.warehouse import Warehouse
from clearwatch.session import new_run_dir, path_exists
from clearwatch.sources import tables


def seeded_warehouse(spark: SparkSession, data_dir: str, root: str, with_fact: bool = True) -> Warehouse:
    """The warehouse at ``root``, which starts with the stored star tables; absent ones start empty."""
    wh = Warehouse(spark, root)
    there = lambda table: path_exists(spark, tables.table_path(data_dir, table))

    def stored(table: str, schema) -> DataFrame:
        return tables.read_table(spark, data_dir, table) if there(table) else spark.createDataFrame([], schema)

    if not wh.established():
        fact_path = tables.table_path(data_dir, "wh_fact_alerts") if with_fact and there("wh_fact_alerts") else None
        wh.adopt(stored("wh_dim_time", schemas.DIM_TIME), stored("wh_dim_location", schemas.DIM_LOCATION), fact_path)
    wh.create()
    return wh


def _stored_silver(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Silver rows with their batch, written once and read back, so the
    several loads that use them do not parse the raw records again."""
    path = f"{run}/silver"
    write_silver(silver_with_batch(raw_alerts(spark, data_dir)), path)
    return read_silver(spark, path, with_batch=True)


def new_dimension_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver image dates the stored time dimension does not hold yet."""
    return wh_ops.new_dimension_dates(silver(spark, data_dir), tables.dim_time(spark, data_dir))


def new_dimension_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver state codes the stored location dimension does not hold yet."""
    return wh_ops.new_dimension_states(silver(spark, data_dir), tables.dim_location(spark, data_dir))


def resolve_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with their dimension ids, null where no member exists."""
    resolved = joins.resolve_surrogate_keys(
        silver(spark, data_dir), tables.dim_time(spark, data_dir), tables.dim_location(spark, data_dir)
    )
    return resolved.select(*schemas.SILVER_COLUMNS, "id_tempo", "id_localidade")


def star_join_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with their date and location attributes; orphan facts drop out."""
    return joins.star_join_facts(
        tables.fact_alerts(spark, data_dir), tables.dim_time(spark, data_dir), tables.dim_location(spark, data_dir)
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose foreign key has no dimension row, per foreign key."""
    return quality.orphan_facts(
        tables.fact_alerts(spark, data_dir), tables.dim_time(spark, data_dir), tables.dim_location(spark, data_dir)
    )


def check_invalid_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning check: stored facts with null or zero area."""
    return quality.check_invalid_area(tables.fact_alerts(spark, data_dir))


def fact_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, mean, min and max area over the stored fact table."""
    return quality.fact_stats(tables.fact_alerts(spark, data_dir))


STORED_TABLES = ["alert_records", "annual_rates", "fire_months", "wh_dim_time", "wh_dim_location", "wh_fact_alerts"]


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each stored table and whether it has rows."""
    return quality.table_row_counts({t: tables.read_table(spark, data_dir, t) for t in STORED_TABLES})


def fact_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored delivery batch: facts, area, years covered and orphan facts."""
    return quality.fact_batch_audit(
        tables.fact_alerts(spark, data_dir), tables.dim_time(spark, data_dir), tables.dim_location(spark, data_dir)
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven integrity checks of the stored star schema."""
    return quality.integrity_report(
        tables.fact_alerts(spark, data_dir), tables.dim_time(spark, data_dir), tables.dim_location(spark, data_dir)
    )


def load_dim_time(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The time dimension after adding every unseen Silver date."""
    root = warehouse_dir or new_run_dir(spark, "load_dim_time") + "/warehouse"
    wh = seeded_warehouse(spark, data_dir, root, with_fact=warehouse_dir is not None)
    inserted = wh_ops.load_dim_time(wh, silver(spark, data_dir))
    log.info("dim_time: %d rows inserted", inserted)
    return wh.read("dim_time")


def load_dim_location(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The location dimension after adding every unseen Silver state code."""
    root = warehouse_dir or new_run_dir(spark, "load_dim_location") + "/warehouse"
    wh = seeded_warehouse(spark, data_dir, root, with_fact=warehouse_dir is not None)
    inserted = wh_ops.load_dim_location(wh, silver(spark, data_dir))
    log.info("dim_location: %d rows inserted", inserted)
    return wh.read("dim_location")


def load_dim_type(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The degradation-type dimension built from the distinct Silver types."""
    wh = Warehouse(spark, warehouse_dir or new_run_dir(spark, "load_dim_type") + "/warehouse")
    wh.create()
    inserted = wh_ops.load_dim_type(wh, silver(spark, data_dir))
    log.info("dim_type: %d rows inserted", inserted)
    return wh.read("dim_type")


def load_fact_batch(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The fact table after loading every Silver batch (dimensions first)."""
    run = new_run_dir(spark, "load_fact_batch")
    wh = seeded_warehouse(spark, data_dir, warehouse_dir or run + "/warehouse")
    stored_silver = _stored_silver(spark, data_dir, run)
    wh_ops.load_dim_time(wh, stored_silver)
    wh_ops.load_dim_location(wh, stored_silver)
    result = wh_ops.load_fact_batches(wh, stored_silver)
    log.info("fact load: %s", result)
    return wh.read("fact")


def load_three_key_fact(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Facts keyed by date, state and degradation type, after loading the three dimensions."""
    run = new_run_dir(spark, "load_three_key_fact")
    wh = seeded_warehouse(spark, data_dir, warehouse_dir or run + "/warehouse", with_fact=warehouse_dir is not None)
    stored_silver = _stored_silver(spark, data_dir, run)
    wh_ops.load_dim_time(wh, stored_silver)
    wh_ops.load_dim_location(wh, stored_silver)
    wh_ops.load_dim_type(wh, stored_silver)
    return wh_ops.load_typed_facts(wh, stored_silver).drop("batch_id")


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows that cannot become facts, counted by first failing reason;
    the rejected rows are written with their reason to a rejects table."""
    from pyspark.sql import Observation

    path = new_run_dir(spark, "fact_rejects") + "/rejects"
    resolved = joins.resolve_surrogate_keys(
        silver(spark, data_dir), tables.dim_time(spark, data_dir), tables.dim_location(spark, data_dir)
    )
    obs = Observation("fact_rejects")
    reason = wh_ops.reject_reason()
    observed = resolved.observe(obs, *[F.count_if(reason == F.lit(r)).alias(r) for r in wh_ops.REJECT_REASONS])
    wh_ops.fact_rejects(observed).write.mode("overwrite").parquet(path)
    counts = obs.get
    return spark.createDataFrame(
        [(r, int(counts[r])) for r in wh_ops.REJECT_REASONS], "reason string, rows bigint"
    )


def run_warehouse_load(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Raw alerts to Silver, then both dimensions and the fact, then integrity.

    Reports rows before, removed, inserted and after per warehouse table.
    An error-level integrity failure raises after the report is logged.
    """
    run = new_run_dir(spark, "run_warehouse_load")
    raw = raw_alerts(spark, data_dir)
    stored_silver = build_layers(raw, LayerPaths(run + "/layers"))
    wh = seeded_warehouse(spark, data_dir, warehouse_dir or run + "/warehouse")
    before = {t: wh.read(t).count() for t in ("dim_time", "dim_location")}
    n_time = wh_ops.load_dim_time(wh, stored_silver)
    n_loc = wh_ops.load_dim_location(wh, stored_silver)
    fact = wh_ops.load_fact_batches(wh, stored_silver)
    report = quality.integrity_report(wh.read("fact"), wh.read("dim_time"), wh.read("dim_location"))
    for r in report.collect():
        log.info("integrity %s (%s): observed %d, passed %s", r.check_name, r.severity, r.observed, r.passed)
    quality.assert_passed(report)
    rows = [
        ("dim_time", before["dim_time"], 0, n_time, before["dim_time"] + n_time),
        ("dim_location", before["dim_location"], 0, n_loc, before["dim_location"] + n_loc),
        ("fact", fact.rows_before, fact.rows_removed, fact.rows_inserted, fact.rows_after),
    ]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_removed bigint, rows_inserted bigint, rows_after bigint"
    )


def updated_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None, job: str) -> Warehouse:
    """The warehouse after loading every delivery that it has not loaded yet."""
    wh = seeded_warehouse(spark, data_dir, warehouse_dir or new_run_dir(spark, job) + "/warehouse")
    deliveries = tables.read_table(spark, data_dir, "deliveries")
    n = wh_ops.load_new_deliveries(wh, deliveries, tables.read_table(spark, data_dir, "delivered_alerts"))
    log.info("%s: %d new deliveries", job, n)
    return wh


def incremental_warehouse_load(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The facts with their dates and states after loading the deliveries that came since the last run.

    A redelivery replaces its batch. Running again, or after a stop, loads no
    delivery twice. Facts whose ids have no dimension member show null.
    """
    wh = updated_warehouse(spark, data_dir, warehouse_dir, "incremental_warehouse_load")
    return joins.facts_with_members(wh.read("fact"), wh.read("dim_time"), wh.read("dim_location"))


def warehouse_batch_history(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Facts loaded, replaced and rejected by each delivery, from the warehouse's append-only load log."""
    return wh_ops.delivery_history(updated_warehouse(spark, data_dir, warehouse_dir, "warehouse_batch_history"))


def merge_location_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the location dimension with one member per state, and the facts with the ids of those that stay.

    Returns the stored facts with their state and region. Both tables go to
    ``out_dir``, a folder like ``data_dir``; merging what is there again
    changes nothing. The stored tables of ``data_dir`` are not modified.
    """
    out = out_dir or new_run_dir(spark, "merge_location_members")
    merged = wh_ops.merged_location_members(tables.dim_location(spark, data_dir))
    merged.where("member = id_localidade").drop("member").write.parquet(tables.table_path(out, "wh_dim_location"))
    moved = merged.select(F.col("member").alias("id_localidade"), F.col("id_localidade").alias("kept"))
    facts = tables.fact_alerts(spark, data_dir).join(moved, "id_localidade", "left")
    facts = facts.withColumn("id_localidade", F.coalesce("kept", "id_localidade")).select(*schemas.FACT_COLUMNS)
    facts.write.parquet(tables.table_path(out, "wh_fact_alerts"))
    stored = tables.fact_alerts(spark, out).join(tables.dim_location(spark, out), "id_localidade", "left")
    return stored.select("id_fato", "id_tempo", "id_localidade", "estado", "regiao", "tipo_degradacao", "area_km", "batch_id", "ano")


def layout_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table rewritten by year, sorted by state and date, read back."""
    path = new_run_dir(spark, "layout_fact_table") + "/fact_by_year"
    write_fact_layout(tables.fact_alerts(spark, data_dir), path)
    return read_fact_layout(path, spark)


# DuckDB statements of what the jobs above return.
NEW_DIMENSION_DATES_SQL = f"""WITH {SILVER_CTE}
SELECT DISTINCT data_imagem AS data_completa FROM silver
WHERE data_imagem NOT IN (SELECT data_completa FROM wh_dim_time)"""

NEW_DIMENSION_STATES_SQL = f"""WITH {SILVER_CTE}
SELECT DISTINCT estado FROM silver WHERE estado NOT IN (SELECT estado FROM wh_dim_location)"""

RESOLVE_SURROGATE_KEYS_SQL = f"""WITH {SILVER_CTE}
SELECT s.estado, tipo_degradacao, data_imagem, area_km, s.ano, s.mes, s.dia, s.ano_mes, s.semestre, t.id_tempo, l.id_localidade
FROM silver s LEFT JOIN wh_dim_time t ON t.data_completa = s.data_imagem
LEFT JOIN wh_dim_location l ON l.estado = s.estado"""

STAR_JOIN_FACTS_SQL = """SELECT f.id_fato, t.data_completa, t.ano, t.ano_mes, t.semestre, l.estado, l.regiao,
       f.tipo_degradacao, f.area_km
FROM wh_fact_alerts f JOIN wh_dim_time t ON f.id_tempo = t.id_tempo
JOIN wh_dim_location l ON f.id_localidade = l.id_localidade"""

ORPHAN_FACTS_SQL = """SELECT 'id_tempo' AS foreign_key,
       CAST(count(*) FILTER (WHERE id_tempo NOT IN (SELECT id_tempo FROM wh_dim_time)) AS BIGINT) AS orphans
FROM wh_fact_alerts
UNION ALL
SELECT 'id_localidade', CAST(count(*) FILTER (WHERE id_localidade NOT IN (SELECT id_localidade FROM wh_dim_location)) AS BIGINT)
FROM wh_fact_alerts"""

CHECK_INVALID_AREA_SQL = """SELECT CAST(count(*) FILTER (WHERE area_km IS NULL OR isnan(area_km) OR area_km = 0) AS BIGINT) AS invalid_area,
       'warning' AS severity,
       count(*) FILTER (WHERE area_km IS NULL OR isnan(area_km) OR area_km = 0) = 0 AS passed
FROM wh_fact_alerts"""

FACT_STATS_SQL = """SELECT CAST(count(*) AS BIGINT) AS total_rows, sum(area_km) AS area_total, avg(area_km) AS area_mean,
       min(area_km) AS area_min, max(area_km) AS area_max FROM wh_fact_alerts"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) > 0 AS not_empty FROM {t}"
    for t in STORED_TABLES
)

FACT_BATCH_AUDIT_SQL = """SELECT f.batch_id, CAST(count(*) AS BIGINT) AS facts, sum(f.area_km) AS area_km,
       min(f.ano) AS first_year, max(f.ano) AS last_year,
       CAST(count(*) FILTER (WHERE t.id_tempo IS NULL) AS BIGINT) AS orphan_id_tempo,
       CAST(count(*) FILTER (WHERE l.id_localidade IS NULL) AS BIGINT) AS orphan_id_localidade
FROM wh_fact_alerts f LEFT JOIN wh_dim_time t ON f.id_tempo = t.id_tempo
LEFT JOIN wh_dim_location l ON f.id_localidade = l.id_localidade
GROUP BY f.batch_id"""

INTEGRITY_REPORT_SQL = """WITH c AS (
  SELECT (SELECT count(*) FROM wh_dim_time) AS nt, (SELECT count(*) FROM wh_dim_location) AS nl,
         (SELECT count(*) FROM wh_fact_alerts) AS nf,
         (SELECT count(*) FROM wh_fact_alerts WHERE id_tempo NOT IN (SELECT id_tempo FROM wh_dim_time)) AS ot,
         (SELECT count(*) FROM wh_fact_alerts WHERE id_localidade NOT IN (SELECT id_localidade FROM wh_dim_location)) AS ol,
         (SELECT count(*) FROM wh_fact_alerts WHERE area_km IS NULL OR isnan(area_km) OR area_km = 0) AS ia
)
SELECT check_name, severity, CAST(observed AS BIGINT) AS observed, passed FROM (
  SELECT 1 AS k, 'dim_time_not_empty' AS check_name, 'error' AS severity, nt AS observed, nt > 0 AS passed FROM c
  UNION ALL SELECT 2, 'dim_location_not_empty', 'error', nl, nl > 0 FROM c
  UNION ALL SELECT 3, 'fact_not_empty', 'error', nf, nf > 0 FROM c
  UNION ALL SELECT 4, 'orphan_id_tempo', 'error', ot, ot = 0 FROM c
  UNION ALL SELECT 5, 'orphan_id_localidade', 'error', ol, ol = 0 FROM c
  UNION ALL SELECT 6, 'invalid_area', 'warning', ia, ia = 0 FROM c
  UNION ALL SELECT 7, 'overall', 'error',
    CAST(nt = 0 AS INT) + CAST(nl = 0 AS INT) + CAST(nf = 0 AS INT) + CAST(ot > 0 AS INT) + CAST(ol > 0 AS INT),
    nt > 0 AND nl > 0 AND nf > 0 AND ot = 0 AND ol = 0 FROM c)"""

_NEW_DATES = f"""WITH {SILVER_CTE},
n AS (SELECT DISTINCT data_imagem AS d FROM silver WHERE data_imagem NOT IN (SELECT data_completa FROM wh_dim_time))"""

LOAD_DIM_TIME_SQL = _NEW_DATES + """
SELECT * FROM wh_dim_time
UNION ALL
SELECT CAST((SELECT coalesce(max(id_tempo), 0) FROM wh_dim_time) + row_number() OVER (ORDER BY d) AS BIGINT),
       d, CAST(year(d) AS INTEGER), CAST(month(d) AS INTEGER), CAST(day(d) AS INTEGER), strftime(d, '%Y-%m'),
       CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END
FROM n"""

LOAD_DIM_LOCATION_SQL = f"""WITH {SILVER_CTE},
n AS (SELECT DISTINCT estado FROM silver WHERE estado NOT IN (SELECT estado FROM wh_dim_location))
SELECT * FROM wh_dim_location
UNION ALL
SELECT CAST((SELECT coalesce(max(id_localidade), 0) FROM wh_dim_location) + row_number() OVER (ORDER BY estado) AS BIGINT),
       estado, {REGION_SQL.format(c='estado')}
FROM n"""

LOAD_DIM_TYPE_SQL = f"""WITH {SILVER_CTE},
n AS (SELECT DISTINCT tipo_degradacao FROM silver)
SELECT CAST(row_number() OVER (ORDER BY tipo_degradacao) AS BIGINT) AS id_tipo, tipo_degradacao FROM n"""

FACT_REJECTS_SQL = f"""WITH {SILVER_CTE},
r AS (SELECT CASE WHEN t.id_tempo IS NULL THEN 'unknown_date' WHEN l.id_localidade IS NULL THEN 'unknown_state' END AS reason
      FROM silver s LEFT JOIN wh_dim_time t ON t.data_completa = s.data_imagem
      LEFT JOIN wh_dim_location l ON l.estado = s.estado)
SELECT 'unknown_date' AS reason, CAST(count(*) FILTER (WHERE reason = 'unknown_date') AS BIGINT) AS rows FROM r
UNION ALL
SELECT 'unknown_state', CAST(count(*) FILTER (WHERE reason = 'unknown_state') AS BIGINT) FROM r"""

RUN_WAREHOUSE_LOAD_SQL = f"""WITH {SILVER_CTE},
nd AS (SELECT count(DISTINCT data_imagem) AS n FROM silver WHERE data_imagem NOT IN (SELECT data_completa FROM wh_dim_time)),
ns AS (SELECT count(DISTINCT estado) AS n FROM silver WHERE estado NOT IN (SELECT estado FROM wh_dim_location)),
fb AS (SELECT count(*) AS before, count(*) FILTER (WHERE batch_id IN (SELECT batch_id FROM silver)) AS removed FROM wh_fact_alerts),
si AS (SELECT count(*) AS n FROM silver)
SELECT 'dim_time' AS table_name, CAST((SELECT count(*) FROM wh_dim_time) AS BIGINT) AS rows_before, CAST(0 AS BIGINT) AS rows_removed,
       CAST((SELECT n FROM nd) AS BIGINT) AS rows_inserted, CAST((SELECT count(*) FROM wh_dim_time) + (SELECT n FROM nd) AS BIGINT) AS rows_after
UNION ALL
SELECT 'dim_location', (SELECT count(*) FROM wh_dim_location), 0, (SELECT n FROM ns), (SELECT count(*) FROM wh_dim_location) + (SELECT n FROM ns)
UNION ALL
SELECT 'fact', (SELECT before FROM fb), (SELECT removed FROM fb), (SELECT n FROM si),
       (SELECT before - removed FROM fb) + (SELECT n FROM si)"""

LAYOUT_FACT_TABLE_SQL = "SELECT * FROM wh_fact_alerts"

# Stored facts of batches without a valid delivery, and the Silver rows of each batch's last valid one.
UPDATED_FACTS_CTE = f"""{DELIVERED_SILVER_CTE},
last_delivery AS (SELECT batch_id, max(delivery_seq) AS delivery_seq FROM silver GROUP BY batch_id),
updated AS (
  SELECT t.data_completa, l.estado, f.tipo_degradacao, f.area_km, f.batch_id, f.ano
  FROM wh_fact_alerts f LEFT JOIN wh_dim_time t ON f.id_tempo = t.id_tempo
  LEFT JOIN wh_dim_location l ON f.id_localidade = l.id_localidade
  WHERE f.batch_id NOT IN (SELECT batch_id FROM last_delivery)
  UNION ALL
  SELECT data_imagem, estado, tipo_degradacao, area_km, batch_id, ano FROM silver SEMI JOIN last_delivery USING (batch_id, delivery_seq)
)"""

INCREMENTAL_WAREHOUSE_LOAD_SQL = f"WITH {UPDATED_FACTS_CTE} SELECT * FROM updated"

WAREHOUSE_BATCH_HISTORY_SQL = f"""WITH {DELIVERED_SILVER_CTE},
n AS (SELECT d.delivery_seq, d.batch_id,
        (SELECT count(*) FROM delivered_alerts a WHERE a.delivery_seq = d.delivery_seq) AS received,
        (SELECT count(*) FROM candidates c WHERE c.delivery_seq = d.delivery_seq) AS candidates,
        (SELECT count(*) FROM silver s WHERE s.delivery_seq = d.delivery_seq) AS loaded
      FROM deliveries d),
before AS (SELECT delivery_seq, lag(loaded) OVER (PARTITION BY batch_id ORDER BY delivery_seq) AS facts FROM n WHERE loaded > 0)
SELECT delivery_seq, batch_id, received, loaded,
       CASE WHEN loaded = 0 THEN 0 ELSE coalesce(facts, (SELECT count(*) FROM wh_fact_alerts f WHERE f.batch_id = n.batch_id)) END AS replaced,
       candidates - loaded AS rejected
FROM n LEFT JOIN before USING (delivery_seq)"""


MERGE_LOCATION_MEMBERS_SQL = f"""WITH c AS (SELECT *, {STATE_CODE_SQL.format(c='estado')} AS code FROM wh_dim_location),
k AS (SELECT id_localidade AS member, code, CASE WHEN code IS NULL THEN id_localidade
        ELSE first(id_localidade) OVER (PARTITION BY code ORDER BY estado <> code, id_localidade) END AS kept,
        coalesce(code, estado) AS estado, CASE WHEN code IS NULL THEN regiao ELSE {REGION_SQL.format(c='code')} END AS regiao FROM c)
SELECT id_fato, id_tempo, coalesce(kept, id_localidade) AS id_localidade, estado, regiao, tipo_degradacao, area_km, batch_id, ano
FROM wh_fact_alerts f LEFT JOIN k ON k.member = f.id_localidade"""
