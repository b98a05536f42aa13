"""Jobs over the delivered alert records and the Silver alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearwatch import schemas
from clearwatch.functions import date_parts, parse_image_date, state_name_to_code, year_month
from clearwatch.jobs.common import (
    ALERT_PARTS_CTE,
    FIRE_YEARS_CTE,
    RATES_CTE,
    REGION_SQL,
    SILVER_CTE,
    STATE_CODE_SQL,
    TYPE_LABEL_SQL,
    annual_rates,
    fire_year_rows,
    log,
    parsed_alerts,
    raw_alerts,
    silver,
)
from clearwatch.operators import alerts as ops
from clearwatch.operators import clustering
from clearwatch.operators import deliveries, history
from clearwatch.operators.contract import (
    assert_contract,
    failure_cases,
    rule_failure_counts,
)
from clearwatch.operators.silver import silver_rows, candidate_rows, drop_year_coded_types as _drop
from clearwatch.plans import layers
from clearwatch.plans.layers import LayerPaths, build_layers, read_silver, write_silver
from clearwatch.session import new_run_dir
from clearwatch.sources.csv_files import read_csv_layer, write_csv_layer
from clearwatch.sources.dbf import read_dbf
from clearwatch.sources.tables import read_table


def area_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert area per image year, over every raw row (before type cleaning)."""
    return ops.area_by_year(parsed_alerts(spark, data_dir)).select("ano", "area_km")


def area_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert area per image year-month, over every raw row."""
    return ops.area_by_month(parsed_alerts(spark, data_dir)).select("ano_mes", "area_km")


def area_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert area per raw state value and its share of the total."""
    return ops.area_by_state(parsed_alerts(spark, data_dir)).select("estado", "area_total_estado_km2", "pct_estado")


def area_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert area per degradation type after the year-code drop, with its share."""
    return ops.area_by_type(parsed_alerts(spark, data_dir)).select("tipo_degradacao", "area_total_tipo_km2", "pct_tipo")


def drop_year_coded_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records without the year-coded types, every column unchanged."""
    return _drop(raw_alerts(spark, data_dir), "sub_class")


def describe_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of Silver area."""
    return ops.describe_area(silver(spark, data_dir))


def approx_describe_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``describe_area`` with approximate quartiles (rank error under 0.01%)."""
    return ops.describe_area(silver(spark, data_dir), accuracy=10_000)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows and how many repeat an earlier row in every column."""
    # The date parts follow from the image date: rows that are equal without them are equal in every column.
    return ops.duplicate_count(silver(spark, data_dir).drop(*date_parts("data_imagem")))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest Silver image date."""
    return ops.date_range(silver(spark, data_dir))


def sorted_state_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct Silver state codes and their sorted, comma-joined list."""
    return ops.sorted_state_list(silver(spark, data_dir))


def type_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each labelled degradation type in a state's alert area."""
    return ops.type_mix_by_state(silver(spark, data_dir)).select("estado", "label", "alerts", "area_km", "pct_of_state")


def semester_area_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert count and area per state, year and semester."""
    return ops.semester_area_by_state(silver(spark, data_dir))


def region_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert count, area and contributing states per region and year."""
    return ops.region_year_summary(silver(spark, data_dir))


def largest_alerts_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest Silver alerts of each state, numbered from 1."""
    return ops.largest_alerts_per_state(silver(spark, data_dir), 10)


def daily_alert_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver alert count and area per image date and state."""
    return ops.daily_alert_counts_by_state(silver(spark, data_dir))


def monthly_area_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-months more than three sample deviations from the state's monthly mean."""
    return ops.monthly_area_anomalies(silver(spark, data_dir))


def peak_month_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month with the largest area per state and year (earliest wins a tie)."""
    return ops.peak_month_by_state_year(silver(spark, data_dir))


def state_month_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and area per state and month, with the change against a year earlier."""
    return ops.state_month_yoy(silver(spark, data_dir))


def rolling_12m_area_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve calendar months of area per state, at each month with alerts."""
    return ops.rolling_12m_area_by_state(silver(spark, data_dir))


def cumulative_area_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area per state and year with its running total since the state's first year."""
    return ops.cumulative_area_by_state(silver(spark, data_dir)).select("estado", "ano", "area_km", "cumulative_area_km")


def top_states_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three states with the largest alert area in each month."""
    return ops.top_states_per_month(silver(spark, data_dir), 3)


def approx_median_area_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate median area per state (rank error under 0.01%)."""
    return ops.approx_median_by(silver(spark, data_dir))


def approx_distinct_alerts_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct alert ids per raw state and image month."""
    raw = raw_alerts(spark, data_dir)
    rows = raw.select("uid", "state", year_month(parse_image_date("image_date")).alias("ano_mes"))
    rows = rows.filter(F.col("state").isNotNull() & F.col("ano_mes").isNotNull())
    return ops.approx_distinct_by(rows, ["state", "ano_mes"], "uid")


def clearing_year_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert area per state and clearing year (Aug-Jul) against the official rate."""
    alerts = (
        silver(spark, data_dir)
        .groupBy("estado", ops.clearing_year("data_imagem").alias("ano"))
        .agg(F.sum("area_km").alias("alert_area_km"))
    )
    rates = (
        annual_rates(spark, data_dir)
        .withColumn("code", state_name_to_code("estado"))
        .filter(F.col("code").isNotNull())
        .groupBy(F.col("code").alias("estado"), "ano")
        .agg(F.sum("area_km2").alias("rate_area_km2"))
    )
    joined = alerts.join(rates, ["estado", "ano"])
    return joined.select(
        "estado", "ano", "alert_area_km", "rate_area_km2",
        F.try_divide(F.col("alert_area_km"), F.col("rate_area_km2")).alias("ratio"),
    )


def fires_vs_alerts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly fire totals beside yearly Silver alert counts and areas."""
    fires = fire_year_rows(spark, data_dir).select("ano", F.col("total").alias("fire_total"))
    alerts = silver(spark, data_dir).groupBy("ano").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("area_km").alias("alert_area_km")
    )
    return fires.join(alerts, "ano").select("ano", "fire_total", "alerts", "alert_area_km")


def state_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """States grouped by the monthly shape of their alert area (k-means, k=3)."""
    return clustering.state_profile_clusters(silver(spark, data_dir))


def validate_alert_contract(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Failures per contract rule; ``strict`` raises when any rule fails."""
    counts = rule_failure_counts(candidate_rows(raw_alerts(spark, data_dir), lineage=False))
    if strict:
        assert_contract(counts)
    return counts


def contract_failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing value with its column and rule."""
    return failure_cases(candidate_rows(raw_alerts(spark, data_dir), lineage=False))


def build_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, Bronze and the quarantine; return the Silver rows."""
    paths = LayerPaths(new_run_dir(spark, "build_silver_layer"))
    stored = build_layers(raw_alerts(spark, data_dir), paths)
    log.info("Silver layer written to %s", paths.silver)
    return stored.select(*schemas.SILVER_COLUMNS)


def read_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver as a CSV layer, then read it back with the declared schema."""
    path = new_run_dir(spark, "read_silver_layer") + "/silver_csv"
    write_csv_layer(silver(spark, data_dir), path)
    return read_csv_layer(spark, path)


def dedupe_redelivered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered version of each alert id, written as a table."""
    path = new_run_dir(spark, "dedupe_redelivered_alerts") + "/alerts_current"
    deliveries.one_version_per_uid(raw_alerts(spark, data_dir), latest=True).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.ALERT_RECORDS).parquet(path).select(*schemas.ALERT_COLUMNS)


def alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert ids delivered more than once with differing content, with first and last areas."""
    return deliveries.alert_corrections(raw_alerts(spark, data_dir))


def late_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: rows, dated rows, rows over 60 days late and the longest delay."""
    return deliveries.late_alert_report(raw_alerts(spark, data_dir))


def delivery_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: rows, files, year-code, Silver and quarantined rows, date span."""
    return deliveries.delivery_batch_summary(raw_alerts(spark, data_dir))


def state_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw state values that are not valid codes, with counts and a suggested fix."""
    return deliveries.state_code_audit(raw_alerts(spark, data_dir))


def alert_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each alert with its time span, stored as a table."""
    path = new_run_dir(spark, "alert_version_history") + "/alert_versions"
    history.version_history(raw_alerts(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def alert_area_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known alerts and area of each image month, at its end and at each later month end."""
    return history.area_maturity(raw_alerts(spark, data_dir))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that each redelivered batch adds, withdraws or changes."""
    return history.redelivery_changes(read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "delivered_alerts"))


def silver_from_files(spark: SparkSession, path: str, silver_path: str) -> DataFrame:
    """The Silver layer from the dBASE attribute files below ``path``, written to ``silver_path``.

    Only the four columns that Silver keeps are decoded.
    """
    records = read_dbf(spark, path, columns=["state", "sub_class", "image_date", "area_km"])
    write_silver(silver_rows(records).withColumn("batch_id", F.lit(None).cast("string")), silver_path)
    return read_silver(spark, silver_path)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five Silver rows by delivery time and alert id, with their position."""
    order = ["delivered_at", "uid", *schemas.SILVER_COLUMNS]
    first = ops.preview_rows(silver_rows(raw_alerts(spark, data_dir), lineage=True), order)
    # The window runs over these five rows only.
    return first.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *schemas.SILVER_COLUMNS)


def double_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far repeated and superseded alert records inflate the counts and areas of each month, state and type."""
    return deliveries.double_count_report(raw_alerts(spark, data_dir))


def nowcast_recent_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert area that each image month will show once late and corrected alerts have come in."""
    return history.nowcast(history.area_maturity(raw_alerts(spark, data_dir)))


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers, then add the quarantined alerts whose state or date only needed standardising; returns these."""
    paths = LayerPaths(new_run_dir(spark, "reprocess_quarantine"))
    build_layers(raw_alerts(spark, data_dir), paths)
    return layers.reprocess_quarantine(spark, paths)


# DuckDB statements of what the jobs above return.

AREA_BY_YEAR_SQL = f"""WITH {ALERT_PARTS_CTE}
SELECT ano, CAST(coalesce(sum(area_km), 0) AS DOUBLE) AS area_km FROM parts WHERE ano IS NOT NULL GROUP BY ano"""

AREA_BY_MONTH_SQL = f"""WITH {ALERT_PARTS_CTE}
SELECT ano_mes, CAST(coalesce(sum(area_km), 0) AS DOUBLE) AS area_km FROM parts WHERE ano_mes IS NOT NULL GROUP BY ano_mes"""

AREA_BY_STATE_SQL = f"""WITH {ALERT_PARTS_CTE},
t AS (SELECT estado, CAST(coalesce(sum(area_km), 0) AS DOUBLE) AS a FROM parts WHERE estado IS NOT NULL GROUP BY estado)
SELECT estado, a AS area_total_estado_km2, a / nullif(sum(a) OVER (), 0) * 100 AS pct_estado FROM t"""

AREA_BY_TYPE_SQL = f"""WITH {ALERT_PARTS_CTE},
t AS (SELECT tipo_degradacao, CAST(coalesce(sum(area_km), 0) AS DOUBLE) AS a FROM parts
      WHERE tipo_degradacao IS NOT NULL AND NOT regexp_full_match(tipo_degradacao, 'd[0-9]{{4}}')
      GROUP BY tipo_degradacao)
SELECT tipo_degradacao, a AS area_total_tipo_km2, a / nullif(sum(a) OVER (), 0) * 100 AS pct_tipo FROM t"""

DROP_YEAR_CODED_TYPES_SQL = """SELECT * FROM alert_records
WHERE NOT coalesce(regexp_full_match(sub_class, 'd[0-9]{4}'), false)"""

DESCRIBE_AREA_SQL = f"""WITH {SILVER_CTE}
SELECT count(area_km) AS n, avg(area_km) AS mean, stddev_samp(area_km) AS std, min(area_km) AS min,
       quantile_cont(area_km, 0.25) AS q25, quantile_cont(area_km, 0.5) AS q50,
       quantile_cont(area_km, 0.75) AS q75, max(area_km) AS max
FROM silver"""

DUPLICATE_COUNT_SQL = f"""WITH {SILVER_CTE},
s AS (SELECT estado, tipo_degradacao, data_imagem, area_km, ano, mes, dia, ano_mes, semestre FROM silver)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s)) AS BIGINT) AS duplicates
FROM s"""

DATE_RANGE_SQL = f"""WITH {SILVER_CTE}
SELECT min(data_imagem) AS first_date, max(data_imagem) AS last_date FROM silver"""

SORTED_STATE_LIST_SQL = f"""WITH {SILVER_CTE}
SELECT CAST(count(DISTINCT estado) AS BIGINT) AS n_states,
       array_to_string(list_sort(list(DISTINCT estado)), ', ') AS states
FROM silver"""

TYPE_MIX_BY_STATE_SQL = f"""WITH {SILVER_CTE},
g AS (SELECT estado, {TYPE_LABEL_SQL.format(c='tipo_degradacao')} AS label,
             CAST(count(*) AS BIGINT) AS alerts, sum(area_km) AS area_km
      FROM silver GROUP BY 1, 2)
SELECT estado, label, alerts, area_km,
       area_km / nullif(sum(area_km) OVER (PARTITION BY estado), 0) * 100 AS pct_of_state
FROM g"""

SEMESTER_AREA_BY_STATE_SQL = f"""WITH {SILVER_CTE}
SELECT estado, ano, semestre, CAST(count(*) AS BIGINT) AS alerts, sum(area_km) AS area_km
FROM silver GROUP BY estado, ano, semestre"""

REGION_YEAR_SUMMARY_SQL = f"""WITH {SILVER_CTE}
SELECT {REGION_SQL.format(c='estado')} AS regiao, ano, CAST(count(*) AS BIGINT) AS alerts,
       sum(area_km) AS area_km, CAST(count(DISTINCT estado) AS BIGINT) AS states
FROM silver GROUP BY 1, 2"""

LARGEST_ALERTS_PER_STATE_SQL = f"""WITH {SILVER_CTE},
r AS (SELECT estado, CAST(row_number() OVER (PARTITION BY estado
             ORDER BY area_km DESC, data_imagem ASC, tipo_degradacao ASC) AS INTEGER) AS position,
             area_km, data_imagem, tipo_degradacao FROM silver)
SELECT * FROM r WHERE position <= 10"""

DAILY_ALERT_COUNTS_BY_STATE_SQL = f"""WITH {SILVER_CTE}
SELECT data_imagem, estado, CAST(count(*) AS BIGINT) AS alerts, sum(area_km) AS area_km
FROM silver GROUP BY 1, 2"""

MONTHLY_AREA_ANOMALIES_SQL = f"""WITH {SILVER_CTE},
m AS (SELECT estado, ano_mes, sum(area_km) AS area_km FROM silver GROUP BY 1, 2),
s AS (SELECT *, avg(area_km) OVER (PARTITION BY estado) AS mu,
             stddev_samp(area_km) OVER (PARTITION BY estado) AS sd FROM m),
z AS (SELECT estado, ano_mes, area_km, CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (area_km - mu) / sd END AS z FROM s)
SELECT estado, ano_mes, area_km, z, coalesce(abs(z) > 3, false) AS anomaly FROM z"""

PEAK_MONTH_BY_STATE_YEAR_SQL = f"""WITH {SILVER_CTE},
m AS (SELECT estado, ano, ano_mes, sum(area_km) AS a FROM silver GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY estado, ano ORDER BY a DESC, ano_mes ASC) AS rn,
             count(*) OVER (PARTITION BY estado, ano) AS months,
             sum(a) OVER (PARTITION BY estado, ano) AS year_area_km FROM m)
SELECT estado, ano, CAST(months AS BIGINT) AS months, ano_mes AS peak_month, a AS peak_area_km, year_area_km
FROM r WHERE rn = 1"""

STATE_MONTH_YOY_SQL = f"""WITH {SILVER_CTE},
m AS (SELECT estado, ano, mes, CAST(count(*) AS BIGINT) AS alerts, sum(area_km) AS area_km FROM silver GROUP BY 1, 2, 3)
SELECT m.estado, m.ano, m.mes, m.alerts, m.area_km,
       m.area_km / nullif(p.area_km, 0) * 100 - 100 AS yoy_pct
FROM m LEFT JOIN m p ON p.estado = m.estado AND p.mes = m.mes AND p.ano = m.ano - 1"""

ROLLING_12M_AREA_BY_STATE_SQL = f"""WITH {SILVER_CTE},
m AS (SELECT estado, ano_mes, min(ano) * 12 + min(mes) - 1 AS idx, sum(area_km) AS area_month FROM silver GROUP BY 1, 2)
SELECT a.estado, a.ano_mes, a.area_month, sum(b.area_month) AS area_12m
FROM m a JOIN m b ON a.estado = b.estado AND b.idx BETWEEN a.idx - 11 AND a.idx
GROUP BY a.estado, a.ano_mes, a.area_month"""

CUMULATIVE_AREA_BY_STATE_SQL = f"""WITH {SILVER_CTE},
y AS (SELECT estado, ano, sum(area_km) AS area_km FROM silver GROUP BY 1, 2)
SELECT estado, ano, area_km,
       sum(area_km) OVER (PARTITION BY estado ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_area_km
FROM y"""

TOP_STATES_PER_MONTH_SQL = f"""WITH {SILVER_CTE},
m AS (SELECT ano_mes, estado, sum(area_km) AS area_km FROM silver GROUP BY 1, 2),
r AS (SELECT ano_mes, CAST(row_number() OVER (PARTITION BY ano_mes ORDER BY area_km DESC, estado ASC) AS INTEGER) AS position,
             estado, area_km FROM m)
SELECT * FROM r WHERE position <= 3"""

CLEARING_YEAR_RECONCILIATION_SQL = f"""WITH {SILVER_CTE}, {RATES_CTE},
a AS (SELECT estado, CAST(year(data_imagem + INTERVAL 5 MONTH) AS INTEGER) AS ano, sum(area_km) AS alert_area_km
      FROM silver GROUP BY 1, 2),
r AS (SELECT CASE estado WHEN 'Acre' THEN 'AC' WHEN 'Amapá' THEN 'AP' WHEN 'Amazonas' THEN 'AM'
                  WHEN 'Maranhão' THEN 'MA' WHEN 'Mato Grosso' THEN 'MT' WHEN 'Pará' THEN 'PA'
                  WHEN 'Rondônia' THEN 'RO' WHEN 'Roraima' THEN 'RR' WHEN 'Tocantins' THEN 'TO' END AS estado,
             ano, area_km2 FROM rates),
rr AS (SELECT estado, ano, sum(area_km2) AS rate_area_km2 FROM r WHERE estado IS NOT NULL GROUP BY 1, 2)
SELECT a.estado, a.ano, a.alert_area_km, rr.rate_area_km2, a.alert_area_km / nullif(rr.rate_area_km2, 0) AS ratio
FROM a JOIN rr ON a.estado = rr.estado AND a.ano = rr.ano"""

FIRES_VS_ALERTS_BY_YEAR_SQL = f"""WITH {SILVER_CTE}, {FIRE_YEARS_CTE},
a AS (SELECT ano, CAST(count(*) AS BIGINT) AS alerts, sum(area_km) AS alert_area_km FROM silver GROUP BY ano)
SELECT fy.ano, fy.total AS fire_total, a.alerts, a.alert_area_km FROM fy JOIN a ON fy.ano = a.ano"""

_RULES_SQL = [
    ("estado", "not_null", "estado IS NULL", "estado"),
    ("estado", "length_2", "estado IS NOT NULL AND length(estado) <> 2", "estado"),
    ("tipo_degradacao", "not_null", "tipo_degradacao IS NULL", "tipo_degradacao"),
    ("tipo_degradacao", "min_length_1", "tipo_degradacao IS NOT NULL AND length(tipo_degradacao) < 1", "tipo_degradacao"),
    ("area_km", "not_null", "area_km IS NULL", "CAST(area_km AS VARCHAR)"),
    ("area_km", "ge_0", "area_km IS NOT NULL AND area_km < 0", "CAST(area_km AS VARCHAR)"),
    ("ano", "not_null", "ano IS NULL", "CAST(ano AS VARCHAR)"),
    ("ano", "range_1980_2030", "ano IS NOT NULL AND NOT ano BETWEEN 1980 AND 2030", "CAST(ano AS VARCHAR)"),
    ("mes", "not_null", "mes IS NULL", "CAST(mes AS VARCHAR)"),
    ("mes", "range_1_12", "mes IS NOT NULL AND NOT mes BETWEEN 1 AND 12", "CAST(mes AS VARCHAR)"),
    ("dia", "not_null", "dia IS NULL", "CAST(dia AS VARCHAR)"),
    ("dia", "range_1_31", "dia IS NOT NULL AND NOT dia BETWEEN 1 AND 31", "CAST(dia AS VARCHAR)"),
    ("ano_mes", "not_null", "ano_mes IS NULL", "ano_mes"),
    ("ano_mes", "pattern", "ano_mes IS NOT NULL AND NOT regexp_full_match(ano_mes, '[0-9]{4}-[0-9]{2}')", "ano_mes"),
]

VALIDATE_ALERT_CONTRACT_SQL = f"WITH {SILVER_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{k}' AS check_name, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS failures, "
    f"count(*) FILTER (WHERE {cond}) = 0 AS passed FROM candidates"
    for c, k, cond, _ in _RULES_SQL
)

CONTRACT_FAILURE_CASES_SQL = f"WITH {SILVER_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{k}' AS check_name, {v} AS failure_case FROM candidates WHERE {cond}"
    for c, k, cond, v in _RULES_SQL
)

BUILD_SILVER_LAYER_SQL = f"""WITH {SILVER_CTE}
SELECT estado, tipo_degradacao, data_imagem, area_km, ano, mes, dia, ano_mes, semestre FROM silver"""

READ_SILVER_LAYER_SQL = BUILD_SILVER_LAYER_SQL

DEDUPE_REDELIVERED_ALERTS_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY delivered_at DESC, area_km DESC NULLS LAST,
    state, main_class, sub_class, image_date, satellite, sensor, path_row, observacao, file_name, batch_id) AS rn
  FROM alert_records) WHERE rn = 1"""

ALERT_CORRECTIONS_SQL = """WITH v AS (
  SELECT uid, count(DISTINCT (state, main_class, sub_class, image_date, area_km, satellite, sensor, path_row, observacao)) AS versions,
         count(*) AS deliveries, min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
  FROM alert_records GROUP BY uid),
f AS (SELECT uid, area_km AS first_area FROM (
        SELECT a.uid, a.area_km, row_number() OVER (PARTITION BY a.uid ORDER BY a.area_km DESC NULLS LAST) AS rn
        FROM alert_records a JOIN v ON a.uid = v.uid AND a.delivered_at = v.first_delivered) WHERE rn = 1),
l AS (SELECT uid, area_km AS last_area FROM (
        SELECT a.uid, a.area_km, row_number() OVER (PARTITION BY a.uid ORDER BY a.area_km DESC NULLS LAST) AS rn
        FROM alert_records a JOIN v ON a.uid = v.uid AND a.delivered_at = v.last_delivered) WHERE rn = 1)
SELECT v.uid, CAST(versions AS BIGINT) AS versions, CAST(deliveries AS BIGINT) AS deliveries,
       first_delivered, last_delivered, first_area, last_area
FROM v JOIN f ON v.uid = f.uid JOIN l ON v.uid = l.uid WHERE versions >= 2"""

LATE_ALERT_REPORT_SQL = f"""WITH {ALERT_PARTS_CTE},
x AS (SELECT batch_id, CAST(CAST(timezone('UTC', delivered_at) AS DATE) - data_imagem AS INTEGER) AS lag_days FROM parts)
SELECT batch_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(lag_days) AS BIGINT) AS dated_rows,
       CAST(count(*) FILTER (WHERE lag_days > 60) AS BIGINT) AS late_rows, max(lag_days) AS max_lag_days
FROM x GROUP BY batch_id"""

DELIVERY_BATCH_SUMMARY_SQL = f"""WITH {SILVER_CTE},
r AS (SELECT batch_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
             CAST(count(*) FILTER (WHERE regexp_full_match(tipo_degradacao, 'd[0-9]{{4}}')) AS BIGINT) AS year_code_rows
      FROM parts GROUP BY batch_id),
s AS (SELECT batch_id, CAST(count(*) AS BIGINT) AS silver_rows, min(data_imagem) AS first_date, max(data_imagem) AS last_date
      FROM silver GROUP BY batch_id)
SELECT r.batch_id, rows, files, year_code_rows, coalesce(silver_rows, 0) AS silver_rows,
       rows - year_code_rows - coalesce(silver_rows, 0) AS quarantined_rows, first_date, last_date
FROM r LEFT JOIN s ON r.batch_id = s.batch_id"""

STATE_CODE_AUDIT_SQL = """WITH valid(code) AS (VALUES ('AC'), ('AL'), ('AM'), ('AP'), ('BA'), ('CE'), ('DF'), ('ES'), ('GO'),
  ('MA'), ('MG'), ('MS'), ('MT'), ('PA'), ('PB'), ('PE'), ('PI'), ('PR'), ('RJ'), ('RN'), ('RO'), ('RR'), ('RS'), ('SC'),
  ('SE'), ('SP'), ('TO')),
c AS (SELECT state, CAST(count(*) AS BIGINT) AS rows FROM alert_records GROUP BY state)
SELECT state, rows,
       coalesce((SELECT code FROM valid WHERE code = upper(trim(c.state))),
                CASE state WHEN 'Acre' THEN 'AC' WHEN 'Amapá' THEN 'AP' WHEN 'Amazonas' THEN 'AM'
                  WHEN 'Maranhão' THEN 'MA' WHEN 'Mato Grosso' THEN 'MT' WHEN 'Pará' THEN 'PA'
                  WHEN 'Rondônia' THEN 'RO' WHEN 'Roraima' THEN 'RR' WHEN 'Tocantins' THEN 'TO' END) AS suggested
FROM c WHERE state IS NULL OR state NOT IN (SELECT code FROM valid)"""

ALERT_VERSION_HISTORY_SQL = """WITH one AS (
  SELECT uid, delivered_at, state, sub_class, image_date, CASE WHEN isnan(area_km) THEN NULL ELSE area_km END AS area_km
  FROM alert_records
  QUALIFY row_number() OVER (PARTITION BY uid, delivered_at ORDER BY CASE WHEN isnan(area_km) THEN NULL ELSE area_km END DESC NULLS LAST,
    state DESC NULLS LAST, sub_class DESC NULLS LAST, image_date DESC NULLS LAST) = 1),
starts AS (
  SELECT * FROM one WINDOW w AS (PARTITION BY uid ORDER BY delivered_at)
  QUALIFY lag(delivered_at) OVER w IS NULL
    OR (state, sub_class, image_date, area_km) IS DISTINCT FROM (lag(state) OVER w, lag(sub_class) OVER w, lag(image_date) OVER w, lag(area_km) OVER w))
SELECT uid, CAST(row_number() OVER w AS INTEGER) AS version, state, sub_class, image_date, area_km,
       delivered_at AS valid_from, lead(delivered_at) OVER w AS valid_to, lead(delivered_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY uid ORDER BY delivered_at)"""

ALERT_AREA_MATURITY_SQL = f"""WITH {SILVER_CTE.replace("semestre, batch_id", "semestre, batch_id, uid, delivered_at")},
month_ends AS (SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', delivered_at)) AS DATE) AS m FROM alert_records),
all_ends AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM month_ends), (SELECT max(m) FROM month_ends), INTERVAL 1 MONTH)) AS DATE) AS m),
known AS (
  SELECT m, uid, tipo_degradacao, estado, area_km, data_imagem, ano, ano_mes FROM all_ends JOIN parts ON timezone('UTC', delivered_at) < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, uid ORDER BY delivered_at DESC, area_km DESC NULLS LAST) = 1),
counted AS (
  SELECT ano_mes, m, count(*) AS alerts, sum(area_km) AS area_km FROM known
  WHERE length(estado) = 2 AND length(tipo_degradacao) >= 1 AND NOT regexp_full_match(tipo_degradacao, 'd[0-9]{{4}}')
    AND area_km >= 0 AND data_imagem IS NOT NULL AND ano BETWEEN 1980 AND 2030 GROUP BY 1, 2),
months AS (SELECT DISTINCT ano_mes, CAST(ano_mes || '-01' AS DATE) AS first_end FROM counted),
grid AS (
  SELECT ano_mes, unnest(range(0, date_diff('month', first_end, (SELECT max(m) FROM month_ends)) + 1)) AS d, first_end FROM months)
SELECT grid.ano_mes, CAST(d AS INTEGER) AS delay_months, CAST(coalesce(alerts, 0) AS BIGINT) AS alerts, coalesce(area_km, 0) AS area_km,
       coalesce(area_km, 0) / nullif(last(coalesce(area_km, 0)) OVER (PARTITION BY grid.ano_mes ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) * 100 AS pct_of_latest
FROM grid LEFT JOIN counted c ON c.ano_mes = grid.ano_mes AND c.m = first_end + to_months(CAST(d AS INTEGER))"""

REDELIVERY_CHANGES_SQL = """WITH r AS (SELECT delivery_seq, uid, [coalesce('=' || state, ''), coalesce('=' || sub_class, ''), coalesce('=' || image_date, ''),
           coalesce(CAST(CASE WHEN isnan(area_km) THEN NULL ELSE area_km END AS VARCHAR), '')] AS content,
         CASE WHEN isnan(area_km) THEN NULL ELSE area_km END AS area_km FROM delivered_alerts),
c AS (SELECT delivery_seq, uid, list_sort(list_distinct(list(content))) AS contents, max(area_km) AS area FROM r GROUP BY 1, 2),
p AS (SELECT delivery_seq, batch_id, lag(delivery_seq) OVER (PARTITION BY batch_id ORDER BY delivery_seq) AS replaced_seq
      FROM deliveries WHERE delivery_seq IN (SELECT delivery_seq FROM delivered_alerts)),
n AS (SELECT p.*, uid, contents, area FROM p JOIN c USING (delivery_seq) WHERE replaced_seq IS NOT NULL),
o AS (SELECT p.*, uid, contents, area FROM p JOIN c ON c.delivery_seq = p.replaced_seq)
SELECT delivery_seq, uid, batch_id, replaced_seq,
       CASE WHEN o.contents IS NULL THEN 'added' WHEN n.contents IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
       o.area AS area_before, n.area AS area_after
FROM n FULL JOIN o USING (delivery_seq, batch_id, replaced_seq, uid) WHERE n.contents IS DISTINCT FROM o.contents"""

PREVIEW_ROWS_SQL = f"""WITH {SILVER_CTE.replace("semestre, batch_id", "semestre, batch_id, uid, delivered_at")},
first_rows AS (SELECT *, row_number() OVER (ORDER BY delivered_at, uid, estado, tipo_degradacao, data_imagem, area_km) AS position FROM silver)
SELECT CAST(position AS INTEGER) AS position, estado, tipo_degradacao, data_imagem, area_km, ano, mes, dia, ano_mes, semestre FROM first_rows WHERE position <= 5"""


# The record of each alert id that counts now, as dedupe_redelivered_alerts picks it.
_CURRENT = """(SELECT * REPLACE (CASE WHEN isnan(area_km) THEN NULL ELSE area_km END AS area_km) FROM alert_records
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY delivered_at DESC, CASE WHEN isnan(area_km) THEN NULL ELSE area_km END DESC NULLS LAST,
    state, main_class, sub_class, image_date) = 1)"""
_MONTH_STATE_TYPE = f"""SELECT ano, ano_mes, estado, {TYPE_LABEL_SQL.format(c='tipo_degradacao')} AS tipo_desmatamento,
  CAST(count(*) AS BIGINT) AS alerts, sum(area_km) AS area FROM silver GROUP BY 1, 2, 3, 4"""

DOUBLE_COUNT_REPORT_SQL = f"""WITH a AS (WITH {SILVER_CTE} {_MONTH_STATE_TYPE}),
c AS (WITH {SILVER_CTE.replace("FROM alert_records", "FROM " + _CURRENT)} {_MONTH_STATE_TYPE})
SELECT a.ano, ano_mes, estado, tipo_desmatamento, a.alerts AS alerts_all, coalesce(c.alerts, 0) AS alerts_current,
       a.area AS area_all, coalesce(c.area, 0) AS area_current, a.area / nullif(c.area, 0) AS area_ratio
FROM a LEFT JOIN c USING (ano_mes, estado, tipo_desmatamento)"""

NOWCAST_RECENT_AREA_SQL = f"""WITH m AS (SELECT ano_mes, delay_months AS d, area_km,
    CAST(left(ano_mes, 4) AS INTEGER) * 12 + CAST(right(ano_mes, 2) AS INTEGER) AS month FROM ({ALERT_AREA_MATURITY_SQL})),
known AS (SELECT * FROM m WHERE month + d <= (SELECT max(month) FROM m)),
growth AS (SELECT a.d, coalesce(sum(b.area_km) / nullif(sum(a.area_km), 0), 1) AS g FROM known a JOIN known b ON a.ano_mes = b.ano_mes AND b.d = a.d + 1 GROUP BY a.d),
now AS (SELECT ano_mes, max(d) AS d, arg_max(area_km, d) AS area_km FROM known GROUP BY ano_mes)
SELECT ano_mes, d AS delay_months, area_km AS known_area_km,
       area_km * coalesce((SELECT product(g) FROM growth WHERE growth.d >= now.d), 1) AS estimated_area_km,
       (SELECT arg_max(m.area_km, m.d) FROM m WHERE m.ano_mes = now.ano_mes) AS latest_area_km
FROM now"""

# The records that are no Silver rows, with state and date standardised.
_MENDED = f"""(SELECT * REPLACE (coalesce({STATE_CODE_SQL.format(c='state')}, state) AS state,
    regexp_replace(image_date, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}})$', '\\3-\\2-\\1') AS image_date) FROM alert_records
  WHERE NOT coalesce(length(state) = 2 AND length(sub_class) >= 1 AND area_km >= 0 AND NOT isnan(area_km) AND year(
    CASE WHEN regexp_full_match(image_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(image_date, '%Y-%m-%d')
         WHEN regexp_full_match(image_date, '[0-9]{{8}}') THEN try_strptime(image_date, '%Y%m%d') END) BETWEEN 1980 AND 2030, false))"""

REPROCESS_QUARANTINE_SQL = f"""WITH {SILVER_CTE.replace("semestre, batch_id", "semestre, batch_id, uid").replace("FROM alert_records", "FROM " + _MENDED)}
SELECT uid, batch_id, estado, tipo_degradacao, data_imagem, area_km, ano, mes, dia, ano_mes, semestre FROM silver"""
