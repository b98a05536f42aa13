"""The Gold layer: the aggregate over the star schema, its views and export.

Gold counts alerts and sums cleared area per year, month, state, region and
labelled degradation type. Both dimensions are broadcast (size-checked), so
fact rows are never shuffled: each task aggregates its facts partially and
only per-group partial sums cross the network, whatever the skew of states
or dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clearwatch import schemas
from clearwatch.functions import label_degradation_type
from clearwatch.functions.lookups import OTHER_TYPE_LABEL, TYPE_LABELS
from clearwatch.operators.joins import star_join

GOLD_VIEWS = ["vw_desmatamento_agregado", "vw_desmatamento_por_ano_estado"]
GOLD_KEYS = ["ano", "safra_ocorrido", "estado", "regiao", "tipo_desmatamento"]


def gold_rows(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Facts with their Gold keys, their area and the columns in ``keep``; orphan facts drop out."""
    return star_join(fact, dim_time, dim_location).select(
        "ano",
        F.date_format("data_completa", "yyyy-MM").alias("safra_ocorrido"),
        "estado",
        "regiao",
        label_degradation_type("tipo_degradacao").alias("tipo_desmatamento"),
        "area_km",
        *keep,
    )


def gold_aggregate(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    return gold_rows(fact, dim_time, dim_location).groupBy(*GOLD_KEYS).agg(
        F.count("area_km").alias("qtd_ocorrencias"),
        F.round(F.sum("area_km"), 2).alias("total_area_desmatada_km"),
    )


def gold_restatements(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Gold figures that differ between two states of the fact table.

    ``fact`` holds the facts of both, with the columns ``before`` and ``after``
    saying in which they are valid. One pass gives partial sums of the facts
    that stay, go and come; only keys with facts that go or come can differ.
    """
    rows = gold_rows(fact, dim_time, dim_location, keep=["before", "after"])
    figures = []
    for side in ("before", "after"):
        figures += [
            F.count_if(side).alias(f"facts_{side}"),
            F.count(F.when(F.col(side), F.col("area_km"))).alias(f"qtd_{side}"),
            F.round(F.sum(F.when(F.col(side), F.col("area_km"))), 2).alias(f"area_{side}"),
        ]
    moved = F.bool_or(F.col("before") != F.col("after")).alias("moved")
    both = rows.groupBy(*GOLD_KEYS).agg(*figures, moved).where("moved")
    change = F.when(F.col("facts_before") == 0, "new").when(F.col("facts_after") == 0, "removed").otherwise("restated")
    differs = ~(F.struct("qtd_before", "area_before").eqNullSafe(F.struct("qtd_after", "area_after")))
    shown = [F.when(F.col(f"facts_{side}") > 0, F.col(f"{c}_{side}")).alias(f"{c}_{side}") for c in ("qtd", "area") for side in ("before", "after")]
    return both.select(*GOLD_KEYS, change.alias("change"), *shown).where((F.col("change") != "restated") | differs)


def _label_case_sql(column: str) -> str:
    whens = " ".join(
        "WHEN {c} = '{k}' THEN '{v}'".format(c=column, k=k.replace("'", "''"), v=v.replace("'", "''"))
        for k, v in TYPE_LABELS.items()
    )
    return f"CASE {whens} ELSE '{OTHER_TYPE_LABEL}' END"


def gold_view_sql(fact_path: str, dim_time_path: str, dim_location_path: str) -> str:
    """Spark SQL text of the Gold aggregate over the stored Parquet tables."""
    return f"""
SELECT t.ano AS ano,
       date_format(t.data_completa, 'yyyy-MM') AS safra_ocorrido,
       l.estado AS estado,
       l.regiao AS regiao,
       {_label_case_sql('f.tipo_degradacao')} AS tipo_desmatamento,
       count(f.area_km) AS qtd_ocorrencias,
       round(sum(f.area_km), 2) AS total_area_desmatada_km
FROM parquet.`{fact_path}` f
JOIN parquet.`{dim_time_path}` t ON f.id_tempo = t.id_tempo
JOIN parquet.`{dim_location_path}` l ON f.id_localidade = l.id_localidade
GROUP BY 1, 2, 3, 4, 5
"""


def publish_gold_views(spark: SparkSession, fact_path: str, dim_time_path: str, dim_location_path: str) -> list[str]:
    """Create or replace both Gold views; they are not materialised."""
    return _replace_views(spark, gold_view_sql(fact_path, dim_time_path, dim_location_path))


def publish_stored_gold(spark: SparkSession, gold_path: str) -> list[str]:
    """Create or replace both Gold views over Gold rows that are stored already."""
    return _replace_views(spark, f"SELECT * FROM parquet.`{gold_path}`")


def _replace_views(spark: SparkSession, body: str) -> list[str]:
    for view in GOLD_VIEWS:
        spark.sql(f"DROP VIEW IF EXISTS {view}")
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {body}")
    return GOLD_VIEWS


def brazilian_text(gold: DataFrame) -> DataFrame:
    """Gold rows as text: plain integers, areas with two decimals and a comma."""
    area = F.translate(F.col("total_area_desmatada_km").cast("decimal(38,2)").cast("string"), ".", ",")
    return gold.select(
        F.col("ano").cast("string").alias("ano"),
        "safra_ocorrido", "estado", "regiao", "tipo_desmatamento",
        F.col("qtd_ocorrencias").cast("string").alias("qtd_ocorrencias"),
        area.alias("total_area_desmatada_km"),
    )


#: Text keeps blanks at either end, quotes and line breaks.
EXPORT_FORMAT = {
    "sep": ";", "header": True, "encoding": "UTF-8", "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
TEXT_SCHEMA = ", ".join(f"{c} string" for c in schemas.GOLD_COLUMNS)


def export_gold_csv(gold: DataFrame, path: str, single_file: bool = False) -> None:
    """Write Gold as ';'-separated UTF-8 text with a header and decimal commas.

    Part files in one folder by default; ``single_file`` writes one part
    (Gold is one row per month, state and type, so it stays small).
    """
    out = brazilian_text(gold)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**EXPORT_FORMAT).csv(path)


def read_gold_export(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of an export as text columns (headers skipped)."""
    return spark.read.schema(TEXT_SCHEMA).options(**EXPORT_FORMAT, multiLine=True).csv(path)


def validate_gold(spark: SparkSession, export_path: str, view: str = GOLD_VIEWS[0]) -> DataFrame:
    """Five checks: view exists, view has rows, export exists, export has rows, overall."""
    view_exists = spark.catalog.tableExists(view) and spark.catalog.getTable(view).tableType == "VIEW"
    view_rows = spark.table(view).count() if view_exists else 0
    try:
        export_rows = read_gold_export(spark, export_path).count()
        export_exists = True
    except AnalysisException:
        export_rows, export_exists = 0, False
    checks = [
        ("view_exists", int(view_exists)),
        ("view_has_rows", view_rows),
        ("export_exists", int(export_exists)),
        ("export_has_rows", export_rows),
    ]
    failed = sum(1 for _, v in checks if v <= 0)
    rows = [(n, int(v), v > 0) for n, v in checks] + [("overall", failed, failed == 0)]
    return spark.createDataFrame(rows, "check_name string, observed bigint, passed boolean")


class GoldValidationError(RuntimeError):
    """A Gold check failed."""


def assert_gold(report: DataFrame) -> None:
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        raise GoldValidationError("Gold checks failed: " + ", ".join(f"{r.check_name}={r.observed}" for r in failed))
