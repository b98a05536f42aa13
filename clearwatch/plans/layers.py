"""Bronze and Silver layers, with a quarantine for rows that break the contract.

``build_layers`` makes two passes over the raw records:

* the Silver pass reads only the five columns it needs (state, type, date,
  area, batch) and writes Silver partitioned by year; Bronze is then written
  from the stored Silver (a projection), not from the raw records again;
* the quarantine pass keeps every raw column of the failing rows together
  with the names of the rules they break, so they can be fixed and replayed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from clearwatch import schemas
from clearwatch.functions.lookups import suggested_state_code
from clearwatch.operators.contract import failed_checks, passes_contract
from clearwatch.operators.silver import candidate_rows, silver_with_batch
from clearwatch.session import path_exists

SILVER_STORED = schemas.SILVER_COLUMNS + ["batch_id"]
SILVER_SCHEMA = StructType([*schemas.SILVER.fields, StructField("batch_id", StringType())])
QUARANTINE_SCHEMA = StructType([*schemas.ALERT_RECORDS.fields, StructField("failed_checks", ArrayType(StringType()))])
REPROCESSED_SCHEMA = StructType([*SILVER_SCHEMA.fields, StructField("uid", StringType()), StructField("held", QUARANTINE_SCHEMA), StructField("recovered", BooleanType())])


@dataclass
class LayerPaths:
    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def reprocessed(self) -> str:
        """The quarantined rows after mending; it goes when the quarantine is written anew."""
        return f"{self.quarantine}/_reprocessed"


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw records that survive the year-code drop but break the contract,
    with every raw column and a ``failed_checks`` array of ``column:rule``."""
    parsed = candidate_rows(raw, lineage=False, keep_record=True)
    return parsed.filter(~passes_contract()).select("record.*", failed_checks().alias("failed_checks"))


def write_silver(silver_b: DataFrame, path: str) -> None:
    """Silver rows (with their batch) replacing the previous layer, by year."""
    silver_b.select(*SILVER_STORED).write.mode("overwrite").partitionBy("ano").parquet(path)


def read_silver(spark: SparkSession, path: str, with_batch: bool = False) -> DataFrame:
    """The stored Silver layer with its declared columns; a missing path raises."""
    df = spark.read.schema(SILVER_SCHEMA).parquet(path)
    return df.select(*(SILVER_STORED if with_batch else schemas.SILVER_COLUMNS))


def build_layers(raw: DataFrame, paths: LayerPaths) -> DataFrame:
    """Write Silver, Bronze and the quarantine; return the stored Silver rows
    (with ``batch_id``), read back so later steps never recompute the parse."""
    spark = raw.sparkSession
    write_silver(silver_with_batch(raw), paths.silver)
    silver = read_silver(spark, paths.silver, with_batch=True)
    silver.select(*schemas.BRONZE_COLUMNS).write.mode("overwrite").parquet(paths.bronze)
    quarantine_rows(raw).write.mode("overwrite").parquet(paths.quarantine)
    return silver


def reprocess_quarantine(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Recover the quarantined records whose state or date only needs standardising; return them as Silver rows.

    A state becomes the code it stands for, and a date written dd/MM/yyyy is
    read as such; nothing else is guessed. One write holds both the recovered
    rows, which ``silver_layer`` adds to the Silver layer, and those that stay
    in quarantine with their raw columns. So a stopped run has changed nothing,
    and another run adds no record twice.
    """
    held = spark.read.schema(QUARANTINE_SCHEMA).parquet(paths.quarantine)
    mended = held.select("*", F.struct("*").alias("held")).withColumns({
        "state": F.coalesce(suggested_state_code("state"), "state"),
        "image_date": F.regexp_replace("image_date", r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"),
    })
    rows = candidate_rows(mended, lineage=False, keep=["uid", "batch_id", "held"]).withColumn("recovered", passes_contract())
    rows = rows.withColumn("held", F.when(~F.col("recovered"), F.col("held")))
    rows.write.mode("overwrite").partitionBy("recovered").parquet(paths.reprocessed)
    return _reprocessed(spark, paths).where("recovered").select("uid", "batch_id", *schemas.SILVER_COLUMNS)


def _reprocessed(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    return spark.read.schema(REPROCESSED_SCHEMA).parquet(paths.reprocessed)


def silver_layer(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """All Silver rows with their batch, those recovered from the quarantine included."""
    silver = read_silver(spark, paths.silver, with_batch=True)
    if not path_exists(spark, f"{paths.reprocessed}/_SUCCESS"):
        return silver
    return silver.unionByName(_reprocessed(spark, paths).where("recovered").select(*SILVER_STORED))


def quarantine_layer(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """The records still in quarantine, with their raw columns and the rules they broke."""
    if not path_exists(spark, f"{paths.reprocessed}/_SUCCESS"):
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(paths.quarantine)
    return _reprocessed(spark, paths).where("NOT recovered").select("held.*")
