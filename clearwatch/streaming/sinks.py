"""Idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

EPOCH = "_epoch"


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows under ``_epoch=<id>``, replacing any earlier
    attempt of the same micro-batch and leaving other micro-batches alone."""
    (
        df.withColumn(EPOCH, F.lit(int(epoch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def read_epochs(spark: SparkSession, path: str, schema=None, before: int | None = None) -> DataFrame | None:
    """Rows of every committed micro-batch (or those before ``before``);
    None when nothing was written yet."""
    try:
        reader = spark.read
        if schema is not None:
            fields = list(schema.fields)
            if EPOCH not in schema.fieldNames():
                fields.append(StructField(EPOCH, LongType(), True))
            reader = reader.schema(StructType(fields))
        df = reader.parquet(path)
    except AnalysisException:
        return None
    if before is not None:
        df = df.filter(F.col(EPOCH) < before)
    return df
