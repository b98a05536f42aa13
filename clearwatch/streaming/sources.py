"""Streaming sources."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clearwatch import schemas


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def alert_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType = schemas.ALERT_RECORDS,
) -> DataFrame:
    """Delivered alert records as a stream, oldest file first.

    ``path`` is a folder where delivery files land (or a single Parquet
    file, streamed through its folder with a file-name filter). Files are
    taken in arrival order; a file is never split across micro-batches.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_directory(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)
