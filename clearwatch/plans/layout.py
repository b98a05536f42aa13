"""Read-optimised layout of the fact table.

The fact is rewritten partitioned by ``ano``, so a filter on the year reads
only that year's folder (partition pruning), and inside each year rows are
range-partitioned and sorted by (id_localidade, id_tempo), so the rows of one
state and date sit together and Parquet min/max statistics skip the rest.
Range partitioning samples the keys, so a state holding a third of the rows
is split across many evenly sized tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clearwatch import schemas
from clearwatch.session import partition_count

LAYOUT_SORT = ["ano", "id_localidade", "id_tempo"]


def write_fact_layout(fact: DataFrame, path: str) -> None:
    """Rewrite ``fact`` at ``path`` in range partitions sized by the input; the last key splits those that many facts share."""
    rows = fact.select(*schemas.FACT_COLUMNS)
    (
        rows.repartitionByRange(partition_count(rows), *LAYOUT_SORT, "id_fato")
        .sortWithinPartitions(*LAYOUT_SORT)
        .write.mode("overwrite")
        .partitionBy("ano")
        .parquet(path)
    )


def read_fact_layout(fact_path: str, spark) -> DataFrame:
    return spark.read.schema(schemas.FACT_ALERTS).parquet(fact_path).select(*schemas.FACT_COLUMNS)
