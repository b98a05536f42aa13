"""Exact quantiles without holding all values in one task.

Spark's ``percentile`` aggregate merges every distinct value of a group into
one buffer, so for a global quantile over billions of values the final task
holds them all. Here equal values are counted first, so that a frequent one is
a single row, and the counted values are dealt out by range. Sums over the
ranges tell which few of them hold the wanted ranks, and only these are sorted.
Quantiles interpolate linearly between order statistics at position (n - 1) * p.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwatch.session import ensure_checkpoint_dir, partition_count


def exact_quantiles(df: DataFrame, column: str, probs: list[float], partitions: int | None = None) -> list[float | None]:
    """Exact linearly interpolated quantiles of the non-null values of ``column``."""
    ensure_checkpoint_dir(df.sparkSession)
    values = df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL")
    ranges = values.groupBy("v").agg(F.count("*").alias("n")).repartitionByRange(partitions or partition_count(values), "v")
    ranges = ranges.withColumn("part", F.spark_partition_id()).checkpoint()
    # One row for each range of values.
    until = F.sum("n").over(Window.orderBy("part"))
    sums = ranges.groupBy("part").agg(F.sum("n").alias("n")).select("part", (until - F.col("n")).alias("before"), until.alias("until"))
    total = sums.agg(F.max("until")).first()[0]
    if not total:
        return [None for _ in probs]
    places = [(total - 1) * p for p in probs]
    ranks = sorted({r for x in places for r in (math.floor(x), math.ceil(x))})

    def wanted(before: Column, until: Column) -> Column:
        return reduce(or_, [(before <= r) & (until > r) for r in ranks])

    near = ranges.join(sums.where(wanted(F.col("before"), F.col("until"))).select("part", "before"), "part")
    until = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    near = near.select("v", (until - F.col("n")).alias("before"), until.alias("until"))
    held = near.where(wanted(F.col("before"), F.col("until"))).collect()
    at = {r: row.v for row in held for r in ranks if row.before <= r < row.until}
    return [at[math.floor(x)] + (at[math.ceil(x)] - at[math.floor(x)]) * (x - math.floor(x)) for x in places]
