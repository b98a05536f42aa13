import os

from pyspark.sql import functions as F

from clearwatch.session import stored


def test_stored_rows_are_small_and_computed_once(spark):
    df = stored(spark.range(100_000).select("id", F.lit(1).alias("weight"), F.rand().alias("x")))
    assert df.agg(F.sum("x")).first() == df.agg(F.sum("x")).first() and df.count() == 100_000
    # A row has 24 bytes in memory, of which only the random eight don't compress.
    assert sum(os.path.getsize(p.removeprefix("file:").replace("///", "/")) for p in df.inputFiles()) < 1_500_000


def test_stored_table_without_rows(spark):
    df = stored(spark.range(5).where("id > 9"))
    assert df.columns == ["id"] and df.count() == 0
