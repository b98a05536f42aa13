"""Clustering of states by the seasonal shape of their alert area.

Each state's profile is the share of its Silver alert area falling in each
calendar month (12 values summing to 1), so states are compared by when in
the year they clear, not by how much. Profiles come from one grouped
aggregation and a pivot with fixed month values; Spark ML's k-means then
iterates over the profile vectors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwatch.operators.alerts import monthly_profiles
from clearwatch.session import ensure_checkpoint_dir

MONTHS = list(range(1, 13))


def profile_vectors(silver: DataFrame) -> DataFrame:
    """One row per state: totals and its 12 monthly shares as ``m1``..``m12``."""
    shares = monthly_profiles(silver)
    wide = shares.groupBy("estado").pivot("mes", MONTHS).agg(F.first("share"))
    wide = wide.select("estado", *[F.coalesce(F.col(str(m)), F.lit(0.0)).alias(f"m{m}") for m in MONTHS])
    totals = silver.groupBy("estado").agg(F.count(F.lit(1)).alias("alerts"), F.sum("area_km").alias("area_km"))
    return wide.join(totals, "estado")


def state_profile_clusters(silver: DataFrame, k: int = 3, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """States with their cluster, peak month and distance to the cluster centre.

    Fewer than ``k`` states give as many clusters as states. Clusters are numbered by their
    smallest member state, so numbering does not depend on the random start.
    """
    # Profiles are one small row per state; checkpointing them to the shared
    # folder keeps k-means' repeated passes from re-aggregating the alerts.
    ensure_checkpoint_dir(silver.sparkSession)
    profiles = profile_vectors(silver).checkpoint(eager=True)
    if profiles.isEmpty():
        return silver.sparkSession.createDataFrame(
            [], "estado string, cluster int, alerts bigint, area_km double, peak_month int, distance double"
        )
    assembled = VectorAssembler(inputCols=[f"m{m}" for m in MONTHS], outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(assembled)
    centres = model.clusterCenters()
    scored = model.transform(assembled)
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    features = vector_to_array("features")
    centre = F.element_at(centre_col, F.col("prediction") + 1)
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(features, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    peak = F.array_position(features, F.array_max(features)).cast("int")
    out = scored.select("estado", "prediction", "alerts", "area_km", peak.alias("peak_month"), distance.alias("distance"))
    # One row per cluster (at most k), so the ordered window is tiny.
    first_member = out.groupBy("prediction").agg(F.min("estado").alias("anchor"))
    numbering = first_member.select(
        "prediction", F.dense_rank().over(Window.orderBy("anchor")).alias("cluster")
    )
    result = out.join(numbering, "prediction").select(
        "estado", F.col("cluster").cast("int"), "alerts", "area_km", "peak_month", "distance"
    )
    return result
