"""Star joins and surrogate-key lookups; Spark broadcasts the dimensions while they are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_dimension_keys(keys: DataFrame, dim: DataFrame, key: str, id_col: str, dim_key: str | None = None) -> DataFrame:
    """``keys`` with the id of each key's dimension member, null when absent.

    ``dim_key`` names the key in the dimension when it differs (for example
    ``data_completa`` for an image date). Dimension keys are unique, so no
    row multiplies.
    """
    d = dim.select(F.col(dim_key or key).alias(key), id_col)
    return keys.join(d, key, "left")


def resolve_surrogate_keys(silver: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Silver rows plus ``id_tempo`` and ``id_localidade``; null where no member matches.

    Dimension keys are unique, so left joins never multiply rows. While
    Spark broadcasts the dimensions, the alert rows are not shuffled.
    """
    with_time = lookup_dimension_keys(silver, dim_time, "data_imagem", "id_tempo", "data_completa")
    return lookup_dimension_keys(with_time, dim_location, "estado", "id_localidade")


def star_join(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Facts with their date and location attributes; orphan facts drop out."""
    t = dim_time.select("id_tempo", "data_completa", F.col("ano").alias("t_ano"), "ano_mes", "semestre")
    l = dim_location.select("id_localidade", "estado", "regiao")
    return fact.drop("ano").join(t, "id_tempo").join(l, "id_localidade").withColumnRenamed("t_ano", "ano")


def star_join_facts(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    return star_join(fact, dim_time, dim_location).select(
        "id_fato", "data_completa", "ano", "ano_mes", "semestre", "estado", "regiao",
        "tipo_degradacao", "area_km",
    )


def facts_with_members(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Every fact with its date and state instead of their ids, null where the dimension has no such id."""
    return (
        fact.join(dim_time.select("id_tempo", "data_completa"), "id_tempo", "left")
        .join(dim_location.select("id_localidade", "estado"), "id_localidade", "left")
        .select("data_completa", "estado", "tipo_degradacao", "area_km", "batch_id", "ano")
    )


def new_members(incoming: DataFrame, dim: DataFrame, incoming_key: str, dim_key: str) -> DataFrame:
    """Distinct incoming key values that the dimension does not hold yet."""
    keys = incoming.select(F.col(incoming_key).alias(dim_key)).filter(F.col(dim_key).isNotNull()).distinct()
    return keys.join(dim.select(dim_key), dim_key, "left_anti")
