"""Invariants the jobs must keep, on the small tables and on made-up rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clearwatch.jobs import gold, warehouse
from clearwatch.operators.contract import breaks_no_rule, passes_contract
from clearwatch.operators.silver import candidate_rows
from tests.helpers import alert, alerts_df

# Made-up dirty values of the kinds the delivered files contain.
dates = st.one_of(
    st.none(),
    st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.dates(dt.date(1970, 1, 1), dt.date(2040, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    st.sampled_from(["2023-02-30", "2021-13-01", "0000-00-00", "31/12/2022", "sem data", "", " 2022-01-05"]),
)
areas = st.one_of(st.none(), st.floats(min_value=-5, max_value=5), st.sampled_from([float("nan"), 1e-9, 0.0]))
states = st.one_of(st.none(), st.sampled_from(["PA", "pa", " PA", "PARA", "XX", "", "Pará", "MT"]))
types = st.one_of(st.none(), st.sampled_from(["mineração", "", " ", "d2020", "D2020", "floresta inundada"]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(states, types, dates, areas), min_size=1, max_size=30))
def test_contract_filter_matches_the_rules(spark, rows):
    df = alerts_df(spark, [alert(state=s, sub_class=t, image_date=d, area_km=a) for s, t, d, a in rows])
    both = candidate_rows(df, lineage=False).select(passes_contract().alias("fast"), breaks_no_rule().alias("rules"))
    assert both.filter(F.col("fast") != F.col("rules")).count() == 0


def test_gold_counts_sum_to_joined_facts(spark, small_dir):
    joined = warehouse.star_join_facts(spark, small_dir).count()
    total = gold.gold_aggregate(spark, small_dir).agg(F.sum("qtd_ocorrencias")).first()[0]
    assert total == joined


def test_partitioning_changes_nothing(spark, small_dir):
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        a = sorted(map(tuple, gold.gold_aggregate(spark, small_dir).collect()))
        spark.conf.set(key, "17")
        b = sorted(map(tuple, gold.gold_aggregate(spark, small_dir).collect()))
    finally:
        spark.conf.set(key, old)
    assert a == b


def test_loaded_plus_rejected_is_the_input(spark, small_dir):
    from clearwatch.jobs.common import silver

    rejects = {r.reason: r.rows for r in warehouse.fact_rejects(spark, small_dir).collect()}
    resolved = warehouse.resolve_surrogate_keys(spark, small_dir)
    loaded = resolved.filter(F.col("id_tempo").isNotNull() & F.col("id_localidade").isNotNull()).count()
    assert loaded + sum(rejects.values()) == silver(spark, small_dir).count()
