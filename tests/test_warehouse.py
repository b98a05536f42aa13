import datetime as dt

import pytest
from pyspark.sql import functions as F

from clearwatch import schemas
from clearwatch.operators.silver import silver_with_batch
from clearwatch.plans import quality
from clearwatch.plans import warehouse as w
from clearwatch.plans.warehouse import EmptyBatchError, Warehouse
from tests.helpers import alert, alerts_df


def empty_warehouse(spark, root, dates=(), states=()):
    wh = Warehouse(spark, root)
    dims_t = spark.createDataFrame(
        [(i + 1, d, d.year, d.month, d.day, d.strftime("%Y-%m"), 1 if d.month <= 6 else 2) for i, d in enumerate(dates)],
        schemas.DIM_TIME,
    )
    dims_l = spark.createDataFrame([(i + 1, s, "Norte") for i, s in enumerate(states)], schemas.DIM_LOCATION)
    wh.adopt(dims_t, dims_l)
    wh.create()
    return wh


def load(wh, spark, rows):
    silver = silver_with_batch(alerts_df(spark, rows))
    w.load_dim_time(wh, silver)
    w.load_dim_location(wh, silver)
    return w.load_fact_batches(wh, silver)


def content(wh):
    return sorted(tuple(r) for r in wh.read("fact").drop("id_fato").collect())


def test_replay_replaces_and_new_batch_appends(spark, scratch):
    wh = empty_warehouse(spark, scratch)
    rows = [alert(uid=str(i), area_km=float(i)) for i in range(3)]
    first = load(wh, spark, rows)
    assert (first.rows_inserted, first.rows_after) == (3, 3)
    ids = sorted(r.id_fato for r in wh.read("fact").collect())
    again = load(wh, spark, rows)
    assert (again.rows_removed, again.rows_inserted, again.rows_after) == (3, 3, 3)
    assert len(set(ids) | {r.id_fato for r in wh.read("fact").collect()}) == 6
    other = [alert(uid=str(i), area_km=float(i), batch_id="2022-W35") for i in range(3)]
    load(wh, spark, other)
    assert wh.read("fact").count() == 6
    assert wh.read("dim_time").count() == 1 and wh.read("dim_location").count() == 1


def test_corrected_batch_with_fewer_years_leaves_nothing_old(spark, scratch):
    wh = empty_warehouse(spark, scratch)
    load(wh, spark, [alert(image_date="2021-05-01"), alert(image_date="2022-05-01")])
    load(wh, spark, [alert(image_date="2022-05-01", area_km=9.0)])
    assert [(r.ano, r.area_km) for r in wh.read("fact").collect()] == [(2022, 9.0)]


def test_empty_input_is_refused_and_stored_rows_stay(spark, scratch):
    wh = empty_warehouse(spark, scratch)
    load(wh, spark, [alert()])
    with pytest.raises(EmptyBatchError):
        w.load_fact_batches(wh, silver_with_batch(alerts_df(spark, [alert(state=None)])))
    assert wh.read("fact").count() == 1


def test_batch_whose_rows_all_reject_is_cleared(spark, scratch):
    wh = empty_warehouse(spark, scratch)
    load(wh, spark, [alert()])
    silver = silver_with_batch(alerts_df(spark, [alert(state="ZZ")]))
    result = w.load_fact_batches(wh, silver)
    assert result.rejected == {"unknown_date": 0, "unknown_state": 1}
    assert wh.read("fact").count() == 0


def test_new_members_get_next_ids_and_old_ids_stay(spark, scratch):
    wh = empty_warehouse(spark, scratch, dates=[dt.date(2022, 8, 16)], states=["PA"])
    silver = silver_with_batch(alerts_df(spark, [alert(), alert(image_date="2020-01-01"), alert(state="AC")]))
    assert w.load_dim_time(wh, silver) == 1
    assert w.load_dim_location(wh, silver) == 1
    assert w.load_dim_time(wh, silver) == 0
    t = {r.data_completa: r.id_tempo for r in wh.read("dim_time").collect()}
    assert t == {dt.date(2022, 8, 16): 1, dt.date(2020, 1, 1): 2}
    regions = {r.estado: (r.id_localidade, r.regiao) for r in wh.read("dim_location").collect()}
    assert regions == {"PA": (1, "Norte"), "AC": (2, "Norte")}


def test_reject_reasons_count_each_row_once(spark):
    from clearwatch.operators.joins import resolve_surrogate_keys

    dims_t = spark.createDataFrame([(1, dt.date(2022, 8, 16), 2022, 8, 16, "2022-08", 2)], schemas.DIM_TIME)
    dims_l = spark.createDataFrame([(1, "PA", "Norte")], schemas.DIM_LOCATION)
    silver = silver_with_batch(alerts_df(spark, [alert(), alert(image_date="2020-01-01", state="AC"), alert(state="AC")]))
    counts = {r.reason: r.rows for r in w.reject_counts(resolve_surrogate_keys(silver, dims_t, dims_l)).collect()}
    assert counts == {"unknown_date": 1, "unknown_state": 1}


def test_integrity_report_fails_on_orphans_and_empty_tables(spark):
    dims_t = spark.createDataFrame([(1, dt.date(2022, 8, 16), 2022, 8, 16, "2022-08", 2)], schemas.DIM_TIME)
    dims_l = spark.createDataFrame([(1, "PA", "Norte")], schemas.DIM_LOCATION)
    fact = spark.createDataFrame(
        [(1, 1, 1, "x", 1.0, "b", 2022), (2, 9, 1, "x", 0.0, "b", 2022), (3, 1, 9, "x", None, "b", 2022)],
        schemas.FACT_ALERTS,
    )
    report = {r.check_name: r for r in quality.integrity_report(fact, dims_t, dims_l).collect()}
    assert report["orphan_id_tempo"].observed == 1 and report["orphan_id_localidade"].observed == 1
    assert report["invalid_area"].observed == 2 and report["invalid_area"].severity == "warning"
    assert report["overall"].observed == 2 and not report["overall"].passed
    with pytest.raises(quality.IntegrityError):
        quality.assert_passed(quality.integrity_report(fact, dims_t, dims_l))
    empty = quality.integrity_report(fact.limit(0), dims_t, dims_l)
    assert {r.check_name: r.passed for r in empty.collect()}["fact_not_empty"] is False


def test_star_join_broadcasts_dimensions(spark, small_dir):
    from clearwatch.jobs.gold import gold_aggregate

    plan = gold_aggregate(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_layout_prunes_by_year(spark, small_dir):
    from clearwatch.jobs.warehouse import layout_fact_table
    from clearwatch.sources import tables

    laid = layout_fact_table(spark, small_dir)
    stored = tables.fact_alerts(spark, small_dir)
    assert sorted(tuple(r) for r in laid.collect()) == sorted(tuple(r) for r in stored.collect())
    one_year = laid.filter(F.col("ano") == 2020)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [isnotnull(ano" in scan and "= 2020)" in scan
    sources = {r.f for r in one_year.select(F.input_file_name().alias("f")).distinct().collect()}
    assert sources and all("/ano=2020/" in f for f in sources)


def test_load_log_tracks_rows_and_ids(spark, scratch):
    wh = empty_warehouse(spark, scratch)
    load(wh, spark, [alert(uid=str(i)) for i in range(4)])
    load(wh, spark, [alert(uid="x", batch_id="2022-W40")])
    stored = wh.read("fact")
    assert {r.batch_id: r.stored for r in wh.stored_batches().collect()} == {"2022-W34": 4, "2022-W40": 1}
    assert wh.load_log().agg(F.max("last_id_fato")).first()[0] == stored.agg(F.max("id_fato")).first()[0]


def test_load_stopped_before_its_end_changes_nothing(spark, scratch, monkeypatch):
    wh = empty_warehouse(spark, scratch)
    load(wh, spark, [alert(uid=str(i)) for i in range(3)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        # The load has written its facts and stops before it logs them.
        m.setattr(Warehouse, "_append_log", stop)
        with pytest.raises(RuntimeError):
            load(wh, spark, [alert(uid=str(i)) for i in range(4)])
    assert wh.read("fact").count() == 3
    result = load(wh, spark, [alert(uid=str(i), batch_id="2022-W36") for i in range(5)])
    assert (result.rows_before, result.rows_inserted, result.rows_after) == (3, 5, 8)
    ids = [r.id_fato for r in wh.read("fact").collect()]
    assert len(ids) == len(set(ids)) == 8


def test_second_run_in_a_lasting_warehouse_adds_nothing(spark, scratch):
    from clearwatch.jobs.warehouse import run_warehouse_load

    # A made-up data folder without star tables: they start empty.
    alerts_df(spark, [alert(), alert(state="AC"), alert(image_date="2020-01-01")]).write.parquet(scratch + "/in/alert_records.parquet")
    run = lambda: {r[0]: tuple(r)[1:] for r in run_warehouse_load(spark, scratch + "/in", scratch + "/wh").collect()}
    assert run() == {"dim_time": (0, 0, 2, 2), "dim_location": (0, 0, 2, 2), "fact": (0, 0, 3, 3)}
    assert run() == {"dim_time": (2, 0, 0, 2), "dim_location": (2, 0, 0, 2), "fact": (3, 3, 3, 3)}


def test_layer_without_surviving_rows_is_empty(spark, scratch):
    from clearwatch.plans.layers import LayerPaths, build_layers

    silver = build_layers(alerts_df(spark, [alert(state=None)]), LayerPaths(scratch))
    assert silver.count() == 0
    with pytest.raises(EmptyBatchError):
        w.load_fact_batches(empty_warehouse(spark, scratch + "/wh"), silver)


def test_facts_keyed_by_type(spark, scratch):
    from clearwatch.jobs.warehouse import load_three_key_fact

    # A made-up data folder; types differ in case and blanks only, and one row repeats.
    rows = [alert(sub_class="corte", area_km=1.0), alert(sub_class="Corte", area_km=2.0), alert(sub_class="corte ", state="AC", batch_id="W9"), alert(sub_class="corte", area_km=1.0)]
    alerts_df(spark, rows).write.parquet(scratch + "/in/alert_records.parquet")
    for _ in range(2):
        facts = load_three_key_fact(spark, scratch + "/in", scratch + "/wh").collect()
        assert len({r.id_fato for r in facts}) == 4
        assert sorted(tuple(r)[1:] for r in facts) == [(1, 1, 3, 1.0), (1, 2, 1, 2.0), (1, 2, 2, 1.0), (1, 2, 2, 1.0)]


def test_valid_facts_are_read_without_a_shuffle_of_the_facts(spark, scratch):
    first = scratch + "/first"
    batch = F.when(F.col("id") > 0, F.concat(F.lit("batch "), F.col("id")))
    facts = spark.range(2000).select(F.col("id").alias("id_fato"), F.lit(1.0).alias("area_km"), batch.alias("batch_id"))
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schemas.FACT_ALERTS if f.name not in facts.columns}
    facts.withColumns(missing).select(*schemas.FACT_COLUMNS).write.parquet(first)
    wh = Warehouse(spark, scratch + "/wh")
    wh.adopt(spark.createDataFrame([], schemas.DIM_TIME), spark.createDataFrame([], schemas.DIM_LOCATION), first)
    wh.create()
    # Two batches are delivered again, one of them without a name.
    load(wh, spark, [alert(batch_id="batch 7", area_km=2.0), alert(batch_id=None, area_km=3.0), alert(batch_id=None, area_km=3.0)])
    valid = wh.read("fact")
    assert "SortMergeJoin" not in valid._jdf.queryExecution().executedPlan().toString()
    areas = {r.area_km: r.n for r in valid.groupBy("area_km").agg(F.count("*").alias("n")).collect()}
    assert areas == {1.0: 1998, 2.0: 1, 3.0: 2}
