import math

import pytest
from pyspark.sql import functions as F

from clearwatch.operators import alerts
from clearwatch.operators.contract import ContractViolation, assert_contract, failure_cases, rule_failure_counts
from clearwatch.operators.silver import candidate_rows, drop_year_coded_types, silver_rows
from clearwatch.plans.layers import LayerPaths, build_layers, read_silver
from tests.helpers import alert, alerts_df


def test_only_exact_year_codes_are_dropped(spark):
    types = ["d2020", "D2020", "d202", "d20201", " d2020", "", None, "mineração"]
    df = alerts_df(spark, [alert(sub_class=t, uid=f"U{i}") for i, t in enumerate(types)])
    kept = [r.sub_class for r in drop_year_coded_types(df, "sub_class").orderBy("uid").collect()]
    assert kept == ["D2020", "d202", "d20201", " d2020", "", None, "mineração"]


def test_year_code_rows_still_count_before_cleaning(spark):
    from clearwatch.operators.silver import parse_alerts

    df = alerts_df(spark, [alert(sub_class="d2020", area_km=2.0), alert(area_km=1.0)])
    parsed = parse_alerts(df, lineage=False)
    assert alerts.area_by_year(parsed).first().area_km == 3.0
    assert [r.tipo_degradacao for r in alerts.area_by_type(parsed).collect()] == ["mineração"]


def test_contract_rules_fire_on_planted_defects(spark):
    rows = [
        alert(uid="ok"),
        alert(uid="y1979", image_date="1979-12-31"),
        alert(uid="y1980", image_date="1980-01-01"),
        alert(uid="y2030", image_date="2030-12-31"),
        alert(uid="y2031", image_date="2031-01-01"),
        alert(uid="neg", area_km=-1.0),
        alert(uid="nan", area_km=float("nan")),
        alert(uid="zero", area_km=0.0),
        alert(uid="tiny", area_km=1e-9),
        alert(uid="para", state="PARA"),
        alert(uid="xx", state="XX"),
        alert(uid="nostate", state=None),
        alert(uid="baddate", image_date="2023-02-30"),
        alert(uid="empty", sub_class=""),
    ]
    df = alerts_df(spark, rows)
    kept = {r.uid for r in silver_rows(df, lineage=True).collect()}
    assert kept == {"ok", "y1980", "y2030", "zero", "tiny", "xx"}
    counts = {(r.column_name, r.check_name): r.failures for r in rule_failure_counts(candidate_rows(df)).collect()}
    assert len(counts) == 14
    assert counts[("ano", "range_1980_2030")] == 2
    assert counts[("area_km", "ge_0")] == 1
    assert counts[("area_km", "not_null")] == 1
    assert counts[("estado", "length_2")] == 1
    assert counts[("estado", "not_null")] == 1
    assert counts[("tipo_degradacao", "min_length_1")] == 1
    assert counts[("ano", "not_null")] == counts[("ano_mes", "not_null")] == 1
    assert counts[("ano_mes", "pattern")] == 0
    with pytest.raises(ContractViolation):
        assert_contract(rule_failure_counts(candidate_rows(df)))


def test_failure_cases_text(spark):
    df = alerts_df(spark, [alert(area_km=-0.5, image_date="1979-01-01"), alert(state=None)])
    got = sorted((r.column_name, r.check_name, r.failure_case) for r in failure_cases(candidate_rows(df)).collect())
    assert got == [
        ("ano", "range_1980_2030", "1979"),
        ("area_km", "ge_0", "-0.5"),
        ("estado", "not_null", None),
    ]


def test_repeated_rows_are_kept_and_counted(spark):
    df = alerts_df(spark, [alert(), alert(), alert(), alert(uid="other", area_km=2.0)])
    s = silver_rows(df)
    assert s.count() == 4
    r = alerts.duplicate_count(s).first()
    assert (r.rows, r.duplicates) == (4, 2)


def test_duplicates_are_counted_without_sending_the_date_parts(spark, scratch):
    from clearwatch.jobs.alerts import duplicate_count

    # Both texts of a date name the same day; rows that differ in one column, or break the contract, are no duplicates.
    rows = [alert(), alert(image_date="20220816"), alert(), alert(area_km=0.0), alert(area_km=-0.0), alert(image_date="2022-08-17"), alert(image_date="2021-08-16"),
            alert(state="MT"), alert(sub_class="Mineração"), alert(state=None), alert(state=None), alert(image_date=None), alert(area_km=None)]
    alerts_df(spark, rows).write.parquet(scratch + "/alert_records.parquet")
    counted = duplicate_count(spark, scratch)
    assert [tuple(r) for r in counted.collect()] == [tuple(alerts.duplicate_count(silver_rows(alerts_df(spark, rows))).first())] == [(9, 3)]
    assert "date_format" not in counted._jdf.queryExecution().executedPlan().toString()
    alerts_df(spark, []).write.parquet(scratch + "/empty/alert_records.parquet")
    assert duplicate_count(spark, scratch + "/empty").first() == (0, 0)


def test_layers_round_trip_and_quarantine(spark, scratch):
    rows = [alert(uid="a"), alert(uid="b", state=None), alert(uid="c", sub_class="d2020"), alert(uid="d", area_km=float("nan"))]
    paths = LayerPaths(scratch)
    stored = build_layers(alerts_df(spark, rows), paths)
    assert stored.count() == 1
    assert set(read_silver(spark, paths.silver).columns) >= {"estado", "semestre"}
    assert "semestre" not in spark.read.parquet(paths.bronze).columns
    q = spark.read.parquet(paths.quarantine)
    got = {r.uid: r.failed_checks for r in q.collect()}
    assert got == {"b": ["estado:not_null"], "d": ["area_km:not_null"]}
    assert math.isnan([r for r in q.collect() if r.uid == "d"][0].area_km)


def test_missing_silver_path_fails(spark, scratch):
    with pytest.raises(Exception):
        read_silver(spark, scratch + "/nothing-here").collect()


def test_csv_layer_keeps_exact_text(spark, scratch):
    from clearwatch.sources.csv_files import read_csv_layer, write_csv_layer

    df = silver_rows(alerts_df(spark, [alert(sub_class=" mineração "), alert(sub_class='com "aspas", e vírgula'), alert(sub_class="duas\nlinhas")]))
    write_csv_layer(df, scratch + "/csv")
    back = read_csv_layer(spark, scratch + "/csv")
    assert sorted(r.tipo_degradacao for r in back.collect()) == sorted([" mineração ", 'com "aspas", e vírgula', "duas\nlinhas"])
    assert back.select(F.col("data_imagem").cast("string")).first()[0] == "2022-08-16"


def test_fast_contract_filter_equals_the_rules(spark, data_root):
    """The filter form of the contract agrees with the 14 rules on dirty data."""
    import os

    from clearwatch.operators.contract import breaks_no_rule, passes_contract
    from clearwatch.sources import tables

    raw = tables.alert_records(spark, os.path.join(data_root, "odd"))
    both = candidate_rows(raw, lineage=False).select(
        F.coalesce(passes_contract(), F.lit(False)).alias("fast"), breaks_no_rule().alias("rules")
    )
    assert both.filter(F.col("fast") != F.col("rules")).count() == 0
    assert both.filter("fast").count() > 0 and both.filter("not fast").count() > 0


def test_patterns_match_whole_strings_only(spark):
    from clearwatch.functions import parse_image_date

    df = alerts_df(spark, [alert(uid="a", sub_class="d2020\n"), alert(uid="b", sub_class="d2020")])
    kept = [r.uid for r in drop_year_coded_types(df, "sub_class").collect()]
    assert kept == ["a"]
    dates = spark.createDataFrame([("2022-08-16\n",), ("20220816\n",)], "s string")
    assert [r.d for r in dates.select(parse_image_date("s").alias("d")).collect()] == [None, None]


def test_alerts_are_dealt_by_id_before_they_are_sorted(spark):
    from clearwatch import schemas
    from clearwatch.operators.deliveries import one_version_per_uid

    plan = one_version_per_uid(spark.createDataFrame([], schemas.ALERT_RECORDS))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning(uid")
    assert "Sort [uid" in above and "Sort [" not in below
