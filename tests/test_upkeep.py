"""Mending what is stored, and judging figures by their deliveries, over small made-up rows."""

import datetime as dt

import pytest

from clearwatch import schemas
from clearwatch.jobs import gold, warehouse
from clearwatch.operators import deliveries, history
from clearwatch.plans import layers
from tests.helpers import alert, alerts_df, sorted_rows

NAN = float("nan")


def day(month, d=1):
    return dt.datetime(2022, month, d, 12)


def test_quarantined_alerts_are_recovered_once(spark, scratch):
    rows = [
        alert(uid="silver"), alert(uid="lower case stays", state="pa"), alert(uid="year code", sub_class="d2020", image_date="31/12/2021"),
        alert(uid="name", state="Pará"), alert(uid="name", state="Pará"), alert(uid="both", state=" mt ", image_date="05/02/2021"),
        alert(uid="no such day", image_date="30/02/2021"), alert(uid="no area", state="Acre", area_km=NAN), alert(uid="unknown", state="Atlantis"),
        alert(uid="null state", state=None), alert(uid="line break", image_date="05/02/2021\n"),
    ]
    paths = layers.LayerPaths(scratch)
    layers.build_layers(alerts_df(spark, rows), paths)
    assert layers.silver_layer(spark, paths).count() == 2 and layers.quarantine_layer(spark, paths).count() == 8
    for _ in range(2):
        got = sorted((r.uid, r.estado, r.data_imagem) for r in layers.reprocess_quarantine(spark, paths).collect())
        assert got == [("both", "MT", dt.date(2021, 2, 5)), ("name", "PA", dt.date(2022, 8, 16)), ("name", "PA", dt.date(2022, 8, 16))]
        assert sorted(r.estado for r in layers.silver_layer(spark, paths).collect()) == ["MT", "PA", "PA", "PA", "pa"]
        left = {r.uid: r.state for r in layers.quarantine_layer(spark, paths).collect()}
        assert left == {"no such day": "PA", "no area": "Acre", "unknown": "Atlantis", "null state": None, "line break": "PA"}
    # New layers forget what was recovered from the old ones.
    layers.build_layers(alerts_df(spark, rows[:1]), paths)
    assert layers.silver_layer(spark, paths).count() == 1
    assert layers.reprocess_quarantine(spark, paths).count() == 0 == layers.quarantine_layer(spark, paths).count()


def test_members_of_one_state_merge(spark, scratch):
    places = [(1, "pa", "?"), (2, "PA", "Norte"), (3, "Pará", "?"), (4, " mt", "?"), (5, "Mato Grosso", "?"), (6, "Atlantis", "Sea"), (7, "PA", "Norte")]
    facts = [(10 + i, 1, i, "x", 1.0, "W", 2022) for i in (1, 2, 3, 4, 5, 6, 7, 9)] + [(30, 1, 1, "x", 1.0, "W", 2022)]
    spark.createDataFrame(places, schemas.DIM_LOCATION).write.parquet(f"{scratch}/in/wh_dim_location.parquet")
    spark.createDataFrame(facts, schemas.FACT_ALERTS).write.parquet(f"{scratch}/in/wh_fact_alerts.parquet")
    want = [
        (11, 2, "PA", "Norte"), (12, 2, "PA", "Norte"), (13, 2, "PA", "Norte"), (14, 4, "MT", "Centro-Oeste"), (15, 4, "MT", "Centro-Oeste"),
        (16, 6, "Atlantis", "Sea"), (17, 2, "PA", "Norte"), (19, 9, None, None), (30, 2, "PA", "Norte"),
    ]
    for source, out in (("in", "once"), ("once", "twice")):
        got = warehouse.merge_location_members(spark, f"{scratch}/{source}", f"{scratch}/{out}")
        assert sorted_rows(got.select("id_fato", "id_localidade", "estado", "regiao"), "id_fato") == want
        assert sorted_rows(spark.read.parquet(f"{scratch}/{out}/wh_dim_location.parquet"), "id_localidade") == [(2, "PA", "Norte"), (4, "MT", "Centro-Oeste"), (6, "Atlantis", "Sea")]


def test_estimate_carries_on_the_growth_of_older_months(spark):
    area = {"2022-01": [10, 20, 30, 99], "2022-02": [10, 40, 50], "2022-03": [7, 8]}
    rows = [(m, d, 1, float(a), None) for m, areas in area.items() for d, a in enumerate(areas)]
    maturity = spark.createDataFrame(rows, "ano_mes string, delay_months int, alerts long, area_km double, pct double")
    # By the end of March, areas grew from 20 to 60 in the first month of delay and from 20 to 30 in the second.
    assert sorted_rows(history.nowcast(maturity)) == [("2022-01", 2, 30.0, 30.0, 99.0), ("2022-02", 1, 40.0, 60.0, 50.0), ("2022-03", 0, 7.0, pytest.approx(31.5), 8.0)]
    assert history.nowcast(maturity.limit(0)).collect() == []


def test_repeats_and_old_versions_inflate_figures(spark):
    rows = [
        alert(uid="A", area_km=1.0, delivered_at=day(1)), alert(uid="A", area_km=1.0, delivered_at=day(1)), alert(uid="A", area_km=2.0, delivered_at=day(2)),
        # The current record is no valid alert, so the older one counts nowhere; NaN is no area.
        alert(uid="B", state="MT", area_km=4.0, delivered_at=day(1)), alert(uid="B", state="M", area_km=4.0, delivered_at=day(2)),
        alert(uid="C", state="AC", area_km=3.0, delivered_at=day(1)), alert(uid="C", state="AC", area_km=NAN, delivered_at=day(1)),
    ]
    got = sorted_rows(deliveries.double_count_report(alerts_df(spark, rows)).drop("ano", "ano_mes", "tipo_desmatamento"), "estado")
    assert got == [("AC", 1, 1, 3.0, 3.0, 1.0), ("MT", 1, 0, 4.0, 0.0, None), ("PA", 3, 1, 4.0, 2.0, 2.0)]


def test_gold_is_refreshed_without_doubling(spark, small_dir, scratch):
    first = sorted_rows(gold.refresh_gold_from_raw(spark, small_dir, f"{scratch}/warehouse"))
    assert first and first == sorted_rows(gold.refresh_gold_from_raw(spark, small_dir, f"{scratch}/warehouse"))
