"""Versions, maturity, redeliveries and restatements over small made-up rows."""

import datetime as dt

import pytest

from clearwatch import schemas
from clearwatch.jobs.history_files import history_series
from clearwatch.operators import history
from clearwatch.plans.gold import gold_restatements
from tests.helpers import alert, alerts_df

NAN = float("nan")


def day(month, d=1, year=2022):
    return dt.datetime(year, month, d, 12)


def test_content_that_returns_starts_a_new_version(spark):
    rows = [
        alert(uid="A", area_km=1.0, delivered_at=day(1)), alert(uid="A", area_km=1.0, delivered_at=day(1)),
        alert(uid="A", area_km=1.0, delivered_at=day(2)), alert(uid="A", area_km=2.0, delivered_at=day(3)),
        # At one time the largest area counts; NaN is none.
        alert(uid="A", area_km=1.0, delivered_at=day(4)), alert(uid="A", area_km=NAN, delivered_at=day(4)), alert(uid="A", area_km=0.5, delivered_at=day(4)),
        alert(uid="B", state=None, area_km=None, delivered_at=day(1)), alert(uid="B", state=None, area_km=NAN, delivered_at=day(2)),
    ]
    got = sorted((r.uid, r.version, r.area_km, r.valid_from, r.valid_to, r.is_current) for r in history.version_history(alerts_df(spark, rows)).collect())
    assert got == [
        ("A", 1, 1.0, day(1), day(3), False), ("A", 2, 2.0, day(3), day(4), False), ("A", 3, 1.0, day(4), None, True), ("B", 1, None, day(1), None, True),
    ]


def test_figures_mature_as_late_and_corrected_alerts_come_in(spark):
    rows = [
        alert(uid="A", image_date="2022-01-05", area_km=0.1, delivered_at=day(1, 20)), alert(uid="A", image_date="2022-01-05", area_km=0.1, delivered_at=day(1, 20)),
        # Two versions in one month: the last one counts. Then it moves to February, and then it is no valid alert.
        alert(uid="B", image_date="2022-01-06", area_km=5.0, delivered_at=day(1, 21)), alert(uid="B", image_date="2022-01-06", area_km=0.2, delivered_at=day(1, 22)),
        alert(uid="B", image_date="2022-02-06", area_km=0.7, delivered_at=day(3)), alert(uid="B", image_date="2022-02-06", area_km=None, delivered_at=day(4)),
        alert(uid="C", image_date="2022-01-07", area_km=0.3, delivered_at=day(4)),
        alert(uid="D", image_date="2022-01-07", sub_class="d2020", area_km=9.0, delivered_at=day(1)),
    ]
    got = sorted(tuple(r) for r in history.area_maturity(alerts_df(spark, rows)).collect())
    assert [r[:4] for r in got] == [
        ("2022-01", 0, 2, 0.3), ("2022-01", 1, 2, 0.3), ("2022-01", 2, 1, 0.1), ("2022-01", 3, 2, 0.4),
        ("2022-02", 0, 0, 0.0), ("2022-02", 1, 1, 0.7), ("2022-02", 2, 0, 0.0),
    ]
    assert [r[4] for r in got] == [pytest.approx(75), pytest.approx(75), pytest.approx(25), 100, None, None, None]


def test_redeliveries_are_compared_with_what_they_replace(spark):
    deliveries = spark.createDataFrame([(1, "W1"), (2, "W1"), (3, "W2"), (4, "W1")], "delivery_seq bigint, batch_id string")
    rows = [
        (1, "same", "PA", None, 1.0), (1, "same", "PA", None, 1.0), (1, "gone", "PA", "x", NAN), (1, "other", "PA", "x", 1.0), (1, "more", "PA", "x", 1.0),
        # Delivery 2 has no records, so 4 replaces 1.
        (3, "same", "PA", "x", 1.0),
        (4, "same", "PA", None, 1.0), (4, "new", "PA", "x", 2.0), (4, "new", "PA", "x", NAN), (4, "other", None, "x", 1.0), (4, "more", "PA", "x", 1.0), (4, "more", "PA", "x", 3.0),
    ]
    records = spark.createDataFrame([(d, u, s, t, "2022-01-01", a) for d, u, s, t, a in rows], "delivery_seq bigint, uid string, state string, sub_class string, image_date string, area_km double")
    assert sorted(tuple(r) for r in history.redelivery_changes(deliveries, records).collect()) == [
        (4, "gone", "W1", 1, "withdrawn", None, None), (4, "more", "W1", 1, "changed", 1.0, 3.0), (4, "new", "W1", 1, "added", None, 2.0), (4, "other", "W1", 1, "changed", 1.0, 1.0),
    ]


def test_only_figures_that_differ_are_restated(spark):
    times = spark.createDataFrame([(i, dt.date(2022, i, 1), 2022, i, 1, f"2022-0{i}", 1) for i in (1, 2, 3, 4)], schemas.DIM_TIME)
    places = spark.createDataFrame([(1, "PA", "Norte")], schemas.DIM_LOCATION)
    facts = [
        (1, 1.0, True, True), (1, 2.0, True, False), (1, 2.0, False, True),
        (2, 1.0, True, True), (2, 1.004, True, False), (2, 2.0, False, True), (3, 1.0, True, False), (4, 1.0, False, True), (9, 1.0, False, True),
    ]
    rows = [(i, t, 1, "x", a, "W", 2022, b, n) for i, (t, a, b, n) in enumerate(facts)]
    fact = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.FACT_ALERTS) + ", before boolean, after boolean")
    got = sorted(tuple(r)[1:2] + tuple(r)[5:] for r in gold_restatements(fact, times, places).collect())
    assert got == [("2022-02", "restated", 2, 2, 2.0, 3.0), ("2022-03", "removed", 1, None, 1.0, None), ("2022-04", "new", None, 1, None, 1.0)]


def test_history_files_become_one_series(spark, scratch):
    import os

    os.makedirs(scratch)
    months = "Janeiro,Fevereiro,Marco,Abril,Maio,Junho,Julho,Agosto,Setembro,Outubro,Novembro,Dezembro"
    with open(f"{scratch}/rates.txt", "w") as f:
        f.write('year;area km²;uf\n2020;1.234,50;Pará\n2020;1.234,50;Pará\n2021;;" Acre; AC"\n')
    with open(f"{scratch}/fires.txt", "w") as f:
        f.write(f",{months},Total\n2020,5.0,,,,,,,,,,,7.5,12.5\nMédia*,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,12.0\n")
    run = lambda rates: history_series(spark, f"{scratch}/{rates}", f"{scratch}/fires.txt", f"{scratch}/series")
    assert sorted((tuple(r) for r in run("rates.txt").collect()), key=str) == sorted([
        ("area_km2", 2020, None, "Pará", 1234.5), ("area_km2", 2020, None, "Pará", 1234.5), ("area_km2", 2021, None, " Acre; AC", None),
        ("focos", 2020, 1, None, 5.0), ("focos", 2020, 12, None, 7.5),
    ], key=str)
    with pytest.raises(Exception, match="absent"):
        run("absent.txt")
    with open(f"{scratch}/bad.txt", "w") as f:
        f.write("year;area km²;uf\n2020;many;Pará\n")
    with pytest.raises(Exception, match="many"):
        run("bad.txt")
