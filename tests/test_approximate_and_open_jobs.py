"""Jobs whose result is not fixed exactly, checked against brute-force answers."""

import os
from collections import Counter

import duckdb
import numpy as np
import pytest

from clearwatch.jobs import alerts, warehouse
from clearwatch.jobs.common import SILVER_CTE


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def duck(d):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ["alert_records", "annual_rates", "fire_months", "wh_dim_time", "wh_dim_location", "wh_fact_alerts"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con


def silver_areas(d):
    return np.sort(np.array([r[0] for r in duck(d).sql(f"WITH {SILVER_CTE} SELECT area_km FROM silver").fetchall()]))


def within_rank(values, x, target_rank, tol):
    """True when x is an input value with a rank (1..n) within tol of target_rank."""
    lo = np.searchsorted(values, x, side="left") + 1
    hi = np.searchsorted(values, x, side="right")
    return hi >= lo and hi >= target_rank - tol and lo <= target_rank + tol


def test_approx_describe_area_ranks(spark, data_dir):
    values = silver_areas(data_dir)
    n = len(values)
    r = alerts.approx_describe_area(spark, data_dir).first()
    assert r.n == n and abs(r.mean - values.mean()) < 1e-9 and r.min == values[0] and r.max == values[-1]
    for p, x in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
        assert within_rank(values, x, p * n, 0.01 * n)


def test_approx_median_by_state_ranks(spark, data_dir):
    rows = duck(data_dir).sql(f"WITH {SILVER_CTE} SELECT estado, area_km FROM silver").fetchall()
    by_state = {}
    for estado, a in rows:
        by_state.setdefault(estado, []).append(a)
    got = {r.estado: r for r in alerts.approx_median_area_by_state(spark, data_dir).collect()}
    assert set(got) == set(by_state)
    for estado, vals in by_state.items():
        v = np.sort(np.array(vals))
        assert got[estado].n == len(v)
        assert within_rank(v, got[estado].median_area, len(v) / 2, max(1, 0.01 * len(v)))


def test_approx_distinct_within_five_percent(spark, data_dir):
    exact = dict(
        ((s, m), c)
        for s, m, c in duck(data_dir).sql(
            f"""WITH {SILVER_CTE.split(',candidates')[0]}
            SELECT estado, ano_mes, count(DISTINCT uid) FROM parts
            WHERE estado IS NOT NULL AND ano_mes IS NOT NULL GROUP BY 1, 2"""
        ).fetchall()
    )
    got = {(r.state, r.ano_mes): r.distinct_uids for r in alerts.approx_distinct_alerts_by_state_month(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_load_fact_batch_content_and_ids(spark, data_dir):
    con = duck(data_dir)
    loaded = con.sql(f"WITH {SILVER_CTE} SELECT tipo_degradacao, area_km, batch_id, ano FROM silver").fetchall()
    kept = con.sql(
        f"""WITH {SILVER_CTE} SELECT id_fato, tipo_degradacao, area_km, batch_id, ano FROM wh_fact_alerts
        WHERE batch_id NOT IN (SELECT batch_id FROM silver)"""
    ).fetchall()
    stored_max = con.sql("SELECT max(id_fato) FROM wh_fact_alerts").fetchall()[0][0]
    fact = warehouse.load_fact_batch(spark, data_dir).collect()
    ids = [r.id_fato for r in fact]
    assert len(ids) == len(set(ids))
    kept_ids = {r[0] for r in kept}
    new = [r for r in fact if r.id_fato not in kept_ids]
    assert all(r.id_fato > stored_max for r in new)
    assert Counter((r.tipo_degradacao, r.area_km, r.batch_id, r.ano) for r in new) == Counter(loaded)
    assert sorted(tuple(r)[1:] for r in kept) == sorted(
        (r.tipo_degradacao, r.area_km, r.batch_id, r.ano) for r in fact if r.id_fato in kept_ids
    )


def test_state_profile_clusters_cover_every_state(spark, data_dir):
    states = {r[0] for r in duck(data_dir).sql(f"WITH {SILVER_CTE} SELECT DISTINCT estado FROM silver").fetchall()}
    got = alerts.state_profile_clusters(spark, data_dir).collect()
    assert {r.estado for r in got} == states
    assert all(1 <= r.cluster <= 3 and 1 <= r.peak_month <= 12 and r.distance >= 0 for r in got)


def test_corrections_take_the_largest_area_of_one_time(spark):
    from clearwatch.operators.deliveries import alert_corrections
    from tests.helpers import alert, alerts_df

    nan = float("nan")
    rows = [alert(uid="A", area_km=nan), alert(uid="A", area_km=2.0), alert(uid="B", area_km=None), alert(uid="B", area_km=3.0), alert(uid="B", area_km=4.0)]
    got = {r.uid: (str(r.first_area), str(r.last_area)) for r in alert_corrections(alerts_df(spark, rows)).collect()}
    assert got == {"A": ("nan", "nan"), "B": ("4.0", "4.0")}
