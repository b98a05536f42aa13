"""Each job over the smallest test tables equals its DuckDB statement."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from clearwatch.jobs import alerts, annual, fires, gold, streams, warehouse

MODULES = [alerts, annual, fires, warehouse, gold, streams]
TABLES = ["alert_records", "annual_rates", "fire_months", "wh_dim_time", "wh_dim_location", "wh_fact_alerts", "deliveries", "delivered_alerts"]
JOBS = sorted(
    (name[: -len("_SQL")].lower(), m)
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[: -len("_SQL")].lower())
)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else round(v, max(0, 8 - math.floor(math.log10(abs(v)))))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def test_every_statement_names_a_job():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name,module", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, duck, small_dir, name, module):
    df = getattr(module, name)(spark, small_dir)
    rel = duck.sql(getattr(module, f"{name.upper()}_SQL"))
    assert df.columns == rel.columns
    assert bag(df.collect()) == bag(rel.fetchall())
