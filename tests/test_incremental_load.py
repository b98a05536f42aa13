"""Deliveries loaded into a lasting warehouse; all rows are made up for the tests."""

import datetime as dt

import pytest

from clearwatch import schemas
from clearwatch.jobs.warehouse import incremental_warehouse_load, warehouse_batch_history
from clearwatch.plans.warehouse import Warehouse

DAY = dt.date(2022, 8, 16)
DELIVERIES = [(1, "W1"), (2, "W2"), (3, "W1"), (4, "W1"), (5, "W3"), (6, "W1")]
RECORDS = [
    # The first delivery of W1 replaces two stored facts; a row is repeated, one has a year code and one no state.
    (1, "PA", "corte", "2022-08-16", 1.0), (1, "PA", "corte", "2022-08-16", 1.0), (1, "PA", "d2020", "2022-08-16", 7.0), (1, None, "corte", "2022-08-16", 7.0),
    (2, "AC", "corte", "20230101", 2.0),
    # Refused: no row is valid.
    (3, "PA", "corte", "2023-02-30", 3.0), (3, "PA", "corte", "2022-08-16", float("nan")),
    (4, "RR", "Corte ", "2022-08-16", 4.0), (4, "PA", "corte", "2022-08-17", 5.0), (4, "PA", "corte", "2022-08-18", 0.0),
    # 5 and 6 have no records.
]


def write_tables(spark, folder, last_delivery=6):
    """A data folder as it is after ``last_delivery``."""
    known = [d for d in DELIVERIES if d[0] <= last_delivery]
    rows = [(i, d, f"AL{i}", *r) for i, (d, *r) in enumerate(RECORDS) if d <= last_delivery]
    alerts = "record_id bigint, delivery_seq bigint, uid string, state string, sub_class string, image_date string, area_km double"
    spark.createDataFrame([(*d, dt.datetime(2023, 1, 1)) for d in known], "delivery_seq bigint, batch_id string, received_at timestamp").write.parquet(f"{folder}/deliveries.parquet")
    spark.createDataFrame(rows, alerts).write.parquet(f"{folder}/delivered_alerts.parquet")
    spark.createDataFrame([(1, DAY, 2022, 8, 16, "2022-08", 2)], schemas.DIM_TIME).write.parquet(f"{folder}/wh_dim_time.parquet")
    spark.createDataFrame([(1, "PA", "Norte")], schemas.DIM_LOCATION).write.parquet(f"{folder}/wh_dim_location.parquet")
    # Ids 2 and 3 have no member yet: new members must not take them.
    facts = [(1, 1, 1, "x", 1.0, "W1", 2022), (2, 3, 1, "x", 1.0, "W1", 2022), (3, 2, 3, "orphan", 6.0, "W0", 1999), (4, 1, 1, "kept", 6.0, "W0", 2022), (5, 1, 1, "kept", 6.0, "W0", 2022)]
    spark.createDataFrame(facts, schemas.FACT_ALERTS).write.parquet(f"{folder}/wh_fact_alerts.parquet")
    return folder


FACTS = sorted([
    (None, None, "orphan", 6.0, "W0", 1999), (DAY, "PA", "kept", 6.0, "W0", 2022), (DAY, "PA", "kept", 6.0, "W0", 2022),
    (dt.date(2023, 1, 1), "AC", "corte", 2.0, "W2", 2023),
    (DAY, "RR", "Corte ", 4.0, "W1", 2022), (dt.date(2022, 8, 17), "PA", "corte", 5.0, "W1", 2022), (dt.date(2022, 8, 18), "PA", "corte", 0.0, "W1", 2022),
], key=str)
HISTORY = [(1, "W1", 4, 2, 2, 1), (2, "W2", 1, 1, 0, 0), (3, "W1", 2, 0, 0, 2), (4, "W1", 3, 3, 2, 0), (5, "W3", 0, 0, 0, 0), (6, "W1", 0, 0, 0, 0)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_one_run_loads_every_delivery(spark, scratch):
    folder = write_tables(spark, scratch + "/in")
    assert rows(incremental_warehouse_load(spark, folder)) == FACTS
    assert rows(warehouse_batch_history(spark, folder)) == HISTORY


def test_several_runs_give_what_one_run_gives(spark, scratch):
    for last in (1, 3, 4, 6):
        folder = write_tables(spark, f"{scratch}/in{last}", last)
        for _ in range(2):
            got = rows(incremental_warehouse_load(spark, folder, scratch + "/wh"))
    assert got == FACTS
    wh = Warehouse(spark, scratch + "/wh")
    log = wh.load_log().count()
    assert rows(warehouse_batch_history(spark, folder, wh.root)) == HISTORY
    assert wh.load_log().count() == log
    ids = [r.id_fato for r in wh.read("fact").collect()]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("step", ["write_dimension", "_append_log"])
def test_a_stopped_run_is_resumed(spark, scratch, monkeypatch, step):
    first, folder = write_tables(spark, scratch + "/in1", 1), write_tables(spark, scratch + "/in")
    incremental_warehouse_load(spark, first, scratch + "/wh")

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, step, stop)
        with pytest.raises(RuntimeError):
            incremental_warehouse_load(spark, folder, scratch + "/wh")
    assert Warehouse(spark, scratch + "/wh").read("fact").count() == 5
    assert rows(incremental_warehouse_load(spark, folder, scratch + "/wh")) == FACTS
    assert rows(warehouse_batch_history(spark, folder, scratch + "/wh")) == HISTORY
