import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clearwatch import schemas
from clearwatch.operators.silver import silver_rows
from clearwatch.plans.warehouse import Warehouse
from clearwatch.streaming import pipelines
from clearwatch.streaming.sinks import read_epochs
from clearwatch.streaming.sources import alert_stream
from tests.helpers import alert, alerts_df


def deliveries():
    """Made-up delivery files: (file name, rows), in arrival order."""
    d = dt.datetime
    return [
        ("f1", [alert(uid="A", area_km=1.0, batch_id="W1", delivered_at=d(2022, 8, 20)),
                alert(uid="B", area_km=2.0, state=None, batch_id="W1", delivered_at=d(2022, 8, 20))]),
        ("f2", [alert(uid="A", area_km=5.0, batch_id="W2", delivered_at=d(2022, 9, 1)),
                alert(uid="C", area_km=3.0, image_date="2022-06-01", batch_id="W2", delivered_at=d(2022, 9, 1))]),
        ("f3", [alert(uid="D", area_km=4.0, batch_id="W3", delivered_at=d(2022, 9, 30)),
                alert(uid="D", area_km=4.0, batch_id="W3", delivered_at=d(2022, 9, 30))]),
    ]


def all_delivered(spark):
    return alerts_df(spark, [r for _, rows in deliveries() for r in rows])


def test_silver_ingest_resumes_without_loss_or_duplicates(spark, scratch):
    files = deliveries()
    src = scratch + "/src"
    for name, rows in files[:2]:
        alerts_df(spark, rows).coalesce(1).write.mode("append").parquet(src)
    stream = lambda: alert_stream(spark, src, max_files_per_trigger=1)
    q = pipelines.start_silver_ingest(stream(), scratch + "/silver", scratch + "/q", scratch + "/ck")
    q.awaitTermination()
    q = pipelines.start_silver_ingest(stream(), scratch + "/silver", scratch + "/q", scratch + "/ck")
    q.awaitTermination()
    alerts_df(spark, files[2][1]).coalesce(1).write.mode("append").parquet(src)
    q = pipelines.start_silver_ingest(stream(), scratch + "/silver", scratch + "/q", scratch + "/ck")
    q.awaitTermination()
    got = sorted(tuple(r) for r in pipelines.read_stream_silver(spark, scratch + "/silver").collect())
    expected = sorted(tuple(r) for r in silver_rows(all_delivered(spark)).collect())
    assert got == expected
    assert read_epochs(spark, scratch + "/q").count() == 1


@pytest.mark.parametrize("stateful", [False, True])
def test_dedup_stream_emits_each_id_once_across_restarts(spark, scratch, stateful):
    src = scratch + "/src"
    files = deliveries()
    for name, rows in files[:1]:
        alerts_df(spark, rows).coalesce(1).write.mode("append").parquet(src)
    start = pipelines.start_dedup_alerts_stateful if stateful else pipelines.start_dedup_alerts
    run = lambda: start(alert_stream(spark, src, 1), scratch + "/out", scratch + "/ck").awaitTermination()
    run()
    for name, rows in files[1:]:
        alerts_df(spark, rows).coalesce(1).write.mode("append").parquet(src)
    run()
    if stateful:
        out = spark.read.schema(schemas.ALERT_RECORDS).parquet(scratch + "/out")
    else:
        out = read_epochs(spark, scratch + "/out", schemas.ALERT_RECORDS)
    got = {r.uid: r.area_km for r in out.collect()}
    assert out.count() == 4 and got == {"A": 1.0, "B": 2.0, "C": 3.0, "D": 4.0}


def test_late_counts_drop_rows_over_30_days(spark, scratch):
    src = scratch + "/src"
    for name, rows in deliveries():
        alerts_df(spark, rows).coalesce(1).write.mode("append").parquet(src)
    pipelines.start_late_alert_counts(alert_stream(spark, src), scratch + "/counts", scratch + "/ck").awaitTermination()
    counts = spark.read.parquet(scratch + "/counts")
    kept = {(r.data_imagem, r.too_late): r.alerts for r in counts.collect()}
    assert kept[(dt.date(2022, 6, 1), True)] == 1
    assert kept[(dt.date(2022, 8, 16), False)] == 2
    assert kept[(dt.date(2022, 8, 16), True)] == 2


def test_gold_stream_restarts_do_not_double_count(spark, scratch):
    src = scratch + "/src"
    files = deliveries()
    alerts_df(spark, files[0][1]).coalesce(1).write.mode("append").parquet(src)
    run = lambda: pipelines.start_gold_update(alert_stream(spark, src, 1), scratch + "/gold", scratch + "/ck").awaitTermination()
    run()
    run()
    for _, rows in files[1:]:
        alerts_df(spark, rows).coalesce(1).write.mode("append").parquet(src)
    run()
    total = sum(r.qtd_ocorrencias for r in spark.read.parquet(scratch + "/gold").collect())
    assert total == silver_rows(all_delivered(spark)).count()


def arrive(spark, folder, delivery_seq, rows):
    """One more made-up file of a numbered delivery."""
    numbered = alerts_df(spark, rows).withColumn("delivery_seq", F.lit(delivery_seq).cast("long"))
    numbered.coalesce(1).write.mode("append").parquet(folder)


def load_stream(spark, scratch, wh):
    schema = StructType([*schemas.ALERT_RECORDS.fields, StructField("delivery_seq", LongType())])
    records = alert_stream(spark, scratch + "/src", 1, schema)
    pipelines.start_warehouse_load(records, wh, scratch + "/ck").awaitTermination()
    return sorted(r.area_km for r in wh.read("fact").collect())


def test_warehouse_stream_replaces_a_batch_delivered_again_in_the_same_week(spark, scratch):
    from tests.test_warehouse import empty_warehouse

    wh: Warehouse = empty_warehouse(spark, scratch + "/wh")
    arrive(spark, scratch + "/src", 1, [alert(uid="A", area_km=1.0), alert(uid="B", area_km=2.0)])
    assert load_stream(spark, scratch, wh) == [1.0, 2.0]
    arrive(spark, scratch + "/src", 2, [alert(uid="A", area_km=1.5)])
    assert load_stream(spark, scratch, wh) == [1.5]
    assert load_stream(spark, scratch, wh) == [1.5]
    # A late file of the replaced delivery changes nothing.
    arrive(spark, scratch + "/src", 1, [alert(uid="C", area_km=9.0)])
    assert load_stream(spark, scratch, wh) == [1.5]
    assert wh.read("dim_time").count() == 1


def test_warehouse_stream_joins_the_files_of_a_delivery_across_a_monday(spark, scratch):
    from tests.test_warehouse import empty_warehouse

    wh = empty_warehouse(spark, scratch + "/wh")
    sunday, monday = dt.datetime(2022, 8, 21, 23), dt.datetime(2022, 8, 22, 1)
    for row in (alert(uid="Z", state=None, delivered_at=sunday), alert(uid="A", area_km=1.0, delivered_at=sunday), alert(uid="B", area_km=2.0, delivered_at=monday)):
        arrive(spark, scratch + "/src", 1, [row])
    assert load_stream(spark, scratch, wh) == [1.0, 2.0]
    assert len({r.id_fato for r in wh.read("fact").collect()}) == 2


def test_warehouse_stream_does_not_load_a_replayed_micro_batch_twice(spark, scratch, monkeypatch):
    from tests.test_warehouse import empty_warehouse

    wh = empty_warehouse(spark, scratch + "/wh")
    arrive(spark, scratch + "/src", 1, [alert(uid="A", area_km=1.0)])
    loaded = pipelines.wh_ops.load_fact_batches

    def load_and_stop(*args):
        loaded(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(pipelines.wh_ops, "load_fact_batches", load_and_stop)
        with pytest.raises(Exception):
            load_stream(spark, scratch, wh)
    assert load_stream(spark, scratch, wh) == [1.0]


def test_warehouse_stream_reads_its_records_once_for_the_counts_and_once_for_the_facts(spark, scratch):
    from tests.test_warehouse import empty_warehouse

    wh = empty_warehouse(spark, scratch + "/wh")
    # A row that comes twice, one of another day and state, one without a state and one without a batch.
    rows = [alert(), alert(), alert(state="MT", image_date="2022-08-17", area_km=2.0), alert(state=None), alert(batch_id=None, area_km=3.0)]
    arrive(spark, scratch + "/src", 1, rows)
    reads = spark.sparkContext.accumulator(0)

    def read(state):
        reads.add(1)
        return state

    schema = StructType([*schemas.ALERT_RECORDS.fields, StructField("delivery_seq", LongType())])
    records = alert_stream(spark, scratch + "/src", schema=schema).withColumn("state", F.udf(read).asNondeterministic()("state"))
    pipelines.start_warehouse_load(records, wh, scratch + "/ck").awaitTermination()
    assert reads.value == 2 * len(rows)
    assert sorted(r.area_km for r in wh.read("fact").collect()) == [1.0, 1.0, 2.0, 3.0]
    log = {r.batch_id: (r.received, r.loaded, r.rejected, r.stored) for r in wh.load_log().collect()}
    assert log == {"2022-W34": (3, 3, 0, 3), None: (1, 1, 0, 1)}
    assert (wh.read("dim_time").count(), wh.read("dim_location").count()) == (2, 2)


def test_stream_jobs_on_a_table_with_no_rows(spark, scratch):
    from clearwatch.jobs import streams

    # A made-up data folder whose alert table has a schema but no rows.
    folder = scratch + "/empty"
    alerts_df(spark, []).write.parquet(folder + "/alert_records.parquet")
    assert streams.stream_silver_ingest(spark, folder).count() == 0
    assert streams.stream_gold_update(spark, folder).count() == 0
    assert streams.stream_late_alert_counts(spark, folder).count() == 0
    assert streams.stream_dedup_alerts(spark, folder).count() == 0
