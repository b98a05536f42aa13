"""The streaming jobs: Silver ingest, Gold upkeep, late counts, dedup, warehouse load.

Each ``start_*`` function takes a streaming DataFrame of raw alert records
(see ``sources.alert_stream``), output and checkpoint folders, and a trigger,
and returns the running ``StreamingQuery``. Stopping a query and starting it
again with the same checkpoint folder resumes without loss or duplicates.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clearwatch import schemas
from clearwatch.functions import label_degradation_type, state_to_region, utc_date
from clearwatch.operators.contract import passes_contract
from clearwatch.operators.deliveries import one_version_per_uid
from clearwatch.operators.silver import candidate_rows, silver_rows, silver_with_batch
from clearwatch.plans import warehouse as wh_ops
from clearwatch.plans.layers import quarantine_rows
from clearwatch.plans.warehouse import Warehouse
from clearwatch.session import stored
from clearwatch.streaming.sinks import read_epochs, write_epoch


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_silver_ingest(
    records: DataFrame, silver_path: str, quarantine_path: str, checkpoint: str,
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's Silver rows and quarantined rows.

    Cleaning is row by row (parse, year-code drop, contract), so a record's
    outcome never depends on which micro-batch carries it.
    """

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(silver_with_batch(batch), silver_path, epoch_id)
        write_epoch(quarantine_rows(batch), quarantine_path, epoch_id)

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_stream_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    df = read_epochs(spark, silver_path)
    if df is None:
        return spark.createDataFrame([], schemas.SILVER)
    return df.select(*schemas.SILVER_COLUMNS)


GOLD_STREAM_KEYS = ["ano", "safra_ocorrido", "estado", "regiao", "tipo_desmatamento"]


def start_gold_update(
    records: DataFrame, gold_path: str, checkpoint: str, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Keep a Gold-style aggregate of the cleaned alerts up to date.

    A streaming aggregation keeps per-group counts and sums in the state
    store (saved with the checkpoint, so restarts never double count). The
    groups are months x states x types, so the complete result is small and
    each trigger republishes it whole; rounding happens on publication.
    """
    silver = silver_with_batch(records)
    grouped = (
        silver.select(
            "ano",
            F.col("ano_mes").alias("safra_ocorrido"),
            "estado",
            state_to_region("estado").alias("regiao"),
            label_degradation_type("tipo_degradacao").alias("tipo_desmatamento"),
            "area_km",
        )
        .groupBy(*GOLD_STREAM_KEYS)
        .agg(F.count(F.lit(1)).alias("qtd_ocorrencias"), F.sum("area_km").alias("area_sum"))
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        out = batch.select(
            *GOLD_STREAM_KEYS, "qtd_ocorrencias",
            F.round("area_sum", 2).alias("total_area_desmatada_km"),
        )
        out.write.mode("overwrite").parquet(gold_path)

    writer = grouped.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_late_alert_counts(
    records: DataFrame, counts_path: str, checkpoint: str, max_late_days: int = 30,
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Daily counts per state of rows delivered at most ``max_late_days`` late.

    Lateness is judged per row (UTC delivery date minus image date), so the
    outcome does not depend on arrival order or on other rows. An event-time
    watermark is deliberately not used: one record with a bogus future image
    date would push it forward and silently drop valid rows. State stays
    small anyway: one entry per (image date, state, late flag).
    """
    grouped = (
        silver_with_late(records, max_late_days)
        .groupBy("data_imagem", "estado", "too_late")
        .agg(F.count(F.lit(1)).alias("alerts"), F.sum("area_km").alias("area_km"))
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    writer = grouped.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def silver_with_late(records: DataFrame, max_late_days: int) -> DataFrame:
    """Silver rows with a ``too_late`` flag from their own delivery date."""
    rows = silver_rows(records, lineage=True)
    lag = F.datediff(utc_date("delivered_at"), F.col("data_imagem"))
    return rows.select(*schemas.SILVER_COLUMNS, (lag > max_late_days).alias("too_late"))


def _first_version(key, batches, state):
    """Per uid and micro-batch: emit its earliest version once, then remember it."""
    if state.exists:
        return
    pdf = next(batches)
    rest = list(batches)
    if rest:
        import pandas as pd

        pdf = pd.concat([pdf, *rest], ignore_index=True)
    if len(pdf) > 1:
        pdf = pdf.assign(_null_area=pdf["area_km"].isna()).sort_values(
            ["delivered_at", "_null_area", "area_km", *_TIE_COLUMNS],
            ascending=[True, True, False] + [True] * len(_TIE_COLUMNS),
            na_position="last",
            kind="mergesort",
        )
    state.update((True,))
    yield pdf.iloc[:1][_OUTPUT_COLUMNS]


_TIE_COLUMNS = [c for c in schemas.ALERT_COLUMNS if c not in ("uid", "delivered_at", "area_km")]
_OUTPUT_COLUMNS = list(schemas.ALERT_COLUMNS)

# ``_first_version`` runs in Python workers; shipping this module by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def start_dedup_alerts(
    records: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Emit the first delivered version of each alert id, once.

    Per micro-batch: keep the earliest version of each uid in the batch
    (ties: largest area, then the remaining columns), drop uids emitted by
    earlier micro-batches (an anti join against the uid column of the
    output, which Parquet reads alone), and write the rest under the
    micro-batch id. A replayed micro-batch rewrites its own partition and
    only looks at earlier ones, so an id is never emitted twice. The lookup
    reads every emitted id once per trigger, which is cheap for delivery
    batches arriving daily or weekly; ``start_dedup_alerts_stateful`` keeps
    the ids in the state store instead.
    """
    spark = records.sparkSession

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        first = one_version_per_uid(batch, latest=False)
        emitted = read_epochs(spark, out_path, schemas.ALERT_RECORDS, before=epoch_id)
        if emitted is not None:
            first = first.join(emitted.select("uid"), "uid", "left_anti")
        write_epoch(first.select(*schemas.ALERT_COLUMNS), out_path, epoch_id)

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_dedup_alerts_stateful(
    records: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Emit the first delivered version of each alert id, once (state-store form).

    Per-trigger cost grows only with the micro-batch, which suits frequent
    triggers over a very large id history; the price is one Python call per
    uid and micro-batch (about 20 times slower than ``start_dedup_alerts`` on
    weekly delivery batches). A custom stateful operator (``applyInPandasWithState`` keyed by uid)
    keeps one flag per emitted uid in the state store, which is saved with
    the checkpoint. For a uid not yet emitted it picks, among the uid's rows
    in the micro-batch, the earliest delivered (ties: largest area, then the
    remaining columns) and emits it. Output goes to a Parquet file sink,
    whose commit log makes the output exactly-once across restarts.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    firsts = records.groupBy("uid").applyInPandasWithState(
        _first_version,
        outputStructType=schemas.ALERT_RECORDS,
        stateStructType="emitted boolean",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    writer = (
        firsts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def start_warehouse_load(
    records: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch into the star schema: dimensions, then facts.

    ``records`` has the number of its delivery in ``delivery_seq``. Rows of a
    later delivery replace their batch; rows of the same one are added to it, so
    that a delivery may arrive in several files and micro-batches; rows of an
    earlier one are ignored. The warehouse's load log names the micro-batch, so
    one that is replayed after a stop is not loaded twice.

    The records are read twice: once for the counts, dates and states of the
    deliveries, and once for the facts.
    """

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        source = f"{checkpoint}#{epoch_id}"
        if not warehouse.load_log().where(F.col("source") == source).isEmpty():
            return
        silver = candidate_rows(batch, lineage=False, keep=["batch_id", "delivery_seq"]).filter(passes_contract())
        # Bounded by deliveries x days x states, however many records there are.
        days = stored(silver.groupBy("batch_id", "delivery_seq", "data_imagem", "estado").agg(F.count(F.lit(1)).alias("rows")))
        wh_ops.load_dim_time(warehouse, days, warehouse.last_key("id_tempo"))
        wh_ops.load_dim_location(warehouse, days, warehouse.last_key("id_localidade"))
        try:
            wh_ops.load_fact_batches(warehouse, silver, source, days)
        except wh_ops.EmptyBatchError:
            return

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
