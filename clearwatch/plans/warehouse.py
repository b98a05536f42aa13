"""The star-schema warehouse: tables, dimension loads and batch fact loads.

Tables are Parquet folders below a warehouse root:

``dim_time``, ``dim_location``, ``dim_type``
    Small dimensions, appended to (insert-only; ids never change).
``fact``
    One folder per load. Facts that were stored before the warehouse began
    stay where they are and are never copied.
``_loads``
    The append-only load log: one row per delivery of a batch, written after
    the load's facts. It says which facts are valid: those of each batch's
    last load. A load that stops before its log rows are written has changed
    nothing, and running it again loads it.

So a load writes its facts once, without a shuffle, and replaces a batch
without touching the stored files of any other.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from clearwatch import schemas
from clearwatch.session import ensure_checkpoint_dir, partition_count, path_exists
from clearwatch.functions import date_parts, state_to_region
from clearwatch.functions.lookups import suggested_state_code
from clearwatch.operators.joins import lookup_dimension_keys, new_members, resolve_surrogate_keys
from clearwatch.operators.contract import passes_contract
from clearwatch.operators.silver import is_year_code, parse_alerts

LOAD_LOG = "_loads"
FIRST_TABLES = "_first_tables"
FIRST_TABLES_SCHEMA = "fact_path string, last_id_tempo bigint, last_id_localidade bigint"

TABLE_SCHEMAS = {
    "dim_time": schemas.DIM_TIME,
    "dim_location": schemas.DIM_LOCATION,
    "dim_type": schemas.DIM_TYPE,
}


# Facts meet the log's loads on their batch and load.
OF_LOAD = "batch_id <=> of_batch AND load_id = of_load"


class EmptyBatchError(ValueError):
    """A load was given no rows; stored rows are left untouched."""


@dataclass
class FactLoadResult:
    rows_before: int
    rows_removed: int
    rows_inserted: int
    rows_after: int
    rejected: dict[str, int] = field(default_factory=dict)


class Warehouse:
    """Star-schema tables stored below ``root`` (a shared, durable folder), written by one load at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._first = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        if table == "fact":
            return self._valid_facts()
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def create(self) -> list[str]:
        """Create the absent dimensions empty; returns the names created."""
        made = [t for t in TABLE_SCHEMAS if not self.exists(t)]
        for table in made:
            self.write_dimension(table, self.spark.createDataFrame([], TABLE_SCHEMAS[table]), mode="errorifexists")
        return made

    def write_dimension(self, table: str, rows: DataFrame, mode: str = "append") -> None:
        cols = [f.name for f in TABLE_SCHEMAS[table].fields]
        rows.select(*cols).write.mode(mode).parquet(self.path(table))

    def established(self) -> bool:
        """Whether this warehouse has taken over its first tables."""
        return path_exists(self.spark, f"{self.path(FIRST_TABLES)}/_SUCCESS")

    def adopt(self, dim_time: DataFrame, dim_location: DataFrame, fact_path: str | None = None) -> None:
        """Begin with copies of these dimensions and with the facts stored at ``fact_path``, which stay there."""
        self.write_dimension("dim_time", dim_time, mode="overwrite")
        self.write_dimension("dim_location", dim_location, mode="overwrite")
        last_ids = (None, None)
        if fact_path:
            fact = self.spark.read.schema(schemas.FACT_ALERTS).parquet(fact_path)
            rows = F.count(F.lit(1))
            batches = fact.groupBy("batch_id").agg(
                rows.alias("loaded"), rows.alias("stored"), F.max("id_fato").alias("last_id_fato"),
                F.max("id_tempo").alias("t"), F.max("id_localidade").alias("l"),
            )
            seen = Observation("first_facts")
            first = batches.observe(seen, F.max("t").alias("t"), F.max("l").alias("l"))
            self._append_log(first.withColumns({"load_id": F.lit(0), "since": F.lit(0)}), mode="overwrite")
            last_ids = (seen.get["t"], seen.get["l"])
        one = self.spark.createDataFrame([(fact_path, *last_ids)], FIRST_TABLES_SCHEMA)
        one.coalesce(1).write.mode("overwrite").parquet(self.path(FIRST_TABLES))

    def load_log(self) -> DataFrame:
        """Every load so far, one row per delivery of a batch (see ``schemas.LOAD_LOG``)."""
        if not self.exists(LOAD_LOG):
            return self.spark.createDataFrame([], schemas.LOAD_LOG)
        return self.spark.read.schema(schemas.LOAD_LOG).parquet(self.path(LOAD_LOG))

    def _append_log(self, rows: DataFrame, mode: str = "append") -> None:
        """Add log rows as one file, so that a reader sees all or none of them."""
        missing = {f.name: F.lit(None) for f in schemas.LOAD_LOG if f.name not in rows.columns}
        typed = rows.withColumns(missing).select(*[F.col(f.name).cast(f.dataType) for f in schemas.LOAD_LOG])
        typed.coalesce(1).write.mode(mode).parquet(self.path(LOAD_LOG))

    def stored_batches(self, until: int | None = None) -> DataFrame:
        """One row per batch that ever had facts: its last delivery, the load it began with, its facts, and the last ids used.

        ``until`` leaves out later loads.
        """
        last = F.max_by(F.struct("delivery_seq", "since", "stored"), F.struct("load_id", "delivery_seq"))
        loads = self.load_log().where("since IS NOT NULL")
        loads = loads if until is None else loads.where(F.col("load_id") <= until)
        used = [F.max(c).alias(c) for c in ("load_id", "last_id_fato")]
        return loads.groupBy("batch_id").agg(last.alias("b"), *used).select("batch_id", "b.*", "load_id", "last_id_fato")

    def last_key(self, column: str) -> int:
        """Largest ``id_tempo`` or ``id_localidade`` that the first facts refer to, in a dimension or not."""
        return self._first_tables()[f"last_{column}"] or 0

    def _first_tables(self) -> Row:
        if self._first is None:
            self._first = self.spark.read.schema(FIRST_TABLES_SCHEMA).parquet(self.path(FIRST_TABLES)).first()
        return self._first

    def _stored_facts(self) -> DataFrame:
        """Every fact that was ever written, with its load (0 for the first facts)."""
        parts = []
        if self._first_tables()["fact_path"]:
            first = self.spark.read.schema(schemas.FACT_ALERTS).parquet(self._first_tables()["fact_path"])
            parts.append(first.withColumn("load_id", F.lit(0).cast("long")))
        if self.exists("fact"):
            parts.append(self.spark.read.schema(schemas.FACT_LOADED).parquet(self.path("fact")))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schemas.FACT_LOADED)

    def _valid_loads(self, until: int | None = None) -> DataFrame:
        """The loads that wrote the facts of each batch's last delivery; those that never ended are not among them."""
        now = self.stored_batches(until).select("batch_id", F.col("since").alias("valid_since"), F.col("load_id").alias("last"))
        valid = F.col("of_batch").eqNullSafe(F.col("batch_id")) & F.col("of_load").between(F.col("valid_since"), F.col("last"))
        loads = self.load_log().select(F.col("batch_id").alias("of_batch"), F.col("load_id").alias("of_load"))
        # Spark takes the result of an inner join for large, and would shuffle the facts to meet it.
        return loads.join(now, valid, "left_semi").distinct()

    def _valid_facts(self) -> DataFrame:
        """The facts of each batch's last delivery.

        The log has a few rows per batch, so Spark broadcasts it and no fact is shuffled.
        """
        return self._stored_facts().join(self._valid_loads(), F.expr(OF_LOAD), "left_semi").select(*schemas.FACT_COLUMNS)

    def compare_facts(self, until: int) -> DataFrame:
        """Facts valid after load ``until`` or now, with the columns ``before`` and ``after`` saying which."""
        states = [self._valid_loads(until).withColumn("now", F.lit(False)), self._valid_loads().withColumn("now", F.lit(True))]
        both = reduce(DataFrame.unionByName, states).groupBy("of_batch", "of_load")
        both = both.agg(F.bool_or(~F.col("now")).alias("before"), F.bool_or("now").alias("after"))
        return self._stored_facts().join(both, F.expr(OF_LOAD)).select(*schemas.FACT_COLUMNS, "before", "after")

    def load_facts(self, facts: DataFrame, deliveries: list[dict], source: str | None = None) -> tuple[int, int]:
        """Write the facts of these deliveries, then log them; returns the rows (replaced, stored before).

        ``facts`` has the fact columns without ``id_fato``, and ``delivery_seq``.
        ``deliveries`` has a dict with ``batch_id``, ``delivery_seq``,
        ``received``, ``valid``, ``loaded`` and ``rejected`` for each. One with
        no valid row is logged and changes nothing, and so does one that is older
        than its batch's stored delivery.
        """
        stored = {r.batch_id: r.asDict() for r in self.stored_batches().collect()}
        before = sum(b["stored"] for b in stored.values())
        next_id = max([b["last_id_fato"] or 0 for b in stored.values()], default=0) + 1
        load_id = max([time.time_ns() // 1000, *[b["load_id"] + 1 for b in stored.values()]])
        log = []
        for d in sorted(deliveries, key=lambda d: d["delivery_seq"] or 0):
            old = stored.get(d["batch_id"], {"delivery_seq": None, "since": None, "stored": 0})
            numbers = (d["delivery_seq"], old["delivery_seq"])
            row = dict(d, load_id=load_id, source=source, replaced=0)
            if not d["valid"] or (None not in numbers and numbers[0] < numbers[1]):
                log.append(dict(row, loaded=0))
                continue
            more = numbers[0] is not None and numbers[0] == numbers[1]
            row["since"] = old["since"] if more else load_id
            row["stored"] = d["loaded"] + (old["stored"] if more else 0)
            row["replaced"] = 0 if more else old["stored"]
            stored[d["batch_id"]] = row
            log.append(row)
        kept = [(b, r["delivery_seq"]) for b, r in stored.items() if r["load_id"] == load_id]
        last_id = None
        if kept:
            seen = Observation("facts")
            if len(kept) < len(deliveries):
                batches, numbers = zip(*kept)
                valid = pa.table({"of_batch": pa.array(batches, pa.string()), "of_delivery": pa.array(numbers, pa.int64())})
                same = F.col("batch_id").eqNullSafe(F.col("of_batch")) & F.col("delivery_seq").eqNullSafe(F.col("of_delivery"))
                facts = facts.join(self.spark.createDataFrame(valid), same, "left_semi")
            # Unique per task and row, without a global sort.
            numbered = facts.withColumn("id_fato", F.lit(next_id) + F.monotonically_increasing_id())
            numbered = numbered.select(*schemas.FACT_COLUMNS).observe(seen, F.max("id_fato").alias("last"))
            numbered.write.parquet(f"{self.path('fact')}/load_id={load_id}")
            last_id = seen.get["last"]
        names = [f.name for f in schemas.LOAD_LOG]
        rows = [tuple(dict(r, last_id_fato=last_id).get(n) for n in names) for r in log]
        self._append_log(self.spark.createDataFrame(rows, schemas.LOAD_LOG))
        return sum(r["replaced"] for r in log), before


def _number_new_members(new: DataFrame, dim: DataFrame, id_col: str, order_col: str, above: int = 0) -> DataFrame:
    """New members numbered from the largest stored id, or ``above``, in ``order_col`` order.

    New members are few (at most one per calendar day, state code or type
    seen for the first time), so one ordered window over them is cheap; fact
    rows never go through this path.
    """
    start = max(above, dim.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).first()["m"])
    rn = F.row_number().over(Window.orderBy(order_col))
    return new.withColumn(id_col, (F.lit(int(start)) + rn).cast("long"))


def _append_observed(wh: Warehouse, table: str, rows: DataFrame) -> int:
    obs = Observation(f"load_{table}")
    wh.write_dimension(table, rows.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def new_dimension_dates(silver: DataFrame, dim_time: DataFrame) -> DataFrame:
    return new_members(silver, dim_time, "data_imagem", "data_completa")


def new_dimension_states(silver: DataFrame, dim_location: DataFrame) -> DataFrame:
    return new_members(silver, dim_location, "estado", "estado")


def time_members(dates: DataFrame) -> DataFrame:
    return dates.withColumns(date_parts("data_completa"))


def load_dim_time(wh: Warehouse, silver: DataFrame, above: int = 0) -> int:
    """Append unseen Silver dates to the time dimension, with ids over ``above``; returns rows inserted."""
    dim = wh.read("dim_time")
    new = time_members(new_dimension_dates(silver, dim))
    return _append_observed(wh, "dim_time", _number_new_members(new, dim, "id_tempo", "data_completa", above))


def load_dim_location(wh: Warehouse, silver: DataFrame, above: int = 0) -> int:
    """Append unseen Silver state codes with their region and ids over ``above``; returns rows inserted."""
    dim = wh.read("dim_location")
    new = new_dimension_states(silver, dim).withColumn("regiao", state_to_region("estado"))
    return _append_observed(wh, "dim_location", _number_new_members(new, dim, "id_localidade", "estado", above))


def merged_location_members(dim_location: DataFrame) -> DataFrame:
    """Each location member with the one it merges into, so that a state code has one member.

    Members whose state stands for the same code merge into the one that is
    written exactly so, else into any of them, the smallest id first. Members
    that stand for no code stay as they are. Returns ``member`` and the columns
    of the dimension.
    """
    code = suggested_state_code("estado")
    members = dim_location.withColumn("code", code)
    best = F.min(F.struct(F.col("estado") != F.col("code"), "id_localidade"))
    kept = members.where("code IS NOT NULL").groupBy("code").agg(best["id_localidade"].alias("kept"))
    return members.join(kept, "code", "left").select(
        F.col("id_localidade").alias("member"), F.coalesce("kept", "id_localidade").alias("id_localidade"), F.coalesce("code", "estado").alias("estado"),
        F.when(F.col("code").isNull(), F.col("regiao")).otherwise(state_to_region("code")).alias("regiao"),
    )


def load_dim_type(wh: Warehouse, silver: DataFrame) -> int:
    """Append unseen degradation types (exact text); returns rows inserted."""
    dim = wh.read("dim_type")
    new = new_members(silver, dim, "tipo_degradacao", "tipo_degradacao")
    return _append_observed(wh, "dim_type", _number_new_members(new, dim, "id_tipo", "tipo_degradacao"))


REJECT_REASONS = ["unknown_date", "unknown_state"]


def reject_reason() -> F.Column:
    """First failing reason of a resolved row: unknown date, then unknown state."""
    return F.when(F.col("id_tempo").isNull(), F.lit("unknown_date")).when(
        F.col("id_localidade").isNull(), F.lit("unknown_state")
    )


def load_fact_batches(
    wh: Warehouse, silver_batches: DataFrame, source: str | None = None, days: DataFrame | None = None,
) -> FactLoadResult:
    """Replace, batch by batch, the stored facts with the facts of these Silver rows.

    ``silver_batches`` holds Silver rows with their ``batch_id``. Stored facts
    of every batch present are replaced; other batches stay as they are.
    With a column ``delivery_seq``, only a later delivery replaces a batch, and
    further rows of its stored delivery are added to it. Rows whose date or
    state has no dimension member are skipped and counted by reason. An empty
    input is refused before anything is written. ``source`` names the input in
    the load log.

    ``days`` has the number of these ``rows`` per batch, delivery, image date and
    state. With it, the Silver rows are read only once, for the facts.
    """
    if "delivery_seq" not in silver_batches.columns:
        silver_batches = silver_batches.withColumn("delivery_seq", F.lit(None).cast("long"))
    dims = wh.read("dim_time"), wh.read("dim_location")
    resolved, counted = [
        resolve_surrogate_keys(rows, *dims).withColumn("_reason", reject_reason())
        for rows in (silver_batches, silver_batches.withColumn("rows", F.lit(1)) if days is None else days)
    ]
    ok = F.col("_reason").isNull()
    rows_where = lambda condition: F.sum(F.when(condition, F.col("rows")).otherwise(0))
    # One row per delivery in this load: about one per calendar week.
    counts = [rows_where(F.col("_reason") == F.lit(r)).alias(r) for r in REJECT_REASONS]
    arrived = counted.groupBy("batch_id", "delivery_seq").agg(F.sum("rows").alias("valid"), rows_where(ok).alias("loaded"), *counts)
    arrived = [r.asDict() for r in arrived.collect()]
    if not arrived:
        raise EmptyBatchError("no Silver rows to load; stored facts left untouched")
    removed, before = wh.load_facts(resolved.filter(ok), [dict(r, received=r["valid"], rejected=r["valid"] - r["loaded"]) for r in arrived], source)
    inserted = sum(r["loaded"] for r in arrived)
    return FactLoadResult(
        rows_before=before,
        rows_removed=removed,
        rows_inserted=inserted,
        rows_after=before - removed + inserted,
        rejected={r: sum(b[r] for b in arrived) for r in REJECT_REASONS},
    )


def load_new_deliveries(wh: Warehouse, deliveries: DataFrame, records: DataFrame) -> int:
    """Load every delivery that the warehouse has not logged yet; returns their number.

    ``deliveries`` has ``delivery_seq`` and ``batch_id``, ``records`` the raw
    alert records with their ``delivery_seq``. Each delivery replaces the facts
    of its batch; one without Silver rows is logged as refused and changes
    nothing. When a batch was delivered several times since the last run, only
    its last delivery is written. New members take no id that a stored fact
    carries, so facts without a member stay so.

    The records are read twice: once for the counts, dates and states of the
    deliveries, and once for the facts.
    """
    new = deliveries.select("delivery_seq", "batch_id").join(wh.load_log().select("delivery_seq"), "delivery_seq", "left_anti")
    parsed = parse_alerts(records.join(new, "delivery_seq"), lineage=False, keep=["delivery_seq", "batch_id"])
    candidate, valid = ~is_year_code("tipo_degradacao"), passes_contract()
    ensure_checkpoint_dir(wh.spark)
    # Bounded by deliveries x days x states, however many records there are.
    days = parsed.groupBy(
        "delivery_seq", F.when(candidate & valid, F.col("data_imagem")).alias("data_imagem"), F.when(candidate & valid, F.col("estado")).alias("estado")
    ).agg(
        F.count(F.lit(1)).alias("received"), F.count_if(candidate & valid).alias("valid"), F.count_if(candidate & ~valid).alias("rejected")
    ).checkpoint()
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("received", "valid", "rejected")]
    arrived = [r.asDict() for r in new.join(days, "delivery_seq", "left").groupBy("batch_id", "delivery_seq").agg(*sums).collect()]
    if not arrived:
        return 0
    load_dim_time(wh, days, wh.last_key("id_tempo"))
    load_dim_location(wh, days, wh.last_key("id_localidade"))
    facts = resolve_surrogate_keys(parsed.filter(candidate & valid), wh.read("dim_time"), wh.read("dim_location"))
    wh.load_facts(facts, [dict(r, loaded=r["valid"]) for r in arrived])
    return len(arrived)


def delivery_history(wh: Warehouse) -> DataFrame:
    """What each logged delivery brought, loaded, replaced and had rejected."""
    return wh.load_log().where("delivery_seq IS NOT NULL").select("delivery_seq", "batch_id", "received", "loaded", "replaced", "rejected")


def load_typed_facts(wh: Warehouse, silver_batches: DataFrame) -> DataFrame:
    """Load facts keyed by date, state and degradation type; returns all that are stored.

    The three dimensions must hold every member. As in the fact table, the
    batches present are replaced and others stay. The next id follows the
    largest one stored.
    """
    path = wh.path("fact_typed")
    stored = wh.spark.read.schema(schemas.FACT_TYPED)
    last = stored.parquet(path).agg(F.max("id_fato")).first()[0] if path_exists(wh.spark, path) else None
    rows = resolve_surrogate_keys(silver_batches, wh.read("dim_time"), wh.read("dim_location"))
    rows = lookup_dimension_keys(rows, wh.read("dim_type"), "tipo_degradacao", "id_tipo")
    facts = rows.withColumn("id_fato", F.lit((last or 0) + 1) + F.monotonically_increasing_id()).select(*schemas.FACT_TYPED.fieldNames())
    facts = facts.repartitionByRange(partition_count(facts), "batch_id", "id_tempo", "id_fato").sortWithinPartitions("batch_id", "id_tempo")
    facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
    return stored.parquet(path)


def fact_rejects(resolved: DataFrame) -> DataFrame:
    """Rejected rows with their first failing reason."""
    return resolved.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())


def reject_counts(resolved: DataFrame) -> DataFrame:
    """One row per reason, both always present, zero allowed."""
    counts = resolved.agg(*[F.count_if(reject_reason() == F.lit(r)).alias(r) for r in REJECT_REASONS])
    stacked = F.stack(F.lit(len(REJECT_REASONS)), *[x for r in REJECT_REASONS for x in (F.lit(r), F.col(r))])
    return counts.select(stacked.alias("reason", "rows"))
