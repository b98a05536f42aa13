"""Pack tokenised documents into training sequences by best fit over their length histogram."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearwatch.llm.token_ids import TextIds, read_vocabulary
from clearwatch.session import ensure_checkpoint_dir
from clearwatch.sources.tables import read_table

END_ID = 2


def tokenize(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` tokens.

    A document is its text's ids (none for a null text) and a closing id.
    Longer ones are cut into full pieces behind a first one that may be
    shorter. Returns ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, the ids themselves when ``with_ids``, and ``part`` and
    ``place``, which number the pieces of each length within a task.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids, seen, part = TextIds(vocabulary.value), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = text_ids(text.as_py()).tobytes() + np.array([END_ID], "<u4").tobytes()
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    held = ids[4 * a : 4 * b]
                    rows.append((doc, k, a, b - a, zlib.crc32(held), part, int(seen[b - a]), held if with_ids else None))
                    seen[b - a] += 1
            columns = list(zip(*rows)) or [[]] * 8
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part long, place long, ids binary")
    return pieces if with_ids else pieces.drop("ids")


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place pieces of each length, longest first, where they leave the least room.

    Sequences filled alike are kept as ranges, so the work and the plan grow
    with the capacity and not with the number of pieces. Returns rows of
    length, first rank, pieces for each sequence, first sequence and offset:
    from that rank on, pieces of that length fill the sequences in order.
    """
    plan, room, used = [], {r: [] for r in range(capacity + 1)}, 0
    for length in range(capacity, 0, -1):
        left, rank, r = counts.get(length, 0), 0, length
        while left:
            while r < capacity and not room[r]:
                r += 1
            if r < capacity:
                first, n = room[r].pop()
            else:
                first, n = used, -(-left // (capacity // length))
                used += n
            each = min(r // length, left)
            full = min(n, left // each)
            plan.append((length, rank, each, first, capacity - r))
            room[r - each * length].append((first, full))
            if full < n:
                room[r].append((first + full, n - full))
            rank += full * each
            left -= full * each
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece of ``tokenize`` its ``sequence_id`` and ``offset``.

    The driver plans over the number of pieces of each length. Pieces are
    ranked within their length by task and by place in the task, and a piece
    takes the slot planned for its rank, so no length is gathered anywhere.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).checkpoint()
    counts = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_plan(counts, capacity)
    # Plan rows sorted by length and rank: the last one not behind a piece holds its slot.
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    starts = {length: int(np.searchsorted(plan[:, 0], length)) for length in counts}

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                own = lengths == length
                first = starts[int(length)]
                last = np.searchsorted(plan[:, 0], length, side="right")
                row[own] = first + np.searchsorted(plan[first:last, 1], ranks[own], side="right") - 1
            _, rank, each, first, offset = plan[row].T
            sequence, turn = np.divmod(ranks - rank, each) if len(row) else (rank, rank)
            out = batch.drop_columns(["rank"])
            yield out.append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset + turn * lengths))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(parts, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place")).drop("part", "place", "before")
    fields = ", ".join(f"{name} {kind}" for name, kind in ranked.drop("rank").dtypes)
    return ranked.mapInArrow(slots, f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's pieces in sequences of 1024 tokens; the vocabulary is in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    pieces = tokenize(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
