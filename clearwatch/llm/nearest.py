"""Nearest neighbours by cosine, found with randomly rotated one-bit codes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearwatch.session import ensure_checkpoint_dir
from clearwatch.sources.tables import read_table

CODE_BITS = 256
ERROR_WIDTH = 3.0
ROWS_IN_BLOCK = 8192
QUERIES_IN_BLOCK = 1024


def rotation(dimensions: int, bits: int) -> np.ndarray:
    """A random matrix with orthonormal columns that turns a vector into ``bits`` coordinates."""
    square = np.random.default_rng(dimensions).normal(size=(bits, bits))
    return np.linalg.qr(square)[0][:, :dimensions]


def code_length(dimensions: int) -> int:
    return max(CODE_BITS, -(-dimensions // 8) * 8)


def encode_vectors(rows: DataFrame) -> DataFrame:
    """Index every usable row of ``vec_id`` and ``embedding``.

    Adds ``size``, the number of components, ``code``, the packed signs of the
    rotated vector, and ``scale``, the inner product of the unit vector with
    the one its code stands for. Null and zero vectors, and those with null or
    non-finite components, are left out; other columns are ignored.
    """
    def encode(batches):
        for batch in batches:
            vectors = [np.array(v, np.float64) for v in batch.column("embedding").to_pylist()]
            codes, scales = [], []
            for v in vectors:
                if len(v) not in turns:
                    turns[len(v)] = rotation(len(v), code_length(len(v)))
                turned = turns[len(v)] @ (v / np.sqrt(v @ v))
                codes.append(np.packbits(turned > 0).tobytes())
                scales.append(float(np.abs(turned).sum() / np.sqrt(len(turned))))
            yield batch.append_column("code", pa.array(codes, pa.binary())).append_column("scale", pa.array(scales, pa.float64()))

    turns: dict[int, np.ndarray] = {}
    usable = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
    rows = rows.withColumn("size", F.size("embedding"))
    return rows.mapInArrow(encode, "vec_id long, embedding array<double>, size int, code binary, scale double")


def search_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows nearest to each query, by exact cosine among those whose estimates leave them a chance."""
    found = ([], [], [])
    if len(queries) and len(rows):
        ids, size = rows.column("vec_id").to_numpy(), rows.column("size")[0].as_py()
        vectors = np.array(rows.column("embedding").to_pylist())
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        signs = np.unpackbits(np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(len(ids), -1), axis=1)
        signs = signs.astype(np.float32) * 2 - 1
        bits, scale = signs.shape[1], rows.column("scale").to_numpy()
        turn = rotation(size, bits)
        error = ERROR_WIDTH * np.sqrt(np.maximum(1 - scale**2, 0)) / scale / np.sqrt(bits - 1)
        for query, vector in zip(queries.column("vec_id").to_pylist(), queries.column("embedding").to_pylist()):
            vector = np.array(vector)
            norm = np.sqrt((vector * vector).sum())
            estimate = signs @ (turn @ (vector / norm)).astype(np.float32) / (np.sqrt(bits) * scale)
            estimate[ids == query] = -np.inf
            least = np.partition(estimate - error, -k)[-k] if len(ids) > k else -np.inf
            near = np.flatnonzero((estimate + error >= least) & (ids != query))
            score = (vectors[near] * vector).sum(axis=1) / (norms[near] * norm)
            best = np.lexsort((ids[near], -score))[:k]
            for column, values in zip(found, ([query] * len(best), ids[near[best]].tolist(), score[best].tolist())):
                column.extend(values)
    return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())], ["query_id", "vec_id", "score"])


def nearest(queries: DataFrame, index: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``index`` to each query, both as ``encode_vectors`` returns them.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    cosine; ties go to the smaller id and a query does not find its own id.
    Queries and rows are cut into blocks of bounded size, and every block of
    queries meets every block of rows of the same number of components.
    """
    def blocks(rows: DataFrame, size: int) -> int:
        return max(1, -(-rows.count() // size))

    parts, turns = blocks(index, ROWS_IN_BLOCK), blocks(queries, QUERIES_IN_BLOCK)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    turn = F.pmod(F.xxhash64("vec_id"), F.lit(turns)).cast("int")
    rows = index.withColumn("block", block).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    asked = queries.select("vec_id", "embedding", "size").withColumn("turn", turn).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    keys = ["size", "block", "turn"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(lambda q, r: search_block(q, r, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one among all others."""
    ensure_checkpoint_dir(spark)
    index = encode_vectors(read_table(spark, data_dir, "embeddings")).checkpoint()
    return nearest(index.where("vec_id % 50 = 0"), index)
