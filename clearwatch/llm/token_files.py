"""Store token ids of documents in Parquet, for reads of single columns and of few documents."""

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
from clearwatch.session import new_run_dir, partition_count
from clearwatch.sources.tables import read_table

END_ID = 0
#: Ids repeat, so they are stored as places in a dictionary of at most the vocabulary. The numbers
#: that rise from document to document are stored as differences. Row groups and pages are small
#: enough that the page index leads to a document without reading many others.
FILE_FORMAT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#place": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
    "compression": "zstd",
}
NAMES = ["doc_id", "part", "place", "n_tokens", "ids"]


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str, end_id: int = END_ID, metadata: list[str] = ()) -> None:
    """Write the token ids of every document, each followed by ``end_id``, in ascending order of ``doc_id``.

    ``docs`` needs an integer ``doc_id`` and ``text``; a null or empty text has
    the closing id only. Documents of one id stand in the order of their texts.
    ``metadata`` names further columns to keep, other than those of the format.
    Each file is one range of ids; ``place`` counts the ids that stand before a
    document in its file.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids, part, place = TextIds(vocabulary.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4")
        for batch in batches:
            ids = [piece for text in batch.column("text") for piece in (text_ids(text.as_py()), end)]
            lengths = np.array([len(piece) for piece in ids], np.int64).reshape(-1, 2).sum(axis=1)
            edges = np.concatenate([[0], np.cumsum(lengths)])
            values = np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int32)
            columns = [
                batch.column("doc_id"), pa.array(np.full(len(lengths), part, np.int32)), pa.array(place + edges[:-1]), pa.array(lengths),
                pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values)),
            ]
            place += int(edges[-1])
            yield pa.RecordBatch.from_arrays([*columns, *[batch.column(c) for c in metadata]], [*NAMES, *metadata])

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *metadata)
    ordered = kept.repartitionByRange(partition_count(kept), "doc_id").sortWithinPartitions("doc_id", "text")
    fields = "doc_id long, part int, place long, n_tokens long, ids array<int>"
    fields += "".join(f", `{name}` {kind}" for name, kind in kept.dtypes[2:])
    ordered.mapInArrow(encode, fields).write.options(**FILE_FORMAT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents, with the number of all ids before each in ``start``.

    Columns that are not selected are not read. The ids before each file are
    summed from the lengths alone.
    """
    stored = spark.read.parquet(path)
    # One row per file.
    files = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return stored.join(F.broadcast(files), "part").withColumn("start", F.col("before") + F.col("place")).drop("part", "place", "before")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the CRC-32 of each document's ids, as little-endian 32-bit numbers, in place of the ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            edges, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(values[a:b]) for a, b in zip(edges[:-1], edges[1:])]
            yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

    kept = tokens.select(*[c for c in tokens.columns if c != "ids"], "ids")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes[:-1])
    return kept.mapInArrow(check, f"{fields}, ids_crc32 long")


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents and read back where each one's ids stand, and their checksum; the vocabulary is in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    path = new_run_dir(spark, "stored_tokens") + "/tokens"
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return with_checksum(read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids"))
