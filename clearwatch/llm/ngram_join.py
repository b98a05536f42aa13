"""Join of documents with similar sets of word n-grams, by grouped prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwatch.llm.groups import bitmap_slot, id_bitmap, linked_components
from clearwatch.llm.words import mix, text_shingles
from clearwatch.session import stored
from clearwatch.sources.tables import read_table

FREQUENT = 1 << 17


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, frequent: int = FREQUENT) -> DataFrame:
    """Group documents linked by the Jaccard similarity of their shingles.

    ``docs`` needs a unique integer ``doc_id`` and ``text``; other columns are
    ignored. Words are runs without ASCII white space, with A-Z lower-cased.
    A document's set holds its distinct runs of ``width`` words, or all words
    as one run when it has fewer. Null and empty texts have an empty set and
    no links. Two documents link when their sets' intersection is at least
    ``percent`` / 100 of their union. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest document id reachable by links.

    Sets are sorted with rare shingles first. Linked sets share a shingle in
    their prefixes, the first part that the threshold leaves room for. Equal
    sets collapse into one, and sets of one size with equal prefixes into one
    group, so that prefixes are joined once for each group. Pairs that the
    overlap of the prefixes or of small sketches of the sets rules out are
    dropped; the rest are expanded into members and compared in full. The ``frequent`` most repeated shingles are
    sorted last, which changes only how many pairs are compared.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = frequent_shingles(docs, width, frequent)
    sets = stored(docs.mapInArrow(
        lambda batches: _prefixes(batches, width, percent, common), "doc_id long, n long, digest long, start long, prefix array<long>, sketch binary"
    ))

    some = sets.where("n > 0")
    heads = some.groupBy("n", "start").agg(F.min("doc_id").alias("head"), F.first("prefix").alias("prefix"))
    keys = heads.select(F.posexplode("prefix").alias("place", "key"), F.col("head").alias("node"), F.col("n").alias("size"), F.lit(1).cast("long").alias("weight"))
    shared = keys.groupBy("key").agg(F.count("*").alias("c")).where("c > 1").select("key")
    # A band holds sizes that are within the threshold of each other.
    keys = stored(keys.join(shared, "key").withColumn("band", F.floor(F.log("size") / F.log(F.lit(100 / percent)))))
    nodes = some.groupBy("n", "start", "digest").agg(F.min("doc_id").alias("node"))
    members = stored(nodes.join(heads.drop("prefix"), ["n", "start"]).select("n", "digest", "node", "head"))
    inner = members.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b"), F.col("n").alias("a_size"), F.col("n").alias("b_size"))

    def expand(rows: DataFrame) -> DataFrame:
        held = members.select("head", F.col("node").alias("member"))
        rows = rows.join(held, rows["node"] == held["head"]).select("key", F.col("member").alias("node"), "size", "weight", "place")
        # Members of one group have their whole prefixes in common.
        own = members.join(inner.select(F.col("a").alias("head")).distinct(), "head")
        return rows.unionByName(own.select(F.col("head").alias("key"), "node", F.col("n").alias("size"), F.col("n").alias("weight"), F.lit(0).alias("place")))

    found = linked_components(
        keys,
        lambda pairs: _verify(pairs, docs, sets.select("doc_id", "sketch"), width, percent),
        near=lambda x, y: _enough(F.least(x["size"] - x["place"], y["size"] - y["place"]), x["size"], y["size"], percent),
        seeds=inner.withColumns({"common": F.col("a_size"), "a_place": F.lit(0), "b_place": F.lit(0)}),
        expand=expand,
    )
    labels = members.join(found, "node", "left").select("n", "digest", F.coalesce("component", "node").alias("component"))
    return sets.select("doc_id", "n", "digest").join(labels, ["n", "digest"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents similar to one with a smaller id in their group; columns stay as they are."""
    groups = similar_documents(docs, width, percent)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def frequent_shingles(docs: DataFrame, width: int, limit: int) -> np.ndarray:
    """The ``limit`` shingles repeated most, summed over all documents; ones that a batch holds fewer than four times don't count there."""
    counts = docs.select("text").mapInArrow(lambda batches: _repeated(batches, width), "shingle long, c long")
    top = counts.groupBy("shingle").agg(F.sum("c").alias("c")).orderBy(F.desc("c"), "shingle").limit(limit).toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def _repeated(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            found, counts = np.unique(np.concatenate(list(text_shingles(batch.column("text"), width))), return_counts=True)
            often = counts >= 4
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["shingle", "c"])


def _prefixes(batches: Iterator[pa.RecordBatch], width: int, percent: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, starts, prefixes, sketches = [], [], [], [], []
        for found in text_shingles(batch.column("text"), width):
            often = np.zeros(len(found), bool)
            if len(common):
                often = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found
            prefix = np.concatenate([found[~often], found[often]])[: prefix_length(len(found), percent)]
            sizes.append(len(found))
            digests.append(_digest(found))
            starts.append(_digest(prefix))
            prefixes.append(prefix.view(np.int64))
            sketches.append(_sketch(found))
        offsets = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
        values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(starts, pa.int64()), pa.ListArray.from_arrays(offsets, values), pa.array(sketches, pa.binary())],
            ["doc_id", "n", "digest", "start", "prefix", "sketch"],
        )


def prefix_length(n: int, percent: int) -> int:
    """How many of ``n`` shingles must hold one in common with any similar set."""
    return n + percent * n // -100 + 1 if n else 0


def _digest(shingles: np.ndarray) -> int:
    return int(mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    """A bitmap with the slots of all shingles set, which has one to two bits for each of them."""
    size = 1 << max(3, (len(shingles) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[shingles & np.uint64(size - 1)] = 1
    return np.packbits(bits).tobytes()


def _most_common(x: bytes, y: bytes, x_size: int, y_size: int) -> int:
    """The most shingles that two sets of these sketches and sizes can share: a slot set in one only stands for one that the other lacks."""
    size = min(len(x), len(y))
    x_bits, y_bits = (np.bitwise_or.reduce(np.frombuffer(side, np.uint8).reshape(-1, size)) for side in (x, y))
    return min(x_size - int(np.bitwise_count(x_bits & ~y_bits).sum()), y_size - int(np.bitwise_count(y_bits & ~x_bits).sum()))


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches leave room for a link."""
    for batch in batches:
        keep = []
        for x, y, n, m in zip(*[batch.column(name).to_pylist() for name in ("x", "y", "a_size", "b_size")]):
            keep.append(_enough(_most_common(x, y, n, m), n, m, percent))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _wanted_texts(batches: Iterator[pa.RecordBatch], wanted: bytes) -> Iterator[pa.RecordBatch]:
    bits = np.frombuffer(wanted, np.uint8)
    for batch in batches:
        slot = batch.column("slot").to_numpy()
        yield batch.filter(pa.array(bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1)).select(["doc_id", "text"])


def _enough(common: Column | int, x: Column | int, y: Column | int, percent: int) -> Column | bool:
    """Whether sets of sizes ``x`` and ``y`` with so many common shingles are similar enough."""
    return common * (100 + percent) >= (x + y) * percent


def _verify(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""
    # All else that two sets share has higher places in both.
    most = F.col("common") + F.expr("least(a_size - a_place, b_size - b_place) - 1")
    pairs = pairs.where(_enough(most, F.col("a_size"), F.col("b_size"), percent)).select("a", "b", "a_size", "b_size")
    # Most pairs that meet by chance end here, so that only texts of likely ones are sent.
    pairs = pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
    pairs = stored(pairs.mapInArrow(lambda batches: _possible(batches, percent), "a long, b long"))
    wanted = id_bitmap(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node")
    # Texts take less room on their way than their sets, whose hashes do not compress.
    texts = docs.withColumn("slot", bitmap_slot("doc_id")).mapInArrow(lambda batches: _wanted_texts(batches, wanted), "doc_id long, text string")
    sides = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    return sides.mapInArrow(lambda batches: _similar(batches, width, percent), "a long, b long")


def _similar(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(text_shingles(batch.column("x"), width), text_shingles(batch.column("y"), width)):
            both = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents: four-word shingles, Jaccard similarity of at least 0.85."""
    return similar_documents(read_table(spark, data_dir, "documents"), width=4, percent=85)
