"""Quality scores of documents from a sparse ensemble of rules."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwatch.llm.language import held_out
from clearwatch.llm.trees import ensemble_trees, paths
from clearwatch.llm.words import byte_chunks, mix, word_hashes
from clearwatch.sources.tables import read_table

STATISTICS = [
    "log_words", "word_length", "upper_share", "digit_share", "sign_share", "wide_share",
    "end_share", "line_words", "repeat_share", "distinct_share",
]
SAMPLE_ROWS = 20_000


class Rules(NamedTuple):
    """A fitted model: the base rate's logit, and each rule's conditions and weight."""

    intercept: float
    rules: list[tuple[tuple, float]]

    def score(self) -> Column:
        """The model as one expression over the columns ``STATISTICS``."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(rule_column(conditions), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def rule_column(conditions: tuple) -> Column:
    """A rule as an expression: all of its conditions hold."""
    out = F.lit(True)
    for feature, larger, threshold in conditions:
        column = F.col(STATISTICS[feature])
        out = out & (column > threshold if larger else column <= threshold)
    return out


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every whole text, all 0 for null and empty ones.

    Words are runs without ASCII white space. Shares of upper case, digits,
    signs and non-ASCII bytes are of all bytes but white space; ``end_share``
    is the share of words that end in a full stop or comma, ``repeat_share``
    that of words equal to the one before, ``distinct_share`` that of
    different words among the first uses and repeats alike.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_statistics, "doc_id long, " + ", ".join(f"{c} double" for c in STATISTICS))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes = np.full(256, 4, np.uint8)
    classes[[9, 10, 11, 12, 13, 32]] = 0
    classes[65:91], classes[97:123], classes[48:58], classes[128:] = 1, 2, 3, 5
    classes[[44, 46]] = 6
    for batch in batches:
        parts = []
        for _, data, offsets in byte_chunks(batch.column("text")):
            kinds = classes[data]
            sizes = np.diff(offsets)

            def per_text(hits: np.ndarray) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(hits, dtype=np.int64)])
                return sums[offsets[1:]] - sums[offsets[:-1]]

            words, first = word_hashes(data, offsets)
            count = np.diff(first)
            owner = np.repeat(np.arange(len(count), dtype=np.uint64), count)
            again = np.zeros(len(words), np.int64)
            again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
            repeats = np.concatenate([[0], np.cumsum(again)])
            different = np.unique(mix(words + owner * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
            different = np.bincount(owner[different].astype(np.int64), minlength=len(count))
            solid = np.maximum(sizes - per_text(kinds == 0), 1)
            some = np.maximum(count, 1)
            # The end of a text counts as white space.
            ends = np.append(kinds[1:] == 0, True)
            ends[offsets[1:][sizes > 0] - 1] = True
            stop = (kinds == 6) & ends
            parts.append(np.stack([
                np.log1p(count), (sizes - per_text(kinds == 0)) / some, per_text(kinds == 1) / solid, per_text(kinds == 3) / solid,
                per_text(kinds == 4) / solid, per_text(kinds == 5) / solid, per_text(stop) / some,
                count / (per_text(data == 10) + 1), (repeats[first[1:]] - repeats[first[:-1]]) / some, different / some,
            ]))
        table = np.concatenate(parts, axis=1) if parts else np.zeros((len(STATISTICS), 0))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, table)], ["doc_id", *STATISTICS])


def learn_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> Rules:
    """Fit the rules to ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Learns from at most ``sample_rows`` labelled documents, those with the
    smallest hashes of their ids. The paths of a small random forest become
    rules; a logistic regression with an L1 penalty keeps the few that
    matter. With labels of one kind or none, the result is a constant.
    """
    labels = labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    rows = text_statistics(texts).join(chosen, "doc_id").checkpoint()
    total, good = rows.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0.0))).first()
    if good in (0, total):
        return Rules(float(np.log((good + 0.5) / (total - good + 0.5))), [])
    data = rows.select("quality", array_to_vector(F.array(*STATISTICS)).alias("x"))
    forest = RandomForestClassifier(labelCol="quality", featuresCol="x", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=1).fit(data)
    rules = sorted({path for tree in ensemble_trees(forest.toDebugString) for path in paths(tree)})
    if not rules:
        return Rules(float(np.log(good / (total - good))), [])
    data = rows.select("quality", array_to_vector(F.array(*[rule_column(r).cast("double") for r in rules])).alias("x"))
    model = LogisticRegression(labelCol="quality", featuresCol="x", elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(data)
    return Rules(float(model.intercept), [(r, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if w])


def score_documents(docs: DataFrame, rules: Rules, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, the quality ``score`` from 0 to 1 and ``predicted``, 1 from ``threshold`` on, of every document.

    Null and empty texts are scored by their statistics, which are all 0.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return text_statistics(docs).select("doc_id", rules.score().alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scores = score_documents(docs, learn_rules(docs, labels.where(~held_out(5, 0))))
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
