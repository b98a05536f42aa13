"""Rank documents for benchmark items by their words, with documents grouped by the terms they match."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearwatch.llm.words import byte_chunks, word_hashes
from clearwatch.sources.tables import read_table

ITEMS_IN_BLOCK = 20_000
CHUNK_BYTES = 1 << 20
#: Counts held at once, one for each document and term.
CELLS = 1 << 20
MASK_BITS = 40


@dataclass
class Items:
    """A block of items: their terms as places in the sorted ``terms``, with the number of repeats."""

    ids: list[int]
    terms: np.ndarray
    places: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, rows: list) -> Items:
        counts = []
        for _, data, offsets in byte_chunks(pa.array([r.text for r in rows], pa.string())):
            words, first = word_hashes(data, offsets, signs=False)
            counts += [Counter(words[a:b].tolist()) for a, b in zip(first[:-1], first[1:])]
        terms = np.array(sorted(set().union(*counts)), np.uint64)
        places = [np.searchsorted(terms, np.array(sorted(c), np.uint64)) for c in counts]
        return cls([r.item_id for r in rows], terms, places, [np.array([c[t] for t in sorted(c)], np.int64) for c in counts])


def term_counts(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts, the number of the first one, their lengths in terms, and how often each has each of ``terms``."""
    step = max(1, CELLS // max(1, len(terms)))
    for at, data, offsets in byte_chunks(texts, CHUNK_BYTES):
        words, first = word_hashes(data, offsets, signs=False)
        place = np.minimum(np.searchsorted(terms, words), max(0, len(terms) - 1))
        held = terms[place] == words if len(terms) else np.zeros(len(words), bool)
        lengths = np.diff(first)
        for a in range(0, len(lengths), step):
            b = min(a + step, len(lengths))
            own = slice(first[a], first[b])
            cell = np.repeat(np.arange(b - a), lengths[a:b]) * len(terms) + place[own]
            counts = np.bincount(cell[held[own]], minlength=(b - a) * len(terms)).reshape(b - a, len(terms))
            yield at + a, lengths[a:b], counts


class Best:
    """The best documents of one item so far, highest score first, equal scores by document id."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The lowest score that can still enter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        order = np.lexsort((docs, -scores))[: self.k]
        self.scores, self.docs = scores[order], docs[order]


def search(best: Best, docs: np.ndarray, present: np.ndarray, impact: np.ndarray, weight: np.ndarray, highest: np.ndarray) -> None:
    """Add an item's best documents among ``docs``.

    ``present`` and ``impact`` have a column for each term of the item, and
    ``highest`` is the largest impact of each. Documents that match the same
    terms share a mask, and a mask's maximum score is that of the highest
    impacts of its terms. Masks are evaluated from the highest maximum down
    until no later one can enter.
    """
    if highest @ weight < best.least():
        return
    mask = np.zeros(len(docs), np.int64)
    for a in range(0, present.shape[1], MASK_BITS):
        bits = present[:, a : a + MASK_BITS] @ (1 << np.arange(min(MASK_BITS, present.shape[1] - a)))
        # Masks so far are numbered, so that the next bits fit beside them.
        mask = np.unique(mask, return_inverse=True)[1] << MASK_BITS | bits
    _, one, group = np.unique(mask, return_index=True, return_inverse=True)
    limit = (present[one] @ (highest * weight))[group]
    order = np.argsort(-limit, kind="stable")
    at, step = 0, 2 * best.k
    while at < len(order) and limit[order[at]] >= best.least():
        taken = order[at : at + step]
        scores = impact[taken] @ weight
        good = scores >= best.least()
        best.add(scores[good], docs[taken[good]])
        at, step = at + step, 2 * step


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each item.

    ``docs`` needs a unique integer ``doc_id`` and ``text``, ``items`` a unique
    integer ``item_id`` and ``text``; other columns are ignored. Terms are runs
    of letters, digits and characters outside ASCII, with A-Z lower-cased. A
    term's weight falls with the number of documents that have it, and its
    part of a score grows with its count in the document, less so in long
    ones; repeated terms of an item count each time. Null texts and texts
    without terms match nothing, items without an id are left out, and repeated
    items count once. Returns ``item_id``, ``rank``, ``doc_id`` and
    ``score``, for scores above 0; of equal scores the smaller ``doc_id`` comes
    first.

    Items are read in blocks of bounded size, and documents twice for each
    block: for the counts, and for the scores. Each task keeps ``k`` documents
    for each item.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL").distinct()
    blocks = max(1, -(-items.count() // ITEMS_IN_BLOCK))
    found = None
    for block in range(blocks):
        held = Items.of(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect())
        shared = spark.sparkContext.broadcast(held)
        # One row for each term of the block, and two for the whole corpus.
        sums = {r.place: r.n for r in docs.select("text").mapInArrow(_counter(shared), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()}
        n_docs, n_terms = sums.get(-1, 0), sums.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sums.get(i, 0) + 1))) for i in range(len(held.terms))], np.int64)
        scored = docs.mapInArrow(_scorer(shared, weights, n_docs, n_terms, k), "item_id long, doc_id long, score long")
        found = scored if found is None else found.union(scored)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def _counter(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        n_docs, n_terms, with_term = 0, 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, lengths, counts in term_counts(batch.column("text"), terms):
                n_docs, n_terms = n_docs + int((lengths > 0).sum()), n_terms + int(lengths.sum())
                with_term += (counts > 0).sum(axis=0)
        places = np.concatenate([[-1, -2], np.arange(len(terms))])
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.concatenate([[n_docs, n_terms], with_term]))], ["place", "n"])

    return count


def _scorer(shared, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        best = [Best(k) for _ in items.ids]
        own = [weights[places] * repeats for places, repeats in zip(items.places, items.repeats)]
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for at, lengths, counts in term_counts(batch.column("text"), items.terms):
                size = 25 + 75 * lengths * n_docs // max(1, n_terms)
                impact = 1_000_000_000 * counts // (1000 * counts + 8 * size[:, None])
                present, highest = counts > 0, impact.max(axis=0, initial=0)
                for i, places in enumerate(items.places):
                    search(best[i], ids[at : at + len(lengths)], present[:, places], impact[:, places], own[i], highest[places])
        rows = [np.concatenate([np.repeat(items.ids, [len(b.docs) for b in best])] if items.ids else [np.zeros(0)])]
        rows += [np.concatenate([getattr(b, c) for b in best] + [np.zeros(0, np.int64)]) for c in ("docs", "scores")]
        yield pa.RecordBatch.from_arrays([pa.array(r.astype(np.int64)) for r in rows], ["item_id", "doc_id", "score"])

    return score


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents of the whole corpus for each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
