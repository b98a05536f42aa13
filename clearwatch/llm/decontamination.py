"""Find benchmark passages in documents with SimHash windows of the items' sizes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwatch.llm.words import byte_chunks, shingle_hashes, word_hashes
from clearwatch.sources.tables import read_table

ITEMS_IN_BLOCK = 20_000
RADIUS = 20
#: Words whose bits are summed at once.
SPAN = 1 << 14


def fingerprints(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of the ``size`` words from each start, as 8 bytes: a bit is set where more than half of the words' hashes have it.

    Running sums of each bit give every window's sum, however much windows overlap.
    """
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits((sums[starts + size] - sums[starts]) * 2 > size, axis=1)


class FingerprintIndex:
    """Fingerprints, found by each of their eight bytes."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS):
        self.prints, self.radius = prints, radius
        # Of eight bytes, one differs in at most an eighth of the radius.
        value = np.arange(256, dtype=np.uint8)
        close = np.bitwise_count(value[:, None] ^ value) <= radius // 8
        self.lists = []
        for k in range(8):
            near, item = np.nonzero(close[:, prints[:, k]])
            self.lists.append((np.searchsorted(near, np.arange(257)), item))

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of the given fingerprints and the stored ones at most ``radius`` bits apart, by their numbers."""
        pairs = []
        for k, (edges, item) in enumerate(self.lists):
            first, n = edges[prints[:, k]], np.diff(edges)[prints[:, k]]
            place = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            pairs.append(np.repeat(np.arange(len(prints)), n) * len(self.prints) + item[place])
        asked, held = np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))
        near = np.bitwise_count(prints[asked] ^ self.prints[held]).sum(axis=1) <= self.radius
        return asked[near], held[near]


class Items:
    """Benchmark items of as many words as a shingle or more, with those of one length in one index."""

    def __init__(self, ids: list, texts: list[str], width: int):
        self.ids, self.shingles, self.width, sizes, own = [], [], width, {}, {}
        for at, data, offsets in byte_chunks(pa.array(texts, pa.string())):
            words, first = word_hashes(data, offsets, signs=False)
            for i, (a, b) in enumerate(zip(first[:-1], first[1:]), at):
                if b - a >= width:
                    sizes.setdefault(int(b - a), []).append((len(self.ids), fingerprints(words[a:b], np.zeros(1, np.int64), b - a)))
                    self.ids.append(ids[i])
                    self.shingles.append(shingle_hashes(words[a:b], width)[: b - a - width + 1])
                    for shingle in self.shingles[-1].tolist():
                        own.setdefault(shingle, set()).add(int(b - a))
        self.by_size = {n: (np.array([i for i, _ in held]), FingerprintIndex(np.concatenate([p for _, p in held]))) for n, held in sizes.items()}
        self.known = np.array(sorted(own), np.uint64)
        self.sizes_with = [own[shingle] for shingle in self.known.tolist()]


def covered(known: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in one of the shingles that ``known`` marks."""
    change = np.zeros(len(known) + width, np.int64)
    change[: len(known)] += known
    change[width:] -= known
    return np.cumsum(change)[:-1] > 0


def weighted_similarity(x: np.ndarray, y: np.ndarray, width: int) -> float:
    """The part of two texts' words that lies in shingles of both.

    Shingles weigh as much as the words that they add, so that one changed word,
    which takes part in ``width`` shingles, counts as one.
    """
    x, y = covered(np.isin(x, y), width), covered(np.isin(y, x), width)
    return float((x.sum() + y.sum()) / (len(x) + len(y)))


def matches(words: np.ndarray, shingles: np.ndarray, items: Items, similarity: float) -> dict[int, tuple[float, int, int]]:
    """The best window of a document for each item that it holds: similarity, first word and number of words."""
    place = np.minimum(np.searchsorted(items.known, shingles), len(items.known) - 1)
    known = items.known[place] == shingles
    sums = np.concatenate([[0], np.cumsum(covered(known, items.width))])
    best: dict[int, tuple[float, int, int]] = {}
    for length in sorted(set().union(*(items.sizes_with[i] for i in np.unique(place[known])))):
        size = min(length, len(words))
        # Even if the whole item is in the window, so many of the window's words must be in items.
        starts = np.flatnonzero(sums[size:] - sums[:-size] >= similarity * (size + length) - length - 1e-9)
        numbers, index = items.by_size[length]
        for part in np.split(starts, np.flatnonzero(np.diff(starts // SPAN)) + 1) if len(starts) else ():
            prints = fingerprints(words[part[0] : part[-1] + size], part - part[0], size)
            for window, item in zip(*index.within_radius(prints)):
                start, item = int(part[window]), int(numbers[item])
                found = weighted_similarity(shingles[start : start + size - items.width + 1], items.shingles[item], items.width)
                if found >= similarity and found > best.get(item, (0.0,))[0]:
                    best[item] = (found, start, size)
    return best


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The benchmark items that documents hold.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Words are runs of letters and digits in lower case. Every run of
    a document as long as an item is compared with it, unless too few of its
    words lie in ``width``-word shingles of any item: SimHash fingerprints within
    a radius give the candidates, and their weighted shingles decide, so that
    passages with a few changed words are found. Returns
    ``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of
    the most similar run. Null and empty texts, and items of fewer than
    ``width`` words, match nothing. The benchmark is read in blocks of bounded
    size, each compared with all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    benchmark = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    blocks = max(1, -(-benchmark.count() // ITEMS_IN_BLOCK))
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        items = docs.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))
        part = docs.mapInArrow(_matcher(items, width, similarity), "doc_id long, item_id long, similarity double, first_word long, n_words long")
        found = part if found is None else found.union(part)
    return found


def _matcher(texts, width: int, similarity: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*texts.value, width)
        # A table of the low bits rules out most shingles before the search for equal ones.
        low = np.zeros(1 << 20, bool)
        low[items.known & np.uint64(len(low) - 1)] = True
        for batch in batches:
            rows: dict[tuple, tuple] = {}
            ids = batch.column("doc_id")
            for at, data, offsets in byte_chunks(batch.column("text")) if items.ids else ():
                words, first = word_hashes(data, offsets, signs=False)
                runs = shingle_hashes(words, width)
                hits = np.concatenate([[0], np.cumsum(low[runs & np.uint64(len(low) - 1)])])
                last = np.maximum(first[1:] - width + 1, first[:-1])
                for i in np.flatnonzero(hits[last] > hits[first[:-1]]):
                    for item, (found, start, size) in matches(words[first[i] : first[i + 1]], runs[first[i] : last[i]], items, similarity).items():
                        key = (ids[at + int(i)].as_py(), items.ids[item])
                        rows[key] = max(rows.get(key, (0.0,)), (found, -start, size))
            columns = list(zip(*((*key, found, -start, n) for key, (found, start, n) in rows.items()))) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return match


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; columns stay as they are."""
    return docs.join(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
