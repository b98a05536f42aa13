"""Remove long strings that occur earlier in the corpus, found by sorting suffixes.

Two equal strings of ``length`` bytes agree in where their smallest hash of
``GRAM`` bytes lies, so only suffixes around equal anchors of this kind need
be sorted against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwatch.llm.groups import BITMAP_BITS, PART_BITS
from clearwatch.llm.words import byte_chunks, mix
from clearwatch.session import stored
from clearwatch.sources.tables import read_table

LENGTH = 100
GRAM = 40
CELL_ROWS = 20_000
BASE = 0x9E3779B97F4A7C15
CONTEXT = "anchor long, context long, doc_id long, start long, n long"


class PrefixHashes:
    """Polynomial hashes of any string in ``data``, from prefix sums."""

    def __init__(self, data: np.ndarray):
        value = mix(np.arange(1, 257, dtype=np.uint64))
        powers, self.back = (np.multiply.accumulate(np.append(np.uint64(1), np.full(len(data), x, np.uint64))) for x in (BASE, pow(BASE, -1, 1 << 64)))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(value[data] * powers[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]


def contexts(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Group the strings of ``length`` bytes of a run of texts by their anchors.

    Returns for each group of neighbouring strings with one anchor: the text's
    number, the first string's start in ``data``, the number of strings, the
    anchor's place behind that start, and the hashes of the anchor and of all
    bytes of the group.
    """
    gram = min(GRAM, length)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    hashes = PrefixHashes(data)
    starts = np.arange(len(data) - gram + 1)
    grams = mix(hashes.of(starts, starts + gram))
    least = (grams >> np.uint64(32) << np.uint64(32)) | starts.astype(np.uint64)
    width, span = 1, length - gram + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[text + 1])
    if not len(inside):
        return contexts(data[:0], offsets[:1], length)
    new = np.append(True, (np.diff(anchor[inside]) != 0) | (np.diff(text[inside]) != 0))
    first = inside[new]
    n = np.diff(np.append(np.flatnonzero(new), len(inside)))
    whole = mix(hashes.of(first, first + n - 1 + length) + n.astype(np.uint64))
    return text[first], first, n, anchor[first] - first, grams[anchor[first]], whole


def sort_suffixes(data: np.ndarray, starts: np.ndarray, segments: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``length`` bytes within segments.

    ``segments`` is not decreasing. Returns the order and, for each place in
    it, whether the suffix equals the one before. A stable mergesort merges
    all segments at once: each suffix finds its place in the other half by
    binary search. Two suffixes are compared by a binary search for their
    common extension, which takes a logarithmic number of hash comparisons;
    equal ones are verified byte by byte.
    """
    hashes, order = PrefixHashes(data), np.arange(len(starts))

    def common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(x), np.int64), np.full(len(x), length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = hashes.of(x, x + middle) == hashes.of(y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    begin = np.searchsorted(segments, segments)
    end = np.searchsorted(segments, segments, side="right")
    width = 1
    while len(starts) and width < (end - begin).max():
        place = np.flatnonzero(end - begin > width)
        block = place - (place - begin[place]) % (2 * width)
        left = place - block < width
        first = np.where(left, block + width, block)
        low, high = np.minimum(first, end[place]), np.minimum(first + width, end[place])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            other, own = starts[order[middle]], starts[order[place[active]]]
            shared = common(other, own)
            rest = np.minimum(shared, length - 1)
            before = np.where(shared == length, ~left[active], data[other + rest] < data[own + rest])
            low[active], high[active] = np.where(before, middle + 1, low[active]), np.where(before, high[active], middle)
        target = np.where(left, place, place - width) + low - np.minimum(first, end[place])
        merged = order.copy()
        merged[target] = order[place]
        order, width = merged, 2 * width
    equal = np.zeros(len(starts), bool)
    pairs = np.flatnonzero(segments[1:] == segments[:-1]) + 1
    pairs = pairs[common(starts[order[pairs]], starts[order[pairs - 1]]) == length]
    strings = np.lib.stride_tricks.sliding_window_view(data, length) if len(data) >= length else None
    for part in np.array_split(pairs, len(pairs) // 50_000 + 1):
        if len(part):
            equal[part] = (strings[starts[order[part]]] == strings[starts[order[part - 1]]]).all(axis=1)
    return order, equal


def _find_anchors(length: int):
    """Tasks that list the anchors of all texts."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in byte_chunks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(contexts(data, offsets, length)[4].view(np.int64))], ["anchor"])

    return find


def _is_set(bits: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _bitmap(rows: DataFrame, slot) -> bytes:
    """A bitmap of fixed size (4 MB) in which the ``slot`` of every row is set."""
    parts = rows.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / PART_BITS).alias("part"))
    out = bytearray(BITMAP_BITS // 8)
    for part, bits in parts.agg(F.bitmap_construct_agg(F.col("slot") % PART_BITS).alias("bits")).collect():
        out[part * PART_BITS // 8 : (part + 1) * PART_BITS // 8] = bits
    return bytes(out)


def _find_contexts(length: int, repeated: bytes, wanted: bytes | None = None):
    """Tasks that list the contexts whose anchors are in a bitmap, or those in a second one together with their bytes."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, bits = np.frombuffer(repeated, np.uint8), np.frombuffer(wanted, np.uint8) if wanted else None
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for at, data, offsets in byte_chunks(batch.column("text")):
                found = contexts(data, offsets, length)
                held = np.flatnonzero(_is_set(anchors, found[4].view(np.int64) % BITMAP_BITS))
                text, first, n, lead, anchor, whole = (column[held] for column in found)
                start, doc, anchor = first - offsets[text], ids[at + text], anchor.view(np.int64)
                columns = {"anchor": anchor, "context": whole.view(np.int64), "doc_id": doc, "start": start, "n": n}
                if bits is not None:
                    slot = _slot(anchor, doc, start)
                    held = np.flatnonzero(_is_set(bits, slot))
                    columns = {c: v[held] for c, v in columns.items() if c != "context"} | {"lead": lead[held]}
                    columns["bytes"] = [data[a : a + b - 1 + length].tobytes() for a, b in zip(first[held], n[held])]
                yield pa.RecordBatch.from_arrays([pa.array(v, pa.binary() if c == "bytes" else pa.int64()) for c, v in columns.items()], list(columns))

    return find


def _slot(anchor, doc, start):
    """The bit of a bitmap that stands for a context; the same in NumPy and in Spark."""
    return (anchor % BITMAP_BITS + doc % BITMAP_BITS * 40_503 + start * 7) % BITMAP_BITS


def _earlier_strings(length: int):
    """Tasks that sort the suffixes of contexts with equal anchors and return those that have an earlier equal one."""
    def earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            cell = np.stack([held.column(c).to_numpy() for c in ("anchor", "low", "high")])
            last = int(np.flatnonzero(np.append(True, (np.diff(cell) != 0).any(axis=0)))[-1])
            if last >= CELL_ROWS // 4:
                yield from search(held.slice(0, last))
                held = held.slice(last).combine_chunks()
        if held is not None:
            yield from search(held)

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(rows):
            return
        columns = {c: rows.column(c).to_numpy() for c in ("anchor", "low", "high", "doc_id", "start", "n", "lead")}
        texts = rows.column("bytes").to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        begin = np.cumsum([0, *map(len, texts)])[:-1]
        row = np.repeat(np.arange(len(texts)), columns["n"])
        step = np.arange(len(row)) - np.repeat(np.cumsum(columns["n"]) - columns["n"], columns["n"])
        doc, start = columns["doc_id"][row], columns["start"][row] + step
        keys = [columns["lead"][row] - step, columns["high"][row], columns["low"][row], columns["anchor"][row]]
        order = np.lexsort([start, doc, *keys])
        segments = np.cumsum(np.append(False, np.any([np.diff(k[order]) != 0 for k in keys], axis=0)))
        found, equal = sort_suffixes(data, (begin[row] + step)[order], segments, length)
        gone = order[found[equal]]
        yield pa.RecordBatch.from_arrays([pa.array(doc[gone]), pa.array(start[gone]), pa.array(np.ones(len(gone), np.int64))], ["doc_id", "start", "n"])

    return earlier


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where strings of ``length`` bytes start that also start earlier.

    Returns ``doc_id``, ``start`` and ``n``: all ``n`` strings from there on
    do. Earlier means in a document with a smaller id, or before in the same.
    """
    anchors = docs.select("text").mapInArrow(_find_anchors(length), "anchor long")
    anchors = stored(anchors.groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1").select("anchor"))
    # The tasks leave out most contexts whose anchor occurs once, and the join the rest.
    repeated = _bitmap(anchors, F.pmod("anchor", F.lit(BITMAP_BITS)))
    found = stored(docs.mapInArrow(_find_contexts(length, repeated), CONTEXT).join(anchors, "anchor"))

    # Of equal contexts, all but the first are repeats throughout.
    place = F.struct("doc_id", "start")
    firsts = stored(found.groupBy("anchor", "context").agg(F.min(place).alias("first"), F.count("*").alias("c")))
    copies = found.join(firsts.where("c > 1").select("anchor", "context", "first"), ["anchor", "context"]).where(place != F.col("first")).select("doc_id", "start", "n")

    # Different contexts of one anchor may still share strings.
    sizes = firsts.groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1")
    slot = _slot(F.pmod("anchor", F.lit(BITMAP_BITS)), F.pmod("first.doc_id", F.lit(BITMAP_BITS)), F.col("first.start"))
    mixed = stored(firsts.select("anchor", "context", "first").join(sizes, "anchor"))
    rows = docs.mapInArrow(_find_contexts(length, repeated, _bitmap(mixed, slot)), "anchor long, doc_id long, start long, n long, lead long, bytes binary")
    # Other contexts that share a slot, such as copies that are settled, drop out here.
    rows = rows.join(mixed.select("anchor", "first.doc_id", "first.start"), ["anchor", "doc_id", "start"], "left_semi")
    # An anchor with many contexts is cut into parts, and every two parts are sorted together.
    cuts = sizes.where(F.col("c") > CELL_ROWS).select("anchor", F.ceil(F.col("c") / CELL_ROWS).alias("cuts"))
    rows = rows.join(cuts, "anchor", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("doc_id", "start"), "cuts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
    rows = rows.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("cuts", "own", "other")
    cells = rows.repartition("anchor", "low", "high").sortWithinPartitions("anchor", "low", "high")
    return copies.union(cells.mapInArrow(_earlier_strings(length), "doc_id long, start long, n long"))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Take out every byte that a repeated string of ``length`` bytes covers.

    ``docs`` needs a unique ``doc_id`` and ``text``, read as UTF-8 bytes (null:
    empty); other columns are ignored. Strings don't cross documents and are
    judged on the texts as given. Returns ``doc_id``, ``n_bytes``, the removed
    runs in ``spans`` (``start``, ``end``) and the other bytes in ``kept``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gone = repeated_strings(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("gone")):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if gone.is_valid:
                    start, n = (gone.values.field(c).to_numpy() for c in ("start", "n"))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n - 1 + length, -1)
                out = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], out, [False]]).astype(np.int8)))
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(data[~out].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return docs.join(gone, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings of 100 bytes leaves of every document."""
    found = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
