"""A burst trie of conversations: what they share from their first turn on."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwatch.session import ensure_checkpoint_dir

CONTAINER_SIZE = 10_000
ROWS_AT_ONCE = 10_000
PREFIX = "conv_id long, depth long, prefix binary, parent binary, words long, last boolean"
NODE = "conv_id long, depth long, parent_conv_id long, above binary, top boolean, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def digest_turns(conversations: DataFrame) -> DataFrame:
    """Each turn as an id of 16 bytes and its number of words, so that texts are never shuffled.

    Returns ``conv_id``, ``place`` (from 1, by ``turn``, null first), ``turn_id``
    and ``words``. Null roles and texts count as empty ones. Turns with one
    number stand in the order of their ids. Rows without a ``conv_id`` drop out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    both = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.substring(F.sha2(both, 256), 1, 32)).alias("turn_id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "turn_id")
    return turns.select("conv_id", F.row_number().over(order).alias("place"), "turn_id", "words")


def prefix_trie(turns: DataFrame, conversations: DataFrame, size: int = CONTAINER_SIZE) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one on.

    ``turns`` is as from ``digest_turns``; ``conversations`` has every
    ``conv_id``, also those without turns. Returns for each node ``conv_id``, its
    smallest member, and its ``depth``, which name it; ``parent_conv_id``, the
    parent's ``conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves``,
    the childless nodes in its subtree; ``saved_tokens``, the words that need not
    be computed again when every turn in its subtree is computed once; and
    ``ends_sha256``, a checksum of the members that end there.

    A node with more than ``size`` members bursts by the next turn's id: it
    becomes a trie head. The members' further turns lie in the containers below
    the heads. A container is sorted by depth, deepest first, and swept once,
    which holds two of its levels at a time. Heads are few, and their figures are
    sums over the containers and heads below them. Conversations and groups of
    copies may have any length and number.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    starts = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    rows = turns.select("conv_id", "place", "turn_id", "words").unionByName(starts.withColumns({"place": F.lit(0), "turn_id": F.lit(None), "words": F.lit(0)}))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_prefixes, PREFIX).checkpoint()

    one = {c: F.any_value(c).alias(c) for c in ("depth", "parent", "words")}
    heads = rows.groupBy("prefix").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *one.values()).where(F.col("n_convs") > size).checkpoint()
    known = heads.select("prefix", F.lit(True).alias("head"))
    rows = rows.join(known, "prefix", "left")
    first = F.min(F.when(F.col("head").isNull(), F.struct("depth", "prefix"))).alias("first")
    below = rows.groupBy("conv_id").agg(first).select("conv_id", F.col("first.depth").alias("from"), F.col("first.prefix").alias("container"))
    held = rows.join(below, "conv_id").where(F.col("depth") >= F.col("from")).select("container", "depth", "prefix", "conv_id", "parent", "words", "last")
    nodes = held.repartition("container").sortWithinPartitions("container", F.desc("depth"), "prefix", "conv_id").mapInArrow(_sweep, NODE).checkpoint()

    on_heads = rows.where("head")
    ends = on_heads.where("last").select("prefix", "conv_id").repartition("prefix").sortWithinPartitions("prefix", "conv_id").mapInArrow(_checksums, "prefix binary, ends_sha256 string")
    tops = nodes.where("top")
    children = tops.select("above").union(heads.select("parent")).groupBy(F.col("above").alias("prefix")).agg(F.count("*").alias("n_children"))
    heads = heads.join(children, "prefix", "left").fillna(0, ["n_children"]).withColumn("own", (F.col("n_convs") - 1) * F.col("words"))
    # Each node's figures stand with its smallest member and count for the heads that this member passed before.
    parts = [
        tops.select("conv_id", "depth", F.lit(None).alias("prefix"), "n_leaves", "saved_tokens"),
        heads.select("conv_id", "depth", F.lit(None), (F.col("n_children") == 0).cast("long"), "own"),
        on_heads.select("conv_id", "depth", "prefix", F.lit(0), F.lit(0)),
    ]
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = reduce(DataFrame.union, parts).select("prefix", *[F.sum(c).over(deeper).alias(c) for c in ("n_leaves", "saved_tokens")])
    sums = sums.where("prefix IS NOT NULL").groupBy("prefix").agg(*[F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")])
    none = F.lit(hashlib.sha256().hexdigest())
    heads = heads.join(sums, "prefix").join(ends, "prefix", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)).withColumn("above", F.col("parent"))

    named = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = heads.select(F.col("prefix").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    upper = tops.drop("parent_conv_id").select("above", *[c for c in named if c != "parent_conv_id"]).unionByName(
        heads.select("above", *[c for c in named if c != "parent_conv_id"])
    )
    return nodes.where("NOT top").select(*named).unionByName(upper.join(parents, "above", "left").select(*named))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], fields: str) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    names, types = zip(*(field.split() for field in fields.split(", ")))
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*held)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))

    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield batch()
            held.clear()
    yield batch()


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An id for every beginning of each conversation, made from that of the beginning before it and the next turn's id."""

    def prefixes() -> Iterator[tuple]:
        before = None
        for conv, place, turn, words in _rows(batches):
            if before is not None:
                yield *before, place == 0
            if place == 0:
                before = (conv, 0, b"", None, 0)
            else:
                before = (conv, before[1] + 1, hashlib.blake2b(before[2] + turn, digest_size=16).digest(), before[2], words)
        if before is not None:
            yield *before, True

    return _batches(prefixes(), PREFIX)


def _checksum(members: Iterator[int]) -> str:
    found = hashlib.sha256()
    for k, conv in enumerate(members):
        found.update(b",%d" % conv if k else b"%d" % conv)
    return found.hexdigest()


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ends = ((prefix, _checksum(conv for _, conv in run)) for prefix, run in groupby(_rows(batches), lambda row: row[0]))
    return _batches(ends, "prefix binary, ends_sha256 string")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted containers; children wait for their parent, which stands in the next level up."""

    def nodes() -> Iterator[tuple]:
        level, here, below = None, {}, {}
        for (container, depth, prefix), run in groupby(_rows(batches), lambda row: row[:3]):
            if level != (container, depth):
                if level and level[0] != container:
                    yield from top(here)
                    here = {}
                level, here, below = (container, depth), {}, here
            n_convs, conv_id, words, ends = 0, None, 0, hashlib.sha256()
            ended = False
            for *_, conv, parent, words, last in run:
                n_convs, conv_id = n_convs + 1, conv if conv_id is None else conv_id
                if last:
                    ends.update(b",%d" % conv if ended else b"%d" % conv)
                    ended = True
            children = below.pop(prefix, [])
            for child in children:
                yield *child[:2], conv_id, None, False, *child[2:]
            leaves, saved = sum(c[4] for c in children) or 1, sum(c[5] for c in children) + (n_convs - 1) * words
            here.setdefault(parent, []).append((conv_id, depth, n_convs, len(children), leaves, saved, ends.hexdigest()))
        yield from top(here)

    def top(here: dict) -> Iterator[tuple]:
        for above, (node,) in here.items():
            yield *node[:2], None, above, True, *node[2:]

    return _batches(nodes(), NODE)


def conversation_trie(conversations: DataFrame, size: int = CONTAINER_SIZE) -> DataFrame:
    """The nodes of ``prefix_trie`` for a table with ``conv_id``, ``turn``, ``role`` and ``text``."""
    return prefix_trie(digest_turns(conversations), conversations, size)
