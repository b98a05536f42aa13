"""Connected groups of rows linked in pairs, found on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwatch.session import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has the node pairs ``a`` and ``b`` in either order. Returns
    ``node`` and ``component``; nodes without links are absent. Each round
    points neighbours at the smallest node in reach, first from every node to
    its larger neighbours, then from its smaller ones, which needs a number
    of rounds that grows with the logarithm of the longest path. Every round
    is written to the shared folder.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Nodes that are the smallest in reach keep no edge of their own.
        large = large.where("u <> v")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
        )).alias("e")).select("e.*")
        edges = stored(small.where("u <> v").distinct())


def linked_components(
    keys: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    near: Callable[[Column, Column], Column],
    seeds: DataFrame | None = None,
    expand: Callable[[DataFrame], DataFrame] | None = None,
    rounds: int = 2,
    heads: int = 6,
) -> DataFrame:
    """Components of the links among rows that share a key.

    ``keys`` has ``key``, ``band``, ``node``, ``size``, ``weight`` and
    ``place``. Every link joins two nodes with a common key. ``verify`` gets pairs ``a``, ``b`` with
    their sizes ``a_size``, ``b_size``, the weight of the keys they share in
    ``common`` and their highest places among these in ``a_place``, ``b_place``, and keeps those that are links. Comparing all pairs of a
    large group of copies is needless for its component, so a few rounds
    first compare the nodes of each key and band with a few of them, those
    of the lowest ``place`` and some at random; then all
    pairs that are still in different components are compared, which makes
    the result exact. ``near`` says of the structs of ``node``, ``size`` and
    ``place`` of two key rows whether they can speak for a link; the key rows
    of a link with the lowest places must pass. ``seeds`` are further pairs for the first round.
    ``expand`` turns the key rows of the first rounds into those of the last,
    when a node stood for several.
    """
    links, found = None, None
    one = F.struct("node", "size", "place")
    for k in range(rounds):
        rows = labelled(keys, found)
        picked = F.array_distinct(F.array(*[
            F.min_by(one, F.struct(F.lit(0) if i % 2 else F.col("place"), F.xxhash64("node", F.lit(k * heads + i)))) for i in range(heads)
        ]))
        tops = rows.groupBy("key", "band").agg(picked.alias("ys"), F.min("component").alias("lo"), F.max("component").alias("hi"))
        tops = tops.where("lo <> hi").select("key", "band", F.explode("ys").alias("y"))
        pairs = rows.join(tops, ["key", "band"]).where(F.col("node") != F.col("y.node")).where(near(one, F.col("y"))).select("weight", one.alias("x"), "y")
        pairs = _counted(pairs)
        if k == 0 and seeds is not None:
            pairs = pairs.unionByName(seeds)
        new = verify(pairs)
        new = stored(new)
        links = new if links is None else links.union(new)
        found = stored(components(links))
    rows = labelled(expand(keys) if expand else keys, found)
    mixed = rows.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi").select("key")
    rows = rows.join(mixed, "key").select("key", "component", "weight", one.alias("x"))
    others = rows.select("key", F.col("component").alias("other"), F.col("x").alias("y"))
    pairs = rows.join(others, "key").where("component < other").where(near(F.col("x"), F.col("y")))
    return components(links.union(verify(_counted(pairs))))


def _counted(pairs: DataFrame) -> DataFrame:
    """Each unordered pair of the structs ``x`` and ``y`` once, with the weight of its rows."""
    a, b = F.least("x", "y"), F.greatest("x", "y")
    sides = pairs.select(a["node"].alias("a"), b["node"].alias("b"), a["size"].alias("a_size"), b["size"].alias("b_size"), "weight", a["place"].alias("a_place"), b["place"].alias("b_place"))
    return sides.groupBy("a", "b", "a_size", "b_size").agg(
        F.sum("weight").alias("common"), F.max("a_place").alias("a_place"), F.max("b_place").alias("b_place")
    )


def labelled(rows: DataFrame, found: DataFrame | None) -> DataFrame:
    """``rows`` with the ``component`` of each node, which is the node itself while it has no link."""
    if found is None:
        return rows.withColumn("component", F.col("node"))
    return rows.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


BITMAP_BITS = 1 << 25
PART_BITS = 1 << 15


def bitmap_slot(column: str) -> Column:
    """The bit that stands for an id in a bitmap of ``id_bitmap``."""
    return F.pmod(F.xxhash64(column), F.lit(BITMAP_BITS))


def id_bitmap(ids: DataFrame, column: str) -> bytes:
    """A bitmap of fixed size (4 MB) in which the slot of every id is set, lowest bit of a byte first.

    Tasks use it to leave out most rows that a later join would drop. Some
    other ids share a slot and pass too, so it never replaces the join.
    """
    slot = bitmap_slot(column)
    parts = ids.groupBy(F.floor(slot / PART_BITS).alias("part")).agg(F.bitmap_construct_agg(slot % PART_BITS).alias("bits"))
    out = bytearray(BITMAP_BITS // 8)
    for part, bits in parts.collect():
        out[part * PART_BITS // 8 : (part + 1) * PART_BITS // 8] = bits
    return bytes(out)
