"""N-gram Jaccard self-join: which documents share almost all of their word n-grams.

A document is the set of its word n-grams. The n-grams are hashed into groups, and the
counts per group make the document a point. The index is a tree over these points: a size
class, then a group, then that group's count and content. Two sets that differ in at most
``d`` n-grams agree entirely in at least one of ``d + 1`` groups, so every linked pair
shares a leaf. At the limit about a third of the groups still agree, so large sets need
only some of them: those with little content are left out, and so are the groups beyond a
number that finds every link but for a chance under 1e-12. Pairs from a leaf are bounded by their
group counts, first modulo two, then by the sum of the smaller counts, and those that
survive are verified on the full sets.

Leaves never emit all of their pairs. Members are first compared with one member of the
leaf; links found that way join most of them into one component. Only members that still
lie in different components are compared with each other, so no link between components
is missed. Leaves where that is still much work, such as those of many edited copies of one text, are
first split by the n-grams that few documents hold: a linked pair shares one of them, or has its whole
intersection among the others. Documents with equal sets are one node from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.text import ascii_lower, words
from ridelens.operators.joins import join_small
from ridelens.operators.components import components
from ridelens.workspace import materialize

COUNT_GROUPS = 32
PARITY_WORDS = 8
PARITY = [f"parity{k}" for k in range(PARITY_WORDS)]
STAR_ROUNDS = 2
# The chance that a linked pair of large sets shares no leaf, no more than that of a hash collision.
MISSED = 1e-12
# Groups that become leaves at most, where fewer than all are enough for that.
ENOUGH_GROUPS = 128
# Partners per member above which a leaf is split before its members are compared, and the
# most documents that may hold a shingle by which it is split.
MANY_PARTNERS = 16


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of a well-known generator)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def shingle_set(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the n-word shingles; a shorter text is one shingle."""
    h = np.asarray(word_hashes, dtype=np.int64).view(np.uint64)
    if not len(h):
        return h
    length = min(n, len(h))
    made = np.full(len(h) - length + 1, length, dtype=np.uint64)
    for k in range(length):
        made = mixed_bits(made * np.uint64(0x9E3779B97F4A7C15) + h[k : len(h) - length + 1 + k])
    return np.unique(made)


class LeafIndex:
    """Size classes and group numbers for links at ``percent`` per cent of the union.

    ``missed`` is the accepted chance of losing a link between large sets; with 0 every group
    is a leaf and none can be lost.
    """

    def __init__(self, percent: int, missed: float = MISSED):
        if not 0 < percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        self.percent, self.missed = percent, missed
        self.starts = [1]
        self.chosen: dict[int, tuple[int, int]] = {}

    def size_class(self, size: int) -> int:
        """Linked sets lie in the same class or in neighbouring ones."""
        while self.starts[-1] <= size:
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.starts, size, side="right")) - 1

    def leaves(self, shingles: np.ndarray) -> np.ndarray:
        """The set's leaves: as a member of its own class, and as a larger partner of the one below."""
        own = self.size_class(len(shingles))
        return np.concatenate([self.leaves_in(shingles, c) for c in (own, own - 1) if c >= 0])

    def leaves_in(self, shingles: np.ndarray, size_class: int) -> np.ndarray:
        largest = self.starts[size_class + 1] - 1
        groups = largest * (100 - self.percent) // self.percent + 1
        groups += groups // 10 + 2
        used, least = self.indexed_groups(size_class, groups)
        differences = len(shingles) * (100 - self.percent) // self.percent
        group = (mixed_bits(shingles) % np.uint64(groups)).astype(np.int64)
        shingles, group = shingles[group < used], group[group < used]
        counts = np.bincount(group, minlength=used)
        order = np.argsort(group, kind="stable")
        content = np.zeros(used, dtype=np.uint64)
        filled = np.flatnonzero(counts)
        # With more filled groups than a linked set can change, one of them agrees, and none of the
        # empty groups, which many unrelated sets have in common, is needed.
        if used == groups and len(filled) > differences:
            least = max(least, 1)
        if len(filled):
            starts = np.concatenate([[0], np.cumsum(counts[filled])[:-1]])
            content[filled] = np.add.reduceat(shingles[order], starts)
        place = np.arange(used, dtype=np.uint64) + np.uint64(size_class << 32)
        leaves = mixed_bits(mixed_bits(content + counts.astype(np.uint64)) + place)
        return leaves[counts >= least]

    def indexed_groups(self, size_class: int, groups: int) -> tuple[int, int]:
        """How many groups become leaves, and the shingles each must hold, for all sets of a class.

        A group of a pair at the limit agrees with a chance of at least 1 / e, whatever happens
        in the others. Of the choices with up to ``ENOUGH_GROUPS`` that lose a link with a chance
        under ``missed``, the one with the fullest leaves is taken; if there is none, every
        group is a leaf.
        """
        if size_class not in self.chosen:
            mean = self.starts[size_class] * 2 * self.percent / (100 + self.percent) / groups
            self.chosen[size_class] = groups, 0
            least, term = 1, math.exp(-mean)
            full = 1 - term
            most = min(groups, ENOUGH_GROUPS)
            while self.missed > 0 and full > 0 and (used := math.ceil(math.log(self.missed) / math.log1p(-full / math.e))) <= most:
                self.chosen[size_class] = used, least
                term *= mean / least
                full -= term
                least += 1
        return self.chosen[size_class]


def word_hashes(text: Column) -> Column:
    return F.transform(words(ascii_lower(text)), lambda w: F.xxhash64(w))


def indexed(text: Column, n: int, percent: int, missed: float) -> Column:
    """``size, digest, counts, parity, leaves`` of a text's shingle set.

    ``parity`` has one bit for each of 512 groups: whether the group's count is odd.
    """

    @F.pandas_udf("size long, digest long, counts array<int>, parity array<long>, leaves array<long>")
    def index(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tree = LeafIndex(percent, missed)
        for rows in batches:
            out = []
            for h in rows:
                s = shingle_set(h, n)
                if len(s):
                    digest = mixed_bits(s).sum(dtype=np.uint64).astype(np.int64)
                    counts = np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=COUNT_GROUPS)
                    odd = np.bincount((s % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
                    parity = np.packbits(odd.astype(np.uint8)).view(np.int64)
                    out.append((len(s), digest, counts.astype(np.int32), parity, tree.leaves(s).view(np.int64)))
                else:
                    out.append((0, 0, *[np.zeros(0, np.int64)] * 3))
            yield pd.DataFrame(out, columns=["size", "digest", "counts", "parity", "leaves"])

    return index(word_hashes(text))


def shingles(text: Column, n: int) -> Column:
    """The sorted shingle hashes of a text."""

    @F.pandas_udf("array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([shingle_set(h, n).view(np.int64) for h in rows], dtype=object)

    return sets(word_hashes(text))


def linked_components(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80, missed: float = MISSED
) -> DataFrame:
    """``<id_col>, n_shingles, component_id``: one row per input row.

    Two documents link when their sets' intersection is at least ``percent`` per cent of the
    union; a component is everything reachable by links, named by its smallest id. Documents
    without words have no shingles and link with nothing. Exact repeats of a row are allowed;
    otherwise ids must be unique.
    Sets count as equal when their size and 64-bit digest are. ``missed=0`` indexes every group
    of large sets too, which takes more space and leaves no chance of losing a link.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = materialize(texts.select("id", indexed(F.col("text"), n, percent, missed).alias("s")).select("id", "s.*"), "shingle-index")
    # Equal sets are one node, named by its smallest id.
    nodes = rows.where("size > 0").groupBy("digest", "size").agg(F.min("id").alias("node"))
    nodes = materialize(nodes, "shingle-nodes")
    members = rows.join(nodes.withColumnRenamed("node", "id"), ["digest", "size", "id"], "leftsemi").dropDuplicates(["id"])
    leaves = members.select(F.explode("leaves").alias("leaf"), F.col("id").alias("node"))
    shared = leaves.groupBy("leaf").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    leaves = materialize(leaves.join(shared.select("leaf"), "leaf"), "shared-leaves")
    roots = linked_nodes(leaves, members.select(F.col("id").alias("node"), "size", "counts", "parity"), texts, n, percent)

    named = nodes.join(roots, "node", "left").select("digest", "size", F.coalesce("root", "node").alias("root"))
    return rows.select("id", "digest", "size").join(named, ["digest", "size"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")
    )


def linked_nodes(leaves: DataFrame, points: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """``node, root`` for all nodes with a link, from the leaves that nodes share."""
    inside = leaves.groupBy("node").agg(F.count("*").alias("shared"))
    points = materialize(points.join(inside, "node"), "shingle-points")
    parities = [F.get("parity", F.lit(k)).alias(name) for k, name in enumerate(PARITY)]
    leaves = materialize(leaves.join(points.select("node", "size", "shared", *parities), "node"), "leaf-points")
    texts = join_small(texts, points.select(F.col("node").alias("id")), "id", "leftsemi")
    sets = materialize(
        texts.dropDuplicates(["id"]).select(F.col("id").alias("node"), shingles(F.col("text"), n).alias("set")), "shingle-sets"
    )
    links = None
    roots = points.select("node", F.col("node").alias("root")).where("false")
    for turn in range(STAR_ROUNDS + 1):
        # The member that shares most leaves is the closest to all others; later turns try any other.
        central = F.struct(F.col("shared") if turn == 0 else F.lit(0), F.xxhash64(F.lit(turn), "node"))
        placed = leaves.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        spread = placed.groupBy("leaf").agg(
            F.min("root").alias("low"), F.max("root").alias("high"),
            F.max_by("node", central).alias("centre"),
        ).where("low < high")
        open_leaves = placed.join(spread.select("leaf", "centre"), "leaf")
        if turn < STAR_ROUNDS:
            # The centre is the one partner of each member.
            one, other = open_leaves, open_leaves.where("node = centre")
            apart = F.col("x.root") != F.col("y.root")
        else:
            # Everything that is left, except members of the largest component with each other.
            other = materialize(undecided(split_leaves(open_leaves, sets, percent)), "undecided-leaves")
            one = other.where("root != main")
            apart = (F.col("x.root") < F.col("y.root")) | ((F.col("x.root") != F.col("y.root")) & (F.col("y.root") == F.col("y.main")))
            apart &= enough(F.least("x.within", "y.within"), F.col("x.size") + F.col("y.size"), percent)
        same_leaf = F.col("x.leaf") == F.col("y.leaf")
        pairs = one.alias("x").join(other.alias("y"), same_leaf & apart & parity_allows("x", "y", percent))
        pairs = pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        found = materialize(verified(pairs, points, sets, percent), "verified-links")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            roots = components(links)
    return roots


def split_leaves(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``placed`` with the leaves split whose members have many partners in other components.

    ``within`` bounds the intersection of two members of the same leaf. With the shingles of each set in one
    order, rarely held ones first, an intersection lies at and after the first shingle that two sets share.
    If few nodes hold that one, it is a leaf of its own. If many do, both sets stay in their old leaves, where
    only the often held shingles count. Edited copies of one text that are too far apart so meet nowhere.
    """
    parts = placed.groupBy("leaf", "root").agg(F.count("*").cast("double").alias("n"))
    members = F.sum("n")
    busy = parts.groupBy("leaf").agg((members - F.sum(F.col("n") * F.col("n")) / members).alias("partners"))
    busy = materialize(busy.where(F.col("partners") > MANY_PARTNERS).select("leaf"), "busy-leaves")
    whole = placed.withColumn("within", F.col("size").cast("long"))
    if busy.isEmpty():
        return whole
    large = materialize(placed.join(busy, "leaf", "leftsemi"), "busy-members")
    nodes = large.drop("leaf", "centre").dropDuplicates(["node"])
    held = sets.join(nodes.select("node"), "node", "leftsemi").select("node", F.size("set").alias("all"), F.explode("set").alias("shingle"))
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    held = held.join(holders, "shingle", "left").withColumn("holders", F.coalesce("holders", F.lit(1)))
    place = F.row_number().over(Window.partitionBy("node").orderBy("holders", "shingle"))
    held = held.withColumn("within", (F.col("all") - place + 1).cast("long"))
    # No partner is linked by less than this share of the set itself.
    held = held.where((F.col("holders") > 1) & (100 * F.col("within") >= percent * F.col("all")))
    held = materialize(held.select("node", "shingle", "holders", "within"), "held-shingles")

    rare = held.where(F.col("holders") <= MANY_PARTNERS).select("node", F.xxhash64("shingle").alias("leaf"), "within")
    often = held.where(F.col("holders") > MANY_PARTNERS).groupBy("node").agg(F.max("within").alias("within"))
    kept = large.join(often, "node")
    smallest = kept.groupBy("leaf").agg(F.min("size").alias("smallest"))
    kept = kept.join(smallest, "leaf").where(enough(F.col("within"), F.col("size") + F.col("smallest"), percent))
    rare = rare.join(nodes, "node").withColumn("centre", F.col("node"))
    split = rare.select(*whole.columns).unionByName(kept.select(*whole.columns))
    return whole.join(busy, "leaf", "leftanti").select(*whole.columns).unionByName(split)


def undecided(placed: DataFrame) -> DataFrame:
    """The leaves with members in more than one component; ``main`` is the component with most members."""
    parts = placed.groupBy("leaf", "root").agg(F.count("*").alias("n"))
    leaves = parts.groupBy("leaf").agg(F.count("*").alias("parts"), F.max_by("root", F.struct("n", "root")).alias("main"))
    return placed.join(leaves.where("parts > 1").select("leaf", "main"), "leaf")


def odd_groups(x: str, y: str) -> Column:
    """In how many parity groups two sets differ by an odd number."""
    return reduce(lambda a, b: a + b, [F.bit_count(F.col(f"{x}.{name}").bitwiseXOR(F.col(f"{y}.{name}"))) for name in PARITY])


def parity_allows(x: str, y: str, percent: int) -> Column:
    """False for pairs that differ too much: each odd difference in a group is at least one shingle."""
    return (100 + percent) * odd_groups(x, y) <= (100 - percent) * (F.col(f"{x}.size") + F.col(f"{y}.size"))


def enough(shared: Column, sizes: Column, percent: int) -> Column:
    """100 * shared >= percent * (sizes - shared), the union being sizes less shared."""
    return (100 + percent) * shared >= percent * sizes


def verified(pairs: DataFrame, points: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are linked: first by the bound from group counts, then on full sets."""

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col("node").alias(name), F.struct(*[c for c in table.columns if c != "node"]).alias(f"_{name}"))

    smaller = F.zip_with("_a.counts", "_b.counts", lambda x, y: F.least(x, y))
    bound = F.aggregate(smaller, F.lit(0), lambda total, x: total + x)
    near = pairs.join(side(points, "a"), "a").join(side(points, "b"), "b")
    near = near.where(enough(bound, F.col("_a.size") + F.col("_b.size"), percent)).select("a", "b")
    full = near.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
    shared = F.size(F.array_intersect("_a.set", "_b.set"))
    return full.where(enough(shared, F.size("_a.set") + F.size("_b.set"), percent)).select("a", "b")
