"""Temperature mixing: how often each source's documents enter the training stream.

A source with share ``s`` of all tokens gets weight ``s ** exponent``, normalised.
Exponent 1 keeps the natural mixture, 0 gives every source the same weight. The
exponent is found by bisection so that the weights reach a target entropy or no
source is repeated more than a limit.

The weights are then realised as blocks. A block is one seeded permutation of a
source's documents; a source fills its token budget with whole blocks and the start
of one more. Where that last block ends is a single number per source, a cut in the
permutation's key, so documents are never shuffled to apply the mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.text import seeded_key
from ridelens.operators.joins import join_small
from ridelens.workspace import materialize

# Exponents tried side by side in one pass; each pass narrows the interval 16-fold.
STEPS = 16
PASSES = 6
KEY_BITS = 63
BIN_BITS = 12


def temperature(
    shares: DataFrame, *, target_entropy: float | None = None, max_repeats: float | None = None
) -> float:
    """The exponent in [0, 1] for a table with one ``share`` (above 0) per source.

    ``target_entropy`` (in nats) asks for weights at least that even, and returns 0 when
    even equal weights stay below it. ``max_repeats`` is the most often that a source may
    be repeated when the source repeated least is used once. Exactly one is given. The
    largest exponent reaching the entropy, or the smallest keeping the limit, is returned.
    An empty table gives 1.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")
    if max_repeats is not None and max_repeats < 1:
        raise ValueError("max_repeats must be at least 1")
    log_share = F.log("share")

    def reached(exponent: float) -> Column:
        """True where the exponent is small enough (entropy) or too small (repeats)."""
        weight = F.exp(log_share * exponent)
        if target_entropy is not None:
            entropy = F.log(F.sum(weight)) - exponent * F.sum(weight * log_share) / F.sum(weight)
            return entropy >= target_entropy
        return (F.max(log_share) - F.min(log_share)) * (1 - exponent) > F.log(F.lit(float(max_repeats)))

    low, high = 0.0, 1.0
    ends = shares.agg(reached(low).alias("low"), reached(high).alias("high")).first()
    if ends["low"] is None or ends["high"]:
        return 1.0
    if not ends["low"]:
        return 0.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / STEPS for i in range(1, STEPS)]
        got = shares.agg(*[reached(a).alias(f"a{i}") for i, a in enumerate(tried)]).first()
        passed = sum(bool(x) for x in got)
        low, high = ([low, *tried][passed], [*tried, high][passed])
    return low if target_entropy is not None else high


def mixed(
    docs: DataFrame,
    *,
    source: Column,
    keys: list[str],
    tokens: Column,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_repeats: float | None = None,
    seed: int = 29,
) -> DataFrame:
    """``document, block, place``: each document as often as the mixture uses it.

    ``document`` holds all input columns, so their names cannot clash. ``block`` numbers
    the passes over the source from 1; sorting a source by ``block, place`` gives its order
    in the stream. ``budget`` is the number of tokens in the stream. Without one it is the
    smallest that uses every document at least once, so that nothing is dropped.

    ``keys`` drive the permutation: rows equal in them stay together. ``tokens`` counts a
    row's tokens; rows of a source without any are used once in each block. A NULL source
    is a source of its own.
    """
    stratum = F.xxhash64(F.lit(seed), source)
    key = seeded_key(seed, *[F.col(k) for k in keys])
    size = F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("long")
    rows = materialize(docs.select(stratum.alias("_stratum"), key.alias("_key"), size.alias("_tokens")), "mix-rows")

    sources = materialize(rows.groupBy("_stratum").agg(F.sum("_tokens").alias("_size")), "mix-sources")
    counted = sources.where("_size > 0")
    total = counted.agg(F.sum("_size")).first()[0] or 1
    shares = counted.withColumn("share", F.col("_size") / total)
    exponent = temperature(shares, target_entropy=target_entropy, max_repeats=max_repeats)
    weight = F.exp(F.log("share") * exponent)
    norm, least = shares.agg(F.sum(weight), F.min(weight / F.col("share"))).first()
    # Passes over a source: its weight's part of the budget, divided by its own tokens.
    scale = 1.0 / least if budget is None and least else (budget or 0) / total / (norm or 1)
    passes = weight / F.col("share") * scale
    passes = F.when(F.abs(passes - F.round(passes)) < 1e-9, F.round(passes)).otherwise(passes)
    plan = shares.select(
        "_stratum",
        F.floor(passes).alias("_whole"),
        F.floor((passes - F.floor(passes)) * F.col("_size")).alias("_rest"),
    )
    cuts = last_block_cuts(rows, plan)
    plan = materialize(plan.join(cuts, "_stratum", "left").select("_stratum", "_whole", "_cut"), "mix-plan")

    out = docs.select(F.struct("*").alias("document"), stratum.alias("_stratum"), key.alias("_key"))
    out = join_small(out, plan, "_stratum", "left")
    used = F.coalesce(F.col("_whole"), F.lit(1)) + F.coalesce(F.col("_key") <= F.col("_cut"), F.lit(False)).cast("int")
    block = F.explode(F.when(used > 0, F.sequence(F.lit(1), used.cast("int"))))
    # The last block is cut in the order of the key itself; earlier ones get orders of their own.
    place = F.when(F.col("block") > F.coalesce("_whole", F.lit(0)), F.col("_key")).otherwise(
        seeded_key(seed, F.col("_key"), F.col("block"))
    )
    return out.select("document", "_key", "_whole", block.alias("block")).select("document", "block", place.alias("place"))


def last_block_cuts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``_stratum, _cut``: the largest key whose running token sum stays within ``_rest``.

    Running sums over a histogram of keys find the bin that the cut falls into; only that
    bin's rows are summed one by one. Sources whose first row is too long have no cut.
    """
    binned = rows.withColumn("_bin", F.shiftright("_key", KEY_BITS - BIN_BITS))
    running = Window.partitionBy("_stratum").orderBy("_bin")
    histogram = binned.groupBy("_stratum", "_bin").agg(F.sum("_tokens").alias("_n"), F.max("_key").alias("_last"))
    sums = join_small(histogram.withColumn("_sum", F.sum("_n").over(running)), plan.where("_rest > 0"), "_stratum")
    full = sums.where("_sum <= _rest").groupBy("_stratum").agg(F.max("_last").alias("_cut"))
    crossing = (
        sums.where("_sum > _rest")
        .groupBy("_stratum")
        .agg(F.min(F.struct("_bin", (F.col("_sum") - F.col("_n")).alias("_before"), "_rest")).alias("_c"))
        .select("_stratum", "_c.*")
    )
    by_key = Window.partitionBy("_stratum").orderBy("_key")
    inside = (
        join_small(binned, crossing, ["_stratum", "_bin"])
        .withColumn("_sum", F.col("_before") + F.sum("_tokens").over(by_key))
        .where("_sum <= _rest")
        .groupBy("_stratum")
        .agg(F.max("_key").alias("_cut"))
    )
    return full.unionByName(inside).groupBy("_stratum").agg(F.max("_cut").alias("_cut"))
