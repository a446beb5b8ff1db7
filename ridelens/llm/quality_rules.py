"""Learned decision lists: readable quality rules fitted to labelled documents.

Sequential covering learns one rule at a time. A rule is a conjunction of thresholds on
text statistics. It grows on two thirds of the labelled rows, adding the threshold with
the largest information gain, and is pruned on the last third. Rows that a rule covers
are removed before the next one is learned. The result is an ordered list that becomes a
single Spark ``CASE WHEN``.

Spark counts over all labelled rows; the driver sees one small histogram per step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.text import UPPER, WHITE_SPACE, let, whole_text, words
from ridelens.workspace import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Inputs of the rules, each from a ``text_statistics`` struct.
FEATURES = {
    "n_words": lambda s: s["n_words"].cast("double"),
    "chars_per_word": lambda s: s["word_chars"] / F.greatest(s["n_words"], F.lit(1)),
    "symbols_per_word": lambda s: s["n_symbols"] / F.greatest(s["n_words"], F.lit(1)),
    "duplicate_lines": lambda s: s["n_dup_lines"].cast("double"),
    "repeated_share": lambda s: s["n_repeat_words"] / F.greatest(s["n_words"], F.lit(1)),
    "distinct_share": lambda s: s["n_distinct_words"] / F.greatest(s["n_words"], F.lit(1)),
    "capital_share": lambda s: s["n_capitals"] / F.greatest(s["word_chars"], F.lit(1)),
    "exclamations_per_word": lambda s: s["n_exclamations"] / F.greatest(s["n_words"], F.lit(1)),
}


def n_chars_of(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def repeated_words(tokens: Column) -> Column:
    """Words lying in a five-word window that occurs at least twice, each counted once.

    Windows are compared by a 64-bit hash. Only texts with a repeated window sort their
    windows to find which ones repeat.
    """

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def repeated_starts(s: Column) -> Column:
        def repeats(x: Column, i: Column) -> Column:
            beside = [F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False)) for j in (i - 1, i + 1)]
            return beside[0] | beside[1]

        return F.array_sort(F.transform(F.filter(s, repeats), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0), lambda a, n: a + n)

    def count(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            let(placed, lambda s: let(repeated_starts(s), covered))
        )

    return let(tokens, lambda w: F.when(F.size(w) <= WINDOW, 0).otherwise(let(hashes(w), count)))


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text; all 0 for NULL or blank text."""
    text = whole_text(text)
    blank = "^[" + r"\x20\x09-\x0D" + "]*$"
    lines = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(blank))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
            n_chars_of(text, SYMBOLS).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
            n_chars_of(text, UPPER).cast("long").alias("n_capitals"),
            n_chars_of(text, "!").cast("long").alias("n_exclamations"),
        )

    return let(words(text), counts)


def base_failed(stats: Column) -> Column:
    """Under ten words, or over a fifth of the words in repeated windows."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` or, with ``below``, ``feature < threshold``."""

    feature: str
    threshold: float
    below: bool

    def __str__(self) -> str:
        return f"{self.feature} {'<' if self.below else '>='} {self.threshold:g}"

    def holds(self, stats: Column) -> Column:
        value = FEATURES[self.feature](stats)
        return value < self.threshold if self.below else value >= self.threshold


@dataclass
class DecisionList:
    """Ordered rejection rules; a document that none of them covers is kept."""

    rules: list[list[Condition]] = field(default_factory=list)

    def __str__(self) -> str:
        return "\n".join(f"reject if {' and '.join(map(str, rule))}" for rule in self.rules) or "keep all"

    def keeps(self, stats: Column) -> Column:
        """The verdict on a ``text_statistics`` struct, as ordered conditional expressions."""
        verdict = F.lit(True)
        for rule in reversed(self.rules):
            verdict = F.when(covers(rule, stats), False).otherwise(verdict)
        return verdict


def covers(rule: list[Condition], stats: Column) -> Column:
    covered = F.lit(True)
    for condition in rule:
        covered = covered & condition.holds(stats)
    return covered


def learn(
    labelled: DataFrame,
    *,
    stats: str = "stats",
    bad: str = "bad",
    key: str = "key",
    max_rules: int = 8,
    max_conditions: int = 3,
    n_thresholds: int = 64,
    min_precision: float = 0.9,
    min_rows: int = 5,
) -> DecisionList:
    """Fit a decision list to rows with a statistics struct, a label and a key.

    ``bad`` is true for documents to reject; rows with a NULL label are ignored. The key
    only decides which rows grow a rule and which prune it. A rule is accepted if at least
    ``min_precision`` of the held-out rows that it covers are bad, and it covers at least
    ``min_rows`` bad ones. Without bad rows, or with an empty table, the list is empty.
    """
    rows = materialize(
        labelled.where(F.col(bad).isNotNull()).select(
            F.col(stats).alias("stats"),
            F.col(bad).cast("boolean").alias("bad"),
            (F.pmod(F.xxhash64(F.lit("fold"), F.col(key)), F.lit(3)) == 0).alias("held"),
        ),
        "labelled-statistics",
    )
    thresholds = candidate_thresholds(rows, n_thresholds)
    learned = DecisionList()
    while thresholds and len(learned.rules) < max_rules:
        left = rows.where(learned.keeps(F.col("stats")))
        rule = prune(left.where("held"), grow(left.where("not held"), thresholds, max_conditions))
        if rule is None or rule[1] < min_rows or rule[1] < min_precision * (rule[1] + rule[2]):
            break
        learned.rules.append(rule[0])
    return learned


def candidate_thresholds(rows: DataFrame, n: int) -> dict[str, list[float]]:
    """Up to ``2 * n`` quantiles of each feature, from the bad rows and from all rows."""
    steps = F.array(*[F.lit((i + 0.5) / n) for i in range(n)])
    features = rows.select("bad", *[f(F.col("stats")).alias(name) for name, f in FEATURES.items()])
    found = features.agg(
        *[
            F.percentile_approx(F.when(side, F.col(name)), steps, 1000).alias(f"{name}_{k}")
            for name in FEATURES
            for k, side in enumerate((F.col("bad"), F.lit(True)))
        ]
    ).first()
    if found[f"{next(iter(FEATURES))}_0"] is None:
        return {}
    return {name: sorted({*found[f"{name}_0"], *found[f"{name}_1"]}) for name in FEATURES}


def grow(rows: DataFrame, thresholds: dict[str, list[float]], max_conditions: int) -> list[Condition]:
    """Add the condition with the largest information gain until no good row is covered."""
    rule: list[Condition] = []
    while len(rule) < max_conditions:
        found = best_condition(rows.where(covers(rule, F.col("stats"))), thresholds)
        if found is None:
            break
        condition, good = found
        rule.append(condition)
        if good == 0:
            break
    return rule


def best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition, int] | None:
    """The best single condition and the good rows it leaves, from one histogram per feature."""
    def bin_of(name: str) -> Column:
        """How many of the feature's thresholds the row reaches."""
        value = FEATURES[name](F.col("stats"))
        return F.size(F.filter(F.lit(thresholds[name]), lambda t: t <= value))

    bins = [F.struct(F.lit(name).alias("feature"), bin_of(name).alias("bin")) for name in FEATURES]
    counted = rows.select("bad", F.explode(F.array(*bins)).alias("b")).groupBy("b.feature", "b.bin")
    histogram: dict[str, dict[int, tuple[int, int]]] = {name: {} for name in FEATURES}
    for r in counted.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect():
        histogram[r["feature"]][r["bin"]] = (r["bad"], r["good"])
    bad, good = (sum(x[i] for x in histogram["n_words"].values()) for i in (0, 1))
    best: tuple[float, Condition, int] | None = None
    for name, cells in histogram.items():
        bad_below = good_below = 0
        for k, threshold in enumerate(thresholds[name]):
            bad_below += cells.get(k, (0, 0))[0]
            good_below += cells.get(k, (0, 0))[1]
            for below, p, n in ((True, bad_below, good_below), (False, bad - bad_below, good - good_below)):
                if p and (p, n) != (bad, good):
                    gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))
                    if gain > 0 and (best is None or gain > best[0]):
                        best = (gain, Condition(name, threshold, below), n)
    return best and best[1:]


def prune(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], int, int] | None:
    """The beginning of the rule that separates held-out rows best, with its bad and good rows."""
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    if not starts:
        return None
    sums = rows.agg(
        *[
            F.count_if(covers(start, F.col("stats")) & (F.col("bad") if side == 0 else ~F.col("bad")))
            for start in starts
            for side in (0, 1)
        ]
    ).first()
    scored = [(start, sums[2 * k], sums[2 * k + 1]) for k, start in enumerate(starts)]
    return max(scored, key=lambda x: (x[1] - x[2]) / max(1, x[1] + x[2]))
