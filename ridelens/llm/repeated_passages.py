"""Removal of long passages that an earlier document already holds.

A window is a fixed number of consecutive words. A word is removed when it lies in a window
whose words also stand, in the same order, in a document with a smaller id.

* Every window stands for the phrase of a few words in it that has the smallest hash, so two
  documents with a common window have a common phrase. Phrases found in two or more documents
  are confirmed as recurring; each block of documents sends a phrase once, however often it occurs.
* The recurring phrases of each block are compiled to an Aho-Corasick automaton of its own, which
  reads all texts of the block and locates every occurrence. The automata together hold what
  recurs anywhere, and each stays as small as its block.
* Windows whose phrase was located are compared exactly, over all blocks, by a 64-bit hash of
  their words: slices of the hash range find the smallest document id of each window.

In the automata a word is two of sixteen letters, drawn from its hash: few letters keep the
automaton's steps short. Words that share their letters only cause windows to be compared that differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.batches import IS_SPACE, runs
from ridelens.llm.lm_scores import packed, rows_of, unpacked
from ridelens.llm.text import whole_text
from ridelens.workspace import materialize

# Text of a block, and windows to compare per slice of the hash range.
BLOCK_BYTES = 6_000_000
SLICE_WINDOWS = 2_000_000
# Words hashed in one step, which bounds the memory for it.
HASHED_WORDS = 100_000

BASE = 0x9E3779B97F4A7C15
NO_HASH = np.uint64(2**64 - 1)
NO_ID = -(2**63)


# A random number for each byte value.
BYTES = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, from 1."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def stretch_hashes(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch ``numbers[start:end]``, from one running sum modulo 2^64."""
    sums = np.zeros(len(numbers) + 1, np.uint64)
    np.cumsum(numbers * powers(BASE, len(numbers)), out=sums[1:])
    # Multiplying by the inverse of a start's power makes equal stretches equal wherever they stand.
    mixed = (sums[ends] - sums[starts]) * powers(pow(BASE, -1, 2**64), len(numbers))[starts]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def word_hashes(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text, given as ``start, end`` in bytes."""
    hashes = np.empty(len(words), np.uint64)
    for k in range(0, len(words), HASHED_WORDS):
        some = words[k : k + HASHED_WORDS]
        first = some[0, 0]
        hashes[k : k + HASHED_WORDS] = stretch_hashes(BYTES[data[first : some[-1, 1]]], some[:, 0] - first, some[:, 1] - first)
    return hashes


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    starts = slice(0, max(0, len(words) - size + 1))
    return stretch_hashes(words, starts, slice(size, None)) if len(words) >= size else words[:0]


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size, lowest = 1, values
    while 2 * size <= width:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
    return np.minimum(lowest[: len(values) - width + 1], lowest[width - size :])


class Block:
    """The texts of one stored block with their words, phrases and windows."""

    def __init__(self, row: dict, window: int):
        self.window, self.phrase_words = window, max(1, window // 5)
        self.ids = np.array([NO_ID if i is None else i for i in row["ids"]], np.int64)
        self.data = np.frombuffer(pa.decompress(row["texts"], sum(row["lengths"]), codec="zstd", asbytes=True), np.uint8)
        self.byte_edges = np.concatenate([[0], np.cumsum(row["lengths"])]).astype(np.int64)
        # Every text ends with white space, so words and white space take turns.
        self.places = np.flatnonzero(np.diff(IS_SPACE[self.data], prepend=True)).reshape(-1, 2)
        self.edges = np.searchsorted(self.places[:, 0], self.byte_edges)
        self.words = word_hashes(self.data, self.places)
        self.text_of = np.repeat(np.arange(len(self.ids)), np.diff(self.edges))
        starts = np.arange(max(0, len(self.words) - window + 1))
        self.inside = self.edges[self.text_of[starts] + 1] - starts >= window

    def letters(self) -> str:
        """The block with two letters per word."""
        pairs = np.stack([self.words & np.uint64(15), self.words >> np.uint64(4) & np.uint64(15)], axis=1)
        return (pairs.astype(np.uint8) + ord("a")).tobytes().decode("ascii")

    def smallest_phrases(self, phrases: np.ndarray) -> np.ndarray:
        """The smallest phrase hash of every window."""
        return smallest(phrases, self.window - self.phrase_words + 1) if len(self.inside) else phrases[:0]

    def phrases(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each phrase that stands for a window, with the smallest and greatest id of its documents."""
        hashes = window_hashes(self.words, self.phrase_words)
        starts = np.flatnonzero(self.inside)
        chosen, texts = self.smallest_phrases(hashes)[starts], self.text_of[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (texts[1:] != texts[:-1])
        distinct, places = np.unique(chosen[new], return_inverse=True)
        ids = self.ids[texts[new]]
        low, high = np.full(len(distinct), 2**63 - 1), np.full(len(distinct), NO_ID)
        np.minimum.at(low, places, ids)
        np.maximum.at(high, places, ids)
        if not len(distinct):
            return [], low, high
        found = np.minimum(np.searchsorted(distinct, hashes), len(distinct) - 1)
        same = distinct[found] == hashes
        at = np.zeros(len(distinct), np.int64)
        at[found[same]] = np.flatnonzero(same)
        text = self.letters()
        return [text[2 * i : 2 * (i + self.phrase_words)] for i in at.tolist()], low, high

    def located(self, recurring: list[str]) -> np.ndarray:
        """Which windows hold their smallest phrase at a place where the automaton found a recurring one."""
        if not recurring or not len(self.inside):
            return np.zeros(len(self.inside), bool)
        automaton = ahocorasick.Automaton()
        for phrase in recurring:
            automaton.add_word(phrase, True)
        automaton.make_automaton()
        ends = np.fromiter((end for end, _ in automaton.iter(self.letters())), np.int64) + 1
        hashes = window_hashes(self.words, self.phrase_words)
        hits = np.full(len(hashes), NO_HASH)
        # An occurrence that starts within a word is none.
        at = ends[ends % 2 == 0] // 2 - self.phrase_words
        hits[at] = hashes[at]
        return self.inside & (self.smallest_phrases(hits) == self.smallest_phrases(hashes))

    def without(self, gone: np.ndarray) -> pa.Array:
        """The texts without the words marked in ``gone``, the others joined by single spaces."""
        data, kept = self.data.copy(), np.zeros(len(self.data) + 1, np.int8)
        data[self.places[:, 1]] = ord(" ")
        left = self.places[~gone]
        kept[left[:, 0]] += 1
        kept[left[:, 1] + 1] -= 1
        kept = np.cumsum(kept[:-1], dtype=np.int8).astype(bool)
        counts = np.searchsorted(left[:, 0], self.byte_edges)
        last = counts[1:][np.diff(counts) > 0] - 1
        kept[left[last, 1]] = False
        edges = np.concatenate([[0], np.cumsum(kept)])[self.byte_edges]
        texts = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data[kept])])
        return texts.cast(pa.string())

    def compared(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct hashes of the windows at ``starts``, in order, and each window's place among them."""
        return np.unique(window_hashes(self.words, self.window)[starts], return_inverse=True)


def flags(data: bytes, n: int) -> np.ndarray:
    """Places of the set bits of a packed array of ``n`` flags."""
    return np.flatnonzero(np.unpackbits(unpacked(data).astype(np.uint8))[:n])


def text_blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Blocks of neighbouring texts, each with a space at its end, compressed."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, data, edges in runs(batch.column(1), BLOCK_BYTES):
                data = np.insert(data, edges[1:], ord(" "))
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([name], pa.int64()),
                    "ids": pa.array([batch.column(0)[rows].to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([np.diff(edges) + 1], pa.list_(pa.int64())),
                    "texts": pa.array([pa.compress(data.tobytes(), codec="zstd", asbytes=True)], pa.binary()),
                })
                name += 1

    texts = docs.select(F.col(id_col).cast("long"), whole_text(F.col(text_col)).cast("binary"))
    return texts.mapInArrow(blocks, "block long, ids array<long>, lengths array<long>, texts binary")


def recurring_phrases(blocks: DataFrame, window: int) -> DataFrame:
    """``block, phrases``: the block's phrases that stand in two or more documents anywhere."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            phrases, low, high = Block(row, window).phrases()
            blocks_of = pa.array([row["block"]] * len(phrases), pa.int64())
            columns = [blocks_of, pa.array(phrases, pa.string()), pa.array(low), pa.array(high)]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "phrase", "low", "high"])

    # A phrase has one row per block at most, so a window over it stays small.
    phrases = blocks.mapInArrow(found, "block long, phrase string, low long, high long")
    same = Window.partitionBy("phrase")
    spread = phrases.select("block", "phrase", F.min("low").over(same).alias("low"), F.max("high").over(same).alias("high"))
    return spread.where("low < high").groupBy("block").agg(F.collect_list("phrase").alias("phrases"))


def located_windows(blocks: DataFrame, phrases: DataFrame, window: int) -> DataFrame:
    """Blocks with ``windows``, flags of the windows to compare, and their number ``n_windows``."""

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            found = Block(row, window).located(row["phrases"])
            row |= {"windows": packed(np.packbits(found)), "n_windows": int(found.sum())}
            yield pa.RecordBatch.from_pylist([row], schema)

    fields = [("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("texts", pa.binary())]
    schema = pa.schema([*fields, ("windows", pa.binary()), ("n_windows", pa.int64())])
    return blocks.join(phrases, "block", "left").mapInArrow(
        located, "block long, ids array<long>, lengths array<long>, texts binary, windows binary, n_windows long"
    )


def first_documents(located: DataFrame, n_slices: int, window: int) -> DataFrame:
    """``block, firsts``: the smallest id over all blocks for each distinct window that the block compares."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(k << 64) // n_slices for k in range(n_slices)], np.uint64)
        for row in rows_of(batches):
            block = Block(row, window)
            starts = flags(row["windows"], len(block.inside))
            keys, places = block.compared(starts)
            low = np.full(len(keys), 2**63 - 1)
            np.minimum.at(low, places, block.ids[block.text_of[starts]])
            cuts = [*np.searchsorted(keys, edges), len(keys)]
            filled = [k for k in range(n_slices) if cuts[k] < cuts[k + 1]]
            pieces = [slice(cuts[k], cuts[k + 1]) for k in filled]
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array(filled, pa.int32()),
                "block": pa.array([row["block"]] * len(filled), pa.int64()),
                "keys": pa.array([packed(np.diff(keys[s], prepend=np.uint64(0))) for s in pieces], pa.binary()),
                "low": pa.array([packed(low[s].view(np.uint64)) for s in pieces], pa.binary()),
            })

    def lowest(table: pa.Table) -> pa.Table:
        lists = [np.cumsum(unpacked(x), dtype=np.uint64) for x in table["keys"].to_pylist()]
        keys, places = np.unique(np.concatenate(lists), return_inverse=True)
        places = np.split(places, np.cumsum([len(x) for x in lists])[:-1])
        low = np.full(len(keys), 2**63 - 1)
        for at, ids in zip(places, table["low"].to_pylist(), strict=True):
            # A block asks for each window once.
            low[at] = np.minimum(low[at], unpacked(ids).view(np.int64))
        found = pa.array([packed(low[at].view(np.uint64)) for at in places], pa.binary())
        return pa.table({"block": table["block"], "slice": table["slice"], "firsts": found})

    questions = located.where("n_windows > 0").mapInArrow(asked, "slice int, block long, keys binary, low binary")
    answers = questions.groupBy("slice").applyInArrow(lowest, "block long, slice int, firsts binary")
    return answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("slice", "firsts")))["firsts"].alias("firsts"))


def without_repeated_passages(docs: DataFrame, *, id_col: str, text_col: str, window: int = 50) -> DataFrame:
    """``<id_col>, n_words, removed, kept``: what is left of each text.

    ``removed`` lists the removed stretches by their first and last word, counted from 0;
    ``kept`` holds the other words, joined by single spaces. Ids are whole numbers; NULL counts
    as the smallest. Rows with equal ids do not remove each other's words, and neither do
    passages repeated within one text. NULL and blank texts have no words.
    """
    blocks = materialize(text_blocks(docs, id_col, text_col), "text-blocks")
    located = materialize(located_windows(blocks, recurring_phrases(blocks, window), window), "located-passages")
    n_windows = located.agg(F.coalesce(F.sum("n_windows"), F.lit(0))).first()[0]
    firsts = first_documents(located, 1 + n_windows // SLICE_WINDOWS, window)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block = Block(row, window)
            covered = np.zeros(len(block.words) + 1, np.int64)
            if row["firsts"]:
                starts = flags(row["windows"], len(block.inside))
                first = np.concatenate([unpacked(x) for x in row["firsts"]]).view(np.int64)[block.compared(starts)[1]]
                repeated = starts[first < block.ids[block.text_of[starts]]]
                np.add.at(covered, repeated, 1)
                np.add.at(covered, repeated + window, -1)
            gone = np.cumsum(covered)[:-1] > 0
            removed = []
            for a, b in zip(block.edges[:-1], block.edges[1:], strict=True):
                turns = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).reshape(-1, 2)
                removed.append([{"first": x, "last": y - 1} for x, y in turns.tolist()])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["ids"], pa.int64()),
                    pa.array(np.diff(block.edges)),
                    pa.array(removed, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                    block.without(gone),
                ],
                names=["id", "n_words", "removed", "kept"],
            )

    joined = located.drop("n_windows").join(firsts, "block", "left")
    cleaned_rows = joined.mapInArrow(cleaned, "id long, n_words long, removed array<struct<first:long,last:long>>, kept string")
    return cleaned_rows.withColumnRenamed("id", id_col)
