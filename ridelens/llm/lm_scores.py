"""Language-model scores by deleted interpolation.

A word's probability after the previous word mixes maximum-likelihood estimates of order
two, one and zero, made from exact counts of word pairs and single words. The mixture
weights depend on how often the previous word was seen; expectation-maximisation learns
them on counts deleted from the estimates, those of a held part of the training texts.

The counts grow with the corpus, so no task holds them all. Texts are packed into blocks.
Each block sends its distinct words and pairs with their own counts, in slices of the hash
range; each slice adds up the counts of all blocks and sends every block the totals of what
it asked for. A common pair thus costs one entry per block, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.text import ascii_lower, words
from ridelens.workspace import materialize

# Tokens after which a block is closed, and tokens of the corpus per slice of the hash range.
BLOCK_TOKENS = 1_500_000
SLICE_TOKENS = 1_000_000

# Keys of words and pairs; at ten billion different ones, fewer than one in a million meets another.
KEY_BITS = 56

EM_ROUNDS = 30
HELD_PART = 8

# Learning adds up tokens whose estimates are alike: this many steps per factor of two.
STEPS = 4
NEVER = 1000


def token_hashes(text: Column, end: int = -1) -> Column:
    """A 64-bit hash per word in lower case (A-Z), then ``end`` for the end of the text."""
    return F.concat(F.transform(words(ascii_lower(text)), lambda w: F.xxhash64(w)), F.array(F.lit(end).cast("long")))


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 in compressed form: all lowest bytes, then all second ones, and so on."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    used = 8
    while used > 1 and not planes[used - 1].any():
        used -= 1
    data = planes[:used].tobytes()
    return bytes([used]) + len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    used, size = data[0], int.from_bytes(data[1:9], "little")
    planes = np.zeros((size // used, 8), np.uint8)
    if size:
        planes[:, :used] = np.frombuffer(pa.decompress(data[9:], size, codec="zstd", asbytes=True), np.uint8).reshape(used, -1).T
    return planes.view("<u8").ravel()


def previous(tokens: np.ndarray, ends: np.ndarray, start: int) -> np.ndarray:
    """What stands before each token; ``start`` at the beginning of a text."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.concatenate([[0], ends[:-1]]).astype(np.int64)] = start
    return before


def word_keys(hashes: np.ndarray) -> np.ndarray:
    """Words have even keys."""
    return hashes >> np.uint64(64 - KEY_BITS) & ~np.uint64(1)


def pair_keys(before: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Word pairs have odd keys, which depend on the order of the two."""
    mixed = before * np.uint64(0x9E3779B97F4A7C15) + hashes
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))) >> np.uint64(64 - KEY_BITS) | np.uint64(1)


END = np.uint64(2**64 - 1)


def block_keys(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct keys in order, the places of its words and of each token's pair, and its tokens."""
    vocabulary, tokens = unpacked(row["vocabulary"]), unpacked(row["tokens"]).view(np.int64)
    hashes = vocabulary[tokens]
    pairs = pair_keys(previous(hashes, np.cumsum(row["lengths"]), END), hashes)
    keys, places = np.unique(np.concatenate([word_keys(vocabulary), pairs]), return_inverse=True)
    return keys, places[: len(vocabulary)], places[len(vocabulary) :], tokens


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def text_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of texts from a table ``id, part, tokens``; tokens are places in the block's vocabulary."""
    id_type = texts.schema["id"].dataType

    def made(name: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        lists = table["tokens"].combine_chunks()
        hashes = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        vocabulary, tokens, times = np.unique(hashes, return_inverse=True, return_counts=True)
        # The most frequent word first, so that most tokens are small numbers.
        order = np.argsort(-times, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        part = table["part"].to_numpy()
        learned = [int(lengths[part == p].sum()) for p in (1, 2)]
        one = {"block": [name], "kept_tokens": [learned[0]], "held_tokens": [learned[1]], "n_tokens": [len(tokens)]}
        arrays = {k: pa.array(v, pa.int64()) for k, v in one.items()}
        for k, v in (("ids", table["id"].combine_chunks()), ("parts", pa.array(part, pa.int32())), ("lengths", pa.array(lengths))):
            arrays[k] = pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
        arrays |= {"vocabulary": pa.array([packed(vocabulary[order])]), "tokens": pa.array([packed(rank[tokens])])}
        return pa.RecordBatch.from_pydict(arrays)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                waiting.append(batch.slice(at, 100))
                size += len(waiting[-1].column("tokens").flatten())
                if size >= BLOCK_TOKENS:
                    yield made(name, waiting)
                    name, waiting, size = name + 1, [], 0
        if waiting:
            yield made(name, waiting)

    return texts.mapInArrow(
        blocks,
        f"block long, kept_tokens long, held_tokens long, n_tokens long, ids array<{id_type.simpleString()}>, "
        "parts array<int>, lengths array<long>, vocabulary binary, tokens binary",
    )


def totals(blocks: DataFrame, n_slices: int) -> DataFrame:
    """``block, slice, kept, held, types``: counts in all training texts of the keys of each block.

    The sum of ``types`` is the number of different words in training.
    """

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(k << KEY_BITS) // n_slices for k in range(n_slices)], np.uint64)
        for row in rows_of(batches):
            keys, words_at, pairs_at, tokens = block_keys(row)
            part = np.repeat(row["parts"], row["lengths"])
            counts = [
                np.bincount(pairs_at[part == p], minlength=len(keys)) + np.bincount(words_at[tokens[part == p]], minlength=len(keys))
                for p in (1, 2)
            ]
            cuts = [*np.searchsorted(keys, edges), len(keys)]
            filled = [k for k in range(n_slices) if cuts[k] < cuts[k + 1]]
            pieces = [slice(cuts[k], cuts[k + 1]) for k in filled]
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array(filled, pa.int32()),
                "block": pa.array([row["block"]] * len(filled), pa.int64()),
                "keys": pa.array([packed(np.diff(keys[s], prepend=np.uint64(0))) for s in pieces], pa.binary()),
                "kept": pa.array([packed(counts[0][s]) for s in pieces], pa.binary()),
                "held": pa.array([packed(counts[1][s]) for s in pieces], pa.binary()),
            })

    def added(table: pa.Table) -> pa.Table:
        asked_keys = [np.cumsum(unpacked(x), dtype=np.uint64) for x in table["keys"].to_pylist()]
        keys, places = np.unique(np.concatenate(asked_keys), return_inverse=True)
        cuts = np.cumsum([len(x) for x in asked_keys])[:-1]
        sums = {}
        for name in ("kept", "held"):
            sums[name] = np.zeros(len(keys), np.int64)
            for at, x in zip(np.split(places, cuts), table[name].to_pylist(), strict=True):
                # A block asks for each key once.
                sums[name][at] += unpacked(x).view(np.int64)
        types = int(((keys & np.uint64(1) == 0) & (sums["kept"] + sums["held"] > 0)).sum())
        return pa.table({
            "block": table["block"],
            "slice": table["slice"],
            **{name: pa.array([packed(n[at]) for at in np.split(places, cuts)], pa.binary()) for name, n in sums.items()},
            "types": pa.array([types] + [0] * (table.num_rows - 1), pa.int64()),
        })

    requests = blocks.select("block", "parts", "lengths", "vocabulary", "tokens").mapInArrow(
        asked, "slice int, block long, keys binary, kept binary, held binary"
    )
    return requests.groupBy("slice").applyInArrow(added, "block long, slice int, kept binary, held binary, types long")


def estimates(pair: np.ndarray, before: np.ndarray, single: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood probabilities of order two and one; after an unseen word both are the same."""
    one = single / max(1, tokens)
    return np.where(before > 0, pair / np.maximum(before, 1), one), one


def buckets(before: np.ndarray) -> np.ndarray:
    """A previous word's bucket: the number of binary digits of its count."""
    return np.frexp(before.astype(float))[1]


def alike(pair: np.ndarray, before: np.ndarray, single: np.ndarray, tokens: int) -> list[dict]:
    """Tokens counted by bucket and by both estimates in small steps, with the sums of their logarithms."""
    orders = estimates(pair, before, single, tokens)
    logs = [np.log2(p, out=np.zeros(len(p)), where=p > 0) for p in orders]
    steps = [np.where(p > 0, np.rint(-STEPS * log), NEVER - 1).astype(np.int64) for p, log in zip(orders, logs, strict=True)]
    cells, places = np.unique((buckets(before) * NEVER + steps[0]) * NEVER + steps[1], return_inverse=True)
    sums = [np.bincount(places, weights, len(cells)) for weights in (None, *logs)]
    return [{"cell": int(c), "n": int(n), "two": float(a), "one": float(b)} for c, n, a, b in zip(cells, *sums, strict=True)]


def counted(blocks: DataFrame, found: DataFrame, kept_tokens: int) -> DataFrame:
    """Blocks with the counts of their words and pairs, and their held tokens summed by ``alike``."""
    answers = found.groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("slice", "kept", "held"))).alias("answers"), F.sum("types").alias("types")
    )
    joined = blocks.select("block", "ids", "parts", "lengths", "vocabulary", "tokens").join(answers, "block")
    id_type = blocks.schema["ids"].dataType.simpleString()
    schema = (
        f"ids {id_type}, parts array<int>, lengths array<long>, tokens binary, singles binary, pairs binary, "
        "types long, alike array<struct<cell:long,n:long,two:double,one:double>>"
    )

    def with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                row = one.drop_columns(["ids"]).to_pylist()[0]
                _, words_at, pairs_at, tokens = block_keys(row)
                kept, held = (np.concatenate([unpacked(a[k]) for a in row["answers"]]).view(np.int64) for k in ("kept", "held"))
                # The end of the text before stands for the start of the next.
                end = int(tokens[row["lengths"][0] - 1])
                deleted = np.repeat(row["parts"], row["lengths"]) == 2
                singles = kept[words_at]
                before = singles[previous(tokens, np.cumsum(row["lengths"]), end)[deleted]]
                cells = alike(kept[pairs_at[deleted]], before, singles[tokens[deleted]], kept_tokens)
                every = kept + held
                yield pa.RecordBatch.from_arrays(
                    [
                        *[one.column(c) for c in ("ids", "parts", "lengths", "tokens")],
                        pa.array([packed(every[words_at])], pa.binary()),
                        pa.array([packed(every[pairs_at])], pa.binary()),
                        one.column("types"),
                        pa.array([cells], pa.list_(pa.struct({"cell": pa.int64(), "n": pa.int64(), "two": pa.float64(), "one": pa.float64()}))),
                    ],
                    names=["ids", "parts", "lengths", "tokens", "singles", "pairs", "types", "alike"],
                )

    return joined.mapInArrow(with_counts, schema)


def learned_weights(cells: DataFrame, types: int) -> np.ndarray:
    """Weights of order two, one and zero per bucket, from a table ``cell, n, two, one``."""
    # The number of cells is bounded by the steps, not by the corpus.
    sums = cells.groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("n", "two", "one")]).toPandas()
    cell, n = sums["cell"].to_numpy(np.int64), sums["n"].to_numpy(float)
    bucket, two, one = cell // NEVER**2, cell // NEVER % NEVER, cell % NEVER
    orders = [np.where(step < NEVER - 1, 2.0 ** (sums[c].to_numpy(float) / n), 0.0) for c, step in (("two", two), ("one", one))]
    orders.append(np.full(len(n), 1 / (types + 1)))
    weights = np.full((65, 3), 1 / 3)
    for _ in range(EM_ROUNDS):
        shares = [weights[bucket, k] * p for k, p in enumerate(orders)]
        total = sum(shares)
        summed = np.stack([np.bincount(bucket, n * s / total, minlength=65) for s in shares], axis=1)
        # One observation of each order keeps every weight above zero.
        weights = (summed + 1) / (summed + 1).sum(axis=1, keepdims=True)
    return weights


def scored(docs: DataFrame, *, id_col: str, text_col: str, training: Column) -> DataFrame:
    """Scores of every text by a model of the texts for which ``training`` is true.

    Returns ``<id_col>, training, n_tokens, n_known, train_tokens, base_score, score``. The
    end of a text counts as a token, so empty and NULL texts have one. ``n_known`` counts
    tokens seen in training, ``base_score`` is the add-one unigram score, ``score`` the
    model's; both are log10 probabilities. Repeated rows are scored each; without training
    texts every word is unseen.
    """
    held = F.pmod(F.xxhash64(F.lit("held"), F.col(id_col)), F.lit(HELD_PART)) == 0
    # Parts: 0 is not learned from, 1 gives the estimates, 2 the weights.
    part = F.when(~F.coalesce(training, F.lit(False)), 0).when(held, 2).otherwise(1)
    texts = docs.select(F.col(id_col).alias("id"), part.alias("part"), token_hashes(F.col(text_col)).alias("tokens"))
    blocks = materialize(text_blocks(texts), "text-blocks")
    sizes = blocks.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "kept_tokens", "held_tokens")]).first()
    n_slices, kept_tokens, tokens = 1 + sizes[0] // SLICE_TOKENS, sizes[1], sizes[1] + sizes[2]
    found = materialize(counted(blocks, totals(blocks, n_slices), kept_tokens), "counted-blocks")
    types = found.agg(F.coalesce(F.sum("types"), F.lit(0))).first()[0]
    weights = learned_weights(found.select(F.inline("alike")), types)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                row = one.drop_columns(["ids"]).to_pylist()[0]
                places, lengths = unpacked(row["tokens"]).view(np.int64), np.array(row["lengths"])
                single = unpacked(row["singles"]).view(np.int64)[places]
                ends = np.cumsum(lengths)
                before = previous(single, ends, single[ends[0] - 1])
                orders = [*estimates(unpacked(row["pairs"]).view(np.int64), before, single, tokens), 1 / (types + 1)]
                mixture = weights[buckets(before)]
                model = np.log10(sum(mixture[:, k] * p for k, p in enumerate(orders)))
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        one.column("ids").flatten(),
                        pa.array(np.array(row["parts"]) > 0),
                        pa.array(lengths),
                        pa.array(np.add.reduceat((single > 0).astype(np.int64), starts)),
                        pa.array(np.full(len(lengths), tokens, np.int64)),
                        pa.array(np.add.reduceat(np.log10(single + 1), starts) - lengths * np.log10(tokens + types + 1)),
                        pa.array(np.add.reduceat(model, starts)),
                    ],
                    names=["id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    id_type = texts.schema["id"].dataType.simpleString()
    return found.select("ids", "parts", "lengths", "tokens", "singles", "pairs").mapInArrow(
        score, "id " + id_type + ", training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("id", id_col)
