"""Document operators against brute force on small made-up texts, odd rows included."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridelens.llm import byte_bpe, fingerprints, jaccard_join, licenses, lm_scores, mixing, quality_rules, sharding, token_counts

SCHEMA = "doc_id bigint, text string, source string, size string, _stratum int"


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: normal, NULL, empty, blank, repeated, very long.
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["The", "café", "x,", "end."]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(1, 90))) for _ in range(120)]
    texts += [t + " w1" for t in texts[:30]] + texts[:20] + [None, "", " \n\t ", "a b", "A B", "w1 " * 30_000]
    return [(i, t, [None, "a", "b", "b", "b"][i % 5], "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def lower_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("many, missed", [(jaccard_join.MANY_PARTNERS, jaccard_join.MISSED), (0, 0)])
def test_components_equal_brute_force(docs, rows, monkeypatch, many, missed):
    # Without any star rounds, every link has to come from the comparison inside split leaves.
    monkeypatch.setattr(jaccard_join, "MANY_PARTNERS", many)
    monkeypatch.setattr(jaccard_join, "STAR_ROUNDS", 2 if many else 0)
    sets = {}
    for i, text, *_ in rows:
        w = lower_words(text)
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = jaccard_join.linked_components(docs, n=3, percent=90, missed=missed).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), find(i)) for i in sets}


def test_shards_are_gapless_and_proportional(docs, rows):
    got = sharding.interleaved_shards(docs, 8, keys=["doc_id"], stratum=F.col("source"), rows_per_bin=10).collect()
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in rows]
    for shard in range(8):
        mine = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))
        assert abs(len(mine) - len(rows) / 8) < 1
        sources = Counter(rows[r["doc_id"]][2] for r in mine)
        for source, n in Counter(r[2] for r in rows).items():
            assert abs(sources[source] - n / 8) <= 1


def test_mixture_uses_every_document_and_keeps_the_limit(docs, rows):
    got = mixing.mixed(docs, source=F.col("source"), keys=["doc_id"], tokens=F.lit(10), max_repeats=2.0)
    used = Counter(r[0] for r in got.select("document.doc_id").collect())
    assert set(used) == {r[0] for r in rows} and max(used.values()) == 2
    sizes, uses = Counter(r[2] for r in rows), Counter()
    for i, n in used.items():
        uses[rows[i][2]] += n
    assert uses["b"] == sizes["b"] and uses["a"] >= 2 * sizes["a"] - 1
    assert got.select("document.*").columns == docs.columns


def test_temperature_reaches_an_entropy(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    assert mixing.temperature(shares, target_entropy=0.1) == 1.0
    assert mixing.temperature(shares, target_entropy=2.0) == 0.0
    assert 0.3 < mixing.temperature(shares, target_entropy=1.0) < 0.8


def test_text_statistics_equal_brute_force(docs, rows):
    got = docs.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    for r in got.collect():
        text = rows[r["doc_id"]][1] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    failed = docs.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s"))
    for i, fails, n, repeats in failed.select("doc_id", quality_rules.base_failed(F.col("s")), "s.n_words", "s.n_repeat_words").collect():
        assert fails == (n < 10 or 100 * repeats > 20 * n), i


def test_rules_separate_held_out_rows(spark):
    # Made-up documents: bad ones are full of symbols.
    texts = [(i, ("word% " if i % 4 == 0 else "word ") * (20 + i % 9)) for i in range(400)]
    stats = spark.createDataFrame(texts, "key int, text string").select(
        "key", quality_rules.text_statistics(F.col("text")).alias("stats"), (F.col("key") % 4 == 0).alias("bad")
    )
    rules = quality_rules.learn(stats.where("key < 300"))
    held_out = stats.where("key >= 300")
    assert held_out.where(rules.keeps(F.col("stats")) == F.col("bad")).count() == 0
    assert quality_rules.learn(stats.where("false")).rules == []


def test_license_places_and_suppression(spark):
    texts = ["MIT License. mit license", "Distributed under the GNU General Public License version 2", "the license", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(licenses.scan(F.col("t")).alias("s"))
    found = [r["s"] for r in df.collect()]
    assert [[(p["first"], p["label"]) for p in s["phrases"]] for s in found] == [[(0, "mit"), (2, "mit")], [(4, "gpl")], [], [], []]
    assert [(d["first"], d["last"], d["label"]) for d in found[1]["detections"]] == [(0, 8, "gpl")]
    assert [s["n_words"] for s in found] == [4, 9, 2, 0, 0]


def longest_match(parts):
    """A text that a parsed pattern matches, with every optional word and the longest names."""
    text = ""
    for kind, value in parts:
        name = str(kind)
        if name == "LITERAL":
            text += chr(value)
        elif name == "IN":
            text += {"LITERAL": lambda v: chr(v), "RANGE": lambda v: chr(v[1]), "CATEGORY": lambda v: "x"}[str(value[0][0])](value[0][1])
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            text += longest_match(value[2]) * min(int(value[1]), 9)
        elif name == "SUBPATTERN":
            text += longest_match(value[3])
        elif name == "BRANCH":
            text += max(map(longest_match, value[1]), key=lambda t: t.count(" "))
    return text


def test_every_rule_matches_its_longest_form(spark):
    rules = [(longest_match(re._parser.parse(pattern)), priority) for _, _, pattern, priority, _ in licenses.rules()]
    texts = [(f"before {text} after", text.count(" ") + 1, priority) for text, priority in rules]
    df = spark.createDataFrame(texts, "t string, n int, priority int").repartition(8)
    for text, n, priority, found in df.select("t", "n", "priority", licenses.scan(F.col("t"))["detections"]).collect():
        assert any(d["first"] <= 1 and d["last"] >= n and d["priority"] >= priority for d in found), text


def test_phrase_places_equal_brute_force(spark):
    draw = random.Random(3)
    pieces = ["mit", "MIT", "license", "License", "apache", "general", "public", "é", "x_y"]
    texts = ["".join(draw.choice(pieces) + draw.choice([" ", "-", "\n", ", "]) for _ in range(draw.randrange(40))) for _ in range(80)]
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for text, found in spark.createDataFrame([(t,) for t in texts], "t string").select("t", licenses.scan(F.col("t"))).collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        want = sorted((i, label) for i in range(len(w)) for phrase, label in phrases.items() if tuple(w[i : i + len(phrase)]) == phrase)
        assert found["n_words"] == len(w) and [tuple(p) for p in found["phrases"]] == want


def test_license_statements_that_do_not_say_license(spark):
    texts = {
        "Copyright 2020. All rights reserved.": "all-rights-reserved",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Redistribution and use in source and binary forms, with or without modification": "bsd",
        "This is under GPLv3.": "gpl",
        "uses LGPLv2.1 parts": "lgpl",
        "and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "provided 'as-is', without any express or implied warranty": "zlib",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "They reserved a table and implied more.": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", licenses.scan(F.col("t")).alias("s"))
    assert {r["t"]: [d["label"] for d in r["s"]["detections"]] for r in df.collect()} == {t: [x] if x else [] for t, x in texts.items()}


def test_fingerprints_ignore_order_and_follow_edits(spark):
    texts = ["one a.\ntwo b.\nthree c.", "three c.\none a.\ntwo b.", "one a.\ntwo b.", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", fingerprints.fingerprint(F.col("t")).alias("f"))
    a, b, c, empty, null = [r["f"]["paragraphs"] for r in df.orderBy("i").collect()]
    assert a == b != c and empty == null
    line = F.array(F.lit("three c."))
    both = df.select(
        fingerprints.added(F.col("f.paragraphs"), line).alias("more"), fingerprints.removed(F.col("f.paragraphs"), line).alias("less"), "i"
    ).orderBy("i").collect()
    assert both[2]["more"] == a and both[0]["less"] == c


def test_fingerprint_vectors_equal_a_plain_sum(spark):
    texts = ["one\ntwo\ntwo", "", "é\n\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", fingerprints.fingerprint(F.col("t"))["paragraphs"])
    for text, vector in df.collect():
        want = []
        for seed in range(1, fingerprints.HASHES + 1):
            start = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), seed=42)
            hashes = [xxhash.xxh64_intdigest(line.encode(), seed=start) for line in text.split("\n")]
            want += [sum(h & 0xFFFFFFFF for h in hashes) % 2**32, sum(h >> 32 for h in hashes) % 2**32]
        assert vector == want


def test_likeness_tells_half_shared_from_unrelated_texts(spark):
    # Made-up texts without marks: one line of words, Chinese without spaces, an unbroken run, a table of bars.
    draw = random.Random(8)

    def made(kind):
        if kind == "bars":
            return " ".join(f"{draw.randrange(10**6)}" for _ in range(300)) + " |" * 400
        letters = [chr(0x4E00 + i) for i in range(3000)] if kind == "chinese" else "abcdefghijklmnopqrtuvwxyz0123456789"
        if kind == "words":
            return " ".join("".join(draw.choices(letters, k=5)) for _ in range(400))
        return "".join(draw.choices(letters, k=2400))

    rows = []
    for kind in ("words", "chinese", "run", "bars"):
        own, other = made(kind), made(kind)
        rows.append((kind, own, own[: len(own) // 2] + other[: len(other) // 2], other))
    prints = [fingerprints.fingerprint(F.col(c)).alias(c) for c in ("own", "edited", "other")]
    df = spark.createDataFrame(rows, "kind string, own string, edited string, other string").select("kind", *prints)
    pairs = [fingerprints.likeness(F.col("own"), F.col(c)) for c in ("own", "edited", "other")]
    for kind, same, half, unrelated in df.select("kind", *pairs).collect():
        assert same == 1 and half > 0.2 and unrelated < 0.1, kind


def test_scores_use_only_training_texts(docs, rows):
    got = lm_scores.scored(docs, id_col="doc_id", text_col="text", training=F.col("doc_id") % 3 != 0).collect()
    counts = Counter(w for i, t, *_ in rows if i % 3 for w in [*lower_words(t), None])
    assert len(got) == len(rows)
    for r in got:
        tokens = [*lower_words(rows[r["doc_id"]][1]), None]
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert r["train_tokens"] == sum(counts.values()) and r["score"] < 0
        base = sum(math.log10((counts[w] + 1) / (sum(counts.values()) + len(counts) + 1)) for w in tokens)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
    held = [r for r in got if r["doc_id"] % 3 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_scores_know_what_follows_a_rare_word(spark, monkeypatch):
    # Made-up texts: 6,000 words, each always followed by the same one.
    texts = [(i, " ".join(f"w{(i * 37 + k) % 6000}" for k in range(60))) for i in range(1200)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)

    def scores():
        got = lm_scores.scored(docs, id_col="doc_id", text_col="text", training=F.col("doc_id") % 7 != 2)
        return {r["doc_id"]: r["score"] for r in got.collect()}

    whole = scores()
    held = [score / 61 for i, score in whole.items() if i % 7 == 2]
    assert sum(held) / len(held) > -0.3
    monkeypatch.setattr(lm_scores, "SLICE_TOKENS", 5_000)
    assert scores() == pytest.approx(whole)


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_long_texts_keep_runs_of_marks_together(name):
    # Made-up texts of letters, digits and marks of many scripts, which some ranks merge.
    tree = byte_bpe.ByteBpe(byte_bpe.rank_file(name=name), leaf_chars=16)
    draw = random.Random(5)
    for _ in range(600):
        text = "".join(draw.choices(["・", "・・・", "ア", "×", "a", "7", "²", "҂", "。", "!", "'s", " ", "_", "゛"], k=draw.randrange(150)))
        assert tree.encode(text) == tree.library.encode_ordinary(text)


PIECES = ["a", "B", "é", " ", "  ", "\n", "'s", "'", "1", "23", ",", "...", "的", "。", "<|endoftext|>", "the", "\x1c", "\xa0", "́", "🙂", "'re"]


def test_tokenizers_agree_with_their_libraries_on_any_cut():
    draw = random.Random(3)
    folder = os.environ["TOKENIZER_DIR"]
    tree = byte_bpe.ByteBpe(byte_bpe.rank_file(folder), leaf_chars=16)
    spliced = token_counts.TokenCounter(token_counts.tokenizer_file(folder), chunk_chars=40, overlap_chars=8)
    for _ in range(600):
        text = "".join(draw.choices(PIECES, k=draw.randrange(200)))
        ids = tree.library.encode_ordinary(text)
        assert tree.encode(text) == ids
        assert tree.decode(byte_bpe.np.array(ids, dtype="<u4")) == text.encode()
        assert spliced.count(text) == len(spliced.tokenizer.encode(text, add_special_tokens=False).ids)


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    assert jaccard_join.linked_components(none).count() == 0
    assert sharding.interleaved_shards(none, 8, keys=["doc_id"], stratum=F.col("source")).count() == 0
    assert mixing.mixed(none, source=F.col("source"), keys=["doc_id"], tokens=F.lit(1), max_repeats=2.0).count() == 0
    assert lm_scores.scored(none, id_col="doc_id", text_col="text", training=F.lit(True)).count() == 0


def test_crc_split_is_the_documented_one(spark):
    got = spark.range(5).select(F.crc32(F.col("id").cast("string").cast("binary"))).collect()
    assert [r[0] for r in got] == [zlib.crc32(str(i).encode()) for i in range(5)]


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_linked_at_the_limit_share_a_leaf(percent):
    random, tree = np.random.default_rng(percent), jaccard_join.LeafIndex(percent)
    for size in [1, 7, 40, 150, 260, 300, 500, 1_000, 5_000, 40_000]:
        for _ in range(20):
            # Two made-up sets of equal size with the smallest allowed intersection.
            shared = -(-2 * percent * size // (100 + percent))
            one, other = random.integers(0, 2**63, (2, size), dtype=np.uint64)
            other[:shared] = one[:shared]
            leaves = [tree.leaves(np.unique(s)) for s in (one, other)]
            assert np.intersect1d(*leaves).size


@pytest.mark.parametrize("percent", [80, 90])
def test_unrelated_sets_share_no_leaf(percent):
    random, tree = np.random.default_rng(percent), jaccard_join.LeafIndex(percent)
    for size in [40, 100, 150, 210, 260]:
        # Made-up sets without a common member.
        leaves = np.concatenate([np.unique(tree.leaves(s)) for s in random.integers(0, 2**63, (300, size), dtype=np.uint64)])
        assert len(np.unique(leaves)) > 0.99 * len(leaves)


def test_near_copies_are_not_split(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MANY_PARTNERS", 0)
    # Made-up parities: the members of leaf 1 differ in one bit, those of leaf 2 in about half of all.
    random = np.random.default_rng(5)
    rows = [(1, n, n, 100, 0, *[1 << n] * 1, *[7] * 7) for n in range(6)]
    rows += [(2, n, n, 400, 6, *random.integers(-(2**63), 2**63, 8).tolist()) for n in range(6, 12)]
    placed = spark.createDataFrame(rows, "leaf long, node long, root long, size long, centre long, " + ", ".join(f"{p} long" for p in jaccard_join.PARITY))
    common = [*range(1, 400)]
    sets = spark.createDataFrame([(n, [*common, 1000 + n]) for n in range(12)], "node long, set array<long>")
    got = jaccard_join.split_leaves(placed, sets, 80).groupBy("leaf").count().collect()
    # The sets of both leaves are near copies, so neither is split, whatever the parities say.
    assert {r["leaf"]: r["count"] for r in got} == {1: 6, 2: 6}


def test_far_edits_of_one_text_meet_in_no_leaf(spark):
    # Made-up sets: 60 copies of one set of 400, each with 60 members exchanged for its own; 8 equals 7.
    def edited(n):
        return [k for k in range(400) if (k - 6 * n) % 400 >= 60] + [1000 * n + k for k in range(60)]

    rows = [(n, edited(7 if n == 8 else n)) for n in range(1, 61)]
    sets = spark.createDataFrame(rows, "node long, set array<long>")
    placed = sets.select(F.lit(1).cast("long").alias("leaf"), "node", F.col("node").alias("root"), F.lit(400).cast("long").alias("size"), F.lit(1).cast("long").alias("centre"))
    left = jaccard_join.undecided(jaccard_join.split_leaves(placed, sets, 80))
    assert {r["node"] for r in left.collect()} == {7, 8}


@pytest.mark.parametrize("many", [1, 3])
def test_split_leaves_lose_no_link(docs, monkeypatch, many):
    expected = sorted(map(tuple, jaccard_join.linked_components(docs, n=3, percent=60).collect()))
    # Without any star rounds, every link has to come from the comparison inside split leaves.
    monkeypatch.setattr(jaccard_join, "STAR_ROUNDS", 0)
    monkeypatch.setattr(jaccard_join, "MANY_PARTNERS", many)
    assert sorted(map(tuple, jaccard_join.linked_components(docs, n=3, percent=60).collect())) == expected


def test_round_trip_equals_encoding_and_decoding_apart(docs):
    ranks = byte_bpe.rank_file()
    ids = byte_bpe.encoded(F.col("text"), ranks)
    apart = docs.select("doc_id", ids.alias("ids")).select("doc_id", "ids", byte_bpe.decoded(F.col("ids"), ranks).alias("decoded"))
    together = docs.select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("x")).select("doc_id", "x.*")
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, apart.collect()))
