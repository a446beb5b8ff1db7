"""Removal of repeated passages against a search through all windows."""

import random
import re

import pytest

from ridelens.llm import repeated_passages


def brute_force(rows, window):
    texts = [(-(2**63) if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in sorted(texts, key=lambda x: x[0]):
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), i)
    kept = []
    for (own, _), (i, words) in zip(rows, texts, strict=True):
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        kept.append((own, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(kept, key=repr)


def made_texts(draw, n):
    """Made-up texts that share passages of many lengths, in part with small edits."""
    sources = [[f"w{draw.randrange(500)}" for _ in range(300)] for _ in range(6)]
    for _ in range(n):
        words = []
        for _ in range(draw.randrange(1, 6)):
            source, start = draw.choice(sources), draw.randrange(250)
            words += source[start : start + draw.randrange(5, 120)] + [f"own{draw.randrange(10**6)}"] * draw.randrange(3)
        yield draw.choice([" ", "\n", "\t "]).join(words)


@pytest.mark.parametrize("block_bytes, slice_windows, window", [(6_000_000, 2_000_000, 50), (3_000, 500, 50), (1, 200, 12), (3_000, 500, 3)])
def test_equals_brute_force(spark, monkeypatch, block_bytes, slice_windows, window):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_passages, "SLICE_WINDOWS", slice_windows)
    texts = list(made_texts(random.Random(window), 120))
    rows = [(7 * i % 121, t) for i, t in enumerate(texts)] + [(200 + i, texts[0]) for i in range(30)]
    # Repeated rows, equal ids, a NULL id, texts without words, separators of other alphabets, a long text of one word.
    rows += [rows[3], (5, texts[9]), (None, texts[11]), (300, None), (301, ""), (302, " \n"), (303, "a\x1cb\xa0c " * 60), (304, "x " * 5_000)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, kept string, block int").repartition(3)
    got = repeated_passages.without_repeated_passages(docs, id_col="doc_id", text_col="text", window=window).collect()
    assert sorted(((r[0], r[1], sum(b - a + 1 for a, b in r[2]), r[3]) for r in got), key=repr) == brute_force(rows, window)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeated_passages(none, id_col="doc_id", text_col="text").count() == 0
