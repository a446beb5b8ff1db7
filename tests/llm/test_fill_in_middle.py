"""Rearranged texts against a plain version, and their exact round trip."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ridelens.llm import fill_in_middle

PIECES = ["a", "word", "é", "語", " ", "  ", "\n", "\x1c", "\xa0", "<", "<S", "P>", "🙂", "<P>"]


def plain_version(key, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if key is None or not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("run_bytes", [1, 300, 2_000_000])
def test_equals_plain_version_and_comes_back(spark, monkeypatch, run_bytes):
    monkeypatch.setattr(fill_in_middle, "RUN_BYTES", run_bytes)
    draw = random.Random(run_bytes)
    # Made-up texts with white space of all kinds, halves of marks and whole marks.
    texts = ["".join(draw.choices(PIECES[:13], k=draw.randrange(40))) for _ in range(400)]
    texts += ["".join(draw.choices(PIECES, k=30)) for _ in range(20)] + [None, "", " ", "x", "w " * 50_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no key here", "clash"), (3, texts[3], "clash")]
    df = spark.createDataFrame(rows, "key long, text string, output string").repartition(3)
    moved = fill_in_middle.rearrange(F.col("text"), fill_in_middle.draws(7, F.col("key")), moved=90, suffix_first=50)
    got = df.select("key", "text", moved.alias("m")).select("*", fill_in_middle.restore(F.col("m.output"), F.col("m.form")).alias("back")).collect()
    assert len(got) == len(rows)
    for key, text, m, back in got:
        assert tuple(m) == plain_version(key, text)
        assert back == (text or "")
    assert {m["form"] for _, _, m, _ in got} == {"plain", "psm", "spm"}
