"""Document fingerprints from a homomorphic multiset hash over paragraphs.

Each paragraph (line) hashes to a wide vector of 32-bit numbers; a document's vector is
their sum modulo 2^32. The order of paragraphs does not matter, equal documents have equal
vectors, and a paragraph is inserted or deleted by adding or subtracting its own vector.

A sample of the text's short pieces tells how alike two documents are. Every two neighbouring
words are a piece, which counts once however often it occurs. The sample holds the smallest
hashes, so two samples pick the same pieces wherever the texts agree. It is drawn from the
whole text: unlike the vector, it cannot follow a deletion and is then drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.llm.text import let, whole_text

# Identity: 16 lanes of 32 bits, two from each 64-bit hash.
HASHES = 8
LANE = 0xFFFFFFFF

# Likeness: the error for texts that share a third of their pieces is about 0.03.
SAMPLE = 256

# Words end at white space, after each character of scripts written without spaces, and in
# unbroken runs of 12 or more characters after some common ones, so that edits only change
# pieces nearby.
WORD_ENDS = (
    r"[\x20\x09-\x0D]+"
    r"|(?<=[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3001-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF01-\uFF0F\x{20000}-\x{3FFFF}])"
    r"|(?<=[aeimquy0-3,;/_=&.|-])(?<=[^\x20\x09-\x0D]{12})"
)


def paragraph_hashes(paragraphs: Column, sign: int = 1) -> Column:
    """The sum of the paragraphs' identity vectors modulo 2^32 (negated for ``sign=-1``)."""

    def lanes(seed: Column) -> Column:
        hashes = F.transform(paragraphs, lambda p: F.xxhash64(seed, p))
        return let(hashes, lambda h: F.array(lane_sum(h, 0), lane_sum(h, 32)))

    def lane_sum(hashes: Column, shift: int) -> Column:
        return F.aggregate(
            hashes,
            F.lit(0).cast("long"),
            lambda total, h: (total + sign * F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(LANE))).bitwiseAND(F.lit(LANE)),
        )

    return F.flatten(F.transform(F.sequence(F.lit(1), F.lit(HASHES)), lanes))


def added(vector: Column, paragraphs: Column) -> Column:
    """The identity vector after inserting an array of paragraphs."""
    return F.zip_with(vector, paragraph_hashes(paragraphs), lambda a, b: (a + b).bitwiseAND(F.lit(LANE)))


def removed(vector: Column, paragraphs: Column) -> Column:
    """The identity vector after deleting an array of paragraphs."""
    return F.zip_with(vector, paragraph_hashes(paragraphs, sign=-1), lambda a, b: (a + b).bitwiseAND(F.lit(LANE)))


def piece_sample(text: Column) -> Column:
    """The smallest different hashes of two neighbouring words, in order; the last word stands alone."""
    parts = F.array_remove(F.split(text, WORD_ENDS), "")
    hashes = let(parts, lambda w: F.transform(w, lambda word, i: F.hash(word, F.get(w, i + 1))))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SAMPLE)


def fingerprint(text: Column) -> Column:
    """``paragraphs`` (identity vector) and ``pieces`` (sample for likeness) of a whole text.

    NULL counts as the empty text, which is one empty paragraph.
    """
    text = whole_text(text)
    return F.struct(
        let(F.split(text, "\n"), lambda lines: paragraph_hashes(lines)).alias("paragraphs"),
        piece_sample(text).alias("pieces"),
    )


def as_text(vector: Column) -> Column:
    """An identity vector as 128 hexadecimal digits."""
    return F.lower(F.concat_ws("", F.transform(vector, lambda lane: F.lpad(F.hex(lane), 8, "0"))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of pieces that two fingerprints have in common, from 0 to 1.

    Exactly 1 for equal texts and 0 for texts without a common piece.
    """
    x, y = a["pieces"], b["pieces"]

    def share(smallest: Column) -> Column:
        both = F.array_intersect(F.array_intersect(smallest, x), y)
        return F.when(F.size(smallest) == 0, 1.0).otherwise(F.size(both) / F.size(smallest))

    return let(F.slice(F.sort_array(F.array_union(x, y)), 1, SAMPLE), share)
