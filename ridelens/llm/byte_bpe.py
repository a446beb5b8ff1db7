"""Byte-level BPE encoding and decoding of documents of any length.

A long text is encoded as a tree. Both halves are encoded on their own, then joined by
encoding a window around the cut again. The window grows until it starts and ends at
*fixed* positions: places where the split pattern must start a new piece whatever
surrounds them. No piece crosses such a place, so tokens outside the window are final.
Joining is associative, so every order of joins gives the ids of the whole text.
Decoding concatenates the halves' bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 8_192
FIRST_WINDOW = 64

# A piece holds white space only at its start, and never a letter or digit before another kind
# of character. So a piece always ends before white space, and between a letter or digit and one
# of these marks. The apostrophe is none of them, as it can start a piece with letters.
MARKS = r"!-&(-/:-@\[-^`{-~、。，！？；：「」"
FIXED = re.compile(rf"(?<=\S)(?=[ \t-\r])|(?<=[^\W_])(?=[{MARKS}])")


class ByteBpe:
    """Encoder and decoder for one rank file's contents."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text; strings of special tokens are ordinary text."""
        if len(text) <= self.leaf_chars:
            return self.library.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        """The ids of ``text`` from the ids of ``text[:middle]`` and ``text[middle:]``."""
        start, end = self.window(text, middle)
        leaf = self.library.encode_ordinary
        replaced_left, replaced_right = len(leaf(text[start:middle])), len(leaf(text[middle:end]))
        return left[: len(left) - replaced_left] + leaf(text[start:end]) + right[replaced_right:]

    @staticmethod
    def window(text: str, middle: int) -> tuple[int, int]:
        """The nearest fixed positions before and after ``middle``, or the text's ends."""
        reach, start, end = FIRST_WINDOW, None, None
        while start is None or end is None:
            low, high = max(0, middle - reach), min(len(text), middle + reach)
            if start is None:
                found = [m.start() for m in FIXED.finditer(text, low, middle)]
                start = found[-1] if found else 0 if low == 0 else None
            if end is None:
                found_end = FIXED.search(text, middle + 1, high)
                end = found_end.start() if found_end else len(text) if high == len(text) else None
            reach *= 4
        return start, end

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= self.leaf_chars:
            return self.library.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def codec(ranks: bytes, leaf_chars: int = LEAF_CHARS) -> ByteBpe:
    """One codec per Python worker."""
    return ByteBpe(ranks, leaf_chars)


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file's contents, read once on the driver and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded(text: Column, ranks: bytes) -> Column:
    """Token ids as little-endian unsigned 32-bit integers; NULL counts as empty text."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = codec(ranks)
        for texts in batches:
            yield pd.Series([np.array(bpe.encode(t or ""), dtype="<u4").tobytes() for t in texts], dtype=object)

    return encode(text)


def decoded(ids: Column, ranks: bytes) -> Column:
    """The UTF-8 bytes that ``encoded`` ids stand for; NULL counts as no ids."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = codec(ranks)
        for rows in batches:
            yield pd.Series([bpe.decode(np.frombuffer(b or b"", dtype="<u4")) for b in rows], dtype=object)

    return decode(ids)


def round_trip(text: Column, ranks: bytes) -> Column:
    """``ids, decoded`` of ``encoded`` and ``decoded`` in one pass, which needs half the Python workers."""

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = codec(ranks)
        for texts in batches:
            ids = [np.array(bpe.encode(t or ""), dtype="<u4") for t in texts]
            yield pd.DataFrame({"ids": [i.tobytes() for i in ids], "decoded": [bpe.decode(i) for i in ids]}, dtype=object)

    return both(text)
