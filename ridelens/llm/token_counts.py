"""Token counts of whole documents with a tokenizer whose pieces end at white space.

Long documents are encoded as overlapping chunks with character offsets. Two neighbours
are spliced at a position in their overlap where both start a token right after white
space. This tokenizer drops white space and merges nothing across it, so both chunks
agree from there on with the encoding of the whole text. If the overlap has no such
position, it is widened, in the end to the whole chunk and beyond.

Shorter documents are a single chunk; their words are counted through a cache, because
a word's tokens do not depend on its neighbours.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

CHUNK_CHARS = 8_192
OVERLAP_CHARS = 256
CACHED_WORDS = 1_000_000
CACHED_WORD_CHARS = 64

# Separators that Python's str.split() takes for white space but tokenizers do not.
CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordCounts(dict):
    """Tokens per word, computed when first asked for; emptied when full."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> int:
        n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= CACHED_WORD_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n


class TokenCounter:
    """Counts the tokens of texts for one tokenizer file's contents."""

    def __init__(self, definition: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = WordCounts(self.tokenizer)
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars

    def count(self, text: str) -> int:
        if len(text) > self.chunk_chars:
            return self.count_spliced(text)
        if CONTROL_SEPARATORS.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.words.__getitem__, text.split()))

    def encoded(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def count_spliced(self, text: str) -> int:
        """Tokens of a long text, holding the encodings of two chunks at a time."""
        # ``skipped`` tokens at the front of the current chunk are counted already.
        done, skipped, start, end = 0, 0, 0, self.chunk_chars
        chunk = self.encoded(text[:end])
        while end < len(text):
            overlap, splice = self.overlap_chars, None
            next_end = min(len(text), end + self.chunk_chars)
            while splice is None and end - overlap > start:
                following = self.encoded(text[end - overlap : next_end])
                splice = common_start(chunk, following, text[end - overlap : end], end - overlap - start, skipped)
                overlap *= 4
            if splice is None:
                # No place to cut inside this chunk: make it longer.
                end = next_end
                chunk = self.encoded(text[start:end])
                continue
            kept, dropped = splice
            done += kept - skipped
            chunk, skipped, start, end = following, dropped, end - overlap // 4, next_end
        return done + len(chunk) - skipped


def common_start(left: Encoding, right: Encoding, shared: str, offset: int, skipped: int) -> tuple[int, int] | None:
    """Indexes in both encodings of the last token that starts after white space in the overlap.

    ``shared`` is the text of the overlap, ``offset`` its position in the left chunk, whose first
    ``skipped`` tokens must stay before the place.
    """

    def starts(chunk: Encoding, at: int) -> int | None:
        """The token that starts at a character, if the one before it ends earlier."""
        i = chunk.char_to_token(at)
        return i if i and chunk.token_to_chars(i)[0] == at > chunk.token_to_chars(i - 1)[1] else None

    for at in range(len(shared) - 1, 0, -1):
        if shared[at - 1].isspace() and not shared[at].isspace():
            i, j = starts(left, offset + at), starts(right, at)
            if i and j and i > skipped:
                return i, j
    return None


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """One counter per Python worker."""
    return TokenCounter(definition)


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's contents, read once on the driver and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_count(text: Column, definition: str) -> Column:
    """Tokens of the whole text as a long, without added special tokens; 0 for NULL."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(definition)
        for texts in batches:
            yield pd.Series([tokens.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)
