"""Helpers for texts and other Arrow columns inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ridelens.llm.text import WHITE_SPACE

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WHITE_SPACE.encode())] = True

def runs(texts: pa.Array, run_bytes: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Neighbouring texts in runs of at most ``run_bytes`` bytes; a longer text stands alone.

    Yields the rows, their bytes, and where each text starts within them and the last ends.
    """
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1] or bytes(8), width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
