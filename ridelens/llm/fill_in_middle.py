"""Fill-in-the-middle rearrangement of texts, and its exact inverse.

A text is cut into prefix, middle and suffix, and the middle moves to the end, behind marks
that tell the parts apart. A model trained on such texts learns to fill gaps. All texts of a
batch are moved at once: one scan finds the cuts, a difference array states where the
displacement changes, its running sum gives every byte's displacement, and one scatter writes
the output. The inverse finds the marks in the output alone and gathers the bytes back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.llm.batches import IS_SPACE, runs
from ridelens.llm.text import whole_text

# A mark stands before each part: prefix, middle, suffix.
MARKS = ["<P>", "<M>", "<S>"]
MARK_BYTES = np.array([list(m.encode()) for m in MARKS], np.uint8)
FORMS = ["plain", "psm", "spm"]

# Texts are handled in runs of about this many bytes, each of which needs some 50 bytes of memory.
RUN_BYTES = 2_000_000


def displacements(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Every byte's displacement, from the parts' starts in rising order and the shift of each part."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.cumsum(steps[:-1])


def mark_places(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all marks that lie within one text, and the text of each."""
    found = np.zeros(max(0, len(data) - 2), bool)
    for mark in MARK_BYTES:
        found |= (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
    places = np.flatnonzero(found)
    texts = np.searchsorted(edges, places, "right") - 1
    inside = places + 3 <= edges[texts + 1]
    return places[inside], texts[inside]


def strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    edges = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    whole = pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return whole.cast(pa.string())


def rearranged(data: np.ndarray, edges: np.ndarray, draws: np.ndarray, moved: int, suffix_first: int) -> pa.StructArray:
    """One run of texts in their new order; ``draws`` are four random whole numbers per text."""
    starts, ends = edges[:-1], edges[1:]
    space = IS_SPACE[data]
    # A unit is a word with the white space before it; white space at the end of a text is one more.
    last = ~space
    opens = np.zeros(len(data) + 1, bool)
    opens[edges] = True
    last &= np.append(space[1:], True)[: len(data)] | opens[1:]
    unit_ends = np.flatnonzero(last) + 1
    before = np.searchsorted(unit_ends, starts, "right")
    words = np.searchsorted(unit_ends, ends, "right") - before
    filled = ends > starts
    n = words + (filled & space[np.maximum(ends, 1) - 1] if len(data) else 0)

    def place(units: np.ndarray) -> np.ndarray:
        """The byte after the first ``units`` units of each text."""
        inside = unit_ends[np.minimum(before + units - 1, len(unit_ends) - 1)] if len(unit_ends) else ends
        return np.where(units == 0, starts, np.where(units <= words, inside, ends))

    one, two = (draws[k] % (n + 1) for k in (0, 1))
    cuts = np.stack([starts, place(np.minimum(one, two)), place(np.maximum(one, two))])
    marked = np.zeros(len(starts), bool)
    marked[mark_places(data, edges)[1]] = True
    form = np.where(~filled | marked | (draws[2] % 100 >= moved), 0, np.where(draws[3] % 100 < suffix_first, 2, 1))

    prefix, middle, suffix = np.diff(np.vstack([cuts, ends]), axis=0)
    lengths = ends - starts + np.where(form > 0, 9, 0)
    at = np.cumsum(lengths) - lengths
    targets = np.stack([
        at + np.select([form == 1, form == 2], [3, 6 + suffix], 0),
        at + np.where(form > 0, 9 + prefix + suffix, prefix),
        at + np.select([form == 1, form == 2], [6 + prefix, 3], prefix + middle),
    ])
    output = np.empty(int(lengths.sum()), np.uint8)
    output[np.arange(len(data)) + displacements(cuts.T.ravel(), (targets - cuts).T.ravel(), len(data))] = data
    for mark, target in zip(MARK_BYTES, targets[:, form > 0], strict=True):
        output[target[:, None] - 3 + np.arange(3)] = mark

    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    sizes = [pa.array(np.diff(characters[cuts[k : k + 2]], axis=0)[0], pa.int64(), mask=form == 0) for k in (0, 1)]
    names = pa.DictionaryArray.from_arrays(pa.array(form, pa.int32()), FORMS).cast(pa.string())
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), names, *sizes, strings(output, lengths)], ["n", "form", "prefix_chars", "middle_chars", "output"]
    )


def put_back(data: np.ndarray, edges: np.ndarray, plain: np.ndarray) -> pa.Array:
    """The original texts of one run of outputs."""
    starts, ends = edges[:-1], edges[1:]
    places, texts = mark_places(data, edges)
    places = places[~plain[texts]]
    if len(places) != 3 * (~plain).sum():
        raise ValueError("a rearranged text must hold each mark once")
    places = places.reshape(-1, 3)
    # Parts in the order of the output, each up to the next mark, and their places in the original.
    part = np.argmax(data[places + 1][:, :, None] == MARK_BYTES[:, 1], axis=2)
    sizes = np.diff(np.column_stack([places, ends[~plain]]), axis=1) - 3
    order = np.argsort(part, axis=1)
    sources = np.column_stack([starts] * 3)
    sources[~plain] = np.take_along_axis(places + 3, order, axis=1)
    lengths = np.zeros_like(sources)
    lengths[:, 2] = ends - starts
    lengths[~plain] = np.take_along_axis(sizes, order, axis=1)
    targets = (np.cumsum(lengths) - lengths.ravel()).astype(np.int64)
    total = int(lengths.sum())
    return strings(data[np.arange(total) + displacements(targets, sources.ravel() - targets, total)], lengths.sum(axis=1))


def draws(seed: int, key: Column) -> Column:
    """Four repeatable random whole numbers below 2^32 for a key; none for NULL."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    return F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: F.conv(F.substring(digest, k * 8 + 1, F.lit(8)), 16, 10).cast("long"))


def rearrange(text: Column, drawn: Column, moved: int = 50, suffix_first: int = 80) -> Column:
    """``n, form, prefix_chars, middle_chars, output`` of every whole text.

    ``drawn`` holds four random numbers: two for the cuts and two for the form. ``moved``
    percent of the texts are rearranged, ``suffix_first`` percent of those with the suffix in
    front (``spm``), the others with the prefix (``psm``). Empty texts, NULL texts, texts that
    hold a mark already and those without drawn numbers stay ``plain``, with NULL lengths.
    """

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def move(texts: pa.Array, drawn: pa.Array) -> pa.Array:
        numbers = drawn.flatten().to_numpy(zero_copy_only=False).reshape(-1, 4).T
        return pa.concat_arrays([rearranged(data, edges, numbers[:, rows], moved, suffix_first) for rows, data, edges in runs(texts, RUN_BYTES)])

    # 99 leaves a text plain.
    return move(whole_text(text), F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: F.coalesce(F.get(drawn, k), F.lit(99).cast("long"))))


def restore(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form alone."""

    @F.arrow_udf("string")
    def back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        plain = pc.equal(forms, "plain").to_numpy(zero_copy_only=False)
        return pa.concat_arrays([put_back(data, edges, plain[rows]) for rows, data, edges in runs(outputs, RUN_BYTES)])

    return back(output, form)
