"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the
end, with a marker before each part. Where a text is cut and how its parts are arranged
follows from a hash of its id, so a repeated run gives the same result.

Texts are moved as bytes, a whole Arrow batch at a time. The cuts of all its texts divide
the batch into segments, each of which keeps its order and moves by one distance. The
differences between neighbouring distances are noted where segments begin, their running
sum gives every byte its new place, and one numpy scatter writes them all. The inverse
finds the markers in the result and gathers the bytes back. The running sums are taken
over blocks of a fixed size, so a long text needs little more memory than itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Bytes whose places are worked out at a time.
BLOCK = 1 << 20


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each text begins, with the end of the last."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    if offsets[-1] < 1 << 31:
        return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def byte_places(data: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Where code points begin in UTF-8 ``data``, by their number; ``points`` ascend."""
    places, seen = np.full(len(points), len(data), np.int64), 0
    for first in range(0, len(data), BLOCK):
        begins = np.flatnonzero((data[first:first + BLOCK] & 0xC0) != 0x80)
        part = slice(*np.searchsorted(points, [seen, seen + len(begins)]))
        places[part] = begins[points[part] - seen] + first
        seen += len(begins)
    return places


def displaced(begins: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For each block of ``size`` bytes: the places they move to.

    Segment ``i`` starts at ``begins[i]`` and moves by ``shifts[i]``; ``begins`` ascend, and of segments that
    begin at the same place all but the last are empty.
    """
    steps, shift = np.diff(shifts, prepend=0), 0
    for first in range(0, size, BLOCK):
        last = min(first + BLOCK, size)
        part = slice(*np.searchsorted(begins, [first, last]))
        places = np.zeros(last - first, np.int64)
        np.add.at(places, begins[part] - first, steps[part])
        places[0] += shift
        np.cumsum(places, out=places)
        shift = places[-1]
        yield slice(first, last), places + np.arange(first, last)


def _has_marker(data: np.ndarray) -> np.ndarray:
    """Where a marker begins."""
    letters = np.zeros(256, bool)
    letters[[m[1] for m in (PREFIX, SUFFIX, MIDDLE)]] = True
    return np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2]) & letters[data[1:-1]]) if len(data) > 2 else np.empty(0, int)


def _marked(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where markers begin, and in which text, without those that only two neighbouring texts form together."""
    at = _has_marker(data)
    owner = np.searchsorted(offsets, at, "right") - 1
    inside = at + MARK <= offsets[owner + 1]
    return at[inside], owner[inside]


def arrange(texts: pa.Array, draws: np.ndarray, plain_percent: int, suffix_first_percent: int) -> dict[str, pa.Array]:
    """Sizes, forms and rearranged texts; ``draws`` holds four random numbers for each text."""
    data, offsets = _buffers(texts)
    n = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    plain = (n == 0) | (draws[:, 2] % 100 >= 100 - plain_percent)
    plain[_marked(data, offsets)[1]] = True
    swapped = ~plain & (draws[:, 3] % 100 < suffix_first_percent)

    points = (_offsets(n)[:-1, None] + cuts).ravel()
    begins = np.column_stack([offsets[:-1], byte_places(data, points).reshape(-1, 2)])
    prefix, middle, suffix = np.diff(np.column_stack([begins, offsets[1:]])).T
    out = _offsets(offsets[1:] - offsets[:-1] + np.where(plain, 0, 3 * MARK))
    start = out[:-1]
    # Where the parts go: prefix, suffix, middle or suffix, prefix, middle, each after its marker.
    places = np.column_stack([
        np.where(plain, start, start + MARK + np.where(swapped, suffix + MARK, 0)),
        np.where(plain, start + prefix, start + prefix + suffix + 3 * MARK),
        np.where(plain, start + prefix + middle, start + MARK + np.where(swapped, 0, prefix + MARK))])

    result = np.empty(out[-1], np.uint8)
    for block, to in displaced(begins.ravel(), (places - begins).ravel(), len(data)):
        result[to] = data[block]
    for marker, at in zip((PREFIX, MIDDLE, SUFFIX), places[~plain].T):
        for i, byte in enumerate(marker):
            result[at - MARK + i] = byte
    return {"n": pa.array(n), "form": pa.array(np.where(plain, PLAIN, np.where(swapped, SUFFIX_FIRST, PREFIX_FIRST)), pa.string()),
            "prefix_chars": pa.array(cuts[:, 0], mask=plain), "middle_chars": pa.array(cuts[:, 1] - cuts[:, 0], mask=plain),
            "output": _texts(result, out)}


def gather(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The original texts, from the rearranged ones and their forms alone."""
    data, offsets = _buffers(outputs)
    plain, swapped = (pc.equal(forms, f).to_numpy(zero_copy_only=False) for f in (PLAIN, SUFFIX_FIRST))
    at, owner = _marked(data, offsets)
    marks = at[~plain[owner]].reshape(-1, 3) + MARK
    parts = np.zeros((len(plain), 3), np.int64)
    parts[:, 0] = offsets[:-1]
    sizes = np.zeros_like(parts)
    sizes[:, 0] = np.diff(offsets)
    first, second, middle = marks.T
    head, tail = second - MARK - first, middle - MARK - second
    turned = swapped[~plain]
    parts[~plain] = np.column_stack([np.where(turned, second, first), middle, np.where(turned, first, second)])
    sizes[~plain] = np.column_stack([np.where(turned, tail, head), offsets[1:][~plain] - middle, np.where(turned, head, tail)])
    begins = _offsets(sizes.ravel())
    result = np.empty(begins[-1], np.uint8)
    for block, source in displaced(begins[:-1], parts.ravel() - begins[:-1], len(result)):
        result[block] = data[source]
    return _texts(result, begins[::3])


def rearranged(text: Column, key: Column, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> Column:
    """A struct of ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``plain_percent`` of the texts stay as they are, and so do empty texts and those that
    contain a marker; their two sizes are null. Of the others, ``suffix_first_percent`` begin
    with the suffix. A null text counts as an empty one; texts with a null key are all cut by the same draw.
    """
    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def run(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        draws = np.frombuffer(b"".join(hashes.to_pylist()), ">u4").reshape(-1, 8)[:, :4].astype(np.int64)
        columns = arrange(texts, draws, plain_percent, suffix_first_percent)
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    draw = F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256))
    return run(F.coalesce(text, F.lit("")), draw)


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    @F.arrow_udf("string")
    def run(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return gather(outputs, forms)

    return run(output, form)


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1) -> DataFrame:
    """Per row: the rearranged text, ``output``, with its form and the sizes of its parts.

    Rows are treated one by one, so repeated rows give repeated results and an empty table
    gives an empty one; other columns are ignored.
    """
    return docs.select(F.col(key), rearranged(F.col(text), F.col(key), seed).alias("arranged")).select(key, "arranged.*")
