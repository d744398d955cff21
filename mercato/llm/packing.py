"""Packing tokenized documents into fixed-length training sequences, in their order.

Each partition is one stream of tokens: its documents in order, each followed by an end
token. Dynamic programming chooses where the sequences end so that padding plus penalties
for cutting texts is smallest. Ending with a document costs nothing, with a sentence
little, and inside a sentence more. The best predecessor of each possible end is the
smallest value in a window of one sequence length, which a monotone queue yields in
constant time. A sequence whose length is a power of two needs no padding, so the rest at
the end of a partition is cut into such lengths where that is cheaper.

Partitions are packed independently: nothing is shuffled, one partly filled sequence per
partition is all that this costs, and a lost task is repeated with the same result.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm import word_encoder

# Cost, in tokens of padding, of ending a sequence after a sentence and inside one.
SENTENCE_PENALTY, BREAK_PENALTY = 4, 64
# Tokens that are packed at a time.
WINDOW_TOKENS = 1 << 20


@lru_cache(4)
def sentence_ends(tokenizer_file: str) -> np.ndarray:
    """Ids of the tokens that end a sentence."""
    tokenizer = word_encoder.load_tokenizer(tokenizer_file)
    ids = [tokenizer.encode(c, add_special_tokens=False).ids for c in (".", "!", "?", "。", "...", "!!")]
    return np.array(sorted({i[0] for i in ids if len(i) == 1}), "<u4")


def possible_ends(ids: np.ndarray, document_ends: np.ndarray, stops: np.ndarray,
                  length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions after which a sequence may end, ascending, with the penalty of each.

    Ends inside a sentence are considered four times per sequence length.
    """
    every = max(1, length // 4)
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[every::every] = BREAK_PENALTY
    penalty[1:][np.isin(ids, stops)] = SENTENCE_PENALTY
    penalty[document_ends] = 0
    penalty[-1] = 0
    at = np.flatnonzero(penalty >= 0)
    at = at[at > 0]
    return at, penalty[at]


def best_cuts(ends: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The ends, among ``ends``, of the sequences with the least padding plus penalties.

    With ``cost[j] = penalty[j] + length - ends[j] + min(cost[i] + ends[i])`` over the ends
    ``i`` at most one length before ``j``, the minimum is that of a sliding window.
    """
    at, cost, came = [0, *ends.tolist()], [0], [0]
    window: deque[tuple[int, int]] = deque([(0, 0)])
    for j, (end, penalty) in enumerate(zip(at[1:], penalties.tolist()), 1):
        while at[window[0][1]] < end - length:
            window.popleft()
        value, i = window[0]
        cost.append(value + penalty + length - end)
        came.append(i)
        value = cost[j] + end
        while window and window[-1][0] >= value:
            window.pop()
        window.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def powers_of_two(size: int, length: int) -> list[int]:
    """How to cut the last ``size`` tokens: into powers of two where padding them costs more."""
    parts = [1 << b for b in range(size.bit_length() - 1, -1, -1) if size >> b & 1]
    return parts if (len(parts) - 1) * BREAK_PENALTY < length - size else [size]


class Packer:
    """Packs one partition's documents as they come, holding a bounded window of tokens."""

    def __init__(self, length: int, stops: np.ndarray, partition: int):
        self.length, self.stops = length, stops
        self.sequence = partition << 33
        self.held: list[tuple[object, int, int, np.ndarray]] = []  # id, start, tokens of the document, ids
        self.size = 0

    def add(self, key: object, ids: np.ndarray) -> Iterator[tuple]:
        for start in range(0, len(ids), WINDOW_TOKENS):
            part = ids[start:start + WINDOW_TOKENS]
            self.held.append((key, start, len(ids), part))
            self.size += len(part)
            if self.size >= WINDOW_TOKENS:
                yield from self.pack(last=False)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of all sequences in the window; the final one stays open unless this is the ``last`` window."""
        if not self.held:
            return
        ids = np.concatenate([h[3] for h in self.held])
        ends = np.cumsum([len(h[3]) for h in self.held])
        whole = [h[1] + len(h[3]) == h[2] for h in self.held]
        cuts = best_cuts(*possible_ends(ids, ends[whole], self.stops, self.length), self.length)
        tail = cuts[-2] if len(cuts) > 1 else 0
        if last:
            cuts = cuts[:-1] + list(tail + np.cumsum(powers_of_two(cuts[-1] - tail, self.length)))
        else:
            cuts = cuts[:-1]
        begin = first = 0
        for cut in cuts:
            at = begin
            while at < cut:
                key, start, total, part = self.held[first]
                inside = at - (int(ends[first]) - len(part))
                end = min(int(ends[first]), cut)
                piece = part[inside:inside + end - at]
                yield key, start + inside, len(piece), crc32(piece), total, self.sequence, at - begin, piece
                at = end
                first += end == ends[first]
            self.sequence += 1
            begin = cut
        rest = []
        for (key, start, total, part), end in zip(self.held[first:], ends[first:]):
            inside = max(0, begin - (int(end) - len(part)))
            rest.append((key, start + inside, total, part[inside:]))
        self.held, self.size = rest, len(ids) - begin


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, keep_ids: bool = True,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens.

    ``start``, ``length`` and ``doc_tokens`` place the piece in its document's ids,
    ``sequence_id`` and ``offset`` in the sequences; ``ids_crc32`` is the checksum of its ids
    as little-endian 32-bit numbers, which ``ids`` holds if ``keep_ids``. A null or empty
    text is a document of just the end token. Every row is a document, repeated rows too;
    an empty table gives no sequences, and other columns are ignored.
    """
    picked = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = picked.schema[0].dataType.simpleString()
    ids_column = ", ids array<int>" if keep_ids else ""
    schema = (f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              f"offset long{ids_column}")
    closing = np.array([end_id], "<u4").tobytes()

    def table(pieces: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*pieces))
        arrays = [pa.array(columns[0], key_type), *[pa.array(c, pa.int64()) for c in columns[1:7]]]
        if keep_ids:
            offsets = np.concatenate([[0], np.cumsum(columns[2])])
            values = pa.array(np.concatenate(columns[7]).view("<i4"), pa.int32())
            arrays.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values))
        names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays(arrays, names[:len(arrays)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, sentence_ends(tokenizer_file), TaskContext.get().partitionId())
        key_type = None
        for batch in batches:
            key_type = batch.column(0).type
            texts = (t.as_py() for t in batch.column(1))
            pieces: list[tuple] = []
            for k, ids in zip(batch.column(0).to_pylist(), word_encoder.token_ids(texts, tokenizer_file)):
                for piece in packer.add(k, np.frombuffer(ids + closing, "<u4")):
                    pieces.append(piece)
            if pieces:
                yield table(pieces, key_type)
        pieces = list(packer.pack(last=True))
        if pieces:
            yield table(pieces, key_type)

    return picked.mapInArrow(pack, schema)
