"""Encoding texts into SentencePiece ids, and back, with an automaton over the pieces.

An Aho-Corasick automaton holds every piece of the model. One pass over a word yields, at
each position, all pieces that end there (the output links), and each of them extends the
segmentation chosen for the position where it starts.

A unigram model would keep the best sum of scores at each position. The models read here
are merge models (BPE): their scores rank merges and mean nothing as a sum. What decides
between the pieces that end at a position is therefore whether merging could have left the
piece beside the one before it. Exactly one piece passes at every position, so the pass
gives the ids of the model's own merging, which the tests compare with the library.

No piece holds a space after another character, so words are encoded on their own and
those met before are looked up.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Words and pairs remembered per worker process, and the longest word worth remembering.
CACHE_WORDS, CACHE_CHARS = 500_000, 40
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")


class PieceModel:
    """The pieces and merge ranks of a model file, with the automaton over them."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, (p, s) in enumerate(zip(self.pieces, special)) if not s}
        self.characters = {p for p in self.ids if len(p) == 1}
        self.score = {p: model.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.unknown = model.unk_id()
        self.automaton = ahocorasick.Automaton()
        for p, i in self.ids.items():
            self.automaton.add_word(p, (i, len(p)))
        self.automaton.make_automaton()
        self.words: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[int, bool] = {}

    def merge(self, word: str) -> list[int]:
        """The ids that merging leaves: again and again the best-ranked neighbours, leftmost first."""
        parts = list(word)
        left, right = [*range(-1, len(parts) - 1)], [*range(1, len(parts) + 1)]
        heap: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and right[i] < len(parts):
                both = parts[i] + parts[right[i]]
                if both in self.score:
                    heapq.heappush(heap, (-self.score[both], i, both))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, both = heapq.heappop(heap)
            j = right[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j], right[i] = both, "", right[j]
            if right[j] < len(parts):
                left[right[j]] = i
            offer(left[i])
            offer(i)
        return [self.ids[p] for p in parts if p]

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether merging leaves these two pieces as they are when they are neighbours."""
        if len(self.pairs) >= CACHE_WORDS:
            self.pairs.clear()
        apart = self.pairs[a << 32 | b] = self.merge(self.pieces[a] + self.pieces[b]) == [a, b]
        return apart

    def _scan(self, word: str) -> list[int]:
        """One pass of the automaton; ``word`` holds only characters that are pieces."""
        known = self.pairs.get
        chosen, begin = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for end, (piece, size) in self.automaton.iter(word):
            end += 1
            if chosen[end] >= 0:
                continue
            start = end - size
            if start:
                before = chosen[start]
                if before < 0:
                    continue
                apart = known(before << 32 | piece)
                if apart is None:
                    apart = self.stay_apart(before, piece)
                if not apart:
                    continue
            chosen[end], begin[end] = piece, start
        out, at = [], len(word)
        while at:
            out.append(chosen[at])
            at = begin[at]
        return out[::-1]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a word; characters without a piece become their bytes and part the word."""
        missing = set(word) - self.characters
        parts = re.split(f"([{re.escape(''.join(missing))}])", word) if missing else [word]
        out: list[int] = []
        for part in parts:
            if part in missing:
                out += [self.bytes.get(b, self.unknown) for b in part.encode()]
            elif part:
                # Spaces in a row all rank alike, which only merging in order resolves.
                out += self.merge(part) if SPACE * 2 in part else self._scan(part)
        ids = tuple(out)
        if len(word) <= CACHE_CHARS:
            if len(self.words) >= CACHE_WORDS:
                self.words.clear()
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; an empty text has none."""
        if not text:
            return []
        known, out = self.words.get, []
        for word in _WORDS.findall(SPACE + text.replace(" ", SPACE)):
            out += known(word) or self.encode_word(word)
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``: bytes are joined into characters and the leading space goes."""
        out, held = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                held.append(self.byte_of[i])
                continue
            if held:
                out.append(held.decode(errors="replace"))
                held.clear()
            out.append(self.pieces[i])
        out.append(held.decode(errors="replace"))
        return "".join(out).replace(SPACE, " ")[1:]


@lru_cache(2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode(text: Column, model_file: str) -> Column:
    """The ids of a text; null for a null text."""
    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(model_file)
        for texts in batches:
            yield pd.Series([None if t is None else model.encode(t) for t in texts], dtype=object)

    return run(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text of an array of ids; null for null."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(model_file)
        for rows in batches:
            yield pd.Series([None if r is None else model.decode(r.tolist()) for r in rows], dtype=object)

    return run(ids)


def check_round_trip(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: number of ids, their checksum, and whether decoding them gives the text again.

    The ids are decoded where they were made, so they need not travel. A null text counts as
    an empty one. Repeated rows give repeated results, other columns are ignored.
    """
    @F.pandas_udf("n_tokens long, ids_crc32 long, restored boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model(model_file)
        for texts in batches:
            rows = [(len(ids), crc32(np.array(ids, "<u4")), model.decode(ids) == t)
                    for t in texts for ids in [model.encode(t)]]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_crc32", "restored"])

    out = docs.select(F.col(key).alias("key"), run(F.coalesce(F.col(text), F.lit(""))).alias("r"))
    return out.select(F.col("key").alias(key), "r.*")
