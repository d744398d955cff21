"""Token ids and counts of whole texts from a tokenizer file, encoding repeated words once.

The ``tokenizers`` library decides every id. It splits a text into words before it
merges characters, so a text can be cut between words and encoded piece by piece without
any change: the pieces are the words between single spaces. Each worker keeps the results
of the words that it has met, up to a fixed number, and hands new ones to the library in
batches of bounded size.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import filterfalse
from unicodedata import is_normalized

# Words remembered per worker process, and the longest one worth remembering.
CACHE_WORDS = 1_000_000
CACHE_CHARS = 40
# Characters handed to the library, or split into words, at a time.
BATCH_CHARS = 1_000_000

# White space next to white space, or at the end: the tokenizer treats those runs as a whole.
_DOUBLE_SPACE = re.compile(r"\s\s|\s$")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(4)
def load_tokenizer(path: str):
    # Spark runs one worker per core; more threads in each would only compete.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def batches(items: Iterable, size: Callable = len) -> Iterator[list]:
    """Consecutive items in lists of about ``BATCH_CHARS`` characters."""
    batch, chars = [], 0
    for x in items:
        batch.append(x)
        chars += size(x) + 1
        if chars >= BATCH_CHARS:
            yield batch
            batch, chars = [], 0
    if batch:
        yield batch


# Byte-level vocabularies write each byte as a visible character: the printable ones as
# themselves, the others, in order, as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = dict(zip(sorted(set(range(256)) - _PRINTABLE), range(256, 512)))


class WordResults(dict):
    """A bounded dictionary from a word to ``measure`` of its token ids.

    ``after_space``: the words follow a space that belongs to their first token.
    ``lower``: the tokenizer composes characters and puts them in lower case.
    """

    def __init__(self, path: str, measure: Callable, join: Callable, after_space: bool, lower: bool):
        self.tokenizer = load_tokenizer(path)
        self.merge = self.tokenizer.model.tokenize
        self.measure, self.join, self.after_space, self.lower = measure, join, after_space, lower
        self.passing: list[str] = []

    def _as_vocabulary(self, word: str) -> str | None:
        """A word of letters as the vocabulary writes it, or None where only the whole library will do."""
        if not word.isalpha():
            return None
        if self.lower:
            if not word.isascii() and ("\u03a3" in word or "\u0130" in word or not is_normalized("NFC", word)):
                return None
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_CHARS)
        return "\u0120" + word if self.after_space else word

    def encode(self, words: Iterable[str]) -> None:
        """Have every one of ``words`` in the dictionary, until the next call."""
        for w in self.passing:
            self.pop(w, None)
        words = set(words)
        new = set(filterfalse(self.__contains__, words))
        if len(self) + len(new) > CACHE_WORDS:
            self.clear()
            new = words
        # A full stop or comma after a letter is a word of its own to the tokenizer.
        stems = {w: w[:-1] for w in new if w[-1:] in (".", ",") and w[-2:-1].isascii() and w[-2:-1].isalpha()}
        plain = new.difference(stems)
        plain.update(s for s in stems.values() if s not in self)
        mixed = []
        for w in plain:
            known = self._as_vocabulary(w)
            if known is None:
                mixed.append(w)
            else:
                self[w] = self.measure([t.id for t in self.merge(known)])
        for batch in batches(mixed):
            lead = " " if self.after_space else ""
            encoded = self.tokenizer.encode_batch_fast([lead + w for w in batch], add_special_tokens=False)
            self.update((w, self.measure(e.ids)) for w, e in zip(batch, encoded))
        if stems:
            ends = {c: self.measure(self.tokenizer.encode(c, add_special_tokens=False).ids) for c in ".,"}
            self.update((w, self.join(self[s], ends[w[-1]])) for w, s in stems.items())
        self.passing = [w for w in new if len(w) > CACHE_CHARS]


@lru_cache(4)
def count_words(path: str) -> WordResults:
    """Token counts of words that follow a space, for a byte-level tokenizer."""
    return WordResults(path, len, int.__add__, after_space=True, lower=False)


@lru_cache(4)
def id_words(path: str) -> WordResults:
    """Token ids of words, little-endian, for a lower-case tokenizer that drops white space."""
    return WordResults(path, lambda ids: array("I", ids).tobytes(), bytes.__add__, after_space=False, lower=True)


def _pieces(text: str) -> Iterator[str]:
    """Parts of a long text, cut at spaces between two visible characters (the space goes to the right part)."""
    at = 0
    while len(text) - at > BATCH_CHARS:
        cut = _SINGLE_SPACE.search(text, at + BATCH_CHARS)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def count_tokens(texts: list[str], path: str) -> list[int]:
    """Tokens of each whole text, exactly as the library counts them, without added special tokens."""
    known, totals = count_words(path), [0] * len(texts)
    parts = ((i, p) for i, t in enumerate(texts) for p in _pieces(t))
    for batch in batches(parts, size=lambda x: len(x[1])):
        after_space, whole = [], []
        for i, part in batch:
            first, *rest = part.split(" ")
            if _DOUBLE_SPACE.search(part, 1):
                whole.append((i, part))
                continue
            if first:
                whole.append((i, first))
            after_space.append((i, rest))
        known.encode(w for _, words in after_space for w in words)
        for i, words in after_space:
            totals[i] += sum(map(known.__getitem__, words))
        encoded = known.tokenizer.encode_batch_fast([p for _, p in whole], add_special_tokens=False)
        for (i, _), e in zip(whole, encoded):
            totals[i] += len(e)
    return totals


def token_ids(texts: Iterable[str], path: str) -> Iterator[bytes]:
    """Ids of each whole text as little-endian 32-bit numbers, without added special tokens."""
    known = id_words(path)
    for batch in batches(texts):
        split = [t.split(" ") for t in batch]
        known.encode(w for words in split for w in words)
        for words in split:
            yield b"".join(map(known.__getitem__, words))
