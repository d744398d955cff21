"""The language of a text by rank-order profiles.

The profile of a language lists its most frequent n-grams, one to three characters long, in
order of frequency over all texts known to be in it. A text gets such a list too. For each
of its n-grams the distance to a language grows by the number of places between the two
ranks, or by a full profile length where the language does not list it, and the language
with the smallest sum wins.

N-grams lie within words, with one space on either side, and are counted as whole numbers
that hold three code points each. For the profiles every known text is counted: workers
count their batches, Spark adds them up, and one list of fixed length per language reaches
the driver.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 500
UNKNOWN = "und"
# Characters counted at a time.
BLOCK = 1 << 18
_SPACE, _BITS = 32, 21


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point: 2 for a letter, 1 for a sign that belongs to one, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(i))[0], 0) for i in range(0x110000)], np.uint8)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text in the order of their characters, and how often each occurs.

    Case does not count. Everything between two words is one space; a text without letters has no n-grams.
    """
    points = np.frombuffer((text.lower() + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _letters()[np.minimum(points, 0x10FFFF)]
    if not (kind == 2).any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    in_word = kind > 0
    kept = in_word.copy()
    kept[1:] |= in_word[:-1]
    text_points = np.concatenate([[_SPACE], np.where(in_word, points, _SPACE)[kept]]).astype(np.int64)
    parts = []
    for first in range(0, len(text_points), BLOCK):
        a = text_points[first:first + BLOCK + 2]
        own = min(BLOCK, len(a))
        one, two, three = a << 2 * _BITS, a[1:] << _BITS, a[2:]
        pairs = one[:-1] | two
        triples = pairs[:-1] | three
        parts.append(np.unique(np.concatenate([
            one[:own][a[:own] != _SPACE], pairs[:own], triples[:own][a[1:-1][:own] != _SPACE]]), return_counts=True))
    return parts[0] if len(parts) == 1 else add_up(parts)


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the same n-grams in several parts, added."""
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            parts = found.setdefault(language, [])
            parts.append(ngrams(text.as_py()))
            if len(parts) == 100:
                parts[:] = [add_up(parts)]
        for language, parts in found.items():
            grams, counts = add_up(parts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                             ["language", "gram", "n"])


def learn_profiles(texts: DataFrame, text: str = "text", language: str = "lang", size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language, most frequent first.

    Rows without a text or a language teach nothing. Equally frequent n-grams keep the order of their characters.
    """
    known = texts.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    counts = known.mapInArrow(_count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= size)
    lists = top.groupBy("language").agg(F.array_sort(F.collect_list(F.struct("rank", "gram")))["gram"].alias("grams"))
    return {r["language"]: np.array(r["grams"], np.int64) for r in lists.collect()}


class Profiles:
    """Ranks of the n-grams of all languages, for comparing texts with them."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int):
        self.languages, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.values()]))
        # One column more than n-grams, for those that no profile lists; a rank of -1 means not listed.
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), -1, np.int64)
        for i, language in enumerate(self.languages):
            self.ranks[i, np.searchsorted(self.grams, profiles[language])] = np.arange(len(profiles[language]))

    def compare(self, text: str | None) -> tuple[str, float]:
        """The nearest language, ties to the first by name, and how near it is: 1 for the same order, 0 for nothing in common."""
        grams, counts = ngrams(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:self.size]]
        place = np.searchsorted(self.grams, top)
        place[self.grams[np.minimum(place, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[:, place]
        distance = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (len(top) * self.size))


def predicted(text: Column, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """A struct of the nearest language of a text, ``lang_pred``, and its ``score`` from 0 to 1.

    A text that is null or has no letter is in language ``und`` with a score of 0, and so is every text without any profile.
    """
    known = Profiles(profiles, size)

    @F.arrow_udf("lang_pred string, score double")
    def run(texts: pa.Array) -> pa.Array:
        found = [known.compare(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          ["lang_pred", "score"])

    return run(text)


def fold(key: Column) -> Column:
    """Which of five folds a row belongs to, by its id; fold 0 is held out from all learning."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(5))


def identify_languages(docs: DataFrame, text: str = "text", key: str = "doc_id", language: str = "lang") -> DataFrame:
    """Per row: whether its fold was held out, the predicted language, and how near its profile is.

    Profiles come from the rows outside fold 0 whose language is known. Repeated rows count
    as often as they occur and give repeated results; other columns are ignored.
    """
    profiles = learn_profiles(docs.filter(fold(F.col(key)) != 0), text, language)
    return docs.select(F.col(key), F.coalesce(fold(F.col(key)) == 0, F.lit(False)).alias("held_out"),
                       predicted(F.col(text), profiles).alias("found")).select(key, "held_out", "found.*")
