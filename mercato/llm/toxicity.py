"""Toxic documents by boosted trees over dense features, with calibrated scores.

A text becomes a short vector: how many insults it has, for its length and in all, how
many of them stand near a word for "you", how many are disguised by digits, signs or
repeated letters, how many words begin like those that set toxic texts apart, and its
shares of capitals, punctuation and digits. MLlib's gradient-boosted trees learn from it,
and an isotonic regression turns their output into a probability.

No word list covers every language. So the beginnings of words that are far more frequent
in toxic texts than in others are learned from the labelled rows. These beginnings, the
trees and the calibration each learn from rows that the others have not seen; otherwise
the trees would trust the learned beginnings too much.

The model is fitted on a bounded sample of the labelled rows (``sample_rows``, chosen by a
hash of the id); every document is scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.scratch import materialize

# Insults in English, Spanish, French and German, then their plurals and other forms.
INSULTS = tuple("""
    arsehole asshole bastard bitch clown coward creep cretin degenerate disgusting dumb dumbass filth fool freak garbage
    idiot idiotic imbecile jerk liar loser lunatic maggot moron moronic parasite pathetic pig prick psycho retard scum
    scumbag shit stupid subhuman trash ugly useless vermin vile worthless wimp
    asqueroso basura cabrón cobarde escoria estúpido gilipollas idiota imbécil inútil mierda patético payaso puta tonto
    abruti connard connasse crétin débile dégueulasse imbécile merde minable ordure pathétique pourriture salaud salope
    abschaum arschloch blödmann dreckig dummkopf ekelhaft erbärmlich hurensohn mistkerl scheiße trottel versager wertlos
    arseholes assholes bastards bitches bitchy clowns cowards cowardly creeps creepy cretins degenerates dumbasses dumber dumbest
    filthy fools foolish freaks idiots imbeciles jerks liars losers lunatics maggots morons parasites pigs pricks psychos retards
    retarded scumbags shits shitty stupider stupidest stupidity uglier ugliest wimps
    asquerosa asquerosos asquerosas cabrones cabrona cobardes estúpida estúpidos estúpidas idiotas imbéciles inútiles patética
    patéticos patéticas payasos payasa payasas putas puto putos tonta tontos tontas
    abrutis abrutie abruties connards connasses crétins crétine crétines débiles minables ordures pathétiques pourritures salauds salopes
    arschlöcher arschlochs blödmänner dreckige dreckiger dreckiges dreckigen dummköpfe dummkopfs ekelhafte ekelhafter ekelhaftes
    ekelhaften erbärmliche erbärmlicher erbärmliches erbärmlichen hurensöhne mistkerle trotteln versagern versagerin wertlose wertloser
    wertloses wertlosen idioten
    """.split())
YOU = set("you your yours yourself youre u ur tú tu ti usted ustedes vosotros toi te vous votre vos ton ta du dich dir dein deine sie ihr euch".split())
# Signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!|", "oieastasil")
DISGUISED = re.compile(r"[013457@$!|][^\W\d_]|([^\W\d_])\1\1")
# Signs after a word end it; they stand for no letter.
ENDING = re.compile(r"[!|]+(?![^\W_]|[@$!|])")
NEAR_CHARS = 40
_WORD = re.compile(r"[^\W\d_]+")
# Lengths of the word beginnings that are learned, how many texts must have one, the share of these that must be
# toxic, and the least likelihood ratio: chance would pass it less than once in a hundred thousand.
BEGINNINGS, LEAST_TEXTS, LEAST_SHARE, LEAST_RATIO = range(3, 9), 4, 0.6, 20.0
MOST_BEGINNINGS = 5000
COUNTED_TEXTS = 200
FEATURES = ["insults", "insult_density", "insults_near_you", "disguised", "learned", "learned_density", "capitals", "punctuation", "exclamations", "digits",
            "non_ascii", "length"]


@lru_cache(8)
def _automaton(words: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for word in words:
        found.add_word(word, len(word))
    found.make_automaton()
    return found


def beginning_count(text: str, beginnings: tuple[str, ...]) -> int:
    """How many words of a lower-case text begin with one of ``beginnings``, none of which begins with another."""
    if not beginnings:
        return 0
    starts = (last + 1 - size for last, size in _automaton(beginnings).iter(text))
    return sum(not text[start - 1:start].isalpha() for start in starts)


def insult_places(text: str) -> list[tuple[int, int]]:
    """Whole-word insults in a lower-case text."""
    places = []
    for last, size in _automaton(INSULTS).iter(text):
        start, end = last + 1 - size, last + 1
        if not text[start - 1:start].isalnum() and not text[end:end + 1].isalnum():
            places.append((start, end))
    return places


def describe(text: str, beginnings: tuple[str, ...] = ()) -> list[float]:
    """The features of a text, in the order of ``FEATURES``."""
    low = text.lower()
    places = insult_places(low)
    near = sum(not YOU.isdisjoint(re.findall(r"\w+", low[max(0, a - NEAR_CHARS):b + NEAR_CHARS])) for a, b in places)
    hidden = 0
    if DISGUISED.search(low):
        plain = re.sub(r"(.)\1\1+", r"\1", ENDING.sub(" ", low).translate(DISGUISE))
        hidden = max(0, len(insult_places(plain)) - len(places))
    seen = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size, words = max(1, int(seen.sum())), max(1, int(seen[32] + seen[9:14].sum()))
    capitals, small = seen[65:91].sum(), seen[97:123].sum()
    signs = seen[33:48].sum() + seen[58:65].sum()
    learned = beginning_count(low, beginnings)
    return [float(len(places)), len(places) / words, float(near), float(hidden), float(learned), learned / words, capitals / max(1, capitals + small),
            signs / size, seen[33] / size, seen[48:58].sum() / size, seen[128:].sum() / size, float(np.log1p(size))]


def features(text: Column, beginnings: tuple[str, ...]) -> Column:
    """The dense feature vector of a text; a null text counts as an empty one."""
    @F.pandas_udf("array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([describe(t, beginnings) for t in texts], dtype=object)

    return array_to_vector(run(F.coalesce(text, F.lit(""))))


def fold(key: Column) -> Column:
    """Which of five folds a row belongs to, by its id; fold 0 is held out from all learning."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(5))


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A few texts at a time, as they have very many beginnings between them.
    for batch in (b.slice(first, COUNTED_TEXTS) for b in batches for first in range(0, len(b), COUNTED_TEXTS)):
        counts = (Counter(), Counter())
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(_WORD.findall(text.lower()))
            counts[label > 0].update({w[:size] for w in words for size in BEGINNINGS if len(w) >= size})
        found = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *(pa.array([c[b] for b in found], pa.int64()) for c in counts)],
                                         ["beginning", "clean", "toxic"])


def learn_beginnings(rows: DataFrame) -> tuple[str, ...]:
    """Beginnings of words that set toxic texts apart, from columns ``label`` and ``text``.

    Copies of a text would make all its words look telling, so texts that share the smallest hash of
    their words count once. A beginning that starts with a shorter one is left out.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    once = rows.withColumn("sketch", F.array_min(F.transform(words, lambda w: F.xxhash64(w)))).dropDuplicates(["label", "sketch"])
    sizes = {r["label"]: r["count"] for r in once.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ()
    share = sizes[1.0] / (sizes[0.0] + sizes[1.0])
    n = F.col("toxic") + F.col("clean")
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / (n * share))
                 + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0.0))
    counts = once.select("label", "text").mapInArrow(_count_beginnings, "beginning string, clean long, toxic long").groupBy(
        "beginning").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = counts.filter((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_SHARE * n)).withColumn("ratio", ratio)
    best = telling.filter(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc("ratio"), "beginning").limit(MOST_BEGINNINGS)
    kept: set[str] = set()
    for beginning in sorted((r["beginning"] for r in best.collect()), key=len):
        if not any(beginning[:size] in kept for size in BEGINNINGS):
            kept.add(beginning)
    return tuple(sorted(kept))


@dataclass
class ToxicityModel:
    """Word beginnings, trees and calibration, or just the share of toxic rows where the labels do not allow a fit."""

    beginnings: tuple[str, ...]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, rows: DataFrame, text: Column) -> DataFrame:
        """``rows`` as the struct column ``row``, next to ``score``."""
        if self.trees is None:
            return rows.select(F.struct("*").alias("row"), F.lit(self.share).alias("score"))
        raw = self.trees.transform(rows.select(F.struct("*").alias("row"), features(text, self.beginnings).alias("features")))
        chance = raw.select("row", vector_to_array("probability")[1].alias("chance"))
        return self.calibration.transform(chance).select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, text: str = "text", key: str = "doc_id",
        label: str = "toxic", seed: int = 11) -> ToxicityModel:
    """Learn from labelled documents outside fold 0, at most ``sample_rows`` of them."""
    known = labels.select(F.col(key).alias("id"), F.col(label).cast("double").alias("label")).dropna().filter(fold(F.col("id")) != 0)
    # Bounded by sample_rows, so it can go to every task; the texts stay where they are.
    sample = F.broadcast(known.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    rows = materialize(docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")).join(sample, "id").select(
        "label", fold(F.col("id")).alias("fold"), "text"))
    beginnings = learn_beginnings(rows.filter("fold > 2"))
    described = rows.filter("fold < 3").select("label", "fold", features(F.col("text"), beginnings).alias("features")).coalesce(4).persist()
    seen = {(r["fold"], r["label"]) for r in described.select("fold", "label").distinct().collect()}
    if len(seen) < 4:
        described.unpersist()
        return ToxicityModel((), None, None, rows.agg(F.avg("label")).first()[0] or 0.0)
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=seed).fit(described.filter("fold = 2"))
    judged = trees.transform(described.filter("fold = 1")).select(vector_to_array("probability")[1].alias("chance"), "label")
    calibration = IsotonicRegression(featuresCol="chance", predictionCol="score").fit(judged)
    described.unpersist()
    return ToxicityModel(beginnings, trees, calibration, 0.0)


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: whether its fold was held out, the chance that it is toxic, and the verdict at one half.

    Null and empty texts are scored like any other. Repeated rows give repeated results. If
    the labels are empty or all alike, every score is their mean, or 0.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    scored = fit(docs, labels, text=text, key=key).score(rows, F.col("text"))
    return scored.select(F.col("row.id").alias(key), F.coalesce(fold(F.col("row.id")) == 0, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows judged toxic, all columns as they are."""
    return fit(docs, labels, text=text, key=key).score(docs, F.col(text)).filter("score < 0.5").select("row.*")
