"""Phrases whose words occur together far more often than apart, per language.

Phrases of several lengths are counted at once by dynamic itemset counting. The texts are
dealt into shards that are scanned in a cycle. Counting starts with the single words. As
soon as both phrases that a longer one consists of have reached the threshold, the longer
one becomes active with the next scan, and it is counted until every shard has passed
once. So its count is exact, and phrases with a rare part are never counted.

Which phrases are frequent is known to the workers through an array of fixed size. It
gives, for the hash of a phrase, the scan from which on it counts as frequent. Where two
phrases share a place, one of them may become active early: that costs work but changes no
count. The counts themselves are kept and added up by Spark, under the whole phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mercato.llm.scratch import discard, materialize

THRESHOLD = 10
MAX_WORDS = 3
SHARDS = 2
# A phrase is dropped if a longer one holds it in at least this share of its occurrences.
CONTAINED_PERCENT = 50
SCORE_UNIT = 1_000_000
# The array of frequent phrases has two to the power of this many places, one byte each.
FILTER_BITS = 24
NEVER = 255
# Bytes of text counted at a time.
BLOCK = 1 << 22

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_IN_WORD[list(b" \t.,;:!?\n\v\f\r")] = False
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
# One row per phrase and language: the language, a tab and the phrase; what ``_marked`` packs; and the number.
_COUNTS = "entry string, mark long, n long"


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    h = first * _STEP + second
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return h ^ (h >> np.uint64(27))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int32)


def _marked(start: np.ndarray, size: int, slots: np.ndarray) -> np.ndarray:
    """The scan in which a phrase became active, its number of words and its place, as one number; all follow from the phrase."""
    return (start << 40) + (size << 32) + slots


def _start() -> Column:
    return F.shiftright("mark", 40)


def _size() -> Column:
    return F.shiftright("mark", 32).bitwiseAND(255)


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """All words of the texts in order, in lower case, and whether each continues the piece of the one before it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    inside, begins = _IN_WORD[data], offsets[:-1] - offsets[0]
    begins = begins[begins < len(data)]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    before[begins] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[begins[begins > 0] - 1] = False
    sizes = np.flatnonzero(inside & ~after) + 1 - starts
    continues = np.ones(len(starts) + 1, bool)
    continues[np.searchsorted(starts, np.concatenate([begins, np.flatnonzero(_BREAK[data])]))] = False
    places = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data[inside])), continues[:-1]


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about ``BLOCK`` bytes."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, int(ends[first]) + BLOCK)))
        yield texts[first:last]
        first = last


def count_active(texts: pa.Array, seed: int, frequent: np.ndarray, step: int, shards: int,
                 max_words: int) -> Iterator[tuple[int, np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Counts of the phrases that are active in scan ``step``, by size: scans they started in, phrases, places and numbers."""
    words, continues = split_words(texts)
    coded = words.dictionary_encode()
    phrase = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    names = texts_of = coded.dictionary
    keys = hashes = np.fromiter((xxh64_intdigest(w.as_buffer(), seed) for w in names), np.uint64, len(names))
    last = np.arange(len(names))
    begun = np.zeros(len(names), np.int64)
    slots = _slots(hashes)
    if step < shards:
        yield 1, begun, names, slots, np.bincount(phrase, minlength=len(names))
    for size in range(2, max_words + 1):
        # phrase[i] is the number of the phrase of one word less that starts at word i, or -1.
        since = np.append(frequent[slots], NEVER)
        known = since[phrase] != NEVER
        at = np.flatnonzero(known[:-1] & known[1:] & (continues[1:] if size == 2 else True))
        pairs, place, n = np.unique(phrase[at] * len(texts_of) + phrase[at + 1], return_inverse=True, return_counts=True)
        first, second = np.divmod(pairs, max(1, len(texts_of)))
        # A part on a shared place may count as frequent before it is counted itself: only then does the phrase start.
        begun = np.maximum(np.maximum(since[first], since[second]), np.maximum(begun[first], begun[second]))
        phrase = np.full(len(phrase), -1, np.int64)
        phrase[at] = place
        last = last[second]
        hashes = _joined(hashes[first], keys[last])
        slots = _slots(hashes)
        texts_of = pc.binary_join_element_wise(texts_of.take(pa.array(first)), names.take(pa.array(last)), " ")
        active = step < begun + shards
        yield size, begun[active], texts_of.filter(pa.array(active)), slots[active], n[active]


def _scan(frequent, step: int, shards: int, max_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                seed = xxh64_intdigest(lang.encode())
                for block in _blocks(texts):
                    for size, start, phrases, slots, n in count_active(block, seed, frequent.value, step, shards, max_words):
                        entries = pc.binary_join_element_wise(pa.scalar(lang), phrases, "\t")
                        yield pa.RecordBatch.from_arrays([entries, pa.array(_marked(start, size, slots)), pa.array(n.astype(np.int64))],
                                                         ["entry", "mark", "n"])
    return run


def _mark_frequent(frequent: np.ndarray, counts: DataFrame, threshold: int, max_words: int, step: int) -> bool:
    """Enter the phrases that have reached the threshold as frequent from ``step`` on; False if there is no new one.

    Spark builds the bitmap of their places, so what arrives here is bounded by the size of the array.
    """
    slot = F.col("mark").bitwiseAND((1 << 32) - 1) + 1  # Spark's bitmaps hold whole numbers from 1 on
    maps = counts.filter((F.col("n") >= threshold) & (_size() < max_words)).groupBy(
        F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = False
    for r in maps.collect():
        places = np.flatnonzero(np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little"))
        places += (r["bucket"] - 1) * len(r["bits"]) * 8
        places = places[frequent[places] == NEVER]
        frequent[places] = step
        found |= len(places) > 0
    return found


def count_phrases(texts: DataFrame, threshold: int = THRESHOLD, max_words: int = MAX_WORDS, shards: int = SHARDS) -> DataFrame:
    """Exact counts (``lang``, ``size``, ``phrase``, ``n``) of all words, and of all longer phrases that reach the threshold.

    ``texts`` has columns ``lang`` and ``text`` without nulls.
    """
    spark = texts.sparkSession
    dealt = materialize(texts.select("lang", "text", (F.monotonically_increasing_id() % shards).cast("int").alias("shard")), ["shard"])
    frequent = np.full(1 << FILTER_BITS, NEVER, np.uint8)
    counted, step, newest = [], 0, 0
    # A phrase that becomes active with scan s is complete after scan s + shards - 1.
    while step < newest + shards:
        known = spark.sparkContext.broadcast(frequent)
        rows = dealt.filter(F.col("shard") == step % shards).select("lang", "text").mapInArrow(
            _scan(known, step, shards, max_words), _COUNTS)
        if counted:
            rows = rows.unionByName(counted[-1].filter(_start() + shards > step))
        totals = rows.groupBy("entry").agg(F.min("mark").alias("mark"), F.sum("n").alias("n"))
        # Phrases that have now passed every shard stay only if they are frequent; words all count for the total.
        counted.append(materialize(totals.filter((_start() + shards > step + 1) | (_size() == 1) | (F.col("n") >= threshold))))
        known.unpersist()
        if _mark_frequent(frequent, counted[-1], threshold, max_words, step + 1):
            newest = step + 1
        step += 1
    complete = reduce(DataFrame.unionByName, (
        c.filter(_start() + shards == i + 1) for i, c in enumerate(counted)))
    counts = materialize(complete.select(F.regexp_extract("entry", r"(?s)^(.*)\t", 1).alias("lang"), _size().cast("int").alias("size"),
                                         F.substring_index("entry", "\t", -1).alias("phrase"), "n"))
    discard(dealt, *counted)
    return counts


def _part(first: Column, size: Column) -> Column:
    """The ``size`` words of the phrase from word ``first`` on, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def mine_phrases(docs: DataFrame, text: str = "text", language: str = "lang", top: int = 2000, threshold: int = THRESHOLD,
                 max_words: int = MAX_WORDS, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than chance would have it.

    A phrase with ``a`` occurrences is cut where its parts, with ``l`` and ``r``, score lowest:
    ``floor(1000000 * a * a / (l * r))``. Phrases that mostly occur inside a longer one are left out. ``n``
    counts all words of the language. Rows without a language belong to ``und``, null texts are empty,
    repeated rows count as often as they occur, and an empty table has no phrases.
    """
    texts = docs.select(F.coalesce(language, F.lit("und")).alias("lang"), F.col(text).alias("text")).filter(F.length("text") > 0)
    counts = count_phrases(texts, threshold, max_words, shards)
    totals = counts.filter("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    parts = counts.filter((F.col("size") < max_words) & (F.col("n") >= threshold)).select("lang", "phrase", "n")
    phrases = counts.filter("size > 1").withColumnRenamed("n", "a")

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: _part(i, k))))
    inside = phrases.filter("size > 2").select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    own = phrases.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PERCENT * F.col("a")))

    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"),
        _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")}
    score = F.call_function("div", F.lit(SCORE_UNIT).cast("decimal(7,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # The best of each part first, so that the task that ranks a language gets a bounded number of rows.
    best = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(16)).alias("part"))
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
