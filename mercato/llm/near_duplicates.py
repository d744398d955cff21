"""Near-duplicate documents by min-max hashing of word shingles.

A document is the set of its distinct five-word shingles. One random permutation of all
shingles gives two signature values, the smallest and the largest under it, so half as
many hashes are evaluated as with minima alone. Groups of values, one per band, collide
for two documents that share three quarters of their shingles in at least one band with a
probability of over 0.99999. Every collision that matters is confirmed on the full sets.

Copies are handled once: documents with equal sets form a class, and only classes are
compared. The groups that collide in several bands are looked at once. A group is compared
in tiles of bounded size, and a tile returns no pairs, only one link per class to the
smallest class that it is connected with there. A large group of near copies therefore
costs comparisons but never a row for each of its pairs, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mercato.llm.components import connected_components, local_roots
from mercato.llm.scratch import materialize
from mercato.llm.tiles import deal_tiles

SHINGLE_WORDS = 5
# A link needs 100 * common shingles >= SIMILARITY * all shingles of the two.
SIMILARITY = 75
# A band joins two minima and two maxima of different permutations.
BANDS, PERMUTATIONS = 32, 64
_random = np.random.default_rng(2024)
_FACTORS = _random.integers(1, 1 << 62, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(1, 1 << 62, PERMUTATIONS, np.uint64)
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
# Classes, and their shingles, of a group in one block; a tile compares two blocks.
TILE_ROWS, TILE_SHINGLES = 256, 1 << 21
# Shingles hashed at a time, so that the work fits the processor's cache.
BLOCK = 1 << 15


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return h ^ (h >> np.uint64(27))


def shingles(text: str) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are split at ASCII white space after A-Z are put in lower case. A text of fewer
    than five words is one shingle, a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = _mixed(total * _STEP + h[i:i + count])
    return np.unique(total)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys per non-empty set."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values = np.concatenate(sets)
    low, high = (np.empty((len(sets), PERMUTATIONS), np.uint64) for _ in range(2))
    for p in range(PERMUTATIONS):
        order = values * _FACTORS[p] + _SHIFTS[p]
        low[:, p] = np.minimum.reduceat(order, starts)
        high[:, p] = np.maximum.reduceat(order, starts)
    keys = np.empty((len(sets), BANDS), np.uint64)
    for b in range(BANDS):
        first, second = 2 * b, 2 * b + 1
        key = np.full(len(sets), b + 1, np.uint64)
        for part in (low[:, first], low[:, second], high[:, first - 2], high[:, second - 2]):
            key = _mixed(key * _STEP + part)
        keys[:, b] = key
    return keys.view(np.int64)


def _blocks(sets: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    block, size = [], 0
    for s in sets:
        block.append(s)
        size += len(s)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t.as_py()) for t in batch.column(2)]
        full = [s for s in sets if len(s)]
        rows = iter(np.concatenate([band_keys(b) for b in _blocks(full)]) if full else [])
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.array([next(rows) if len(s) else None for s in sets], pa.list_(pa.int64()))],
            ["key", "text_key", "n_shingles", "digest", "bands"])


def _add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t.as_py()).tobytes() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["digest", "shingles"])


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))  # whole numbers, exact in double precision
    width = 4096
    for first in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[part], column[part] - first] = 1
        common += has @ has.T
    return common


def _link_tile(tile: pa.Table) -> pa.Table:
    """One link for each class of a tile that is connected with a smaller one there."""
    digests = tile.column("digest").to_pylist()
    sets = [np.frombuffer(v, np.uint64) for v in tile.column("shingles").to_pylist()]
    size = np.array([len(s) for s in sets])
    common = common_counts(sets)
    linked = 100 * common >= SIMILARITY * (size[:, None] + size[None, :] - common)
    root = local_roots(len(sets), *np.nonzero(np.triu(linked, 1)))
    linked = np.flatnonzero(root != np.arange(len(sets)))
    return pa.table({"a": pa.array([digests[i] for i in linked], pa.binary()),
                     "b": pa.array([digests[root[i]] for i in linked], pa.binary())})


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """Classes by the groups in which they collide; groups with the same members count once."""
    banded = classes.select("digest", "n_shingles", F.explode("bands").alias("band"))
    member = F.xxhash64("digest")
    groups = (banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(member).alias("x"),
                                         F.bit_xor(F.xxhash64(member)).alias("y"))
              .filter("n > 1").groupBy("n", "x", "y").agg(F.min("band").alias("band")))
    return banded.join(groups.select("band"), "band")


def _grouped(docs: DataFrame, text: str, key: str) -> DataFrame:
    """The rows of :func:`near_duplicates`, and whether each one ``stays`` when its group is cut down to one document."""
    body = F.coalesce(F.col(text), F.lit(""))
    source = docs.select(F.col(key).alias("key"), F.xxhash64(body).alias("text_key"), body.alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    signed = materialize(source.mapInArrow(
        _sign, f"key {kind}, text_key long, n_shingles long, digest binary, bands array<long>"))
    classes = signed.filter("digest is not null").groupBy("digest").agg(
        F.min(F.struct(F.col("key").isNull().alias("last"), "key", "text_key")).alias("first"),
        F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")).select(
            "digest", "bands", "n_shingles", "first.key", "first.text_key")
    candidates = materialize(_candidate_groups(classes))

    # The texts of the classes that collide are read again: keeping every set would cost more than the texts.
    wanted = classes.drop("bands", "n_shingles").join(candidates.select("digest").distinct(), "digest")
    same = source["key"].eqNullSafe(wanted["key"]) & (source["text_key"] == wanted["text_key"])
    found = source.join(wanted, same).select("digest", "text").dropDuplicates(["digest"])
    sets = materialize(found.mapInArrow(_add_shingles, "digest binary, shingles binary"))
    share = F.greatest(F.lit(1 / TILE_ROWS), F.col("n_shingles") / TILE_SHINGLES)
    tiles = deal_tiles(candidates, ["band"], "digest", share).drop("n_shingles").join(sets, "digest")
    links = tiles.groupBy("band", "low", "high").applyInArrow(_link_tile, "a binary, b binary")

    connected = connected_components(links).withColumnRenamed("node", "digest")
    joined = classes.select("digest", "key", "text_key").join(connected, "digest", "left").withColumn(
        "component", F.coalesce("component", "digest"))
    smallest = joined.groupBy("component").agg(
        F.min(F.struct(F.col("key").isNull().alias("last"), "key", "text_key")).alias("chosen"))
    by_class = joined.join(smallest, "component").select(
        "digest", F.col("chosen.key").alias("component_key"), F.col("chosen.text_key").alias("component_text"))
    return signed.select("key", "text_key", "n_shingles", "digest").join(by_class, "digest", "left").select(
        F.col("key").alias(key), "text_key", "n_shingles",
        F.coalesce("component_key", "key").alias("component_id"),
        F.coalesce(F.col("key") == F.coalesce("component_key", "key"), F.lit(False)).alias("kept"),
        (F.col("digest").isNull() | F.col("key").eqNullSafe(F.col("component_key"))
         & (F.col("text_key") == F.col("component_text"))).alias("stays"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: the size of its shingle set and the smallest id among its near duplicates.

    ``text_key`` is a hash of the text, which tells rows apart that share an id. A null text
    counts as an empty one; texts without words are linked with nothing, not even each
    other. Repeated rows are copies like any others. Other columns are ignored.
    """
    return _grouped(docs, text, key).drop("stays")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they are.

    The one with the smallest id stays, and among texts that share it the one with the smallest
    hash; a document without an id stays only if no document of its group has one. Documents
    without words all stay. Of rows that are the same document again, one stays.
    """
    kept = _grouped(docs, text, key).filter("stays")
    once = kept.groupBy(F.col(key).alias("__key"), F.col("text_key").alias("__text")).agg(F.count(F.lit(1)).alias("__n"))
    same = (F.col(key).eqNullSafe(F.col("__key"))
            & (F.xxhash64(F.coalesce(F.col(text), F.lit(""))) == F.col("__text")))
    found = docs.join(once, same)
    single = found.filter("__n = 1").select(*[docs[c] for c in docs.columns])
    again = found.filter("__n > 1").dropDuplicates(["__key", "__text"]).select(*[docs[c] for c in docs.columns])
    return single.unionByName(again)
