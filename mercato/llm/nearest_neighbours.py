"""Nearest neighbours by randomly rotated one-bit codes with an exact final ranking.

Vectors are centred, scaled to length one and rotated by one random orthogonal matrix. Of
each rotated vector only the signs are kept, packed into bits, with two numbers: its
distance from the centre, and how well its signs match it. From these, the inner product
with a query is estimated without bias, with an error bound that follows from the match.
A vector is ranked by its exact distance only if, within that bound, it could be among the
nearest. The bound holds for nearly every pair, not for all, so recall is close to one.

The searched vectors are dealt into blocks and the queries into others, and each pair of
blocks is one task's work that returns only its best few per query.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.scratch import materialize
from mercato.llm.vectors import matrix, usable

# Half-width of the error bound in standard deviations of the estimate.
BOUND = 3.5
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
SEED = 7


@lru_cache(8)
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance from the centre, and inner product of each unit vector with its signs."""
    moved = (vectors - centre) @ rotation(vectors.shape[1])
    norm = np.linalg.norm(moved, axis=1)
    match = np.abs(moved).sum(axis=1) / (np.maximum(norm, 1e-300) * np.sqrt(vectors.shape[1]))
    return np.packbits(moved > 0, axis=1), norm, match


def distance_bounds(bits: np.ndarray, norm: np.ndarray, match: np.ndarray, queries: np.ndarray,
                    centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the squared distances, one row per query."""
    size = queries.shape[1]
    moved = (queries - centre) @ rotation(size)
    length = np.linalg.norm(moved, axis=1, keepdims=True)
    unit = (moved / np.maximum(length, 1e-300)).astype(np.float32)
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    match = np.maximum(match, 1e-9)
    cosine = (unit @ signs.T) / np.sqrt(size) / match
    error = BOUND * np.sqrt(np.maximum(0, 1 - match ** 2)) / match / np.sqrt(max(1, size - 1))
    base, scale = norm ** 2 + length ** 2, 2 * norm * length
    slack = 1e-5 * (base + 1e-30)
    return base - scale * (cosine + error) - slack, base - scale * (cosine - error) + slack


def _search(k: int, centres: dict[int, list[float]]):
    def run(found: pa.Table, asked: pa.Table) -> pa.Table:
        rows: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(found) and len(asked):
            vectors, queries = matrix(found.column("vector")), matrix(asked.column("wanted"))
            bits = np.frombuffer(b"".join(found.column("bits").to_pylist()), np.uint8).reshape(len(found), -1)
            low, high = distance_bounds(bits, found.column("norm").to_numpy(), found.column("match").to_numpy(),
                                        queries, np.array(centres[vectors.shape[1]]))
            ids = found.column("id").to_numpy()
            for i, (query, query_id) in enumerate(zip(queries, asked.column("query").to_pylist())):
                other = ids != query_id
                worst = np.partition(high[i][other], k - 1)[k - 1] if other.sum() > k else np.inf
                near = np.flatnonzero(other & (low[i] <= worst))
                exact = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], exact))[:k]
                rows["query_id"] += [query_id] * len(best)
                rows["vec_id"] += ids[near][best].tolist()
                rows["score"] += exact[best].tolist()
        return pa.table(rows, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    return run


def _encode_rows(centres: dict[int, list[float]]):
    def run(batches):
        for batch in batches:
            by_size: dict[int, list[int]] = {}
            for i, n in enumerate(batch.column("size").to_pylist()):
                by_size.setdefault(n, []).append(i)
            for n, at in by_size.items():
                part = batch.take(pa.array(at))
                bits, norm, match = encode(matrix(pa.chunked_array([part.column("vector")])), np.array(centres[n]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(norm), pa.array(match)],
                    [*part.schema.names, "bits", "norm", "match"])

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding",
                       key: str = "vec_id") -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``is_query`` holds.

    Distances are Euclidean, in double precision on the given vectors; ties go to the
    smaller id. Vectors that are null, zero or hold null or non-finite components neither
    ask nor are found, and vectors of different length do not meet. Repeated rows are taken
    once. With fewer than ``k`` others, all are returned; an empty table gives no rows.
    """
    rows = vectors.filter(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.size(vector).alias("size"),
        F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    # One mean vector for each vector length.
    longest = rows.agg(F.max("size")).first()[0] or 0
    means = rows.groupBy("size").agg(*[F.avg(F.try_element_at("vector", F.lit(i + 1))).alias(f"m{i}") for i in range(max(1, longest))])
    centres = {r["size"]: [r[f"m{i}"] for i in range(r["size"])] for r in means.collect()}

    index = materialize(rows.dropDuplicates(["id", "size", "vector"]).mapInArrow(
        _encode_rows(centres), "id long, size int, vector array<double>, asks boolean, bits binary, norm double, match double"))
    sizes = index.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"),
                                      F.greatest(F.lit(1), F.ceil(F.count_if("asks") / BLOCK_QUERIES)).cast("int").alias("parts"))
    dealt = index.join(F.broadcast(sizes), "size")
    found = (dealt.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    asked = (dealt.filter("asks").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    place = ["size", "block", "part"]
    near = found.select(*place, "id", "vector", "bits", "norm", "match").groupBy(*place).cogroup(
        asked.select(*place, "id", "vector").toDF(*place, "query", "wanted").groupBy(*place)).applyInArrow(
            _search(k, centres), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
