"""Near-duplicate vectors within a label, by quantised products with proven error bounds.

Unit vectors are rounded to 8-bit components with one scale each. The product of two
rounded vectors differs from their cosine by at most ``e * |y| + f``, where ``e`` and ``f``
are the lengths of the rounding errors and ``|y|`` is the length of the second rounded
vector. Pairs that this keeps below the threshold are done with; the others are computed
again in double precision from the given vectors, so the result is exact.

Equal vectors are compared once and counted as often as they occur. Each label's vectors
are compared in tiles of bounded size. A tile returns a count and one link per vector,
never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components, local_roots
from mercato.llm.scratch import materialize
from mercato.llm.tiles import deal_tiles
from mercato.llm.vectors import matrix, usable

TILE_ROWS = 1024
# Pairs computed again at a time.
PAIRS = 200_000


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components, the scale of each row, the length of its rounding error and of the rounded row."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    rounded = codes * scale
    return codes, scale[:, 0], np.linalg.norm(unit - rounded, axis=1), np.linalg.norm(rounded, axis=1)


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the rows of ``a`` and ``b`` whose cosine is at least ``threshold``."""
    na, nb = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    codes_a, scale_a, error_a, _ = quantise(a / na[:, None])
    codes_b, scale_b, error_b, length_b = quantise(b / nb[:, None])
    # Sums of 8-bit products stay whole numbers in single precision up to 1,040 components.
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    product = (codes_a.astype(exact) @ codes_b.astype(exact).T) * scale_a[:, None] * scale_b
    bound = error_a[:, None] * length_b + error_b + 1e-9
    i, j = np.nonzero(product + bound >= threshold)
    keep = [np.einsum("ij,ij->i", a[i[s:s + PAIRS]], b[j[s:s + PAIRS]])
            / (na[i[s:s + PAIRS]] * nb[j[s:s + PAIRS]]) >= threshold for s in range(0, len(i), PAIRS)]
    keep = np.concatenate(keep) if keep else np.empty(0, bool)
    return i[keep], j[keep]


def _compare(threshold: float):
    def run(tile: pa.Table) -> pa.Table:
        block = tile.column("block").to_numpy()
        low, high = np.flatnonzero(block == tile.column("low")[0].as_py()), np.flatnonzero(block == tile.column("high")[0].as_py())
        vectors, copies = matrix(tile.column("vector")), tile.column("copies").to_numpy()
        ids = tile.column("id").to_numpy()
        same = tile.column("low")[0] == tile.column("high")[0]
        i, j = similar_pairs(vectors[low], vectors[high], threshold)
        i, j = low[i], high[j]
        if same:
            i, j = i[i < j], j[i < j]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        root = local_roots(len(ids), i, j)
        at = np.flatnonzero(links)
        return pa.table({"id": pa.array(ids[at], pa.binary()), "links": links[at], "root": pa.array(ids[root[at]], pa.binary())})

    return run


def vector_duplicates(vectors: DataFrame, threshold: float = 0.93, vector: str = "embedding", label: str = "label",
                      key: str = "vec_id") -> DataFrame:
    """Per row: how many others of its label have a cosine of at least ``threshold``, and its component.

    ``component_id`` is the smallest id that links lead to, the row's own included. Vectors
    that are null, zero or hold null or non-finite components, and those without a label or
    id, link with nothing; vectors of different length are not compared. Repeated rows are
    linked like any equal vectors. An empty table gives an empty one.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.size(vector).alias("size"),
                          F.col(vector).cast("array<double>").alias("vector"),
                          (usable(F.col(vector)) & F.col(label).isNotNull() & F.col(key).isNotNull()).alias("used"))
    one = ["label", "size", "vector"]
    # A class is known by its smallest id and a hash of its vector, which tells classes apart that share an id.
    classes = materialize(rows.filter("used").groupBy(*one).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                          .withColumn("class", F.unhex(F.concat(*[F.lpad(F.hex(c), 16, "0") for c in (F.col("id"), F.xxhash64(*one))]))))
    tiles = deal_tiles(classes.select("class", "label", "size", "vector", "copies"), ["label", "size"], "class", F.lit(1 / TILE_ROWS))
    found = materialize(tiles.withColumnRenamed("class", "id").groupBy("label", "size", "low", "high").applyInArrow(
        _compare(threshold), "id binary, links long, root binary"))
    links = found.groupBy(F.col("id").alias("class")).agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).select(
        F.col("node").alias("class"), "component")
    placed = classes.join(links, "class", "left").join(component, "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    by_vector = placed.join(smallest, "component").select(
        *one, F.lit(True).alias("used"), "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.join(by_vector, [*one, "used"], "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
