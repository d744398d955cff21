"""Connected components of a graph of links, without ever gathering a component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.scratch import discard, materialize

# Tasks that the links of one node are dealt over.
PARTS = 64


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _with_least(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``edges`` with the smallest ``b`` of each ``a`` as ``low``, and that value alone per ``a``.

    The links of a node are dealt over parts, so that one with a large share of all links occupies many tasks.
    """
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    by_part = dealt.groupBy("a", "part").agg(F.min("b").alias("low"))
    least = by_part.groupBy("a").agg(F.min("low").alias("low"))
    return dealt.join(by_part.drop("low").join(least, "a"), ["a", "part"]).drop("part"), least


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``component``, for every linked node.

    ``links`` has columns ``a`` and ``b``; order, repeats and self-links do not matter.
    Large and small stars alternate: each node connects its larger neighbours, then its
    smaller ones, to the smallest it knows, until only stars remain. Every step aggregates
    and joins by node, and its edges are written out, so rounds do not pile up lineage.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a <> b").distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both)[0].filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        known, least = _with_least(large)
        small = (known.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(least.select("a", F.col("low").alias("b"))))
        last, edges = edges, materialize(small.distinct())
        discard(last)
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes ``0 .. size - 1`` linked by pairs ``a[i]``, ``b[i]``: the smallest node reachable from each."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new][root]
        if (new == root).all():
            return root
        root = new
