"""Approximate nearest neighbours by collision counting.

Vectors are projected on random lines; along each line they stand in a sorted array. A
query opens a window around its own place on every line. A vector inside many windows is
probably near, so those over a collision threshold are verified with their exact inner
product. While the neighbours found are farther than the radius the windows stand for,
the radius grows and the same arrays are read in wider windows.

Largest inner products become smallest distances through one more coordinate, which
brings all vectors to the length of the longest.

Vectors and queries are dealt into blocks of bounded size; each pair of blocks is one
group with arrays of its own, and the best of all blocks are merged for each query.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Settings:
    lines: int = 128
    #: Half the width of a window, in radii.
    reach: float = 1.0
    #: Growth of the radius from one round of windows to the next.
    growth: float = 1.08
    #: How many standard deviations below its expected collisions a neighbour is still found.
    slack: float = 1.25
    block_rows: int = 8192
    query_rows: int = 4096

    @property
    def threshold(self) -> int:
        """Collisions from which a vector is verified."""
        p = erf(self.reach / sqrt(2))
        return max(1, int(self.lines * p - self.slack * sqrt(self.lines * p * (1 - p))))


class Index:
    """The sorted arrays of one block of vectors: the places on each line in order, and the
    rank of every vector among them."""

    def __init__(self, vectors: np.ndarray, longest: float, settings: Settings) -> None:
        self.vectors, self.longest, self.settings = vectors, longest, settings
        lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        self.lines = np.random.default_rng(11).standard_normal((vectors.shape[1] + 1, settings.lines))
        places = (vectors @ self.lines[:-1] + np.outer(lift, self.lines[-1])).T
        order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, order, 1)
        self.rank = np.empty(places.shape, np.uint16)
        np.put_along_axis(self.rank, order, np.arange(len(vectors), dtype=np.uint16)[None], 1)

    def search(self, queries: np.ndarray, k: int, own: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query rows and inner products of about its ``k`` best vectors and others;
        its ``own`` rows are left out."""
        lengths = np.sqrt((queries**2).sum(1))
        at = queries @ self.lines[:-1] * (self.longest / lengths)[:, None]
        found: list = [None] * len(queries)
        few = np.arange(min(8, len(queries)))
        # The radii of a few queries tell where the others can begin: a window wider than
        # needed only adds vectors to verify.
        start = min(self._widen(queries, lengths, at, few, k, own, self.longest / 4, found), default=0.0)
        self._widen(queries, lengths, at, np.arange(len(few), len(queries)), k, own, start, found)
        return found

    def _widen(self, queries, lengths, at, waiting, k, own, radius, found) -> list[float]:
        s, n = self.settings, len(self.vectors)
        radii = []
        while len(waiting):
            low, high = (
                np.stack([row.searchsorted(x, side) for row, x in zip(self.places, (at[waiting] + edge).T, strict=True)], 1)
                for edge, side in ((-s.reach * radius, "left"), (s.reach * radius, "right"))
            )
            low, width = low.astype(np.uint16)[..., None], (high - low).astype(np.uint16)[..., None]
            left = []
            for j, query in enumerate(waiting):
                inside = (self.rank - low[j]) < width[j]
                count = np.add.reduce(inside.view(np.uint8), 0, dtype=np.uint8)
                count[own[query]] = 0
                near = np.flatnonzero(count >= s.threshold)
                wanted = min(k, n - len(own[query]))
                if len(near) >= wanted:
                    products = (self.vectors[near] * queries[query]).sum(1)
                    last = np.partition(products, len(near) - wanted)[len(near) - wanted] if wanted else 0.0
                    apart = 2 * self.longest**2 - 2 * self.longest * last / lengths[query]
                    if sqrt(max(0.0, apart)) <= radius or len(near) == n - len(own[query]):
                        found[query] = near, products
                        radii.append(radius)
                        continue
                left.append(query)
            waiting, radius = np.array(left, int), radius * s.growth
        return radii


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, settings: Settings = Settings()) -> DataFrame:
    """For each query the ``k`` vectors of ``vectors`` (vec_id, embedding) with the largest inner
    products found: query_id, rank from 1, vec_id, score. Equal scores go by vec_id.

    Unusable vectors and null ids take no part. Rows that share a vec_id are one vector,
    the smallest of them. Only vectors of the same length are compared.
    """
    points = (
        vectors.where(F.col("vec_id").isNotNull() & usable("embedding"))
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        .select("vec_id", "embedding", F.size("embedding").alias("width"), is_query.alias("query"))
    )
    squares = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    facts = points.agg(F.count("*").alias("n"), F.count(F.when(F.col("query"), 1)).alias("q"), F.max(squares).alias("most")).first()
    longest = sqrt(facts.most or 1.0) * (1 + 1e-9)
    blocks, chunks = max(1, ceil(facts.n / settings.block_rows)), max(1, ceil(facts.q / settings.query_rows))

    def dealt(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["width", "block", "chunk"]
    stored = points.select("width", "vec_id", "embedding", dealt(blocks, 1).alias("block"), every(chunks).alias("chunk"))
    asked = points.where("query").select("width", "vec_id", "embedding", dealt(chunks, 2).alias("chunk"), every(blocks).alias("block"))

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = left.vec_id.to_numpy()
        own = [np.flatnonzero(ids == query) for query in right.vec_id]
        index = Index(np.stack(left.embedding.to_numpy()).astype(float), longest, settings)
        found = index.search(np.stack(right.embedding.to_numpy()).astype(float), k, own)
        best = [np.lexsort((ids[rows], -products))[:k] for rows, products in found]
        return pd.DataFrame({
            "query_id": np.repeat(right.vec_id.to_numpy(), list(map(len, best))),
            "vec_id": np.concatenate([ids[rows[b]] for (rows, _), b in zip(found, best, strict=True)]),
            "score": np.concatenate([products[b] for (_, products), b in zip(found, best, strict=True)]),
        })

    found = stored.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
