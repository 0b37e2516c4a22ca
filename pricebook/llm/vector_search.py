"""Nearest neighbours of chosen vectors, by vantage-point trees.

Vectors are dealt into shards by a hash of their id, queries into blocks, and
each pair of a shard and a block is searched in one task: a tree of balls is
built over the shard, and all queries of the block descend it together.  Where
a query's distance to a ball's surface exceeds its current k-th best distance
times ``factor``, the other side is left out.  By the triangle inequality
nothing is lost at factor 1; smaller factors visit less and may miss some.

Vectors that are null, zero, of another length than most or hold nulls or
non-finite numbers take no part.  Distances are Euclidean in double precision;
ties go to the smaller id.  Rows that repeat an id are candidates of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors per shard and queries per block, about.
SHARD_ROWS = 50_000
BLOCK_ROWS = 5_000
LEAF_ROWS = 128
PRUNING_FACTOR = 1.0
#: Share of two distances by which rounding may move their difference; without it, exact ties could be left out.
ROUNDING = 1e-12


class Tree:
    """Vantage-point tree over the rows of a matrix."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        """(centre row, radius, inside, outside), or the rows of a leaf."""
        if len(rows) <= LEAF_ROWS:
            return rows
        # The row farthest from the first one lies at the edge, which cuts better than the middle.
        centre = rows[distances(self.vectors[rows[:1]], self.vectors[rows])[0].argmax()]
        rest = rows[rows != centre]
        away = distances(self.vectors[centre : centre + 1], self.vectors[rest])[0]
        radius = np.median(away)
        inside = away < radius
        if not inside.any():
            return rows  # more than half of the rows are copies
        return centre, radius, self._build(rest[inside]), self._build(rest[~inside])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of each query's k nearest rows with another id, padded with infinity."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node, some: np.ndarray) -> None:
            if not len(some):
                return
            if isinstance(node, np.ndarray):
                for start in range(0, len(node), 4096):
                    offer(some, node[start : start + 4096])
                return
            centre, radius, inner, outer = node
            away = offer(some, np.array([centre]))[:, 0]
            gap, slack = away - radius, ROUNDING * (away + radius)
            for near, far, side in ((inner, outer, gap < 0), (outer, inner, gap >= 0)):
                visit(near, some[side])
                visit(far, some[side & (np.abs(gap) - slack <= factor * best[some, -1])])

        def offer(some: np.ndarray, rows: np.ndarray) -> np.ndarray:
            away = distances(queries[some], self.vectors[rows])
            own = self.ids[rows][None, :] == ids[some][:, None]
            both = np.concatenate([best[some], np.where(own, np.inf, away)], 1)
            names = np.concatenate([found[some], np.where(own, np.iinfo(np.int64).max, self.ids[rows])], 1)
            order = np.lexsort((names, both))[:, :k]
            best[some], found[some] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
            return away

        visit(self.root, np.arange(len(queries)))
        return best, found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two matrices, summed difference by difference."""
    out = np.empty((len(a), len(b)))
    step = max(1, (1 << 20) // max(1, b.size))
    for i in range(0, len(a), step):
        out[i : i + step] = np.sqrt(np.square(a[i : i + step, None, :] - b[None, :, :]).sum(2))
    return out


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no null or non-finite component, and one that is not zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding", factor: float = PRUNING_FACTOR) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query")).filter(usable(F.col("vector")))
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("query").alias("queries"), F.mode(F.size("vector"), True).alias("length")).first()
    shards, blocks = -(-sizes["rows"] // SHARD_ROWS) or 1, -(-sizes["queries"] // BLOCK_ROWS) or 1
    rows = rows.filter(F.size("vector") == (sizes["length"] or 0))
    number = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    indexed = rows.select("id", "vector", number(shards).alias("shard"), every(blocks).alias("block"))
    asked = rows.filter("query").select("id", "vector", every(shards).alias("shard"), number(blocks).alias("block"))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = block["id"].to_numpy()
        best, found = Tree(shard["id"].to_numpy(), np.stack(shard["vector"])).search(ids, np.stack(block["vector"]), k, factor)
        kept = np.isfinite(best)
        return pd.DataFrame({"query_id": np.repeat(ids, kept.sum(1)), "vec_id": found[kept], "score": best[kept]})

    near = indexed.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    merged = near.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("near"))
    return merged.select("query_id", F.posexplode("near").alias("place", "hit")).select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
