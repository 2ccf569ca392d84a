"""Nearest vectors by stable projections and kd-trees, with a statistical stopping test.

Vectors are projected to few dimensions by Gaussian (2-stable) weights: the squared
projected distance of two vectors is their squared distance times a chi-square variable.
Blocks of vectors are indexed by a kd-tree over the projections. A query visits the
tree's leaves by rising projected distance and measures the vectors in them exactly. It
stops when a vector nearer than its k-th best would, by the chi-square distribution, have had
a smaller projected distance with a probability of ``SURE`` or more.

Queries are searched for in blocks against all blocks of vectors, so that a task holds one
of each; every block's best are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtide.llm.store import stored
from jobtide.sources.tables import read_table

DIMENSIONS = 8
NEAREST = 10
SURE = 0.98
LEAF = 32
#: Vectors and queries that one task compares.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 8192


def _chi_square_bound(sure: float) -> float:
    """The value that a chi-square variable of ``DIMENSIONS`` (an even number) degrees stays below with probability ``sure``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(DIMENSIONS // 2))
        low, high = (x, high) if 1 - above < sure else (low, x)
    return high


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """The leaves of a kd-tree that halves the points along the widest side of their box."""
    whole, out = [np.arange(len(points))], []
    while whole:
        part = whole.pop()
        if len(part) <= LEAF:
            out.append(part)
            continue
        axis = int(np.ptp(points[part], axis=0).argmax())
        order = part[np.argpartition(points[part, axis], len(part) // 2)]
        whole += [order[: len(part) // 2], order[len(part) // 2 :]]
    return out


def _needed(x: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the vectors without those that have more than ``k`` equal ones with smaller ids: no query can return them."""
    group = np.unique(x, axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((ids, group))
    starts = np.searchsorted(group[order], group[order])
    return order[np.arange(len(order)) - starts <= k]


def _searched(k: int):
    bound = _chi_square_bound(SURE)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        is_query = rows["query"].to_numpy()
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        ids, vectors = rows["vec_id"].to_numpy()[~is_query], rows["vector"][~is_query]
        if len(ids) and is_query.any():
            x = np.stack(vectors.to_numpy()).astype(np.float64)
            needed = _needed(x, ids, k)
            x, ids = x[needed], ids[needed]
            weights = np.random.default_rng(5).standard_normal((x.shape[1], DIMENSIONS))
            points = x @ weights
            leaves = _leaves(points)
            order, ends = np.concatenate(leaves), np.cumsum([0, *map(len, leaves)])
            low = np.stack([points[leaf].min(axis=0) for leaf in leaves])
            high = np.stack([points[leaf].max(axis=0) for leaf in leaves])
            x, ids = x[order], ids[order]
            for query_id, vector in zip(rows["vec_id"].to_numpy()[is_query], rows["vector"][is_query], strict=True):
                q = np.asarray(vector, np.float64)
                p = q @ weights
                # Equal vectors projected apart from each other differ by rounding, which is no gap.
                rounding = 2 * len(q) * np.finfo(np.float64).eps * (np.abs(q) @ np.abs(weights))
                gap = (np.maximum(np.maximum(low - p, p - high) - rounding, 0) ** 2).sum(axis=1)
                best_ids, best = np.empty(0, np.int64), np.empty(0)
                visits = np.argsort(gap, kind="stable")
                for start in range(0, len(visits), 8):
                    if len(best) == k and gap[visits[start]] > bound * best[-1] ** 2:
                        break
                    at = np.concatenate([np.arange(ends[v], ends[v + 1]) for v in visits[start : start + 8]])
                    at = at[ids[at] != query_id]
                    score = np.sqrt(((x[at] - q) ** 2).sum(axis=1))
                    best_ids, best = np.append(best_ids, ids[at]), np.append(best, score)
                    first = np.lexsort((best_ids, best))[:k]
                    best_ids, best = best_ids[first], best[first]
                out.append((np.full(len(best), query_id), best_ids, best))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` (both vec_id, vector): query_id, rank, vec_id, score.

    Vectors that are null, empty, zero or hold null or non-finite components take no part.
    Only vectors of the same length are compared, and none with its own vec_id. Ties go to
    the smaller vec_id; repeated rows of a vec_id count once. Fewer candidates give fewer rows.
    """

    def sound(df: DataFrame) -> DataFrame:
        df = df.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where("vec_id is not null and size(vector) > 0")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"])

    data, asked = stored(sound(vectors), "vectors"), stored(sound(queries), "queries")
    data_blocks, query_blocks = -(-data.count() // VECTOR_BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1
    own = lambda n: F.expr(f"cast(pmod(xxhash64(vec_id), {n}) as int)")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = data.select("vec_id", "vector", F.lit(False).alias("query"), own(data_blocks).alias("a"), every(query_blocks).alias("b"))
    right = asked.select("vec_id", "vector", F.lit(True).alias("query"), every(data_blocks).alias("a"), own(query_blocks).alias("b"))
    groups = left.union(right).groupBy("a", "b", F.size("vector").alias("length"))
    found = groups.applyInPandas(_searched(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` to those whose vec_id is divisible by 100."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
