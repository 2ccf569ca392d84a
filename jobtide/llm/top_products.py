"""Vectors with the highest inner products, exactly, by the threshold algorithm over sorted lists.

A block of vectors keeps one list per dimension, sorted by that component. A query reads all
lists from the end that raises its product, and scores each vector it meets in full. No vector
still unread can exceed the sum of what the lists stand at. When that sum is below the k-th
best score, the block is done. Equality reads on, as a tie may go to a smaller id.

Queries meet the vectors in blocks, so that a task holds one of each; every block's best are merged.
Components are whole numbers, so scores and bounds are exact and don't depend on the order of addition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtide.llm.store import stored
from jobtide.sources.tables import read_table

HIGHEST = 10
SCALE = 1024
#: Vectors and queries that one task compares.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 32768
#: Entries read from each list before the first look at the bound; each look reads twice as many as all before.
FIRST_DEPTH = 16


def quantized(vector: Column) -> Column:
    """Components as whole numbers, ``SCALE`` to one; null if any is null or not finite."""
    parts = vector.cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(parts, lambda x: F.floor(x * SCALE)))


def _best(ids: np.ndarray, x: np.ndarray, lists: np.ndarray, query_id: int, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The query's ``k`` best of a block: ids and scores. ``lists`` has the places in rising order of each component."""
    dimensions, n = np.arange(len(q)), len(ids)
    seen = ids == query_id
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
    start, end = 0, FIRST_DEPTH
    while start < n:
        end = min(end, n)
        met = np.zeros(n, bool)
        met[lists[start:end, q < 0]] = True
        met[lists[n - end : n - start, q >= 0]] = True
        at = np.flatnonzero(met & ~seen)
        seen |= met
        best_ids, best = np.append(best_ids, ids[at]), np.append(best, x[at] @ q)
        first = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[first], best[first]
        standing = x[np.where(q < 0, lists[end - 1], lists[n - end]), dimensions]
        if len(best) == k and standing @ q < best[-1]:
            break
        start, end = end, 3 * end
    return best_ids, best


def _searched(k: int):
    def run(rows: pa.Table) -> pa.Table:
        is_query = rows.column("query").to_numpy()
        ids = rows.column("vec_id").to_numpy()
        x = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asked, asked_ids, x, ids = x[is_query], ids[is_query], x[~is_query], ids[~is_query]
        lists = np.argsort(x, axis=0, kind="stable")
        found = [(np.empty(0, np.int64),) * 3]
        for query_id, q in zip(asked_ids, asked, strict=True):
            best_ids, best = _best(ids, x, lists, query_id, q, k)
            found.append((np.full(len(best), query_id), best_ids, best))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    return run


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = HIGHEST) -> DataFrame:
    """The ``k`` of ``vectors`` with the highest inner products with each of ``queries``: query_id, rank, vec_id, score.

    Both have vec_id and vector, an array of whole numbers; scores must fit 64 bits. Null and
    empty vectors, those with a null component and rows without a vec_id take no part. Only vectors of the same length meet,
    and none meets its own vec_id. Ties go to the smaller vec_id. Rows that repeat a vec_id count
    once, with the least of their vectors. Fewer candidates give fewer rows. Other columns are ignored.
    """

    def sound(df: DataFrame) -> DataFrame:
        df = df.where("vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
        return df.groupBy("vec_id").agg(F.min(F.col("vector").cast("array<long>")).alias("vector"))

    # Of equal vectors no query can return more than the k + 1 smallest ids, itself among them.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    data = sound(vectors).withColumn("place", place).where(F.col("place") <= k + 1).select("vec_id", "vector")
    data, asked = stored(data, "vectors"), stored(sound(queries), "queries")
    data_blocks, query_blocks = -(-data.count() // VECTOR_BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1
    own = lambda n: F.expr(f"cast(pmod(xxhash64(vec_id), {n}) as int)")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = data.select("vec_id", "vector", F.lit(False).alias("query"), own(data_blocks).alias("a"), every(query_blocks).alias("b"))
    right = asked.select("vec_id", "vector", F.lit(True).alias("query"), every(data_blocks).alias("a"), own(query_blocks).alias("b"))
    groups = left.union(right).groupBy("a", "b", F.size("vector").alias("length"))
    found = groups.applyInArrow(_searched(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def highest_embedding_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest products of all quantized ``embeddings`` with those whose vec_id is divisible by 100."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return highest_products(vectors, vectors.where("vec_id % 100 = 0"))
