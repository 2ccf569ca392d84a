"""Highest inner products against all products, on small made-up vectors."""

import random

import numpy as np
from pyspark.sql import functions as F

from jobtide.llm import top_products

SCHEMA = "vec_id long, vector array<double>, score long"


def expected(vectors, queries, k):
    out = set()
    for query_id, q in queries.items():
        scores = sorted((-int(np.dot(q, v)), vec_id) for vec_id, v in vectors.items() if vec_id != query_id and len(v) == len(q))
        out |= {(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k], 1)}
    return out


def test_highest_products_equal_all_products_with_ties_and_odd_rows(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, [rng.choice((-0.5, 0.0, 0.25, 1.0)) for _ in range(4)]) for i in range(300)]
    rows += [(i, [2.0, 2.0, 2.0, 2.0]) for i in range(300, 400)] + [(400, [0.0] * 4), (401, [1.0, 2.0]), (402, [3.0, -1.0])]
    odd = [(500, None), (501, []), (502, [1.0, None, 1.0, 1.0]), (503, [float("nan")] * 4), (504, [float("inf")] * 4), (None, [1.0] * 4), rows[7]]
    frame = spark.createDataFrame([(*r, 1) for r in rows + odd], SCHEMA)
    frame = frame.select("vec_id", top_products.quantized(F.col("vector")).alias("vector"), "score")
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows}
    monkeypatch.setattr(top_products, "VECTOR_BLOCK", 100)
    monkeypatch.setattr(top_products, "QUERY_BLOCK", 7)
    got = {tuple(r) for r in top_products.highest_products(frame, frame.where("vec_id % 20 = 0 OR vec_id > 400"), 5).collect()}
    assert got == expected(whole, {i: v for i, v in whole.items() if i % 20 == 0 or i > 400}, 5)


def test_reading_stops_when_no_unread_vector_can_be_better():
    x = np.arange(4000).reshape(-1, 1) * np.array([[1, 2]])
    lists, ids = np.argsort(x, axis=0), np.arange(4000)
    reads = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray) and at.ndim == 1:
                reads.append(len(at))
            return super().__getitem__(at)

    best_ids, best = top_products._best(ids, x.view(Counted), lists, -1, np.array([3, 1]), 10)
    assert list(best_ids) == list(range(3999, 3989, -1)) and list(best[:1]) == [3999 * 5]
    assert sum(reads) < 100


def test_no_vectors_give_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_products.highest_products(none, none).count() == 0
