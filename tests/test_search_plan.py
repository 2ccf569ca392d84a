"""The order of searches against choosing them one by one over sets of keys."""

import os
import random

import pytest

from jobtide.jobs.trends import plan_search_terms
from jobtide.operators.search_plan import plan_searches, searched_keys

SCHEMA = "portal string, key string, career string, term string"


def one_by_one(rows):
    out = []
    for portal in {r[0] for r in rows if None not in r and r[1]}:
        found = {}
        for p, key, career, term in rows:
            if p == portal and key and career is not None and term is not None:
                found.setdefault((career, term), set()).add(key)
        total, seen, rank = len(set().union(*found.values())), set(), 0
        while len(seen) < total:
            best = min(found, key=lambda s: (-len(found[s] - seen), s))
            n = len(found[best] - seen)
            seen |= found[best]
            rank += 1
            out.append((portal, rank, *best, len(found[best]), n, 100.0 * len(seen) / total))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_responses(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = [tuple(r) for r in searched_keys(spark.read.parquet(os.path.join(base, "payloads.parquet"))).collect()]
    got = sorted(tuple(r) for r in plan_search_terms(spark, base).collect())
    assert got == one_by_one(rows) and len({r[0] for r in got}) == 7


def test_many_overlapping_searches_with_ties_and_gaps(spark):
    draw = random.Random(5)
    # Made-up finds: thirty searches of one portal that share many keys, a few of another, and incomplete rows.
    rows = [("a", f"k{draw.randrange(90)}", f"C{i % 4}", f"é{i}") for i in range(30) for _ in range(draw.randrange(1, 40))]
    rows += [("b", "k1", "x", ""), ("b", "k1", "X", "t"), ("b", "k1", "X", "t"), ("b", "", "X", "u"), ("b", None, "X", "u")]
    rows += [("b", "k2", None, "t"), ("b", "k3", "X", None), ("c", None, "X", "t")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in plan_searches(frame).collect())
    assert got == one_by_one(rows)
    assert [r for r in got if r[0] == "b"] == [("b", 1, "X", "t", 1, 1, 100.0)]
    assert plan_searches(frame.where("false")).count() == 0
