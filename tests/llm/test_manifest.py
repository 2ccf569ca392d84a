"""The dataset manifest against a tree built in memory, on small made-up rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and proofs of a tree over leaves, built level by level."""
    proofs, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = range(0, len(nodes), 2)
        for i in runs:
            for side, own, other in (("<", i + 1, i), (">", i, i + 1)):
                for leaf in below[own] if own < len(nodes) else ():
                    proofs[leaf].append(side + nodes[other] if other < len(nodes) else "")
        below = [sum(below[i : i + 2], []) for i in runs]
        nodes = [digest(*nodes[i : i + 2]) for i in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("leaves", range(1, 36))
def test_positions_are_those_of_a_postorder_walk(leaves):
    walked = []

    def walk(level, at):
        for child in (2 * at, 2 * at + 1) if level else ():
            if child < -(-leaves >> (level - 1)):
                walk(level - 1, child)
        walked.append((level, at))

    walk(manifest.height(leaves), 0)
    assert [int(manifest.position(level, np.array([at]), leaves)[0]) for level, at in walked] == list(range(len(walked)))


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_equal_those_of_a_plain_tree(spark, levels):
    sizes = {None: 3, "": 1, "de": 70, "en": 33, "é": 16}
    rows = [(part, i * 3 + 1, digest(str(part), str(i)), "clash", i) for part, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, root string, at int").repartition(5)
    got = manifest.with_proofs(frame, "lang", "doc_id", "leaf", levels)
    assert got.columns == ["lang", "doc_id", "leaf", "at", "proof", "subroot", "root"]
    trees = {part: plain_tree([r[2] for r in rows if r[0] == part]) for part in sizes}
    root, above = plain_tree([top for top, _ in trees.values()])
    want = {(r[0], r[1]): (r[2], r[4], trees[r[0]][1][r[4]] + up, trees[r[0]][0], root) for up, part in zip(above, sizes) for r in rows if r[0] == part}
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == want

    # Every leaf leads to the root, another leaf doesn't.
    roots = got.select(manifest.folded(F.col("leaf"), F.col("proof")).alias("own"), manifest.folded(F.lit("0"), F.col("proof")).alias("other")).distinct()
    assert {r["own"] for r in roots.collect()} == {root}
    assert root not in {r["other"] for r in roots.collect()}


def test_digests_of_rows_tell_null_from_empty_and_count_bytes(spark):
    row = spark.createDataFrame([(7, None, "", "é")], "a long, b string, c string, d string")
    assert row.select(manifest.leaf_digest(*(F.col(c) for c in "abcd"))).first()[0] == digest("1:7", "-", "0:", "2:é")


def test_repeated_rows_single_row_and_no_rows(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", None, "y")], "part string, id long, leaf string")
    got = manifest.with_proofs(rows, "part", "id", "leaf")
    assert got.count() == 3 and got.select("root").distinct().first()[0] == digest(digest("y", "x"), digest("x"))
    single = manifest.with_proofs(rows.where("id is null"), "part", "id", "leaf").first()
    assert (single["proof"], single["subroot"], single["root"]) == ([], "y", "y")
    assert manifest.with_proofs(rows.where("false"), "part", "id", "leaf").count() == 0
