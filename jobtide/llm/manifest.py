"""A Merkle manifest of a dataset: hash trees kept as a postorder log, and proofs read from it.

Every part of the dataset (such as a language) is a tree over its rows; the parts' roots
are the leaves of one last tree. Two neighbours become their hash; one left alone becomes
the hash of itself. Builders take aligned blocks of ``2 ** LEVELS`` nodes and log a block's
nodes in the order of their completion; its top is a leaf for the next builders.

A node's position in the log follows from sizes alone. When a node is complete, so are the
first m leaves, and with them ceil(m / 2^j) nodes of each level j up to its own, and one less
of each level above. So a proof addresses every sibling without a search or stored links.

A proof lists the siblings from the leaf to the root: ``<`` or ``>``, as the sibling stands left
or right, and its digest; an empty string where a node stood alone.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtide.llm.store import stored

#: Levels that one builder adds: a block has 2 ** LEVELS nodes.
LEVELS = 10
_LOG = "tree string, leaves long, level long, at long, position long, digest string"
_ABOVE = "proof array<string>, subroot string, root string"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each as its length in bytes, ``:`` and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""

    def parent(digest: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(sibling.startswith("<"), F.concat(other, digest)).otherwise(F.concat(digest, other)), 256)

    return F.aggregate(proof, leaf, parent)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's siblings from the leaf up, joined."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.substring(s, 2, 64)), ""), 256)


def height(leaves: int) -> int:
    """The level of the root over so many leaves, which are level 0."""
    return (leaves - 1).bit_length()


def position(level: int, at: np.ndarray, leaves: int) -> np.ndarray:
    """Places, from 0, of a level's nodes ``at`` in the log of a tree over so many leaves."""
    top = height(leaves)
    done = np.minimum((at + 1) << level, leaves)
    return sum(-(-done >> j) for j in range(top + 1)) - (top - level) - 1


def _built(levels: int):
    def run(rows: pa.Table) -> pa.Table:
        """The nodes above one block, after its leaves if it has them, in the order of their completion."""
        tree, leaves, base = (rows.column(c)[0].as_py() for c in ("tree", "leaves", "level"))
        order = np.argsort(rows.column("at").to_numpy())
        at, digests = rows.column("at").to_numpy()[order], [rows.column("digest")[int(i)].as_py() for i in order]
        nodes = [(0, at, digests)] if base == 0 else []
        for level in range(base + 1, min(base + levels, height(leaves)) + 1):
            pairs = [*digests, ""] if len(digests) % 2 else digests
            digests = [hashlib.sha256((a + b).encode()).hexdigest() for a, b in zip(pairs[::2], pairs[1::2], strict=True)]
            at = at[::2] >> 1
            nodes.append((level, at, digests))
        level = np.concatenate([np.full(len(a), level) for level, a, _ in nodes])
        places = np.concatenate([position(level, a, leaves) for level, a, _ in nodes])
        done = np.argsort(places)
        at, digests = np.concatenate([a for _, a, _ in nodes])[done], pa.array([d for _, _, each in nodes for d in each]).take(pa.array(done))
        return pa.table([pa.array([tree] * len(done)), np.full(len(done), leaves), level[done], at, places[done], digests], _names(_LOG))

    return run


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def tree_leaves(rows: DataFrame, tree: Column, key: Column, digest: Column) -> DataFrame:
    """Every row as a leaf of its tree, by rising ``key``: tree, leaves (in all), at (from 0), digest, row.

    Rows are sorted by ranges over all trees, and counted per tree and range, so a tree that holds
    most of the rows is spread like any other.
    """
    named = rows.select(tree.alias("tree"), key.alias("key"), digest.alias("digest"), F.struct(*(rows[c] for c in rows.columns)).alias("row"))
    order = ["tree", "key", "digest"]
    ranged = named.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.select("tree", "digest", "row", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")), "leaves")
    counts = ranged.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("range")) - F.col("n") - F.col("first")
    starts = counts.select("tree", "range", before.alias("start"), F.sum("n").over(whole).alias("leaves"))
    return ranged.join(starts, ["tree", "range"]).select("tree", "leaves", (F.col("place") + F.col("start")).alias("at"), "digest", "row")


def tree_log(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The log of all trees over ``leaves``: tree, leaves, level, at (within the level), position, digest."""
    nodes, log, base = leaves.select("tree", "leaves", F.lit(0).cast("long").alias("level"), "at", "digest"), None, 0
    while True:
        made = stored(nodes.groupBy("tree", F.shiftright("at", levels)).applyInArrow(_built(levels), _LOG), "log")
        log = made if log is None else log.union(made)
        base += levels
        nodes = made.where((F.col("level") == base) & (F.col("leaves") > 1 << base)).drop("position")
        if nodes.isEmpty():
            return log


def tree_roots(log: DataFrame) -> DataFrame:
    """The last node of every tree: tree, leaves, digest."""
    return log.where("at = 0 AND shiftleft(1L, int(level)) >= leaves AND (level = 0 OR shiftleft(1L, int(level) - 1) < leaves)").select("tree", "leaves", "digest")


def _proved(base: int, levels: int):
    def run(items: pa.Table, nodes: pa.Table) -> pa.Table:
        """One block's nodes of level ``base`` with their proofs, given the block's log and the proof of its top."""
        is_top = np.asarray(nodes.column("digest").is_null())
        top = nodes.filter(pa.array(is_top)).slice(0, 1)
        nodes = nodes.filter(pa.array(~is_top))
        places, leaves, at = nodes.column("position").to_numpy(), items.column("leaves")[0].as_py(), items.column("at").to_numpy()
        order = np.argsort(places)
        digests = nodes.column("digest").to_pylist()
        above = top.column("proof")[0].as_py()
        values = pa.array([*(f"<{d}" for d in digests), *(f">{d}" for d in digests), "", *above], pa.string())
        alone, steps = 2 * len(digests), []
        for level in range(base, min(base + levels, height(leaves))):
            own = at >> (level - base)
            sibling = own ^ 1
            there = sibling < -(-leaves >> level)
            found = order[np.searchsorted(places, position(level, np.where(there, sibling, own), leaves), sorter=order)]
            steps.append(np.where(there, found + np.where(sibling > own, len(digests), 0), alone))
        steps += [np.full(len(at), alone + 1 + k) for k in range(len(above))]
        flat = np.stack(steps, axis=1).ravel() if steps else np.empty(0, np.int64)
        proof = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * len(steps)), values.take(pa.array(flat)))
        same = [pa.array([top.column(c)[0].as_py()] * len(at), pa.string()) for c in ("subroot", "root")]
        own = [items.column(c) for c in items.column_names if c != "block"]
        return pa.table([*own, proof, *same], [c for c in items.column_names if c != "block"] + _names(_ABOVE))

    return run


def tree_proofs(leaves: DataFrame, log: DataFrame, tops: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``leaves`` with proof, subroot and root; ``tops`` has the proof, subroot and root of each tree's own root.

    From the top down, each block's log meets the nodes below it and the proof of its top.
    """
    most = log.agg(F.max("leaves")).first()[0] or 1
    last = max(height(most) - 1, 0) // levels * levels
    upper = None
    for base in range(last, -1, -levels):
        reaches = F.col("leaves") > (1 << base if base else 0)
        starts = tops.where(reaches & (F.col("leaves") <= 1 << (base + levels)))
        above = starts.select("tree", F.lit(0).cast("long").alias("block"), *_names(_ABOVE))
        if upper is not None:
            above = above.union(upper.select("tree", F.col("at").alias("block"), *_names(_ABOVE)))
        block = F.expr(f"shiftright(at, int({base + levels} - level))")
        nodes = log.where(reaches & F.col("level").between(base, base + levels - 1)).select("tree", block.alias("block"), "position", "digest")
        both = nodes.unionByName(above, allowMissingColumns=True)
        items = leaves if base == 0 else log.where(reaches & (F.col("level") == base)).select("tree", "leaves", "at")
        items = items.withColumn("block", F.shiftright("at", levels))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema if f.name != "block") + ", " + _ABOVE
        found = items.groupBy("tree", "block").cogroup(both.groupBy("tree", "block")).applyInArrow(_proved(base, levels), schema)
        if base == 0:
            return found
        upper = stored(found, "proofs")


def with_proofs(rows: DataFrame, part: str, key: str, digest: str, levels: int = LEVELS) -> DataFrame:
    """``rows`` with the columns proof, subroot (of its part) and root (of all), which replace columns so named.

    ``part``, ``key`` and ``digest`` name columns: the rows of a part are leaves by rising key, null
    first, and rows that share a key by their digests. Parts are ordered by name, the one without
    a name first. A part of one row has its digest as subroot, a single part's subroot is the root.
    """
    # A null part comes before all names, an empty name included.
    leaves = stored(tree_leaves(rows, F.coalesce(F.concat(F.lit("="), rows[part]), F.lit("")), rows[key], rows[digest]), "leaves")
    log = tree_log(leaves, levels)
    parts = tree_roots(log)
    crown = stored(tree_leaves(parts, F.lit("parts"), parts["tree"], parts["digest"]), "leaves")
    crown_log = tree_log(crown, levels)
    top = tree_roots(crown_log).select("tree", "leaves", F.array().cast("array<string>").alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    tops = tree_proofs(crown, crown_log, top, levels).select("row.tree", "row.leaves", "proof", F.col("row.digest").alias("subroot"), "root")
    found = tree_proofs(leaves, log, stored(tops, "parts"), levels)
    return found.select(*(F.col("row").getField(c).alias(c) for c in rows.columns if c not in _names(_ABOVE)), *_names(_ABOVE))
