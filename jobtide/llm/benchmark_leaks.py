"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item is found when 0.75 or more of its five-word shingles occur in a document.
A short item and a long document have a tiny Jaccard similarity, so neither side is
compared whole. Items are partitioned by size, each partition taking sizes up to twice
its lower bound. For a partition of items of up to ``u`` shingles, a document is read in
overlapping windows of ``2u`` shingles: an item lies in one of them, and its similarity
to that window is 0.17 at least. Of the 64 minima of item and window one
or more then agree with a probability over 0.99999. Such candidates are verified by
counting the item's shingles in the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.shingles import normalised, shingle_sequence
from jobtide.sources.tables import read_table

CONTAINMENT_PERCENT = 75
MINIMA = 64
#: Bytes that the index of one pass over the documents may take; a larger benchmark takes more passes.
INDEX_BYTES = 64_000_000
#: Bytes that the index keeps of an item, its shingles aside: 64 minima with their owner, and array headers.
ITEM_BYTES = 1_300
#: Shingles of neighbouring documents that are read at once.
READ_TOGETHER = 30_000
_FILTER_BITS = 20
_rng = np.random.default_rng(31)
_FACTOR = (_rng.integers(1, 1 << 32, MINIMA, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
_FUNCTION = np.arange(MINIMA, dtype=np.uint64)[:, None] << np.uint64(32)


def _block_minima(hashes: np.ndarray, size: int) -> np.ndarray:
    """The minima of each block of ``size`` shingles, a row per hash function."""
    columns = np.ascontiguousarray((hashes >> np.uint64(32)).astype(np.uint32).reshape(-1, size).T)
    out = _FACTOR * columns[0]
    for column in columns[1:]:
        np.minimum(out, _FACTOR * column, out=out)
    return out


class ItemIndex:
    """The minima of benchmark items by size partition."""

    def __init__(self, items: list[tuple[int, bytes]]) -> None:
        self.ids, self.sets = [], []
        for item_id, text in items:
            hashes = np.unique(shingle_sequence(normalised(text)))
            if len(hashes):
                self.ids.append(item_id)
                self.sets.append(hashes)
        sizes = np.array([len(s) for s in self.sets])
        level = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int) if len(sizes) else sizes
        self.partitions = []
        for k in sorted(set(level.tolist())):
            members = np.flatnonzero(level == k)
            keys = np.concatenate([(_FUNCTION + _block_minima(self.sets[m], len(self.sets[m])))[:, 0] for m in members])
            order = np.argsort(keys, kind="stable")
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[(keys & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)] = True
            self.partitions.append((k, keys[order], np.repeat(members, MINIMA)[order], maybe))

    def candidates(self, documents: list[np.ndarray]) -> set[tuple[int, int]]:
        """(document, item) for items that share a minimum with a window of a document, both by place."""
        lowest, highest = self.partitions[0][0], self.partitions[-1][0]
        size, gap = 1 << lowest, 2 << highest - lowest
        parts, starts, blank, at = [], [], [], 0
        for hashes in documents:
            blocks = -(-len(hashes) // size)
            # The last block is filled up with its last shingle; no window reaches over the gap after it.
            parts += [hashes, np.full(blocks * size - len(hashes) + gap * size, hashes[-1])]
            starts.append(at)
            at += blocks + gap
            blank.append(np.arange(at - gap, at))
        minima = _block_minima(np.concatenate(parts), size)
        minima[:, np.concatenate(blank)] = np.iinfo(np.uint32).max
        found: set[tuple[int, int]] = set()
        width = 1  # blocks that a column covers
        for level, keys, owners, maybe in self.partitions:
            while width < 2 << level - lowest:
                np.minimum(minima[:, :-width], minima[:, width:], out=minima[:, :-width])
                width *= 2
            rows, columns = np.nonzero(maybe[minima & np.uint32((1 << _FILTER_BITS) - 1)])
            wanted = minima[rows, columns] + _FUNCTION[rows, 0]
            low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
            hit = np.flatnonzero(high > low)
            where = np.searchsorted(starts, columns[hit], side="right") - 1
            for document, a, b in set(zip(where.tolist(), low[hit].tolist(), high[hit].tolist(), strict=True)):
                found.update((document, m) for m in owners[a:b].tolist())
        return found

    def matches(self, documents: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(document's place, item id, item shingles, how many of them the document holds) of items found."""
        for document, m in sorted(self.candidates(documents)) if documents and self.partitions else ():
            shared = int(np.isin(self.sets[m], documents[document]).sum())
            if 100 * shared >= CONTAINMENT_PERCENT * len(self.sets[m]):
                yield document, self.ids[m], len(self.sets[m]), shared


def _searched(index: ItemIndex, batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
    """Items in the documents of a batch, some of which are read together."""
    ids, hashes, held = [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
        found = shingle_sequence(normalised(text.as_py()))
        if len(found):
            ids.append(doc_id)
            hashes.append(found)
            held += len(found)
        if held > READ_TOGETHER:
            yield from ((ids[d], *rest) for d, *rest in index.matches(hashes))
            ids, hashes, held = [], [], 0
    yield from ((ids[d], *rest) for d, *rest in index.matches(hashes))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each (document, item) with the item's text inside: doc_id, item_id, n_shingles, n_shared, containment.

    Null or empty texts on either side match nothing. An item of fewer than five words
    is one shingle and matches only a document of the same words. Repeated rows give
    one result row. The index of the items is sent to the tasks; items beyond
    ``INDEX_BYTES`` are searched for in further passes over the documents.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("item_id is not null and length(text) > 0")
    # A shingle takes eight bytes, and a word with its space two characters or more.
    total = items.agg(F.sum(ITEM_BYTES + 4 * F.length("text"))).first()[0] or 0
    passes = -(-total // INDEX_BYTES) or 1
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = None
    for k in range(passes):
        part = items.where(F.expr(f"pmod(xxhash64(item_id), {passes}) = {k}"))
        index = spark.sparkContext.broadcast(ItemIndex([(r["item_id"], bytes(r["text"])) for r in part.toLocalIterator()]))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(_searched(index.value, batch))
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "n_shingles", "n_shared"])

        one = texts.mapInArrow(run, "doc_id long, item_id long, n_shingles long, n_shared long")
        found = one if found is None else found.union(one)
    return found.distinct().withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def without_benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = benchmark_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items inside the texts of the ``documents`` table."""
    return benchmark_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
