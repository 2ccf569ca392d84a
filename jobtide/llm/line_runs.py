"""Repeated runs of lines, found by a suffix array over line ids and cut from later copies.

Every document is a sequence of line ids. Distributed prefix doubling ranks the runs
that begin at each line: runs of one line by sorting line ids, runs of 2n lines by
sorting pairs of ranks of runs of n. Equal ranks are an interval of the suffix array with
a common prefix of so many lines. A run that occurs once drops out, as no longer run that
holds it repeats.

A repeated run counts when it holds at least ``MIN_WORDS`` words. For that, each line asks
for the shortest run from it, and the shortest run up to it, with so many words; every
maximal repeated run is a union of such runs. The first and last 2^k lines of a run tell
it, so two ranks compare runs of any length. All copies of a run but the first (by doc_id,
then line) are deleted. What is deleted always stays in an earlier place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.store import numbered, stored
from jobtide.sources.tables import read_table

MIN_WORDS = 50
_BLANK = b" \t\r\x0b\x0c"


def _line_table(min_words: int):
    """Lines with words, as documents' sequences: 128-bit ids, and lengths of the runs that each line asks for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                docs, order, places, digests, ahead, behind = [], [], [], [], [], []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                    words = []
                    for place, line in enumerate((text.as_py() or b"").split(b"\n")):
                        if n := len(line.split()):
                            words.append(n)
                            places.append(place)
                            digests.append(hashlib.blake2b(line.strip(_BLANK), digest_size=16).digest())
                    ends = np.cumsum(words, dtype=np.int64)
                    begins = ends - np.array(words, np.int64)
                    at = np.arange(len(words))
                    docs.append(np.full(len(words), doc_id))
                    order.append(at)
                    to = np.searchsorted(ends, begins + min_words)  # the first line by which enough words have passed
                    ahead.append(np.where(to < len(words), to - at + 1, 0))
                    since = np.searchsorted(begins, ends - min_words, side="right") - 1
                    behind.append(np.where(ends >= min_words, at - since + 1, 0))
                ids = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                columns = [*(np.concatenate(x).astype(np.int64) for x in (docs, order)), ids[:, 0], ids[:, 1]]
                columns += [np.concatenate(x).astype(np.int32) for x in (ahead, behind)]
                columns.append(np.array(places, np.int32))
                yield pa.record_batch([pa.array(c) for c in columns], ["doc_id", "at", "one", "two", "ahead", "behind", "place"])

    return run


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines in later copies of repeated runs: doc_id, place (from 0) in the text."""
    texts = documents.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    lines = texts.mapInArrow(_line_table(min_words), "doc_id long, at long, one long, two long, ahead int, behind int, place int")
    lines = stored(lines, "lines")

    line = ["one", "two"]
    repeated = lines.groupBy(*line).agg(F.count("*").alias("n")).where("n > 1").select(*line)
    lines = stored(lines.join(numbered(repeated, line, "rank"), line).select("doc_id", "at", "rank", "ahead", "behind", "place"), "ranks")
    ranks = lines.select("doc_id", "at", "rank")
    forward = lines.where("ahead > 0").select("doc_id", "at", F.col("ahead").alias("length"))
    backward = lines.where("behind > 1").select("doc_id", (F.col("at") - F.col("behind") + 1).alias("at"), F.col("behind").alias("length"))
    asked = forward.union(backward)

    copies, size = None, 1
    while True:
        # A run of up to 2n lines is told by its first n and its last n.
        tail = ranks.select("doc_id", F.col("at").alias("tail_at"), F.col("rank").alias("tail"))
        runs = asked.where(F.col("length").between(size, 2 * size - 1)).distinct().join(ranks, ["doc_id", "at"])
        runs = runs.withColumn("tail_at", F.col("at") + F.col("length") - size).join(tail, ["doc_id", "tail_at"])
        # A run told by the same ranks as an earlier one is a copy. The first of each kind is looked up by its
        # place, so a run that very many documents share is no burden.
        first = runs.groupBy("length", "rank", "tail").agg(F.min(F.struct("doc_id", "at")).alias("first"))
        later = runs.select("doc_id", "at", "length").join(first.select("first.*", "length"), ["doc_id", "at", "length"], "left_anti")
        later = stored(later, "copies")
        copies = later if copies is None else copies.union(later)
        asked = asked.where(F.col("length") >= 2 * size)
        after = ranks.select("doc_id", (F.col("at") - size).alias("at"), F.col("rank").alias("next"))
        pairs = ranks.join(after, ["doc_id", "at"])
        if asked.join(pairs, ["doc_id", "at"], "left_semi").isEmpty():
            break
        pair = ["rank", "next"]
        again = pairs.groupBy(*pair).agg(F.count("*").alias("n")).where("n > 1").select(*pair)
        doubled = numbered(again, pair, "doubled")
        ranks = stored(pairs.join(doubled, pair).select("doc_id", "at", F.col("doubled").alias("rank")), "ranks")
        size *= 2
    covered = copies.select("doc_id", F.explode(F.expr("sequence(at, at + length - 1)")).alias("at"))
    return lines.select("doc_id", "at", "place").join(covered.distinct(), ["doc_id", "at"]).select("doc_id", "place")


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of repeated runs; a document that loses all its lines goes.

    Lines are compared without white space at their ends. Lines without words stay and
    don't part a run. Documents without text or doc_id stay as they are; rows that repeat
    a doc_id lose the same lines. A column ``n_chars``, where there is one, is counted anew.
    """
    cut = repeated_lines(documents, min_words).groupBy("doc_id").agg(F.collect_set("place").alias("cut"))
    joined = documents.select("doc_id", F.struct("*").alias("row")).join(cut, "doc_id", "left")
    kept = F.filter(F.split("row.text", "\n", -1), lambda line, place: ~F.array_contains("cut", place))
    joined = joined.withColumn("left", F.when(F.col("cut").isNotNull(), F.array_join(kept, "\n")))
    joined = joined.where(F.col("left").isNull() | F.col("left").rlike(r"[^ \t-\r]"))
    row = F.col("row").withField("text", F.col("left"))
    if "n_chars" in documents.columns:
        row = row.withField("n_chars", F.length("left").cast(documents.schema["n_chars"].dataType))
    return joined.select(F.when(F.col("left").isNull(), F.col("row")).otherwise(row).alias("row")).select("row.*")


def line_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table without later copies of repeated line runs."""
    return without_repeated_lines(read_table(spark, base_dir, "documents"))
