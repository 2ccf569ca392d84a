"""A training corpus from raw documents: toxic texts out, repeated passages cut, near duplicates and leaks out, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.llm.benchmark_leaks import without_benchmark_leaks
from jobtide.llm.line_runs import without_repeated_lines
from jobtide.llm.near_duplicates import without_near_duplicates
from jobtide.llm.store import stored
from jobtide.llm.token_ids import read_vocabulary, with_token_text
from jobtide.llm.toxicity import without_toxic
from jobtide.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, fitted to the ``labels`` table, doesn't reject."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of runs of lines that hold 50 words or more."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return without_benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to: doc_id, ids, text."""
    return with_token_text(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
