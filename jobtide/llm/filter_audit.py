"""What each of five quality filters removes, in every order in which they could be applied.

A document's failures are one bit per filter, so documents count as cells: how many of a part
(source) have the same bits. A recursive query extends each prefix of an order with every
filter not yet in it. It carries the bits applied so far and meets the bit patterns that occur,
so each level says what its step removes, and what fails it but went before. All orders
that begin alike share these rows; their number depends on the filters, not on the data.
"""

from __future__ import annotations

import math
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtide.llm.store import stored
from jobtide.sources.tables import read_table

#: Bit of each filter by its letter.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
REPEATED = FILTERS["E"]
_SPACE = " \t\n\x0b\f\r"

ORDERS_SQL = """
WITH RECURSIVE prefixes (filter_order, step, bit, applied, mask, removed, redundant) AS (
  SELECT '', 0, 0, 0, mask, false, false FROM {masks}
  UNION ALL
  SELECT concat(p.filter_order, f.letter), p.step + 1, f.bit, p.applied | f.bit, m.mask,
         m.mask & f.bit <> 0 AND m.mask & p.applied = 0,
         m.mask & f.bit <> 0 AND m.mask & p.applied <> 0
  FROM prefixes p
  JOIN {masks} m ON m.mask = p.mask
  LATERAL VIEW explode(map_filter(:filters, (letter, bit) -> p.applied & bit = 0)) f AS letter, bit
)
SELECT * FROM prefixes WHERE step > 0
"""


def failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself; null counts as empty.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of the characters
    are A to Z. D: holds one of ``#$%&*|``. Words are runs of anything but ASCII white space.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return sum((F.when(fail, FILTERS[letter]).otherwise(0) for letter, fail in fails.items()), F.lit(0))


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and failed filters: part, mask, n, good, toxic.

    A document repeats (E) when a smaller doc_id has the same text. Only the first of a text is
    looked up, by its doc_id, so a text that a third of all documents share is no burden. Rows
    that repeat a doc_id count each; those without a doc_id repeat nothing and have no labels.
    A document with several labels is good, or toxic, if one of them says so.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failures(F.col("text")).alias("own"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    rows = stored(rows, "failures")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.col("digest").alias("first_text"))
    first = first.where("doc_id is not null").groupBy("doc_id").agg(F.collect_set("first_text").alias("first_texts"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    repeats = F.col("doc_id").isNotNull() & ~F.coalesce(F.array_contains("first_texts", F.col("digest")), F.lit(False))
    mask = F.col("own") + F.when(repeats, REPEATED).otherwise(0)
    joined = rows.join(first, "doc_id", "left").join(marks, "doc_id", "left").select("part", mask.alias("mask"), "good", "toxic")
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    return joined.groupBy("part", "mask").agg(F.count("*").alias("n"), count("good"), count("toxic"))


def filter_orders(cells: DataFrame) -> DataFrame:
    """Counts of every step of every order of the filters, for each part of ``cells``.

    ``kept`` after the step and ``removed`` by it; ``redundant`` fail its filter but went before;
    ``unique_fails`` fail no other; ``good_lost`` and ``toxic_lost`` of the removed ones; ``shapley``:
    what the filter removes, summed over all orders. No cells give no rows.
    """
    spark = cells.sparkSession
    cells = stored(cells, "cells")
    filters = F.create_map(*map(F.lit, chain(*FILTERS.items())))
    prefixes = stored(spark.sql(ORDERS_SQL, {"filters": filters}, masks=cells.select("mask").distinct()), "prefixes")

    met = cells.join(F.broadcast(prefixes), "mask")  # at most 32 bit patterns of 325 prefixes
    total = lambda when, what="n": F.sum(F.when(when, F.col(what)).otherwise(0)).alias(what)
    steps = met.groupBy("part", F.col("filter_order").alias("prefix"), "step", "bit").agg(
        total(F.expr("mask & applied = 0")).alias("kept"),
        total(F.col("removed")).alias("removed"),
        total(F.col("redundant")).alias("redundant"),
        total(F.expr("mask = bit")).alias("unique_fails"),
        total(F.col("removed"), "good").alias("good_lost"),
        total(F.col("removed"), "toxic").alias("toxic_lost"),
    )
    # So many orders begin with a prefix of each length.
    sharing = F.element_at(F.array(*(F.lit(math.factorial(len(FILTERS) - k)) for k in range(1, len(FILTERS) + 1))), F.col("step"))
    steps = steps.withColumn("shapley", F.sum(F.col("removed") * sharing).over(Window.partitionBy("part", "bit")))
    orders = prefixes.where(F.col("step") == len(FILTERS)).select("filter_order").distinct()
    orders = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("length"))
    orders = orders.select("filter_order", F.expr("substring(filter_order, 1, length)").alias("prefix"))
    return steps.join(F.broadcast(orders), "prefix").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The filters over the ``documents`` table, with the ``labels`` of its documents."""
    return filter_orders(failure_cells(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")))
