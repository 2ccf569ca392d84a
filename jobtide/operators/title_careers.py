"""Careers of postings that no career search found, learned from the titles of all others.

A naive Bayes classifier over the words of titles. Spark counts the words; only one row for each
career reaches the driver. Each different title is scored once, however many postings bear it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.constants import constant
from jobtide.functions.text import match_key_part, squish
from jobtide.operators.reports import career_list, materialize

# Scores closer than this are ties, which the catalog's order decides.
TIE = 1e-9


def _words(title: Column) -> Column:
    return F.filter(F.split(title, " "), lambda w: w != "")


def careers_from_titles(records: DataFrame, terms: DataFrame) -> DataFrame:
    """The likeliest career of each record without one, and its probability: record_id, career, probability.

    ``records`` have a title, an organization and ``carreras_afines``; only careers of ``terms``
    count. Copies of a posting teach the model once. Both results are null for a title
    without any word that the model has seen, and for every record if there is nothing to learn from.
    """
    catalog = terms.where("career is not null").groupBy("career").agg(F.min("career_ord").alias("ord")).orderBy("ord", "career")
    names = [r["career"] for r in catalog.collect()]
    related = F.array_intersect(career_list(F.coalesce("carreras_afines", F.lit(""))), constant(names, "array<string>"))
    cleaned = (squish(match_key_part(F.col(c))).alias(c) for c in ("title", "organization"))
    rows = materialize(records.select("record_id", *cleaned, related.alias("careers")))

    examples = materialize(rows.select("title", "organization", F.explode("careers").alias("career")).distinct())
    seen = materialize(examples.select("career", F.explode(_words(F.col("title"))).alias("word")).groupBy("career", "word").agg(F.count("*").alias("n")))
    n_examples = {r["career"]: r["count"] for r in examples.groupBy("career").count().collect()}
    n_words = {r["career"]: r["n"] for r in seen.groupBy("career").agg(F.sum("n").alias("n")).collect()}
    n_different = seen.select("word").distinct().count()
    total = sum(n_examples.values())
    # In the catalog's order, so the first of equal scores wins.
    model = [
        {"career": c, "prior": math.log(n_examples[c] / total), "words": n_words.get(c, 0) + n_different} for c in names if c in n_examples
    ]
    careers = constant(model, "array<struct<career:string,prior:double,words:bigint>>")

    # A word's row holds its count in each career, so it is no longer than the catalog.
    vocabulary = seen.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("career", "n"))).alias("counts"))
    chances = F.transform(careers, lambda c: F.log((F.coalesce(F.try_element_at("counts", c["career"]), F.lit(0)) + 1) / c["words"]))
    asked = rows.where(F.size("careers") == 0).select("record_id", "title")
    words = asked.select("title").distinct().select("title", F.explode(_words(F.col("title"))).alias("word"))
    sums = words.join(vocabulary, "word").select("title", F.posexplode(chances).alias("at", "chance")).groupBy("title", "at").agg(F.sum("chance").alias("chance"))
    scores = sums.groupBy("title").agg(F.array_sort(F.collect_list(F.struct("at", "chance"))).alias("s"))
    scores = scores.select("title", F.zip_with("s", careers, lambda s, c: F.struct(c["career"].alias("career"), (s["chance"] + c["prior"]).alias("score"))).alias("s"))
    scores = scores.withColumn("top", F.array_max(F.transform("s", lambda s: s["score"])))
    scores = scores.withColumn("best", F.filter("s", lambda s: s["score"] >= F.col("top") - TIE)[0])
    share = F.exp(F.col("best.score") - F.col("top")) / F.aggregate("s", F.lit(0.0), lambda a, s: a + F.exp(s["score"] - F.col("top")))
    return asked.join(scores.select("title", "best.career", share.alias("probability")), "title", "left").select("record_id", "career", "probability")
