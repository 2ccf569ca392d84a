"""The processing job for past months: one clean table per month, and each career's demand over time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.parse import utc_date
from jobtide.operators.reports import posting_careers


def month_of(time: Column) -> Column:
    """First day of an instant's month in UTC."""
    return F.trunc(utc_date(time), "month")


def months_with_files(files: DataFrame) -> list:
    """The months in which routed ``files`` were modified, oldest first."""
    return sorted(r[0] for r in files.select(month_of(F.col("mtime"))).distinct().collect())


def month_folder(root: str, month) -> str:
    return f"{root.rstrip('/')}/month={month}"


def backfill(months: list, clean_of: Callable[..., DataFrame], root: str) -> None:
    """Run ``clean_of(month)`` for each month and store its table in the month's own folder under ``root``.

    A month that is run again replaces its own table and no other.
    """
    for month in months:
        clean_of(month).write.mode("overwrite").parquet(month_folder(root, month))


def monthly_indicators(spark: SparkSession, months: list, root: str) -> DataFrame:
    """Each career's postings in every stored month, their share, and the change from the month before.

    The change is null when the month before has no run; a career that such a run lacks counts 0 there.
    """
    runs = spark.createDataFrame([(m,) for m in months], "month date")
    tables = [spark.read.parquet(month_folder(root, m)).select(F.lit(m).alias("month"), "carreras_afines") for m in months]
    if not tables:
        return spark.createDataFrame([], "month date, career string, n bigint, n_total bigint, pct double, change bigint")
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.union(table)
    # The null beside a posting's careers counts the posting itself.
    counts = rows.groupBy("month").agg(F.count("*").alias("n_total"))
    careers = posting_careers(rows, "month").groupBy("month", "career").agg(F.count("*").alias("n"))
    before = careers.select(F.add_months("month", 1).alias("month"), "career", F.col("n").alias("n_before"))
    followed = runs.select(F.add_months("month", 1).alias("month"), F.lit(True).alias("has_before"))
    change = F.when(F.col("has_before"), F.col("n") - F.coalesce("n_before", F.lit(0)))
    joined = careers.join(counts, "month").join(before, ["month", "career"], "left").join(F.broadcast(followed), "month", "left")
    return joined.select("month", "career", "n", "n_total", (100 * F.col("n") / F.col("n_total")).alias("pct"), change.alias("change"))
