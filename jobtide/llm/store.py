"""Intermediate tables in the session's shared folder, and connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.sources.tables import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: its lineage ends there.

    A lost executor then costs a reread of the files, not a rerun of the steps before them.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... by the order of ``keys``, which no two rows share.

    Rows are dealt out by ranges of the keys and sorted there; only the number of rows in
    each range passes through the driver.
    """
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = stored(ranged.withColumn("range", F.spark_partition_id()).withColumn("in_range", F.monotonically_increasing_id()), "numbered")
    counts = dict(ranged.groupBy("range").count().collect())
    first, start = {}, 0
    for k in sorted(counts):
        first[k] = start - (k << 33)
        start += counts[k]
    if not first:
        return df.withColumn(name, F.lit(0).cast("long"))
    offsets = F.create_map(*(F.lit(x).cast("long") for pair in first.items() for x in pair))
    return ranged.withColumn(name, F.col("in_range") + offsets[F.col("range").cast("long")]).drop("range", "in_range")


def components(links: DataFrame) -> DataFrame:
    """Connected groups of ``links`` (a, b): one row (id, component) per linked id but the smallest of a group.

    Each pass points every id at the smallest id among its neighbours, from the side
    of the larger ids and then from that of the smaller ones, until each group is a star
    around its smallest id. The number of passes grows with the logarithm of the longest
    path; a pass aggregates before it shuffles, so an id with very many links is no burden.
    """
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).distinct(),
        "links",
    )
    state = None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if mark == state:
            return stars
        state = mark
        both = stars.union(stars.select("component", "id"))
        least = both.groupBy("id").agg(F.min("component").alias("least"))
        nearest = F.least("id", "least")
        outward = both.join(least, "id").where("component > id").select(F.col("component").alias("id"), nearest.alias("component"))
        outward = outward.distinct()
        root = outward.groupBy("id").agg(F.min("component").alias("root"))
        inward = outward.join(root, "id").where("component <> root").select(F.col("component").alias("id"), F.col("root").alias("component"))
        stars = stored(inward.union(root).distinct(), "links")
