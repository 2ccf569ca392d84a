"""Incremental ingest: each portal posting once, with the record that arrived first.

Raw records are read as a file stream. Every micro-batch is reduced to the first record of each
of its keys by Spark's own aggregation, and these rows are added to the target. The table that
readers see has the earliest row of each key over all micro-batches. So a record that was fetched
earlier but comes in later corrects the table, and the result doesn't depend on how the input is
split, nor on the order of files. A micro-batch that is repeated after a restart adds
rows that are there already, which changes nothing.

A micro-batch costs what its own records cost, whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.dedup import keep_first
from jobtide.sources.batches import portal_of

RESULT_SCHEMA = "portal string, posting_key string, record_id bigint, fetched_at timestamp"
KEY = ["portal", "posting_key"]
ORDER = ["fetched_at", "record_id"]


def posting_key(portal: Column, id_: Column, url: Column) -> Column:
    """The posting's id when not blank, else its url; null for unknown portals or when neither exists.

    A posting is identified by its portal together with this key.
    """
    idt = F.when(F.trim(id_) != "", id_)
    urlt = F.when(F.trim(url) != "", url)
    return F.when(portal.isNotNull(), F.coalesce(idt, urlt))


def keyed_records(records: DataFrame) -> DataFrame:
    """Portal, posting key, record id and fetch time of every record that has a key."""
    keyed = records.select(
        portal_of(F.col("batch_file")).alias("portal"),
        "id",
        "url",
        "record_id",
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
    ).withColumn("posting_key", posting_key(F.col("portal"), F.col("id"), F.col("url")))
    return keyed.where(F.col("posting_key").isNotNull()).select(*KEY, "record_id", "fetched_at")


def first_arrivals(batch: DataFrame) -> DataFrame:
    """The first record per posting key (by ``fetched_at``, then ``record_id``) of a static table."""
    first = keep_first(keyed_records(batch), KEY, [F.col(c) for c in ORDER])
    return first.select(*KEY, "record_id", "fetched_at")


def first_seen_table(spark: SparkSession, target: str) -> DataFrame:
    """The first record of every key, over all micro-batches that were added to ``target``."""
    rows = spark.read.schema(RESULT_SCHEMA).parquet(target)
    return keep_first(rows, KEY, [F.col(c) for c in ORDER]).select(*KEY, *reversed(ORDER))


def run_first_seen_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    target: str,
    checkpoint: str,
    glob: str = "*.parquet",
    files_per_trigger: int = 1,
) -> DataFrame:
    """Process every file under ``source_dir`` now available, then return the table of first arrivals.

    The query takes ``files_per_trigger`` files per micro-batch and stops once the backlog is done
    (``availableNow``). A later run with the same ``checkpoint`` goes on with new files only.
    """
    spark.createDataFrame([], RESULT_SCHEMA).write.mode("append").parquet(target)
    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        first_arrivals(batch).write.mode("append").parquet(target)

    query = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return first_seen_table(spark, target)
