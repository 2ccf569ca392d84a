"""Reading the stored input tables and locating shared scratch space."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# The portals whose batches the jobs understand, in the order reports list them.
PORTALS = (
    "linkedin",
    "jobspy",
    "jobspy_linkedin",
    "computrabajo",
    "multitrabajos",
    "jooble",
    "encuentra_empleo",
    "coresignal",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def read_records(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored record table (raw records, stored responses), spread over the task slots.

    Per-record work on these tables is text-heavy. A large input arrives in
    many file splits and is returned as it is; an input smaller than one
    split per task slot (a single row group) would otherwise be parsed by one
    task, so its rows are spread round-robin first.
    """
    return spread(read_table(spark, base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` unchanged when it already has a split per task slot, else round-robin over the slots."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The session's checkpoint folder is used when it has one. Otherwise the
    ``spark.checkpoint.dir`` setting is registered, and when that is unset as
    well, a folder inside the session's warehouse (``spark.sql.warehouse.dir``,
    shared storage on a cluster) is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_jobtide_checkpoints"
    sc.setCheckpointDir(conf)
    return (sc.getCheckpointDir() or conf).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
