"""Monthly upsert of deduplicated postings into one table.

Each month's rows are reduced to one per match key (best portal priority, then portal, file
and position). A row enters the table when its key is new or its portal ranks strictly higher
than that of every stored copy. The table keeps one folder per month with the rows that
entered in it, so a month writes what it changes and never rewrites earlier months. The
current row of a key is its highest-ranking one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.dedup import SOURCE_PRIORITY, keep_first, priority_rank

STORE_SCHEMA = "match_key string, record_id bigint, fuente string, stored_month date, prio int"


def month_winners(rows: DataFrame, month, levels=SOURCE_PRIORITY) -> DataFrame:
    """One row per non-empty match key of one month's rows."""
    r = rows.where(F.col("match_key") != "").withColumn("prio", priority_rank(F.col("fuente"), levels))
    first = keep_first(
        r.select("match_key", "record_id", "fuente", "prio", "source_key", "archivo_origen", "row_ord"),
        ["match_key"],
        [F.col("prio"), F.col("source_key"), F.col("archivo_origen"), F.col("row_ord"), F.col("record_id")],
    )
    return first.select(
        "match_key", "record_id", "fuente", F.lit(month).cast("date").alias("stored_month"), F.col("prio").cast("int")
    )


def month_folder(root: str, month) -> str:
    """Folder of the rows that entered the table in one month."""
    return f"{root.rstrip('/')}/entered={month}"


def entering(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The incoming rows whose key is new, or whose portal ranks strictly above all stored copies."""
    best = stored.groupBy("match_key").agg(F.min("prio").alias("stored_prio"))
    joined = incoming.join(best, "match_key", "left")
    return joined.where(F.col("stored_prio").isNull() | (F.col("prio") < F.col("stored_prio"))).select(incoming.columns)


def current_rows(stored: DataFrame) -> DataFrame:
    """The table as it stands: the highest-ranking row of each key, no two of which rank alike."""
    return keep_first(stored, ["match_key"], [F.col("prio")]).select("match_key", "record_id", "fuente", "stored_month")


def merge_by_month(spark: SparkSession, rows: DataFrame, month_col: str, root: str, levels=SOURCE_PRIORITY) -> DataFrame:
    """Merge ``rows`` month by month, in time order, into the table under ``root``.

    The distinct months form a short list that drives one upsert per month. A month is
    compared with the earlier ones among them only, so running one again gives the same folder.
    """
    months = [r[0] for r in rows.where(F.col(month_col).isNotNull()).select(month_col).distinct().orderBy(month_col).collect()]
    folders: list[str] = []
    for month in months:
        new = month_winners(rows.where(F.col(month_col) == F.lit(month)), month, levels)
        if folders:
            new = entering(spark.read.schema(STORE_SCHEMA).parquet(*folders), new)
        new.write.mode("overwrite").parquet(month_folder(root, month))
        folders.append(month_folder(root, month))
    if not folders:
        return current_rows(spark.createDataFrame([], STORE_SCHEMA))
    return current_rows(spark.read.schema(STORE_SCHEMA).parquet(*folders))


def merged_closed_form(rows: DataFrame, month_col: str, levels=SOURCE_PRIORITY) -> DataFrame:
    """The same final table in one aggregate: best priority, then earliest month, then order."""
    r = rows.where(F.col("match_key") != "").withColumn("prio", priority_rank(F.col("fuente"), levels))
    first = keep_first(
        r.select("match_key", "record_id", "fuente", "prio", month_col, "source_key", "archivo_origen", "row_ord"),
        ["match_key"],
        [F.col("prio"), F.col(month_col), F.col("source_key"), F.col("archivo_origen"), F.col("row_ord"), F.col("record_id")],
    )
    return first.select("match_key", "record_id", "fuente", F.col(month_col).cast("date").alias("stored_month"))
