"""Deterministic "first wins" deduplication.

Every rule keeps, per key, the row that sorts first by an explicit order that
ends in a unique column, so results never depend on partitioning. Rows are
reduced with ``min(struct(order..., row...))`` grouped by the key: Spark
aggregates partially on the map side, so a key that holds a third of all rows
is cut down to one row per input partition before the shuffle, and no task
ever holds a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import legacy_match_key, match_key

# Portal labels in the order that decides which copy of a cross-portal duplicate survives.
SOURCE_PRIORITY = (
    "LinkedIn",
    "Multitrabajos",
    "Jooble",
    "CompuTrabajo",
    "EncuentraEmpleo",
    "JobSpy (indeed)",
    "JobSpy (google)",
)


def keep_first(df: DataFrame, keys: list[str], order: list[Column], count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row that is first by ``order`` (ascending, nulls first).

    With ``count_as``, a last column of that name holds the number of rows of the key.
    """
    others = [c for c in df.columns if c not in keys]
    ordered = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordered, *[F.col(c) for c in others])
    aggs = [F.min(packed).alias("__first")] + ([F.count("*").alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs).select(
        *keys, *[F.col("__first")[c].alias(c) for c in others], *([count_as] if count_as else [])
    )
    return out.select(*df.columns, *([count_as] if count_as else []))


def priority_position(label: Column, levels=SOURCE_PRIORITY) -> Column:
    """1-based position of ``label`` in ``levels``; null when absent."""
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), label)
    return F.when(pos > 0, pos.cast("int"))


def priority_rank(label: Column, levels=SOURCE_PRIORITY) -> Column:
    """Sort key for a source priority with unknown labels last."""
    return F.coalesce(priority_position(label, levels), F.lit(len(levels) + 1))


def dedup_exact(unified: DataFrame, id_col: str = "id_unico", count_as: str | None = None) -> DataFrame:
    """First row per content id, by routed portal name, file and position in the file.

    With ``count_as``, a last column of that name holds the number of rows of the id.
    """
    return keep_first(
        unified,
        [id_col],
        [F.col("source_key"), F.col("archivo_origen"), F.col("row_ord"), F.col("record_id")],
        count_as,
    )


def cross_source_groups(survivors: DataFrame, key_col: str = "match_key", merge_empty: bool = False) -> Column:
    """Aggregate: how many rows :func:`dedup_cross_source` would keep of ``survivors``, without running it.

    Each distinct non-empty key keeps one row; a null key is one group; empty
    keys keep every row, or one row when ``merge_empty``.
    """
    key = F.col(key_col)
    empties = F.count_if(key == "")
    return (
        F.count_distinct(F.when(key != "", key))
        + F.when(F.count_if(key.isNull()) > 0, 1).otherwise(0)
        + (F.least(empties, F.lit(1)) if merge_empty else empties)
    )


def with_match_key(df: DataFrame, legacy: bool = False) -> DataFrame:
    """Add ``match_key`` from ``titulo_puesto`` and ``empresa``."""
    fn = legacy_match_key if legacy else match_key
    return df.withColumn("match_key", fn(F.col("titulo_puesto"), F.col("empresa")))


def dedup_cross_source(
    df: DataFrame, levels=SOURCE_PRIORITY, key_col: str = "match_key", merge_empty: bool = False
) -> DataFrame:
    """One row per cross-portal match key; the highest-priority portal wins.

    Rows with an empty key have no key and all survive, unless
    ``merge_empty`` asks for the historical behaviour of merging them.
    """
    empty = F.col(key_col) == ""
    group = F.col(key_col) if merge_empty else F.when(
        empty, F.concat(F.lit("\u0000"), F.col("record_id").cast("string"))
    ).otherwise(F.col(key_col))
    keyed = df.withColumn("__group", group)
    kept = keep_first(
        keyed,
        ["__group"],
        [
            priority_rank(F.col("fuente"), levels),
            F.col("source_key"),
            F.col("archivo_origen"),
            F.col("row_ord"),
            F.col("record_id"),
        ],
    )
    return kept.drop("__group")
