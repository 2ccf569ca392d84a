"""How long postings stay advertised and what changes in them, followed through the stored batches of their portal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtide.functions.text import nan_to_null, squish_or_empty, utrim
from jobtide.operators.standardize import portal_mappings, standardize
from jobtide.sources.batches import portal_of

VERSIONED = ("titulo_puesto", "ubicacion_raw", "salario_min", "salario_max")


def portal_key(*ids: Column) -> Column:
    """The first of a record's ids that is not blank, trimmed; null if all are."""
    return F.coalesce(*(F.nullif(utrim(i), F.lit("")) for i in ids))


def batch_sequence(records: DataFrame) -> DataFrame:
    """Every portal's batches in the order of their time: portal, batch_file, time, seq (from 1), last_seq.

    A batch's time is the smallest ``fetched_at`` of its records. Files of unknown portals are left out.
    """
    batches = records.select(portal_of(F.col("batch_file")).alias("portal"), "batch_file", "fetched_at").where("portal is not null")
    batches = batches.groupBy("portal", "batch_file").agg(F.min("fetched_at").alias("time"))
    of_portal = Window.partitionBy("portal")
    return batches.withColumn("seq", F.row_number().over(of_portal.orderBy("time", "batch_file"))).withColumn("last_seq", F.count("*").over(of_portal))


def posting_lifetimes(records: DataFrame) -> DataFrame:
    """First and last batch that holds each posting, the batches in between that lack it, and whether it is still open.

    Copies within a batch count once. Records without any id are dropped, but their batches count.
    """
    key = portal_key(F.col("codigo_puesto"), F.col("id"), F.col("url"))
    held = records.select("batch_file", key.alias("posting_key")).where("posting_key is not null").distinct()
    held = held.join(batch_sequence(records), "batch_file")
    lives = held.groupBy("portal", "posting_key").agg(
        F.min(F.struct("seq", "time")).alias("first"), F.max(F.struct("seq", "time", "last_seq")).alias("last"), F.count("*").alias("n_batches")
    )
    days = F.floor((F.unix_micros("last.time") - F.unix_micros("first.time")) / F.lit(86_400_000_000))
    return lives.select(
        "portal",
        "posting_key",
        F.col("first.time").alias("first_seen"),
        F.col("last.time").alias("last_seen"),
        "n_batches",
        (F.col("last.seq") - F.col("first.seq") + 1 - F.col("n_batches")).alias("n_missed"),
        days.alias("days_seen"),
        (F.col("last.seq") == F.col("last.last_seq")).alias("still_open"),
    )


def posting_versions(records: DataFrame) -> DataFrame:
    """Every version of a posting's title, place and pay, with the time from and to which it was advertised.

    A batch shows a posting by the first of its copies. The next version starts with the first
    batch in which one of the four values differs; letter case, white space and the way accents
    are composed make no difference to texts, nor null to an empty text. Batches without
    the posting change nothing. Records without any id are dropped, but their batches count.
    """
    key = portal_key(F.col("codigo_puesto"), F.col("id"), F.col("url"))
    named = records.withColumns({"portal": portal_of(F.col("batch_file")), "posting_key": key}).where("posting_key is not null")
    shown = standardize(named, portal_mappings(), keep=("portal", "posting_key", "batch_file"))
    values = [*(F.col(c) for c in VERSIONED[:2]), *(nan_to_null(F.col(c)).alias(c) for c in VERSIONED[2:])]
    place = F.struct(F.col("row_ord").isNull(), "row_ord", "record_id")
    shown = shown.groupBy("portal", "posting_key", "batch_file").agg(F.min_by(F.struct(*values), place).alias("v"))
    shown = shown.join(batch_sequence(records).select("batch_file", "time", "seq"), "batch_file")

    # Unicode's own order holds composed and decomposed accents equal.
    text = lambda v, c: F.collate(F.lower(squish_or_empty(v[c])), "UNICODE")
    posting = Window.partitionBy("portal", "posting_key").orderBy("seq")
    shown = shown.withColumn("before", F.lag("v").over(posting))
    v, before = F.col("v"), F.col("before")
    same = before.isNotNull()
    for c in VERSIONED:
        same = same & (text(v, c) == text(before, c) if c in VERSIONED[:2] else v[c].eqNullSafe(before[c]))
    starts = shown.where(~same)
    return starts.select(
        "portal",
        "posting_key",
        F.row_number().over(posting).alias("version"),
        F.col("time").alias("valid_from"),
        F.lead("time").over(posting).alias("valid_to"),
        *(F.col(f"v.{c}") for c in VERSIONED),
    )
