"""Stages of public-sector recruitment contests, and how long contests take."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import WS, utrim

OPENING, CLOSING = "POSTULACIÓN", "OPOSICIÓN"
# Labels of the dates that follow a stage's name in the published text, in any letter case.
FROM_LABEL, TO_LABEL = "Desde:", "Hasta:"
DATE_FORMS = {"^[0-9]{4}-[0-9]{2}-[0-9]{2}$": "yyyy-MM-dd", "^[0-9]{2}-[0-9]{2}-[0-9]{4}$": "dd-MM-yyyy"}


def labelled_date(text: Column, label: str) -> Column:
    """The date after the first occurrence of ``label``; what follows its ten characters is ignored."""
    ten = F.regexp_extract(text, f"(?is)^.*?{label}{WS}*(.{{10}})", 1)
    return F.coalesce(*(F.when(ten.rlike(form), F.try_to_date(ten, pattern)) for form, pattern in DATE_FORMS.items()))


def stage_dates(stages: DataFrame) -> DataFrame:
    """Name, start and end of every published stage; text that is no valid date gives null."""
    name = utrim(F.regexp_extract("etapa", f"(?is)^(.*?)(?:{FROM_LABEL}|{TO_LABEL}|\\z)", 1))
    return stages.select(
        "stage_id",
        F.nullif(utrim("codigo_puesto"), F.lit("")).alias("codigo_puesto"),
        "fetched_at",
        F.upper(F.nullif(name, F.lit(""))).alias("stage"),
        labelled_date(F.col("etapa"), FROM_LABEL).alias("desde"),
        labelled_date(F.col("etapa"), TO_LABEL).alias("hasta"),
    )


def time_to_fill(dated: DataFrame, records: DataFrame, as_of: str) -> DataFrame:
    """Per institution: posts, posts filled by ``as_of``, and the median of their days from opening to the last stage.

    Of several sightings of a stage the latest counts. The institution is that of the latest
    record of the post; posts without a record form a group of their own, without a name.
    """
    seen = dated.where("codigo_puesto is not null and stage is not null").groupBy("codigo_puesto", "stage")
    latest = seen.agg(F.max_by(F.struct("desde", "hasta"), F.struct("fetched_at", "stage_id")).alias("at"))
    posts = latest.groupBy("codigo_puesto").agg(
        F.max(F.when(F.col("stage") == OPENING, F.col("at.desde"))).alias("opened"),
        F.max(F.when(F.col("stage") == CLOSING, F.col("at.hasta"))).alias("closed"),
    )
    filled = (F.col("opened") <= F.col("closed")) & (F.col("closed") <= F.lit(as_of).cast("date"))
    posts = posts.select("codigo_puesto", F.when(filled, F.date_diff("closed", "opened")).alias("days"))
    owner = records.select(F.nullif(utrim("codigo_puesto"), F.lit("")).alias("codigo_puesto"), "organization", "fetched_at", "record_id")
    owner = owner.where("codigo_puesto is not null").groupBy("codigo_puesto")
    owner = owner.agg(F.max_by(F.struct("organization"), F.struct("fetched_at", "record_id"))["organization"].alias("organization"))
    # Few different numbers of days occur, so an exact median needs little memory.
    return posts.join(owner, "codigo_puesto", "left").groupBy("organization").agg(
        F.count("*").alias("n_posts"), F.count("days").alias("n_filled"), F.median("days").alias("median_days")
    )
