"""What the demand for each career would lose without one of the portals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.constants import constant
from jobtide.operators.reports import career_list, materialize
from jobtide.operators.tagging import career_taxonomy, career_text, match_careers
from jobtide.plans.clean_postings import CleanOptions, dedup_columns, deduplicate, keyed_union


def portal_dropout(latest: DataFrame, terms: DataFrame, portals: list[str], opts: CleanOptions = CleanOptions()) -> DataFrame:
    """Clean postings of each career with all portals and without each one: portal, career, n_all, n_without.

    Careers are matched once for every record, copies included, as another portal's copy may
    take the place of a lost posting. Each run then decides the duplicates anew, on narrow rows.
    The row without a career counts all postings.
    """
    keyed = keyed_union(latest, opts.as_of).withColumn("text", career_text(F.col("titulo_puesto"), F.col("descripcion_raw")))
    related = match_careers("text", F.col("carrera_origen"), career_taxonomy(terms), opts.min_career_hits)
    rows = materialize(keyed.select(*dedup_columns(keyed).columns, related.alias("carreras_afines")))

    def demand(rows: DataFrame) -> DataFrame:
        _, final = deduplicate(dedup_columns(rows), opts)
        careers = F.coalesce(career_list(F.col("carreras_afines")), F.array().cast("array<string>"))
        kept = rows.join(final.select("record_id"), "record_id", "left_semi")
        return kept.select(F.explode(F.array_append(careers, F.lit(None))).alias("career")).groupBy("career").agg(F.count("*").alias("n"))

    each = F.explode(constant(portals, "array<string>")).alias("portal")
    none = F.lit(0).cast("long")
    counts = demand(rows).select(each, "career", F.col("n").alias("n_all"), none.alias("n_without"))
    nothing = latest.sparkSession.range(1).select(each, F.lit(None).cast("string").alias("career"), none.alias("n_all"), none.alias("n_without"))
    counts = counts.unionByName(nothing)
    for portal in portals:
        left = demand(rows.where(F.col("source_key") != portal))
        counts = counts.unionByName(left.select(F.lit(portal).alias("portal"), "career", none.alias("n_all"), F.col("n").alias("n_without")))
    return counts.groupBy("portal", "career").agg(F.sum("n_all").alias("n_all"), F.sum("n_without").alias("n_without"))
