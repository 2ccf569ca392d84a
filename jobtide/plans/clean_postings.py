"""The processing job: newest raw batches to one enriched, deduplicated posting table.

Plan shape, chosen for large inputs:

1. The batch manifest picks each portal's newest file; the chosen file names
   are pushed into the record scan as a filter.
2. One projection maps every portal to the unified schema.
3. Both dedup levels are map-side-combined aggregations over the key columns
   alone (title, company, date, portal, position). The surviving record ids
   then pick their rows, so descriptions cross a shuffle at most once, and
   results that don't return them never read them.
4. The expensive text work (places, skills, careers, experience) runs after
   deduplication, only on surviving rows, as narrow projections against
   dictionaries compiled into the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.parse import experience_years, normalize_date, posting_id, requires_postgraduate, work_mode
from jobtide.operators.dedup import SOURCE_PRIORITY, cross_source_groups, dedup_cross_source, dedup_exact, with_match_key
from jobtide.operators.geo import resolve_location
from jobtide.operators.standardize import union_sources
from jobtide.operators.tagging import (
    career_taxonomy,
    career_text,
    hard_skills,
    match_careers,
    skill_lists,
    tag_skills,
)

CLEAN_COLUMNS = (
    ("id_unico", "string"),
    ("fecha_extraccion", "date"),
    ("fecha_publicacion", "date"),
    ("fuente", "string"),
    ("titulo_puesto", "string"),
    ("empresa", "string"),
    ("ubicacion_ciudad", "string"),
    ("provincia", "string"),
    ("modalidad", "string"),
    ("habilidades_hard", "string"),
    ("habilidades_soft", "string"),
    ("salario_min", "double"),
    ("salario_max", "double"),
    ("moneda", "string"),
    ("experiencia_min", "double"),
    ("requiere_maestria", "boolean"),
    ("descripcion_raw", "string"),
    ("url_oferta", "string"),
    ("carrera_origen", "string"),
    ("carreras_afines", "string"),
    ("termino_busqueda", "string"),
    ("lat", "double"),
    ("lng", "double"),
    ("tipo_empleo", "string"),
    ("id_fuente", "string"),
    ("archivo_origen", "string"),
)


@dataclass(frozen=True)
class CleanOptions:
    """Switches between the historical rules and corrected ones.

    ``legacy_key`` strips capitals out of the match key (and merges rows with
    empty keys); ``whole_word_skills`` and ``whole_word_degree`` require word
    boundaries; ``require_context`` only counts "N años de experiencia".
    """

    as_of: str = "2026-08-01"
    priority: tuple = field(default=SOURCE_PRIORITY)
    legacy_key: bool = False
    whole_word_skills: bool = False
    whole_word_degree: bool = False
    require_context: bool = False
    min_career_hits: int = 2


def keyed_union(latest: DataFrame, as_of) -> DataFrame:
    """The unified rows with the normalised date and content id that deduplication needs."""
    u = union_sources(latest)
    u = u.withColumn("fecha_publicacion", normalize_date(F.col("fecha_publicacion_raw"), as_of))
    return u.withColumn("id_unico", posting_id(F.col("titulo_puesto"), F.col("empresa"), F.col("fecha_publicacion")))


def dedup_columns(keyed: DataFrame) -> DataFrame:
    """The unified rows cut down to what deduplication reads, for results that carry no other column.

    A dedup level packs every column of its input, so columns have to be left out before it.
    """
    return keyed.select(
        "id_unico", "titulo_puesto", "empresa", "fuente", "source_key", "archivo_origen", "row_ord", "record_id"
    )


def deduplicate(keyed: DataFrame, opts: CleanOptions = CleanOptions()) -> tuple[DataFrame, DataFrame]:
    """Both dedup levels; returns the exact-level survivors and the final survivors."""
    exact = dedup_exact(keyed)
    final = dedup_cross_source(with_match_key(exact, opts.legacy_key), opts.priority, merge_empty=opts.legacy_key)
    return exact, final


def enrich(rows: DataFrame, gazetteer: DataFrame, skills: DataFrame, terms: DataFrame, opts: CleanOptions) -> DataFrame:
    """Place, work mode, skills, experience, degree flag and careers for unified rows."""
    lists = skill_lists(skills)
    hard, soft = lists.get("hard", []), lists.get("soft", [])
    careers = career_taxonomy(terms)
    out = resolve_location(rows, F.col("ubicacion_raw"), gazetteer, prefix="__loc_")
    out = out.withColumns(
        {
            "__desc_low": F.lower(F.col("descripcion_raw")),
            "__career_text": career_text(F.col("titulo_puesto"), F.col("descripcion_raw")),
        }
    )
    return out.withColumns(
        {
            "ubicacion_ciudad": F.col("__loc_ciudad"),
            "provincia": F.col("__loc_provincia"),
            "modalidad": work_mode(F.col("modalidad_raw")),
            "habilidades_hard": hard_skills(F.col("habilidades_ia"), "__desc_low", hard, opts.whole_word_skills),
            "habilidades_soft": tag_skills("__desc_low", soft, opts.whole_word_skills),
            "experiencia_min": experience_years(
                F.col("experiencia_raw"), F.col("descripcion_raw"), opts.require_context
            ),
            "requiere_maestria": requires_postgraduate(F.col("descripcion_raw"), opts.whole_word_degree),
            "carreras_afines": match_careers("__career_text", F.col("carrera_origen"), careers, opts.min_career_hits),
            "fecha_extraccion": F.lit(opts.as_of).cast("date"),
            "moneda": F.lit("USD"),
        }
    )


def clean_postings(
    latest: DataFrame,
    gazetteer: DataFrame,
    skills: DataFrame,
    terms: DataFrame,
    opts: CleanOptions = CleanOptions(),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The clean posting table (26 columns) from the newest raw records of every portal.

    ``keep`` names further columns of the unified rows to return, such as ``record_id``.
    """
    keyed = keyed_union(latest, opts.as_of)
    _, final = deduplicate(dedup_columns(keyed), opts)
    survivors = keyed.join(final.select("record_id"), "record_id", "left_semi")
    enriched = enrich(survivors, gazetteer, skills, terms, opts)
    return enriched.select(*[F.col(c).cast(t).alias(c) for c, t in CLEAN_COLUMNS], *keep)


def dedup_funnel(keyed: DataFrame, opts: CleanOptions = CleanOptions()) -> DataFrame:
    """Rows in, removed and left at each dedup level, from one pass over the unified rows.

    The exact level's aggregate also counts the rows of each content id, so
    their sum is the number of rows in; the final level is counted as the
    number of cross-portal groups among the exact survivors, which is what
    the cross-portal dedup keeps, without running that second dedup.
    """
    exact = with_match_key(dedup_exact(dedup_columns(keyed), count_as="__rows"), opts.legacy_key)
    counts = exact.agg(
        F.sum("__rows").alias("n_in"),
        F.count("*").alias("n_exact"),
        cross_source_groups(exact, merge_empty=opts.legacy_key).alias("n_final"),
    )
    return counts.select(
        F.coalesce(F.col("n_in"), F.lit(0)).cast("long").alias("n_in"),
        F.col("n_exact").cast("long"),
        F.col("n_final").cast("long"),
        (F.coalesce(F.col("n_in"), F.lit(0)) - F.col("n_exact")).cast("long").alias("removed_exact"),
        (F.col("n_exact") - F.col("n_final")).cast("long").alias("removed_cross"),
    )


def funnel_of_run(keyed: DataFrame, final_rows: DataFrame) -> DataFrame:
    """The dedup funnel of a finished run, from counts alone.

    The exact level keeps one row per content id, so its survivors number the
    distinct ids; the final survivors are the rows of the written table. This
    needs one aggregate over the unified rows' keys and one count of the
    stored table, rather than a second run of both dedup levels.
    """
    a = keyed.agg(F.count("*").alias("n_in"), F.count_distinct("id_unico").alias("n_exact")).first()
    n_final = final_rows.count()
    return keyed.sparkSession.createDataFrame(
        [(a.n_in, a.n_exact, n_final, a.n_in - a.n_exact, a.n_exact - n_final)],
        "n_in bigint, n_exact bigint, n_final bigint, removed_exact bigint, removed_cross bigint",
    )


def write_clean_table(clean: DataFrame, parquet_dir: str, csv_dir: str) -> DataFrame:
    """Overwrite the clean table as Parquet, export it as CSV, and return the table read back.

    Reading the written Parquet back cuts the lineage, so reports built on the
    result never recompute the job.
    """
    clean.write.mode("overwrite").parquet(parquet_dir)
    stored = clean.sparkSession.read.parquet(parquet_dir)
    export_csv(stored, csv_dir)
    return stored


def csv_text_columns(df: DataFrame) -> list:
    """The columns rendered as CSV text: dates ``yyyy-MM-dd``, booleans ``TRUE``/``FALSE``."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType.simpleString()
        if t == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif t == "boolean":
            c = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return cols


def export_csv(df: DataFrame, csv_dir: str) -> None:
    """Write the table as CSV with a header; null is ``NA``, empty text is an empty quoted field."""
    (
        df.select(*csv_text_columns(df))
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(csv_dir)
    )


def read_csv_export(spark, csv_dir: str, columns) -> DataFrame:
    """Read an export back as text columns: ``NA`` is null, quoted empty fields are ``''``."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(csv_dir)
    )
