"""Jobs of the processing run: unify portals, deduplicate, enrich, write and report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.jobs.enrich import MATCH_KEYS_SQL, NORMALIZED_DATES_SQL, POSTING_IDS_SQL, careers_sql, places_sql
from jobtide.jobs.enrich import UNICODE_SPACE_RE2
from jobtide.jobs.ingest import NEWEST_FILES_BY_MTIME_SQL
from jobtide.operators import reports as R
from jobtide.operators.dedup import with_match_key
from jobtide.operators.geo import build_gazetteer
from jobtide.operators.standardize import standardize, union_sources as _union_sources
from jobtide.plans import clean_postings as C
from jobtide.plans.monthly_merge import merge_by_month
from jobtide.sources.batches import read_latest_records
from jobtide.sources.tables import read_records, read_table, scratch_path
from jobtide.streaming.first_seen import run_first_seen_stream

log = logging.getLogger(__name__)

AS_OF = "2026-08-01"
# Files that one micro-batch of the first-arrival stream reads; the result is the same for any number.
FILES_PER_BATCH = 1000


def _latest(spark, base) -> DataFrame:
    return read_latest_records(read_records(spark, base, "raw_postings"), read_table(spark, base, "batch_files"))


def _std(spark, base, portals, cols) -> DataFrame:
    return standardize(_latest(spark, base), portals).select(*cols)


def standardize_linkedin(spark: SparkSession, base: str) -> DataFrame:
    """LinkedIn-style records in the unified schema."""
    return _std(spark, base, ["linkedin"], [
        "record_id", "titulo_puesto", "empresa", "ubicacion_raw", "fecha_publicacion_raw", "fuente", "url_oferta",
        "descripcion_raw", "salario_min", "salario_max", "modalidad_raw", "experiencia_raw", "habilidades_ia",
        "tipo_empleo", "lat", "lng", "carrera_origen", "termino_busqueda", "id_fuente", "archivo_origen",
    ])


def standardize_jobspy(spark: SparkSession, base: str) -> DataFrame:
    """Both scraper feeds in the unified schema."""
    return _std(spark, base, ["jobspy", "jobspy_linkedin"], [
        "record_id", "titulo_puesto", "empresa", "ubicacion_raw", "fecha_publicacion_raw", "fuente", "url_oferta",
        "descripcion_raw", "salario_min", "salario_max", "modalidad_raw", "tipo_empleo", "archivo_origen",
    ])


def standardize_computrabajo(spark: SparkSession, base: str) -> DataFrame:
    """Computrabajo records in the unified schema."""
    return _std(spark, base, ["computrabajo"], [
        "record_id", "titulo_puesto", "empresa", "ubicacion_raw", "fecha_publicacion_raw", "fuente", "url_oferta",
        "descripcion_raw", "salario_min", "id_fuente",
    ])


def standardize_multitrabajos(spark: SparkSession, base: str) -> DataFrame:
    """Multitrabajos records in the unified schema."""
    return _std(spark, base, ["multitrabajos"], [
        "record_id", "titulo_puesto", "fuente", "modalidad_raw", "tipo_empleo", "id_fuente", "salario_min",
    ])


def standardize_jooble(spark: SparkSession, base: str) -> DataFrame:
    """Jooble records in the unified schema."""
    return _std(spark, base, ["jooble"], [
        "record_id", "titulo_puesto", "fuente", "modalidad_raw", "tipo_empleo", "id_fuente", "descripcion_raw",
    ])


def standardize_public_sector(spark: SparkSession, base: str) -> DataFrame:
    """Public-sector records in the unified schema."""
    return _std(spark, base, ["encuentra_empleo"], [
        "record_id", "titulo_puesto", "fuente", "salario_min", "salario_max", "modalidad_raw", "tipo_empleo",
        "id_fuente", "descripcion_raw",
    ])


def standardize_coresignal(spark: SparkSession, base: str) -> DataFrame:
    """Coresignal records in the unified schema."""
    return _std(spark, base, ["coresignal"], [
        "record_id", "titulo_puesto", "fuente", "tipo_empleo", "id_fuente", "descripcion_raw",
    ])


def union_sources(spark: SparkSession, base: str) -> DataFrame:
    """All portals' newest records in the unified schema."""
    return _union_sources(_latest(spark, base))


def _keyed(spark, base, as_of=AS_OF) -> DataFrame:
    return C.keyed_union(_latest(spark, base), as_of)


def dedup_exact(spark: SparkSession, base: str) -> DataFrame:
    """First unified row of each content id."""
    return C.dedup_exact(C.dedup_columns(_keyed(spark, base))).select("id_unico", "record_id", "source_key")


def dedup_cross_source(spark: SparkSession, base: str) -> DataFrame:
    """One row per cross-portal match key, highest-priority portal first."""
    _, final = C.deduplicate(C.dedup_columns(_keyed(spark, base)))
    return final.select("record_id", "match_key", "fuente")


def dedup_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Rows in, removed and left at each dedup level."""
    return C.dedup_funnel(_keyed(spark, base))


def source_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Match keys shared between pairs of portal labels."""
    exact = C.dedup_exact(C.dedup_columns(_keyed(spark, base)))
    return R.source_overlap(with_match_key(exact))


def clean_table(
    spark: SparkSession,
    base: str,
    opts: C.CleanOptions = C.CleanOptions(),
    files: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The clean posting table, computed lazily (not written), of the newest of ``files`` (by default of all)."""
    latest = _latest(spark, base) if files is None else read_latest_records(read_records(spark, base, "raw_postings"), files)
    gaz = build_gazetteer(read_table(spark, base, "cantons"), read_table(spark, base, "place_aliases"))
    skills, terms = read_table(spark, base, "skill_catalog"), read_table(spark, base, "career_terms")
    return C.clean_postings(latest, gaz, skills, terms, opts, keep)


def build_clean_postings(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The whole processing job: write the clean table as Parquet and CSV, log the run reports.

    Returns the written table read back, so callers work from storage rather
    than recomputing the plan.
    """
    out = out_dir or scratch_path(spark, "clean-postings")
    stored = C.write_clean_table(clean_table(spark, base), f"{out}/parquet", f"{out}/csv")
    for name, frame in (
        ("ingest totals", ingest_report(spark, base)),
        ("dedup funnel", C.funnel_of_run(_keyed(spark, base), stored)),
        ("source coverage", R.source_coverage(stored)),
    ):
        log.info("%s: %s", name, [r.asDict() for r in frame.collect()])
    return stored


def ingest_report(spark: SparkSession, base: str) -> DataFrame:
    """Records per newest file, as logged by the processing job."""
    from jobtide.jobs.ingest import ingest_totals

    return ingest_totals(spark, base)


def export_postings_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export the clean table as CSV (header, null as ``NA``) and read it back as text."""
    out = scratch_path(spark, "csv-export")
    clean = clean_table(spark, base)
    C.export_csv(clean, out)
    back = C.read_csv_export(spark, out, [c for c, _ in C.CLEAN_COLUMNS])
    return back.select("id_unico", "fuente", "titulo_puesto", "fecha_publicacion", "requiere_maestria")


def top_careers(spark: SparkSession, base: str) -> DataFrame:
    """The 15 careers with the most clean postings."""
    return R.top_careers(clean_table(spark, base))


def career_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Clean postings matched to at least one career."""
    return R.career_coverage(clean_table(spark, base))


def multi_career_share(spark: SparkSession, base: str) -> DataFrame:
    """Clean postings matched to two or more careers."""
    return R.multi_career_share(clean_table(spark, base))


def source_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per portal label: postings and field coverage."""
    return R.source_coverage(clean_table(spark, base))


def order_by_source_priority(spark: SparkSession, base: str) -> DataFrame:
    """Clean postings in portal-priority order."""
    return R.order_by_source_priority(clean_table(spark, base))


def demand_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Clean postings per province and city."""
    return R.demand_by_city(clean_table(spark, base))


def demand_by_skill(spark: SparkSession, base: str) -> DataFrame:
    """Clean postings per hard skill."""
    return R.demand_by_skill(clean_table(spark, base))


def demand_by_career_province(spark: SparkSession, base: str) -> DataFrame:
    """Clean postings per career and province."""
    return R.demand_by_career_province(clean_table(spark, base))


def monthly_demand_by_career(spark: SparkSession, base: str) -> DataFrame:
    """Clean postings per career and publication month."""
    return R.monthly_demand_by_career(clean_table(spark, base))


def salary_quantiles_by_career(spark: SparkSession, base: str) -> DataFrame:
    """Approximate salary quantiles per career."""
    return R.salary_quantiles_by_career(clean_table(spark, base))


def salary_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Salary quantiles per searched career and pay period over each portal's newest batch."""
    cols = ["carrera_origen", "salary", "salary_interval", "salary_min", "ai_salary_min_value"]
    return R.salary_quantiles_by_period(R.record_salaries(_latest(spark, base).select(*cols)))


def heatmap_cells(spark: SparkSession, base: str) -> DataFrame:
    """Clean postings per 0.1-degree grid cell."""
    return R.heatmap_cells(clean_table(spark, base))


def merge_new_postings(spark: SparkSession, base: str) -> DataFrame:
    """Monthly upsert of the unified rows into one table keyed by match key."""
    files = read_table(spark, base, "batch_files")
    latest = _latest(spark, base)
    u = with_match_key(_union_sources(latest))
    months = files.select(F.col("file_name").alias("archivo_origen"), F.trunc("mtime", "month").alias("month"))
    rows = u.join(months, "archivo_origen")
    return merge_by_month(spark, rows, "month", scratch_path(spark, "monthly-merge"))


def stream_first_seen_postings(spark: SparkSession, base: str) -> DataFrame:
    """Raw records read as a file stream; each portal posting emitted once, at first arrival."""
    schema = read_table(spark, base, "raw_postings").schema
    root = scratch_path(spark, "first-seen")
    # The table is one file, or a folder of part files as any large table is.
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/raw_postings.parquet")
    is_folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    source, glob = (f"{base}/raw_postings.parquet", "*.parquet") if is_folder else (base, "raw_postings.parquet")
    out = run_first_seen_stream(spark, source, schema, f"{root}/table", f"{root}/checkpoint", glob=glob, files_per_trigger=FILES_PER_BATCH)
    return out.select("portal", "posting_key", "record_id", "fetched_at")



# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the dedup and career reports return, over views
# named like the input tables, used by the tests to cross-check the Spark plans.



KEYED_UNION_SQL = (
    "WITH n AS (" + NEWEST_FILES_BY_MTIME_SQL + "), ids AS (" + POSTING_IDS_SQL + "), keys AS (" + MATCH_KEYS_SQL + r"""),
latest AS (SELECT p.*, n.portal FROM raw_postings p JOIN n ON p.batch_file = n.file_name)
SELECT l.record_id, l.portal AS source_key, l.row_ord, l.batch_file AS archivo_origen,
  l.title AS titulo_puesto, l.organization AS empresa, l.carrera_origen,
  CASE WHEN l.portal = 'linkedin'
    THEN coalesce(l.ai_core_responsibilities, '') || ' ' || coalesce(l.ai_requirements_summary, '')
    WHEN l.portal = 'encuentra_empleo' THEN NULL ELSE l.description_snippet END AS descripcion_raw,
  CASE l.portal
    WHEN 'linkedin' THEN 'LinkedIn'
    WHEN 'jobspy' THEN 'JobSpy (' || coalesce(l.source, 'indeed') || ')'
    WHEN 'jobspy_linkedin' THEN 'JobSpy (' || coalesce(l.source, 'indeed') || ')'
    WHEN 'computrabajo' THEN 'CompuTrabajo'
    WHEN 'multitrabajos' THEN 'Multitrabajos'
    WHEN 'jooble' THEN 'Jooble'
    WHEN 'encuentra_empleo' THEN 'EncuentraEmpleo'
    WHEN 'coresignal' THEN 'Coresignal'
  END AS fuente,
  ids.id_unico, keys.match_key
FROM latest l JOIN ids USING (record_id) JOIN keys USING (record_id)"""
)

EXACT_SURVIVORS_SQL = (
    "WITH k AS (" + KEYED_UNION_SQL + """)
SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY id_unico ORDER BY source_key, archivo_origen, row_ord, record_id) = 1"""
)

FINAL_SURVIVORS_SQL = (
    "WITH e AS (" + EXACT_SURVIVORS_SQL + """),
p AS (SELECT *, CASE fuente WHEN 'LinkedIn' THEN 1 WHEN 'Multitrabajos' THEN 2 WHEN 'Jooble' THEN 3
  WHEN 'CompuTrabajo' THEN 4 WHEN 'EncuentraEmpleo' THEN 5 WHEN 'JobSpy (indeed)' THEN 6
  WHEN 'JobSpy (google)' THEN 7 ELSE 8 END AS prio FROM e)
SELECT * EXCLUDE (prio) FROM p WHERE match_key = ''
UNION ALL
SELECT * EXCLUDE (prio) FROM p WHERE match_key <> ''
QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY prio, source_key, archivo_origen, row_ord, record_id) = 1"""
)

DEDUP_EXACT_SQL = "SELECT id_unico, record_id, source_key FROM (" + EXACT_SURVIVORS_SQL + ")"

DEDUP_CROSS_SQL = "SELECT record_id, match_key, fuente FROM (" + FINAL_SURVIVORS_SQL + ")"

DEDUP_FUNNEL_SQL = (
    "WITH a AS (SELECT count(*) AS n FROM (" + KEYED_UNION_SQL + ")), b AS (SELECT count(*) AS n FROM ("
    + EXACT_SURVIVORS_SQL + ")), c AS (SELECT count(*) AS n FROM (" + FINAL_SURVIVORS_SQL + """))
SELECT CAST(a.n AS BIGINT) AS n_in, CAST(b.n AS BIGINT) AS n_exact, CAST(c.n AS BIGINT) AS n_final,
  CAST(a.n - b.n AS BIGINT) AS removed_exact, CAST(b.n - c.n AS BIGINT) AS removed_cross FROM a, b, c"""
)

CAREERS_OF_SURVIVORS_SQL = careers_sql(
    "WITH f AS (" + FINAL_SURVIVORS_SQL + """)
SELECT record_id, lower(coalesce(titulo_puesto, '') || ' ' || coalesce(descripcion_raw, '')) AS text, carrera_origen FROM f"""
)

TOP_CAREERS_SQL = (
    "WITH c AS (" + CAREERS_OF_SURVIVORS_SQL + r"""),
e AS (SELECT DISTINCT record_id, unnest(regexp_split_to_array(carreras_afines, '\s*\|\s*')) AS career FROM c WHERE carreras_afines IS NOT NULL),
n AS (SELECT career, count(*) AS n FROM e GROUP BY career)
SELECT CAST(row_number() OVER (ORDER BY n DESC, career) AS INTEGER) AS rank, career, CAST(n AS BIGINT) AS n
FROM n ORDER BY n DESC, career LIMIT 15"""
)

CAREER_COVERAGE_SQL = (
    "WITH c AS (" + CAREERS_OF_SURVIVORS_SQL + """)
SELECT CAST(count(carreras_afines) AS BIGINT) AS n_with, CAST(count(*) AS BIGINT) AS n_total,
  CASE WHEN count(*) > 0 THEN CAST(round_even(100.0 * count(carreras_afines) / count(*), 0) AS BIGINT) END AS pct FROM c"""
)

MULTI_CAREER_SHARE_SQL = (
    "WITH c AS (" + CAREERS_OF_SURVIVORS_SQL + """)
SELECT CAST(count(*) FILTER (WHERE contains(carreras_afines, '|')) AS BIGINT) AS n_multi, CAST(count(*) AS BIGINT) AS n_total,
  CASE WHEN count(*) > 0 THEN CAST(round_even(100.0 * count(*) FILTER (WHERE contains(carreras_afines, '|')) / count(*), 0) AS BIGINT) END AS pct FROM c"""
)

UNION_SOURCES_SQL = (
    "WITH n AS (" + NEWEST_FILES_BY_MTIME_SQL + r"""),
l AS (SELECT p.*, n.portal FROM raw_postings p JOIN n ON p.batch_file = n.file_name)
SELECT record_id, portal AS source_key, row_ord,
  CASE portal WHEN 'linkedin' THEN 'LinkedIn' WHEN 'computrabajo' THEN 'CompuTrabajo' WHEN 'multitrabajos' THEN 'Multitrabajos'
    WHEN 'jooble' THEN 'Jooble' WHEN 'encuentra_empleo' THEN 'EncuentraEmpleo' WHEN 'coresignal' THEN 'Coresignal'
    ELSE 'JobSpy (' || coalesce(source, 'indeed') || ')' END AS fuente,
  title AS titulo_puesto, organization AS empresa,
  CASE WHEN portal = 'linkedin' THEN locations_derived[1] ELSE location END AS ubicacion_raw,
  date_posted AS fecha_publicacion_raw, url AS url_oferta,
  CASE WHEN portal = 'linkedin' THEN coalesce(ai_core_responsibilities, '') || ' ' || coalesce(ai_requirements_summary, '')
       WHEN portal = 'encuentra_empleo' THEN NULL ELSE description_snippet END AS descripcion_raw,
  CASE WHEN portal = 'linkedin' THEN ai_salary_min_value
       WHEN portal IN ('jobspy', 'jobspy_linkedin') AND NOT isnan(salary_min) THEN salary_min
       WHEN portal = 'encuentra_empleo' AND regexp_full_match(trim(salary), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(salary) AS DOUBLE)
  END AS salario_min,
  CASE WHEN portal = 'linkedin' THEN ai_salary_max_value
       WHEN portal IN ('jobspy', 'jobspy_linkedin') AND NOT isnan(salary_max) THEN salary_max
       WHEN portal = 'encuentra_empleo' AND regexp_full_match(trim(salary), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(salary) AS DOUBLE)
  END AS salario_max,
  CASE WHEN portal = 'linkedin' THEN ai_work_arrangement
       WHEN portal IN ('jobspy', 'jobspy_linkedin', 'jooble') AND is_remote THEN 'Remoto'
       WHEN portal = 'multitrabajos' THEN modalidad WHEN portal = 'encuentra_empleo' THEN 'Presencial' END AS modalidad_raw,
  CASE WHEN portal = 'linkedin' THEN ai_experience_level END AS experiencia_raw,
  CASE WHEN portal = 'linkedin' AND len(ai_key_skills) > 0 THEN array_to_string(ai_key_skills, ' | ') END AS habilidades_ia,
  CASE WHEN portal = 'linkedin' THEN CASE WHEN len(employment_type) > 0 THEN array_to_string(employment_type, ', ') END
       WHEN portal = 'encuentra_empleo' THEN 'Contrato público'
       WHEN portal <> 'computrabajo' THEN job_type END AS tipo_empleo,
  CASE WHEN portal = 'linkedin' THEN lats_derived[1] END AS lat,
  CASE WHEN portal = 'linkedin' THEN lngs_derived[1] END AS lng,
  carrera_origen, termino_busqueda,
  CASE WHEN portal IN ('linkedin', 'multitrabajos', 'jooble', 'coresignal') THEN id
       WHEN portal = 'encuentra_empleo' THEN codigo_puesto END AS id_fuente,
  batch_file AS archivo_origen
FROM l"""
)

SOURCE_OVERLAP_SQL = (
    "WITH e AS (" + EXACT_SURVIVORS_SQL + """),
k AS (SELECT DISTINCT fuente, match_key FROM e WHERE match_key <> ''),
c AS (SELECT fuente, count(*) AS n FROM k GROUP BY fuente),
s AS (SELECT a.fuente AS fuente_a, b.fuente AS fuente_b, count(*) AS n_shared
  FROM k a JOIN k b ON a.match_key = b.match_key AND a.fuente < b.fuente GROUP BY ALL)
SELECT s.fuente_a, s.fuente_b, CAST(s.n_shared AS BIGINT) AS n_shared, CAST(ca.n AS BIGINT) AS n_a, CAST(cb.n AS BIGINT) AS n_b
FROM s JOIN c ca ON ca.fuente = s.fuente_a JOIN c cb ON cb.fuente = s.fuente_b"""
)

PRIORITY_ORDER_SQL = (
    "WITH f AS (" + FINAL_SURVIVORS_SQL + """),
p AS (SELECT id_unico, fuente, archivo_origen, CAST(CASE fuente WHEN 'LinkedIn' THEN 1 WHEN 'Multitrabajos' THEN 2
  WHEN 'Jooble' THEN 3 WHEN 'CompuTrabajo' THEN 4 WHEN 'EncuentraEmpleo' THEN 5 WHEN 'JobSpy (indeed)' THEN 6
  WHEN 'JobSpy (google)' THEN 7 END AS INTEGER) AS pos FROM f)
SELECT CAST(row_number() OVER (ORDER BY pos NULLS LAST, archivo_origen, id_unico) AS BIGINT) AS seq, id_unico, fuente, pos FROM p"""
)

# The clean rows with the columns the reports read: survivors of both dedup
# levels joined to their unified columns, with place, skills, mode and careers.
CLEAN_ROWS_SQL = (
    "WITH f AS (" + FINAL_SURVIVORS_SQL + "), u AS (" + UNION_SOURCES_SQL + "), d AS (" + NORMALIZED_DATES_SQL + r"""),
r AS (SELECT f.record_id, f.id_unico, f.fuente, f.archivo_origen, u.ubicacion_raw, u.salario_min, u.modalidad_raw,
  u.habilidades_ia, u.descripcion_raw, u.lat, u.lng, d.fecha_publicacion
  FROM f JOIN u USING (record_id) JOIN d USING (record_id)),
loc AS (""" + places_sql("SELECT record_id, ubicacion_raw AS place FROM r") + """SELECT * FROM resolved),
s AS (SELECT lower(trim(skill)) AS s, ord FROM skill_catalog WHERE kind = 'hard' AND trim(skill) <> ''),
sk AS (SELECT r.record_id, string_agg(s.s, ' | ' ORDER BY s.ord) AS found FROM r JOIN s ON contains(lower(r.descripcion_raw), s.s)
  GROUP BY r.record_id),
car AS (""" + CAREERS_OF_SURVIVORS_SQL + r""")
SELECT r.record_id, r.id_unico, r.fuente, r.archivo_origen, loc.ciudad AS ubicacion_ciudad, loc.provincia,
  CASE
    WHEN regexp_matches(lower(r.modalidad_raw), 'remoto|remote|teletrabajo') THEN 'Remoto'
    WHEN regexp_matches(lower(r.modalidad_raw), 'h[ií]brido|hybrid') THEN 'Híbrido'
    WHEN regexp_matches(lower(r.modalidad_raw), 'presencial|on.?site|oficina') THEN 'Presencial'
  END AS modalidad,
  CASE WHEN r.habilidades_ia IS NOT NULL AND r.habilidades_ia <> '' THEN r.habilidades_ia ELSE sk.found END AS habilidades_hard,
  r.salario_min, r.lat, r.lng, r.fecha_publicacion, car.carreras_afines
FROM r JOIN loc USING (record_id) LEFT JOIN sk USING (record_id) JOIN car USING (record_id)"""
)

SOURCE_COVERAGE_SQL = (
    "WITH c AS (" + CLEAN_ROWS_SQL + """)
SELECT fuente, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE salario_min IS NOT NULL AND NOT isnan(salario_min) AND salario_min > 0) AS BIGINT) AS con_salario,
  CAST(count(habilidades_hard) AS BIGINT) AS con_habilidad, CAST(count(ubicacion_ciudad) AS BIGINT) AS con_ciudad,
  CAST(count(modalidad) AS BIGINT) AS con_modalidad
FROM c GROUP BY fuente"""
)

DEMAND_BY_CITY_SQL = (
    "WITH c AS (" + CLEAN_ROWS_SQL + """),
g AS (SELECT provincia, ubicacion_ciudad, count(*) AS n FROM c GROUP BY ALL)
SELECT provincia, ubicacion_ciudad, CAST(n AS BIGINT) AS n, CAST(n AS DOUBLE) / (SELECT count(*) FROM c) AS share,
  CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM g"""
)

DEMAND_BY_SKILL_SQL = (
    "WITH c AS (" + CLEAN_ROWS_SQL + r"""),
p AS (SELECT DISTINCT record_id, fuente, unnest(string_split(habilidades_hard, ' | ')) AS skill FROM c
  WHERE habilidades_hard IS NOT NULL),
g AS (SELECT skill, count(*) AS n, count(DISTINCT fuente) AS n_fuentes FROM p GROUP BY skill)
SELECT skill, CAST(n AS BIGINT) AS n, CAST(n_fuentes AS BIGINT) AS n_fuentes,
  CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM g"""
)

_CAREER_ROWS_SQL = r"""SELECT DISTINCT record_id, provincia, fecha_publicacion,
  unnest(regexp_split_to_array(carreras_afines, '""" + UNICODE_SPACE_RE2 + r"""*\|""" + UNICODE_SPACE_RE2 + r"""*')) AS career
  FROM c WHERE carreras_afines IS NOT NULL"""

DEMAND_BY_CAREER_PROVINCE_SQL = (
    "WITH c AS (" + CLEAN_ROWS_SQL + "), e AS (" + _CAREER_ROWS_SQL + """),
g AS (SELECT career, provincia, count(*) AS n FROM e GROUP BY ALL),
t AS (SELECT career, count(*) AS career_n FROM e GROUP BY career)
SELECT g.career, g.provincia, CAST(g.n AS BIGINT) AS n, 100.0 * g.n / t.career_n AS pct_of_career FROM g JOIN t USING (career)"""
)

MONTHLY_DEMAND_SQL = (
    "WITH c AS (" + CLEAN_ROWS_SQL + "), e AS (" + _CAREER_ROWS_SQL + """)
SELECT career, CAST(date_trunc('month', fecha_publicacion) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n
FROM e WHERE fecha_publicacion IS NOT NULL GROUP BY ALL"""
)

HEATMAP_CELLS_SQL = (
    "WITH c AS (" + CLEAN_ROWS_SQL + """)
SELECT CAST(floor(lat / 0.1) AS BIGINT) AS lat_cell, CAST(floor(lng / 0.1) AS BIGINT) AS lng_cell, CAST(count(*) AS BIGINT) AS n
FROM c WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng) GROUP BY ALL"""
)


def _standardized_sql(portals: tuple[str, ...], cols: str) -> str:
    where = ", ".join(f"'{p}'" for p in portals)
    return f"SELECT {cols} FROM ({UNION_SOURCES_SQL}) WHERE source_key IN ({where})"


STANDARDIZED_LINKEDIN_SQL = _standardized_sql(
    ("linkedin",),
    "record_id, titulo_puesto, empresa, ubicacion_raw, fecha_publicacion_raw, fuente, url_oferta, descripcion_raw, "
    "salario_min, salario_max, modalidad_raw, experiencia_raw, habilidades_ia, tipo_empleo, lat, lng, carrera_origen, "
    "termino_busqueda, id_fuente, archivo_origen",
)
STANDARDIZED_JOBSPY_SQL = _standardized_sql(
    ("jobspy", "jobspy_linkedin"),
    "record_id, titulo_puesto, empresa, ubicacion_raw, fecha_publicacion_raw, fuente, url_oferta, descripcion_raw, "
    "salario_min, salario_max, modalidad_raw, tipo_empleo, archivo_origen",
)
STANDARDIZED_COMPUTRABAJO_SQL = _standardized_sql(
    ("computrabajo",),
    "record_id, titulo_puesto, empresa, ubicacion_raw, fecha_publicacion_raw, fuente, url_oferta, descripcion_raw, "
    "salario_min, id_fuente",
)
STANDARDIZED_MULTITRABAJOS_SQL = _standardized_sql(
    ("multitrabajos",), "record_id, titulo_puesto, fuente, modalidad_raw, tipo_empleo, id_fuente, salario_min"
)
STANDARDIZED_JOOBLE_SQL = _standardized_sql(
    ("jooble",), "record_id, titulo_puesto, fuente, modalidad_raw, tipo_empleo, id_fuente, descripcion_raw"
)
STANDARDIZED_PUBLIC_SECTOR_SQL = _standardized_sql(
    ("encuentra_empleo",),
    "record_id, titulo_puesto, fuente, salario_min, salario_max, modalidad_raw, tipo_empleo, id_fuente, descripcion_raw",
)
STANDARDIZED_CORESIGNAL_SQL = _standardized_sql(
    ("coresignal",), "record_id, titulo_puesto, fuente, tipo_empleo, id_fuente, descripcion_raw"
)

# The whole processing job's table: the clean rows with every column of the
# written table (place, skills, mode and careers as in CLEAN_ROWS_SQL).
CLEAN_TABLE_SQL = (
    "WITH c AS (" + CLEAN_ROWS_SQL + "), u AS (" + UNION_SOURCES_SQL + r"""),
s AS (SELECT lower(trim(skill)) AS s, ord FROM skill_catalog WHERE kind = 'soft' AND trim(skill) <> ''),
so AS (SELECT u.record_id, string_agg(s.s, ' | ' ORDER BY s.ord) AS found FROM u JOIN c USING (record_id)
  JOIN s ON contains(lower(u.descripcion_raw), s.s) GROUP BY u.record_id)
SELECT c.id_unico, DATE '2026-08-01' AS fecha_extraccion, c.fecha_publicacion, c.fuente, u.titulo_puesto, u.empresa,
  c.ubicacion_ciudad, c.provincia, c.modalidad, c.habilidades_hard, so.found AS habilidades_soft,
  u.salario_min, u.salario_max, 'USD' AS moneda,
  CASE WHEN regexp_matches(u.experiencia_raw, '[0-9]')
    THEN try_cast(nullif(regexp_extract(u.experiencia_raw, '^([0-9]+)', 1), '') AS DOUBLE)
    ELSE try_cast(nullif(regexp_extract(lower(u.descripcion_raw), '([0-9]+)""" + UNICODE_SPACE_RE2 + r"""*(?:a[ñn]os?|years?)', 1), '') AS DOUBLE)
  END AS experiencia_min,
  coalesce(regexp_matches(lower(u.descripcion_raw),
    'maestr[ií]a|m[aá]ster|m\.?b\.?a\.?|phd|ph\.?\s?d\.?|doctorado|posgrado|postgrado|cuarto nivel'), false) AS requiere_maestria,
  u.descripcion_raw, u.url_oferta, u.carrera_origen, c.carreras_afines, u.termino_busqueda, u.lat, u.lng, u.tipo_empleo,
  u.id_fuente, u.archivo_origen
FROM c JOIN u USING (record_id) LEFT JOIN so USING (record_id)"""
)
