"""Per-record normalisation and tagging jobs over the raw record table.

Each job is a narrow projection of ``raw_postings`` that reads only the
columns it needs, so the Parquet scan prunes the rest. Dictionaries (skills,
careers, places) are compiled into the projection; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import parse as P
from jobtide.functions import text as X
from jobtide.operators import geo as G
from jobtide.operators import tagging as TG
from jobtide.operators.extract_json import split_location as _split_location
from jobtide.sources.batches import portal_of
from jobtide.sources.tables import read_records, read_table

AS_OF = "2026-08-01"


def _records(spark, base, *cols) -> DataFrame:
    df = read_records(spark, base, "raw_postings")
    return df.select("record_id", *cols) if cols else df


def _desc() -> Column:
    return P.description_text(F.col("description_snippet"), F.col("ai_core_responsibilities"), F.col("ai_requirements_summary"))


DESC_COLS = ("description_snippet", "ai_core_responsibilities", "ai_requirements_summary")


def normalize_dates(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Raw posting dates to calendar dates against the processing date."""
    r = _records(spark, base, "date_posted")
    return r.select("record_id", "date_posted", P.normalize_date(F.col("date_posted"), as_of).alias("fecha_publicacion"))


def posting_ids(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Content id of every record from its title, company and normalised date."""
    r = _records(spark, base, "title", "organization", "date_posted")
    d = P.normalize_date(F.col("date_posted"), as_of)
    return r.select("record_id", P.posting_id(F.col("title"), F.col("organization"), d).alias("id_unico"))


def match_keys(spark: SparkSession, base: str) -> DataFrame:
    """Cross-portal match key of every record."""
    r = _records(spark, base, "title", "organization")
    return r.select("record_id", X.match_key(F.col("title"), F.col("organization")).alias("match_key"))


def classify_work_mode(spark: SparkSession, base: str) -> DataFrame:
    """Work mode of every record from its mode fields only."""
    r = _records(spark, base, "ai_work_arrangement", "modalidad", "is_remote")
    raw = F.coalesce(F.col("ai_work_arrangement"), F.col("modalidad"), F.when(F.col("is_remote"), F.lit("Remoto")))
    return r.select("record_id", raw.alias("mode_raw"), P.work_mode(raw).alias("modalidad"))


def extract_experience(spark: SparkSession, base: str) -> DataFrame:
    """Minimum years of experience of every record."""
    r = _records(spark, base, "ai_experience_level", *DESC_COLS)
    return r.select("record_id", P.experience_years(F.col("ai_experience_level"), _desc()).alias("experiencia_min"))


def flag_postgraduate(spark: SparkSession, base: str) -> DataFrame:
    """Whether every record's description mentions a postgraduate degree."""
    r = _records(spark, base, *DESC_COLS)
    return r.select("record_id", P.requires_postgraduate(_desc()).alias("requiere_maestria"))


def cast_salaries(spark: SparkSession, base: str) -> DataFrame:
    """Salary text of records that have one, as a number when it is a plain number."""
    r = _records(spark, base, "salary").where(F.col("salary").isNotNull())
    return r.select("record_id", "salary", P.salary_number(F.col("salary")).alias("salary_num"))


def parse_salary_text(spark: SparkSession, base: str) -> DataFrame:
    """Free-text salaries to a minimum, maximum and pay period."""
    r = _records(spark, base, "salary").where(F.col("salary").isNotNull())
    s = P.salary_range(F.col("salary"))
    return r.select("record_id", s["sal_min"].alias("sal_min"), s["sal_max"].alias("sal_max"), s["period"].alias("period"))


def _portal_records(spark, base, portals, *cols) -> DataFrame:
    r = _records(spark, base, "batch_file", *cols)
    return r.where(portal_of(F.col("batch_file")).isin(*portals))


def blank_junk_salary(spark: SparkSession, base: str) -> DataFrame:
    """Computrabajo salary text with site labels blanked."""
    r = _portal_records(spark, base, ["computrabajo"], "salary")
    return r.select("record_id", X.blank_junk_salary(F.col("salary")).alias("salary_clean"))


def clean_titles(spark: SparkSession, base: str) -> DataFrame:
    """Computrabajo titles without badge words, dropping titles under three characters."""
    r = _portal_records(spark, base, ["computrabajo"], "title").where(F.col("title").isNotNull())
    out = r.select("record_id", X.clean_title(F.col("title")).alias("clean_title"))
    return out.where(F.length("clean_title") >= 3)


def squish_text(spark: SparkSession, base: str) -> DataFrame:
    """Title and description with whitespace collapsed; null becomes empty."""
    r = _records(spark, base, "title", "description_snippet")
    return r.select(
        "record_id",
        X.squish_or_empty(F.col("title")).alias("title_squished"),
        X.squish_or_empty(F.col("description_snippet")).alias("desc_squished"),
    )


def strip_html(spark: SparkSession, base: str) -> DataFrame:
    """Descriptions with markup removed and two entities decoded."""
    r = _records(spark, base, "description_snippet").where(F.col("description_snippet").isNotNull())
    return r.select("record_id", X.strip_html(F.col("description_snippet")).alias("clean"))


NORMALIZED_TEXT = (
    "title", "organization", "location", "city", "state", "country", "job_type", "salary_interval",
    "salary_currency", "description_snippet", "skills",
)


def normalized_missing(records: DataFrame) -> DataFrame:
    """Placeholder text to ``''``, NaN salaries to null and a missing remote flag to false."""
    cols = {c: X.blank_missing_text(F.col(c)) for c in NORMALIZED_TEXT}
    cols.update(
        {
            "salary_min": X.nan_to_null(F.col("salary_min")),
            "salary_max": X.nan_to_null(F.col("salary_max")),
            "is_remote": F.coalesce(F.col("is_remote"), F.lit(False)),
        }
    )
    return records.withColumns(cols)


def normalize_missing(spark: SparkSession, base: str) -> DataFrame:
    """Missing-value spellings of every record turned into one form."""
    r = normalized_missing(_records(spark, base, *NORMALIZED_TEXT, "salary_min", "salary_max", "is_remote"))
    return r.select("record_id", "title", "city", "description_snippet", "salary_min", "is_remote")


def split_location(spark: SparkSession, base: str) -> DataFrame:
    """Scraper records' missing city, state and country filled from the combined location."""
    r = _portal_records(spark, base, ["jobspy", "jobspy_linkedin"], "location", "city", "state", "country")
    s = _split_location(F.col("location"), F.col("city"), F.col("state"), F.col("country"))
    return r.select("record_id", s["city"].alias("city"), s["state"].alias("state"), s["country"].alias("country"))


def tag_hard_skills(spark: SparkSession, base: str) -> DataFrame:
    """Hard skills of every record: supplied ones, else catalog skills found in the description."""
    skills = TG.skill_lists(read_table(spark, base, "skill_catalog")).get("hard", [])
    r = _records(spark, base, "ai_key_skills", *DESC_COLS).withColumn("__text", F.lower(_desc()))
    supplied = X.join_or_null(F.col("ai_key_skills"), " | ")
    return r.select("record_id", TG.hard_skills(supplied, "__text", skills).alias("habilidades_hard"))


def tag_soft_skills(spark: SparkSession, base: str) -> DataFrame:
    """Soft skills from the catalog found in every record's description."""
    skills = TG.skill_lists(read_table(spark, base, "skill_catalog")).get("soft", [])
    r = _records(spark, base, *DESC_COLS).withColumn("__text", F.lower(_desc()))
    return r.select("record_id", TG.tag_skills("__text", skills).alias("habilidades_soft"))


def match_careers(spark: SparkSession, base: str) -> DataFrame:
    """Related degree programmes of every record."""
    careers = TG.career_taxonomy(read_table(spark, base, "career_terms"))
    r = _records(spark, base, "title", "carrera_origen", *DESC_COLS)
    r = r.withColumn("__text", TG.career_text(F.col("title"), _desc()))
    return r.select("record_id", TG.match_careers("__text", F.col("carrera_origen"), careers).alias("carreras_afines"))


def _gazetteer(spark, base) -> DataFrame:
    return G.build_gazetteer(read_table(spark, base, "cantons"), read_table(spark, base, "place_aliases"))


def province_default_city(spark: SparkSession, base: str) -> DataFrame:
    """The first canton of each province, standing for the province."""
    return G.province_default_city(read_table(spark, base, "cantons"))


def build_gazetteer(spark: SparkSession, base: str) -> DataFrame:
    """The ordered place dictionary of cantons, provinces and aliases."""
    return _gazetteer(spark, base)


def _places(spark, base) -> tuple[DataFrame, Column]:
    r = _records(spark, base, "location", "locations_derived")
    return r, G.place_text(F.col("location"), F.col("locations_derived"))


def location_exact(spark: SparkSession, base: str) -> DataFrame:
    """Records whose place has a part equal to a gazetteer key; the leftmost part wins."""
    entries = G.gazetteer_entries(_gazetteer(spark, base))
    r, place = _places(spark, base)
    out = r.select("record_id", G.exact_place(G.normalize_place(place), entries).alias("m")).where(F.col("m").isNotNull())
    return out.select("record_id", "m.ciudad", "m.provincia", "m.part_pos")


def location_contains(spark: SparkSession, base: str) -> DataFrame:
    """Records whose normalised place contains a gazetteer key; the earliest key wins."""
    entries = G.gazetteer_entries(_gazetteer(spark, base))
    r, place = _places(spark, base)
    normed = r.select("record_id", G.normalize_place(place).alias("norm"))
    out = normed.select("record_id", G.contained_place(F.col("norm"), entries).alias("m")).where(F.col("m").isNotNull())
    return out.select("record_id", "m.ciudad", "m.provincia", "m.g_ord")


def resolve_location(spark: SparkSession, base: str) -> DataFrame:
    """City and province of every record, never dropping one."""
    r, place = _places(spark, base)
    out = G.resolve_location(r, place, _gazetteer(spark, base))
    return out.select("record_id", "ciudad", "provincia", "match_kind")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, over views named like
# the input tables, used by the tests to cross-check the Spark plans.

UNICODE_SPACE_RE2 = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

NORMALIZED_DATES_SQL = r"""
WITH r AS (
  SELECT record_id, date_posted, trim(date_posted) AS t, lower(trim(date_posted)) AS low,
         try_cast(nullif(regexp_extract(lower(trim(date_posted)), '([0-9]+)', 1), '') AS HUGEINT) AS n
  FROM raw_postings
)
SELECT record_id, date_posted,
  CASE
    WHEN date_posted IS NULL OR t = '' THEN NULL
    WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?')
      THEN CAST(try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S') AS DATE)
    WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') AND try_strptime(t, '%Y-%m-%d') IS NOT NULL
      THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(t, '\d{2}-\d{2}-\d{4}') AND try_strptime(t, '%d-%m-%Y') IS NOT NULL
      THEN CAST(try_strptime(t, '%d-%m-%Y') AS DATE)
    WHEN regexp_matches(low, 'hace|atr[aá]s|horas?|d[ií]as?') AND n IS NOT NULL
         AND (contains(low, 'hora') OR contains(low, 'día') OR contains(low, 'dia') OR contains(low, 'mes'))
      THEN CASE
        WHEN contains(low, 'hora') THEN DATE '2026-08-01'
        WHEN contains(low, 'día') OR contains(low, 'dia') THEN CASE WHEN n <= 739828 THEN DATE '2026-08-01' - CAST(n AS INTEGER) END
        WHEN n <= 24660 THEN DATE '2026-08-01' - CAST(30 * n AS INTEGER)
      END
    WHEN contains(low, 'más de 30') OR contains(low, 'mas de 30') OR contains(low, 'hace un mes')
      THEN DATE '2026-08-01' - 30
  END AS fecha_publicacion
FROM r
"""

POSTING_IDS_SQL = (
    "WITH d AS (" + NORMALIZED_DATES_SQL + r"""),
r AS (SELECT p.record_id, p.title, p.organization, d.fecha_publicacion FROM raw_postings p JOIN d USING (record_id))
SELECT record_id,
  md5(coalesce(lower(trim(title, ' ' || chr(9) || chr(10) || chr(13))), 'NA') || '|' ||
      coalesce(lower(trim(organization, ' ' || chr(9) || chr(10) || chr(13))), 'NA') || '|' ||
      coalesce(strftime(fecha_publicacion, '%Y-%m-%d'), 'NA')) AS id_unico
FROM r
"""
)

MATCH_KEYS_SQL = (
    r"""
WITH r AS (
  SELECT record_id,
    regexp_replace(lower(coalesce(title, '')), '[^a-záéíóúñ0-9\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS t,
    regexp_replace(lower(coalesce(organization, '')), '[^a-záéíóúñ0-9\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS o
  FROM raw_postings
)
SELECT record_id, trim(regexp_replace(t || ' ' || o, '"""
    + UNICODE_SPACE_RE2
    + r"""+', ' ', 'g')) AS match_key FROM r
"""
)

WORK_MODES_SQL = r"""
WITH r AS (
  SELECT record_id, coalesce(ai_work_arrangement, modalidad, CASE WHEN is_remote THEN 'Remoto' END) AS mode_raw
  FROM raw_postings
)
SELECT record_id, mode_raw,
  CASE
    WHEN regexp_matches(lower(mode_raw), 'remoto|remote|teletrabajo') THEN 'Remoto'
    WHEN regexp_matches(lower(mode_raw), 'h[ií]brido|hybrid') THEN 'Híbrido'
    WHEN regexp_matches(lower(mode_raw), 'presencial|on.?site|oficina') THEN 'Presencial'
  END AS modalidad
FROM r
"""

DESCRIPTION_SQL = """coalesce(description_snippet, CASE WHEN ai_core_responsibilities IS NOT NULL OR ai_requirements_summary IS NOT NULL
  THEN coalesce(ai_core_responsibilities, '') || ' ' || coalesce(ai_requirements_summary, '') END)"""

EXPERIENCE_SQL = (
    "WITH r AS (SELECT record_id, ai_experience_level AS lvl, "
    + DESCRIPTION_SQL
    + r""" AS descr FROM raw_postings)
SELECT record_id,
  CASE WHEN regexp_matches(lvl, '[0-9]')
    THEN try_cast(nullif(regexp_extract(lvl, '^([0-9]+)', 1), '') AS DOUBLE)
    ELSE try_cast(nullif(regexp_extract(lower(descr), '([0-9]+)"""
    + UNICODE_SPACE_RE2
    + r"""*(?:a[ñn]os?|years?)', 1), '') AS DOUBLE)
  END AS experiencia_min
FROM r
"""
)

POSTGRADUATE_SQL = (
    "WITH r AS (SELECT record_id, "
    + DESCRIPTION_SQL
    + r""" AS descr FROM raw_postings)
SELECT record_id, coalesce(regexp_matches(lower(descr),
  'maestr[ií]a|m[aá]ster|m\.?b\.?a\.?|phd|ph\.?\s?d\.?|doctorado|posgrado|postgrado|cuarto nivel'), false) AS requiere_maestria
FROM r
"""
)

SALARY_NUMBERS_SQL = r"""
SELECT record_id, salary,
  CASE WHEN regexp_full_match(trim(salary), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(salary) AS DOUBLE) END AS salary_num
FROM raw_postings WHERE salary IS NOT NULL
"""

PORTAL_CASE_SQL = """CASE
  WHEN starts_with(lower({c}), 'jobspy_linkedin') THEN 'jobspy_linkedin'
  WHEN starts_with(lower({c}), 'linkedin') THEN 'linkedin'
  WHEN starts_with(lower({c}), 'jobspy') THEN 'jobspy'
  WHEN starts_with(lower({c}), 'computrabajo') THEN 'computrabajo'
  WHEN starts_with(lower({c}), 'multitrabajos') THEN 'multitrabajos'
  WHEN starts_with(lower({c}), 'jooble') THEN 'jooble'
  WHEN starts_with(lower({c}), 'encuentra_empleo') THEN 'encuentra_empleo'
  WHEN starts_with(lower({c}), 'coresignal') THEN 'coresignal'
END"""

JUNK_SALARIES_SQL = (
    """
SELECT record_id,
  CASE WHEN lower(trim(salary)) IN ('postulado vista', 'postulado', 'vista', 'a convenir') THEN '' ELSE salary END AS salary_clean
FROM raw_postings WHERE """
    + PORTAL_CASE_SQL.format(c="batch_file")
    + " = 'computrabajo'"
)

SQUISHED_TEXT_SQL = (
    "SELECT record_id, coalesce(trim(regexp_replace(title, '"
    + UNICODE_SPACE_RE2
    + "+', ' ', 'g')), '') AS title_squished, coalesce(trim(regexp_replace(description_snippet, '"
    + UNICODE_SPACE_RE2
    + "+', ' ', 'g')), '') AS desc_squished FROM raw_postings"
)

STRIPPED_HTML_SQL = (
    "SELECT record_id, trim(regexp_replace(replace(replace(regexp_replace(description_snippet, '<[^>]+>', '', 'g'), "
    "'&nbsp', ' '), '&amp;', '&'), '"
    + UNICODE_SPACE_RE2
    + "+', ' ', 'g')) AS clean FROM raw_postings WHERE description_snippet IS NOT NULL"
)

NORMALIZED_MISSING_SQL = r"""
SELECT record_id,
  CASE WHEN lower(trim(title)) IN ('nan', 'none') THEN '' ELSE title END AS title,
  CASE WHEN lower(trim(city)) IN ('nan', 'none') THEN '' ELSE city END AS city,
  CASE WHEN lower(trim(description_snippet)) IN ('nan', 'none') THEN '' ELSE description_snippet END AS description_snippet,
  CASE WHEN isnan(salary_min) THEN NULL ELSE salary_min END AS salary_min,
  coalesce(is_remote, false) AS is_remote
FROM raw_postings
"""

SOFT_SKILLS_SQL = (
    "WITH r AS (SELECT record_id, lower("
    + DESCRIPTION_SQL
    + r""") AS t FROM raw_postings),
s AS (SELECT lower(trim(skill)) AS s, ord FROM skill_catalog WHERE kind = 'soft' AND trim(skill) <> ''),
h AS (SELECT record_id, string_agg(s.s, ' | ' ORDER BY s.ord) AS found FROM r JOIN s ON contains(r.t, s.s) GROUP BY record_id)
SELECT r.record_id, h.found AS habilidades_soft FROM r LEFT JOIN h USING (record_id)
"""
)

HARD_SKILLS_SQL = (
    "WITH r AS (SELECT record_id, ai_key_skills, lower("
    + DESCRIPTION_SQL
    + r""") AS t FROM raw_postings),
s AS (SELECT lower(trim(skill)) AS s, ord FROM skill_catalog WHERE kind = 'hard' AND trim(skill) <> ''),
h AS (SELECT record_id, string_agg(s.s, ' | ' ORDER BY s.ord) AS found FROM r JOIN s ON contains(r.t, s.s) GROUP BY record_id)
SELECT r.record_id,
  CASE WHEN len(list_filter(r.ai_key_skills, lambda x: x IS NOT NULL)) > 0
    THEN array_to_string(list_filter(r.ai_key_skills, lambda x: x IS NOT NULL), ' | ') ELSE h.found END AS habilidades_hard
FROM r LEFT JOIN h USING (record_id)
"""
)


def _utrim_sql(e: str) -> str:
    """DuckDB text of ``e`` with Unicode white space trimmed at both ends."""
    return f"regexp_replace({e}, '^{UNICODE_SPACE_RE2}+|{UNICODE_SPACE_RE2}+$', '', 'g')"


def _title_sql(e: str) -> str:
    """DuckDB text of ``e`` in title case, words split at spaces, hyphens and parentheses."""
    return f"array_to_string(list_transform(regexp_extract_all(lower({e}), '[ ()-]|[^ ()-]+'), lambda w: upper(w[1]) || w[2:]), '')"


_PLACE_TRIM_SQL = "' ' || chr(9) || chr(13) || chr(10)"

PROVINCE_DEFAULT_CITY_SQL = (
    "SELECT " + _title_sql("province") + " AS provincia, " + _title_sql("arg_min(canton, ord)")
    + " AS canton FROM cantons GROUP BY province"
)

GAZETTEER_SQL = (
    "WITH pdc AS (" + PROVINCE_DEFAULT_CITY_SQL + """),
cands AS (
  SELECT lower(canton) AS clave, """ + _title_sql("canton") + " AS canton, " + _title_sql("province")
    + """ AS provincia, 1 AS tier, CAST(ord AS BIGINT) AS k FROM cantons
  UNION ALL
  SELECT lower(provincia), canton, provincia, 2, row_number() OVER (ORDER BY provincia) FROM pdc
  UNION ALL
  SELECT clave, canton, provincia, 3, CAST(alias_id AS BIGINT) FROM place_aliases),
firsts AS (SELECT * FROM cands QUALIFY row_number() OVER (PARTITION BY clave ORDER BY tier, k) = 1)
SELECT clave, canton, provincia, CAST(tier AS INTEGER) AS tier,
  CAST(row_number() OVER (ORDER BY tier, k) AS INTEGER) AS g_ord FROM firsts"""
)

def places_sql(rows_sql: str) -> str:
    """DuckDB text resolving the places of ``rows_sql`` (columns record_id, place).

    Yields record_id, ciudad, provincia and match_kind, as ``resolve_location``
    does; the CTEs ``ex`` (exact part) and ``co`` (substring) are the two
    lookups it combines.
    """
    return (
        "WITH p AS (" + rows_sql + """),
n AS (SELECT record_id, place, trim(regexp_replace(regexp_replace(trim(lower(place), """ + _PLACE_TRIM_SQL + "), ',?"
        + UNICODE_SPACE_RE2 + "*(ecuador|ec|ecu)$', ''), ',?" + UNICODE_SPACE_RE2 + "*(ec)$', ''), " + _PLACE_TRIM_SQL
        + """) AS norm FROM p),
np AS (SELECT *, list_transform(string_split(norm, ','), lambda x: trim(x, """ + _PLACE_TRIM_SQL + """)) AS parts FROM n),
g AS (""" + GAZETTEER_SQL + """),
ex AS (SELECT record_id, arg_min(g.canton, e.pos) AS ciudad, arg_min(g.provincia, e.pos) AS provincia,
  CAST(min(e.pos) AS INTEGER) AS part_pos
  FROM (SELECT record_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS pos FROM np) e
  JOIN g ON e.part = g.clave GROUP BY record_id),
co AS (SELECT np.record_id, arg_min(g.canton, g.g_ord) AS ciudad, arg_min(g.provincia, g.g_ord) AS provincia,
  CAST(min(g.g_ord) AS INTEGER) AS g_ord FROM np JOIN g ON contains(np.norm, g.clave) GROUP BY np.record_id),
resolved AS (SELECT np.record_id,
  CASE WHEN np.place IS NULL OR np.place = '' THEN NULL WHEN ex.record_id IS NOT NULL THEN ex.ciudad
       WHEN co.record_id IS NOT NULL THEN co.ciudad ELSE """ + _title_sql("np.parts[1]") + """ END AS ciudad,
  CASE WHEN np.place IS NULL OR np.place = '' THEN NULL WHEN ex.record_id IS NOT NULL THEN ex.provincia
       WHEN co.record_id IS NOT NULL THEN co.provincia ELSE """ + _title_sql("np.parts[2]") + """ END AS provincia,
  CASE WHEN np.place IS NULL OR np.place = '' THEN 'missing' WHEN ex.record_id IS NOT NULL THEN 'exact'
       WHEN co.record_id IS NOT NULL THEN 'contains' ELSE 'fallback' END AS match_kind
FROM np LEFT JOIN ex USING (record_id) LEFT JOIN co USING (record_id))
"""
    )


_RAW_PLACES = "SELECT record_id, coalesce(location, locations_derived[1]) AS place FROM raw_postings"

LOCATION_EXACT_SQL = places_sql(_RAW_PLACES) + "SELECT record_id, ciudad, provincia, part_pos FROM ex"

LOCATION_CONTAINS_SQL = places_sql(_RAW_PLACES) + "SELECT record_id, ciudad, provincia, g_ord FROM co"

RESOLVED_LOCATION_SQL = places_sql(_RAW_PLACES) + "SELECT record_id, ciudad, provincia, match_kind FROM resolved"

_WORD_RE2 = r"[\pL\pM\p{Nd}\p{Pc}]"


def careers_sql(rows_sql: str) -> str:
    """DuckDB text of the related careers of ``rows_sql`` (columns record_id, text, carrera_origen).

    A term hits when it occurs in the lower-cased text with a Unicode word
    boundary at both ends; a career needs two distinct hitting terms.
    """
    return (
        "WITH x AS (" + rows_sql + r"""),
t AS (SELECT DISTINCT career, career_ord, lower(term) AS term FROM career_terms WHERE trim(term) <> ''),
pat AS (SELECT career, career_ord, term,
  CASE WHEN regexp_matches(left(term, 1), '""" + _WORD_RE2 + r"""') THEN '(^|[^\pL\pM\p{Nd}\p{Pc}])'
       ELSE '""" + _WORD_RE2 + r"""' END
  || regexp_escape(term) ||
  CASE WHEN regexp_matches(right(term, 1), '""" + _WORD_RE2 + r"""') THEN '($|[^\pL\pM\p{Nd}\p{Pc}])'
       ELSE '""" + _WORD_RE2 + r"""' END AS re FROM t),
hits AS (SELECT x.record_id, pat.career, pat.career_ord, count(*) AS h FROM x JOIN pat
  ON CASE WHEN contains(x.text, pat.term) THEN regexp_matches(x.text, pat.re) ELSE false END
  GROUP BY ALL HAVING count(*) >= 2),
m AS (SELECT record_id, list(career ORDER BY career_ord) AS matched FROM hits GROUP BY record_id),
lists AS (
  SELECT x.record_id,
    CASE WHEN x.carrera_origen IS NOT NULL AND x.carrera_origen <> '' THEN [x.carrera_origen] ELSE [] END
      || coalesce(m.matched, []) AS allc
  FROM x LEFT JOIN m USING (record_id)),
firsts AS (SELECT record_id, list_filter(allc, lambda c, i: list_position(allc, c) = i) AS careers FROM lists)
SELECT record_id, CASE WHEN len(careers) > 0 THEN array_to_string(careers, ' | ') END AS carreras_afines FROM firsts"""
    )


MATCH_CAREERS_SQL = careers_sql(
    "SELECT record_id, lower(coalesce(title, '') || ' ' || coalesce(" + DESCRIPTION_SQL
    + ", '')) AS text, carrera_origen FROM raw_postings"
)


def _blank_missing_sql(e: str) -> str:
    return f"CASE WHEN {e} IS NULL OR lower({_utrim_sql(e)}) IN ('', 'nan', 'none') THEN '' ELSE {e} END"


SPLIT_LOCATION_SQL = (
    "WITH r AS (SELECT record_id, location, " + _blank_missing_sql("city") + " AS c0, " + _blank_missing_sql("state")
    + " AS s0, " + _blank_missing_sql("country") + " AS k0, (location IS NULL OR lower(" + _utrim_sql("location")
    + ") IN ('', 'nan', 'none')) AS no_loc, list_filter(list_transform(string_split(location, ','), lambda x: "
    + _utrim_sql("x") + "), lambda x: x <> '') AS parts FROM raw_postings WHERE " + PORTAL_CASE_SQL.format(c="batch_file")
    + """ IN ('jobspy', 'jobspy_linkedin')),
f AS (SELECT record_id, no_loc OR (c0 <> '' AND k0 <> '') AS early, c0, s0, k0, parts, len(parts) AS n,
  len(parts) = 1 AND k0 = '' AND lower(parts[1]) IN ('ec', 'ecuador') AS one_is_country FROM r),
o AS (SELECT record_id, early, c0, s0, k0,
  CASE WHEN n >= 2 OR (n = 1 AND NOT one_is_country) THEN CASE WHEN c0 = '' THEN parts[1] ELSE c0 END ELSE c0 END AS c1,
  CASE WHEN n >= 3 THEN CASE WHEN s0 = '' THEN parts[2] ELSE s0 END ELSE s0 END AS s1,
  CASE WHEN n >= 3 THEN CASE WHEN k0 = '' THEN parts[3] ELSE k0 END
       WHEN n = 2 THEN CASE WHEN k0 = '' THEN parts[2] ELSE k0 END
       WHEN one_is_country THEN parts[1] ELSE k0 END AS k1 FROM f)
SELECT record_id, CASE WHEN early THEN c0 ELSE c1 END AS city, CASE WHEN early THEN s0 ELSE s1 END AS state,
  CASE WHEN early THEN k0 WHEN upper(k1) = 'EC' THEN 'Ecuador' ELSE k1 END AS country FROM o"""
)

SALARY_TEXT_SQL = r"""
WITH r AS (SELECT record_id, salary, lower(salary) AS low,
  regexp_extract_all(salary, '\d{1,3}(?:\.\d{3})+(?:,\d{1,2})?|\d+(?:[.,]\d{1,2})?') AS amounts FROM raw_postings
  WHERE salary IS NOT NULL),
v AS (SELECT record_id, low, list_transform(amounts, lambda m: TRY_CAST(CASE WHEN regexp_full_match(m, '\d{1,3}(\.\d{3})+(,\d{1,2})?')
  THEN replace(replace(m, '.', ''), ',', '.') ELSE replace(m, ',', '.') END AS DOUBLE)) AS vals FROM r)
SELECT record_id, vals[1] AS sal_min, coalesce(vals[2], vals[1]) AS sal_max,
  CASE WHEN contains(low, 'mensual') OR contains(low, 'mes') OR contains(low, 'month') THEN 'month'
       WHEN contains(low, 'anual') OR contains(low, 'año') OR contains(low, 'year') THEN 'year'
       WHEN contains(low, 'hora') OR contains(low, 'hour') THEN 'hour' END AS period
FROM v
"""

CLEAN_TITLES_SQL = (
    r"""WITH r AS (SELECT record_id, regexp_extract_all(title, '[\pL\pM\p{Nd}_]+|[^\pL\pM\p{Nd}_]+') AS toks FROM raw_postings
  WHERE title IS NOT NULL AND """ + PORTAL_CASE_SQL.format(c="batch_file") + """ = 'computrabajo'),
c AS (SELECT record_id, trim(regexp_replace(array_to_string(list_transform(toks,
  lambda t: CASE WHEN lower(t) IN ('postulado', 'vista') THEN ' ' ELSE t END), ''), '""" + UNICODE_SPACE_RE2
    + """+', ' ', 'g')) AS clean_title FROM r)
SELECT record_id, clean_title FROM c WHERE length(clean_title) >= 3"""
)
