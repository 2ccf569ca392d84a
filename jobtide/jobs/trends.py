"""Jobs that follow postings and contests over time, and relate careers to skills, pay, employers and portals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import utrim
from jobtide.jobs.clean import AS_OF, CLEAN_TABLE_SQL, UNION_SOURCES_SQL, clean_table
from jobtide.jobs.enrich import MATCH_CAREERS_SQL, UNICODE_SPACE_RE2, match_careers
from jobtide.jobs.ingest import NEWEST_FILES_BY_MTIME_SQL, PORTAL_OF_FILE_SQL
from jobtide.operators import careers_demand, contests, lifetimes, search_plan, title_careers
from jobtide.plans.backfill import backfill, month_of, monthly_indicators, months_with_files
from jobtide.plans import portal_dropout as dropout
from jobtide.plans.clean_postings import CleanOptions
from jobtide.sources.batches import read_latest_records, route_batch_files
from jobtide.sources.tables import read_records, read_table, scratch_path

# Pay periods, other than a month, that a scraper names.
OTHER_PERIODS = ("yearly", "hourly")


def posting_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """How long each posting stays advertised on its portal, and whether it is still open."""
    return lifetimes.posting_lifetimes(read_table(spark, base, "raw_postings"))


def posting_versions(spark: SparkSession, base: str) -> DataFrame:
    """What employers change in a posting's title, place and pay while it is advertised."""
    return lifetimes.posting_versions(read_table(spark, base, "raw_postings"))


def stage_dates(spark: SparkSession, base: str) -> DataFrame:
    """Stage name, start and end date of public-sector contests."""
    return contests.stage_dates(read_table(spark, base, "contest_stages"))


def public_time_to_fill(spark: SparkSession, base: str) -> DataFrame:
    """Days from opening to the end of the last stage of public-sector contests, per institution."""
    return contests.time_to_fill(stage_dates(spark, base), read_table(spark, base, "raw_postings"), AS_OF)


def career_skill_profile(spark: SparkSession, base: str) -> DataFrame:
    """Hard skills asked of each career, and how typical they are of it."""
    return careers_demand.career_skill_profile(clean_table(spark, base))


def salary_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Effects of experience, degree, work mode and career on the advertised monthly salary."""
    period = F.lower(utrim("salary_interval"))
    other = read_table(spark, base, "raw_postings").where(period.isin(*OTHER_PERIODS)).select("record_id")
    clean = clean_table(spark, base, keep=("record_id",)).where("salario_min > 0")
    careers = [r[0] for r in read_table(spark, base, "career_terms").select("career").distinct().orderBy("career").collect()]
    return careers_demand.salary_drivers(clean.join(other, "record_id", "left_anti"), careers)


def employers_by_career(spark: SparkSession, base: str) -> DataFrame:
    """Employers that recruit for each career, with all spellings of a name taken as one."""
    return careers_demand.employers_by_career(clean_table(spark, base))


def careers_from_titles(spark: SparkSession, base: str) -> DataFrame:
    """A career for each record that no career search found, by a model of the other records' titles."""
    named = read_table(spark, base, "raw_postings").select("record_id", "title", "organization")
    related = match_careers(spark, base).dropDuplicates(["record_id"])
    return title_careers.careers_from_titles(named.join(related, "record_id"), read_table(spark, base, "career_terms"))


def portal_dropout(spark: SparkSession, base: str) -> DataFrame:
    """Each career's clean postings with all portals, and without each one."""
    files = read_table(spark, base, "batch_files")
    portals = [r["portal"] for r in route_batch_files(files).select("portal").distinct().orderBy("portal").collect()]
    latest = read_latest_records(read_records(spark, base, "raw_postings"), files)
    return dropout.portal_dropout(latest, read_table(spark, base, "career_terms"), portals)


def plan_search_terms(spark: SparkSession, base: str) -> DataFrame:
    """Each portal's searches in the order that adds the most new postings with every request."""
    return search_plan.plan_searches(search_plan.searched_keys(read_records(spark, base, "payloads")))


def backfill_monthly_indicators(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The processing job for each month's newest batches, and each career's demand by month.

    Every month's clean table is stored under ``root`` in a folder of its own.
    """
    root = root or scratch_path(spark, "monthly-postings")
    files = read_table(spark, base, "batch_files")
    months = months_with_files(route_batch_files(files))

    def clean_of(month) -> DataFrame:
        last_day = spark.range(1).select(F.last_day(F.lit(month))).first()[0]
        return clean_table(spark, base, CleanOptions(as_of=str(last_day)), files.where(month_of(F.col("mtime")) == F.lit(month)))

    backfill(months, clean_of, root)
    return monthly_indicators(spark, months, root)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, used by the tests to cross-check the Spark plans.


def _trimmed_sql(column: str) -> str:
    return f"nullif(regexp_replace({column}, '^{UNICODE_SPACE_RE2}+|{UNICODE_SPACE_RE2}+$', '', 'g'), '')"


_PORTAL_SQL = PORTAL_OF_FILE_SQL.replace("file_name", "batch_file")

POSTING_LIFETIMES_SQL = f"""
WITH r AS (
  SELECT {_PORTAL_SQL} AS portal, batch_file, fetched_at,
         coalesce({_trimmed_sql("codigo_puesto")}, {_trimmed_sql("id")}, {_trimmed_sql("url")}) AS posting_key
  FROM raw_postings),
b AS (SELECT portal, batch_file, min(fetched_at) AS t FROM r WHERE portal IS NOT NULL GROUP BY ALL),
s AS (SELECT *, row_number() OVER (PARTITION BY portal ORDER BY t, batch_file) AS seq, count(*) OVER (PARTITION BY portal) AS n FROM b),
h AS (SELECT DISTINCT s.portal, posting_key, seq, t, n FROM r JOIN s USING (batch_file) WHERE posting_key IS NOT NULL)
SELECT portal, posting_key, min(t) AS first_seen, max(t) AS last_seen, count(*) AS n_batches,
       max(seq) - min(seq) + 1 - count(*) AS n_missed,
       (epoch_us(max(t)) - epoch_us(min(t))) // 86400000000 AS days_seen, max(seq) = any_value(n) AS still_open
FROM h GROUP BY portal, posting_key"""


def _labelled_date_sql(label: str) -> str:
    ten = f"regexp_extract(etapa, '(?is)^.*?{label}{UNICODE_SPACE_RE2}*(.{{10}})', 1)"
    return (
        f"CASE WHEN regexp_full_match({ten}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({ten} AS DATE) "
        f"WHEN regexp_full_match({ten}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(try_strptime({ten}, '%d-%m-%Y') AS DATE) END"
    )


_STAGE_NAME_SQL = "regexp_replace(etapa, '(?is)(desde:|hasta:).*$', '')"
STAGE_DATES_SQL = f"""
SELECT stage_id, {_trimmed_sql("codigo_puesto")} AS codigo_puesto, fetched_at, upper({_trimmed_sql(_STAGE_NAME_SQL)}) AS stage,
       {_labelled_date_sql("desde:")} AS desde, {_labelled_date_sql("hasta:")} AS hasta
FROM contest_stages"""

PUBLIC_TIME_TO_FILL_SQL = f"""
WITH d AS (
  SELECT * FROM ({STAGE_DATES_SQL}) WHERE codigo_puesto IS NOT NULL AND stage IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY codigo_puesto, stage ORDER BY fetched_at DESC, stage_id DESC) = 1),
p AS (
  SELECT codigo_puesto, max(desde) FILTER (stage = 'POSTULACIÓN') AS opened, max(hasta) FILTER (stage = 'OPOSICIÓN') AS closed
  FROM d GROUP BY codigo_puesto),
o AS (
  SELECT {_trimmed_sql("codigo_puesto")} AS codigo_puesto, organization FROM raw_postings WHERE {_trimmed_sql("codigo_puesto")} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_trimmed_sql("codigo_puesto")} ORDER BY fetched_at DESC, record_id DESC) = 1),
f AS (
  SELECT organization, CASE WHEN opened <= closed AND closed <= DATE '{AS_OF}' THEN closed - opened END AS days
  FROM p LEFT JOIN o USING (codigo_puesto))
SELECT organization, count(*) AS n_posts, count(days) AS n_filled, CAST(median(days) AS DOUBLE) AS median_days FROM f GROUP BY organization"""

CAREER_SKILL_PROFILE_SQL = f"""
WITH c AS (
  SELECT row_number() OVER () AS p, carreras_afines, habilidades_hard FROM ({CLEAN_TABLE_SQL})
  WHERE carreras_afines IS NOT NULL AND habilidades_hard IS NOT NULL),
a AS (SELECT DISTINCT p, unnest(regexp_split_to_array(carreras_afines, '{UNICODE_SPACE_RE2}*\\|{UNICODE_SPACE_RE2}*')) AS career FROM c),
w AS (SELECT p, unnest(string_split(habilidades_hard, '|')) AS skill FROM c),
s AS (SELECT DISTINCT p, lower({_trimmed_sql("skill")}) AS skill FROM w WHERE {_trimmed_sql("skill")} IS NOT NULL),
n AS (SELECT career, skill, count(*) AS n FROM a JOIN s USING (p) GROUP BY ALL),
nc AS (SELECT career, count(*) AS n_career FROM a GROUP BY ALL),
ns AS (SELECT skill, count(*) AS n_skill FROM s GROUP BY ALL)
SELECT career, skill, n, 100.0 * n / n_career AS pct_of_career, (n / n_career) / (n_skill / (SELECT count(*) FROM c)) AS lift,
       CAST(dense_rank() OVER (PARTITION BY career ORDER BY n DESC) AS INTEGER) AS rank
FROM n JOIN nc USING (career) JOIN ns USING (skill)"""


def _squished_sql(column: str) -> str:
    return f"trim(regexp_replace(coalesce({column}, ''), '{UNICODE_SPACE_RE2}+', ' ', 'g'))"


def _cleaned_sql(column: str) -> str:
    spaced = f"regexp_replace(lower({column}), '{UNICODE_SPACE_RE2}+', ' ', 'g')"
    return f"trim(regexp_replace(regexp_replace({spaced}, '[^a-záéíóúñ0-9 ]', '', 'g'), ' +', ' ', 'g'))"


_ALL_FILES_SQL = f"SELECT DISTINCT {_PORTAL_SQL} AS portal, batch_file AS file_name FROM raw_postings"
_SAME_TEXT_SQL = "lower(nfc_normalize({0}))"
POSTING_VERSIONS_SQL = f"""
WITH u AS ({UNION_SOURCES_SQL.replace(NEWEST_FILES_BY_MTIME_SQL, _ALL_FILES_SQL)}),
k AS (
  SELECT record_id, row_ord, batch_file, fetched_at,
         coalesce({_trimmed_sql("codigo_puesto")}, {_trimmed_sql("id")}, {_trimmed_sql("url")}) AS posting_key FROM raw_postings),
b AS (SELECT batch_file, min(fetched_at) AS t FROM k GROUP BY ALL),
f AS (
  SELECT u.source_key AS portal, posting_key, t, k.batch_file, titulo_puesto, ubicacion_raw,
         CASE WHEN NOT isnan(salario_min) THEN salario_min END AS lo, CASE WHEN NOT isnan(salario_max) THEN salario_max END AS hi
  FROM u JOIN k ON u.record_id = k.record_id AND u.archivo_origen = k.batch_file AND u.row_ord IS NOT DISTINCT FROM k.row_ord
  JOIN b ON b.batch_file = k.batch_file
  WHERE u.source_key IS NOT NULL AND posting_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY portal, posting_key, k.batch_file ORDER BY u.row_ord, u.record_id) = 1),
s AS (
  SELECT *, [{_SAME_TEXT_SQL.format(_squished_sql("titulo_puesto"))}, {_SAME_TEXT_SQL.format(_squished_sql("ubicacion_raw"))},
             coalesce(CAST(lo AS VARCHAR), '-'), coalesce(CAST(hi AS VARCHAR), '-')] AS same FROM f),
v AS (SELECT * FROM s QUALIFY same IS DISTINCT FROM lag(same) OVER (PARTITION BY portal, posting_key ORDER BY t, batch_file))
SELECT portal, posting_key, row_number() OVER w AS version, t AS valid_from, lead(t) OVER w AS valid_to,
       titulo_puesto, ubicacion_raw, lo AS salario_min, hi AS salario_max
FROM v WINDOW w AS (PARTITION BY portal, posting_key ORDER BY t, batch_file)"""

_CAREERS_SQL = f"list_distinct(regexp_split_to_array(carreras_afines, '{UNICODE_SPACE_RE2}*\\|{UNICODE_SPACE_RE2}*'))"
EMPLOYERS_BY_CAREER_SQL = f"""
WITH c AS (
  SELECT regexp_replace({_cleaned_sql("coalesce(empresa, '')")}, '( (sa|sas|ca|cía|cia|ltda))+$', '') AS k, empresa,
         {_cleaned_sql("coalesce(titulo_puesto, '')")} AS title, {_CAREERS_SQL} AS careers
  FROM ({CLEAN_TABLE_SQL}) WHERE carreras_afines IS NOT NULL),
e AS (SELECT k, empresa AS employer FROM c GROUP BY k, empresa QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, empresa) = 1),
t AS (SELECT k, title, unnest(careers) AS career FROM c WHERE k NOT IN ('', 'nan', 'none', 'confidencial')),
n AS (SELECT career, k, count(DISTINCT title) AS n FROM t GROUP BY ALL)
SELECT career, employer, n, CAST(dense_rank() OVER (PARTITION BY career ORDER BY n DESC) AS INTEGER) AS rank FROM n JOIN e USING (k)"""

CAREERS_FROM_TITLES_SQL = f"""
WITH m AS (SELECT DISTINCT record_id, carreras_afines FROM ({MATCH_CAREERS_SQL})),
o AS (SELECT career, min(career_ord) AS ord FROM career_terms GROUP BY career),
r AS (
  SELECT record_id, {_cleaned_sql("coalesce(title, '')")} AS t, {_cleaned_sql("coalesce(organization, '')")} AS org,
         list_intersect({_CAREERS_SQL}, known) AS careers
  FROM raw_postings JOIN m USING (record_id), (SELECT list(career) AS known FROM o)),
x AS (SELECT DISTINCT t, org, unnest(careers) AS career FROM r),
w AS (SELECT career, unnest(string_split(t, ' ')) AS word FROM x WHERE t <> ''),
f AS (SELECT career, word, count(*) AS n FROM w GROUP BY ALL),
c AS (
  SELECT career, ord, ln(count(*) / (SELECT count(*) FROM x)) AS prior,
         coalesce((SELECT sum(n) FROM f WHERE f.career = x.career), 0) + (SELECT count(DISTINCT word) FROM f) AS size
  FROM x JOIN o USING (career) GROUP BY career, ord),
q AS (SELECT DISTINCT t FROM r WHERE coalesce(len(careers), 0) = 0 AND t <> ''),
a AS (SELECT t, unnest(string_split(t, ' ')) AS word FROM q),
k AS (SELECT t, word FROM a WHERE word IN (SELECT word FROM f)),
s AS (
  SELECT t, c.career, c.ord, any_value(prior) + sum(ln((coalesce(f.n, 0) + 1) / size)) AS score
  FROM k CROSS JOIN c LEFT JOIN f ON f.career = c.career AND f.word = k.word GROUP BY ALL),
p AS (SELECT *, max(score) OVER (PARTITION BY t) AS top FROM s),
b AS (
  SELECT t, career, exp(score - top) / sum(exp(score - top)) OVER (PARTITION BY t) AS probability, score, top, ord FROM p
  QUALIFY row_number() OVER (PARTITION BY t ORDER BY score < top - 1e-9, ord, career) = 1)
SELECT record_id, career, probability FROM r LEFT JOIN b USING (t) WHERE coalesce(len(careers), 0) = 0"""
