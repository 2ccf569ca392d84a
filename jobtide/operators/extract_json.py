"""Turning stored JSON search responses into raw batch records.

Each portal's response shape is parsed with an explicit schema by
``from_json`` and exploded with the element's position, so every record
carries the order in which the portal returned it: ``(career_ord,
term_ord, page, payload_id, pos)``. A run credits each posting to the first
search that found it (:func:`first_seen`), a map-side-combined aggregate.

Identifiers are read as JSON text, never through a double, so 19-digit ids
survive exactly. Bodies that are not valid JSON of the expected form give no
records and do not fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtide.functions.json import is_json, is_json_array, is_json_object, opens_with
from jobtide.functions.text import WS, strip_html, try_cast, utrim
from jobtide.operators.dedup import keep_first
from jobtide.operators.reports import materialize

ORDER = ("career_ord", "term_ord", "page", "payload_id", "pos")

LINKEDIN_RECORD = (
    "id string, title string, organization string, url string, date_posted string, "
    "locations_derived array<string>, lats_derived array<double>, lngs_derived array<double>, "
    "employment_type array<string>, ai_key_skills array<string>, ai_core_responsibilities string, "
    "ai_requirements_summary string, ai_work_arrangement string, ai_experience_level string, "
    "ai_salary_min_value double, ai_salary_max_value double"
)
MULTITRABAJOS_RECORD = (
    "id string, titulo string, empresa string, localizacion string, detalle string, fechaPublicacion string, "
    "tipoTrabajo string, modalidadTrabajo string, cantidadVacantes string, confidencial string"
)
JOOBLE_RECORD = (
    "uid string, id string, position string, company string, location string, salary string, url string, "
    "content string, dateCaption string, jobType string, isRemoteJob boolean"
)
SCRAPER_ROW = (
    "title string, company string, location string, city string, state string, country string, "
    "job_url string, site string, date_posted string, job_type string, is_remote boolean, "
    "min_amount double, max_amount double, interval string, currency string, description string, "
    "job_level string, job_function string, company_industry string, company_num_employees string, "
    "skills string"
)
CORESIGNAL_DETAIL = (
    "id string, title string, company_name string, location string, url string, created string, "
    "last_updated string, description string, salary string, employment_type string, seniority string, "
    "source string, external_url string, company_url string, country string"
)
# Link of a Multitrabajos posting, built from its id.
MULTITRABAJOS_POSTING_URL = "https://www.portal-multi.example/empleos/"


def responses(payloads: DataFrame, source: str, kind: str = "listing") -> DataFrame:
    """Stored responses of one portal and kind, with the search that produced them."""
    return payloads.where((F.col("source") == source) & (F.col("kind") == kind)).select(
        "payload_id", "batch_ts", F.col("url").alias("request_url"), "body", "career", "career_ord", "term",
        "term_ord", "page", "parent_key",
    )


def json_records(items: Column, fields: str) -> Column:
    """Each JSON text of an array as a record with ``fields``.

    Elements are read one by one, so an element that is no object gives a record
    without values and leaves its neighbours as they are.
    """
    return F.transform(items, lambda item: F.when(F.ltrim(item).startswith("{"), F.from_json(item, fields)))


def explode_array(df: DataFrame, array_col: Column, item: str = "r") -> DataFrame:
    """One row per array element with its 0-based position ``pos``; the search columns are kept."""
    keep = [c for c in df.columns if c != "body"]
    return df.select(*keep, F.posexplode(array_col).alias("pos", item)).withColumn("pos", F.col("pos").cast("int"))


def first_seen(records: DataFrame, key: Column, order=ORDER) -> DataFrame:
    """One record per non-empty key: the first by the search order. Empty keys are dropped."""
    keyed = records.withColumn("__key", key).where(F.col("__key").isNotNull() & (F.col("__key") != ""))
    return keep_first(keyed, ["__key"], [F.col(c) for c in order]).drop("__key")


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


# ---------------------------------------------------------------- linkedin

def parse_linkedin(payloads: DataFrame) -> DataFrame:
    """Every record of every LinkedIn-style search response, before deduplication."""
    r = responses(payloads, "linkedin")
    ok = r.where(is_json_array(F.col("body")))
    rows = explode_array(ok, json_records(F.from_json("body", "array<string>"), LINKEDIN_RECORD))
    return rows.select(*[c for c in rows.columns if c != "r"], "r.*").withColumns(
        {"carrera_origen": F.col("career"), "termino_busqueda": F.col("term")}
    )


def linkedin_key(id_: Column, url: Column) -> Column:
    return F.coalesce(_nonempty(id_), _nonempty(url))


def unparsable_bodies(payloads: DataFrame, source: str, valid) -> DataFrame:
    """Responses of a portal whose body is not of the expected JSON form."""
    return responses(payloads, source).where(~F.coalesce(valid(F.col("body")), F.lit(False)))


LINKEDIN_COLUMNS = (
    "id", "title", "organization", "url", "date_posted", "locations_derived", "employment_type",
    "ai_key_skills", "ai_core_responsibilities", "ai_requirements_summary", "ai_work_arrangement",
    "ai_experience_level", "ai_salary_min_value", "ai_salary_max_value", "carrera_origen", "termino_busqueda",
)


def extract_linkedin(payloads: DataFrame) -> DataFrame:
    """Deduplicated LinkedIn-style records, each credited to the first search that found it."""
    recs = parse_linkedin(payloads)
    return first_seen(recs, linkedin_key(F.col("id"), F.col("url")))


# ---------------------------------------------------------------- multitrabajos

def parse_multitrabajos(payloads: DataFrame, posting_url: str = MULTITRABAJOS_POSTING_URL) -> DataFrame:
    """Every element of ``content`` of every Multitrabajos response, mapped to batch fields."""
    r = responses(payloads, "multitrabajos").where(is_json_object(F.col("body")))
    content = F.from_json("body", "content array<string>")["content"]
    rows = explode_array(r, json_records(content, MULTITRABAJOS_RECORD))
    def x(n):
        return F.col("r." + n)
    return rows.select(
        *[c for c in rows.columns if c != "r"],
        x("id").alias("id"),
        x("titulo").alias("title"),
        x("empresa").alias("organization"),
        x("localizacion").alias("location"),
        x("detalle").alias("description_snippet"),
        x("fechaPublicacion").alias("date_posted"),
        x("tipoTrabajo").alias("job_type"),
        x("modalidadTrabajo").alias("modalidad"),
        F.coalesce(try_cast(x("cantidadVacantes"), "bigint"), F.lit(1).cast("bigint")).alias("num_vacantes"),
        F.coalesce(try_cast(x("confidencial"), "boolean"), F.lit(False)).alias("confidencial"),
        F.concat(F.lit(posting_url), x("id")).alias("url"),
        F.lit("Multitrabajos").alias("source"),
        F.col("career").alias("carrera_origen"),
        F.col("term").alias("termino_busqueda"),
    )


MULTITRABAJOS_COLUMNS = (
    "id", "title", "organization", "location", "description_snippet", "date_posted", "job_type", "modalidad",
    "num_vacantes", "confidencial", "url", "source", "carrera_origen", "termino_busqueda",
)


def extract_multitrabajos(payloads: DataFrame) -> DataFrame:
    """Deduplicated Multitrabajos records (key: portal id)."""
    return first_seen(parse_multitrabajos(payloads), F.col("id"))


# ---------------------------------------------------------------- jooble

def object_name_or_text(c: Column) -> Column:
    """``name`` of a JSON object value, or the value itself when it is plain text."""
    is_obj = F.ltrim(c).startswith("{") & F.json_object_keys(c).isNotNull()
    return F.when(is_obj, F.get_json_object(c, "$.name")).otherwise(c)


def parse_jooble(payloads: DataFrame) -> DataFrame:
    """Every element of ``jobs`` of every Jooble response, mapped to batch fields."""
    r = responses(payloads, "jooble").where(is_json_object(F.col("body")))
    jobs = F.from_json("body", "jobs array<string>")["jobs"]
    rows = explode_array(r, json_records(jobs, JOOBLE_RECORD))
    def x(n):
        return F.col("r." + n)
    return rows.select(
        *[c for c in rows.columns if c != "r"],
        F.coalesce(x("uid"), x("id")).alias("id"),
        strip_html(x("position")).alias("title"),
        object_name_or_text(x("company")).alias("organization"),
        object_name_or_text(x("location")).alias("location"),
        x("salary").alias("salary"),
        x("url").alias("url"),
        strip_html(x("content")).alias("description_snippet"),
        x("dateCaption").alias("date_posted"),
        x("jobType").alias("job_type"),
        F.coalesce(x("isRemoteJob"), F.lit(False)).alias("is_remote"),
        F.lit("Jooble").alias("source"),
        F.col("career").alias("carrera_origen"),
        F.col("term").alias("termino_busqueda"),
    )


JOOBLE_COLUMNS = (
    "id", "title", "organization", "location", "salary", "url", "description_snippet", "date_posted",
    "job_type", "is_remote", "source", "carrera_origen", "termino_busqueda",
)


def extract_jooble(payloads: DataFrame) -> DataFrame:
    """Deduplicated Jooble records (key: id, else url)."""
    recs = parse_jooble(payloads)
    return first_seen(recs, linkedin_key(F.col("id"), F.col("url")))


# ---------------------------------------------------------------- scraper feeds

def blank_placeholder(c: Column) -> Column:
    """Text that trims to ``nan`` or ``None`` (any case) becomes ``''``."""
    return F.when(F.lower(utrim(c)).isin("nan", "none"), F.lit("")).otherwise(c)


def split_location(location: Column, city: Column, state: Column, country: Column) -> Column:
    """Fill missing city, state and country from a combined location string.

    Returns ``struct(city, state, country)``. Missing spellings become ``''``.
    When city and country are both set, or there is no location, the fields
    are returned as they are. Otherwise only empty fields are filled from the
    comma-separated parts, and a country ``EC`` (any case) becomes ``Ecuador``.
    """
    def norm(c: Column) -> Column:
        return F.when(c.isNull() | F.lower(utrim(c)).isin("", "nan", "none"), F.lit("")).otherwise(c)

    c0, s0, k0 = norm(city), norm(state), norm(country)
    no_loc = location.isNull() | F.lower(utrim(location)).isin("", "nan", "none")
    early = no_loc | ((c0 != "") & (k0 != ""))
    parts = F.filter(F.transform(F.split(location, ","), utrim), lambda p: p != "")
    n = F.size(parts)
    p1, p2, p3 = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)

    def fill(cur: Column, val: Column) -> Column:
        return F.when(cur == "", val).otherwise(cur)

    one_is_country = (n == 1) & (k0 == "") & F.lower(p1).isin("ec", "ecuador")
    city_f = (
        F.when(n >= 2, fill(c0, p1)).when((n == 1) & ~one_is_country, fill(c0, p1)).otherwise(c0)
    )
    state_f = F.when(n >= 3, fill(s0, p2)).otherwise(s0)
    country_f = (
        F.when(n >= 3, fill(k0, p3)).when(n == 2, fill(k0, p2)).when(one_is_country, p1).otherwise(k0)
    )
    country_f = F.when(F.upper(country_f) == "EC", F.lit("Ecuador")).otherwise(country_f)
    return F.when(early, F.struct(c0.alias("city"), s0.alias("state"), k0.alias("country"))).otherwise(
        F.struct(city_f.alias("city"), state_f.alias("state"), country_f.alias("country"))
    )


def parse_scraper_rows(payloads: DataFrame, source: str) -> DataFrame:
    """Stored scraper rows of a feed, normalised: placeholders blanked, NaN to null, places split."""
    r = responses(payloads, source).where(is_json_array(F.col("body")))
    rows = explode_array(r, json_records(F.from_json("body", "array<string>"), SCRAPER_ROW))
    def x(n):
        return blank_placeholder(F.col("r." + n))
    def num(n):
        return F.when(~F.isnan(F.col("r." + n)), F.col("r." + n))
    loc = split_location(F.col("r.location"), F.col("r.city"), F.col("r.state"), F.col("r.country"))
    emp = F.col("r.company_num_employees")
    return rows.select(
        *[c for c in rows.columns if c != "r"],
        x("job_url").alias("url"),
        x("title").alias("title"),
        x("company").alias("organization"),
        x("date_posted").alias("date_posted"),
        x("location").alias("location"),
        loc["city"].alias("city"),
        loc["state"].alias("state"),
        loc["country"].alias("country"),
        x("job_type").alias("job_type"),
        x("site").alias("source"),
        F.coalesce(F.col("r.is_remote"), F.lit(False)).alias("is_remote"),
        num("min_amount").alias("salary_min"),
        num("max_amount").alias("salary_max"),
        x("interval").alias("salary_interval"),
        x("currency").alias("salary_currency"),
        x("description").alias("description_snippet"),
        x("job_level").alias("job_level"),
        x("job_function").alias("job_function"),
        x("company_industry").alias("company_industry"),
        F.when(F.trim(emp).rlike(r"^[+-]?[0-9]+$"), try_cast(F.trim(emp), "bigint")).alias("company_num_employees"),
        x("skills").alias("skills"),
        F.col("career").alias("carrera_origen"),
        F.col("term").alias("termino_busqueda"),
    )


JOBSPY_COLUMNS = (
    "url", "title", "organization", "date_posted", "location", "city", "state", "country", "job_type", "source",
    "is_remote", "salary_min", "salary_max", "salary_interval", "salary_currency", "description_snippet",
    "carrera_origen", "termino_busqueda",
)
JOBSPY_LINKEDIN_COLUMNS = (
    "url", "title", "organization", "date_posted", "location", "city", "state", "country", "job_type", "source",
    "is_remote", "salary_min", "salary_max", "description_snippet", "job_level", "job_function",
    "company_industry", "company_num_employees", "skills", "carrera_origen", "termino_busqueda",
)


def extract_jobspy(payloads: DataFrame) -> DataFrame:
    """Deduplicated rows of the jobspy feed (key: url)."""
    return first_seen(parse_scraper_rows(payloads, "jobspy"), F.col("url"))


def extract_jobspy_linkedin(payloads: DataFrame) -> DataFrame:
    """Deduplicated rows of the LinkedIn scraper feed (key: url), labelled ``LinkedIn-JobSpy``."""
    rows = parse_scraper_rows(payloads, "jobspy_linkedin").withColumn("source", F.lit("LinkedIn-JobSpy"))
    return first_seen(rows, F.col("url"))


# ---------------------------------------------------------------- coresignal

def coresignal_hits(payloads: DataFrame) -> DataFrame:
    """Every id in coresignal search-hit lists, as decimal text, with its search order."""
    r = responses(payloads, "coresignal", "listing").where(is_json_array(F.col("body")))
    return explode_array(r, F.from_json("body", "array<string>"), "id").where(F.col("id").isNotNull())


def coresignal_details(payloads: DataFrame) -> DataFrame:
    """Usable collected detail objects (non-empty JSON objects), one per hit id: lowest payload_id."""
    d = responses(payloads, "coresignal", "detail")
    keys = F.json_object_keys("body")
    usable = d.where(is_json_object(F.col("body")) & (F.size(keys) > 0))
    parsed = usable.select(
        "payload_id",
        "parent_key",
        F.array_contains(keys, "created").alias("has_created"),
        F.from_json("body", CORESIGNAL_DETAIL).alias("d"),
    )
    return keep_first(parsed, ["parent_key"], [F.col("payload_id")])


CORESIGNAL_COLUMNS = (
    "id", "title", "organization", "location", "url", "date_posted", "description_snippet", "salary", "job_type",
    "seniority", "source", "source_original", "external_url", "company_url", "country", "carrera_origen",
    "termino_busqueda",
)


def extract_coresignal(payloads: DataFrame) -> DataFrame:
    """One record per hit id that has a usable detail object, credited to its first search."""
    hits = first_seen(coresignal_hits(payloads), F.col("id"))
    details = coresignal_details(payloads)
    j = hits.join(details.withColumnRenamed("payload_id", "detail_payload_id"), hits["id"] == details["parent_key"])
    def d(n):
        return F.col("d." + n)
    return j.select(
        F.col("id"),
        d("title").alias("title"),
        d("company_name").alias("organization"),
        d("location").alias("location"),
        d("url").alias("url"),
        F.when(F.col("has_created"), d("created")).otherwise(d("last_updated")).alias("date_posted"),
        d("description").alias("description_snippet"),
        d("salary").alias("salary"),
        d("employment_type").alias("job_type"),
        d("seniority").alias("seniority"),
        F.lit("Coresignal").alias("source"),
        d("source").alias("source_original"),
        d("external_url").alias("external_url"),
        d("company_url").alias("company_url"),
        d("country").alias("country"),
        F.col("career").alias("carrera_origen"),
        F.col("term").alias("termino_busqueda"),
        *[F.col(c) for c in ORDER],
    )


def collect_unseen_ids(payloads: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Hit ids not in ``seen_ids`` (column ``id``) that have a usable detail object."""
    hits = coresignal_hits(payloads).select("id").distinct()
    unseen = hits.join(seen_ids.select("id").where(F.col("id").isNotNull()), "id", "left_anti")
    details = coresignal_details(payloads)
    return unseen.join(details, unseen["id"] == details["parent_key"]).select(
        "id", "payload_id", F.col("d.title").alias("title")
    )


def cap_per_term(payloads: DataFrame, cap: int = 50) -> DataFrame:
    """The first ``cap`` search hits per term, in the order the portal returned them.

    ``row_number() <= cap`` is planned with a group limit on both sides of the
    shuffle, so each map task forwards at most ``cap`` rows per term.
    """
    hits = coresignal_hits(payloads)
    w = Window.partitionBy("term").orderBy("page", "payload_id", "pos")
    return (
        hits.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= cap)
        .select("term", "rank", "id", "payload_id")
    )


# ---------------------------------------------------------------- yields

def term_yield(payloads: DataFrame) -> DataFrame:
    """Per portal, career and term: records returned and records first seen in the run.

    Firsts are found per (portal, key) by a map-side-combined aggregate and
    counted by the search they belong to; no record-level join is needed.
    """
    parts = [
        parse_linkedin(payloads).select(F.lit("linkedin").alias("portal"), linkedin_key(F.col("id"), F.col("url")).alias("key"), "career", "term", *ORDER),
        parse_multitrabajos(payloads).select(F.lit("multitrabajos").alias("portal"), F.col("id").alias("key"), "career", "term", *ORDER),
        parse_jooble(payloads).select(F.lit("jooble").alias("portal"), linkedin_key(F.col("id"), F.col("url")).alias("key"), "career", "term", *ORDER),
    ]
    # Both counts below start from these narrow rows, so each response is parsed once.
    recs = materialize(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    returned = recs.groupBy("portal", "career", "term").agg(F.count("*").alias("n_returned"))
    firsts = recs.where(F.col("key").isNotNull() & (F.col("key") != "")).groupBy("portal", "key").agg(
        F.min(F.struct(*[F.col(c) for c in ORDER], "career", "term")).alias("f")
    )
    new = firsts.groupBy("portal", F.col("f.career").alias("career"), F.col("f.term").alias("term")).agg(
        F.count("*").alias("n_new")
    )
    cond = [returned[c].eqNullSafe(new[c]) for c in ("portal", "career", "term")]
    return returned.join(new, cond, "left").select(
        returned["portal"],
        returned["career"],
        returned["term"],
        F.col("n_returned").cast("long"),
        F.coalesce(F.col("n_new"), F.lit(0)).cast("long").alias("n_new"),
    )


# ---------------------------------------------------------------- quarantine

OBJECT_FORMS = {"multitrabajos": "content", "jooble": "jobs"}
ARRAY_SOURCES = ("linkedin", "jobspy", "jobspy_linkedin")
TEXT_SOURCES = ("computrabajo", "encuentra_empleo")


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Judge every stored response against the form its portal and kind should have.

    Adds ``bad`` and ``reason`` (``empty``, ``invalid_json``, ``wrong_shape``
    or null). Arrays are expected for LinkedIn-style, scraper and coresignal
    listings; objects holding a ``content`` or ``jobs`` array for
    Multitrabajos and Jooble; a non-empty object for coresignal details; any
    non-empty text for the HTML portals.
    """
    body = F.col("body")
    t = utrim(body)
    src, kind = F.col("source"), F.col("kind")
    valid = is_json(body)
    is_array, is_object = opens_with(body, "["), opens_with(body, "{")
    wants_array = src.isin(*ARRAY_SOURCES) | ((src == "coresignal") & (kind == "listing"))
    wants_object = src.isin(*OBJECT_FORMS) | ((src == "coresignal") & (kind == "detail"))
    inner_ok = F.lit(False)
    for s, field in OBJECT_FORMS.items():
        inner_ok = F.when(src == s, F.json_array_length(F.get_json_object(body, f"$.{field}")).isNotNull()).otherwise(
            inner_ok
        )
    object_ok = F.when(src == "coresignal", F.size(F.json_object_keys(body)) > 0).otherwise(inner_ok)
    reason = (
        F.when(t == "", F.lit("empty"))
        .when(src.isin(*TEXT_SOURCES), F.lit(None).cast("string"))
        .when(wants_object & t.isin("null", "{}", "[]"), F.lit("empty"))
        .when(~valid, F.lit("invalid_json"))
        .when(wants_array & ~is_array, F.lit("wrong_shape"))
        .when(wants_object & ~(is_object & F.coalesce(object_ok, F.lit(False))), F.lit("wrong_shape"))
        .when(~wants_array & ~wants_object, F.lit("wrong_shape"))
    )
    return payloads.withColumn("reason", reason).withColumn("bad", F.col("reason").isNotNull())
