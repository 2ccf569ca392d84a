"""Jobs over stored portal responses: parse, deduplicate per run and write raw batches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.jobs.enrich import PORTAL_CASE_SQL
from jobtide.operators import extract_html as H
from jobtide.operators import extract_json as J
from jobtide.plans.sequence import global_sequence
from jobtide.operators.reports import materialize
from jobtide.sources.batches import portal_of, read_raw_batch
from jobtide.sources.tables import read_records, read_table, scratch_path

log = logging.getLogger(__name__)


def _payloads(spark, base) -> DataFrame:
    return read_records(spark, base, "payloads")


def _run_stamp(payloads: DataFrame, source: str) -> str:
    """The run's batch stamp: the latest fetch time among the portal's responses, as ``yyyyMMdd_HHmm`` UTC."""
    row = payloads.where(F.col("source") == source).agg(F.max("batch_ts").alias("t")).first()
    if row is None or row.t is None:
        return "00000000_0000"
    ts = row.t
    if ts.tzinfo is not None:
        import datetime as _dt

        ts = ts.astimezone(_dt.timezone.utc)
    return ts.strftime("%Y%m%d_%H%M")


def write_batch(records: DataFrame, columns, order, portal: str, stamp: str, root: str) -> DataFrame:
    """Write records as the batch ``<portal>_batch_<stamp>.json`` (a folder of JSON-lines parts).

    ``row_ord`` numbers the records from 0 in the run's order and is stored,
    so the order survives the split into parts. Returns the batch read back.
    """
    numbered = global_sequence(records.select(*columns, *order), [F.col(c) for c in order], "row_ord")
    out = numbered.select("row_ord", *columns)
    folder = f"{root.rstrip('/')}/{portal}_batch_{stamp}.json"
    out.write.mode("overwrite").json(folder)
    return read_raw_batch(records.sparkSession, folder, out.schema)


def _batch_job(spark, base, portal, source, records, columns, order=J.ORDER):
    stamp = _run_stamp(_payloads(spark, base), source)
    return write_batch(records, columns, order, portal, stamp, scratch_path(spark, "batches"))


def extract_linkedin_batch(spark: SparkSession, base: str) -> DataFrame:
    """LinkedIn-style search responses to one deduplicated raw batch."""
    p = _payloads(spark, base)
    bad = J.unparsable_bodies(p, "linkedin", J.is_json_array).count()
    if bad:
        log.warning("linkedin: %d response bodies are not JSON arrays and were skipped", bad)
    back = _batch_job(spark, base, "linkedin", "linkedin", J.extract_linkedin(p), J.LINKEDIN_COLUMNS)
    return back.select("row_ord", *J.LINKEDIN_COLUMNS)


def extract_multitrabajos_batch(spark: SparkSession, base: str) -> DataFrame:
    """Multitrabajos search responses to one deduplicated raw batch."""
    back = _batch_job(spark, base, "multitrabajos", "multitrabajos", J.extract_multitrabajos(_payloads(spark, base)), J.MULTITRABAJOS_COLUMNS)
    return back.select(*J.MULTITRABAJOS_COLUMNS)


def extract_jooble_batch(spark: SparkSession, base: str) -> DataFrame:
    """Jooble search responses to one deduplicated raw batch."""
    back = _batch_job(spark, base, "jooble", "jooble", J.extract_jooble(_payloads(spark, base)), J.JOOBLE_COLUMNS)
    return back.select(*J.JOOBLE_COLUMNS)


def extract_jobspy_batch(spark: SparkSession, base: str) -> DataFrame:
    """Stored jobspy scraper rows to one raw batch."""
    back = _batch_job(spark, base, "jobspy", "jobspy", J.extract_jobspy(_payloads(spark, base)), J.JOBSPY_COLUMNS)
    return back.select(*J.JOBSPY_COLUMNS)


def extract_jobspy_linkedin_batch(spark: SparkSession, base: str) -> DataFrame:
    """Stored LinkedIn scraper rows to one raw batch."""
    back = _batch_job(
        spark, base, "jobspy_linkedin", "jobspy_linkedin", J.extract_jobspy_linkedin(_payloads(spark, base)),
        J.JOBSPY_LINKEDIN_COLUMNS,
    )
    return back.select(*J.JOBSPY_LINKEDIN_COLUMNS)


def extract_coresignal_batch(spark: SparkSession, base: str) -> DataFrame:
    """Coresignal hits and detail objects to one raw batch, one row per id."""
    back = _batch_job(spark, base, "coresignal", "coresignal", J.extract_coresignal(_payloads(spark, base)), J.CORESIGNAL_COLUMNS)
    return back.select(*J.CORESIGNAL_COLUMNS)


def extract_computrabajo_batch(spark: SparkSession, base: str) -> DataFrame:
    """Computrabajo listing and detail pages to one raw batch."""
    recs = H.extract_computrabajo(_payloads(spark, base))
    back = _batch_job(
        spark, base, "computrabajo", "computrabajo", recs, H.COMPUTRABAJO_COLUMNS,
        ("career_ord", "term_ord", "page", "payload_id", "card_pos"),
    )
    return back.select(*H.COMPUTRABAJO_COLUMNS)


def extract_public_sector_batch(spark: SparkSession, base: str) -> DataFrame:
    """Public-sector institution tables and vacancy responses to one raw batch."""
    recs = H.extract_public_sector(_payloads(spark, base))
    back = _batch_job(
        spark, base, "encuentra_empleo", "encuentra_empleo", recs, H.PUBLIC_SECTOR_COLUMNS, ("payload_id", "vac_pos")
    )
    return back.select(*H.PUBLIC_SECTOR_COLUMNS)


def extract_listing_cards(spark: SparkSession, base: str) -> DataFrame:
    """Offer cards of the stored Computrabajo listing pages."""
    cards = H.listing_cards(_payloads(spark, base))
    return cards.select("payload_id", "card_pos", "title", "link", "company", "place", "date_text", "salary")


def extract_detail_text(spark: SparkSession, base: str) -> DataFrame:
    """Description text of the stored Computrabajo detail pages."""
    return H.detail_texts(_payloads(spark, base))


def resolve_urls(spark: SparkSession, base: str) -> DataFrame:
    """Card links made absolute."""
    return H.card_urls(H.listing_cards(_payloads(spark, base))).select("payload_id", "card_pos", "url")


def attach_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """Each card with its detail page's description."""
    p = _payloads(spark, base)
    out = H.attach_descriptions(H.listing_cards(p), H.detail_texts(p))
    return out.select("payload_id", "card_pos", "url", "description")


def description_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Cards that gained a description, out of all cards."""
    p = _payloads(spark, base)
    return H.description_coverage(H.attach_descriptions(H.listing_cards(p), H.detail_texts(p)))


def extract_institutions(spark: SparkSession, base: str) -> DataFrame:
    """Institution rows of the stored public-sector listing tables."""
    return H.institutions(_payloads(spark, base))


def active_institutions(spark: SparkSession, base: str) -> DataFrame:
    """Institutions that advertise vacancies."""
    return H.active_institutions(H.institutions(_payloads(spark, base)))


def extract_public_vacancies(spark: SparkSession, base: str) -> DataFrame:
    """Vacancy rows of the stored public-sector responses with their institution."""
    p = _payloads(spark, base)
    v = H.public_vacancies(p, H.active_institutions(H.institutions(p)))
    return v.select(
        "payload_id", "vac_pos", "codigo_puesto", "title", "num_vacantes", "salary", "location", "etapa",
        "organization", "date_posted", "url",
    )


def institution_counts(spark: SparkSession, base: str) -> DataFrame:
    """Vacancy rows per institution with a total row."""
    p = _payloads(spark, base)
    inst = materialize(H.institutions(p))
    return H.institution_counts(inst, H.public_vacancies(p, H.active_institutions(inst)))


def collect_unseen_ids(spark: SparkSession, base: str) -> DataFrame:
    """Coresignal hit ids not yet in stored raw batches, with their detail object."""
    raw = read_table(spark, base, "raw_postings").select("id", "batch_file")
    seen = raw.where(portal_of(F.col("batch_file")) == "coresignal").select("id")
    return J.collect_unseen_ids(_payloads(spark, base), seen)


def term_yield(spark: SparkSession, base: str) -> DataFrame:
    """Per portal, career and term: results returned and results new to the run."""
    return J.term_yield(_payloads(spark, base))


def cap_per_group(spark: SparkSession, base: str) -> DataFrame:
    """The first 50 coresignal hits per searched term."""
    return J.cap_per_term(_payloads(spark, base), 50)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the coresignal jobs return, over views named
# like the input tables, used by the tests to cross-check the Spark plans.


_CORESIGNAL_HITS_SQL = """SELECT payload_id, term, page, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos
FROM (SELECT payload_id, term, page, json_transform(body, '["VARCHAR"]') AS ids FROM payloads
  WHERE source = 'coresignal' AND kind = 'listing' AND json_valid(body) AND json_type(body) = 'ARRAY')"""

CAPPED_HITS_SQL = (
    "WITH h AS (" + _CORESIGNAL_HITS_SQL + """)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY page, payload_id, pos) AS INTEGER) AS rank, id, payload_id
FROM h WHERE id IS NOT NULL QUALIFY rank <= 50"""
)

UNSEEN_IDS_SQL = (
    "WITH h AS (SELECT DISTINCT id FROM (" + _CORESIGNAL_HITS_SQL + """) WHERE id IS NOT NULL),
seen AS (SELECT DISTINCT id FROM raw_postings WHERE id IS NOT NULL AND """ + PORTAL_CASE_SQL.format(c="batch_file")
    + """ = 'coresignal'),
d AS (SELECT payload_id, parent_key, body FROM payloads
  WHERE source = 'coresignal' AND kind = 'detail' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND len(json_keys(body)) > 0
  QUALIFY row_number() OVER (PARTITION BY parent_key ORDER BY payload_id) = 1)
SELECT h.id, d.payload_id, d.body ->> 'title' AS title FROM h JOIN d ON d.parent_key = h.id
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.id = h.id)"""
)
