"""The jobs over stored responses against plain Python over the parsed cards, pages and tables."""

import collections
import json
import os

import pytest

from jobtide.jobs import extract as X
from jobtide.operators import extract_html as H
from jobtide.operators.extract_json import ORDER

SITE = "https://ec.bolsa-tres.example"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def payloads(spark, base):
    return spark.read.parquet(os.path.join(base, "payloads.parquet"))


def absolute(link):
    if not link or link.startswith(("http://", "https://")):
        return link
    return SITE + link if link.startswith("/") else f"{SITE}/{link}"


def in_order(row, *more):
    return tuple((row[c] is not None, row[c] or 0) for c in (*ORDER[:-1], *more))


def test_cards_get_links_and_descriptions(spark, base, payloads):
    cards = H.listing_cards(payloads).collect()
    pages = {}
    for page in sorted(H.detail_texts(payloads).collect(), key=lambda r: -r["payload_id"]):
        pages[page["parent_key"]] = page["detail_text"]
    links = {(c["payload_id"], c["card_pos"]): absolute(c["link"]) for c in cards}
    assert {(r[0], r[1]): r["url"] for r in X.resolve_urls(spark, base).collect()} == links
    described = {k: (url, pages.get(url) or "") for k, url in links.items()}
    rows = X.attach_descriptions(spark, base).collect()
    assert {(r[0], r[1]): (r["url"], r["description"]) for r in rows} == described and len(rows) == len(cards)
    n = sum(bool(text.strip()) for _, text in described.values())
    assert tuple(X.description_coverage(spark, base).first()) == (len(cards), n, pytest.approx(100 * n / len(cards), abs=0.0501))
    assert 0 < n < len(cards)

    first = {}
    for c in sorted(cards, key=lambda c: in_order(c, "card_pos")):
        first.setdefault(absolute(c["link"]), c)
    batch = {r["url"]: r for r in X.extract_computrabajo_batch(spark, base).collect()}
    assert set(batch) <= set(first) - {""} and len(batch) > len(first) / 2
    for url, r in batch.items():
        assert r["description_snippet"] == (pages.get(url) or "") and len(r["title"]) >= 3
    same = [u for u, r in batch.items() if r["title"] == first[u]["title"]]
    assert same and all((batch[u]["organization"], batch[u]["termino_busqueda"]) == (first[u]["company"], first[u]["term"]) for u in same)


def test_public_posts_are_counted_by_institution(spark, base):
    institutions = X.extract_institutions(spark, base).collect()
    posts = X.extract_public_vacancies(spark, base).collect()
    rows = X.institution_counts(spark, base).collect()
    total = [r for r in rows if r["payload_id"] is None]
    assert [tuple(r) for r in total] == [(None, None, "*", None, len(posts), len(institutions))]
    each = {(r["payload_id"], r["row_index"]): r for r in rows if r["payload_id"] is not None}
    assert {k: (r["name"], r["active"]) for k, r in each.items()} == {
        (i["payload_id"], i["row_index"]): (i["name"], not (i["vacantes_text"] or "").startswith("0")) for i in institutions
    }
    by_name = collections.Counter()
    for r in each.values():
        by_name[r["name"]] += r["n_vacancies"]
        assert r["active"] or not r["n_vacancies"]
    assert +by_name == collections.Counter(p["organization"] for p in posts)
    batch = collections.Counter((r["title"], r["organization"], r["date_posted"]) for r in X.extract_public_sector_batch(spark, base).collect())
    assert batch == collections.Counter((p["title"], p["organization"], p["date_posted"]) for p in posts) and posts


def test_rows_of_the_linkedin_scraper(spark, base, payloads):
    def blank(value):
        return "" if value is not None and value.strip().lower() in ("nan", "none") else value

    first = {}
    stored = payloads.where("source = 'jobspy_linkedin' AND kind = 'listing'").collect()
    for p in sorted(stored, key=in_order):
        try:
            body = json.loads(p["body"])
        except (TypeError, ValueError):
            continue
        for r in body if isinstance(body, list) else ():
            if isinstance(r, dict) and blank(r.get("job_url")):
                size = str(r.get("company_num_employees")).strip()
                size = int(size) if size.lstrip("+-").isdigit() else None
                texts = [blank(r.get(c)) for c in ("title", "job_level", "job_function", "company_industry", "skills")]
                first.setdefault(r["job_url"], (*texts, size, "LinkedIn-JobSpy", p["career"], p["term"]))
    columns = ("title", "job_level", "job_function", "company_industry", "skills", "company_num_employees", "source", "carrera_origen", "termino_busqueda")
    got = {r["url"]: tuple(r[c] for c in columns) for r in X.extract_jobspy_linkedin_batch(spark, base).collect()}
    assert got == first and got
