"""JSON response parsing checked against a plain-Python reading of the same payloads."""

import json
import math
import os

import pytest

from jobtide.operators import extract_json as J
from jobtide.sources.tables import read_table


@pytest.fixture(scope="module")
def payloads(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "payloads")


@pytest.fixture(scope="module")
def rows(payloads):
    return payloads.collect()


def _order(p, pos):
    def key(v):
        return (v is not None, v if v is not None else 0)
    return (key(p.career_ord), key(p.term_ord), key(p.page), p.payload_id, pos)


def _load(body):
    try:
        return json.loads(body)
    except (ValueError, TypeError):
        return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _first_by_key(items):
    best = {}
    for order, key, rec in items:
        if key in (None, ""):
            continue
        if key not in best or order < best[key][0]:
            best[key] = (order, rec)
    return {k: v[1] for k, v in best.items()}


def test_linkedin_records(payloads, rows):
    items = []
    for p in rows:
        if p.source != "linkedin" or p.kind != "listing":
            continue
        body = _load(p.body)
        if not isinstance(body, list):
            continue
        for pos, r in enumerate(body):
            rid = _text(r.get("id"))
            key = rid if rid not in (None, "") else r.get("url")
            items.append((_order(p, pos), key, (rid, r.get("title"), p.career, p.term)))
    want = _first_by_key(items)
    got = J.extract_linkedin(payloads).collect()
    got_map = {}
    for g in got:
        key = g.id if g.id not in (None, "") else g.url
        got_map[key] = (g.id, g.title, g.carrera_origen, g.termino_busqueda)
    assert got_map == want


def test_multitrabajos_records(payloads, rows):
    items = []
    for p in rows:
        if p.source != "multitrabajos" or p.kind != "listing":
            continue
        body = _load(p.body)
        if not isinstance(body, dict) or not isinstance(body.get("content"), list):
            continue
        for pos, r in enumerate(body["content"]):
            rid = _text(r.get("id"))
            n = r.get("cantidadVacantes")
            items.append(
                (
                    _order(p, pos),
                    rid,
                    (rid, r.get("titulo"), 1 if n is None else int(n), bool(r.get("confidencial") or False), p.term),
                )
            )
    want = _first_by_key(items)
    got = {
        g.id: (g.id, g.title, g.num_vacantes, g.confidencial, g.termino_busqueda)
        for g in J.extract_multitrabajos(payloads).collect()
    }
    assert got == want


def _strip(t):
    import re

    if t is None:
        return None
    t = re.sub(r"<[^>]+>", "", t).replace("&nbsp", " ").replace("&amp;", "&")
    return " ".join(t.split())


def test_jooble_records(payloads, rows):
    items = []
    for p in rows:
        if p.source != "jooble" or p.kind != "listing":
            continue
        body = _load(p.body)
        if not isinstance(body, dict) or not isinstance(body.get("jobs"), list):
            continue
        for pos, r in enumerate(body["jobs"]):
            rid = _text(r.get("uid")) if r.get("uid") is not None else _text(r.get("id"))
            key = rid if rid not in (None, "") else r.get("url")
            comp = r.get("company")
            org = comp.get("name") if isinstance(comp, dict) else _text(comp)
            remote = r.get("isRemoteJob")
            items.append(
                (_order(p, pos), key, (rid, _strip(r.get("position")), org, bool(remote) if remote is not None else False))
            )
    want = _first_by_key(items)
    got = {}
    for g in J.extract_jooble(payloads).collect():
        key = g.id if g.id not in (None, "") else g.url
        got[key] = (g.id, g.title, g.organization, g.is_remote)
    assert got == want


def test_jobspy_rows(payloads, rows):
    items = []
    for p in rows:
        if p.source != "jobspy" or p.kind != "listing":
            continue
        body = _load(p.body)
        if not isinstance(body, list):
            continue
        for pos, r in enumerate(body):
            url = r.get("job_url")
            if isinstance(url, str) and url.strip().lower() in ("nan", "none"):
                url = ""
            mn = r.get("min_amount")
            mn = None if mn is None or (isinstance(mn, float) and math.isnan(mn)) else float(mn)
            items.append((_order(p, pos), url, (url, mn, bool(r.get("is_remote") or False))))
    want = _first_by_key(items)
    got = {g.url: (g.url, g.salary_min, g.is_remote) for g in J.extract_jobspy(payloads).collect()}
    assert got == want


def test_coresignal_records(payloads, rows):
    hits = []
    details = {}
    for p in rows:
        if p.source != "coresignal":
            continue
        body = _load(p.body)
        if p.kind == "listing" and isinstance(body, list):
            for pos, x in enumerate(body):
                if x is not None:
                    hits.append((_order(p, pos), str(x), p.term))
        if p.kind == "detail" and isinstance(body, dict) and body:
            cur = details.get(p.parent_key)
            if cur is None or p.payload_id < cur[0]:
                date = body.get("created") if "created" in body else body.get("last_updated")
                details[p.parent_key] = (p.payload_id, body.get("title"), date)
    first = {}
    for order, hid, term in hits:
        if hid not in first or order < first[hid][0]:
            first[hid] = (order, term)
    want = {h: (details[h][1], details[h][2], t) for h, (_, t) in first.items() if h in details}
    got = {g.id: (g.title, g.date_posted, g.termino_busqueda) for g in J.extract_coresignal(payloads).collect()}
    assert got == want


def test_quarantine_reasons(payloads, rows):
    def judge(p):
        t = (p.body or "").strip()
        if t == "":
            return "empty"
        if p.source in ("computrabajo", "encuentra_empleo"):
            return None
        wants_obj = p.source in ("multitrabajos", "jooble") or (p.source == "coresignal" and p.kind == "detail")
        if wants_obj and t in ("null", "{}", "[]"):
            return "empty"
        body = _load(p.body)
        if body is None and t != "null":
            return "invalid_json"
        if not wants_obj:
            return None if isinstance(body, list) else "wrong_shape"
        if not isinstance(body, dict):
            return "wrong_shape"
        if p.source == "coresignal":
            return None if body else "wrong_shape"
        field = "content" if p.source == "multitrabajos" else "jobs"
        return None if isinstance(body.get(field), list) else "wrong_shape"

    want = {p.payload_id: judge(p) for p in rows}
    got = {r.payload_id: r.reason for r in J.classify_payloads(payloads).collect()}
    assert got == want


def test_term_yield(payloads, rows):
    recs = []
    for p in rows:
        if p.kind != "listing" or p.source not in ("linkedin", "multitrabajos", "jooble"):
            continue
        body = _load(p.body)
        if p.source == "linkedin":
            items = body if isinstance(body, list) else None
        else:
            field = "content" if p.source == "multitrabajos" else "jobs"
            items = body.get(field) if isinstance(body, dict) and isinstance(body.get(field), list) else None
        for pos, r in enumerate(items or []):
            if p.source == "linkedin":
                rid = _text(r.get("id"))
                key = rid if rid not in (None, "") else r.get("url")
            elif p.source == "multitrabajos":
                key = _text(r.get("id"))
            else:
                rid = _text(r.get("uid")) if r.get("uid") is not None else _text(r.get("id"))
                key = rid if rid not in (None, "") else r.get("url")
            recs.append((p.source, key, p.career, p.term, _order(p, pos)))
    want = {}
    first = {}
    for portal, key, career, term, order in recs:
        cell = want.setdefault((portal, career, term), [0, 0])
        cell[0] += 1
        if key not in (None, ""):
            if (portal, key) not in first or order < first[(portal, key)][0]:
                first[(portal, key)] = (order, (portal, career, term))
    for _, cell in first.values():
        want[cell][1] += 1
    got = {(r.portal, r.career, r.term): [r.n_returned, r.n_new] for r in J.term_yield(payloads).collect()}
    assert got == want
