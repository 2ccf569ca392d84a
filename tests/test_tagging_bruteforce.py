"""Career and skill tagging of whole raw records checked against a plain-Python brute force."""

import os

import regex
from pyspark.sql import functions as F

from jobtide.jobs import enrich as E
from jobtide.operators import tagging as TG
from jobtide.operators.geo import resolve_location
from jobtide.sources.tables import read_table

WORD = r"[\p{L}\p{M}\p{Nd}\p{Pc}]"


def _desc(r):
    if r.description_snippet is not None:
        return r.description_snippet
    if r.ai_core_responsibilities is None and r.ai_requirements_summary is None:
        return None
    return (r.ai_core_responsibilities or "") + " " + (r.ai_requirements_summary or "")


def _boundary_hit(text, term):
    pre = rf"(?<!{WORD})" if regex.match(WORD, term[0]) else rf"(?<={WORD})"
    post = rf"(?!{WORD})" if regex.match(WORD, term[-1]) else rf"(?={WORD})"
    return regex.search(pre + regex.escape(term) + post, text) is not None


def brute_careers(rows, terms):
    careers = {}
    for t in terms:
        if t.term is None or not t.term.strip():
            continue
        careers.setdefault((t.career_ord, t.career), set()).add(t.term.lower())
    out = {}
    for r in rows:
        text = ((r.title or "") + " " + (_desc(r) or "")).lower()
        found = []
        if r.carrera_origen:
            found.append(r.carrera_origen)
        for (_, name), ts in sorted(careers.items()):
            hits = sum(1 for t in ts if _boundary_hit(text, t))
            if hits >= 2 and name not in found:
                found.append(name)
        out[r.record_id] = " | ".join(found) if found else None
    return out


def test_match_careers_matches_brute_force(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = read_table(spark, base, "raw_postings").select(
        "record_id", "title", "carrera_origen", *E.DESC_COLS
    ).collect()
    terms = read_table(spark, base, "career_terms").collect()
    want = brute_careers(rows, terms)
    got = {r.record_id: r.carreras_afines for r in E.match_careers(spark, base).collect()}
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]


def test_soft_skills_match_brute_force(spark, data_root):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    rows = read_table(spark, base, "raw_postings").select("record_id", *E.DESC_COLS).collect()
    cat = sorted(
        (r.ord, r.skill.strip().lower()) for r in read_table(spark, base, "skill_catalog").collect() if r.kind == "soft"
    )
    want = {}
    for r in rows:
        d = _desc(r)
        hits = [s for _, s in cat if s and d is not None and s in d.lower()]
        want[r.record_id] = " | ".join(hits) if hits else None
    got = {r.record_id: r.habilidades_soft for r in E.tag_soft_skills(spark, base).collect()}
    assert got == want


def test_whole_word_skills_match_brute_force(spark):
    skills = ["r", "c++", "sql", "power bi", "sql", ".net"]
    texts = ["r y sql.", "c++, power bi", "rsql power bis", "asp.net", "x.net c++x", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", TG.tag_skills("t", skills, True).alias("found")).collect()
    assert {r.t: r.found for r in rows} == {t: " | ".join(s for s in skills if t and _boundary_hit(t, s)) or None for t in texts}


def test_large_dictionaries_are_tagged_like_small_ones(spark):
    """Entries beyond those that occur change nothing, however many there are."""
    careers = [TG.Career("Datos", 1, ("ciencia de datos", "python")), TG.Career("Agro", 2, ("agrónomo", "riego", "suelos"))]
    more = [TG.Career(f"c{i}", 10 + i, tuple(f"t{i}x{k}" for k in range(10))) for i in range(5000)]
    rows = spark.createDataFrame([("python y ciencia de datos, riego",), ("agrónomo: riego",), ("t7x1 t7x2",), ("python",)], "t string")
    searched = F.lit(None).cast("string")
    got = [r[0] for r in rows.select(TG.match_careers("t", searched, careers + more)).collect()]
    assert got == ["Datos", "Agro", "c7", None]
    skills = [f"s{i}-" for i in range(20_000)] + ["riego"]
    assert [r[0] for r in rows.select(TG.tag_skills("t", skills)).collect()] == ["riego", "riego", None, None]
    gazetteer = spark.createDataFrame([(f"k{i}-", "X", "Y", i) for i in range(20_000)] + [("loja", "Loja", "Loja", 20_000)], "clave string, canton string, provincia string, g_ord int")
    places = spark.createDataFrame([("Nueva Loja",), ("Quito, LOJA, Ecuador",), ("k7-",)], "p string")
    got = [tuple(r)[1:] for r in resolve_location(places, F.col("p"), gazetteer).collect()]
    assert got == [("Loja", "Loja", "contains"), ("Loja", "Loja", "exact"), ("X", "Y", "exact")]
