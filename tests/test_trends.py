"""Postings and contests followed over time, and careers related to skills and pay, against plain Python."""

import collections
import datetime as dt
import math
import os
import re
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.jobs import trends as T
from jobtide.jobs.clean import clean_table
from jobtide.operators import careers_demand, contests, lifetimes, title_careers
from jobtide.plans.backfill import month_folder
from jobtide.sources.batches import portal_of
from tests.oracle import compare, duck

CASES = [
    ("posting_lifetimes", T.posting_lifetimes, T.POSTING_LIFETIMES_SQL),
    ("stage_dates", T.stage_dates, T.STAGE_DATES_SQL),
    ("public_time_to_fill", T.public_time_to_fill, T.PUBLIC_TIME_TO_FILL_SQL),
    ("career_skill_profile", T.career_skill_profile, T.CAREER_SKILL_PROFILE_SQL),
    ("posting_versions", T.posting_versions, T.POSTING_VERSIONS_SQL),
    ("employers_by_career", T.employers_by_career, T.EMPLOYERS_BY_CAREER_SQL),
    ("careers_from_titles", T.careers_from_titles, T.CAREERS_FROM_TITLES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, job, sql, folder):
    base = os.path.join(data_root, folder)
    got, want = compare(job(spark, base), duck(base), sql)
    assert got == want and got


def test_lifetimes_equal_a_walk_through_the_batches(spark):
    t = lambda day, hour=0: dt.datetime(2026, 3, day, hour)
    # Made-up batches of one portal, and one file of an unknown portal.
    batches = {"jooble_b": (t(1), "a a  b"), "jooble_a": (t(1), "c"), "jooble_c": (t(4, 5), ""), "jooble_d": (t(9), "a"), "other_x": (t(2), "a")}
    rows = [(name, time, None, key or None, " ") for name, (time, keys) in batches.items() for key in keys.split(" ") or [None]]
    records = spark.createDataFrame(rows, "batch_file string, fetched_at timestamp, codigo_puesto string, id string, url string")
    got = {r["posting_key"]: tuple(r[2:]) for r in lifetimes.posting_lifetimes(records).collect()}
    order = sorted((time, name) for name, (time, _) in batches.items() if name.startswith("jooble"))
    want = {}
    for key in "abc":
        held = [i for i, (_, name) in enumerate(order) if key in batches[name][1]]
        first, last = order[held[0]][0], order[held[-1]][0]
        want[key] = (first, last, len(held), held[-1] - held[0] + 1 - len(held), (last - first).days, held[-1] == len(order) - 1)
    assert got == want


@pytest.mark.parametrize(
    "text,want",
    [
        ("POSTULACIÓNDesde:2026-06-30Hasta:2026-07-06", ("POSTULACIÓN", dt.date(2026, 6, 30), dt.date(2026, 7, 6))),
        (" méritos \n hasta: 06-07-2026 23:59 DESDE: 2026-06-30T08", ("MÉRITOS", dt.date(2026, 6, 30), dt.date(2026, 7, 6))),
        ("OPOSICIÓN", ("OPOSICIÓN", None, None)),
        ("Desde:2026-02-30Hasta:2026-7-06", (None, None, None)),
        ("X Desde: pronto Desde:2026-01-01", ("X", None, None)),
        (" ", (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_stage_text_forms(spark, text, want):
    row = spark.createDataFrame([(1, " p1 ", None, text)], "stage_id long, codigo_puesto string, fetched_at timestamp, etapa string")
    assert tuple(contests.stage_dates(row).first()) == (1, "p1", None, *want)


def test_time_to_fill_takes_exact_medians_of_the_latest_sightings(spark):
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(n)
    time = dt.datetime(2026, 3, 1)
    lengths = {"p1": 10, "p2": 21, "p3": 4, "p4": 40, "p5": 400}
    rows = [(i, p, time, s, day(0), day(n)) for i, (p, n) in enumerate(lengths.items()) for s in (contests.OPENING, contests.CLOSING)]
    rows.append((99, "p1", time, contests.CLOSING, None, day(12)))  # a later sighting moves the end
    dated = spark.createDataFrame(rows, "stage_id long, codigo_puesto string, fetched_at timestamp, stage string, desde date, hasta date")
    owners = [(i, time, f" {p}", "Ministerio") for i, p in enumerate(("p1", "p2", "p3", "p4", "p5"))] + [(0, time, "p4", "Otro")]
    records = spark.createDataFrame(owners, "record_id long, fetched_at timestamp, codigo_puesto string, organization string")
    got = {r[0]: tuple(r[1:]) for r in contests.time_to_fill(dated, records, "2026-08-01").collect()}
    assert got == {"Ministerio": (5, 4, statistics.median([12, 21, 4, 40]))}


def test_salary_effects_equal_a_direct_solution(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    careers = sorted({r[0] for r in spark.read.parquet(f"{base}/career_terms.parquet").select("career").collect()})
    raw = spark.read.parquet(f"{base}/raw_postings.parquet").select("record_id", "salary_interval")
    other = {r[0] for r in raw.collect() if (r[1] or "").strip().lower() in T.OTHER_PERIODS}
    postings = [r for r in clean_table(spark, base, keep=("record_id",)).collect() if r["record_id"] not in other]
    postings = [r for r in postings if r["salario_min"] and 0 < r["salario_min"] < math.inf]
    x = np.array([
        [r["experiencia_min"] or 0, bool(r["requiere_maestria"]), r["modalidad"] == "Remoto", r["modalidad"] == "Híbrido"]
        + [c in [part.strip() for part in (r["carreras_afines"] or "").split("|")] for c in careers] + [1]
        for r in postings
    ], float)
    y = np.log([r["salario_min"] for r in postings])
    # Ridge regression as least squares: one more row per penalised coefficient.
    rows = np.eye(x.shape[1])[:-1]
    coefs = np.linalg.lstsq(np.vstack([x, rows]), np.append(y, np.zeros(len(rows))), rcond=None)[0]
    got = {r["predictor"]: (r["coef"], r["n"]) for r in T.salary_drivers(spark, base).collect()}
    names = ["experiencia", "maestria", "remoto", "hibrido", *(f"carrera: {c}" for c in careers), "intercept"]
    assert list(got) == names and [n for _, n in got.values()] == [int((x[:, i] != 0).sum()) for i in range(len(names))]
    assert np.allclose([c for c, _ in got.values()], coefs, atol=1e-9)
    assert careers_demand.salary_drivers(clean_table(spark, base).where("false"), careers).count() == 0


def test_backfill_keeps_earlier_months_and_counts_changes(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "months")
    got = T.backfill_monthly_indicators(spark, base, root).collect()
    tables = {}
    for month in sorted({r["month"] for r in got}):
        rows = spark.read.parquet(month_folder(root, month)).select("carreras_afines", "fecha_extraccion").collect()
        assert all(r[1].month == month.month and (r[1] + dt.timedelta(1)).day == 1 for r in rows)
        tables[month] = [[c.strip() for c in r[0].split("|")] if r[0] else [] for r in rows]
    runs = {p.name.removeprefix("month=") for p in (tmp_path / "months").iterdir()}
    want = {}
    for month, rows in tables.items():
        before = (month - dt.timedelta(1)).replace(day=1)
        for career in {c for row in rows for c in row}:
            n, earlier = (sum(career in row for row in tables.get(m, [])) for m in (month, before))
            want[month, career] = (n, len(rows), 100 * n / len(rows), n - earlier if str(before) in runs else None)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(tables) > 2

    # A run of the last month alone replaces that month only.
    stamps = {p: p.stat().st_mtime_ns for p in (tmp_path / "months").iterdir()}
    last = max(tables)
    files = spark.read.parquet(f"{base}/batch_files.parquet").where(F.trunc("mtime", "month") == F.lit(last))
    T.backfill([last], lambda m: clean_table(spark, base, files=files), root)
    assert {p.name for p, stamp in stamps.items() if p.stat().st_mtime_ns != stamp} == {f"month={last}"}


def test_versions_of_a_changing_posting(spark):
    t = lambda day: dt.datetime(2026, 3, day)
    # Made-up sightings of one posting: title, place and batch; the fourth batch lacks it.
    seen = [("Café", "Quito", 1), ("CAFE\u0301 ", " quito", 2), ("Café", None, 3), ("Café", "", 5), ("Café", "Quito", 6), ("Nº 2", "Quito", 7), ("No 2", "Quito", 8)]
    rows = [(i, f"jooble_{day}", t(day), 0, "a", title, place) for i, (title, place, day) in enumerate(seen)]
    rows += [(20, "jooble_4", t(4), 0, "b", "x", "y"), (21, "jooble_1", t(1), 1, "a", "a later copy", "y"), (22, "jooble_1", t(1), 2, None, "no id", "y")]
    empty = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "raw_postings.parquet")).where("false")
    made = spark.createDataFrame(rows, "record_id long, batch_file string, fetched_at timestamp, row_ord long, id string, title string, location string")
    got = lifetimes.posting_versions(empty.unionByName(made, allowMissingColumns=True)).where("posting_key = 'a'").orderBy("version").collect()
    want = [("Café", "Quito", 1, 3), ("Café", None, 3, 6), ("Café", "Quito", 6, 7), ("Nº 2", "Quito", 7, 8), ("No 2", "Quito", 8, None)]
    assert [(r["titulo_puesto"], r["ubicacion_raw"], r["valid_from"], r["valid_to"]) for r in got] == [(a, b, t(x), y and t(y)) for a, b, x, y in want]
    assert [r["version"] for r in got] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dropout_equals_whole_runs_without_the_portal(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    files = spark.read.parquet(os.path.join(base, "batch_files.parquet"))

    def demand(files):
        rows = [r[0] for r in clean_table(spark, base, files=files).select("carreras_afines").collect()]
        counts = collections.Counter(c for r in rows if r for c in set(re.split(r"\s*\|\s*", r)))
        return counts + collections.Counter({None: len(rows)})

    got = {(r["portal"], r["career"]): (r["n_all"], r["n_without"]) for r in T.portal_dropout(spark, base).collect()}
    whole = demand(files)
    portals = {p for p, _ in got}
    assert len(portals) > 5
    for portal in ("jooble", "linkedin"):
        left = demand(files.where(portal_of(F.col("file_name")) != portal))
        assert {c: n for (p, c), n in got.items() if p == portal} == {c: (whole[c], left[c]) for c in {None, *whole, *left}}


def test_titles_without_known_words_have_no_career(spark):
    rows = [(1, "Médico", "A", "Medicina"), (2, "médico!", "a", "Medicina"), (3, "Abogado", None, "Derecho | Otra"), (4, "MÉDICO rural", "B", None), (5, "Piloto", "B", "Otra"), (6, None, None, None)]
    records = spark.createDataFrame(rows, "record_id long, title string, organization string, carreras_afines string")
    terms = spark.createDataFrame([("Derecho", 1), ("Medicina", 2), ("Física", 0)], "career string, career_ord int")
    got = {r[0]: (r[1], r[2]) for r in title_careers.careers_from_titles(records, terms).collect()}
    # Two examples and two words: the chances of the known word are 2/3 and 1/3.
    assert set(got) == {4, 5, 6} and got[5] == got[6] == (None, None)
    assert got[4][0] == "Medicina" and math.isclose(got[4][1], 2 / 3)
    nothing = title_careers.careers_from_titles(records, terms.where("false")).collect()
    assert len(nothing) == 6 and all(r["career"] is None for r in nothing)
