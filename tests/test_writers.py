"""Round trips of the jobs that write, and the salary quantiles against exact ranks."""

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobtide.jobs import clean as CJ
from jobtide.operators.reports import CAREER_SEPARATOR


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_csv_export_reads_back_as_rendered_text(spark, base):
    clean = CJ.clean_table(spark, base)
    want = sorted(
        (
            r.id_unico,
            r.fuente,
            r.titulo_puesto,
            None if r.fecha_publicacion is None else r.fecha_publicacion.isoformat(),
            None if r.requiere_maestria is None else ("TRUE" if r.requiere_maestria else "FALSE"),
        )
        for r in clean.collect()
    )
    got = sorted(tuple(r) for r in CJ.export_postings_csv(spark, base).collect())
    assert got == want


def test_salary_quantiles_lie_within_rank_tolerance(spark, base):
    clean = CJ.clean_table(spark, base)
    sal = F.col("salario_min")
    rows = (
        clean.where(sal.isNotNull() & ~F.isnan(sal) & (sal > 0) & F.col("carreras_afines").isNotNull())
        .select(F.array_distinct(F.split("carreras_afines", CAREER_SEPARATOR)).alias("cs"), "salario_min")
        .collect()
    )
    values = {}
    for r in rows:
        for c in r.cs:
            values.setdefault(c, []).append(r.salario_min)
    got = {r.career: r for r in CJ.salary_quantiles_by_career(spark, base).collect()}
    assert set(got) == set(values)
    for career, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, math.ceil(0.01 * n))
        assert got[career].n == n
        for q, v in ((0.5, got[career].p50), (0.9, got[career].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, f"{career}: {v} is not a salary of the career"
            assert min(abs(k - target) for k in ranks) <= tol, (career, q, v)


def test_run_funnel_from_counts_equals_dedup_funnel(spark, base):
    from jobtide.plans import clean_postings as C

    counted = C.funnel_of_run(CJ._keyed(spark, base), CJ.clean_table(spark, base)).collect()
    assert counted == CJ.dedup_funnel(spark, base).collect()


def test_salary_by_period_counts_exact_and_quantiles_within_rank_tolerance(spark, base):
    from jobtide.jobs import enrich as EJ

    periods = {"yearly": "year", "monthly": "month", "weekly": "week", "daily": "day", "hourly": "hour"}
    parsed = {r.record_id: r for r in EJ.parse_salary_text(spark, base).collect()}
    values = {}
    for r in CJ._latest(spark, base).collect():
        text = parsed.get(r.record_id)
        amount = None
        for v in (r.salary_min, r.ai_salary_min_value, text.sal_min if text else None):
            if v is not None and not math.isnan(v):
                amount = v
                break
        if amount is None or amount <= 0:
            continue
        interval = (r.salary_interval or "").strip().lower()
        period = periods.get(interval) or (text.period if text else None) or "unspecified"
        values.setdefault((r.carrera_origen, period), []).append(amount)
    got = {(r.career, r.period): r for r in CJ.salary_by_period(spark, base).collect()}
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, math.ceil(0.01 * n))
        assert got[key].n == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (key, v)
            assert min(abs(k - math.ceil(q * n)) for k in ranks) <= tol, (key, q, v)


def test_one_pass_funnel_equals_running_both_levels(spark, base):
    from jobtide.plans import clean_postings as C

    keyed = CJ._keyed(spark, base)
    for opts in (C.CleanOptions(), C.CleanOptions(legacy_key=True)):
        exact, final = C.deduplicate(keyed, opts)
        n_in, n_exact, n_final = keyed.count(), exact.count(), final.count()
        got = C.dedup_funnel(keyed, opts).first()
        assert (got.n_in, got.n_exact, got.n_final) == (n_in, n_exact, n_final), opts
        assert (got.removed_exact, got.removed_cross) == (n_in - n_exact, n_exact - n_final)
