"""Hand-derived cases for the normalisation, place, tagging and dedup rules.

All postings, companies and places below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobtide.functions import parse as P
from jobtide.functions import text as X
from jobtide.operators import geo as G
from jobtide.operators import tagging as TG
from jobtide.operators.extract_json import split_location
from jobtide.plans.clean_postings import CleanOptions, deduplicate, keyed_union

AS_OF = "2026-06-30"


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def run(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


DATE_CASES = [
    ("2026-06-23T20:41:54", dt.date(2026, 6, 23)),
    ("2026-06-16", dt.date(2026, 6, 16)),
    ("05-06-2026", dt.date(2026, 6, 5)),
    ("Hace 48 horas", dt.date(2026, 6, 30)),
    ("Hace 6 días", dt.date(2026, 6, 24)),
    ("8 dias atras", dt.date(2026, 6, 22)),
    ("Hace 2 meses", dt.date(2026, 5, 1)),
    ("Más de 30 días", dt.date(2026, 5, 31)),
    ("Hace un mes", dt.date(2026, 5, 31)),
    ("Ayer", None),
    ("Hace 2 semanas", None),
    ("Hace 5 minutos", None),
    ("Hace un día", None),
    ("", None),
    (None, None),
    ("2026-02-30", None),
    ("2026-06-23T20:41:54+05:00", dt.date(2026, 6, 23)),
    ("2026-06-23T22:41:54-05:00", dt.date(2026, 6, 24)),
]


def test_normalize_date(spark):
    df = one_col(spark, [c[0] for c in DATE_CASES])
    assert run(df, P.normalize_date(F.col("v"), AS_OF)) == [c[1] for c in DATE_CASES]


def test_posting_id(spark):
    df = spark.createDataFrame(
        [("Abogado", "Acme", dt.date(2026, 6, 5)), ("Abogado", None, None), (" Abogado\t", "ACME", dt.date(2026, 6, 5))],
        "t string, c string, d date",
    )
    got = [r[0] for r in df.select(P.posting_id(F.col("t"), F.col("c"), F.col("d"))).collect()]
    assert got == ["56937e1dc8b16c0a689a09d6a7703ac6", "fbab7ed913a4329e2d6011187a17544d", "56937e1dc8b16c0a689a09d6a7703ac6"]


def test_work_mode(spark):
    df = one_col(spark, ["On-site", "Hybrid", "Presencial y remoto", None, "", "Teletrabajo"])
    assert run(df, P.work_mode(F.col("v"))) == ["Presencial", "Híbrido", "Remoto", None, None, "Remoto"]


def test_experience(spark):
    df = spark.createDataFrame(
        [
            (0, "2-5", None),
            (1, "10+", None),
            (2, "más de 3", "5 años de experiencia"),
            (3, None, "de 3 a 5 años"),
            (4, None, "edad 25 años, 2 años de experiencia"),
            (5, None, "dos años"),
            (6, None, "3 años"),
        ],
        "i int, lvl string, d string",
    )
    assert run(df, P.experience_years(F.col("lvl"), F.col("d"))) == [2.0, 10.0, None, 5.0, 25.0, None, 3.0]
    assert run(df, P.experience_years(F.col("lvl"), F.col("d"), require_context=True))[4] == 2.0


def test_postgraduate(spark):
    df = one_col(spark, ["Maestría en riego", "Trabajo en Ambato", "Bachiller", None, "pH del suelo"])
    assert run(df, P.requires_postgraduate(F.col("v"))) == [True, True, False, False, True]
    assert run(df, P.requires_postgraduate(F.col("v"), whole_word=True)) == [True, False, False, False, False]


def test_salaries(spark):
    df = one_col(spark, ["1212.00", "986", "1.676,00", "$800", "A convenir", "", "nan", " 600 "])
    assert run(df, P.salary_number(F.col("v"))) == [1212.0, 986.0, None, None, None, None, None, 600.0]
    rng = P.salary_range(F.col("v"))
    got = run(df, F.struct(rng["sal_min"], rng["sal_max"]))
    assert [tuple(r) for r in got][:4] == [(1212.0, 1212.0), (986.0, 986.0), (1676.0, 1676.0), (800.0, 800.0)]
    per = one_col(spark, ["USD 1.000 - 1.500 por mes", "12,50 la hora", "30000 anual", "600,00"])
    got = run(per, F.struct(P.salary_range(F.col("v"))["sal_min"], P.salary_range(F.col("v"))["sal_max"], P.salary_range(F.col("v"))["period"]))
    assert [tuple(r) for r in got] == [(1000.0, 1500.0, "month"), (12.5, 12.5, "hour"), (30000.0, 30000.0, "year"), (600.0, 600.0, None)]


def test_text_cleaning(spark):
    df = one_col(spark, ["<b>A</b>&nbsp;B &amp; C", "  x   y\n"])
    assert run(df, X.strip_html(F.col("v"))) == ["A ;B & C", "x y"]
    titles = one_col(spark, ["Cajero Postulado Vista", "Archivista", "VISTA Jefe", None])
    assert run(titles, X.clean_title(F.col("v"))) == ["Cajero", "Archivista", "Jefe", None]
    sal = one_col(spark, ["Postulado", " a convenir ", "$900", None])
    assert run(sal, X.blank_junk_salary(F.col("v"))) == ["", "", "$900", None]


def test_match_key(spark):
    df = spark.createDataFrame(
        [(0, "Ingeniero Agrónomo!", "JACORP"), (1, "ingeniero agrónomo", "Jacorp"), (2, "!!", None)],
        "i int, t string, c string",
    )
    got = run(df, X.match_key(F.col("t"), F.col("c")))
    assert got[0] == got[1] == "ingeniero agrónomo jacorp"
    assert got[2] == ""
    assert run(df, X.legacy_match_key(F.col("t"), F.col("c")))[0] == "ngeniero grónomo"


def test_split_location(spark):
    df = spark.createDataFrame(
        [
            (0, "Quito, Pichincha, EC", None, None, None),
            (1, "U, EC", None, "nan", None),
            (2, "Ecuador", "nan", None, None),
            (3, None, "Loja", "", "ec"),
            (4, "U, EC", "U", "nan", "EC"),
        ],
        "i int, loc string, city string, state string, country string",
    )
    s = split_location(F.col("loc"), F.col("city"), F.col("state"), F.col("country"))
    got = [tuple(r) for r in run(df, s)]
    assert got == [("Quito", "Pichincha", "Ecuador"), ("U", "", "Ecuador"), ("", "", "Ecuador"), ("Loja", "", "ec"), ("U", "", "EC")]


@pytest.fixture(scope="module")
def gazetteer(spark):
    cantons = spark.createDataFrame(
        [
            (0, "CUENCA", "AZUAY", 0),
            (1, "TULCAN", "CARCHI", 1),
            (2, "BOLIVAR", "CARCHI", 2),
            (3, "GUAYAQUIL", "GUAYAS", 3),
            (4, "IBARRA", "IMBABURA", 4),
            (5, "LOJA", "LOJA", 5),
            (6, "PORTOVIEJO", "MANABI", 6),
            (7, "BOLIVAR", "MANABI", 7),
            (8, "QUITO", "PICHINCHA", 8),
            (9, "CAYAMBE", "PICHINCHA", 9),
        ],
        "canton_id long, canton string, province string, ord int",
    )
    aliases = spark.createDataFrame([(0, "sangolquí", "Rumiñahui", "Pichincha")], "alias_id long, clave string, canton string, provincia string")
    return G.build_gazetteer(cantons, aliases)


PLACE_CASES = [
    ("Cayambe, Pichincha", "Cayambe", "Pichincha", "exact"),
    ("IBARRA", "Ibarra", "Imbabura", "exact"),
    ("Pichincha, Ecuador", "Quito", "Pichincha", "exact"),
    ("Sangolquí", "Rumiñahui", "Pichincha", "exact"),
    ("Norte de Guayaquil", "Guayaquil", "Guayas", "contains"),
    ("Nueva Loja", "Loja", "Loja", "contains"),
    ("Bolivar, Manabi", "Bolivar", "Carchi", "exact"),
    ("Lima, Perú", "Lima", "Perú", "fallback"),
    ("U, EC", "U", None, "fallback"),
    ("Ecuador", "", None, "fallback"),
    ("", None, None, "missing"),
    (None, None, None, "missing"),
]


def test_resolve_location(spark, gazetteer):
    df = one_col(spark, [c[0] for c in PLACE_CASES])
    out = G.resolve_location(df, F.col("v"), gazetteer)
    got = [tuple(r) for r in out.orderBy("i").select("ciudad", "provincia", "match_kind").collect()]
    assert got == [c[1:] for c in PLACE_CASES]


def test_gazetteer_order(gazetteer):
    rows = {r.clave: (r.canton, r.provincia, r.tier) for r in gazetteer.collect()}
    assert rows["bolivar"] == ("Bolivar", "Carchi", 1)
    assert rows["pichincha"] == ("Quito", "Pichincha", 2)
    assert rows["sangolquí"] == ("Rumiñahui", "Pichincha", 3)
    assert sorted(r.g_ord for r in gazetteer.collect()) == list(range(1, len(rows) + 1))


def test_skill_tagging(spark):
    df = one_col(spark, ["excelente manejo de javascript", "trabajo en equipo y liderazgo", "", None])
    df = df.withColumn("t", F.lower("v"))
    hard = ["java", "javascript", "r", "excel", "sql"]
    assert run(df, TG.tag_skills("t", hard)) == ["java | javascript | r | excel", "r", None, None]
    assert run(df, TG.tag_skills("t", hard, whole_word=True))[0] == "javascript"
    soft = ["liderazgo", "trabajo en equipo"]
    assert run(df, TG.tag_skills("t", soft))[1] == "liderazgo | trabajo en equipo"


def test_match_careers(spark):
    careers = [
        TG.Career("Agronomía", 0, ("agrónomo", "ingeniero agrónomo", "riego")),
        TG.Career("Derecho", 1, ("abogado", "jurídico")),
        TG.Career("Contabilidad y Auditoría", 2, (" contador", "auditor", "tributación")),
    ]
    df = spark.createDataFrame(
        [
            (0, "Ingeniero Agrónomo", None),
            (1, "Abogado", None),
            (2, "Auditor, tributación", "Finanzas"),
            (3, "Auditoría y tributación", None),
            (4, "", "Derecho"),
            (5, "el contador y auditor", None),
        ],
        "i int, title string, searched string",
    ).withColumn("t", TG.career_text(F.col("title"), F.lit(None).cast("string")))
    got = run(df, TG.match_careers("t", F.col("searched"), careers))
    assert got == [
        "Agronomía",
        None,
        "Finanzas | Contabilidad y Auditoría",
        None,
        "Derecho",
        "Contabilidad y Auditoría",
    ]


def unified_rows(spark):
    rows = [
        (1, "computrabajo", "CompuTrabajo", "Ingeniero Agrónomo", "Acme S.A.", "Hace 7 días"),
        (2, "linkedin", "LinkedIn", "Ingeniero Agrónomo", "Acme S.A.", "2026-06-23T20:41:54"),
        (3, "jooble", "Jooble", "Ingeniero Agrónomo", "ACME SA", "Hace 2 meses"),
        (4, "encuentra_empleo", "EncuentraEmpleo", "ABOGADO (PC)", "MUNICIPIO NORTE", "2026-06-30"),
        (5, "encuentra_empleo", "EncuentraEmpleo", "TESORERO", "MUNICIPIO SUR", "2026-06-30"),
        (6, "jobspy", "JobSpy (indeed)", "Enfermera", "Clínica Uno", "2026-06-16"),
        (7, "multitrabajos", "Multitrabajos", "Enfermera", "Clínica Uno", "05-06-2026"),
    ]
    return spark.createDataFrame(
        [(r[0], r[1], r[3], r[4], r[5], f"{r[1]}_batch_20260630_0000.json", r[0]) for r in rows],
        "record_id long, portal string, title string, organization string, date_posted string, batch_file string, row_ord long",
    ), {r[0]: r[2] for r in rows}


def _with_labels(spark, df, labels):
    # The portal mapping labels jobspy rows by their site; the test rows carry it in ``source``.
    return df.withColumn("source", F.lit("indeed"))


def test_dedup_levels(spark):
    raw, _ = unified_rows(spark)
    raw = _with_labels(spark, raw, None)
    for c in ("locations_derived",):
        raw = raw.withColumn(c, F.lit(None).cast("array<string>"))
    keyed = keyed_union(_pad_raw(raw), AS_OF)
    exact, final = deduplicate(keyed)
    assert sorted(r.record_id for r in exact.collect()) == [1, 3, 4, 5, 6, 7]
    assert sorted(r.record_id for r in final.collect()) == [3, 4, 5, 7]
    _, legacy = deduplicate(keyed, CleanOptions(legacy_key=True))
    assert sorted(r.record_id for r in legacy.collect()) == [1, 3, 4, 7]
    again = deduplicate(final.drop("match_key"))[1]
    assert sorted(r.record_id for r in again.collect()) == [3, 4, 5, 7]


RAW_TEXT = (
    "url", "carrera_origen", "termino_busqueda", "id", "location", "ai_core_responsibilities", "ai_requirements_summary",
    "ai_work_arrangement", "ai_experience_level", "description_snippet", "job_type", "modalidad", "salary", "codigo_puesto",
)


def _pad_raw(df):
    for c in RAW_TEXT:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ("ai_salary_min_value", "ai_salary_max_value", "salary_min", "salary_max"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    for c in ("lats_derived", "lngs_derived"):
        df = df.withColumn(c, F.lit(None).cast("array<double>"))
    for c in ("ai_key_skills", "employment_type"):
        df = df.withColumn(c, F.lit(None).cast("array<string>"))
    return df.withColumn("is_remote", F.lit(None).cast("boolean"))
