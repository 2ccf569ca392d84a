"""Mapping each portal's raw records onto one unified posting schema.

Each portal names its fields differently. The mapping below states, per
portal, how every unified column is computed. ``union_sources`` applies all
of them in a single projection over the raw records (one ``CASE`` per column
keyed on the portal), so the record table is scanned once rather than once
per portal. The mapping is written as SQL expressions, parsed once by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.parse import PLAIN_NUMBER
from jobtide.functions.text import sql_literal

UNIFIED_COLUMNS = (
    ("fuente", "string"),
    ("titulo_puesto", "string"),
    ("empresa", "string"),
    ("ubicacion_raw", "string"),
    ("fecha_publicacion_raw", "string"),
    ("url_oferta", "string"),
    ("descripcion_raw", "string"),
    ("salario_min", "double"),
    ("salario_max", "double"),
    ("modalidad_raw", "string"),
    ("experiencia_raw", "string"),
    ("habilidades_ia", "string"),
    ("tipo_empleo", "string"),
    ("lat", "double"),
    ("lng", "double"),
    ("carrera_origen", "string"),
    ("termino_busqueda", "string"),
    ("id_fuente", "string"),
    ("archivo_origen", "string"),
)

# Portal labels in the unified table, by routed portal.
PORTAL_LABELS = {
    "linkedin": "LinkedIn",
    "computrabajo": "CompuTrabajo",
    "multitrabajos": "Multitrabajos",
    "jooble": "Jooble",
    "encuentra_empleo": "EncuentraEmpleo",
    "coresignal": "Coresignal",
}


def _common() -> dict[str, str]:
    return {
        "titulo_puesto": "title",
        "empresa": "organization",
        "fecha_publicacion_raw": "date_posted",
        "url_oferta": "url",
        "carrera_origen": "carrera_origen",
        "termino_busqueda": "termino_busqueda",
        "archivo_origen": "batch_file",
    }


REMOTE_FLAG = "CASE WHEN is_remote THEN 'Remoto' END"


def _no_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _plain_number(c: str) -> str:
    return f"CASE WHEN trim({c}) RLIKE {sql_literal(PLAIN_NUMBER)} THEN try_cast(trim({c}) AS DOUBLE) END"


def _joined(c: str, sep: str) -> str:
    return f"CASE WHEN size({c}) > 0 THEN array_join({c}, {sql_literal(sep)}) END"


def _jobspy_mapping() -> dict[str, str]:
    return {
        **_common(),
        "fuente": "concat('JobSpy (', coalesce(source, 'indeed'), ')')",
        "ubicacion_raw": "location",
        "descripcion_raw": "description_snippet",
        "salario_min": _no_nan("salary_min"),
        "salario_max": _no_nan("salary_max"),
        "modalidad_raw": REMOTE_FLAG,
        "tipo_empleo": "job_type",
    }


def portal_mappings() -> dict[str, dict[str, str]]:
    """Per routed portal, the SQL expression of each unified column; absent columns are null."""
    return {
        "linkedin": {
            **_common(),
            "fuente": "'LinkedIn'",
            "ubicacion_raw": "get(locations_derived, 0)",
            "descripcion_raw": "concat(coalesce(ai_core_responsibilities, ''), ' ', coalesce(ai_requirements_summary, ''))",
            "salario_min": "ai_salary_min_value",
            "salario_max": "ai_salary_max_value",
            "modalidad_raw": "ai_work_arrangement",
            "experiencia_raw": "ai_experience_level",
            "habilidades_ia": _joined("ai_key_skills", " | "),
            "tipo_empleo": _joined("employment_type", ", "),
            "lat": "get(lats_derived, 0)",
            "lng": "get(lngs_derived, 0)",
            "id_fuente": "id",
        },
        "jobspy": _jobspy_mapping(),
        "jobspy_linkedin": _jobspy_mapping(),
        "computrabajo": {
            **_common(),
            "fuente": "'CompuTrabajo'",
            "ubicacion_raw": "location",
            "descripcion_raw": "description_snippet",
        },
        "multitrabajos": {
            **_common(),
            "fuente": "'Multitrabajos'",
            "ubicacion_raw": "location",
            "descripcion_raw": "description_snippet",
            "modalidad_raw": "modalidad",
            "tipo_empleo": "job_type",
            "id_fuente": "id",
        },
        "jooble": {
            **_common(),
            "fuente": "'Jooble'",
            "ubicacion_raw": "location",
            "descripcion_raw": "description_snippet",
            "modalidad_raw": REMOTE_FLAG,
            "tipo_empleo": "job_type",
            "id_fuente": "id",
        },
        "encuentra_empleo": {
            **_common(),
            "fuente": "'EncuentraEmpleo'",
            "ubicacion_raw": "location",
            "salario_min": _plain_number("salary"),
            "salario_max": _plain_number("salary"),
            "modalidad_raw": "'Presencial'",
            "tipo_empleo": "'Contrato público'",
            "id_fuente": "codigo_puesto",
        },
        "coresignal": {
            **_common(),
            "fuente": "'Coresignal'",
            "ubicacion_raw": "location",
            "descripcion_raw": "description_snippet",
            "tipo_empleo": "job_type",
            "id_fuente": "id",
        },
    }


def _unified_select(portals) -> list[str]:
    maps = portal_mappings()
    cols = ["record_id", "portal AS source_key", "row_ord"]
    for name, dtype in UNIFIED_COLUMNS:
        arms = [
            f"WHEN {sql_literal(p)} THEN CAST({maps[p][name]} AS {dtype.upper()})" for p in portals if name in maps[p]
        ]
        expr = f"CASE portal {' '.join(arms)} END" if arms else "NULL"
        cols.append(f"CAST({expr} AS {dtype.upper()}) AS {name}")
    return cols


def standardize(latest: DataFrame, portals, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map records of the given routed portals (a ``portal`` column) to the unified schema.

    ``keep`` names further columns of the records to return.
    """
    portals = tuple(portals)
    return latest.where(F.col("portal").isin(*portals)).selectExpr(*_unified_select(portals), *keep)


def union_sources(latest: DataFrame) -> DataFrame:
    """All portals' records in the unified schema, one row per record of a known portal.

    No deduplication happens here: exact copies stay. ``source_key`` (routed
    portal) and ``row_ord`` are kept for the deterministic "first wins" rules
    of the dedup steps.
    """
    return standardize(latest, tuple(portal_mappings()))
