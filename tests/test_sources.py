"""Reading JSON-array batch files, including damaged ones, and the batch round trip."""

import json
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from jobtide.sources.batches import broken_files, read_raw_batch, scan_json_batches, write_raw_batch

SCHEMA = "title string, organization string, salary_min double"


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_scan_keeps_positions_and_reports_files_without_records(spark):
    folder = tempfile.mkdtemp(prefix="json-batches-")
    # Made-up batch files: two good arrays, an empty array, a truncated file,
    # an error object and an empty file.
    good = [{"title": "Analista Contable", "organization": "Grupo Ñandú", "salary_min": 900.5},
            {"title": "Contador", "organization": None}]
    _write(folder, "linkedin_batch_20260101_0900.json", json.dumps(good, ensure_ascii=False))
    _write(folder, "jooble_batch_20260102_0900.json", json.dumps([{"title": "Chef"}]))
    _write(folder, "jooble_batch_20260103_0900.json", "[]")
    _write(folder, "multitrabajos_batch_20260104_0900.json", '[{"title": "Cortado')
    _write(folder, "coresignal_batch_20260105_0900.json", '{"error": "rate limited"}')
    _write(folder, "jobspy_batch_20260106_0900.json", "")
    _write(folder, "jobspy_batch_20260107_0900.json", '[\n{"title": "Con\\nsalto"},\n7]\n')
    _write(folder, "jobspy_batch_20260108_0900.json", " \n")
    got = {tuple(r) for r in scan_json_batches(spark, folder, SCHEMA).collect()}
    assert got == {
        ("linkedin_batch_20260101_0900.json", 0, "ok", "Analista Contable", "Grupo Ñandú", 900.5),
        ("linkedin_batch_20260101_0900.json", 1, "ok", "Contador", None, None),
        ("jooble_batch_20260102_0900.json", 0, "ok", "Chef", None, None),
        ("jooble_batch_20260103_0900.json", None, "empty", None, None, None),
        ("multitrabajos_batch_20260104_0900.json", None, "broken", None, None, None),
        ("coresignal_batch_20260105_0900.json", None, "broken", None, None, None),
        ("jobspy_batch_20260106_0900.json", None, "empty", None, None, None),
        ("jobspy_batch_20260107_0900.json", 0, "ok", "Con\nsalto", None, None),
        ("jobspy_batch_20260107_0900.json", 1, "ok", None, None, None),
        ("jobspy_batch_20260108_0900.json", None, "empty", None, None, None),
    }
    broken = {r[0][:10] for r in broken_files(scan_json_batches(spark, folder, SCHEMA)).collect()}
    assert broken == {"multitraba", "coresignal"}


def test_a_folder_without_files_is_an_error(spark):
    for folder in (tempfile.mkdtemp(prefix="json-batches-"), "/no/such/folder"):
        with pytest.raises((FileNotFoundError, AnalysisException)):
            scan_json_batches(spark, folder, SCHEMA)


def test_rewriting_a_batch_replaces_only_that_batch(spark):
    root = tempfile.mkdtemp(prefix="raw-batches-")
    schema = "record_id bigint, row_ord bigint, title string"
    first = spark.createDataFrame([(1, 0, "Uno"), (2, 1, "")], schema)
    other = spark.createDataFrame([(9, 0, "Otro")], schema)
    again = spark.createDataFrame([(3, 0, "Tres")], schema)
    folder = write_raw_batch(first, root, "jooble", "20260101_0900")
    other_folder = write_raw_batch(other, root, "jooble", "20260102_0900")
    write_raw_batch(again, root, "jooble", "20260101_0900")
    assert [tuple(r) for r in read_raw_batch(spark, folder, schema).collect()] == [(3, 0, "Tres")]
    assert [tuple(r) for r in read_raw_batch(spark, other_folder, schema).collect()] == [(9, 0, "Otro")]


def test_an_empty_batch_reads_back_empty(spark):
    root = tempfile.mkdtemp(prefix="raw-batches-")
    schema = "record_id bigint, row_ord bigint, title string"
    folder = write_raw_batch(spark.createDataFrame([], schema), root, "jooble", "20260101_0900")
    back = read_raw_batch(spark, folder, schema)
    assert back.collect() == [] and back.columns == ["record_id", "row_ord", "title"]
