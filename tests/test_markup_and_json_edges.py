"""Odd but valid responses: stray array elements, repeated names, character references, nested markup.

All bodies are made up for these tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from jobtide.operators import extract_html as H
from jobtide.operators import extract_json as J
from jobtide.operators.reports import whole_percent

PAYLOAD = (
    "payload_id bigint, source string, kind string, batch_ts timestamp, url string, body string, career string, "
    "career_ord int, term string, term_ord int, page int, parent_key string"
)


def payloads(spark, source, *bodies, kind="listing"):
    rows = [(i, source, kind, datetime(2026, 1, 1), "u", b, "c", 1, "t", 1, 1, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAYLOAD)


@pytest.mark.parametrize(
    "source, wrap, parse, key",
    [
        ("linkedin", "[%s]", J.parse_linkedin, "id"),
        ("multitrabajos", '{"content": [%s]}', J.parse_multitrabajos, "id"),
        ("jooble", '{"jobs": [%s]}', J.parse_jooble, "id"),
        ("jobspy", "[%s]", lambda p: J.parse_scraper_rows(p, "jobspy"), "url"),
    ],
)
def test_one_odd_element_leaves_the_others(spark, source, wrap, parse, key):
    name = "job_url" if key == "url" else "id"
    items = f'{{"{name}": "a"}}, 5, null, {{"{name}": "x", "{name}": "b"}}, {{"{name}": "c"}}'
    got = parse(payloads(spark, source, wrap % items, wrap % items + " x")).orderBy("payload_id", "pos").collect()
    assert [(r.payload_id, r.pos, r[key]) for r in got] == [(0, 0, "a"), (0, 1, None), (0, 2, None), (0, 3, "b"), (0, 4, "c")]


def test_whole_text_is_json(spark):
    good = ["[1]", " {\"a\": 1, \"a\": 2} \n", "5", '"t"', "null", "[]"]
    bad = ["[1] x", "[1],[2]", "1], [2", "1]},{\"v\":[2", "{}}", "1, 2", "", " ", "[1", '{"a"}', "nope", "['a']", "{'jobs':[]}", '["a\nb"]', "[NaN]", "[01]", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r.t: r.ok for r in df.select("t", J.is_json(F.col("t")).alias("ok")).collect()}
    assert got == {**dict.fromkeys(good, True), **dict.fromkeys(bad, False)}


def test_quarantine_of_blank_and_trailing_text(spark):
    got = J.classify_payloads(payloads(spark, "linkedin", "\n", "[1] x", '[{"a": 1, "a": 2}]')).orderBy("payload_id")
    assert [r.reason for r in got.collect()] == ["empty", "invalid_json", None]


def test_character_references(spark):
    cases = {
        "Dise&ntilde;ador &eacute;lite": "Diseñador élite",
        "&#243;&#xF3;&#x1F600;&#150;": "óó😀–",
        "&amp;lt; &lt;b&gt; & &unknown; R&D;": "&lt; <b> & &unknown; R&D;",
        "&#0;&#999999999;&#55296;": "�" * 3,
        "": "",
        "plain": "plain",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.d for r in df.select("t", H.decode_entities(F.col("t")).alias("d")).collect()} == cases


def test_nested_salary(spark):
    card = '<article class="box_offer"><h2><a href="/x">Analista</a></h2><div class="tag"><div>$ 500</div> mes</div><div>no</div></article>'
    assert [r.salary for r in H.listing_cards(payloads(spark, "computrabajo", card)).collect()] == ["$ 500 mes"]


def test_cells_are_trimmed_of_line_breaks(spark):
    row = '<tr data-ri="%d"><td>%s</td><td>\n %s</td></tr>'
    body = "<table>" + row % (0, "\n Ministerio\n", "0 vacantes") + row % (1, "\n", "3") + row % (2, "Registro", "3") + "</table>"
    inst = H.institutions(payloads(spark, "encuentra_empleo", body))
    assert [r.name for r in inst.orderBy("row_index").collect()] == ["Ministerio", "Registro"]
    assert [r.name for r in H.active_institutions(inst).collect()] == ["Registro"]


def test_percentages_round_on_the_exact_ratio(spark):
    rows = [(134_999_999_999, 10**12), (135, 1000), (145, 1000), (1, 0), (0, 5), (7, 7), (2, 3)]
    df = spark.createDataFrame(rows, "p bigint, t bigint")
    got = df.select(whole_percent(F.col("p"), F.col("t")).cast("int"), whole_percent(F.col("p"), F.col("t"), 1)).collect()
    assert [tuple(r) for r in got] == [(13, 13.5), (14, 13.5), (14, 14.5), (None, None), (0, 0.0), (100, 100.0), (67, 66.7)]
