"""The filter audit against a plain walk through all orders, on small made-up rows."""

import collections
import itertools
import re

from jobtide.llm.filter_audit import FILTERS, failure_cells, filter_orders

WORDS = " ".join(f"w{i}" for i in range(60))
# Made-up texts: good, repeated, null, empty, white space only, capitals, symbols, few distinct words.
TEXTS = [WORDS, WORDS, None, "", " \t\n", WORDS.upper(), WORDS + " #", "a b " * 40, "é" * 5 + " A", WORDS + "\x0b", "$ A A", None]
LABELS = [(0, 1, 0), (1, 1, 1), (2, None, 1), (3, 0, None), (5, 1, 0), (99, 1, 1)]


def failed(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }
    return {letter for letter, fails in rules.items() if fails}


def expected(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    good, toxic = ({d for d, *marks in labels if marks[k] == 1} for k in (0, 1))
    out, fair = {}, collections.Counter()
    for order in itertools.permutations(FILTERS):
        for step, letter in enumerate(order, 1):
            for doc_id, text, source in docs:
                fails = failed(text) | ({"E"} if first[text or ""] < doc_id else set())
                row = out.setdefault((source or "", "".join(order), step), [0] * 6)
                before = bool(fails & set(order[: step - 1]))
                gone = letter in fails and not before
                row[0] += not fails & set(order[:step])
                for k, hit in enumerate((gone, letter in fails and before, fails == {letter}, gone and doc_id in good, gone and doc_id in toxic), 1):
                    row[k] += hit
                fair[source or "", letter] += gone
    return {(part, order, step): (*row, fair[part, order[step - 1]]) for (part, order, step), row in out.items()}


def test_every_step_of_every_order_equals_a_plain_walk(spark):
    docs = [(i, text, ("web", "news", None)[i % 3]) for i, text in enumerate(TEXTS)]
    rows = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, source string, digest string, mask int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_orders(failure_cells(rows, labels)).collect()}
    assert got == expected(docs, LABELS)
    assert len(got) == 3 * 120 * 5


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = spark.createDataFrame([(1, WORDS, "a"), (1, WORDS, "a"), (None, WORDS, "a"), (2, WORDS, "a")], "doc_id long, text string, source string")
    cells = failure_cells(rows, labels)
    assert {(r["mask"], r["n"]) for r in cells.collect()} == {(0, 3), (FILTERS["E"], 1)}
    assert filter_orders(failure_cells(rows.where("false"), labels)).count() == 0
