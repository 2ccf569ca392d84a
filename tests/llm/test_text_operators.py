"""The text operators against plain-Python versions on small made-up rows, odd ones included."""

import base64
import collections
import gzip
import hashlib
import os
import pickle
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest

from jobtide.llm import benchmark_leaks, licences, line_runs, near_duplicates, neighbours, private_data, token_ids, toxicity, url_filter, warc
from jobtide.llm.store import components

SCHEMA = "doc_id long, text string, digest string, n_chars long"


def frame(spark, texts, start=0):
    return spark.createDataFrame([(start + i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)


def words(rng, n, pool=400):
    return " ".join(f"w{rng.randrange(pool)}" for _ in range(n))


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}


def near_copies(rng):
    texts = [None, "", " \n", "one two", "One  two", "x" * 50_000]
    for _ in range(12):
        base = words(rng, 80).split()
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(80)] = "changed"
            texts.append(" ".join(copy))
    return texts


def test_near_duplicate_groups_equal_all_pairs(spark):
    texts = near_copies(random.Random(1))
    sets = [shingles(t) for t in texts]
    root, before = list(range(len(texts))), None
    while root != before:  # the smallest id spreads over every chain of links
        before = list(root)
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = min(root[a], root[b])
    got = {r[0]: r[1:] for r in near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert len(set(root)) < len(texts)


def test_short_texts_at_the_limit_are_compared_whatever_their_estimate():
    # Pairs of seven shingles that share six: a similarity of exactly 0.75.
    texts = [f"{' '.join(f'p{i}w{k}' for k in range(10))} {end}" for i in range(3000) for end in ("a", "b")]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(6000), pa.int64()), "text": pa.array([t.encode() for t in texts], pa.binary())})
    signed, parity = (pa.Table.from_batches(step(iter([batch]))).combine_chunks() for step in (near_duplicates._signed, near_duplicates._parity))
    doc = pa.array(np.arange(6000))
    rows = {"bucket": pa.array(np.arange(6000) // 2), "doc_id": doc, "component": doc, "n_shingles": signed["n_shingles"].chunk(0), "bits": signed["bits"].chunk(0), "parity": parity["parity"].chunk(0)}
    found = near_duplicates._best_partners(1)(iter([pa.RecordBatch.from_pydict(rows)]))
    assert sum(b.num_rows for b in found) == 3000


def test_near_duplicates_of_nothing_and_without_ids(spark):
    assert near_duplicates.near_duplicate_groups(frame(spark, []).where("false")).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (5, "a b c d e f")], "doc_id long, text string")
    assert sorted(r[0] or 0 for r in near_duplicates.without_near_duplicates(rows).collect()) == [0, 3, 3]


def test_components_join_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def repeated(docs, least):
    """Lines of later copies of any run with so many words, by trying all runs."""
    first, cut = set(), set()
    for doc_id, text in docs:
        lines = [(i, x.strip(" \t\r")) for i, x in enumerate((text or "").split("\n")) if x.split()]
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(x for _, x in lines[i:j])
                if run in first and sum(len(x.split()) for x in run) >= least:
                    cut.update((doc_id, p) for p, _ in lines[i:j])
                first.add(run)
    return cut


@pytest.mark.parametrize("kinds", [5, 40])
def test_repeated_line_runs_equal_all_runs(spark, kinds):
    rng = random.Random(kinds)
    pool = [" ".join(rng.choice("ab") for _ in range(rng.randint(1, 5))) for _ in range(kinds)] + ["", " "]
    texts = [None, ""] + ["\n".join(rng.choice(pool) for _ in range(rng.randint(0, 14))) for _ in range(25)]
    got = {tuple(r) for r in line_runs.repeated_lines(frame(spark, texts), 9).collect()}
    assert got == repeated(list(enumerate(texts)), 9)


def test_copies_lose_their_lines_and_clean_documents_stay(spark):
    passage = words(random.Random(2), 60)
    texts = ["own\n" + passage, "other\n" + passage + "\n\nend", passage, None, "", "short\nshort"]
    got = {r["doc_id"]: r for r in line_runs.without_repeated_lines(frame(spark, texts)).collect()}
    assert {k: r["text"] for k, r in got.items()} == {0: texts[0], 1: "other\n\nend", 3: None, 4: "", 5: "short\nshort"}
    assert got[1]["n_chars"] == len("other\n\nend") and got[1]["digest"] == "clash"


def test_benchmark_items_are_found_in_long_texts(spark, monkeypatch):
    rng = random.Random(4)
    items = [words(rng, n, 5000) for n in (8, 20, 45, 90)]
    long = words(rng, 4000, 5000)
    texts = [long + " " + items[0] + " " + long, items[1], items[2].upper() + " " + long, " ".join(items[3].split()[:40]), None, "", long]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.benchmark_leaks(frame(spark, texts), benchmark).collect()}
    assert got == {(0, 0), (1, 1), (2, 2)}
    monkeypatch.setattr(benchmark_leaks, "INDEX_BYTES", 4_000)  # several passes find the same
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.benchmark_leaks(frame(spark, texts), benchmark).collect()} == got
    assert benchmark_leaks.benchmark_leaks(frame(spark, texts), benchmark.where("false")).count() == 0
    assert benchmark_leaks.without_benchmark_leaks(frame(spark, texts), benchmark).count() == 4


def test_ids_equal_those_of_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_ids.VOCABULARY_FILE))
    rng = random.Random(5)
    parts = ["a", "b", "aa", "th", "e", "'s", "ing", "é", "e\u0301", "İ", "Σ", "日", "1", "²", " ", "\n", "!", "..", "<|endoftext|>", "\x1c", "\u0558", "ǅ", "😀"]
    texts = [None, "", " ", "ab" * 5000] + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 20))) for _ in range(500)]
    for row in token_ids.with_token_text(frame(spark, texts), token_ids.read_vocabulary()).collect():
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert (row["ids"], row["text"]) == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def private(text):
    """Base spans by the plain patterns."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else False}
            good |= {"card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}
            if good[kind]:
                yield kind, m.start(), m.end()


def test_base_spans_equal_the_plain_patterns(spark):
    rng = random.Random(6)
    # Made-up addresses and the usual test card number.
    parts = ["a", "@", ".", "-", "_", " ", "1", "23", "+", "(", ")", "é", "😀", "4111111111111111"]
    texts = [None, "", "a@b.c_d@e.f", "00255.1.2.3 256.1.1.1", "+1 (377) 555-0271. +12-", "x@y.z " * 300]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(600)]
    for row in private_data.private_spans(frame(spark, texts)).collect():
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["base"]] == list(private(texts[row["doc_id"]]))


def test_secrets_are_told_from_identifiers(spark):
    rng = random.Random(12)
    # Made-up keys, hashes and page names.
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    texts = [f'some prose token = "{key(40)}" and more' for _ in range(30)] + [f"fixed in commit {key(40)} last week" for _ in range(30)]
    texts += [f"see pages/long-name-of-article-{i} there" for i in range(30)] + [f"API_KEY: ghp_{key(36)}", "password=correcthorsebattery", None]
    spans = {r["doc_id"]: r["spans"] for r in private_data.private_spans(frame(spark, texts)).collect()}
    secrets = {i for i, found in spans.items() for s in found if s["kind"] == "secret"}
    assert secrets == {*range(30), 90}
    first = next(s for s in spans[0] if s["kind"] == "secret")
    assert texts[0][first["start"] : first["end"]] == texts[0].split('"')[1] and not first["base"]


def test_very_long_runs_take_linear_time(spark):
    texts = ["a" * 200_000 + "1", "a1" * 100_000, "1" * 200_000, "a" * 200_000 + "@", "+" * 100_000, "1." * 20_000]
    assert private_data.private_spans(frame(spark, texts)).count() == 6


def test_archives_give_payloads_back(spark, tmp_path):
    pages = ["<p>é</p>", None, "", "<p>é</p>", "WARC/1.1\r\n\r\n" * 900, "x" * 50_000, "\r\n\r\nWARC/1.0\r\n", "z"]
    rows = spark.createDataFrame([(i, "http://a.example/\n" if i % 2 else None, p) for i, p in enumerate(pages)], "id long, uri string, payload string")
    warc.write_archives(rows, str(tmp_path / "archives"))
    got = {int(r["record_id"].rpartition(":")[2]): r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    newest = {(p or "").encode(): i for i, p in enumerate(pages)}
    assert set(got) == set(range(len(pages)))
    for i, page in enumerate(pages):
        data = (page or "").encode()
        assert got[i]["complete"] and got[i]["digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i]["refers_to"] == (None if newest[data] == i else f"urn:page:{newest[data]}")
        if newest[data] == i:
            assert bytes(got[i]["payload"]) == data


def test_archives_keep_repeated_pages_and_pages_without_id(spark, tmp_path):
    long = "".join(f"<p>{i}</p>" for i in range(3000))
    pages = [(1, long), (1, long), (1, "other" + long), (2, long), (None, long), (None, "alone"), (None, "alone"), (3, "")]
    spark.createDataFrame([(i, None, p) for i, p in pages], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    rows = warc.archived_pages(spark, str(tmp_path)).collect()
    digest = lambda p: base64.b32encode(hashlib.sha1(p.encode()).digest()).decode()
    got = collections.Counter((r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in rows)
    assert got == collections.Counter((i, len(p), digest(p)) for i, p in pages)
    assert all(r["complete"] for r in rows)
    assert collections.Counter(r["record_type"] for r in rows) == {"response": 4, "revisit": 4}
    assert {r["refers_to"] for r in rows if r["page_id"] == 1 and r["record_type"] == "revisit"} == {2}


def test_payloads_are_not_shuffled_when_archives_are_read(spark, tmp_path, capsys):
    rows = spark.createDataFrame([(i, None, f"{i}" * 9000) for i in range(40)], "id long, uri string, payload string")
    warc.write_archives(rows, str(tmp_path / "archives"))
    records = warc.read_archives(spark, str(tmp_path / "archives"))
    records.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert records.where("complete").count() == 40


def test_segments_apart_and_repeated_or_missing_ids(spark, tmp_path):
    # Made-up archives: the segments of "a" lie in two files, "b" comes twice, "c" lacks a segment, two records have no id.
    def record(block, **headers):
        lines = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in headers.items())
        return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"

    top = "HTTP/1.1 200 OK\r\n\r\n"
    last = {"WARC_Type": "continuation", "WARC_Segment_Number": 2}
    files = [
        record(top + "one ", WARC_Type="response", WARC_Record_ID="<a>", Page_ID=1, WARC_Segment_Number=1) + record(top + "b", WARC_Record_ID="<b>"),
        record("two", WARC_Record_ID="<a:2>", WARC_Segment_Origin_ID="<a>", WARC_Segment_Total_Length=len(top) + 7, **last) + record(top + "b", WARC_Record_ID="<b>"),
        record("rest", WARC_Record_ID="<c:2>", WARC_Segment_Origin_ID="<c>", WARC_Segment_Total_Length=9, **last) + record(top + "x") + record(top + "x"),
    ]
    for k, text in enumerate(files):
        (tmp_path / f"{k}.gz").write_bytes(gzip.compress(text.encode()))
    got = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert {k: r["complete"] for k, r in got.items()} == {"a": True, "b": False, "c": False, None: False}
    assert (got["a"]["payload"], got["a"]["type"], got["a"]["page_id"]) == (b"one two", "response", "1")
    assert got["c"]["type"] is None


def test_nearest_vectors_have_good_recall(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = collections.defaultdict(set)
    for r in neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect():
        found[r["query_id"]].add(r["vec_id"])
        assert abs(r["score"] - np.linalg.norm(x[r["query_id"]] - x[r["vec_id"]])) < 1e-9
    right = 0
    for q in range(0, 1500, 50):
        distance = np.linalg.norm(x - x[q], axis=1)
        distance[q] = np.inf
        right += len(found[q] & set(np.argsort(distance)[:10].tolist()))
    assert right >= 0.9 * 300 and set(found) == set(range(0, 1500, 50))


def test_smallest_ids_of_many_equal_vectors(spark):
    rng = np.random.default_rng(11)
    x = rng.standard_normal((2000, 24))
    x[rng.permutation(2000)[:1000]] = x[0]
    equal = np.flatnonzero((x == x[0]).all(axis=1)).tolist()
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>").repartition(4, "vec_id")
    asked = [equal[0], equal[5], equal[500], equal[-1]]
    found = collections.defaultdict(list)
    for r in neighbours.nearest_vectors(vectors, vectors.where(vectors.vec_id.isin(asked))).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert found == {q: [i for i in equal if i != q][:10] for q in asked}


def test_url_rules_and_models(spark):
    urls = ["https://A.net/x", "http://b.example.net/en/1?q", "http://example.com/de/", "http://x.org/fr/2", "http://net", "no scheme", None, "", "http://notnet/", "x://u.ORG#/fr/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "id long, url string")
    got = {r["id"]: r for r in url_filter.judged_urls(rows).collect()}
    assert [got[i]["rule"] for i in range(len(urls))] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", *[None] * 6]
    assert [got[i]["verdict"] for i in range(4)] == ["block", "allow", "block", "allow"]
    assert (got[0]["host"], got[0]["path"], got[9]["host"], got[9]["path"], got[5]["host"]) == ("a.net", "/x", "u.org", "", "")
    assert {r["verdict"] for r in got.values()} <= {"allow", "block"}
    assert url_filter.judged_urls(rows.where("false")).count() == 0


def test_url_models_learn_from_ruled_urls(spark):
    rng = random.Random(8)
    name = lambda letters: "".join(rng.choice(letters) for _ in range(12))
    urls = [f"http://{name('abcd')}.org/fr/{name('abcd')}" for _ in range(100)] + [f"http://{name('wxyz')}.net/fr/{name('wxyz')}" for _ in range(100)]
    urls += [f"http://{name('abcd')}.info/fr/{name('abcd')}" for _ in range(40)] + [f"http://{name('wxyz')}.info/fr/{name('wxyz')}" for _ in range(40)]
    rows = url_filter.judged_urls(spark.createDataFrame(list(enumerate(urls)), "id long, url string")).where("rule is null").collect()
    assert sum((r["verdict"] == "allow") == (r["id"] < 240) for r in rows) >= 76


def test_licence_notices_by_line_and_whole_text(spark):
    texts = ["some prose here\nReleased under the MIT License.", "licensed under the apache license version 2.0", None, "", "a plain text about a license", "License" * 9000]
    found = {(r["doc_id"], r["licence"]) for r in licences.licence_notices(frame(spark, texts)).collect()}
    assert found == {(0, "MIT"), (1, "Apache-2.0")}


def test_licence_notices_across_lines_and_inside_longer_ones(spark):
    full = {name: text for name, text in licences.TEMPLATES if len(text) > 1000}
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    prose = words(random.Random(3), 300)
    texts = {
        "MIT": [" ".join(full["MIT"].split()), textwrap.fill(full["MIT"], 60), f"We wrote it. Released under the MIT License. {prose}"],
        "GPL-3.0": [gpl, f"{prose} {gpl} {prose}", f"{prose}\n{full['GPL-3.0']}"],
        "Apache-2.0": [full["Apache-2.0"] * 2],
    }
    rows = [(name, text) for name, some in texts.items() for text in some]
    found = collections.defaultdict(list)
    repeated = frame(spark, [text for _, text in rows])
    for r in licences.licence_notices(repeated.union(repeated)).collect():
        found[r["doc_id"]].append((r["dice"], r["licence"]))
    assert [max(found[i])[1] for i in range(len(rows))] == [name for name, _ in rows]
    assert all(0.9 < max(found[i])[0] <= 1 for i in range(len(rows)))


def test_notices_of_rarer_licences(spark):
    notices = {
        "ISC": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "Unlicense": "Some prose. This is free and unencumbered software released into the public domain. More prose.",
        "EPL-2.0": "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://a.example/",
    }
    found = licences.licence_notices(frame(spark, list(notices.values()))).collect()
    assert {(r["doc_id"], r["licence"]) for r in found} == set(enumerate(notices))


def test_severity_model_on_held_out_texts(spark):
    rng = random.Random(9)
    # Made-up insults.
    texts = [words(rng, 60) + (" grumblehead" * (1 + i % 3) if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    documents = frame(spark, texts)
    grades = spark.createDataFrame([(i, (1 + i % 3 // 2) if i % 4 == 0 else 0) for i in range(250)], "doc_id long, grade int")
    scored = {r["doc_id"]: r for r in toxicity.severity(documents, toxicity.fit_severity(documents, grades)).collect()}
    assert sum(scored[i]["toxic"] == (i % 4 == 0) for i in range(250, 400)) >= 145
    assert not scored[400]["toxic"] and not scored[401]["toxic"]
    nothing = toxicity.severity(documents, toxicity.fit_severity(documents, grades.where("false")))
    assert nothing.where("toxic").count() == 0


def test_severity_of_odd_texts_equals_the_plain_sum():
    rng = random.Random(21)
    # Made-up words and separators: letters with case rules of their own, digits that count as letters, rare spaces.
    parts = ["grumble", "Grumbler", "GRUM", "grumbling", "été", "ΑΣ'", "ΑΣ", "İx", "²", "１", "_", " ", "\x1c", "\x85", "\u2003", "—", "…", "7", "漢字", "e\u0301"]
    texts = [None, "", " ", *("".join(rng.choice(parts) for _ in range(rng.randrange(80))) for _ in range(300))]
    texts += ["grumble" + "".join(map(chr, range(0x2000, 0x2C00))) + "grumbler"]
    names = ["grumble", "grum-", "grumb-", "grumbl-", "grum", "été", "ας", "²", "absent"]
    weights = np.array([3.0, 0.7, 0.0, 1.1, 2.3, 0.9, 0.4, 0.6, 5.0])
    thresholds = np.array([1.0, 2.5])
    above = toxicity.SeverityModel({n: i for i, n in enumerate(names)}, weights, thresholds).above(texts)
    for text, found in zip(texts, above, strict=True):
        seen = re.findall(r"[^\W\d_]+", (text or "").lower())
        features = collections.Counter(f for w in seen for f in [w, *(w[:k] + "-" for k in (4, 5, 6) if len(w) > k)])
        score = sum(weight * min(1, 10 * features[n] / (len(seen) + 10)) for n, weight in zip(names, weights, strict=True))
        assert np.allclose(found, 1 / (1 + np.exp(thresholds - score)), rtol=1e-12)


def test_severity_model_does_not_grow_with_the_words_it_reads():
    model = toxicity.SeverityModel({"grumble": 0}, np.array([3.0]), np.array([1.0]))
    before = len(pickle.dumps(model))
    model.above(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600))
    assert len(pickle.dumps(model)) == before


def test_repeated_lines_are_cut_whatever_other_columns_are_called(spark):
    passage = words(random.Random(3), 60)
    rows = [(i, f"own {i}\n{passage}", "c", 5, "l", "r", 2) for i in range(3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, cut string, cut_id int, left_text string, row string, left int")
    got = sorted(tuple(r) for r in line_runs.without_repeated_lines(frame).collect())
    assert got == [rows[0], *((i, f"own {i}", *rows[i][2:]) for i in (1, 2))]


def test_toxic_rows_go_with_or_without_an_id(spark):
    # Made-up words stand for toxic language.
    rows = [(i, f"{'vile scum' if i % 3 == 0 else 'kind people'} number {i}", "x") for i in range(300)]
    frame = spark.createDataFrame([*rows, (None, "vile scum here", "x"), (None, None, "x"), rows[1]], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    left = toxicity.without_toxic(frame, labels)
    assert left.columns == frame.columns
    assert sorted(r[0] or -1 for r in left.collect()) == sorted([-1, 1, *(i for i in range(300) if i % 3)])
