"""Private data in texts by weak supervision: e-mail and IP addresses, card and phone numbers, secrets.

Patterns with checks give the base spans. They also leave doubtful ones: number runs
that fail a check or lack a prefix, addresses with a written-out "at", and runs of letters and
digits that may be access keys or mere identifiers. Three labelers vote on every span: the
pattern's checks, a gazetteer of issuer digits, calling codes, host endings and key prefixes,
and cue words just before it. Expectation-maximisation over the counts of vote patterns
estimates how reliable each labeler is for each kind, without labelled data. The resulting
chances train a naive Bayes classifier on the spans' shapes and votes, which admits doubtful
spans that look like private ones. Base spans always stay; a secret is never one.

All work on texts is in SQL functions. Spans fall into a bounded number of cells (kind,
votes, digits, separators); only the counts of the cells reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.store import stored
from jobtide.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
# Possessive and anchored forms of the patterns: same matches, in linear time on any text.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
NUMBER = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WRITTEN_EMAIL = r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# A whole run of 16 or more letters, digits and marks that holds both a letter and a digit.
_KEY = "A-Za-z0-9+/_-"
KEY = rf"(?<![{_KEY}])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[{_KEY}]{{16,}}+(?!@)"
_BYTE_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
# First digits of card issuers, calling codes, endings of host names.
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))"
CALLING_CODES = r"^(?:1|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58]|593)"
HOST_ENDINGS = r"\.(?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|ec)$"
# Beginnings that services give their access keys.
KEY_PREFIXES = r"^(?:AKIA|ASIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|sk[_-]|xox[abps]-)"
SECRET_CUES = r"(?i)(?:token|secret|password|passwd|pwd|key|bearer|credentials?)[^0-9A-Za-z]{0,6}$"
#: Separate groups of digits from which a run looks random rather than like words with a number.
RANDOM_FROM = 4
CUES = r"(?i)(?:mail|contact|write|ip|server|host|card|visa|account|pay|tel|phone|call|mobile|fax|whatsapp)[^0-9A-Za-z]{0,4}$"
_CONTEXT = 16
_BLOCK = 128
#: Chance of being private from which the classifier admits a doubtful span.
ADMIT_FROM = 0.9
EM_STEPS = 50
#: Spans by which the first guess at a labeler's reliability counts.
GUESS_WEIGHT = 10


def _matches(text: Column, pattern: str, worth: Column) -> Column:
    """(start, match, before) of each match in texts ``worth`` a search, from what lies between the matches.

    Offsets count code points.
    """
    spans_type = "array<struct<start:int,match:string,before:string>>"
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    width = lambda x: F.length(x["gap"]) + F.length(x["match"])

    def placed(block: Column, start: Column) -> Column:
        return F.aggregate(
            block,
            F.struct(start.alias("at"), F.array().cast(spans_type).alias("out")),
            lambda a, x: F.struct(
                (a["at"] + width(x)).alias("at"),
                F.concat(
                    a["out"],
                    F.array(
                        F.struct(
                            (a["at"] + F.length(x["gap"])).alias("start"),
                            x["match"].alias("match"),
                            F.right(x["gap"], F.lit(_CONTEXT)).alias("before"),
                        )
                    ),
                ).alias("out"),
            ),
        )["out"]

    # A running sum copies the array it grows, so long texts are summed by blocks of matches.
    def summed(pairs: Column) -> Column:
        last = F.floor((F.size(pairs) - 1) / _BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(pairs, b * _BLOCK + 1, F.lit(_BLOCK)))
        starts = F.aggregate(
            blocks,
            F.array(F.lit(0)),
            lambda a, block: F.concat(a, F.array(F.element_at(a, -1) + F.aggregate(block, F.lit(0), lambda n, x: n + width(x)))),
        )
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), last + 1), placed))

    # A lambda's argument is worked out once, an expression as often as it stands.
    one = F.transform(F.array(pairs), lambda p: F.when(F.size(p) > 0, summed(p)).otherwise(F.array().cast(spans_type)))
    return F.when(worth, one[0]).otherwise(F.array().cast(spans_type))


def _luhn(digits: Column) -> Column:
    """Whether a short digit string has a valid check digit."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _judged(matches: Column, kind: str) -> Column:
    """Spans with their votes: passing the kind's checks, gazetteer, cue words; and their shape."""

    def span(m: Column) -> Column:
        text = m["match"]
        digits = F.regexp_replace(text, "[^0-9]", "")
        n = F.length(digits)
        passes, known = {
            "email": (text.contains("@"), text.rlike(HOST_ENDINGS)),
            "ip": (text.rlike(rf"^{_BYTE_PART}(?:\.{_BYTE_PART}){{3}}$"), ~text.rlike("^0")),
            "card": (F.when(n.between(16, 19), _luhn(digits)).otherwise(False), n.between(13, 19) & digits.rlike(ISSUERS)),
            "phone": (n.between(8, 15), digits.rlike(CALLING_CODES)),
            SECRET: (F.size(F.split(text, "[0-9]++")) > RANDOM_FROM, text.rlike(KEY_PREFIXES)),
        }[kind]
        separators = F.least(F.length(F.regexp_replace(text, "[0-9A-Za-z]", "")), F.lit(6))
        return F.struct(
            F.lit(kind).alias("kind"),
            m["start"].alias("start"),
            (m["start"] + F.length(text)).alias("end"),
            passes.alias("passes"),
            known.alias("known"),
            m["before"].rlike(SECRET_CUES if kind == SECRET else CUES).alias("cued"),
            F.least(n, F.lit(20)).alias("digits"),
            separators.alias("separators"),
        )

    return F.transform(matches, span)


def _agreed(cells: list[dict]) -> list[float]:
    """The chance that spans of each cell, all of one kind, are private, from the labelers' votes."""
    guess = 0.8, 0.2  # chance of a yes on private spans, on others
    total, prior, hit = sum(c["n"] for c in cells), 0.5, dict.fromkeys(VOTES, guess)
    for _ in range(EM_STEPS):
        chance = []
        for c in cells:
            yes, no = prior, 1 - prior
            for v in VOTES:
                yes *= hit[v][0] if c[v] else 1 - hit[v][0]
                no *= hit[v][1] if c[v] else 1 - hit[v][1]
            chance.append(yes / (yes + no))
        private = sum(p * c["n"] for p, c in zip(chance, cells, strict=True))
        prior = min(max(private / total, 0.01), 0.99)
        for v in VOTES:
            said = sum(p * c["n"] for p, c in zip(chance, cells, strict=True) if c[v])
            other = sum((1 - p) * c["n"] for p, c in zip(chance, cells, strict=True) if c[v])
            hit[v] = (
                (said + GUESS_WEIGHT * guess[0]) / (private + GUESS_WEIGHT),
                (other + GUESS_WEIGHT * guess[1]) / (total - private + GUESS_WEIGHT),
            )
    return chance


def _chances(cells: list[dict]) -> dict[tuple, float]:
    """The chance that spans of each cell are private, from votes alone and then from votes and shapes."""
    kinds = [[c for c in cells if c["kind"] == kind] for kind in (*KINDS, SECRET)]
    cells, chance = sum(kinds, []), sum((_agreed(of_kind) for of_kind in kinds if of_kind), [])
    # The span classifier: each feature's value counts by how private the spans with it are held to be.
    features = lambda c: [(f, c["kind"], c[f]) for f in (*VOTES[1:], "digits", "separators")]
    weight: dict = defaultdict(lambda: [0.5, 0.5])
    for p, c in zip(chance, cells, strict=True):
        for f in [("kind", c["kind"]), *features(c)]:
            weight[f][0] += p * c["n"]
            weight[f][1] += (1 - p) * c["n"]
    out = {}
    for c in cells:
        yes, no = weight["kind", c["kind"]]
        odds = math.log(yes / no) + sum(math.log(weight[f][0] / yes) - math.log(weight[f][1] / no) for f in features(c))
        out[tuple(c[k] for k in _CELL)] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return out


VOTES = ("passes", "known", "cued")
_CELL = ("kind", *VOTES, "digits", "separators")


def private_spans(documents: DataFrame) -> DataFrame:
    """Per document: doc_id and ``spans``, an array of (kind, start, end, base), by kind as listed
    (secrets last), then start.

    Null and empty texts have no spans. Repeated rows give repeated results. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.concat(
            _judged(_matches(F.col("text"), EMAIL, F.col("text").contains("@")), "email"),
            _judged(_matches(F.col("text"), WRITTEN_EMAIL, F.lower("text").rlike(r"[\[(]at[\])]")), "email"),
            _judged(_matches(F.col("text"), IP, F.col("text").rlike(r"[0-9]\.[0-9]")), "ip"),
            _judged(_matches(F.col("text"), NUMBER, F.col("text").rlike("[0-9]")), "card"),
            _judged(_matches(F.col("text"), PHONE, F.col("text").contains("+")), "phone"),
            _judged(_matches(F.col("text"), KEY, F.col("text").rlike(rf"[{_KEY}]{{16}}")), SECRET),
        ).alias("spans"),
    )
    found = stored(found, "spans")
    cells = found.select(F.explode("spans").alias("s")).groupBy(*(F.col(f"s.{k}") for k in _CELL)).agg(F.count("*").alias("n"))
    chances = _chances([r.asDict() for r in cells.collect()])
    is_base = lambda kind, passes: passes & (kind != SECRET)
    admitted = ["|".join(str(x).lower() for x in cell) for cell, p in chances.items() if p >= ADMIT_FROM and not is_base(*cell[:2])]
    code = lambda s: F.concat_ws("|", *(s[k].cast("string") for k in _CELL))
    base = lambda s: is_base(s["kind"], s["passes"])
    admits = (lambda s: base(s) | code(s).isin(admitted)) if admitted else base
    order = F.create_map(*(F.lit(x) for i, k in enumerate((*KINDS, SECRET)) for x in (k, i)))
    spans = F.transform(
        F.filter("spans", admits),
        lambda s: F.struct(order[s["kind"]].alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), base(s).alias("base")),
    )
    return found.select("doc_id", F.transform(F.array_sort(spans), lambda s: F.struct(s["kind"], s["start"], s["end"], s["base"])).alias("spans"))


def private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and digests of the private spans of the ``documents`` table, and whether a document has any."""
    found = private_spans(read_table(spark, base_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(text(base), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["kind"] == SECRET)).cast("long").alias("n_secret"),
        (F.size("spans") > 0).alias("private"),
    )
