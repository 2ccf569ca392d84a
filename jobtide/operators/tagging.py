"""Dictionary tagging: skills found in descriptions and related degree programmes.

The skill catalog and the career taxonomy are dictionaries that people keep, so they are small
beside the postings. Each is one constant array of the plan, and tagging is a narrow projection
with no join or shuffle, the same for any size of the dictionary. Regular expressions run
only on texts that hold the term anyway.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.constants import bound, constant

WORD_CHAR = r"[\p{L}\p{M}\p{Nd}\p{Pc}]"


def catalog_dimensions(skills: DataFrame, terms: DataFrame) -> DataFrame:
    """Ordered, lower-cased and trimmed skill and term dimensions.

    Skills become ``dim = skill_<kind>``; terms become ``dim = term`` named by
    their career with ``ord = career_ord * 1000 + term_ord``. Blank values are
    dropped; duplicates are kept.
    """
    s = skills.select(
        F.concat(F.lit("skill_"), F.col("kind")).alias("dim"),
        F.col("kind").alias("name"),
        F.lower(F.trim("skill")).alias("value"),
        F.col("ord").cast("int").alias("ord"),
    )
    t = terms.select(
        F.lit("term").alias("dim"),
        F.col("career").alias("name"),
        F.lower(F.trim("term")).alias("value"),
        (F.col("career_ord") * 1000 + F.col("term_ord")).cast("int").alias("ord"),
    )
    return s.unionByName(t).where(F.col("value") != "")


def skill_lists(skills: DataFrame) -> dict[str, list[str]]:
    """All catalog skills by kind, lower-cased and trimmed, in catalog order (one small collect)."""
    rows = skills.select("kind", F.lower(F.trim("skill")).alias("s"), "ord").collect()
    out: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.kind, r.ord)):
        if r.s:
            out.setdefault(r.kind, []).append(r.s)
    return out


def whole_word_pattern(term: str) -> str:
    """A Java regex for ``term`` bounded like ``\\b`` on both ends, with Unicode word characters.

    The literal comes first and the check on the character before it is a
    look-behind over the literal, so the regex engine can scan for the
    literal with its fast substring search instead of trying every position.
    """
    is_word = is_word_char
    lit = r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"
    before = f"(?<!{WORD_CHAR}{lit})" if is_word(term[0]) else f"(?<={WORD_CHAR}{lit})"
    after = f"(?!{WORD_CHAR})" if is_word(term[-1]) else f"(?={WORD_CHAR})"
    return lit + before + after


def tag_skills(text_col: str, skills: list[str], whole_word: bool = False) -> Column:
    """Catalog skills occurring in the lower-cased text column ``text_col``, joined by ``' | '``; null when none.

    By default a skill counts when it is a plain substring, so ``r`` matches
    almost any text; ``whole_word`` requires word boundaries instead.
    """
    text = F.col(text_col)
    if not whole_word:
        found = F.filter(constant(skills, "array<string>"), lambda skill: F.contains(text, skill))
    else:
        entries = constant([{"skill": s, "pattern": whole_word_pattern(s)} for s in skills], "array<struct<skill:string,pattern:string>>")
        found = F.filter(entries, lambda e: F.contains(text, e["skill"]) & F.rlike(text, e["pattern"]))["skill"]
    return F.nullif(F.array_join(found, " | "), F.lit(""))


def hard_skills(supplied: Column, text_col: str, skills: list[str], whole_word: bool = False) -> Column:
    """Supplied skills (already joined) when not empty, else the catalog hard skills found in the text."""
    return F.when(supplied.isNotNull() & (supplied != ""), supplied).otherwise(tag_skills(text_col, skills, whole_word))


@dataclass(frozen=True)
class Career:
    name: str
    ord: int
    terms: tuple[str, ...]


def career_taxonomy(terms: DataFrame) -> list[Career]:
    """Careers in catalog order, each with its lower-cased (untrimmed) terms; blank terms are skipped."""
    rows = terms.select("career", "career_ord", "term", "term_ord").collect()
    by_career: dict[tuple[int, str], list[tuple[int, str]]] = {}
    for r in rows:
        if r.term is None or not r.term.strip():
            continue
        by_career.setdefault((r.career_ord, r.career), []).append((r.term_ord, r.term.lower()))
    return [
        Career(name, ord_, tuple(dict.fromkeys(t for _, t in sorted(ts))))
        for (ord_, name), ts in sorted(by_career.items())
    ]


WORD_RUN = r"[\p{L}\p{M}\p{Nd}\p{Pc}]+"
NON_WORD_RUN = r"[^\p{L}\p{M}\p{Nd}\p{Pc}]+"


def is_word_char(ch: str) -> bool:
    """Letters, marks, decimal digits and connector punctuation, as in the token split."""
    cat = unicodedata.category(ch)
    return cat[0] in "LM" or cat in ("Nd", "Pc")


def _first_word_run(term: str) -> str | None:
    run = []
    for ch in term:
        if is_word_char(ch):
            run.append(ch)
        elif run:
            break
    return "".join(run) or None


_TERM = "array<struct<ord:int,career:string,first:string,term:string,pattern:string>>"


def _term_entry(career: Career, term: str) -> dict:
    """A term, its first word, and a pattern for it unless the term is that word alone."""
    first = _first_word_run(term)
    return {"ord": career.ord, "career": career.name, "first": first, "term": term, "pattern": None if first == term else whole_word_pattern(term)}


def match_careers(text_col: str, searched: Column, careers: list[Career], min_hits: int = 2) -> Column:
    """Related careers: the searched career first, then every career with ``min_hits`` distinct term hits.

    ``text_col`` names a column holding the lower-cased title and description.
    Careers follow catalog order, repeats are removed, and the list is joined
    with ``' | '``; an empty result is null.

    The text is split into words once. A term whose first word is not among them is
    passed over; one word alone hits by being there; a longer term is looked for in the text.
    """
    text = F.col(text_col)
    terms = [_term_entry(c, t) for c in careers for t in c.terms]
    firsts = constant(sorted({t["first"] for t in terms if t["first"]}), "array<string>")
    words = F.array_intersect(F.split(text, NON_WORD_RUN), firsts)

    def hits(words: Column) -> Column:
        begun = lambda t: t["first"].isNull() | F.array_contains(words, t["first"])
        whole = lambda t: t["pattern"].isNull() | (F.contains(text, t["term"]) & F.rlike(text, t["pattern"]))
        return F.filter(constant(terms, _TERM), lambda t: begun(t) & whole(t))

    def related(found: Column) -> Column:
        each = F.array_sort(F.array_distinct(F.transform(found, lambda t: F.struct(t["ord"].alias("ord"), t["career"].alias("career")))))
        same = lambda c: F.filter(found, lambda t: (t["ord"] == c["ord"]) & (t["career"] == c["career"]))
        return F.filter(each, lambda c: F.size(same(c)) >= min_hits)["career"]

    matched = bound(bound(words, hits), related)
    origin = F.when(searched.isNotNull() & (searched != ""), searched)
    every = F.array_distinct(F.array_compact(F.concat(F.array(origin), matched)))
    return F.when(F.size(every) > 0, F.array_join(every, " | "))


def career_text(title: Column, desc: Column) -> Column:
    """Lower-cased title and description joined by a space, nulls as empty."""
    return F.lower(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(desc, F.lit(""))))
