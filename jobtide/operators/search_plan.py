"""The order in which a portal's searches add the most new postings.

A portal allows fewer requests than there are search terms, so the next search is always
the one that finds the most postings which no earlier one found. Postings found by the
same searches are counted together first. Spark then counts what is still unfound, for
every portal at once, and one such count settles several choices: what a search adds never
grows, so choices among the best few searches are final until one adds less than the best
of the others might.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.constants import constant
from jobtide.operators import extract_html, extract_json
from jobtide.operators.reports import materialize

#: Searches of a portal that are weighed against each other in one count; it returns at most 2 ** CANDIDATES rows a portal.
CANDIDATES = 12
SEARCHES_OF_PORTAL = "map<string, array<struct<career: string, term: string>>>"
PLAN_SCHEMA = "portal string, rank int, career string, term string, n_found long, n_added long, pct_covered double"

Search = tuple[str, str]


def searched_keys(payloads: DataFrame) -> DataFrame:
    """Each posting key with a search that returned it: portal, key, career, term."""
    url = F.col("url")
    id_or_url = extract_json.linkedin_key(F.col("id"), url)
    found = {
        "linkedin": (extract_json.parse_linkedin(payloads), id_or_url),
        "multitrabajos": (extract_json.parse_multitrabajos(payloads), F.col("id")),
        "jooble": (extract_json.parse_jooble(payloads), id_or_url),
        "jobspy": (extract_json.parse_scraper_rows(payloads, "jobspy"), url),
        "jobspy_linkedin": (extract_json.parse_scraper_rows(payloads, "jobspy_linkedin"), url),
        "coresignal": (extract_json.coresignal_hits(payloads), F.col("id")),
        "computrabajo": (extract_html.card_urls(extract_html.listing_cards(payloads)), url),
    }
    parts = [rows.select(F.lit(portal).alias("portal"), key.alias("key"), "career", "term") for portal, (rows, key) in found.items()]
    return reduce(DataFrame.unionByName, parts)


def _of_portal(searches: dict[str, list[Search]]) -> Column:
    named = {portal: [{"career": c, "term": t} for c, t in each] for portal, each in searches.items()}
    return F.coalesce(constant(named, SEARCHES_OF_PORTAL)[F.col("portal")], F.array().cast("array<struct<career: string, term: string>>"))


def settled_choices(groups: list[tuple[list[Search], int]], others: list[tuple[int, Search]]) -> list[tuple[Search, int]]:
    """The next searches, each with the number of postings it adds.

    ``groups`` counts the unfound postings by the candidates that find them; ``others`` holds
    what each further search would add now at most, as (minus the number, search).
    """
    limit = min(others, default=(0, ("", "")))
    choices = []
    while True:
        adds: dict[Search, int] = {}
        for searches, n in groups:
            for search in searches:
                adds[search] = adds.get(search, 0) - n
        best = min(((n, search) for search, n in adds.items()), default=limit)
        if best >= limit:
            return choices
        choices.append((best[1], -best[0]))
        groups = [(searches, n) for searches, n in groups if best[1] not in searches]


def plan_searches(found: DataFrame) -> DataFrame:
    """Searches of each portal in the order that adds the most postings first.

    ``found`` holds ``portal``, ``key``, ``career`` and ``term``. Rows without one of them, or with
    an empty key, are ignored, and repeated rows count once. Of searches that add equally many
    postings, the first career and then the first term goes first. Searches that add nothing are
    left out. The driver holds one row a search, and never a posting.
    """
    known = found.dropna(subset=["portal", "key", "career", "term"]).where("key <> ''")
    by_key = known.groupBy("portal", "key").agg(F.sort_array(F.collect_set(F.struct("career", "term"))).alias("searches"))
    together = materialize(by_key.groupBy("portal", "searches").agg(F.count("*").alias("n")))

    chosen: dict[str, list[Search]] = {}
    added: dict[str, list[int]] = {}
    n_found: dict[tuple[str, Search], int] = {}
    while True:
        unfound = together.where(~F.arrays_overlap("searches", _of_portal(chosen))) if chosen else together
        adds = unfound.select("portal", "n", F.explode("searches").alias("search")).groupBy("portal", "search").agg(F.sum("n").alias("n"))
        ranked: dict[str, list[tuple[int, Search]]] = {}
        for portal, search, n in adds.collect():
            ranked.setdefault(portal, []).append((-n, tuple(search)))
        if not ranked:
            break
        if not chosen:
            n_found = {(portal, search): -n for portal, each in ranked.items() for n, search in each}
        ranked = {portal: sorted(each) for portal, each in ranked.items()}
        best = {portal: [search for _, search in each[:CANDIDATES]] for portal, each in ranked.items()}
        shared = F.array_intersect("searches", _of_portal(best)).alias("searches")
        groups: dict[str, list[tuple[list[Search], int]]] = {}
        for portal, searches, n in unfound.select("portal", shared, "n").groupBy("portal", "searches").agg(F.sum("n")).collect():
            groups.setdefault(portal, []).append(([tuple(s) for s in searches], n))
        for portal, each in ranked.items():
            for search, n in settled_choices(groups[portal], each[CANDIDATES:]):
                chosen.setdefault(portal, []).append(search)
                added.setdefault(portal, []).append(n)

    rows = []
    for portal, searches in chosen.items():
        covered = 0
        for rank, (search, n) in enumerate(zip(searches, added[portal]), 1):
            covered += n
            rows.append((portal, rank, *search, n_found[portal, search], n, 100.0 * covered / sum(added[portal])))
    return found.sparkSession.createDataFrame(rows, PLAN_SCHEMA)
