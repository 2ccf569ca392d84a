"""Place resolution: a gazetteer of cantons, provinces and aliases, and lookups against it.

The gazetteer is a dictionary that people keep, small beside the postings. It is one constant
array of the plan, in the order in which its entries win, so resolving places is a narrow
projection with no join or shuffle, the same for any size of the gazetteer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtide.functions.constants import constant
from jobtide.functions.text import WS, first_or_null, title_case

# A country name or code at the end of a place, stripped before lookup.
COUNTRY_SUFFIX = r",?" + WS + r"*(ecuador|ec|ecu)$"
CODE_SUFFIX = r",?" + WS + r"*(ec)$"
PLACE_TRIM = " \t\r\n"


def province_default_city(cantons: DataFrame) -> DataFrame:
    """The first canton (by ``ord``) of each province stands for the province; names in title case."""
    first = cantons.groupBy("province").agg(F.min(F.struct("ord", "canton")).alias("m"))
    return first.select(
        title_case(F.col("province")).alias("provincia"),
        title_case(F.col("m.canton")).alias("canton"),
    )


def build_gazetteer(cantons: DataFrame, aliases: DataFrame) -> DataFrame:
    """One ordered dictionary ``clave -> (canton, provincia)``.

    Candidates come in tiers: cantons by file order, provinces (standing for
    their first canton) by name, then aliases by id. The first candidate of
    each key wins and ``g_ord`` numbers the kept keys in that order. Keys
    compare exactly, accents included. The dictionary is small and fixed, so
    the final numbering is a single ordered window.
    """
    tier1 = cantons.select(
        F.lower("canton").alias("clave"),
        title_case(F.col("canton")).alias("canton"),
        title_case(F.col("province")).alias("provincia"),
        F.lit(1).alias("tier"),
        F.col("ord").cast("long").alias("k"),
    )
    defaults = province_default_city(cantons)
    tier2 = defaults.select(
        F.lower("provincia").alias("clave"),
        "canton",
        "provincia",
        F.lit(2).alias("tier"),
        F.row_number().over(Window.orderBy("provincia")).cast("long").alias("k"),
    )
    tier3 = aliases.select(
        "clave", "canton", "provincia", F.lit(3).alias("tier"), F.col("alias_id").cast("long").alias("k")
    )
    cands = tier1.unionByName(tier2).unionByName(tier3)
    first = cands.groupBy("clave").agg(F.min(F.struct("tier", "k", "canton", "provincia")).alias("m"))
    return first.select(
        "clave",
        F.col("m.canton").alias("canton"),
        F.col("m.provincia").alias("provincia"),
        F.col("m.tier").cast("int").alias("tier"),
        F.row_number().over(Window.orderBy("m.tier", "m.k")).cast("int").alias("g_ord"),
    )


def place_text(location: Column, locations_derived: Column | None = None) -> Column:
    """A record's place: its location text, else the first derived location."""
    if locations_derived is None:
        return location
    return F.coalesce(location, first_or_null(locations_derived))


def normalize_place(place: Column) -> Column:
    """Lower-case, trim, strip a trailing country name or code, trim again."""
    t = F.btrim(F.lower(place), F.lit(PLACE_TRIM))
    t = F.regexp_replace(t, COUNTRY_SUFFIX, "")
    t = F.regexp_replace(t, CODE_SUFFIX, "")
    return F.btrim(t, F.lit(PLACE_TRIM))


def place_parts(norm: Column) -> Column:
    """Comma-separated parts of a normalised place, each trimmed; empty parts are kept."""
    return F.transform(F.split(norm, ","), lambda p: F.btrim(p, F.lit(PLACE_TRIM)))


def gazetteer_entries(gazetteer: DataFrame) -> Column:
    """The gazetteer as a constant array of structs (clave, ciudad, provincia, g_ord) by rising ``g_ord``."""
    rows = gazetteer.select("clave", F.col("canton").alias("ciudad"), "provincia", "g_ord").collect()
    return constant([r.asDict() for r in sorted(rows, key=lambda r: r.g_ord)], "array<struct<clave:string,ciudad:string,provincia:string,g_ord:int>>")


def exact_place(norm: Column, entries: Column) -> Column:
    """``struct(ciudad, provincia, part_pos)`` of the leftmost part of a normalised place that is a key, else null."""

    def looked_up(part: Column, i: Column) -> Column:
        entry = first_or_null(F.filter(entries, lambda e: e["clave"] == part))
        return F.when(entry.isNotNull(), F.struct(entry["ciudad"].alias("ciudad"), entry["provincia"].alias("provincia"), (i + 1).cast("int").alias("part_pos")))

    return first_or_null(F.array_compact(F.transform(place_parts(norm), looked_up)))


def contained_place(norm: Column, entries: Column) -> Column:
    """The first gazetteer entry whose key a normalised place contains, else null."""
    return first_or_null(F.filter(entries, lambda e: F.contains(norm, e["clave"])))


def resolve_location(df: DataFrame, place: Column, gazetteer: DataFrame, prefix: str = "") -> DataFrame:
    """City and province of every row: exact part, else substring, else title-cased parts.

    Never drops a row. Adds ``ciudad``, ``provincia`` and ``match_kind``
    (``exact``, ``contains``, ``fallback`` or ``missing``). The normalised place and the two
    lookups are projected once as helper columns, so each lookup runs once per row.
    """
    entries = gazetteer_entries(gazetteer)
    tmp = df.withColumn("__norm", normalize_place(place)).withColumn("__missing", place.isNull() | (place == ""))
    tmp = tmp.withColumn("__ex", F.when(~F.col("__missing"), exact_place(F.col("__norm"), entries)))
    tmp = tmp.withColumn("__co", F.when(F.col("__ex").isNull() & ~F.col("__missing"), contained_place(F.col("__norm"), entries)))
    missing, ex, co = F.col("__missing"), F.col("__ex"), F.col("__co")
    parts = place_parts(F.col("__norm"))

    def chosen(field: str, part: int) -> Column:
        found = F.when(ex.isNotNull(), ex[field]).when(co.isNotNull(), co[field]).otherwise(title_case(F.get(parts, part)))
        return F.when(~missing, found)

    kind = F.when(missing, "missing").when(ex.isNotNull(), "exact").when(co.isNotNull(), "contains").otherwise("fallback")
    out = tmp.withColumns({prefix + "ciudad": chosen("ciudad", 0), prefix + "provincia": chosen("provincia", 1), prefix + "match_kind": kind})
    return out.drop("__norm", "__missing", "__ex", "__co")
