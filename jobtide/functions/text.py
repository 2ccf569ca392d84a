"""Column expressions for cleaning free text.

Every helper takes and returns a ``Column`` built from Spark's native
functions, so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (spaces, tabs, line breaks, no-break spaces) for Java regexes.
WS = r"\p{IsWhite_Space}"

# Spellings that scraped feeds use for a missing text value.
MISSING_TEXT = ("nan", "none")


def sql_literal(value) -> str:
    """A Spark SQL literal for a Python string, number or None.

    Dictionary lookups are compiled to SQL text and parsed once by Spark, which
    is much cheaper than building thousands of column objects one by one.
    """
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def try_cast(col: Column, dtype: str) -> Column:
    """Cast that gives null instead of failing when the value does not convert."""
    return col.try_cast(dtype)


def utrim(col: Column) -> Column:
    """Trim Unicode whitespace, line breaks included, at both ends."""
    return F.regexp_replace(col, "^" + WS + "+|" + WS + "+$", "")


def squish(col: Column) -> Column:
    """Collapse every run of Unicode whitespace to one space and trim; null stays null."""
    return F.trim(F.regexp_replace(col, WS + "+", " "))


def squish_or_empty(col: Column) -> Column:
    """``squish`` with null turned into the empty string."""
    return F.coalesce(squish(col), F.lit(""))


def strip_html(col: Column) -> Column:
    """Drop ``<...>`` tags, decode ``&nbsp`` (without its semicolon) and ``&amp;``, then squish."""
    no_tags = F.regexp_replace(col, "<[^>]+>", "")
    decoded = F.replace(F.replace(no_tags, F.lit("&nbsp"), F.lit(" ")), F.lit("&amp;"), F.lit("&"))
    return squish(decoded)


def blank_missing_text(col: Column, placeholders=MISSING_TEXT) -> Column:
    """Text that trims and lower-cases to a placeholder such as ``nan`` becomes ``''``."""
    key = F.lower(F.trim(col))
    return F.when(key.isin(*placeholders), F.lit("")).otherwise(col)


def empty_if_missing(col: Column) -> Column:
    """Null and placeholder spellings (``''``, ``nan``, ``None``) all become ``''``."""
    return F.coalesce(blank_missing_text(col, ("nan", "none", "")), F.lit(""))


def nan_to_null(col: Column) -> Column:
    """NaN doubles become null."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def is_blank(col: Column) -> Column:
    """True when the value is null or trims to the empty string."""
    return col.isNull() | (F.trim(col) == "")


def title_case(col: Column) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    Words are split at spaces, hyphens and parentheses, Unicode-aware, so
    ``SANTO DOMINGO DE LOS TSÁCHILAS`` becomes ``Santo Domingo De Los Tsáchilas``.
    """
    return F.collate(F.initcap(F.collate(col, "UNICODE")), "UTF8_BINARY")


def match_key_part(col: Column) -> Column:
    """Lower-case, then delete everything but a-z, the Spanish accented vowels, ñ, digits and whitespace."""
    return F.regexp_replace(F.lower(F.coalesce(col, F.lit(""))), r"[^a-záéíóúñ0-9" + WS + "]", "")


def match_key(title: Column, company: Column) -> Column:
    """Cross-portal match key of a posting: cleaned title and company, squished.

    An empty key means the row has no key and must never match another row.
    """
    joined = F.concat(match_key_part(title), F.lit(" "), match_key_part(company))
    return squish(joined)


def legacy_match_key(title: Column, company: Column) -> Column:
    """The historical key, which strips characters before lower-casing and so deletes capitals."""
    def part(c: Column) -> Column:
        return F.lower(F.regexp_replace(F.coalesce(c, F.lit("")), r"[^a-záéíóúñ0-9" + WS + "]", ""))

    return squish(F.concat(part(title), F.lit(" "), part(company)))


def clean_title(col: Column) -> Column:
    """Remove the whole badge words ``Postulado`` and ``Vista`` (any case) and squish."""
    no_badges = F.regexp_replace(col, r"(?i)" + WS + r"*(?<![\p{L}\p{M}\p{Nd}_])(postulado|vista)(?![\p{L}\p{M}\p{Nd}_])" + WS + "*", " ")
    return squish(no_badges)


# Salary texts that a listing site shows in the salary slot but that carry no amount.
JUNK_SALARY_LABELS = ("postulado vista", "postulado", "vista", "a convenir")


def blank_junk_salary(col: Column) -> Column:
    """Salary text that is only a site label becomes ``''``; null stays null."""
    return F.when(F.lower(F.trim(col)).isin(*JUNK_SALARY_LABELS), F.lit("")).otherwise(col)


def first_or_null(arr: Column) -> Column:
    """First element of an array, null for a null or empty array."""
    return F.get(arr, 0)


def join_or_null(arr: Column, sep: str) -> Column:
    """Join an array with ``sep``; null or empty arrays give null."""
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def resolve_url(link: Column, base: str) -> Column:
    """Make a link absolute against ``base``; an empty link stays empty."""
    base = base.rstrip("/")
    return (
        F.when(link.isNull() | (link == ""), F.lit(""))
        .when(link.startswith("http://") | link.startswith("https://"), link)
        .when(link.startswith("/"), F.concat(F.lit(base), link))
        .otherwise(F.concat(F.lit(base + "/"), link))
    )
