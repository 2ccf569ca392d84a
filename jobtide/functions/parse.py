"""Column expressions that turn raw posting fields into typed values.

Dates, experience, degree flags, salaries, work modes and content ids. All of
them are native Spark expressions; none needs Python on the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.text import WS, try_cast

ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
DAY_FIRST_DATE = r"^\d{2}-\d{2}-\d{4}$"
# Words that mark a Spanish relative date such as "Hace 6 días" or "8 dias atrás".
RELATIVE_GATE = r"hace|atr[aá]s|horas?|d[ií]as?"
EXPERIENCE = r"([0-9]+)" + WS + r"*(?:a[ñn]os?|years?)"
# Postgraduate degree mentions, matched anywhere in the lower-cased description.
POSTGRADUATE = r"maestr[ií]a|m[aá]ster|m\.?b\.?a\.?|phd|ph\.?\s?d\.?|doctorado|posgrado|postgrado|cuarto nivel"
POSTGRADUATE_WHOLE_WORD = r"(?<![\p{L}\p{M}\p{Nd}_])(?:" + POSTGRADUATE + r")(?![\p{L}\p{M}\p{Nd}_])"
# Work modes in priority order: the first pattern that matches the lower-cased mode text wins.
WORK_MODES = (
    ("Remoto", r"remoto|remote|teletrabajo"),
    ("Híbrido", r"h[ií]brido|hybrid"),
    ("Presencial", r"presencial|on.?site|oficina"),
)
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A money amount: dotted thousands with an optional decimal comma, else digits with one decimal mark.
AMOUNT = r"\d{1,3}(?:\.\d{3})+(?:,\d{1,2})?|\d+(?:[.,]\d{1,2})?"
DOTTED_THOUSANDS = r"^\d{1,3}(?:\.\d{3})+(?:,\d{1,2})?$"


def _as_of_col(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(ts) / F.lit(86400))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def normalize_date(raw: Column, as_of) -> Column:
    """Raw posting date to a calendar date against the processing date ``as_of``.

    Tried in order: ISO datetime (its UTC date), ``yyyy-MM-dd``, ``dd-MM-yyyy``,
    then Spanish relative phrases: hours give ``as_of``, days ``as_of - n``,
    months ``as_of - 30n``; "más de 30" and "hace un mes" give ``as_of - 30``.
    Anything else is null, as is a day before year 1.
    """
    as_of = _as_of_col(as_of)
    text = F.trim(raw)
    low = F.lower(text)
    has_zone = text.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    iso_ts = F.try_to_timestamp(F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z"))))
    number = F.regexp_extract(low, r"([0-9]+)", 1)
    n = try_cast(number, "int")
    since_year_one = F.date_diff(as_of, F.lit("0001-01-01").cast("date"))
    relative = (
        F.when(~low.rlike(RELATIVE_GATE) | (number == ""), F.lit(None).cast("date"))
        .when(low.contains("hora"), as_of)
        .when(low.contains("día") | low.contains("dia"), F.when(n <= since_year_one, F.date_sub(as_of, n)))
        .when(low.contains("mes"), F.when(n <= F.floor(since_year_one / 30), F.date_sub(as_of, n * 30)))
    )
    month_ago = F.when(
        low.contains("más de 30") | low.contains("mas de 30") | low.contains("hace un mes"),
        F.date_sub(as_of, 30),
    )
    return (
        F.when(raw.isNull() | (text == ""), F.lit(None).cast("date"))
        .when(text.rlike(ISO_DATETIME) & iso_ts.isNotNull(), utc_date(iso_ts))
        .when(text.rlike(ISO_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(DAY_FIRST_DATE) & F.try_to_date(text, "dd-MM-yyyy").isNotNull(), F.try_to_date(text, "dd-MM-yyyy"))
        .otherwise(F.coalesce(relative, month_ago))
    )


def posting_id(title: Column, company: Column, date: Column) -> Column:
    """Content id: hex MD5 of ``title|company|yyyy-MM-dd``, trimmed and lower-cased; nulls as ``NA``."""
    def part(c: Column) -> Column:
        return F.coalesce(F.lower(F.btrim(c, F.lit(" \t\n\r"))), F.lit("NA"))

    d = F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit("NA"))
    return F.md5(F.concat(part(title), F.lit("|"), part(company), F.lit("|"), d))


def work_mode(mode_raw: Column) -> Column:
    """``Remoto``, ``Híbrido``, ``Presencial`` or null from a portal's mode field."""
    low = F.lower(mode_raw)
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for label, pattern in WORK_MODES:
        out = out.when(low.rlike(pattern), F.lit(label))
    return out


def experience_years(level: Column, desc: Column, require_context: bool = False) -> Column:
    """Minimum years of experience.

    A supplied level that contains a digit decides alone: its leading integer,
    or null if it does not start with one. Otherwise the first ``N años`` in the
    description. With ``require_context`` only matches followed by "de experiencia"
    count, which skips ages.
    """
    pattern = EXPERIENCE + (WS + r"*(?:de" + WS + r"+)?experiencia" if require_context else "")
    from_level = try_cast(F.regexp_extract(level, r"^([0-9]+)", 1), "double")
    from_desc = try_cast(F.regexp_extract(F.lower(desc), pattern, 1), "double")
    return F.when(level.rlike("[0-9]"), from_level).otherwise(from_desc)


def requires_postgraduate(desc: Column, whole_word: bool = False) -> Column:
    """Whether the description mentions a postgraduate degree; never null."""
    pattern = POSTGRADUATE_WHOLE_WORD if whole_word else POSTGRADUATE
    return F.coalesce(F.lower(desc).rlike(pattern), F.lit(False))


def salary_number(text: Column) -> Column:
    """Salary text to a double when it is a plain number such as ``1212.00``; else null."""
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_NUMBER), try_cast(t, "double"))


def _amount_value(piece: Column) -> Column:
    dotted = F.replace(F.replace(piece, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    plain = F.replace(piece, F.lit(","), F.lit("."))
    return try_cast(F.when(piece.rlike(DOTTED_THOUSANDS), dotted).otherwise(plain), "double")


def salary_range(text: Column) -> Column:
    """Free-text salary to ``struct(sal_min, sal_max, period)``.

    Amounts are the successive leftmost matches of :data:`AMOUNT`; the first is
    the minimum and the second, if any, the maximum. The period is read from
    words such as "mensual", "anual" or "hora".
    """
    amounts = F.regexp_extract_all(text, F.lit("(" + AMOUNT + ")"), 1)
    first = _amount_value(F.get(amounts, 0))
    second = _amount_value(F.get(amounts, 1))
    low = F.lower(text)
    period = (
        F.when(low.contains("mensual") | low.contains("mes") | low.contains("month"), F.lit("month"))
        .when(low.contains("anual") | low.contains("año") | low.contains("year"), F.lit("year"))
        .when(low.contains("hora") | low.contains("hour"), F.lit("hour"))
    )
    return F.struct(
        first.alias("sal_min"),
        F.coalesce(second, first).alias("sal_max"),
        period.alias("period"),
    )


def description_text(snippet: Column, responsibilities: Column, requirements: Column) -> Column:
    """Description of a raw record: its snippet, else the two AI summary fields joined by a space."""
    summary = F.when(
        responsibilities.isNotNull() | requirements.isNotNull(),
        F.concat(F.coalesce(responsibilities, F.lit("")), F.lit(" "), F.coalesce(requirements, F.lit(""))),
    )
    return F.coalesce(snippet, summary)
