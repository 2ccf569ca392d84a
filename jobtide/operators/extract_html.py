"""Turning stored HTML and XML responses into records.

Listing cards and table rows are flat markup, so they are cut out with
regular expressions that run in the JVM: ``regexp_extract_all`` finds the
elements and ``posexplode`` keeps their position. Only complete elements
match, so a truncated page yields its complete cards. Detail pages nest
``div`` blocks, which a regex cannot balance; their text is read by a small
Arrow-batched pandas UDF around the standard library's HTML parser.
"""

from __future__ import annotations

from html.entities import html5
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from jobtide.functions.text import blank_junk_salary, clean_title, resolve_url, squish, try_cast, utrim
from jobtide.operators.dedup import keep_first
from jobtide.operators.extract_json import responses
from jobtide.operators.reports import materialize

# Site root that relative listing links are resolved against.
LISTING_BASE = "https://ec.bolsa-tres.example"
# Name fragments of the interface rows (headers, filters) in institution tables.
INSTITUTION_UI_LABELS = (
    "Institución",
    "Nuevas vacantes",
    "Buscar por",
    "Ordenar por",
    "Código del puesto",
    "Denominación",
)
# Named character references of HTML with their text, as one literal that Spark turns into a map while planning.
NAMED_REFERENCES = "\x02".join(f"{name}\x01{text}" for name, text in html5.items() if name.endswith(";"))
# Numbers 128 to 159 stand for the characters of Windows-1252 in HTML.
C1_CONTROLS = "".join(map(chr, range(128, 160)))
C1_TEXT = "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in range(128, 160))


def _character(number: Column) -> Column:
    """The character of a code point; U+FFFD for numbers that are none."""
    usable = (number > 0) & (number <= 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    code = F.when(usable, number).otherwise(F.lit(0xFFFD))
    return F.translate(F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"), C1_CONTROLS, C1_TEXT)


def decode_entities(c: Column) -> Column:
    """Decode named and numeric character references that end in ``;``, each one once.

    The text is cut into references and what lies between them, so ``&amp;lt;`` gives ``&lt;``.
    Unknown names stay as written.
    """
    names = F.str_to_map(F.lit(NAMED_REFERENCES), F.lit("\x02"), F.lit("\x01"))

    def decoded(piece: Column) -> Column:
        digits = F.regexp_extract(piece, "^&#0*([0-9]{1,9});$", 1)
        hexed = F.regexp_extract(piece, "^&#[xX]0*([0-9a-fA-F]{1,7});$", 1)
        return (
            F.when(~piece.startswith("&"), piece)
            .when(digits != "", _character(digits.try_cast("bigint")))
            .when(hexed != "", _character(F.conv(hexed, 16, 10).try_cast("bigint")))
            .otherwise(F.coalesce(F.try_element_at(names, F.substring(piece, 2, 64)), piece))
        )

    pieces = F.regexp_extract_all(c, F.lit("&#?[0-9A-Za-z]+;|[^&]+|&"), 0)
    return F.when(c.contains("&"), F.array_join(F.transform(pieces, decoded), "")).otherwise(c)


def markup_text(c: Column) -> Column:
    """Text of a markup fragment: tags removed, entities decoded, whitespace squished."""
    return squish(decode_entities(F.regexp_replace(c, "<[^>]*>", "")))


def elements(html: Column, tag: str) -> Column:
    """``array<struct<attrs, inner>>`` of the complete ``tag`` elements in document order."""
    pattern = rf"(?is)<{tag}\b([^>]*)>(.*?)</{tag}\s*>"
    attrs = F.regexp_extract_all(html, F.lit(pattern), 1)
    inner = F.regexp_extract_all(html, F.lit(pattern), 2)
    return F.arrays_zip(attrs.alias("attrs"), inner.alias("inner"))


def balanced_inner(tail: Column) -> Column:
    """Markup inside the element that ``tail`` starts with, elements of the same name inside it included.

    Null when the element is never closed.
    """
    def tag(piece: Column) -> Column:
        return F.lower(F.regexp_extract(piece, r"^<(/?\w+)", 1))

    name = tag(tail)
    pieces = F.regexp_extract_all(tail, F.lit("<[^>]*>|[^<]+|<"), 0)
    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("closed"), F.lit("").alias("inner"))

    def step(state: Column, piece: Column) -> Column:
        depth = state["depth"] + F.when(tag(piece) == name, 1).when(tag(piece) == F.concat(F.lit("/"), name), -1).otherwise(0)
        inside = (state["depth"] > 0) & (depth > 0)
        after = F.struct(
            depth.alias("depth"),
            (depth == 0).alias("closed"),
            F.when(inside, F.concat(state["inner"], piece)).otherwise(state["inner"]).alias("inner"),
        )
        return F.when(state["closed"], state).otherwise(after)

    return F.aggregate(pieces, start, step, lambda state: F.when(state["closed"], state["inner"]))


def attr(attrs: Column, name: str) -> Column:
    """Value of an attribute in an attribute string (double or single quotes); null if absent."""
    v = F.regexp_extract(attrs, rf"""(?i)(?:^|\s){name}\s*=\s*(?:"([^"]*)"|'([^']*)')""", 1)
    v2 = F.regexp_extract(attrs, rf"""(?i)(?:^|\s){name}\s*=\s*(?:"([^"]*)"|'([^']*)')""", 2)
    has = attrs.rlike(rf"(?i)(?:^|\s){name}\s*=")
    return F.when(has, F.when(v != "", v).otherwise(v2))


def has_class(attrs: Column, token: str) -> Column:
    """Whether the class attribute has ``token`` as one of its words."""
    return F.coalesce(F.array_contains(F.split(F.trim(attr(attrs, "class")), r"\s+"), F.lit(token)), F.lit(False))


def class_matches(attrs: Column, pattern: str) -> Column:
    """Whether the class attribute matches a regex anywhere."""
    return F.coalesce(attr(attrs, "class").rlike(pattern), F.lit(False))


# ---------------------------------------------------------------- listing cards

def _first_link(inner: Column) -> Column:
    return F.get(elements(inner, "a"), 0)


def listing_cards(payloads: DataFrame) -> DataFrame:
    """One row per offer card of the stored Computrabajo listing pages.

    Cards are ``article`` elements with an offer class (every ``article`` if
    a page has none of those). Title and link come from the first link of the
    ``h2``; company, place and date from the card's paragraphs, later ones
    overwriting earlier ones; salary from the first element with a salary or
    tag class.

    The parse runs in stages, each projecting the element lists the next one
    reads, so every regular expression runs once per page or card rather
    than once per use.
    """
    keep = ["payload_id", "career", "career_ord", "term", "term_ord", "page"]
    pages = responses(payloads, "computrabajo", "listing").select(*keep, elements(F.col("body"), "article").alias("__arts"))
    pages = pages.select(
        *keep, "__arts", F.filter("__arts", lambda a: class_matches(a["attrs"], "box_offer|offerList|js-o")).alias("__offer")
    )
    chosen = F.when(F.size("__offer") > 0, F.col("__offer")).otherwise(F.col("__arts"))
    cards = pages.select(*keep, F.posexplode(chosen).alias("card_pos", "card"))
    salary_pat = r"(?is)<(\w+)\b[^>]*\bclass\s*=\s*[\"'][^\"']*(?:salary|salario|tag)[^\"']*[\"'][^>]*>.*?</\1\s*>.*"
    inner = F.col("card.inner")
    parts = cards.select(
        *keep,
        "card_pos",
        F.get(elements(inner, "h2"), 0).alias("__h2"),
        elements(inner, "p").alias("__ps"),
        balanced_inner(F.nullif(F.regexp_extract(inner, salary_pat, 0), F.lit(""))).alias("__salary"),
    ).where(F.col("__h2").isNotNull())
    ps = F.col("__ps")
    parts = parts.select(
        *keep,
        "card_pos",
        "__h2",
        "__salary",
        _first_link(F.col("__h2.inner")).alias("__link"),
        F.try_element_at(F.filter(ps, lambda p: has_class(p["attrs"], "dFlex")), F.lit(-1)).alias("__dflex"),
        F.try_element_at(
            F.filter(ps, lambda p: ~has_class(p["attrs"], "dFlex") & has_class(p["attrs"], "fs16")), F.lit(-1)
        ).alias("__fs16"),
        F.try_element_at(
            F.filter(
                ps,
                lambda p: ~has_class(p["attrs"], "dFlex")
                & ~has_class(p["attrs"], "fs16")
                & has_class(p["attrs"], "fs13")
                & has_class(p["attrs"], "fc_aux"),
            ),
            F.lit(-1),
        ).alias("__fs13"),
    )
    company_link = F.get(
        F.filter(
            elements(F.col("__dflex.inner"), "a"), lambda a: has_class(a["attrs"], "t_ellipsis") | has_class(a["attrs"], "fc_base")
        ),
        0,
    )
    span = F.get(F.filter(elements(F.col("__fs16.inner"), "span"), lambda s: has_class(s["attrs"], "mr10")), 0)
    link = F.col("__link")
    return parts.select(
        "payload_id",
        F.col("card_pos").cast("int").alias("card_pos"),
        F.when(link.isNotNull(), markup_text(link["inner"])).otherwise(markup_text(F.col("__h2.inner"))).alias("title"),
        F.coalesce(decode_entities(attr(link["attrs"], "href")), F.lit("")).alias("link"),
        F.when(F.col("__dflex").isNotNull(), F.coalesce(markup_text(company_link["inner"]), F.lit("")))
        .otherwise(F.lit(""))
        .alias("company"),
        F.when(F.col("__fs16").isNotNull(), F.coalesce(markup_text(span["inner"]), markup_text(F.col("__fs16.inner"))))
        .otherwise(F.lit(""))
        .alias("place"),
        F.when(F.col("__fs13").isNotNull(), markup_text(F.col("__fs13.inner"))).otherwise(F.lit("")).alias("date_text"),
        F.when(F.col("__salary").isNotNull(), markup_text(F.col("__salary"))).otherwise(F.lit("")).alias("salary"),
        "career", "career_ord", "term", "term_ord", "page",
    )


def card_urls(cards: DataFrame, base: str = LISTING_BASE) -> DataFrame:
    """Card links made absolute against the site root; an empty link stays empty."""
    return cards.withColumn("url", resolve_url(F.col("link"), base))


# ---------------------------------------------------------------- detail pages

class _BlockText(HTMLParser):
    """Collects the text of the first content block of a detail page.

    Candidates, in order of preference: a ``div`` whose class contains
    ``box_detail`` or ``detail_desc``; a ``div`` whose class has the words
    ``cm-12``, ``p0`` and ``dA``; an element whose id contains
    ``ContentBody`` or ``MainContent``.
    """

    VOID = {"br", "img", "hr", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int | None]] = []
        self.texts: dict[int, list[str]] = {0: [], 1: [], 2: []}
        self.found: dict[int, bool] = {0: False, 1: False, 2: False}
        self.open: dict[int, int] = {}

    def _rank(self, tag, attrs):
        a = dict(attrs)
        cls = a.get("class") or ""
        words = cls.split()
        if tag == "div" and ("box_detail" in cls or "detail_desc" in cls):
            return 0
        if tag == "div" and {"cm-12", "p0", "dA"} <= set(words):
            return 1
        ident = a.get("id") or ""
        if "ContentBody" in ident or "MainContent" in ident:
            return 2
        return None

    def handle_starttag(self, tag, attrs):
        rank = self._rank(tag, attrs)
        if rank is not None and not self.found[rank]:
            self.found[rank] = True
            self.open[rank] = len(self.stack)
        if tag not in self.VOID:
            self.stack.append((tag, rank))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                for r, depth in list(self.open.items()):
                    if depth >= len(self.stack):
                        del self.open[r]
                return

    def handle_data(self, data):
        t = data.strip()
        if t:
            for r in self.open:
                self.texts[r].append(t)

    def result(self) -> str:
        for r in (0, 1, 2):
            if self.found[r]:
                return " ".join(self.texts[r])
        return ""


def detail_block_text(html: str | None) -> str:
    """Text of the first matching content block of one detail page, or ``''``."""
    if not html:
        return ""
    p = _BlockText()
    try:
        p.feed(html)
        p.close()
    except Exception:
        return p.result()
    return p.result()


@pandas_udf(StringType())
def _detail_text_udf(bodies: pd.Series) -> pd.Series:
    return bodies.map(detail_block_text)


def detail_texts(payloads: DataFrame) -> DataFrame:
    """Description text of each stored Computrabajo detail page, with its ``parent_key``."""
    d = responses(payloads, "computrabajo", "detail")
    return d.select("payload_id", "parent_key", _detail_text_udf(F.col("body")).alias("detail_text"))


def attach_descriptions(cards: DataFrame, details: DataFrame, base: str = LISTING_BASE) -> DataFrame:
    """Each card with the text of its detail page (lowest payload_id per link); a miss is ``''``."""
    one = keep_first(details.select("parent_key", "payload_id", "detail_text"), ["parent_key"], [F.col("payload_id")])
    c = card_urls(cards, base)
    j = c.join(one.withColumnRenamed("payload_id", "detail_payload_id"), c["url"] == one["parent_key"], "left")
    return j.withColumn("description", F.coalesce(F.col("detail_text"), F.lit(""))).drop(
        "parent_key", "detail_payload_id", "detail_text"
    )


def description_coverage(described: DataFrame) -> DataFrame:
    """Cards, cards with a non-empty description, and their share to one decimal."""
    from jobtide.operators.reports import whole_percent

    agg = described.agg(
        F.count("*").alias("n_cards"),
        F.count_if(F.trim(F.col("description")) != "").alias("n_described"),
    )
    return agg.select(
        F.col("n_cards").cast("long"),
        F.col("n_described").cast("long"),
        whole_percent(F.col("n_described"), F.col("n_cards"), 1).alias("pct"),
    )


COMPUTRABAJO_COLUMNS = (
    "title", "organization", "location", "url", "date_posted", "salary", "source", "description_snippet",
    "carrera_origen", "termino_busqueda",
)


def extract_computrabajo(payloads: DataFrame, base: str = LISTING_BASE) -> DataFrame:
    """Listing and detail pages to batch records: badges and junk salaries cleaned, one per link.

    Cards are deduplicated by absolute link before detail text is attached, so
    each description is joined once per posting.
    """
    cards = card_urls(listing_cards(payloads), base)
    cleaned = cards.withColumn("title", clean_title(F.col("title"))).where(F.length("title") >= 3)
    first = keep_first(
        cleaned.where(F.col("url") != ""),
        ["url"],
        [F.col(c) for c in ("career_ord", "term_ord", "page", "payload_id", "card_pos")],
    )
    described = attach_descriptions(first.drop("url"), detail_texts(payloads), base)
    return described.select(
        "title",
        F.col("company").alias("organization"),
        F.col("place").alias("location"),
        "url",
        F.col("date_text").alias("date_posted"),
        blank_junk_salary(F.col("salary")).alias("salary"),
        F.lit("CompuTrabajo").alias("source"),
        F.col("description").alias("description_snippet"),
        F.col("career").alias("carrera_origen"),
        F.col("term").alias("termino_busqueda"),
        "career_ord", "term_ord", "page", "payload_id", "card_pos",
    )


# ---------------------------------------------------------------- public sector tables

def _cells(tr_inner: Column, joiner_text) -> Column:
    return F.transform(elements(tr_inner, "td"), lambda td: joiner_text(td["inner"]))


def _cell_text(inner: Column) -> Column:
    return utrim(decode_entities(F.regexp_replace(inner, "<[^>]*>", "")))


def institutions(payloads: DataFrame) -> DataFrame:
    """Institution rows of the stored public-sector listing tables, without interface rows."""
    pages = responses(payloads, "encuentra_empleo", "listing")
    tbody = F.regexp_extract(
        F.col("body"), r"(?is)<tbody\b[^>]*\bid\s*=\s*[\"'][^\"']*itemsTable_data[^\"']*[\"'][^>]*>(.*?)</tbody\s*>", 1
    )
    scope = F.when(tbody != "", tbody).otherwise(F.col("body"))
    rows = pages.select("payload_id", F.explode(elements(scope, "tr")).alias("tr"))
    cells = _cells(F.col("tr.inner"), _cell_text)
    parsed = rows.select(
        "payload_id",
        try_cast(attr(F.col("tr.attrs"), "data-ri"), "int").alias("row_index"),
        F.get(cells, 0).alias("name"),
        F.get(cells, 1).alias("vacantes_text"),
        F.size(cells).alias("n_cells"),
    )
    ui = F.lit(False)
    for label in INSTITUTION_UI_LABELS:
        ui = ui | F.col("name").contains(label)
    return parsed.where((F.col("n_cells") >= 2) & (F.col("name") != "") & ~ui).drop("n_cells")


def active_institutions(inst: DataFrame) -> DataFrame:
    """Institutions that advertise vacancies: vacancy text not starting with ``0``."""
    return inst.where(is_active(F.col("vacantes_text")))


def public_vacancies(payloads: DataFrame, active: DataFrame) -> DataFrame:
    """Vacancy rows inside the CDATA of public-sector responses, joined to their institution."""
    d = responses(payloads, "encuentra_empleo", "detail")
    blocks = F.regexp_extract_all(F.col("body"), F.lit(r"(?s)<!\[CDATA\[(.*?)\]\]>"), 1)
    trs = F.flatten(F.transform(blocks, lambda b: elements(b, "tr")))
    rows = F.transform(
        trs, lambda tr: F.transform(elements(tr["inner"], "td"), lambda td: _cell_text(td["inner"]))
    )
    kept = F.filter(
        rows,
        lambda c: (F.size(c) >= 5)
        & (F.get(c, 1) != "")
        & ~F.upper(F.get(c, 0)).startswith("CÓDIGO")
        & ~F.upper(F.get(c, 1)).startswith("DENOMINACIÓN"),
    )
    vac = d.select(
        "payload_id", "parent_key", F.col("request_url").alias("url"), "batch_ts", F.posexplode(kept).alias("vac_pos", "c")
    )
    inst = active.select(
        F.concat(F.col("payload_id").cast("string"), F.lit("#"), F.col("row_index").cast("string")).alias("inst_key"),
        F.col("name").alias("organization"),
        F.col("payload_id").alias("inst_payload_id"),
        F.col("row_index").alias("inst_row_index"),
    )
    j = vac.join(inst, vac["parent_key"] == inst["inst_key"])
    return j.select(
        "payload_id",
        F.col("vac_pos").cast("int").alias("vac_pos"),
        F.get("c", 0).alias("codigo_puesto"),
        F.get("c", 1).alias("title"),
        F.get("c", 2).alias("num_vacantes"),
        F.get("c", 3).alias("salary"),
        F.get("c", 4).alias("location"),
        F.get("c", 6).alias("etapa"),
        "organization",
        F.date_format(F.to_utc_timestamp(F.col("batch_ts"), F.current_timezone()), "yyyy-MM-dd").alias("date_posted"),
        "url",
        "inst_payload_id",
        "inst_row_index",
    )


def is_active(vacantes_text: Column) -> Column:
    """An institution advertises vacancies unless its vacancy text starts with ``0``."""
    return ~F.coalesce(vacantes_text.startswith("0"), F.lit(False))


def institution_counts(inst: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Vacancy rows per institution row, plus one total row (``name = '*'``)."""
    per = vacancies.groupBy("inst_payload_id", "inst_row_index").agg(F.count("*").alias("n"))
    rows = (
        inst.join(
            per,
            (F.col("payload_id") == F.col("inst_payload_id")) & F.col("row_index").eqNullSafe(F.col("inst_row_index")),
            "left",
        )
        .select(
            "payload_id",
            "row_index",
            "name",
            is_active(F.col("vacantes_text")).alias("active"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_vacancies"),
            F.lit(None).cast("long").alias("n_institutions"),
        )
    )
    rows = materialize(rows)
    total = rows.agg(
        F.lit(None).cast("long").alias("payload_id"),
        F.lit(None).cast("int").alias("row_index"),
        F.lit("*").alias("name"),
        F.lit(None).cast("boolean").alias("active"),
        F.coalesce(F.sum("n_vacancies"), F.lit(0)).cast("long").alias("n_vacancies"),
        F.count("*").cast("long").alias("n_institutions"),
    )
    return rows.unionByName(total)


PUBLIC_SECTOR_COLUMNS = (
    "title", "organization", "url", "date_posted", "codigo_puesto", "num_vacantes", "salary", "location", "etapa",
    "source",
)


def extract_public_sector(payloads: DataFrame) -> DataFrame:
    """Public-sector vacancies as batch records, labelled ``EncuentraEmpleo``."""
    act = active_institutions(institutions(payloads))
    return public_vacancies(payloads, act).withColumn("source", F.lit("EncuentraEmpleo"))
