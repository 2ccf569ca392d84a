"""Demand and coverage reports over the clean posting table.

All reports are grouped aggregates, which Spark combines on the map side
before shuffling, so a hot career, province or portal costs one partial row
per input partition. Global figures (totals, dense ranks) are computed from
the small aggregated results, never by pulling posting rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtide.functions.parse import salary_range
from jobtide.functions.text import WS
from jobtide.operators.dedup import SOURCE_PRIORITY, priority_position
from jobtide.sources.tables import scratch_path

CAREER_SEPARATOR = WS + r"*\|" + WS + r"*"


def whole_percent(part: Column, total: Column, digits: int = 0) -> Column:
    """``100 * part / total`` rounded half-to-even to ``digits`` decimals; null when ``total`` is 0.

    The rounding compares the remainder of the whole-number division with half of
    ``total``, so no digit of the ratio is lost before it.
    """
    whole = "decimal(38,0)"
    scaled = part.cast("decimal(20,0)") * F.lit(100 * 10**digits).cast("decimal(10,0)")
    by = F.when(total > 0, total.cast("decimal(20,0)"))
    rest = scaled % by
    down = ((scaled - rest) / by).cast(whole)
    up = (rest * 2 > by) | ((rest * 2 == by) & (down % 2 == 1))
    units = down + F.when(up, 1).otherwise(0)
    return units.cast(whole) if digits == 0 else units.cast("double") / float(10**digits)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet under the shared checkpoint folder, and read back.

    Used on grouped results that feed more than one branch of a plan, so the
    work that produced them runs once, and a lost executor recomputes nothing
    upstream of the written table.
    """
    path = scratch_path(df.sparkSession, "grouped")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def dense_rank_desc(df: DataFrame, col: str, out: str = "rank", materialized: bool = False) -> DataFrame:
    """Dense rank of ``col`` descending over the whole frame.

    Only the distinct values of ``col`` are ranked (few, for counts) and the
    ranks are joined back, so no task ever holds all rows. ``df`` is
    materialized first (unless ``materialized`` says it already is), so the
    plan behind it is not run again for the second side of the join.
    """
    fixed = df if materialized else materialize(df)
    values = fixed.select(col).distinct()
    ranked = values.select(col, F.dense_rank().over(Window.orderBy(F.desc(col))).cast("int").alias(out))
    return fixed.join(ranked, col)


def career_list(careers: Column) -> Column:
    """Split a ``' | '``-joined career list into distinct careers as written."""
    return F.array_distinct(F.split(careers, CAREER_SEPARATOR))


def posting_careers(clean: DataFrame, *cols: str) -> DataFrame:
    """One row per posting and related career (postings without careers are left out)."""
    return clean.where(F.col("carreras_afines").isNotNull()).select(
        F.explode(career_list(F.col("carreras_afines"))).alias("career"), *cols
    )


def top_careers(clean: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` careers with the most postings; ties broken by career name."""
    counts = posting_careers(clean).groupBy("career").agg(F.count("*").alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("career")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("career"))).cast("int").alias("rank"),
        "career",
        F.col("n").cast("long"),
    )


def career_coverage(clean: DataFrame) -> DataFrame:
    """Postings with at least one related career, and their whole-number share."""
    agg = clean.agg(F.count("*").alias("n_total"), F.count("carreras_afines").alias("n_with"))
    return agg.select(
        F.col("n_with").cast("long"),
        F.col("n_total").cast("long"),
        whole_percent(F.col("n_with"), F.col("n_total")).cast("long").alias("pct"),
    )


def multi_career_share(clean: DataFrame) -> DataFrame:
    """Postings related to two or more careers, and their whole-number share."""
    agg = clean.agg(
        F.count("*").alias("n_total"),
        F.count_if(F.coalesce(F.col("carreras_afines").contains("|"), F.lit(False))).alias("n_multi"),
    )
    return agg.select(
        F.col("n_multi").cast("long"),
        F.col("n_total").cast("long"),
        whole_percent(F.col("n_multi"), F.col("n_total")).cast("long").alias("pct"),
    )


def source_coverage(clean: DataFrame) -> DataFrame:
    """Per portal label: postings, and postings with a salary, hard skills, a city and a work mode."""
    sal = F.col("salario_min")
    return clean.groupBy("fuente").agg(
        F.count("*").cast("long").alias("n"),
        F.count_if(sal.isNotNull() & ~F.isnan(sal) & (sal > 0)).cast("long").alias("con_salario"),
        F.count("habilidades_hard").cast("long").alias("con_habilidad"),
        F.count("ubicacion_ciudad").cast("long").alias("con_ciudad"),
        F.count("modalidad").cast("long").alias("con_modalidad"),
    )


def order_by_source_priority(clean: DataFrame, levels=SOURCE_PRIORITY) -> DataFrame:
    """A stable order of postings by portal priority (unknown last), then file and id.

    ``seq`` is a global 1-based position; it is computed with a range-partitioned
    sort and per-partition offsets (see :func:`jobtide.plans.sequence.global_sequence`).
    """
    from jobtide.plans.sequence import global_sequence

    base = clean.select("id_unico", "fuente", "archivo_origen", priority_position(F.col("fuente"), levels).alias("pos"))
    seq = global_sequence(
        base,
        [F.col("pos").asc_nulls_last(), F.col("archivo_origen").asc(), F.col("id_unico").asc()],
        "seq",
        start=1,
    )
    return seq.select("seq", "id_unico", "fuente", "pos")


def demand_by_city(clean: DataFrame) -> DataFrame:
    """Postings per (province, city), their share of all postings and a dense rank by demand."""
    counts = materialize(clean.groupBy("provincia", "ubicacion_ciudad").agg(F.count("*").alias("n")))
    total = counts.select(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    ranked = dense_rank_desc(counts, "n", materialized=True)
    return ranked.select(
        "provincia",
        "ubicacion_ciudad",
        F.col("n").cast("long"),
        (F.col("n") / total).cast("double").alias("share"),
        "rank",
    )


def demand_by_skill(clean: DataFrame) -> DataFrame:
    """Postings and distinct portals per hard skill, with a dense rank by postings."""
    pieces = clean.where(F.col("habilidades_hard").isNotNull()).select(
        "fuente", F.explode(F.array_distinct(F.split("habilidades_hard", r" \| "))).alias("skill")
    )
    counts = pieces.groupBy("skill").agg(
        F.count("*").alias("n"), F.count_distinct("fuente").alias("n_fuentes")
    )
    ranked = dense_rank_desc(counts, "n")
    return ranked.select("skill", F.col("n").cast("long"), F.col("n_fuentes").cast("long"), "rank")


def demand_by_career_province(clean: DataFrame) -> DataFrame:
    """Postings per related career and province, with the share of the career's postings.

    The career total is a window sum over the career's (career, province)
    cells, at most one per province, so the postings are read once.
    """
    pc = posting_careers(clean, "provincia")
    cells = pc.groupBy("career", "provincia").agg(F.count("*").alias("n"))
    career_n = F.sum("n").over(Window.partitionBy("career"))
    return cells.select(
        "career",
        "provincia",
        F.col("n").cast("long"),
        (F.col("n") * 100.0 / career_n).cast("double").alias("pct_of_career"),
    )


def monthly_demand_by_career(clean: DataFrame) -> DataFrame:
    """Postings per related career and publication month."""
    pc = posting_careers(clean.where(F.col("fecha_publicacion").isNotNull()), "fecha_publicacion")
    return pc.groupBy("career", F.trunc("fecha_publicacion", "month").alias("month")).agg(
        F.count("*").cast("long").alias("n")
    )


def salary_quantiles_by_career(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of positive minimum salaries per career.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a career with a third of all postings never gathers
    its values in one place; with the default accuracy the rank error is below
    0.01% of the group size.
    """
    sal = F.col("salario_min")
    rows = posting_careers(clean.where(sal.isNotNull() & ~F.isnan(sal) & (sal > 0)), "salario_min")
    return rows.groupBy("career").agg(
        F.count("*").cast("long").alias("n"),
        F.percentile_approx("salario_min", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("salario_min", 0.9, accuracy).cast("double").alias("p90"),
    )


# Scraper pay-interval labels and the period names used for free-text salaries.
INTERVAL_PERIODS = {"yearly": "year", "monthly": "month", "weekly": "week", "daily": "day", "hourly": "hour"}


def record_salaries(records: DataFrame) -> DataFrame:
    """Searched career, pay period and minimum salary of every raw record that states a salary.

    The amount is the scraper's numeric minimum, else the AI-extracted
    minimum, else the first amount of the free-text salary. The period is the
    scraper's pay interval, else the period words of the free-text salary,
    else ``unspecified``, so no salary is dropped for lack of a period.
    """
    def number(c):
        return F.when(~F.isnan(F.col(c)), F.col(c))

    text = salary_range(F.col("salary"))
    interval = F.lower(F.trim("salary_interval"))
    mapped = F.element_at(F.create_map(*[F.lit(x) for kv in INTERVAL_PERIODS.items() for x in kv]), interval)
    return records.select(
        F.col("carrera_origen").alias("career"),
        F.coalesce(mapped, text["period"], F.lit("unspecified")).alias("period"),
        F.coalesce(number("salary_min"), number("ai_salary_min_value"), text["sal_min"]).alias("salary"),
    ).where(F.col("salary").isNotNull() & ~F.isnan("salary") & (F.col("salary") > 0))


def salary_quantiles_by_period(salaries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Count, approximate median and 90th percentile of salaries per career and pay period.

    Monthly, yearly and hourly amounts are never pooled. The quantiles are
    mergeable ``percentile_approx`` sketches, combined across partitions.
    """
    return salaries.groupBy("career", "period").agg(
        F.count("*").cast("long").alias("n"),
        F.percentile_approx("salary", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("salary", 0.9, accuracy).cast("double").alias("p90"),
    )


def heatmap_cells(clean: DataFrame, cell: float = 0.1) -> DataFrame:
    """Postings per grid cell of ``cell`` degrees; the cell id is the floor of the coordinate over ``cell``."""
    lat, lng = F.col("lat"), F.col("lng")
    ok = clean.where(lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng))
    return ok.groupBy(
        F.floor(lat / F.lit(cell)).cast("long").alias("lat_cell"),
        F.floor(lng / F.lit(cell)).cast("long").alias("lng_cell"),
    ).agg(F.count("*").cast("long").alias("n"))


def source_overlap(keyed: DataFrame) -> DataFrame:
    """Per pair of portal labels: match keys they share, and distinct keys of each.

    Keys are first reduced to distinct (key, label) pairs and then to each
    key's sorted label set, which is bounded by the number of portal labels,
    not by the number of rows. From that set every key emits one cell per
    label (``fuente_b`` null) and one per pair of labels, so a single
    aggregate gives both the keys per label and the keys per pair. That small
    result is materialized once and split, so the records are read once.
    """
    kl = keyed.where(F.col("match_key") != "").select("match_key", "fuente").distinct()
    labels = kl.groupBy("match_key").agg(F.array_sort(F.collect_set("fuente")).alias("ls"))
    no_label = F.lit(None).cast("string")
    singles = F.transform(F.col("ls"), lambda a: F.struct(a.alias("fuente_a"), no_label.alias("fuente_b")))
    pairs = F.flatten(
        F.transform(
            F.col("ls"),
            lambda a, i: F.transform(
                F.slice(F.col("ls"), i + 2, F.greatest(F.size("ls") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("fuente_a"), b.alias("fuente_b")),
            ),
        )
    )
    cells = materialize(
        labels.select(F.explode(F.concat(singles, pairs)).alias("p"))
        .select("p.*")
        .groupBy("fuente_a", "fuente_b")
        .agg(F.count("*").cast("long").alias("n"))
    )
    per_label = cells.where(F.col("fuente_b").isNull())
    shared = cells.where(F.col("fuente_b").isNotNull()).withColumnRenamed("n", "n_shared")
    a = per_label.select("fuente_a", F.col("n").alias("n_a"))
    b = per_label.select(F.col("fuente_a").alias("fuente_b"), F.col("n").alias("n_b"))
    return shared.join(a, "fuente_a").join(b, "fuente_b").select("fuente_a", "fuente_b", "n_shared", "n_a", "n_b")
