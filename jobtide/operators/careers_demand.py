"""What the postings of each degree programme ask for and pay, and who advertises them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtide.functions.text import match_key_part, squish, utrim
from jobtide.operators.reports import career_list, materialize

INTERCEPT = "intercept"
CAREER_PREFIX = "carrera: "
_TARGET = "salary"
# Legal forms at the end of company names, and names that hide the employer.
LEGAL_FORMS = ("sa", "sas", "ca", "cía", "cia", "ltda")
NO_EMPLOYER = ("", "nan", "none", "confidencial")


def career_skill_profile(clean: DataFrame) -> DataFrame:
    """Hard skills of each career: postings with both, their share of the career's postings, lift and rank.

    A lift above 1 means that the skill is more typical of the career than of all postings.
    Postings without a career or without skills are left out of all counts.
    """
    skills = F.array_distinct(F.transform(F.split("habilidades_hard", r"\|"), lambda s: F.lower(utrim(s))))
    postings = clean.where("carreras_afines is not null and habilidades_hard is not null").select(
        career_list(F.col("carreras_afines")).alias("careers"), F.filter(skills, lambda s: s != "").alias("skills")
    )
    # A null beside the names stands for all careers or all skills, so one pass counts pairs and totals.
    every = lambda names: F.explode(F.array_append(names, F.lit(None)))
    cells = postings.select(every("careers").alias("career"), "skills").select("career", every("skills").alias("skill"))
    cells = materialize(cells.groupBy("career", "skill").agg(F.count("*").alias("n")))
    of_career = cells.where("career is not null and skill is null").select("career", F.col("n").alias("n_career"))
    of_skill = cells.where("career is null and skill is not null").select("skill", F.col("n").alias("n_skill"))
    total = cells.where("career is null and skill is null").select(F.col("n").alias("n_all"))
    pairs = cells.where("career is not null and skill is not null").join(of_career, "career").join(of_skill, "skill")
    share = F.col("n") / F.col("n_career")
    rank = F.dense_rank().over(Window.partitionBy("career").orderBy(F.desc("n")))
    return pairs.join(F.broadcast(total)).select(  # one row
        "career", "skill", "n", (100 * F.col("n") / F.col("n_career")).alias("pct_of_career"),
        (share / (F.col("n_skill") / F.col("n_all"))).alias("lift"), rank.alias("rank"),
    )


def salary_drivers(clean: DataFrame, careers: list[str], penalty: float = 1.0) -> DataFrame:
    """Effects on the logarithm of the minimum salary, by ridge regression: predictor, coef, n.

    Predictors are years of experience, a postgraduate degree, remote and hybrid work, and each
    of ``careers``. Spark sums the products of every two values that a posting has; only that
    matrix, as wide as the list of careers, is solved outside. Without postings there are no rows.
    """
    names = ["experiencia", "maestria", "remoto", "hibrido", *(CAREER_PREFIX + c for c in careers), INTERCEPT]
    salary = F.col("salario_min")
    paid = clean.where((salary > 0) & (salary < float("inf")))
    flag = lambda name, when: F.struct(F.lit(name).alias("name"), F.when(when, 1.0).otherwise(0.0).alias("x"))
    fixed = F.array(
        F.struct(F.lit("experiencia").alias("name"), F.coalesce("experiencia_min", F.lit(0.0)).alias("x")),
        flag("maestria", F.col("requiere_maestria")),
        flag("remoto", F.col("modalidad") == "Remoto"),
        flag("hibrido", F.col("modalidad") == "Híbrido"),
        flag(INTERCEPT, F.lit(True)),
        F.struct(F.lit(_TARGET).alias("name"), F.log(salary).alias("x")),
    )
    known = F.array_intersect(career_list(F.coalesce("carreras_afines", F.lit(""))), F.array(*map(F.lit, careers)).cast("array<string>"))
    related = F.transform(known, lambda c: F.struct(F.concat(F.lit(CAREER_PREFIX), c).alias("name"), F.lit(1.0).alias("x")))
    values = paid.select(F.filter(F.concat(fixed, related), lambda v: v["x"] != 0).alias("v"))
    pairs = values.select(F.explode("v").alias("a"), "v").select("a", F.explode("v").alias("b"))
    sums = pairs.groupBy(F.col("a.name").alias("a"), F.col("b.name").alias("b")).agg(F.sum(F.col("a.x") * F.col("b.x")).alias("s"), F.count("*").alias("n"))
    at = {name: i for i, name in enumerate([*names, _TARGET])}
    matrix, counts = np.zeros((len(at), len(at))), np.zeros(len(at), int)
    for a, b, s, n in sums.collect():  # at most one row for every two predictors
        matrix[at[a], at[b]] = s
        if a == b:
            counts[at[a]] = n
    schema = "predictor string, coef double, n bigint"
    if not counts[at[INTERCEPT]]:
        return clean.sparkSession.createDataFrame([], schema)
    penalties = np.full(len(names), penalty)
    penalties[at[INTERCEPT]] = 0
    coefs = np.linalg.solve(matrix[:-1, :-1] + np.diag(penalties), matrix[:-1, -1])
    return clean.sparkSession.createDataFrame([(name, float(c), int(n)) for name, c, n in zip(names, coefs, counts)], schema)


def employers_by_career(clean: DataFrame) -> DataFrame:
    """Employers of each career with their number of different job titles, and their rank by it.

    Spellings that differ in case, punctuation or a legal form at the end are one employer,
    shown by its most frequent spelling. Postings without a named employer are left out.
    """
    name = squish(match_key_part(F.col("empresa")))
    key = F.regexp_replace(name, f"(?: (?:{'|'.join(LEGAL_FORMS)}))+$", "")
    postings = clean.where("carreras_afines is not null").select(
        key.alias("key"), "empresa", squish(match_key_part(F.col("titulo_puesto"))).alias("title"), career_list(F.col("carreras_afines")).alias("careers")
    )
    postings = materialize(postings.where(~F.col("key").isin(*NO_EMPLOYER)))
    spellings = postings.groupBy("key", "empresa").agg(F.count("*").alias("n"))
    names = spellings.groupBy("key").agg(F.min(F.struct(-F.col("n"), "empresa"))["empresa"].alias("employer"))
    titles = postings.select(F.explode("careers").alias("career"), "key", "title").distinct()
    counts = titles.groupBy("career", "key").agg(F.count("*").alias("n")).join(names, "key")
    return counts.select("career", "employer", "n", F.dense_rank().over(Window.partitionBy("career").orderBy(F.desc("n"))).alias("rank"))
