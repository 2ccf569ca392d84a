"""URLs accepted or rejected by site rules, and where no rule fits by character language models.

The URLs that rules decide teach two Markov models of variable order, one of accepted and
one of rejected URLs: the chance of a character after the three before it is smoothed with
that after two, one and none, as far as a context has been seen (Witten-Bell). A URL's score
is the difference of its log-likelihoods under the two models, divided by its length.
A fifth of the URLs that rules decide teaches nothing; on these the score from which a URL is
accepted is calibrated.

Characters fall into an alphabet of 32 symbols, so the models have 32^4 entries at most,
whatever the number of URLs; that bound allows their broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtide.llm.store import stored
from jobtide.sources.tables import read_table

#: (host, start of the path, verdict): a rule fits its host and all subdomains; the longest that fits wins.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ORDER = 3
SYMBOLS = 32
#: Steps of the score, in nats a character, among which the calibration looks for the best.
SCORE_STEP = 0.01
#: One in so many of the URLs that rules decide is held out for the calibration.
HELD_OUT = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#``, in lower case; then up to ``?``, ``#``. Empty without it."""
    mark = F.instr(url, "://")
    after = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    part = lambda k: F.regexp_extract(after, r"^([^/?#]*+)([^?#]*+)", k)
    return F.translate(part(1), UPPER, LOWER), part(2)


def _fitting(host: Column, path: Column, rules, pick) -> Column:
    longest = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    return F.coalesce(*(F.when(F.concat(F.lit("."), host).endswith("." + h) & path.startswith(p), F.lit(pick(h, p, v))) for h, p, v in longest))


def _symbols(url: Column) -> Column:
    """A URL in 32 symbols: letters, ``0`` for digits, four marks, ``?`` for the rest; after three marks of its beginning."""
    text = F.translate(F.translate(F.coalesce(url, F.lit("")), UPPER, LOWER), "123456789", "000000000")
    return F.concat(F.lit("?" * ORDER), F.regexp_replace(text, r"[^a-z0./:-]", "?"))


def _models(grams: DataFrame) -> DataFrame:
    """``gram``, ``ratio``: log of the last character's chance among accepted URLs over that among rejected ones."""
    classes = ("allow", "block")
    table = None
    for order in range(ORDER + 1):
        end = F.substring("gram", ORDER + 1 - order, order + 1)
        level = grams.groupBy(end.alias("end")).agg(*(F.sum(c).alias(c) for c in classes))
        context = Window.partitionBy(F.substring("end", 1, order))
        shorter = {c: F.lit(1 / SYMBOLS) for c in classes}
        if table is not None:
            level = level.withColumn("shorter", F.substring("end", 2, order)).join(table, "shorter")
            shorter = {c: F.col(f"p_{c}") for c in classes}
        chances = []
        for c in classes:
            seen, kinds = F.sum(c).over(context), F.sum((F.col(c) > 0).cast("int")).over(context)
            chances.append(F.when(seen > 0, (F.col(c) + kinds * shorter[c]) / (seen + kinds)).otherwise(shorter[c]).alias(f"q_{c}"))
        table = level.select(F.col("end").alias("shorter"), *chances).toDF("shorter", *(f"p_{c}" for c in classes))
    return table.select(F.col("shorter").alias("gram"), F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def judged_urls(urls: DataFrame, rules=RULES) -> DataFrame:
    """``urls`` (id, url) with host, path, rule, score and verdict.

    A null or empty URL, and one without ``://``, has an empty host and path; it is judged by
    the models like any other. Without accepted or without rejected URLs to learn from,
    URLs that no rule fits are allowed. If those held out are all accepted or all rejected, the
    score is calibrated on every URL that rules decide. Repeated ids are judged by themselves.
    """
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    rows = urls.select("id", "url", host.alias("host"), path.alias("path")).withColumn("row", F.monotonically_increasing_id())
    rows = rows.withColumn("rule", _fitting(F.col("host"), F.col("path"), rules, lambda h, p, v: h + p))
    rows = rows.withColumn("ruled", _fitting(F.col("host"), F.col("path"), rules, lambda h, p, v: v))
    # By the URL itself, so that copies stay together.
    rows = stored(rows.withColumn("held", F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0), "urls")
    symbols = _symbols(F.col("url"))
    grams = F.transform(F.sequence(F.lit(1), F.length("s") - ORDER), lambda i: F.substring("s", i, F.lit(ORDER + 1)))
    spelled = rows.withColumn("s", symbols).where(F.length("s") > ORDER).select("row", F.when(~F.col("held"), F.col("ruled")).alias("taught"), F.explode(grams).alias("gram"))
    counts = spelled.groupBy("gram").agg(*(F.sum(F.coalesce((F.col("taught") == c).cast("long"), F.lit(0))).alias(c) for c in ("allow", "block")))
    models = stored(_models(stored(counts, "grams")), "models")
    scores = spelled.join(F.broadcast(models), "gram").groupBy("row").agg(F.avg("ratio").alias("score"))
    scored = stored(rows.join(scores, "row", "left").withColumn("score", F.coalesce("score", F.lit(0.0))), "scores")

    step = F.floor(F.col("score") / SCORE_STEP)
    shares = scored.where("ruled is not null").groupBy("held", step.alias("step")).agg(*(F.count(F.when(F.col("ruled") == c, 1)).alias(c) for c in ("allow", "block")))
    totals = shares.collect()  # two rows at most for each step of the score, which is bounded
    held = [r for r in totals if r["held"]]
    used = held if any(r["allow"] for r in held) and any(r["block"] for r in held) else totals
    steps = {r["step"]: [0, 0] for r in used}
    for r in used:
        steps[r["step"]] = [steps[r["step"]][0] + r["allow"], steps[r["step"]][1] + r["block"]]
    threshold = _threshold([(step, *counts) for step, counts in steps.items()])
    verdict = F.coalesce("ruled", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return scored.select("id", "host", "path", "rule", verdict.alias("verdict"), "score")


def _threshold(steps: list[tuple[int, int, int]]) -> float:
    """The score that best parts accepted from rejected URLs, both counting alike."""
    allowed, blocked = sum(s[1] for s in steps), sum(s[2] for s in steps)
    if not allowed or not blocked:
        return float("-inf")
    steps = sorted(steps, reverse=True)
    best, at, right, wrong = 0.0, float("-inf"), 0, 0
    for (step, allow, block), (below, *_) in zip(steps, [*steps[1:], steps[-1]], strict=True):
        right, wrong = right + allow, wrong + block
        if (gain := right / allowed - wrong / blocked) > best:
            best, at = gain, (step + below + 1) / 2 * SCORE_STEP  # halfway to the next score that occurs
    return at


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every URL of the ``pages`` table."""
    pages = read_table(spark, base_dir, "pages")
    return judged_urls(pages.select(F.col("page_id").alias("id"), "url")).withColumnRenamed("id", "page_id")
