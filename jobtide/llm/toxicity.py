"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

Features are words and word beginnings; their weights are shared by all severity grades,
which differ in their thresholds only. A feature can only raise the severity, so a text
without any is the least severe. The labelled sample that fits the model is bounded;
every document is scored, over its whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.store import stored
from jobtide.sources.tables import read_table

#: Labelled documents that fit the model, and features that it weighs.
TRAINING_ROWS = 5_000
FEATURES = 600
#: A feature must occur in so many sampled documents.
LEAST_DOCUMENTS = 5
#: Lengths of the word beginnings that count as features.
BEGINNINGS = (4, 5, 6)
#: Distinct separators up to which a text's words are split off at them.
FEW_SEPARATORS = 100
PENALTY, STEPS = 1e-3, 600
#: Chance of any severity above the lowest from which a document is rejected.
REJECT_FROM = 0.5
_WORD = re.compile(r"[^\W\d_]+")
_SEPARATOR = re.compile(r"[\W\d_]")


def _words(text: str | None) -> list[str]:
    """The runs of letters of a text, in lower case.

    A text has few distinct separators as a rule. Replacing each by spaces and splitting
    there costs far less than a search for letters, which looks at every character.
    """
    text = (text or "").lower()
    separators = _SEPARATOR.findall("".join(set(text)))
    if len(separators) > FEW_SEPARATORS:
        return _WORD.findall(text)
    for separator in separators:
        text = text.replace(separator, " ")
    return text.split()


def _named(word: str) -> list[str]:
    """The features of a word: itself and its beginnings."""
    return [word, *(f"{word[:k]}-" for k in BEGINNINGS if len(word) > k)]


def _features(text: str | None) -> tuple[Counter, int]:
    """How often each feature occurs in a text, and the number of words."""
    counts: Counter = Counter()
    words = _words(text)
    for word, n in Counter(words).items():
        for feature in _named(word):
            counts[feature] += n
    return counts, len(words)


def _value(count: float, words: int) -> float:
    """A feature's share of the words, full from a tenth on; ten words are added so that short texts don't jump."""
    return min(1.0, 10 * count / (words + 10))


class SeverityModel:
    """P(grade > k) = sigmoid(weights . features - threshold k)."""

    def __init__(self, places: dict[str, int], weights: np.ndarray, thresholds: np.ndarray) -> None:
        self.weights, self.thresholds = weights, thresholds
        weighed = {name: place for name, place in places.items() if weights[place]}
        self.whole = {name: place for name, place in weighed.items() if not name.endswith("-")}
        self.begun = {name[:-1]: place for name, place in weighed.items() if name.endswith("-")}
        # A word's features all start with its first letters, which tell most words to have none.
        self.starts = {name[: min(BEGINNINGS)] for name in (*self.whole, *self.begun)}

    @classmethod
    def fitted(cls, names: list[str], x: np.ndarray, grades: np.ndarray) -> SeverityModel:
        """Least penalised cost by accelerated gradient steps; thresholds stay in order by construction."""
        levels = int(grades.max(initial=0))
        above = (grades[:, None] > np.arange(levels)).astype(np.float64)
        share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4) if len(grades) else np.empty(0)
        weights, thresholds = np.zeros(x.shape[1]), -np.log(share / (1 - share))
        if not levels:
            return cls({}, weights[:0], np.array([np.inf]))
        scale = x.std(axis=0) + 1e-3
        x = x / scale
        m = np.zeros(len(weights) + levels)
        v = np.zeros_like(m)
        for step in range(1, STEPS + 1):
            p = 1 / (1 + np.exp(np.clip(thresholds - (x @ weights)[:, None], -30, 30)))
            off = (p - above) / len(x)
            slope = np.concatenate([x.T @ off.sum(axis=1) + PENALTY * weights, -off.sum(axis=0)])
            m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
            move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            weights = np.maximum(weights - move[: len(weights)], 0)
            thresholds = np.maximum.accumulate(thresholds - move[len(weights) :])
        return cls({n: i for i, n in enumerate(names)}, weights / scale, thresholds)

    def score(self, text: str | None) -> float:
        """The weighted sum of a text's features."""
        words = _words(text)
        counts: Counter = Counter()
        first, starts, whole, begun = min(BEGINNINGS), self.starts, self.whole, self.begun
        for word in words:
            if word[:first] in starts:
                if word in whole:
                    counts[whole[word]] += 1
                for k in BEGINNINGS:
                    if len(word) > k and word[:k] in begun:
                        counts[begun[word[:k]]] += 1
        return sum(self.weights[place] * _value(n, len(words)) for place, n in counts.items())

    def above(self, texts: Iterable[str | None]) -> np.ndarray:
        """The chance that a text's grade lies above each threshold: one row per text."""
        scores = np.array([self.score(text) for text in texts], np.float64)
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -30, 30)))

    def rejects(self, texts: Iterable[str | None]) -> np.ndarray:
        return self.above(texts)[:, 0] >= REJECT_FROM


def fit_severity(documents: DataFrame, grades: DataFrame) -> SeverityModel:
    """A model from ``grades`` (doc_id, grade from 0) of at most ``TRAINING_ROWS`` documents, chosen by a hash of the id."""
    sample = grades.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(TRAINING_ROWS)
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                each = [_features(t.as_py()) for t in part.column("text")]
                ends = np.cumsum([0, *(len(c) for c, _ in each)], dtype=np.int32)
                names = pa.ListArray.from_arrays(ends, pa.array([f for c, _ in each for f in c], pa.string()))
                values = pa.ListArray.from_arrays(ends, pa.array([_value(n, w) for c, w in each for n in c.values()], pa.float32()))
                yield pa.record_batch([part.column("doc_id"), part.column("grade"), names, values], ["doc_id", "grade", "names", "values"])

    rows = stored(labelled.mapInArrow(counted, "doc_id long, grade int, names array<string>, values array<float>"), "features")
    n, mean = rows.agg(F.count("*"), F.avg("grade")).first()
    if not n or not mean:  # nothing labelled, or nothing toxic: no text is rejected
        return SeverityModel.fitted([], np.zeros((n, 0)), np.zeros(n, int))
    # How far the grades of documents with a feature lie from the mean, in standard errors.
    each = rows.select("grade", F.explode(F.arrays_zip("names", "values")).alias("f")).select("grade", "f.names", "f.values")
    strength = F.abs(F.sum((F.col("grade") - F.lit(mean)) * F.col("values"))) / F.sqrt(F.sum(F.col("values") * F.col("values")))
    chosen = each.groupBy("names").agg(F.count("*").alias("n"), strength.alias("strength")).where(F.col("n") >= LEAST_DOCUMENTS)
    names = [r["names"] for r in chosen.orderBy(F.desc("strength"), "names").limit(FEATURES).collect()]
    places = {name: i for i, name in enumerate(names)}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.zeros((batch.num_rows, len(places)), np.float32)
            for row, found, values in zip(x, batch.column("names").to_pylist(), batch.column("values").to_pylist(), strict=True):
                for name, value in zip(found, values, strict=True):
                    if name in places:
                        row[places[name]] = value
            yield pa.record_batch([batch.column("grade"), pa.array([row.tobytes() for row in x], pa.binary())], ["grade", "x"])

    table = rows.select("grade", "names", "values").mapInArrow(placed, "grade int, x binary").toArrow()
    x = np.frombuffer(b"".join(table.column("x").to_pylist()), np.float32).reshape(-1, len(names))
    return SeverityModel.fitted(names, x, table.column("grade").to_numpy())


def severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Per document: doc_id, toxicity (chance of any grade above 0), expected_severity, toxic.

    Null and empty texts are scored as texts without features. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = shared.value.above(text.as_py() for text in batch.column("text"))
            first = above[:, 0]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(first), pa.array(above.sum(axis=1)), pa.array(first >= REJECT_FROM)],
                ["doc_id", "toxicity", "expected_severity", "toxic"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, toxicity double, expected_severity double, toxic boolean")


def severity_grades(labels: DataFrame) -> DataFrame:
    """Grades from 0/1 labels: 0 not toxic, 1 toxic in an otherwise good text, 2 toxic in a poor one."""
    return labels.select("doc_id", F.expr("CASE WHEN toxic = 0 THEN 0 WHEN toxic = 1 THEN 2 - coalesce(quality, 0) END").alias("grade"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the severity model does not reject.

    Every row is judged by its own text: repeated rows alike, rows without a doc_id as well.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_severity(documents, severity_grades(labels)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~shared.value.rejects(text.as_py() for text in batch.column("text"))))

    return documents.mapInArrow(run, documents.schema)


def toxic_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity of every document of the ``documents`` table, by a model fitted to ``labels``."""
    documents = read_table(spark, base_dir, "documents")
    return severity(documents, fit_severity(documents, severity_grades(read_table(spark, base_dir, "labels"))))
