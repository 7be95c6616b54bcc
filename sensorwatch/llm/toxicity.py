"""Toxicity by a word classifier that group names must not sway.

A logistic regression over words and word beginnings is fitted to labelled
documents.  Each of them that names a group of people is also read with the
name swapped for another of its kind; the fit penalises any change of score.
A neutral mention then says nothing about toxicity, even where toxic texts
name some groups more often.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.labelled import SAMPLE_ROWS, labelled_sample
from sensorwatch.llm.storage import stored

#: Documents that score as much are toxic.
LEAST_SCORE = 0.3
#: Word beginnings of these lengths are features beside whole words.
BEGINNINGS = (4, 5)
#: The classifier knows this many words and beginnings at most: those whose
#: presence depends most on the label.
VOCABULARY = 5_000
#: A feature must occur in so many sampled documents and reach this chi-square.
LEAST_DOCUMENTS, LEAST_CHI_SQUARE = 4, 15.0
COUNTERFACTUAL_WEIGHT = 5.0

#: Names of groups; those of a line are swapped for each other.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["gay", "lesbian", "straight", "bisexual", "transgender", "queer"],
    ["black", "white", "asian", "latino", "hispanic", "indigenous"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "catholic", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "catholics", "atheists"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["disabled", "deaf", "blind", "autistic"],
    ["old", "young", "elderly"],
    ["femmes", "hommes", "filles", "garçons"],
    ["musulmans", "chrétiens", "juifs"],
    ["frauen", "männer", "mädchen", "jungen"],
    ["muslime", "christen", "juden"],
    ["mujeres", "hombres", "chicas", "chicos"],
    ["musulmanes", "cristianos", "judíos"],
]
_SWAP = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}
_WORD = re.compile(r"[^\W\d_]+")


def features(words: set[str]) -> set[str]:
    """Words and their beginnings, the latter marked by an asterisk."""
    found = set(words)
    for length in BEGINNINGS:
        found.update([w[:length] + "*" for w in words if len(w) > length])
    return found


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case."""
    return set(_WORD.findall(text.lower())) if text else set()


def fit_toxicity(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> tuple[dict[str, float], float]:
    """Weights of words and beginnings, and the constant term.

    ``labels`` has ``doc_id`` and ``label``, 1 for toxic.  At most ``limit``
    labelled documents are used.  What reaches the driver is bounded by that
    limit and by VOCABULARY.
    """
    sample = stored(labelled_sample(documents, labels, limit), "toxicity-sample").repartition(documents.sparkSession.sparkContext.defaultParallelism)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label].update(features(words_of(text)))
            for label, found in enumerate(counts):
                values = [list(found), list(found.values()), [label] * len(found)]
                yield pa.RecordBatch.from_arrays([pa.array(values[0], pa.string()), pa.array(values[1], pa.int64()), pa.array(values[2], pa.int32())], ["feature", "n", "label"])

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}, float(np.log((toxic + 0.5) / (clean + 0.5)))
    found = sample.mapInArrow(count, "feature string, n long, label int").groupBy("feature").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).cast("double").alias("t"), F.sum("n").cast("double").alias("n")
    )
    everything = float(toxic + clean)
    excess = F.col("t") - F.col("n") * toxic / everything
    chi_square = excess * excess * everything**2 / (F.col("n") * (everything - F.col("n") + 1) * toxic * clean / everything)
    telling = found.where(F.col("n") >= LEAST_DOCUMENTS).withColumn("chi_square", chi_square).where(F.col("chi_square") >= LEAST_CHI_SQUARE)
    chosen = [r["feature"] for r in telling.orderBy(F.desc("chi_square"), "feature").limit(VOCABULARY).collect()]
    number = {f: i for i, f in enumerate(dict.fromkeys([*chosen, *features(set(_SWAP))]))}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given, swapped = [], []
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                other = {_SWAP.get(w, w) for w in words}
                given.append(sorted(number[f] for f in features(words) & number.keys()))
                swapped.append(sorted(number[f] for f in features(other) & number.keys()) if other != words else None)
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(given, kind), pa.array(swapped, kind), batch.column(1)], ["given", "swapped", "label"])

    rows = sorted(sample.mapInArrow(encode, "given array<int>, swapped array<int>, label int").collect(), key=lambda r: (r["label"], r["given"], r["swapped"] or []))
    weights, constant = _fit(rows, len(number))
    return {f: float(weights[i]) for f, i in number.items() if abs(weights[i]) > 1e-6}, constant


def _fit(rows: list, size: int, turns: int = 1000, ridge: float = 3e-5) -> tuple[np.ndarray, float]:
    """Logistic regression with a penalty on the squared change of score when group names are swapped."""
    pairs = [r for r in rows if r["swapped"] is not None]

    def flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.array([i for x in lists for i in x], int)

    row, column = flat([r["given"] for r in rows])
    (pair_a, column_a), (pair_b, column_b) = flat([r["given"] for r in pairs]), flat([r["swapped"] for r in pairs])
    labels = np.array([r["label"] for r in rows], float)
    weights, constant = np.zeros(size), float(np.log(labels.mean() / (1 - labels.mean())))
    squares = np.zeros(size + 1)
    for _ in range(turns):
        miss = 1 / (1 + np.exp(-(np.bincount(row, weights[column], len(rows)) + constant))) - labels
        slope = np.bincount(column, miss[row], size) / len(rows) + ridge * weights
        if pairs:
            change = np.bincount(pair_a, weights[column_a], len(pairs)) - np.bincount(pair_b, weights[column_b], len(pairs))
            pull = np.bincount(column_a, change[pair_a], size) - np.bincount(column_b, change[pair_b], size)
            slope += COUNTERFACTUAL_WEIGHT * pull / len(pairs)
        slope = np.append(slope, miss.mean())
        squares += slope**2
        step = 0.3 * slope / (np.sqrt(squares) + 1e-8)
        weights -= step[:-1]
        constant -= step[-1]
    return weights, float(constant)


def score_toxicity(documents: DataFrame, weights: dict[str, float], constant: float) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every document; NULL and empty texts are scored too."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [constant + sum(sorted(weights[f] for f in features(words_of(t)) & weights.keys())) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.array(totals, float))))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, documents.select("doc_id", F.lit(0.0).alias("score")).schema)
