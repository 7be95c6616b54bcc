"""Text quality by gradient-boosted trees over document statistics."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.boosting import BoostedTrees, fit_trees
from sensorwatch.llm.labelled import SAMPLE_ROWS, labelled_sample

#: Documents that score less are of low quality.
LEAST_SCORE = 0.3

STATISTICS = [
    "log_chars", "log_words", "word_length", "letters", "upper_case", "digits", "spaces", "full_stops", "commas", "other_ascii",
    "distinct_words", "most_frequent_word", "repeated_in_a_row", "words_ending_in_symbols", "distinct_lines", "words_per_line",
    "one_letter_words", "symbol_words", "longest_word",
]


def text_statistics(text: str) -> list[float]:
    """The numbers named in STATISTICS, of the whole text; shares are of its bytes, words or lines."""
    raw = text.encode()
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, digits, high = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[128:].sum()
    spaces = counts[[9, 10, 13, 32]].sum()
    other = len(raw) - upper - lower - digits - high - spaces - counts[46] - counts[44]
    n = len(words)
    frequency = Counter(words)
    lines = text.splitlines()
    symbol_ends = sum(not w[-1].isalnum() and w[-1] not in ".,;:?)\"'" for w in words)
    return [
        np.log1p(len(text)), np.log1p(n), len(text) / n, (upper + lower + high) / len(raw), upper / len(raw), digits / len(raw),
        spaces / len(raw), counts[46] / n, counts[44] / n, other / len(raw),
        len(frequency) / n, max(frequency.values()) / n, sum(map(str.__eq__, words, words[1:])) / n, symbol_ends / n,
        len(set(lines)) / len(lines), n / len(lines),
        sum(len(w) == 1 for w in words) / n, sum(not w[0].isalnum() for w in words) / n, np.log1p(max(map(len, frequency))),
    ]


def fit_quality(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> BoostedTrees:
    """Trees fitted on at most ``limit`` of the documents that ``labels`` marks.

    ``labels`` has ``doc_id`` and ``label``, 1 for good texts.  The statistics
    are taken on the executors; only those of the sample reach the driver.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t or "") for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["statistics", "label"])

    sample = labelled_sample(documents, labels, limit).mapInArrow(measure, "statistics array<double>, label int").collect()
    rows = np.array([r["statistics"] for r in sample], float).reshape(len(sample), len(STATISTICS))
    order = np.lexsort(rows.T)  # the same trees in whatever order the rows arrive
    return fit_trees(rows[order], np.array([r["label"] for r in sample], float)[order])


def score_quality(documents: DataFrame, trees: BoostedTrees) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every document; NULL and empty texts are scored too."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(t or "") for t in batch.column(1).to_pylist()], float).reshape(len(batch), len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.score(rows))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, documents.select("doc_id", F.lit(0.0).alias("score")).schema)


def keep_good_documents(documents: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """``documents`` without those that score less than ``least``; all columns stay."""
    trees = fit_quality(documents, labels)
    text = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(t or "") for t in batch.column(text).to_pylist()], float).reshape(len(batch), len(STATISTICS))
            yield batch.filter(pa.array(trees.score(rows) >= least))

    return documents.mapInArrow(keep, documents.schema)
