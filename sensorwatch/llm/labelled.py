"""Bounded samples of labelled documents for fitting classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A classifier is fitted on this many labelled documents at most.
SAMPLE_ROWS = 20_000


def fold(doc_id: str, folds: int) -> Column:
    """The document's fold, 0 to ``folds`` - 1, by the CRC-32 of its id as text; 0 without one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``limit`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``; the ids with the smallest hashes
    are taken, which is a random sample.  Labels other than 0 and 1 are
    ignored, and of a document's repeated labels the largest counts.
    """
    chosen = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # no more than ``limit`` ids and labels are broadcast
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
