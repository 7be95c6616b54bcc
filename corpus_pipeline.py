"""A training corpus from raw documents, stage by stage.

Bad texts go, one document of each near-duplicate class stays, personal data
is masked, sources are mixed to their target weights, and the rest is packed
into token sequences.  Every stage works on all that its predecessor kept and
is stored before the next one reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.mixing import mix_sources
from sensorwatch.llm.near_texts import drop_near_duplicates
from sensorwatch.llm.packing import default_tokenizer, pack
from sensorwatch.llm.personal_data import mask_personal_data
from sensorwatch.llm.quality import keep_good_documents
from sensorwatch.llm.storage import stored
from sensorwatch.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learnt from the labels finds good enough."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return keep_good_documents(docs, labels)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class that shares 80% of its runs of five words."""
    return drop_near_duplicates(docs)


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated by their source's rate, in random order."""
    return mix_sources(docs).select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2,048 ids, as pieces of documents."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_copies),
    ("personal_data", mask_private),
    ("mixing", mix),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is stored and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
