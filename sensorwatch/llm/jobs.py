"""The operators applied to a folder of tables.

Each job takes a session and the folder that holds ``documents``,
``embeddings``, ``labels`` and ``pages`` as Parquet, reads its whole table and
returns the whole result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm import alignment, bpe
from sensorwatch.llm.labelled import fold
from sensorwatch.llm.mixing import mix_sources
from sensorwatch.llm.near_texts import near_duplicates
from sensorwatch.llm.near_vectors import near_duplicate_vectors
from sensorwatch.llm.nearest import nearest_vectors
from sensorwatch.llm.packing import default_tokenizer, pack
from sensorwatch.llm.page_text import extract_main_text
from sensorwatch.llm.personal_data import KINDS, find_personal_data, span_list
from sensorwatch.llm.quality import LEAST_SCORE as LEAST_QUALITY
from sensorwatch.llm.quality import fit_quality, score_quality
from sensorwatch.llm.sharding import shard_documents
from sensorwatch.llm.storage import stored
from sensorwatch.llm.toxicity import LEAST_SCORE as LEAST_TOXICITY
from sensorwatch.llm.toxicity import fit_toxicity, score_toxicity
from sensorwatch.llm.whitening import fit_whitening, identity_error, whiten
from sensorwatch.sources.tables import read_table

#: Kinds of personal data whose spans depend on their own text alone.
BASE_KINDS = ["email", "ip", "card", "phone"]


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 shards of equal row counts, equal texts together."""
    return shard_documents(read_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, by its id."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_vectors(embeddings.where("vec_id % 100 = 0"), embeddings)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of vectors with the same label and a cosine of 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four folds out of five."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    trees = fit_quality(documents, labels.where(fold("doc_id", 5) != 0))
    return _decided(score_quality(documents, trees), fold("doc_id", 5) == 0, LEAST_QUALITY)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three folds out of four."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    weights, constant = fit_toxicity(documents, labels.where(fold("doc_id", 4) != 2))
    return _decided(score_toxicity(documents, weights, constant), fold("doc_id", 4) == 2, LEAST_TOXICITY)


def _decided(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    predicted = (F.col("score") >= least).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page and its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 80% of their runs of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4, percent=80)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated so that small sources weigh more, in random order."""
    return mix_sources(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, spans and a digest of the base kinds' spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["rank"].isin([KINDS.index(k) for k in BASE_KINDS]))
    return found.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with checksums of its ids and of what they decode to."""
    tokens = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), default_tokenizer()), default_tokenizer())
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up, with a checksum of the groups."""
    aligned = stored(alignment.align(read_table(spark, folder, "documents"), *alignment.default_tokenizers()), "aligned-tokens")
    found = alignment.describe(aligned, alignment.link_counts(aligned))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest components of every embedding, freed of correlation and scaled to unit variance.

    Embeddings are read in steps of 1/64.  Those that are NULL or hold NULL,
    non-finite or astronomic numbers are left out, and so are those of another
    length than most; repeated rows count as often as they occur.
    ``deviation`` is NULL where the exact number does not fit a long.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(1 << 40)))
    sound = read_table(spark, folder, "embeddings").where(finite & (F.size("embedding") > 0))
    lengths = sound.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    steps = F.transform(F.when(finite, F.col("embedding")), lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = sound.where(F.size("embedding") == (lengths["length"] if lengths else 0)).select("vec_id", steps.alias("x"))
    model = fit_whitening(rows, "x")
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n).cast("long")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    whitened = whiten(rows.withColumn("deviation", deviation), "x", model)
    error = identity_error(whitened, len(model.eigenvalues), model.n)
    explained = F.array(*[F.lit(float(e / model.variance)) for e in model.eigenvalues]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
