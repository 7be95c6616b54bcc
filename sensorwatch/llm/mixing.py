"""Mixing sources to target weights by Poisson replication.

A document of a source that should fill twice its present share appears twice
on average: its number of copies is the Poisson quantile, with the source's
repetition rate as mean, of a uniform number hashed from its id.  The same
seed gives the same mixture on any cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.storage import stored

#: Target weights follow each source's characters to this power: below 1 it
#: lifts small sources, 1 keeps the present mixture.
SMOOTHING = 0.7
SEED = 17
#: exp(-rate) stays well above the smallest double up to this rate; larger
#: rates are the sum of several Poisson numbers.
LARGEST_RATE = 200


def source_sizes(documents: DataFrame) -> DataFrame:
    """Characters of each source, one more per document: ``source``, ``size``."""
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1
    return documents.groupBy("source").agg(F.sum(length).alias("size"))


def smoothed_weights(sizes: DataFrame, power: float = SMOOTHING) -> DataFrame:
    """Target weights ``size ** power``: ``source``, ``weight``."""
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(power)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """How often a source's documents appear on average so that the sources
    fill their weights and the mixture keeps the size of the collection.

    A source without a weight, or with a NULL, NaN or negative one, gets the rate 0.
    Returns ``source``, ``rate``.
    """
    usable = F.when((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight")).otherwise(0.0)
    matched = sizes.join(
        weights.groupBy(F.col("source").alias("_source")).agg(F.max("weight").alias("weight")),
        F.col("source").eqNullSafe(F.col("_source")),
        "left",
    ).select("source", F.col("size").cast("double").alias("size"), usable.alias("weight"))
    totals = matched.agg(F.sum("size").alias("all_sizes"), F.sum("weight").alias("all_weights"))
    rate = F.col("weight") / F.col("all_weights") * F.col("all_sizes") / F.col("size")
    return matched.join(F.broadcast(totals)).select("source", F.coalesce(F.try_divide(rate, F.lit(1.0)), F.lit(0.0)).alias("rate"))


def _poisson_steps(rate: Column) -> Column:
    """P(X <= k) of a Poisson number for k = 0, 1, ... far into its tail."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        p = acc["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(acc["steps"], F.array(F.element_at(acc["steps"], -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])


def mix(documents: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """Documents repeated by their source's rate, in a random order.

    Returns the columns of ``documents`` and ``copy``, 0, 1, ... for the
    repeats of a document (``copy_`` if there is such a column already).  Rows without a source form a source of their own;
    rows with a NULL ``doc_id`` or the same one share their number of copies.
    The rows are dealt to partitions by a hash and sorted by it there, which
    is a random order of the whole.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_RATE)).cast("int")
    steps = stored(
        rates.withColumn("_parts", parts).select(
            F.col("source").alias("_source"), "_parts", _poisson_steps(F.col("rate") / F.col("_parts")).alias("_steps")
        ),
        "mix-rates",
    )

    def drawn(part: Column) -> Column:
        hashed = F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed), part)
        uniform = (F.shiftrightunsigned(hashed, 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.size(F.filter(F.col("_steps"), lambda step: step <= uniform))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), lambda acc, part: acc + drawn(part))
    matched = documents.join(steps, F.col("source").eqNullSafe(F.col("_source")))
    counted = matched.withColumn("_copies", copies).where("_copies > 0").drop("_source", "_parts", "_steps")
    copy = "copy"
    while copy in documents.columns:
        copy += "_"
    place = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), copy)
    repeated = counted.withColumn(copy, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))).drop("_copies")
    return repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")


def mix_sources(documents: DataFrame, power: float = SMOOTHING, seed: int = SEED) -> DataFrame:
    """``documents`` mixed to weights that follow source sizes to ``power``."""
    sizes = stored(source_sizes(documents), "mix-sizes")
    return mix(documents, repetition_rates(sizes, smoothed_weights(sizes, power)), seed)
