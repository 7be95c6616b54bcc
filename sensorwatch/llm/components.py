"""Connected components by alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.storage import stored


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """The component of every node that has an edge to another node.

    ``edges`` has the long columns ``a`` and ``b``; their direction, repeats,
    self-loops and rows with a NULL end do not matter.  Returns ``node`` and
    ``component``, the smallest node reachable, for all nodes but those
    smallest ones themselves (an empty table without edges).

    A large-star step links the larger neighbours of each node to its smallest
    neighbour, a small-star step links the smaller ones; the edges turn into
    one star per component within a logarithmic number of turns.  Each step
    groups by node with partial minima and joins the minimum back, so a node
    with very many neighbours is split over tasks.  The edges are pairs of
    numbers, so each step stores them in no more files than the cluster has
    cores, however many partitions it shuffles to.
    """
    files = edges.sparkSession.sparkContext.defaultParallelism
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = stored(edges.coalesce(files), job)
    state = _fingerprint(current)
    while True:
        current = stored(_small_star(_large_star(current)).coalesce(files), job)
        before, state = state, _fingerprint(current)
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.union(smallest.select("a", F.col("m").alias("b"))).distinct()
