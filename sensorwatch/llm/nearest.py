"""Nearest neighbours by a block matrix join over 8-bit product tiles."""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.llm.vectors import Quantised, as_matrix, usable

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
#: Rows of each side multiplied at once.
QUERY_STRIP, CANDIDATE_STRIP = 256, 4096


def nearest_vectors(queries: DataFrame, candidates: DataFrame, neighbours: int = 10) -> DataFrame:
    """The candidates at the smallest Euclidean distance from each query.

    Both tables have ``vec_id``, unique, and ``embedding``.  A vector is never
    its own neighbour; NULL and zero vectors, those with NULL or non-finite
    components and rows without a ``vec_id`` take no part, and only vectors of equal length are compared.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    distance in double precision; ties go to the smaller ``vec_id``, and a
    query has fewer rows if there are fewer candidates.

    Both sides are cut into blocks that meet in tiles.  In a tile, the error
    bounds of the 8-bit products leave few candidates per query; those are
    measured exactly and merged by heaps.  Each tile returns its best ones.
    """
    sides = []
    for side, rows, block_rows in (("q", queries, QUERY_BLOCK), ("c", candidates, CANDIDATE_BLOCK)):
        rows = rows.where(F.col("vec_id").isNotNull() & usable("embedding")).select("vec_id", "embedding", F.size("embedding").alias("length"))
        blocks = max(1, -(-rows.count() // block_rows))
        sides.append((side, rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), blocks))
    (_, asked, query_blocks), (_, offered, candidate_blocks) = sides
    dealt = [
        asked.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1)))).select(
            "length", F.col("block").alias("i"), F.col("other").alias("j"), F.lit(True).alias("is_query"), "vec_id", "embedding"
        ),
        offered.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).select(
            "length", F.col("other").alias("i"), F.col("block").alias("j"), F.lit(False).alias("is_query"), "vec_id", "embedding"
        ),
    ]

    def search(tile: pa.Table) -> pa.Table:
        is_query, ids = (tile.column(c).to_numpy(zero_copy_only=False) for c in ("is_query", "vec_id"))
        vectors = as_matrix(tile.column("embedding"))
        lefts, rights = np.flatnonzero(is_query), np.flatnonzero(~is_query)
        best: dict[int, list[tuple[float, int]]] = {}
        for c in range(0, len(rights), CANDIDATE_STRIP):
            some = rights[c : c + CANDIDATE_STRIP]
            right = Quantised(vectors[some])
            for q in range(0, len(lefts), QUERY_STRIP):
                strip = lefts[q : q + QUERY_STRIP]
                for row, near in zip(strip, _near(vectors, ids, strip, some, right, neighbours)):
                    best[row] = heapq.nsmallest(neighbours, heapq.merge(best.get(row, []), near))
        flat = [(int(ids[row]), vec_id, distance) for row, near in best.items() for distance, vec_id in near]
        query_id, vec_id, score = zip(*flat) if flat else ((), (), ())
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})

    found = dealt[0].union(dealt[1]).groupBy("length", "i", "j").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _near(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, candidates: np.ndarray, right: Quantised, neighbours: int) -> list:
    """The best candidates of each query as sorted (distance, id)."""
    left = Quantised(vectors[queries])
    product, error = left.products(right)
    squares = np.square(left.norm)[:, None] + np.square(right.norm)[None, :]
    error = 2 * error + 1e-12 * squares
    squares -= 2 * product
    highest = squares + error
    own = ids[queries][:, None] == ids[candidates][None, :]
    highest[own] = np.inf
    k = min(neighbours, highest.shape[1]) - 1
    enough = np.partition(highest, k, axis=1)[:, k]
    possible = (squares - error <= enough[:, None]) & ~own
    out = []
    for row, query in enumerate(queries):
        some = candidates[possible[row]]
        distance = np.sqrt(np.square(vectors[some] - vectors[query]).sum(axis=1))
        order = np.lexsort((ids[some], distance))[:neighbours]
        out.append(list(zip(distance[order].tolist(), ids[some][order].tolist())))
    return out
