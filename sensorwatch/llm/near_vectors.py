"""Near-duplicate embeddings by 8-bit tile products with error bounds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.components import components
from sensorwatch.llm.storage import stored
from sensorwatch.llm.tiles import deal_tiles
from sensorwatch.llm.vectors import Quantised, as_matrix, usable

BLOCK_ROWS = 4096
STRIP_ROWS = 512


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links and classes of vectors of the same label whose cosine reaches ``threshold``.

    Returns, per row, ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept``
    (the vector is that one).  Vectors without a label, NULL or zero ones and
    those with NULL or non-finite components link with nothing, and so do
    vectors of different length.  Rows without a ``vec_id`` link with nothing
    and have no class; rows with the same one are vectors of their own.  Other
    columns are not read.

    Equal vectors of a label are compared once and counted as many times as
    they occur.  The others of a label meet in tiles; 8-bit products rule out
    all pairs that cannot reach the threshold, the rest is computed in double
    precision.  A tile returns link counts and one star per class, no pairs.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    sound = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding"))
    same = stored(sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vector-classes")
    tiles = deal_tiles(same.withColumn("length", F.size("embedding")), ["label", "length"], "first", BLOCK_ROWS)

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        block, ids, copies = (tile.column(c).to_numpy() for c in ("block", "first", "copies"))
        vectors = as_matrix(tile.column("embedding"))
        units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        units /= np.sqrt(np.square(units).sum(axis=1, keepdims=True))
        lefts, rights = (np.flatnonzero(block == k.as_py()) for k in key[2:])
        right = Quantised(units[rights])
        found_x, found_y = [], []
        for start in range(0, len(lefts), STRIP_ROWS):
            strip = lefts[start : start + STRIP_ROWS]
            product, error = Quantised(units[strip]).products(right)
            x, y = np.nonzero(product + error >= threshold)
            x, y = strip[x], rights[y]
            if key[2] == key[3]:
                x, y = x[x < y], y[x < y]
            for at in range(0, len(x), 1 << 15):
                a, b = x[at : at + (1 << 15)], y[at : at + (1 << 15)]
                linked = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
                found_x.append(a[linked])
                found_y.append(b[linked])
        x, y = (np.concatenate(f) if f else np.zeros(0, int) for f in (found_x, found_y))
        links = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
        lowest = ids.copy()
        while True:  # the smallest id spreads along the tile's links
            before = lowest.copy()
            np.minimum.at(lowest, x, lowest[y])
            np.minimum.at(lowest, y, lowest[x])
            if (before == lowest).all():
                break
        some = links > 0
        return pa.table({"node": ids[some], "links": links[some].astype(np.int64), "lowest": lowest[some]})

    found = stored(tiles.groupBy("label", "length", "tile_left", "tile_right").applyInArrow(compare, "node long, links long, lowest long"), "vector-links")
    classes = components(found.select(F.col("node").alias("a"), F.col("lowest").alias("b")), "vector-components")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    first = F.col("first")
    known = (
        same.join(counts, first == counts["node"], "left")
        .drop("node")
        .join(classes, first == classes["node"], "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_id")
    # rows without an id get the key of no class
    label = F.when(F.col("vec_id").isNotNull(), F.col("label")).alias("label")
    return rows.select("vec_id", label, "embedding").join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
