"""Comparing the rows of each group pair by pair, in tiles of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_tiles(rows: DataFrame, keys: list[str], row_id: str, block_rows: int) -> DataFrame:
    """``rows`` dealt to tiles so that any two rows of a group meet in one.

    A group with more than ``block_rows`` rows is cut into blocks of about
    that size by a hash of ``row_id``; each row then goes to the tile of its
    block with every block of the group.  Adds ``tile_left``, ``tile_right``
    and ``block``; grouped by ``keys``, ``tile_left`` and ``tile_right``, a
    tile holds two blocks, or one if both are the same.
    """
    large = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") > block_rows)
        .withColumn("_blocks", F.ceil(F.col("_n") / block_rows).cast("int"))
        .drop("_n")
    )
    blocks = F.coalesce("_blocks", F.lit(1))
    return (
        rows.join(large, keys, "left")
        .withColumn("block", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("tile_left", F.least("block", "_other"))
        .withColumn("tile_right", F.greatest("block", "_other"))
        .drop("_blocks", "_other")
    )
