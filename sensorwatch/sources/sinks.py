"""Batch table sinks: write a result once and read it back."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a Parquet table; fails if it already exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table written by this package."""
    return spark.read.parquet(path)


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """What jobs have written to ``path`` so far: an empty table if they had
    nothing to write or have not run yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def quarantine(spark: SparkSession, rejected: DataFrame, path: str) -> DataFrame:
    """Write rejected rows to a quarantine table at ``path`` and return it."""
    write_table(rejected, path)
    return read_back(spark, path)
