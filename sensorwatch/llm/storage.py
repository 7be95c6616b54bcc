"""Intermediate tables in the cluster's shared checkpoint folder."""

from pyspark.sql import DataFrame

from sensorwatch.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Cuts the lineage, so a lost executor costs a re-read, and gives the
    optimiser the real size of the table, by which it chooses its joins.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
