"""Tables of records, samples and rules stored as Parquet in one folder."""

from pyspark.sql import DataFrame, SparkSession

from sensorwatch.schemas import RECORD_SCHEMA

SENSOR_RECORDS = "sensor_records"
SENSOR_SAMPLES = "sensor_samples"
ALERT_RECORDS = "alert_records"
ALERT_RULES = "alert_rules"
ALERT_RULE_VERSIONS = "alert_rule_versions"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism.

    A small input stored as one Parquet row group is read by a single task,
    which would then parse every JSON payload alone.  Large inputs already
    have at least that many splits and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_records(spark: SparkSession, folder: str, name: str = SENSOR_RECORDS) -> DataFrame:
    """Records of a topic, in the source's seven columns."""
    return spread(read_table(spark, folder, name).select(*RECORD_SCHEMA.fieldNames()))
