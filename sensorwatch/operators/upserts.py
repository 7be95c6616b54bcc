"""Idempotent merges into Parquet tables.

Readings merge by record key: a key already in the table is left untouched,
so redeliveries and replays add nothing.  Current alerts keep one row per
(topic, window_start, code, message), the latest update winning; each merge
writes a new snapshot version next to a ledger of the record ids it has
taken in, so merging the same records again changes nothing.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.operators.sensors import dedup_readings
from sensorwatch.schemas import READING_COLUMNS
from sensorwatch.sources.sinks import read_written

RECORD_ID = ["topic", "partition", "offset"]
ALERT_KEY = ["topic", "window_start", "code", "message"]
ALERT_COLUMNS = [*ALERT_KEY[:2], "window_end", "code", "message", "t_avg", "h_avg", "emitted_at", "updates"]
VERSION = "version"
ALERT_TABLE_DDL = (
    "topic STRING, window_start TIMESTAMP, window_end TIMESTAMP, code INT, message STRING, t_avg DOUBLE, "
    "h_avg DOUBLE, emitted_at TIMESTAMP, updates BIGINT, version INT"
)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_readings(spark: SparkSession, readings: DataFrame, table: str) -> None:
    """Insert readings whose record key is new to ``table``.

    Among new records with the same key the smallest (partition, offset)
    wins; unkeyed records are identified by (topic, partition, offset).
    """
    new = dedup_readings(readings)
    existing = _read_or_none(spark, table)
    if existing is not None:
        keys = existing.where(F.col("key").isNotNull()).select("key")
        ids = existing.where(F.col("key").isNull()).select(*RECORD_ID)
        keyed = new.where(F.col("key").isNotNull()).join(keys, "key", "left_anti")
        unkeyed = new.where(F.col("key").isNull()).join(ids, RECORD_ID, "left_anti")
        new = keyed.select(*READING_COLUMNS).unionByName(unkeyed.select(*READING_COLUMNS))
    new.write.mode("append").parquet(table)


def _current_version(spark: SparkSession, table: str) -> int | None:
    snapshots = _read_or_none(spark, f"{table}/alerts")
    if snapshots is None:
        return None
    return snapshots.agg(F.max(VERSION)).first()[0]


def _latest(df: DataFrame) -> DataFrame:
    return df.groupBy(*ALERT_KEY).agg(
        F.max("latest").alias("latest"), F.sum("updates").cast("long").alias("updates")
    )


def merge_alerts(spark: SparkSession, decoded: DataFrame, table: str) -> int:
    """Merge decoded alert records into the current-alert table; returns the
    new snapshot version.

    Records without window start or code are skipped.  Per key the record
    with the latest emit time wins, ties by higher (partition, offset), and
    ``updates`` counts every merged record, redeliveries included.
    """
    version = _current_version(spark, table)
    records = decoded.where(F.col("window_start").isNotNull() & F.col("code").isNotNull())
    if version is not None:
        ledger = spark.read.parquet(f"{table}/merged").where(F.col(VERSION) <= version).select(*RECORD_ID)
        records = records.join(ledger, RECORD_ID, "left_anti")
    latest = F.struct("emitted_at", "partition", "offset", "window_end", "t_avg", "h_avg").alias("latest")
    fresh = records.select(*ALERT_KEY, latest, F.lit(1).cast("long").alias("updates"))
    if version is not None:
        previous = spark.read.parquet(f"{table}/alerts").where(F.col(VERSION) == version)
        previous = previous.select(
            *ALERT_KEY,
            F.struct(
                "emitted_at",
                F.col("last_partition").alias("partition"),
                F.col("last_offset").alias("offset"),
                "window_end",
                "t_avg",
                "h_avg",
            ).alias("latest"),
            "updates",
        )
        fresh = previous.unionByName(fresh)
    merged = _latest(fresh).select(
        *ALERT_KEY,
        "latest.window_end",
        "latest.t_avg",
        "latest.h_avg",
        "latest.emitted_at",
        "updates",
        F.col("latest.partition").alias("last_partition"),
        F.col("latest.offset").alias("last_offset"),
    )
    target = 0 if version is None else version + 1
    _write_version(records.select(*RECORD_ID), f"{table}/merged", target)
    _write_version(merged, f"{table}/alerts", target)
    return target


def _write_version(df: DataFrame, path: str, version: int) -> None:
    (
        df.withColumn(VERSION, F.lit(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(VERSION)
        .parquet(path)
    )


def read_alert_table(spark: SparkSession, table: str) -> DataFrame:
    """The current alerts: the latest snapshot of the table."""
    version = _current_version(spark, table)
    snapshot = read_written(spark, f"{table}/alerts", ALERT_TABLE_DDL).where(F.col(VERSION) == version)
    return snapshot.select(*ALERT_COLUMNS)
