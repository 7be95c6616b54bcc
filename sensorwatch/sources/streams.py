"""Record streams and their sinks.

Two transports carry the same seven record columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``):

* Kafka, through Spark's Kafka source and sink.  Connection and login
  options are always passed by the caller.
* Parquet folders, through Spark's file source and ``foreachBatch`` writers.
  They stand in for topics where no broker is at hand and let a job be
  replayed from files.

Sinks that must survive retries write each micro-batch into its own
``batch=<id>`` partition with dynamic partition overwrite, so a retried
batch replaces its files instead of adding copies.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorwatch.schemas import RECORD_SCHEMA

BATCH_COLUMN = "batch"


def kafka_options(
    bootstrap_servers: str,
    topics: Sequence[str] | None = None,
    starting_offsets: str | None = "earliest",
    max_offsets_per_trigger: int | None = None,
    extra: Mapping[str, str] | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source or sink.

    ``min_partitions`` splits busy topic partitions into more Spark tasks, so
    that parsing JSON payloads is not limited to one task per topic partition.

    ``extra`` carries the caller's security settings, for instance
    ``{"kafka.security.protocol": ..., "kafka.sasl.mechanism": ...,
    "kafka.sasl.jaas.config": ...}``; nothing is assumed or hard-coded.
    All listed servers are used.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if topics:
        opts["subscribe"] = ",".join(topics)
    if starting_offsets:
        opts["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    opts.update(dict(extra or {}))
    return opts


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Records of the subscribed topics from Spark's Kafka source."""
    return spark.readStream.format("kafka").options(**options).load().select(*RECORD_SCHEMA.fieldNames())


def read_file_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records stored as Parquet files in ``folder``, read as a stream.

    ``file_pattern`` picks files by name (e.g. ``sensor_records.parquet``);
    ``max_files_per_trigger`` caps a micro-batch, the file counterpart of
    ``maxOffsetsPerTrigger``.  Files are taken oldest first, so the replay
    follows arrival order.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*RECORD_SCHEMA.fieldNames())


def is_directory(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a folder (for instance a table of part files)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def read_table_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Records of table ``table`` in ``folder`` as a stream.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is picked by name from ``folder`` and, since one
    task would read all of it, spread over the default parallelism.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if is_directory(spark, path):
        return read_file_stream(spark, path, None, max_files_per_trigger)
    records = read_file_stream(spark, folder, f"{table}.parquet", max_files_per_trigger)
    return records.repartition(spark.sparkContext.defaultParallelism)


def as_record_columns(df: DataFrame) -> DataFrame:
    """``key`` and ``value`` as UTF-8 bytes, plus ``topic``: what a topic
    sink takes."""
    return df.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic"
    )


def _trigger(writer, trigger: Mapping[str, object] | None):
    return writer.trigger(**(dict(trigger) if trigger else {"availableNow": True}))


def write_kafka_batch(df: DataFrame, options: Mapping[str, str]) -> None:
    """Publish the ``key``, ``value`` and ``topic`` rows of a table to their topics."""
    as_record_columns(df).write.format("kafka").options(**options).save()


def write_kafka_stream(
    df: DataFrame,
    options: Mapping[str, str],
    checkpoint: str,
    topic: str | None = None,
    mode: str = "update",
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start a query writing ``key``/``value``/``topic`` rows to Kafka.

    With ``topic`` unset every row goes to the topic named in its ``topic``
    column; a set ``topic`` would override the column for every row.
    """
    writer = as_record_columns(df).writeStream.format("kafka").options(**options)
    if topic:
        writer = writer.option("topic", topic)
    writer = writer.outputMode(mode).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def write_batch_partitions(
    batch: DataFrame, folder: str, batch_id: int, partition_by: Sequence[str] = ("topic",)
) -> None:
    """Write one micro-batch under ``folder`` partitioned by ``partition_by``
    and batch id; writing the same batch again replaces its files."""
    (
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(folder)
    )


def write_folder_stream(
    df: DataFrame,
    folder: str,
    checkpoint: str,
    mode: str = "update",
    trigger: Mapping[str, object] | None = None,
    partition_by: Sequence[str] = ("topic",),
) -> StreamingQuery:
    """Start a query writing each micro-batch to ``folder`` (one sub-folder
    per ``partition_by`` value and batch)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partitions(batch, folder, batch_id, partition_by)

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


def write_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start a query handing every micro-batch to ``handler(batch, batch_id)``."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return _trigger(writer, trigger).start()


def write_parquet_stream(
    df: DataFrame, folder: str, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Start an append-mode query into Spark's exactly-once Parquet file sink."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(folder)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query and raise the first failure after all have ended."""
    failures = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as exc:
            failures.append(exc)
        else:
            if q.exception() is not None:
                failures.append(q.exception())
    if failures:
        raise failures[0]
