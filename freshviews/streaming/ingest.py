"""Stream the ticker topic into the day-partitioned tick table.

The source is the broker topic (``kafka_stream``) or, offline, a folder of
Parquet files holding the same rows (``file_stream``). Each micro-batch is
decoded by the fixed schema and appended; the checkpoint makes a restarted job
resume where it stopped, and the file sink's commit log means a replayed batch
is never written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshviews.sources.messages import TOPIC_SCHEMA, decode_ticks
from freshviews.sources.sinks import overwrite_batch, with_event_date

# Advised trigger interval and per-batch cap of the throttled ingest.
DEFAULT_TRIGGER = "60 seconds"
DEFAULT_MAX_PER_BATCH = 100_000


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic from the latest offset, tolerating offsets lost before the start.

    Needs the Spark Kafka connector on the classpath. Columns are renamed to the
    topic row shape used by the rest of the library.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                      F.col("timestamp").alias("broker_ts"))


def as_glob(path: str) -> str:
    """The path written as a glob that matches only itself.

    A file stream source given a glob accepts a single file as well as a
    folder (a plain path must be a folder).
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows arriving as Parquet files at ``path`` (a folder or a single file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_glob(path))


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic rows arriving as Parquet files at ``path``."""
    return parquet_stream(spark, path, TOPIC_SCHEMA, max_files_per_trigger)


def decoded_tick_stream(messages: DataFrame) -> DataFrame:
    """Decoded tick rows with their UTC event date; no filter, no deduplication."""
    return with_event_date(decode_ticks(messages))


def start_ingest(messages: DataFrame, table_path: str, checkpoint: str,
                 available_now: bool = False, processing_time: str | None = None,
                 fmt: str = "parquet") -> StreamingQuery:
    """Append every micro-batch to the tick table at ``table_path``, partitioned by event date.

    ``fmt`` is the sink's file format (any format with a streaming file sink).
    """
    writer = (decoded_tick_stream(messages).writeStream.format(fmt)
              .option("checkpointLocation", checkpoint)
              .partitionBy("event_date")
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(table_path)


def start_throttled_ingest(messages: DataFrame, table_path: str, checkpoint: str,
                           processing_time: str = DEFAULT_TRIGGER, catch_up: bool = False) -> StreamingQuery:
    """Ingest on a fixed trigger interval, tagging rows with the micro-batch that wrote them.

    With ``catch_up`` the stream reads what already waits without a pause
    between its micro-batches, and ends. The interval keeps a live topic from
    leaving many small batches; those of a backlog are as large as the cap lets them be.

    The per-batch cap is set on the source (``maxOffsetsPerTrigger`` for the
    broker, ``maxFilesPerTrigger`` for files). Each batch overwrites its own
    ``batch_id`` partition, so a replayed batch replaces its rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(decode_ticks(batch), table_path, batch_id)

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if catch_up else writer.trigger(processingTime=processing_time)).start()
