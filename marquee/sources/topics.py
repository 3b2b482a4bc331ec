"""Message-log sources and sinks.

On a cluster, records come from Kafka (`format("kafka")`). The same jobs can
also replay records stored as Parquet in the message-log schema (key, value,
topic, partition, offset, timestamp, timestampType): the replay is a file
stream, so offsets, checkpoints and restarts behave as with a broker. Option
checks reject the mistakes a connector would only report at run time: a
pattern passed as a topic list, a sink with no target topic or no format.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
])

_PATTERN_CHARS = re.compile(r"[*?\[\]()|+^$\\]")


def check_subscription(topics: list[str] | str | None, pattern: str | None) -> None:
    """Exactly one of a topic list or a name pattern; patterns never go in the list."""
    if (topics is None) == (pattern is None):
        raise ValueError("give either a topic list or a topic name pattern")
    names = [topics] if isinstance(topics, str) else list(topics or [])
    if any(_PATTERN_CHARS.search(t) for t in names):
        raise ValueError("topic list holds a pattern; pass it as the pattern instead")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str] | None = None,
                 pattern: str | None = None, starting_offsets: str = "earliest",
                 fail_on_data_loss: bool = True, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka source subscribed to a topic list or a name pattern."""
    check_subscription(topics, pattern)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if pattern is not None:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", ",".join([topics] if isinstance(topics, str) else topics))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().withColumnRenamed("timestampType", "timestamp_type")


def glob_path(path: str) -> str:
    # A brace glob lets the file source accept a single file as well as a folder.
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/{{{tail}}}" if head else f"{{{tail}}}"


def replay_stream(spark: SparkSession, path: str, topics: list[str] | None = None,
                  pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored records (Parquet, message-log schema) read as a stream, filtered by topic."""
    check_subscription(topics, pattern)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(glob_path(path))
    if pattern is not None:
        return records.where(F.col("topic").rlike("^(?:" + pattern + ")$"))
    names = [topics] if isinstance(topics, str) else list(topics)
    return records.where(F.col("topic").isin(names))


def check_sink(fmt: str | None, topic: str | None, df: DataFrame) -> None:
    """A sink needs a format, and a target topic either fixed or per row."""
    if not fmt:
        raise ValueError("sink has no format")
    if fmt == "kafka" and topic is None and "topic" not in df.columns:
        raise ValueError("sink has no target topic: set one or add a 'topic' column")


def to_message_columns(df: DataFrame, topic: str | None = None) -> DataFrame:
    """Key, value (text) and topic columns as a message sink expects them."""
    cols = [F.col("value").cast("string").alias("value")]
    cols.append(F.col("key").cast("string").alias("key") if "key" in df.columns
                else F.lit(None).cast("string").alias("key"))
    cols.append(F.lit(topic).alias("topic") if topic is not None else F.col("topic"))
    return df.select(*cols)


def publish(df: DataFrame, fmt: str, topic: str | None = None, path: str | None = None,
            bootstrap_servers: str | None = None) -> None:
    """Write a batch of messages to Kafka, or append them to a Parquet topic folder."""
    check_sink(fmt, topic, df)
    messages = to_message_columns(df, topic)
    if fmt == "kafka":
        if not bootstrap_servers:
            raise ValueError("kafka sink needs bootstrap servers")
        messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    elif fmt == "parquet":
        if not path:
            raise ValueError("parquet sink needs a path")
        messages.write.mode("append").parquet(path)
    else:
        raise ValueError(f"unsupported message sink format: {fmt}")


def write_stream_to_topic(stream: DataFrame, checkpoint: str, fmt: str, topic: str | None = None,
                          path: str | None = None, bootstrap_servers: str | None = None,
                          available_now: bool = True, processing_time: str | None = None):
    """Start a streaming write of messages to a topic; returns the running query.

    Kafka receives key, value and topic (fixed, or the row's `topic` column);
    the Parquet form appends every column of the stream to a topic folder.
    The checkpoint lets both resume after a restart. The Parquet form then holds each row once; Kafka may
    receive the rows of an interrupted batch again.
    """
    check_sink(fmt, topic, stream)
    if fmt == "kafka":
        if not bootstrap_servers:
            raise ValueError("kafka sink needs bootstrap servers")
        writer = (to_message_columns(stream, topic).writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers))
    elif fmt == "parquet":
        if not path:
            raise ValueError("parquet sink needs a path")
        out = stream if topic is None or "topic" in stream.columns else stream.withColumn("topic", F.lit(topic))
        writer = out.writeStream.format("parquet").option("path", path)
    else:
        raise ValueError(f"unsupported message sink format: {fmt}")
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket as a stream (column `value`); for tests and demos."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
