"""Message-topic jobs: decoding, parsing, relaying, counting, draining, publishing.

The stored topic records are replayed as a file stream in the message-log
schema; on a cluster the same transforms read `kafka_stream(...)` instead.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import utf8_text
from marquee.operators import messages
from marquee.plans.ratings import field_sql
from marquee.session import scratch_path
from marquee.sources import topic_log
from marquee.sources import topics as sources
from marquee.streaming import runner
from marquee.streaming import topics as streams
from marquee.tables import read_table, table_path


def _records_path(data_dir: str) -> str:
    return table_path(data_dir, "topic_records")


def topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with key and value as UTF-8 text."""
    return messages.decode_records(read_table(spark, data_dir, "topic_records"))


TOPIC_DECODE_SQL = """
SELECT topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp",
       decode("key") AS "key", decode(value) AS value FROM topic_records
"""


def rating_lines_topic_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Typed ratings parsed continuously from the rating-lines topic."""
    out = out_path or scratch_path(spark, "rating-lines")
    records = sources.replay_stream(spark, _records_path(data_dir), topics=[messages.RATING_LINES])
    runner.run_append(streams.rating_line_rows(records), out, checkpoint or out + "-checkpoint")
    return spark.read.parquet(out)


RATING_LINES_TOPIC_INGEST_SQL = f"""
WITH l AS (SELECT "partition", "offset", string_split(decode(value), '::') AS p FROM topic_records
           WHERE topic = 'rating-lines')
SELECT "partition", "offset", {field_sql(1, 'INTEGER')} AS user_id, {field_sql(2, 'INTEGER')} AS movie_id,
       {field_sql(3, 'FLOAT')} AS rating, {field_sql(4, 'BIGINT')} AS rated_at FROM l
"""

RELAY_TOPICS = ["user-requests", "rating-lines", "chatter"]


def topic_relay(spark: SparkSession, data_dir: str, target: str | Column = "relay-out",
                topics: list[str] | None = None, pattern: str | None = None, out_path: str | None = None,
                checkpoint: str | None = None) -> DataFrame:
    """Copy records to a target topic as text.

    The source topics are a list (by default all three) or those whose name
    matches a pattern. `target` is one topic, or a column of the records that
    names the topic of each.
    """
    out = out_path or scratch_path(spark, "relay")
    if topics is None and pattern is None:
        topics = RELAY_TOPICS
    records = sources.replay_stream(spark, _records_path(data_dir), topics=topics, pattern=pattern)
    fixed = target if isinstance(target, str) else None
    relayed = streams.relay_rows(records if fixed else records.withColumn("target", target), fixed)
    query = sources.write_stream_to_topic(relayed, checkpoint or out + "-checkpoint", "parquet",
                                          fixed, path=out)
    query.awaitTermination()
    return spark.read.parquet(out)


TOPIC_RELAY_SQL = """
SELECT decode("key") AS "key", decode(value) AS value, topic AS source_topic,
       "partition" AS source_partition, "offset" AS source_offset, 'relay-out' AS topic
FROM topic_records WHERE topic IN ('user-requests', 'rating-lines', 'chatter')
"""


WHOLE = r"[ \t\r\n]*[0-9]{1,18}[ \t\r\n]*"
STARS = r"[ \t\r\n]*[0-9]+(?:\.[0-9]+)?[ \t\r\n]*"
#: What the text of a valid record looks like, by topic.
VALID_RECORDS = {
    messages.USER_REQUESTS: rf"(?s)\A{WHOLE}\z",
    messages.RATING_LINES: rf"(?s)\A{WHOLE}::{WHOLE}::{STARS}::{WHOLE}(?:::.*)?\z",
}


def topic_record_routing(spark: SparkSession, data_dir: str, valid: dict[str, str] | None = None,
                         out_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Send each record to the '-valid' or the '-rejected' topic of its own topic.

    `valid` maps each topic to read to the pattern of its valid records.
    """
    valid = valid or VALID_RECORDS
    passes = F.lit(False)
    for topic, pattern in valid.items():
        passes = passes | (F.col("topic") == topic) & F.coalesce(utf8_text("value").rlike(pattern), F.lit(False))
    target = F.concat("topic", F.when(passes, "-valid").otherwise("-rejected"))
    return topic_relay(spark, data_dir, target, list(valid), out_path=out_path, checkpoint=checkpoint)


TOPIC_RECORD_ROUTING_SQL = rf"""
WITH r AS (SELECT *, decode(value) AS text FROM topic_records WHERE topic IN ('user-requests', 'rating-lines'))
SELECT decode("key") AS "key", text AS value, topic AS source_topic, "partition" AS source_partition, "offset" AS source_offset,
       topic || CASE WHEN regexp_matches(text, CASE topic WHEN 'user-requests' THEN '{VALID_RECORDS[messages.USER_REQUESTS]}'
                                               ELSE '{VALID_RECORDS[messages.RATING_LINES]}' END)
                     THEN '-valid' ELSE '-rejected' END AS topic
FROM r
"""


def topic_replay(spark: SparkSession, data_dir: str, topics: list[str] | None = None, since: str = "2026-06-04 00:00:00+00:00",
                 log_path: str | None = None, out_path: str | None = None, checkpoint: str | None = None,
                 fail_on_data_loss: bool = True) -> DataFrame:
    """Deliver records again from a point in time on, into a target log of their own, each exactly once.

    Each partition starts at its first record of `since` or later and then keeps its order, whatever the
    timestamps of later records. The source is the log at `log_path`; without one, the stored records are
    first put into a new log. Starting again with the same `out_path` and `checkpoint` delivers what is new.
    """
    topics = topics or [messages.USER_REQUESTS, messages.RATING_LINES]
    if log_path is None:
        log_path = scratch_path(spark, "source-log")
        topic_log.append_records(read_table(spark, data_dir, "topic_records").where(F.col("topic").isin(topics)), log_path)
    starting = topic_log.offsets_since(topic_log.read_log(spark, log_path).where(F.col("topic").isin(topics)), since)
    records = topic_log.stream_log(spark, log_path, topics, starting, fail_on_data_loss)
    replayed = records.select("topic", "partition", F.col("offset").alias("source_offset"), utf8_text("key").alias("key"),
                              utf8_text("value").alias("value"), "timestamp")
    out = out_path or scratch_path(spark, "target-log")
    topic_log.write_log(replayed, out, checkpoint or out + "-checkpoint").awaitTermination()
    target = topic_log.read_log(spark, out, replayed.schema.add("offset", "long"))
    return target.select("topic", "partition", F.col("offset").alias("target_offset"), "source_offset", "key", "value", "timestamp")


TOPIC_REPLAY_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic IN ('user-requests', 'rating-lines')),
s AS (SELECT topic, "partition", MIN("offset") AS start FROM r
      WHERE CAST("timestamp" AS TIMESTAMP) >= TIMESTAMP '2026-06-04 00:00:00' GROUP BY ALL)
SELECT topic, "partition", ROW_NUMBER() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS target_offset,
       "offset" AS source_offset, decode("key") AS "key", decode(value) AS value, CAST("timestamp" AS TIMESTAMP) AS "timestamp"
FROM r JOIN s USING (topic, "partition") WHERE "offset" >= start
"""


def topic_word_count(spark: SparkSession, data_dir: str, out_path: str | None = None,
                     checkpoint: str | None = None, console_rows: int = 20) -> DataFrame:
    """Words per one-minute window of the chat topic.

    Each batch prints the first `console_rows` of its own counts; the result holds all of them.
    """
    out = out_path or scratch_path(spark, "word-count")
    records = sources.replay_stream(spark, _records_path(data_dir), topics=[messages.CHATTER])
    runner.run_partial(records, streams.word_counts, out, checkpoint or out + "-checkpoint", streams.added_word_counts,
                       show=runner.print_batch(console_rows) if console_rows else None)
    return streams.added_word_counts(runner.partial_results(spark, out))


TOPIC_WORD_COUNT_SQL = """
WITH w AS (SELECT CAST(time_bucket(INTERVAL 1 MINUTE, "timestamp") AS TIMESTAMP) AS window_start,
                  unnest(string_split(decode(value), ' ')) AS word
           FROM topic_records WHERE topic = 'chatter')
SELECT window_start, word, COUNT(*) AS n FROM w GROUP BY window_start, word
"""


def topic_backlog_drain(spark: SparkSession, data_dir: str, topic: str = messages.USER_REQUESTS,
                        out_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Read a topic's backlog from the earliest record and stop when idle.

    Each run writes only the records new since the saved position into its
    own folder under `out_path` and returns them; with the same checkpoint a
    later run resumes where this one stopped.
    """
    out = out_path or scratch_path(spark, "drain")
    run_dir = f"{out}/run={uuid.uuid4().hex}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        streams.drained_rows(batch).write.mode("overwrite").parquet(f"{run_dir}/batch={batch_id}")

    records = sources.replay_stream(spark, _records_path(data_dir), topics=[topic])
    runner.run_batches(records, handle, checkpoint or out + "-checkpoint")
    try:
        return spark.read.parquet(run_dir).drop("batch")
    except AnalysisException:
        # No new records since the saved position: an empty listing.
        return spark.createDataFrame([], "partition int, offset bigint, key string, value string, timestamp timestamp")


TOPIC_BACKLOG_DRAIN_SQL = """
SELECT "partition", "offset", decode("key") AS "key", decode(value) AS value,
       CAST("timestamp" AS TIMESTAMP) AS "timestamp"
FROM topic_records WHERE topic = 'user-requests'
"""


def publish_user_requests(spark: SparkSession, data_dir: str, topic: str = messages.USER_REQUESTS,
                          topic_path: str | None = None) -> DataFrame:
    """Publish every rating user's id as a JSON message and return what was sent."""
    users = read_table(spark, data_dir, "movie_ratings").select("user_id").distinct()
    out = topic_path or scratch_path(spark, "topic-" + topic)
    sources.publish(messages.user_id_messages(users, topic), "parquet", topic, path=out)
    return spark.read.parquet(out).select("topic", "value")


PUBLISH_USER_REQUESTS_SQL = """
SELECT DISTINCT 'user-requests' AS topic, CAST(user_id AS VARCHAR) AS value FROM movie_ratings
"""
