"""The file-based message log: start offsets, missing records, restarts, failed and repeated batches."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marquee.plans.topics import topic_replay
from marquee.sources import topic_log
from marquee.sources.topics import RECORD_SCHEMA


def records(spark, offsets, topic="a", partition=0):
    """Made-up records whose value is their offset; every third one comes twice."""
    rows = spark.createDataFrame([(o,) for o in offsets for _ in range(1 + (o % 3 == 0))], "offset long")
    return rows.select(F.lit(None).cast("binary").alias("key"), F.col("offset").cast("string").cast("binary").alias("value"),
                       F.lit(topic).alias("topic"), F.lit(partition).alias("partition"), "offset",
                       F.timestamp_seconds(F.col("offset") * 10).alias("timestamp"), F.lit(0).alias("timestamp_type")).to(RECORD_SCHEMA)


def copy(spark, source, target, checkpoint, change=lambda df: df, **options):
    stream = topic_log.stream_log(spark, source, **options).select("topic", "partition", "value", F.col("offset").alias("source_offset"))
    topic_log.write_log(change(stream), target, checkpoint).awaitTermination()
    return contents(spark, target)


def contents(spark, path):
    schema = "topic string, partition int, offset long, source_offset long, value binary"
    rows = topic_log.read_log(spark, path, spark.createDataFrame([], schema).schema).collect()
    assert all(int(bytes(r["value"])) == r["source_offset"] for r in rows)
    return sorted((r["topic"], r["partition"], r["offset"], r["source_offset"]) for r in rows)


@pytest.fixture()
def paths(scratch):
    return [os.path.join(scratch, name) for name in ("source", "target", "checkpoint")]


def test_restart_goes_on_behind_the_saved_offsets(spark, paths):
    topic_log.append_records(records(spark, [0, 1, 2, 5, 6]).union(records(spark, range(3), "b", 2)), paths[0])
    want = [("a", 0, i, o) for i, o in enumerate([0, 1, 2, 5, 6])] + [("b", 2, i, i) for i in range(3)]
    assert copy(spark, *paths) == want == copy(spark, *paths)
    topic_log.append_records(records(spark, [9, 10]), paths[0])
    assert copy(spark, *paths) == sorted(want + [("a", 0, 5, 9), ("a", 0, 6, 10)])


def test_start_offsets_and_topics(spark, paths):
    source = records(spark, range(8)).union(records(spark, range(4), "b"))
    topic_log.append_records(source, paths[0])
    starting = topic_log.offsets_since(source, "1970-01-01 00:00:35+00:00")
    assert starting == {"a": {"0": 4}, "b": {"0": 4}}
    assert copy(spark, *paths, topics=["a"], starting=starting) == [("a", 0, i, i + 4) for i in range(4)]


def test_missing_records_fail_the_query_unless_allowed(spark, paths):
    for part in ([0, 1], [2, 3], [6, 7]):
        topic_log.append_records(records(spark, part), paths[0])
    os.remove(os.path.join(paths[0], "commits", "000000000001.json"))
    with pytest.raises(StreamingQueryException, match="are gone"):
        copy(spark, *paths)
    assert [r[3] for r in copy(spark, *paths, fail_on_data_loss=False)] == [0, 1, 6, 7]


def test_failed_batch_leaves_nothing(spark, paths):
    for part in (range(100), range(100, 200)):
        topic_log.append_records(records(spark, part), paths[0])

    def break_late(df):
        return df.where(F.when(F.col("source_offset") == 199, F.raise_error(F.lit("stopped"))).otherwise(True))

    with pytest.raises(StreamingQueryException):
        copy(spark, *paths, change=break_late)
    assert contents(spark, paths[1]) == []
    assert copy(spark, *paths) == [("a", 0, i, i) for i in range(200)]


def test_repeated_batch_appears_once(spark, paths):
    topic_log.append_records(records(spark, range(5)), paths[0])
    want = copy(spark, *paths)
    # As after a crash between the commit of the log and that of the query.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(paths[2], "commits", name))
    assert copy(spark, *paths) == want and len(os.listdir(os.path.join(paths[1], "segments"))) == 1


def test_taken_and_falling_offsets_are_refused(spark, paths):
    topic_log.append_records(records(spark, range(5)), paths[0])
    with pytest.raises(Exception, match="already taken"):
        topic_log.append_records(records(spark, [4, 5]), paths[0])
    falling = records(spark, [7, 8]).orderBy(F.desc("offset")).coalesce(1)
    with pytest.raises(Exception, match="do not rise"):
        falling.write.format("topic_log").mode("append").option("path", paths[0]).save()
    assert topic_log.read_log(spark, paths[0]).count() == 5


def test_replay_twice_changes_nothing(spark, small_dir, paths):
    first = topic_replay(spark, small_dir, log_path=None, out_path=paths[1], checkpoint=paths[2])
    rows = first.count()
    places = first.groupBy("topic", "partition").agg(F.count("*").alias("n"), F.max("target_offset").alias("last")).collect()
    assert rows and all(p["n"] == p["last"] + 1 for p in places)
    assert topic_replay(spark, small_dir, out_path=paths[1], checkpoint=paths[2]).count() == rows
