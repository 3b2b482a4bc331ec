"""Streams over several files equal the batch result, also across a restart."""

from __future__ import annotations

import os

import pytest
from oracle_compare import compare
from pyspark.sql import functions as F

from marquee.plans import activity as activity_plans
from marquee.plans import retail
from marquee.plans import topics as topic_plans
from marquee.sources import topics as sources
from marquee.streaming import activity, runner
from marquee.streaming import topics as streams
from marquee.tables import read_table


def test_label_counts_survive_restart(spark, small_dir, scratch):
    readings = read_table(spark, small_dir, "activity")
    src = os.path.join(scratch, "src")
    chunks = readings.withColumn("_part", F.abs(F.hash("device", "idx", "arrival_time")) % 3).cache()
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    schema = readings.schema
    for p in range(3):
        chunks.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(src)
        stream = activity.file_stream(spark, src, schema, "parquet", 1)
        runner.run_complete(activity.label_counts(stream), out, ck)
        got = runner.latest_result(spark, out).collect()
        want = activity.label_counts(chunks.where(F.col("_part") <= p).drop("_part")).collect()
        assert compare(got, want) is None


def test_cube_stream_equals_batch_cube(spark, small_dir, scratch):
    readings = read_table(spark, small_dir, "activity")
    src = os.path.join(scratch, "src")
    for p in range(3):
        readings.where(F.abs(F.hash("device", "idx")) % 3 == p).coalesce(1).write.mode("append").parquet(src)
    stream = activity.file_stream(spark, src, readings.schema, "parquet", 1)
    out = os.path.join(scratch, "out")
    runner.run_complete(activity.cube_means(stream), out, out + "-ck")
    got = runner.latest_result(spark, out).collect()
    assert compare(got, activity.cube_means(readings).collect()) is None
    levels = {r["level"] for r in got}
    assert levels == {"gt_model", "gt", "model", "all"}


def test_ingest_restart_has_no_loss_or_repeat(spark, small_dir, scratch):
    readings = read_table(spark, small_dir, "activity")
    folder = os.path.join(scratch, "files")
    first = readings.where(F.col("idx") % 2 == 0)
    second = readings.where(F.col("idx") % 2 == 1)
    first.repartition(2).write.option("ignoreNullFields", "false").json(folder)
    out, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    activity_plans.ingest_readings(spark, folder, "readings_a", out, ck)
    second.repartition(2).write.mode("append").option("ignoreNullFields", "false").json(folder)
    table = activity_plans.ingest_readings(spark, folder, "readings_b", out, ck)
    cols = readings.columns
    assert compare(table.select(*cols).collect(), readings.collect()) is None
    assert spark.sql("SELECT COUNT(*) FROM readings_b").first()[0] == readings.count()


def test_topic_replay_resumes_from_checkpoint(spark, small_dir, scratch):
    records = read_table(spark, small_dir, "topic_records")
    src = os.path.join(scratch, "records")
    records.where(F.col("offset") % 2 == 0).coalesce(1).write.parquet(src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def run():
        stream = sources.replay_stream(spark, src, topics=["rating-lines"])
        runner.run_append(streams.rating_line_rows(stream), out, ck)

    run()
    records.where(F.col("offset") % 2 == 1).coalesce(1).write.mode("append").parquet(src)
    run()
    want = streams.rating_line_rows(records.where(F.col("topic") == "rating-lines")).collect()
    assert compare(spark.read.parquet(out).collect(), want) is None


def test_backlog_drain_second_run_returns_only_new(spark, small_dir, scratch):
    records = read_table(spark, small_dir, "topic_records").where(F.col("topic") == "user-requests")
    folder = os.path.join(scratch, "data")
    src = os.path.join(folder, "topic_records.parquet")
    records.where(F.col("partition") == 0).coalesce(1).write.parquet(src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    first = topic_plans.topic_backlog_drain(spark, folder, out_path=out, checkpoint=ck).count()
    records.where(F.col("partition") != 0).coalesce(1).write.mode("append").parquet(src)
    second = topic_plans.topic_backlog_drain(spark, folder, out_path=out, checkpoint=ck).count()
    third = topic_plans.topic_backlog_drain(spark, folder, out_path=out, checkpoint=ck).count()
    assert first == records.where(F.col("partition") == 0).count()
    assert second == records.where(F.col("partition") != 0).count()
    assert third == 0


def test_sink_checks_reject_missing_target(spark):
    df = spark.createDataFrame([("v",)], "value string")
    with pytest.raises(ValueError):
        sources.check_sink(None, "t", df)
    with pytest.raises(ValueError):
        sources.check_sink("kafka", None, df)
    with pytest.raises(ValueError):
        sources.check_subscription(["topic-.*"], None)
    with pytest.raises(ValueError):
        sources.check_subscription(None, None)


def test_memory_table_holds_live_counts(spark, small_dir, scratch):
    readings = read_table(spark, small_dir, "activity")
    src = os.path.join(scratch, "src")
    readings.coalesce(2).write.parquet(src)
    stream = activity.file_stream(spark, src, readings.schema, "parquet", 1)
    runner.run_to_memory(activity.label_counts(stream), "live_label_counts", "complete")
    got = spark.sql("SELECT gt, n FROM live_label_counts").collect()
    assert compare(got, activity.label_counts(readings).collect()) is None


def test_stream_topic_sink_appends_with_target(spark, small_dir, scratch):
    records = read_table(spark, small_dir, "topic_records")
    src = os.path.join(scratch, "records")
    records.write.parquet(src)
    stream = streams.relay_rows(sources.replay_stream(spark, src, pattern="user-.*|chatter"), "copy")
    out = os.path.join(scratch, "topic")
    sources.write_stream_to_topic(stream, out + "-ck", "parquet", "copy", path=out).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == records.where(F.col("topic").isin("user-requests", "chatter")).count()
    assert {r[0] for r in got.select("topic").distinct().collect()} == {"copy"}


def test_interval_trigger_runs_then_stops(spark, small_dir, scratch):
    readings = read_table(spark, small_dir, "activity")
    folder = os.path.join(scratch, "files")
    readings.repartition(3).write.option("ignoreNullFields", "false").json(folder)
    out, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    table = activity_plans.ingest_readings(spark, folder, "readings_interval", out, ck,
                                           available_now=False, processing_time="1 second",
                                           timeout=12)
    assert not spark.streams.active
    assert compare(table.select(*readings.columns).collect(), readings.collect()) is None


def test_daily_spend_survives_restart(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "retail_lines")
    folder = os.path.join(scratch, "data")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for p in range(2):
        part = lines.where(F.pmod(F.hash("invoice_no", "stock_code"), F.lit(2)) == p)
        part.write.mode("append").parquet(os.path.join(folder, "retail_lines.parquet"))
        got = retail.retail_customer_daily_spend(spark, folder, out, ck, files_per_trigger=1)
    assert compare(got.collect(), retail.daily_spend(lines).collect()) is None


def test_amounts_that_are_no_number_count_as_lines(spark):
    rows = spark.sql("""SELECT CAST(1 AS LONG) AS customer_id, TIMESTAMP '2026-01-01 23:59:59+00:00' AS invoice_date, q AS quantity, p AS unit_price
                        FROM VALUES (2, 3.0D), (-1, 4.0D), (1, double('NaN')), (1, double('inf')), (1, NULL) AS t(q, p)""")
    got = retail.daily_spend(rows).collect()
    assert [(str(r["day"]), r["n_lines"], r["spent"], r["returned"]) for r in got] == [("2026-01-01", 5, 6.0, 4.0)]


def test_relay_takes_its_target_from_each_record(spark, small_dir):
    got = topic_plans.topic_relay(spark, small_dir, F.concat("topic", F.lit("-copy")), topics=["chatter"])
    assert {r[0] for r in got.select("topic").distinct().collect()} == {"chatter-copy"}


def test_polls_of_a_live_result_only_grow(spark, small_dir, scratch):
    readings = read_table(spark, small_dir, "activity")
    folder = os.path.join(scratch, "parts")
    readings.limit(0).write.parquet(folder)

    def deliveries():
        for p in range(3):
            readings.where(F.pmod("idx", F.lit(3)) == p).write.mode("append").parquet(folder)
            yield p

    stream = activity.file_stream(spark, folder, readings.schema, "parquet", None)
    polls = [{}, {}, {}]
    for r in activity_plans.poll_label_counts(spark, stream, deliveries(), "polled_counts").collect():
        polls[r["poll"] - 1][r["gt"]] = r["n"]
    for before, after in zip(polls, polls[1:]):
        assert all(after[label] >= n for label, n in before.items())
    assert polls[2] == {r["gt"]: r["n"] for r in activity.label_counts(readings).collect()} != polls[0]


def test_many_batches_leave_few_folders(spark, scratch):
    def added(df):
        return df.groupBy("word").agg(F.sum("n").alias("n"))

    def run(merge, batch_id):
        words = spark.range(batch_id + 1).select((F.col("id") % 3).cast("string").alias("word"), F.lit(1).cast("long").alias("n"))
        merge(spark, batch_id, runner._store(added(words), scratch, batch_id))

    def total():
        return sum(r["n"] for r in runner.partial_results(spark, scratch, 3).collect())

    merge = runner._merging(scratch, added, 3)
    for b in range(30):
        run(merge, b)
        if b in (7, 8, 9, 26, 29):
            assert total() == (b + 1) * (b + 2) / 2
    # The merges up to batches 26 and 29, and the three batches that the last one replaced.
    folders = [x for _, names, _ in os.walk(os.path.join(scratch, "rows")) for x in names if x.startswith("attempt=")]
    assert len(folders) == 5 and len(runner._finished(spark, scratch, fan_in=3)) == 2

    # A merging batch whose end was not recorded runs again after a restart.
    merge = runner._merging(scratch, added, 3)
    for b in (29, 30):
        run(merge, b)
    assert total() == 31 * 32 / 2
