"""Merging ratings from several sources, and what is set aside."""

from __future__ import annotations

from marquee.operators import merging
from marquee.plans.ratings import current_ratings_merge, ratings_repartition_cache
from marquee.tables import read_table

ROWS = [(1, 1, 3.0, 10), (1, 1, 4.0, 10), (1, 1, 2.0, 9), (2, 1, 4.25, 5), (2, 1, None, 6), (2, 2, 0.5, 1), (2, 2, 0.5, 1)]


def test_merging_in_steps_gives_the_same_table(spark):
    rows = merging.typed_candidates(spark.createDataFrame(ROWS, "user_id long, movie_id long, rating float, rated_at long"), "test")
    once = sorted(map(tuple, merging.merge_current(rows).collect()))
    assert once == [(1, 1, 4.0, 10), (2, 2, 0.5, 1)]
    first = merging.merge_current(rows.where("user_id = 2 or rating < 4"))
    assert sorted(map(tuple, merging.merge_current(rows, merging.merge_current(rows, first)).collect())) == once
    assert sorted(r["reason"] for r in merging.unusable(rows).collect()) == ["no rating", "rating off the scale"]


def test_unusable_lines_are_set_aside_with_their_source(spark, small_dir, scratch):
    current_ratings_merge(spark, small_dir, scratch + "/merge")
    aside = {r["source"]: r["count"] for r in spark.read.parquet(scratch + "/merge/quarantine").groupBy("source").count().collect()}
    ratings = read_table(spark, small_dir, "movie_ratings")
    usable = ratings.where("rating * 2 in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)").count()
    assert aside["movie_ratings"] == ratings.count() - usable
    lines = spark.read.parquet(scratch + "/merge/quarantine").where("source = 'rating-lines'")
    known = {bytes(r["value"]).decode("utf-8", "replace") for r in read_table(spark, small_dir, "topic_records").collect()}
    assert aside["rating-lines"] > 0 and {r["raw"] for r in lines.collect()} <= known


def test_reused_ratings_are_released(spark, small_dir):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    ratings_repartition_cache(spark, small_dir).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before
