"""Results stay exact when one movie and one user each hold a third of all rows."""

from __future__ import annotations

import math

import pandas as pd

from marquee.operators import ratings


def _skewed_rows():
    # Made-up ratings: movie 7 and user 1 each carry about a third of the rows,
    # with repeats, a null rating and an off-scale value.
    rows = []
    for u in range(2, 302):
        rows.append((u, 7, float(1 + u % 5)))
    for m in range(100, 400):
        rows.append((1, m, float(0.5 + (m % 10) / 2)))
    for i in range(300):
        rows.append((2 + i % 50, 10 + i % 30, float(1 + i % 4)))
    rows += [(1, 7, None), (1, 7, 10.0), (1, 7, 10.0)]
    return rows


def test_skewed_user_lists_match_pandas(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double").repartition(5)
    lists = {r["user_id"]: list(r["movies"]) for r in ratings.user_ranked_movie_lists(df).collect()}
    rated = [(u, m, r) for u, m, r in rows if r is not None]
    heavy = sorted(((-r, m) for u, m, r in rated if u == 1))
    assert lists[1] == [m for _, m in heavy]
    sets = {r["user_id"]: r["n_movies"] for r in ratings.user_rated_movie_sets(df).collect()}
    assert sets[1] == len({m for u, m, _ in rows if u == 1})


def test_movie_sets_of_missing_users_and_movies(spark):
    rows = [(1, 9), (1, 3), (1, 9), (1, None), (2, None), (None, 5), (None, 5)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint").repartition(3)
    found = {r["user_id"]: (r["movies"], r["n_movies"]) for r in ratings.user_rated_movie_sets(df).collect()}
    assert found == {1: ([3, 9], 2), 2: ([], 0), None: ([5], 1)}


def test_ranking_splits_heavy_groups_exactly(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from marquee.operators import ranking

    # Made-up scores: user 1 is heavy (600 rows, many tied scores), others are light.
    rows = [(1, m, float((m * 37) % 50) / 7) for m in range(600)]
    rows += [(u, m, float((u * m) % 11)) for u in range(2, 40) for m in range(5)]
    rows += [(3, 999, None)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, prediction double").repartition(6)
    got = ranking.rank_within(df, ["user_id"], "prediction", "movie_id") \
        .withColumn("rank", F.col("rank").cast("int"))
    w = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), F.col("movie_id").asc())
    want = df.withColumn("rank", F.row_number().over(w).cast("int"))
    key = ["user_id", "movie_id", "prediction", "rank"]
    assert sorted(tuple(r) for r in got.select(*key).collect()) == \
        sorted(tuple(r) for r in want.select(*key).collect())


def test_global_ranking_splits_one_big_group(spark):
    from pyspark.sql import functions as F

    from marquee.operators import ranking

    # Made-up values with many ties; the whole table is one group.
    rows = [(f"p{i:04d}", (i * 7919) % 97) for i in range(700)]
    df = spark.createDataFrame(rows, "id string, population int")
    got = ranking.rank_within(df.withColumn("neg", -F.col("population").cast("double")), [], "neg", "id")
    want = sorted(rows, key=lambda t: (t[1], t[0]))
    assert [(r["id"], r["rank"]) for r in got.orderBy("rank").collect()] == \
        [(pid, i) for i, (pid, _) in enumerate(want, 1)]


def test_more_rows_are_spread_over_more_partitions(spark):
    from marquee.operators.spreading import spread

    df = spark.range(5000).selectExpr("id % 700 AS user_id", "id")
    dealt = spread(df, 5000, "user_id", most=50)
    assert dealt.rdd.getNumPartitions() == 100
    sizes = dealt.groupBy("user_id").count().collect()
    assert len(sizes) == 700 and sum(r["count"] for r in sizes) == 5000
    assert spread(df, 10, "user_id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_session_windows_take_a_bounded_number_of_rows(spark, monkeypatch):
    from marquee.operators import sessions, spreading

    monkeypatch.setattr(sessions, "spread", lambda df, rows, *keys: spreading.spread(df, rows, *keys, most=20))
    events = spark.range(4000).selectExpr("id % 900 AS user_id", "id * 100000 AS rated_at")
    found = sessions.user_sessions(events)
    assert found.rdd.getNumPartitions() == 200
    assert found.agg({"n_ratings": "sum"}).first()[0] == 4000


def test_stretches_are_dealt_out_with_one_time_each(spark, monkeypatch):
    from marquee.operators import sessions

    dealt, spread = [], sessions.spread
    monkeypatch.setattr(sessions, "spread", lambda df, *args: dealt.append(df) or spread(df, *args))
    # User 1: two events in one stretch of 100 s, then one in the next stretch.
    found = sessions.user_sessions(spark.createDataFrame([(1, 210), (1, 290), (1, 305)], "user_id long, rated_at long"), 100).collect()
    assert [tuple(r) for r in found] == [(1, 1, 210, 305, 3, None, 47.5)]
    assert sorted(map(tuple, dealt[0].collect())) == [(1, 210, 80, 2), (1, 305, 0, 1)]


def test_sessions_of_missing_users_and_times(spark):
    from marquee.operators import sessions

    events = [(None, 50), (None, 500), (1, None), (1, None), (1, -250), (1, -150), (1, -49), (1, -49), (2, None)]
    found = sessions.user_sessions(spark.createDataFrame(events, "user_id long, rated_at long"), 100).collect()
    assert {tuple(r) for r in found} == {
        (None, 1, 50, 50, 1, None, None), (None, 2, 500, 500, 1, 450, None),
        (1, 1, -250, -150, 4, None, 100 / 3), (1, 2, -49, -49, 2, 101, 0.0), (2, 1, None, None, 1, None, None)}
