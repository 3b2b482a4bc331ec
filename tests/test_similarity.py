"""Items liked together against a count over all pairs."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from marquee.operators.similarity import best_partners, liked_together


@pytest.mark.parametrize("block", [4, 1000])
def test_equals_a_count_over_all_pairs(spark, block):
    rng = random.Random(5)
    likes = {(u, rng.randrange(40)) for u in range(30) for _ in range(rng.choice([1, 2, 5, 9]))}
    likes |= {(99, m) for m in range(60)}  # one user holds a third of all rows
    users = {m: {u for u, n in likes if n == m} for _, m in likes}
    want = {}
    for a, b in permutations(users, 2):
        if (common := len(users[a] & users[b])) >= 2:
            want.setdefault(a, []).append((-common / len(users[a] | users[b]), -common, b))
    found = {}
    for r in best_partners(liked_together(spark.createDataFrame(sorted(likes), "user_id long, movie_id long"), block=block), 5).collect():
        found.setdefault(r["movie_id"], {})[r["rank"]] = (-r["similarity"], -r["n_common"], r["other_id"])
    assert found == {a: dict(enumerate(sorted(rows)[:5], 1)) for a, rows in want.items()}


def test_no_likes(spark):
    assert liked_together(spark.createDataFrame([], "user_id long, movie_id long")).count() == 0


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    from marquee.operators import similarity

    dealt, spread = [], similarity.spread
    monkeypatch.setattr(similarity, "spread", lambda df, rows, *keys: dealt.append(spread(df, rows, *keys, most=20)) or dealt[-1])
    # 40 users who like the same ten movies: 45 pairs each.
    likes = spark.range(400).selectExpr("id div 10 AS user_id", "id % 10 AS movie_id")
    assert {r["n_common"] for r in liked_together(likes).collect()} == {40}
    assert [df.rdd.getNumPartitions() for df in dealt] == [90]


@pytest.mark.parametrize("least", [1, 2, 3])
def test_missing_ids_and_single_likes(spark, least):
    # User null likes two movies, user 5 has a like without a movie, and only user 4 likes movie 40.
    likes = [(u, m) for u in (1, 2, 3) for m in (10, 20)] + [(1, 30), (2, 30), (4, 40), (4, 10), (None, 10), (None, 20), (5, None), (5, 20)]
    found = liked_together(spark.createDataFrame(likes, "user_id long, movie_id long"), least).where("movie_id < other_id").collect()
    pairs = {(10, 20): (3, 3 / 7), (10, 30): (2, 2 / 5), (20, 30): (2, 2 / 5), (10, 40): (1, 1 / 5)}
    assert {(r["movie_id"], r["other_id"]): (r["n_common"], r["similarity"]) for r in found} == {p: v for p, v in pairs.items() if v[0] >= least}


def test_likes_are_dealt_out_once_by_user_and_never_by_movie(spark, monkeypatch):
    from marquee.operators import similarity

    plan, kept, checkpointed = lambda df: df._jdf.queryExecution().executedPlan().toString(), [], similarity.checkpointed
    monkeypatch.setattr(similarity, "checkpointed", lambda df: kept.append(plan(df)) or checkpointed(df))
    monkeypatch.setattr(similarity, "spread", lambda df, *_: df)
    result = plan(liked_together(spark.range(400).selectExpr("id div 10 AS user_id", "id % 10 AS movie_id").distinct()))
    # Of the exchanges by movie alone, only the one of the counts is left; later steps start from the kept rows.
    assert [len(re.findall(r"Exchange hashpartitioning\(movie_id#\d+L, \d+\)", p)) for p in kept] == [1]
    assert "Range" not in result
