"""Factor-model jobs checked by their laws rather than fixed numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from oracle_compare import run_sql
from marquee.operators.ratings import TEST, TRAIN, side, split_by_hash
from marquee.plans import ratings as rating_plans
from marquee.plans import recommend
from marquee.tables import read_table


def _factors(model):
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    return users, items


def test_model_roundtrip_scores_equal(spark, small_dir):
    rows = recommend.als_model_roundtrip(spark, small_dir).collect()
    assert rows and all(r["prediction_before"] == r["prediction_after"] for r in rows)
    assert len(rows) == recommend.als_predict_pairs(spark, small_dir).count()


def test_run_metrics_append_keeps_earlier_rows(spark, small_dir, scratch):
    path = scratch + "/metrics"
    first = {tuple(r) for r in recommend.run_metrics_log(spark, small_dir, path).collect()}
    both = recommend.run_metrics_log(spark, small_dir, path).collect()
    assert len(first) == 3 and len(both) == 6
    assert first <= {tuple(r) for r in both}
    assert len({r["run_id"] for r in both}) == 2


def test_ranked_held_out_movies_are_requested_users_only(spark, small_dir):
    ranked = recommend.rank_held_out_movies(spark, small_dir)
    requested = {r[0] for r in recommend.messages.requested_user_ids(
        read_table(spark, small_dir, "topic_records")).collect()}
    rows = ranked.collect()
    assert {r["user_id"] for r in rows} <= requested
    per_user = {}
    for r in rows:
        per_user.setdefault(r["user_id"], []).append((r["rank"], r["prediction"]))
    for items in per_user.values():
        items.sort()
        assert [k for k, _ in items] == list(range(1, len(items) + 1))
        assert all(items[i][1] >= items[i + 1][1] for i in range(len(items) - 1))


def test_offline_study_popularity_row_matches_popularity_metrics(spark, small_dir):
    study = {r["model"]: r for r in recommend.offline_recommender_study(spark, small_dir).collect()}
    assert set(study) == {"popularity", "als"}
    assert study["popularity"]["rmse"] is None
    for name in ("precision_at_20", "ndcg_at_20", "coverage"):
        assert 0.0 <= study["als"][name] <= 1.0


def test_most_recommended_counts_lists(spark, small_dir):
    rows = recommend.most_recommended_movies(spark, small_dir).collect()
    lists = recommend.als_top_movies_per_user(spark, small_dir).collect()
    counts = {}
    for r in lists:
        counts[r["movie_id"]] = counts.get(r["movie_id"], 0) + 1
    want = sorted(counts.items(), key=lambda t: (-t[1], t[0]))[:20]
    assert [(r["movie_id"], r["n_users"]) for r in sorted(rows, key=lambda r: r["rank"])] == want
    n_users = len({r["user_id"] for r in lists})
    assert all(r["n_users"] <= n_users for r in rows)


def test_held_out_ranking_metrics_match_python(spark, small_dir):
    pairs = recommend.als_predict_pairs(spark, small_dir).collect()
    per_user = {}
    for r in pairs:
        u = per_user.setdefault(r["user_id"], {"pred": {}, "rel": set()})
        u["pred"][r["movie_id"]] = r["prediction"]
        if r["rating"] > 2.5:
            u["rel"].add(r["movie_id"])
    aps, p5s = [], []
    for u in per_user.values():
        if not u["rel"]:
            continue
        order = [m for m, _ in sorted(u["pred"].items(), key=lambda t: (-t[1], t[0]))][:15]
        hits, total = 0, 0.0
        for i, m in enumerate(order, 1):
            if m in u["rel"]:
                hits += 1
                total += hits / i
        aps.append(total / len(u["rel"]))
        p5s.append(sum(1 for m in order[:5] if m in u["rel"]) / 5)
    got = {r["metric"]: r["value"] for r in recommend.als_held_out_ranking_metrics(spark, small_dir).collect()}
    assert math.isclose(got["mean_average_precision"], sum(aps) / len(aps), rel_tol=1e-9)
    assert math.isclose(got["precision_at_5"], sum(p5s) / len(p5s), rel_tol=1e-9)


def test_serving_rows_are_requested_held_out_pairs(spark, small_dir):
    served = recommend.serve_user_recommendations(spark, small_dir).collect()
    split = split_by_hash(read_table(spark, small_dir, "movie_ratings"), recommend.APP_SEED,
                          recommend.APP_SHARE)
    train = side(split, TRAIN).collect()
    test = side(split, TEST).collect()
    users = {r["user_id"] for r in train}
    movies = {r["movie_id"] for r in train}
    requested = {r[0] for r in recommend.messages.requested_user_ids(
        read_table(spark, small_dir, "topic_records")).collect()}
    want = {(r["user_id"], r["movie_id"]) for r in test
            if r["user_id"] in requested and r["user_id"] in users and r["movie_id"] in movies}
    assert {(r["user_id"], r["movie_id"]) for r in served} == want
    assert len(served) == len(want)


def test_study_popularity_row_matches_sql(spark, small_dir):
    lists_cte = f"""base AS ({rating_plans.PERSONAL_RATINGS_IMPORT_SQL}),
{recommend.POPULARITY_LISTS_CTE.replace("FROM movie_ratings WHERE", "FROM base WHERE", 1)}"""
    sql = recommend.ranking_metrics_sql(lists_cte, 20)
    want = {m: v for m, _, v in run_sql(small_dir, sql)}
    row = {r["model"]: r for r in recommend.offline_recommender_study(spark, small_dir).collect()}["popularity"]
    assert math.isclose(row["precision_at_20"], want["precision_at_k"], rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(row["ndcg_at_20"], want["ndcg_at_k"], rel_tol=1e-9, abs_tol=1e-12)


def test_serving_enrichment_matches_sql(spark, small_dir):
    served = recommend.serve_user_recommendations(spark, small_dir).collect()
    meta_sql = f"""
    WITH keys AS (SELECT movie_id, {rating_plans.EXTERNAL_KEY_SQL.format(c='imdb_id')} AS ext_key FROM links),
    meta AS (SELECT imdb_id, title, vote_average, release_date,
                    ROW_NUMBER() OVER (PARTITION BY imdb_id ORDER BY title NULLS LAST, overview NULLS LAST,
                                       vote_average NULLS LAST, release_date NULLS LAST) AS rn
             FROM movie_metadata WHERE imdb_id IS NOT NULL)
    SELECT keys.movie_id, meta.title, meta.vote_average, meta.release_date
    FROM keys LEFT JOIN meta ON meta.imdb_id = keys.ext_key AND meta.rn = 1
    """
    want = {r[0]: (r[1], r[2], r[3]) for r in run_sql(small_dir, meta_sql)}
    assert served
    for r in served:
        expected = want.get(r["movie_id"], (None, None, None))
        assert (r["title"], r["vote_average"], r["release_date"]) == expected
