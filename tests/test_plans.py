"""Physical plans: no Python evaluation, no cartesian products, pruned scans, top-k without a sort."""

from __future__ import annotations

import re

import pytest
from marquee.plans import flights, listings, profiling, ratings, recommend, topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    recommend.popular_movies, recommend.popularity_lists, recommend.popularity_ranking_metrics,
    recommend.movie_mean_baseline_errors, profiling.movie_rating_aggregates,
    profiling.cumulative_movie_volume, profiling.long_tail_split, profiling.rating_activity_histogram,
    profiling.describe_ratings, profiling.missing_value_profile, ratings.enrich_movie_metadata,
    ratings.user_ranked_movie_lists, ratings.personal_ratings_import, ratings.delimited_ratings_load,
    flights.flight_totals_by_route, listings.listing_price_one_feature, topics.topic_decode,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_and_no_cartesian(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = listings.listings_parquet_scan(spark, small_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<listing_id:bigint,neighbourhood_cleansed:string,room_type:string," in plan
    assert "host_id" not in plan.split("ReadSchema:")[1].split(">")[0]


def test_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(ratings.relevant_test_items(spark, small_dir))
    assert "PushedFilters: [IsNotNull(rating)" in plan


def test_popular_list_is_a_scalar_subquery(spark, small_dir):
    plan = _plan(recommend.popularity_lists(spark, small_dir))
    assert "Subquery" in plan


def test_global_ranking_has_no_single_partition_exchange(spark, small_dir):
    from marquee.plans import transport

    plan = _plan(transport.transport_places_by_population(spark, small_dir))
    assert "SinglePartition" not in plan


def test_distinct_raters_shuffle_on_movie_and_user_first(spark, small_dir):
    plan = _plan(profiling.approx_distinct_raters_per_movie(spark, small_dir))
    assert re.search(r"hashpartitioning\(movie_id#\d+L, user_id#\d+L", plan)


def test_distinct_counts_do_not_copy_rows(spark, small_dir):
    assert "Expand" not in _plan(profiling.rating_mean_distinct(spark, small_dir))


def test_movie_sets_are_shuffled_once(spark, small_dir):
    assert _plan(ratings.user_rated_movie_sets(spark, small_dir)).count("Exchange hashpartitioning") == 1
