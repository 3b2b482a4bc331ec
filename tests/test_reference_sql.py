"""Each job with reference SQL returns the same rows as that SQL run in DuckDB.

Runs on the smallest scale folder and on the folder of odd rows (nulls,
repeated rows, repeated keys), when present.
"""

from __future__ import annotations

import pytest
from oracle_compare import compare, run_sql

from marquee.plans import activity, flights, listings, profiling, ratings, recommend, retail, topics, transport

CASES = [
    (recommend.popular_movies, recommend.POPULAR_MOVIES_SQL),
    (recommend.popularity_lists, recommend.POPULARITY_LISTS_SQL),
    (recommend.similar_movies, recommend.SIMILAR_MOVIES_SQL),
    (recommend.popularity_ranking_metrics, recommend.POPULARITY_RANKING_METRICS_SQL),
    (recommend.popularity_catalog_coverage, recommend.POPULARITY_CATALOG_COVERAGE_SQL),
    (recommend.movie_mean_baseline_errors, recommend.MOVIE_MEAN_BASELINE_ERRORS_SQL),
    (profiling.table_row_counts, profiling.TABLE_ROW_COUNTS_SQL),
    (profiling.rating_mean_distinct, profiling.RATING_MEAN_DISTINCT_SQL),
    (profiling.movie_rating_aggregates, profiling.MOVIE_RATING_AGGREGATES_SQL),
    (profiling.distinct_users_and_catalog, profiling.DISTINCT_USERS_AND_CATALOG_SQL),
    (profiling.describe_ratings, profiling.DESCRIBE_RATINGS_SQL),
    (profiling.missing_value_profile, profiling.MISSING_VALUE_PROFILE_SQL),
    (profiling.rating_activity_histogram, profiling.RATING_ACTIVITY_HISTOGRAM_SQL),
    (profiling.rating_value_distribution, profiling.RATING_VALUE_DISTRIBUTION_SQL),
    (profiling.cumulative_movie_volume, profiling.CUMULATIVE_MOVIE_VOLUME_SQL),
    (profiling.long_tail_split, profiling.LONG_TAIL_SPLIT_SQL),
    (profiling.activity_means_by_label_model, profiling.ACTIVITY_MEANS_BY_LABEL_MODEL_SQL),
    (profiling.approx_distinct_raters_per_movie, profiling.APPROX_DISTINCT_RATERS_PER_MOVIE_SQL),
    (ratings.ratings_prepare, ratings.RATINGS_PREPARE_SQL),
    (ratings.personal_ratings_import, ratings.PERSONAL_RATINGS_IMPORT_SQL),
    (ratings.ratings_train_test_split, ratings.RATINGS_TRAIN_TEST_SPLIT_SQL),
    (ratings.relevant_test_items, ratings.RELEVANT_TEST_ITEMS_SQL),
    (ratings.user_rated_movie_sets, ratings.USER_RATED_MOVIE_SETS_SQL),
    (ratings.user_ranked_movie_lists, ratings.USER_RANKED_MOVIE_LISTS_SQL),
    (ratings.ratings_repartition_cache, ratings.RATINGS_REPARTITION_CACHE_SQL),
    (ratings.ratings_with_titles, ratings.RATINGS_WITH_TITLES_SQL),
    (ratings.external_movie_key, ratings.EXTERNAL_MOVIE_KEY_SQL),
    (ratings.metadata_release_year, ratings.METADATA_RELEASE_YEAR_SQL),
    (ratings.metadata_join_mixed_keys, ratings.METADATA_JOIN_MIXED_KEYS_SQL),
    (ratings.enrich_movie_metadata, ratings.ENRICH_MOVIE_METADATA_SQL),
    (ratings.delimited_ratings_load, ratings.DELIMITED_RATINGS_LOAD_SQL),
    (ratings.genre_rating_summary, ratings.GENRE_RATING_SUMMARY_SQL),
    (ratings.user_activity_sessions, ratings.USER_ACTIVITY_SESSIONS_SQL),
    (ratings.current_ratings_merge, ratings.CURRENT_RATINGS_MERGE_SQL),
    (retail.retail_customer_daily_spend, retail.RETAIL_CUSTOMER_DAILY_SPEND_SQL),
    (topics.topic_record_routing, topics.TOPIC_RECORD_ROUTING_SQL),
    (flights.flight_column_projection, flights.FLIGHT_COLUMN_PROJECTION_SQL),
    (flights.flight_derived_columns, flights.FLIGHT_DERIVED_COLUMNS_SQL),
    (flights.flight_counts_by_destination, flights.FLIGHT_COUNTS_BY_DESTINATION_SQL),
    (flights.flight_totals_by_route, flights.FLIGHT_TOTALS_BY_ROUTE_SQL),
    (flights.flights_sorted_head, flights.FLIGHTS_SORTED_HEAD_SQL),
    (flights.flight_union_all, flights.FLIGHT_UNION_ALL_SQL),
    (listings.listings_parquet_scan, listings.LISTINGS_PARQUET_SCAN_SQL),
    (listings.listing_columns_by_type, listings.LISTING_COLUMNS_BY_TYPE_SQL),
    (listings.listing_category_index, listings.LISTING_CATEGORY_INDEX_SQL),
    (listings.listing_one_hot_features, listings.LISTING_ONE_HOT_FEATURES_SQL),
    (listings.listing_formula_features, listings.LISTING_FORMULA_FEATURES_SQL),
    (listings.listing_price_one_feature, listings.LISTING_PRICE_ONE_FEATURE_SQL),
    (transport.transport_graph_build, transport.TRANSPORT_GRAPH_BUILD_SQL),
    (transport.transport_places_by_population, transport.TRANSPORT_PLACES_BY_POPULATION_SQL),
    (activity.activity_stairs_stream, activity.ACTIVITY_STAIRS_STREAM_SQL),
    (activity.activity_label_running_count, activity.ACTIVITY_LABEL_RUNNING_COUNT_SQL),
    (activity.activity_cube_stream, activity.ACTIVITY_CUBE_STREAM_SQL),
    (activity.activity_live_vs_history, activity.ACTIVITY_LIVE_VS_HISTORY_SQL),
    (topics.topic_decode, topics.TOPIC_DECODE_SQL),
    (topics.rating_lines_topic_ingest, topics.RATING_LINES_TOPIC_INGEST_SQL),
    (topics.topic_relay, topics.TOPIC_RELAY_SQL),
    (topics.topic_replay, topics.TOPIC_REPLAY_SQL),
    (topics.topic_word_count, topics.TOPIC_WORD_COUNT_SQL),
    (topics.topic_backlog_drain, topics.TOPIC_BACKLOG_DRAIN_SQL),
    (topics.publish_user_requests, topics.PUBLISH_USER_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert compare(job(spark, small_dir).collect(), run_sql(small_dir, sql)) is None


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert compare(job(spark, odd_dir).collect(), run_sql(odd_dir, sql)) is None
