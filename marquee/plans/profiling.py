"""Profiling jobs over the ratings, activity and listings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import profile
from marquee.tables import read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def table_row_counts(spark: SparkSession, data_dir: str, threshold: float = 2.5) -> DataFrame:
    """All rows, rows with a rating, and rows rated above the threshold."""
    return _ratings(spark, data_dir).agg(
        F.count("*").alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.count_if(F.col("rating") > F.lit(threshold)).alias("n_relevant"))


TABLE_ROW_COUNTS_SQL = """
SELECT COUNT(*) AS n_rows, COUNT(rating) AS n_rated, COUNT(*) FILTER (WHERE rating > 2.5) AS n_relevant
FROM movie_ratings
"""


def rating_mean_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean rating with exact distinct user and movie counts.

    Each distinct count scans its own column. Two of them in one aggregate, into which the optimiser also
    turns two subqueries with `count_distinct`, would first copy every row for each and take twice as long.
    """
    ratings = _ratings(spark, data_dir)
    counts = [ratings.select(column).distinct().agg(F.count(column)).scalar().alias(name)
              for column, name in (("user_id", "n_users"), ("movie_id", "n_movies"))]
    return ratings.agg(F.avg(F.col("rating").cast("double")).alias("mean_rating")).select("mean_rating", *counts)


RATING_MEAN_DISTINCT_SQL = """
SELECT AVG(CAST(rating AS DOUBLE)) AS mean_rating, COUNT(DISTINCT user_id) AS n_users,
       COUNT(DISTINCT movie_id) AS n_movies FROM movie_ratings
"""


def movie_rating_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: rows, ratings, rating sum, distinct raters, first and last time."""
    return _ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count("*").alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.sum(F.col("rating").cast("double")).alias("sum_rating"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"))


MOVIE_RATING_AGGREGATES_SQL = """
SELECT movie_id, COUNT(*) AS n_rows, COUNT(rating) AS n_rated, SUM(CAST(rating AS DOUBLE)) AS sum_rating,
       COUNT(DISTINCT user_id) AS n_users, MIN(rated_at) AS first_rated_at,
       MAX(rated_at) AS last_rated_at
FROM movie_ratings GROUP BY movie_id
"""


def distinct_users_and_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ('user', id) for every rating user and ('movie', id) for the catalogue."""
    users = _ratings(spark, data_dir).select(F.col("user_id").alias("id")).distinct()
    movies = read_table(spark, data_dir, "movies").select(F.col("movie_id").alias("id")).distinct()
    return (users.select(F.lit("user").alias("kind"), F.col("id").cast("bigint"))
            .unionByName(movies.select(F.lit("movie").alias("kind"), F.col("id").cast("bigint"))))


DISTINCT_USERS_AND_CATALOG_SQL = """
SELECT DISTINCT 'user' AS kind, user_id AS id FROM movie_ratings
UNION ALL SELECT DISTINCT 'movie', movie_id FROM movies
"""


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each ratings column."""
    return profile.describe(_ratings(spark, data_dir),
                            ["user_id", "movie_id", "rating", "rated_at"])


DESCRIBE_RATINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, s.statistic, s.value FROM (
  SELECT [{{'statistic': 'count', 'value': CAST(COUNT({c}) AS DOUBLE)}},
          {{'statistic': 'mean', 'value': AVG(CAST({c} AS DOUBLE))}},
          {{'statistic': 'stddev', 'value': STDDEV_SAMP(CAST({c} AS DOUBLE))}},
          {{'statistic': 'min', 'value': CAST(MIN({c}) AS DOUBLE)}},
          {{'statistic': 'max', 'value': CAST(MAX({c}) AS DOUBLE)}}] AS l FROM movie_ratings
) t, unnest(t.l) AS u(s)"""
    for c in ("user_id", "movie_id", "rating", "rated_at"))


MISSING_VALUE_TABLES = ("movie_ratings", "activity", "stay_listings")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN counts per column of ratings, activity and listings."""
    parts = [profile.missing_values(read_table(spark, data_dir, t), t) for t in MISSING_VALUE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rating_activity_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """100-bin histograms of ratings per user and per movie."""
    return profile.equal_width_histogram(profile.activity_counts(_ratings(spark, data_dir)), bins)


RATING_ACTIVITY_HISTOGRAM_SQL = """
WITH c AS (SELECT 'user' AS subject, COUNT(*) AS c FROM movie_ratings GROUP BY user_id
           UNION ALL SELECT 'movie', COUNT(*) FROM movie_ratings GROUP BY movie_id),
b AS (SELECT subject, MIN(c) AS lo, MAX(c) AS hi, CAST(MAX(c) - MIN(c) AS DOUBLE) / 100 AS w
      FROM c GROUP BY subject),
x AS (SELECT c.subject, b.lo, b.w,
             CAST(CASE WHEN b.w = 0 THEN 1 ELSE least(floor((c.c - b.lo) / b.w) + 1, 100) END AS INT) AS bin
      FROM c JOIN b USING (subject))
SELECT subject, bin, lo + (bin - 1) * w AS bin_low, lo + (bin - 1) * w + w AS bin_high,
       COUNT(*) AS n_members
FROM x GROUP BY subject, bin, lo, w
"""


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each distinct rating value."""
    return profile.value_shares(_ratings(spark, data_dir), "rating")


RATING_VALUE_DISTRIBUTION_SQL = """
SELECT rating, COUNT(*) AS n, COUNT(*) / (SELECT COUNT(*) FROM movie_ratings WHERE rating IS NOT NULL) AS share
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY rating
"""


def cumulative_movie_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies by falling rating count with running total and running share."""
    return profile.cumulative_volume(_ratings(spark, data_dir))


CUMULATIVE_MOVIE_VOLUME_SQL = """
WITH v AS (SELECT movie_id, COUNT(*) AS volume FROM movie_ratings GROUP BY movie_id),
r AS (SELECT movie_id, volume,
             ROW_NUMBER() OVER (ORDER BY volume DESC, movie_id) AS position,
             SUM(volume) OVER (ORDER BY volume DESC, movie_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_volume
      FROM v)
SELECT movie_id, volume, position, CAST(running_volume AS BIGINT) AS running_volume,
       running_volume / (SELECT COUNT(*) FROM movie_ratings) AS running_share
FROM r
"""


def long_tail_split(spark: SparkSession, data_dir: str, share: float = 0.5) -> DataFrame:
    """Sizes of the popular head and the long tail of movies."""
    return profile.long_tail(_ratings(spark, data_dir), share)


LONG_TAIL_SPLIT_SQL = f"""
WITH c AS ({CUMULATIVE_MOVIE_VOLUME_SQL}),
parts AS (SELECT CASE WHEN running_share <= 0.5 THEN 'head' ELSE 'tail' END AS part, volume FROM c)
SELECT p.part, COUNT(parts.volume) AS n_movies, CAST(COALESCE(SUM(parts.volume), 0) AS BIGINT) AS n_ratings
FROM (VALUES ('head'), ('tail')) p(part) LEFT JOIN parts ON p.part = parts.part GROUP BY p.part
"""


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of ratings per user and per movie."""
    return profile.count_quantiles(profile.activity_counts(_ratings(spark, data_dir)))


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters per movie, computed exactly (well inside any error allowance).

    A HyperLogLog sketch accurate to ~1% needs several kilobytes per movie in
    every task that sees the movie, so with many movies per task the partial
    sketches would outweigh the data. The exact grouped distinct count first
    shuffles on (movie, user), which spreads a heavy movie over many tasks,
    then sends one partial count per movie onward; its cost is bounded by
    the distinct pairs and it never holds a group in one place.
    """
    return _ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("approx_users"))


APPROX_DISTINCT_RATERS_PER_MOVIE_SQL = """
SELECT movie_id, COUNT(DISTINCT user_id) AS approx_users FROM movie_ratings GROUP BY movie_id
"""


def activity_means_by_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric reading column per activity label and model."""
    activity = read_table(spark, data_dir, "activity")
    return profile.group_means(activity, ["gt", "model"])


ACTIVITY_MEANS_BY_LABEL_MODEL_SQL = """
SELECT gt, model, AVG(arrival_time) AS avg_arrival_time, AVG(creation_time) AS avg_creation_time,
       AVG(idx) AS avg_idx, AVG(x) AS avg_x, AVG(y) AS avg_y, AVG(z) AS avg_z
FROM activity GROUP BY gt, model
"""


# Columns of the profiled tables; True marks floating-point columns, where NaN can occur.
PROFILED_COLUMNS = {
    "movie_ratings": [("user_id", False), ("movie_id", False), ("rating", True), ("rated_at", False)],
    "activity": [("arrival_time", False), ("creation_time", False), ("device", False), ("idx", False),
                 ("model", False), ("user_tag", False), ("gt", False), ("x", True), ("y", True),
                 ("z", True)],
    "stay_listings": [("listing_id", False), ("host_id", False), ("host_is_superhost", False),
                      ("neighbourhood_cleansed", False), ("property_type", False),
                      ("room_type", False), ("accommodates", False), ("bathrooms", True),
                      ("bedrooms", True), ("beds", True), ("minimum_nights", False),
                      ("number_of_reviews", False), ("review_scores_rating", True),
                      ("price", True)],
}

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS n_rows, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"COUNT(*) FILTER (WHERE isnan({c}))" if is_float else "CAST(0 AS BIGINT)")
    + f" AS n_nan FROM {t}"
    for t, cols in PROFILED_COLUMNS.items() for c, is_float in cols)
