"""Rating preparation, splitting, per-user lists and catalogue lookups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marquee.functions import release_year, utf8_text
from marquee.operators import catalog, merging, messages, popularity, ratings, sessions
from marquee.plans.recommend import STUDY_SEED, STUDY_SHARE, split_sql
from marquee.session import checkpointed, scratch_path
from marquee.tables import read_table

log = logging.getLogger(__name__)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def ratings_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings with centred rating and relevance flag; every row kept."""
    return ratings.prepare_ratings(_ratings(spark, data_dir))


PREPARE_SELECT_SQL = """CAST(user_id AS INT) AS user_id, CAST(movie_id AS INT) AS movie_id,
       CAST(rating AS DOUBLE) AS rating, CAST(rating AS DOUBLE) - 2.5 AS rating_centered,
       CASE WHEN rating IS NULL THEN NULL WHEN CAST(rating AS DOUBLE) - 2.5 > 0 THEN 1.0 ELSE 0.0 END
         AS rating_binary"""

RATINGS_PREPARE_SQL = f"SELECT {PREPARE_SELECT_SQL} FROM movie_ratings"


def personal_ratings_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings plus the personal export as user 0."""
    prepared = ratings.prepare_ratings(_ratings(spark, data_dir))
    return ratings.import_personal_ratings(prepared, read_table(spark, data_dir, "personal_ratings"),
                                           read_table(spark, data_dir, "links"))


PERSONAL_RATINGS_IMPORT_SQL = f"""
SELECT {PREPARE_SELECT_SQL} FROM movie_ratings
UNION ALL
SELECT 0, CAST(l.movie_id AS INT), p.your_rating * 0.5, p.your_rating * 0.5 - 2.5,
       CASE WHEN p.your_rating IS NULL THEN NULL WHEN p.your_rating * 0.5 - 2.5 > 0 THEN 1.0 ELSE 0.0 END
FROM personal_ratings p JOIN links l ON substr(p.const, 3) = l.imdb_id
"""


def ratings_train_test_split(spark: SparkSession, data_dir: str, seed: int = STUDY_SEED,
                             train_share: float = STUDY_SHARE) -> DataFrame:
    """Rated rows labelled 'train' or 'test' by a keyed hash of the pair."""
    return ratings.split_by_hash(_ratings(spark, data_dir), seed, train_share)


RATINGS_TRAIN_TEST_SPLIT_SQL = f"SELECT user_id, movie_id, rating, rated_at, side FROM ({split_sql(STUDY_SEED, STUDY_SHARE)})"


def relevant_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the test movies rated above 2.5."""
    split = ratings.split_by_hash(_ratings(spark, data_dir), STUDY_SEED, STUDY_SHARE)
    return ratings.relevant_items(ratings.side(split, ratings.TEST))


RELEVANT_TEST_ITEMS_SQL = f"""
WITH split AS ({split_sql(STUDY_SEED, STUDY_SHARE)})
SELECT user_id, list(DISTINCT movie_id ORDER BY movie_id) AS relevant
FROM split WHERE side = 'test' AND rating > 2.5 GROUP BY user_id
"""


def user_rated_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the sorted distinct movies rated."""
    return ratings.user_rated_movie_sets(_ratings(spark, data_dir))


USER_RATED_MOVIE_SETS_SQL = """
SELECT user_id, list(DISTINCT movie_id ORDER BY movie_id) AS movies,
       CAST(COUNT(DISTINCT movie_id) AS INT) AS n_movies
FROM movie_ratings GROUP BY user_id
"""


def user_ranked_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the movie of each rated row, best rating first."""
    return ratings.user_ranked_movie_lists(_ratings(spark, data_dir))


USER_RANKED_MOVIE_LISTS_SQL = """
SELECT user_id, list(movie_id ORDER BY rating DESC, movie_id) AS movies
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def ratings_repartition_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings' working columns, spread over the cluster and kept while several jobs reuse them.

    Here the kept table is counted and written to the checkpoint folder, then
    released; the written copy is returned.
    """
    kept = ratings.working_columns(_ratings(spark, data_dir))
    try:
        rows, written = kept.count(), checkpointed(kept)
        log.info("kept %d ratings", rows)
        return written
    finally:
        kept.unpersist()


RATINGS_REPARTITION_CACHE_SQL = "SELECT user_id, movie_id, rating FROM movie_ratings"


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings joined with movie titles."""
    return catalog.with_titles(_ratings(spark, data_dir), read_table(spark, data_dir, "movies")) \
        .select("user_id", "movie_id", "rating", "rated_at", "title")


RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title
FROM movie_ratings r JOIN movies m ON r.movie_id = m.movie_id
"""


def external_movie_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link's external key, 'tt' plus a zero-padded number."""
    return catalog.external_keys(read_table(spark, data_dir, "links"))


EXTERNAL_KEY_SQL = """CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
  THEN printf('tt%07d', CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS BIGINT)) END"""

EXTERNAL_MOVIE_KEY_SQL = f"SELECT movie_id, {EXTERNAL_KEY_SQL.format(c='imdb_id')} AS ext_key FROM links"


def metadata_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year parsed from each metadata row's date text."""
    meta = read_table(spark, data_dir, "movie_metadata")
    return meta.select("imdb_id", "release_date", release_year("release_date").alias("release_year"))


RELEASE_YEAR_SQL = """CASE WHEN regexp_full_match(regexp_replace(split_part({c}, '-', 1), '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
  THEN TRY_CAST(regexp_replace(split_part({c}, '-', 1), '^\\s+|\\s+$', '', 'g') AS INT) END"""

METADATA_RELEASE_YEAR_SQL = (
    f"SELECT imdb_id, release_date, {RELEASE_YEAR_SQL.format(c='release_date')} AS release_year "
    "FROM movie_metadata")


def metadata_join_mixed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links joined to metadata on a numeric id stored as text on one side."""
    return catalog.join_on_numeric_text(read_table(spark, data_dir, "links"),
                                        read_table(spark, data_dir, "movie_metadata"))


METADATA_JOIN_MIXED_KEYS_SQL = """
SELECT l.movie_id, l.tmdb_id, m.imdb_id, m.title
FROM links l JOIN movie_metadata m
  ON l.tmdb_id = CASE WHEN regexp_full_match(regexp_replace(m.tmdb_id, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
                      THEN TRY_CAST(regexp_replace(m.tmdb_id, '^\\s+|\\s+$', '', 'g') AS BIGINT) END
"""


def enrich_movie_metadata(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The top-k popular movies with external key, title, overview, vote and year."""
    ranked = popularity.popular_movies(_ratings(spark, data_dir), None, k)
    return catalog.enrich_movie_metadata(ranked, read_table(spark, data_dir, "links"),
                                         read_table(spark, data_dir, "movie_metadata"))


ENRICH_MOVIE_METADATA_SQL = f"""
WITH s AS (SELECT movie_id, COUNT(*) AS n, SUM(CAST(rating AS DOUBLE)) AS s
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id),
ranked AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY s / n * ln(n) DESC, n, movie_id) AS INT) AS rank,
                  movie_id FROM s),
top AS (SELECT * FROM ranked WHERE rank <= 20),
keys AS (SELECT movie_id, {EXTERNAL_KEY_SQL.format(c='imdb_id')} AS ext_key FROM links),
meta AS (SELECT imdb_id, title, overview, vote_average, release_date,
                ROW_NUMBER() OVER (PARTITION BY imdb_id ORDER BY title NULLS LAST, overview NULLS LAST,
                                   vote_average NULLS LAST, release_date NULLS LAST) AS rn
         FROM movie_metadata WHERE imdb_id IS NOT NULL)
SELECT top.rank, top.movie_id, keys.ext_key, meta.title, meta.overview, meta.vote_average,
       {RELEASE_YEAR_SQL.format(c='meta.release_date')} AS release_year
FROM top LEFT JOIN keys ON top.movie_id = keys.movie_id
LEFT JOIN meta ON meta.imdb_id = keys.ext_key AND meta.rn = 1
"""


def _rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    records = messages.topic_rows(read_table(spark, data_dir, "topic_records"), messages.RATING_LINES)
    return records.select(utf8_text("value").alias("line"))


def delimited_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings parsed from the '::'-separated lines on the rating topic."""
    return messages.parse_rating_lines(_rating_lines(spark, data_dir))


def field_sql(i: int, kind: str) -> str:
    """SQL typing field i (1-based) of a split line `p`, null when not a valid number."""
    f = f"regexp_replace(p[{i}], '^\\s+|\\s+$', '', 'g')"
    if kind in ("INTEGER", "BIGINT"):
        return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS {kind}) END"
    return f"TRY_CAST({f} AS {kind})"


DELIMITED_RATINGS_LOAD_SQL = f"""
WITH l AS (SELECT string_split(decode(value), '::') AS p FROM topic_records WHERE topic = 'rating-lines')
SELECT {field_sql(1, 'INTEGER')} AS user_id, {field_sql(2, 'INTEGER')} AS movie_id,
       {field_sql(3, 'FLOAT')} AS rating, {field_sql(4, 'BIGINT')} AS rated_at FROM l
"""


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue genre: movies, rated rows, mean rating and distinct raters."""
    return catalog.genre_summary(_ratings(spark, data_dir), read_table(spark, data_dir, "movies"))


GENRE_RATING_SUMMARY_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies),
pm AS (SELECT movie_id, COUNT(*) AS n, SUM(CAST(rating AS DOUBLE)) AS s FROM movie_ratings
       WHERE rating IS NOT NULL GROUP BY movie_id),
sums AS (SELECT genre, COUNT(DISTINCT g.movie_id) AS n_movies, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS n_ratings,
                SUM(s) / SUM(n) AS mean_rating
         FROM g LEFT JOIN pm ON g.movie_id = pm.movie_id GROUP BY genre),
raters AS (SELECT genre, COUNT(DISTINCT r.user_id) AS n_users FROM movie_ratings r JOIN g ON r.movie_id = g.movie_id
           WHERE r.rating IS NOT NULL GROUP BY genre)
SELECT sums.genre, n_movies, n_ratings, mean_rating, CAST(COALESCE(n_users, 0) AS BIGINT) AS n_users
FROM sums LEFT JOIN raters ON sums.genre = raters.genre
"""


def user_activity_sessions(spark: SparkSession, data_dir: str, max_gap: int = 86400) -> DataFrame:
    """Each user's rating times split into sessions at pauses of more than `max_gap` seconds."""
    return sessions.user_sessions(_ratings(spark, data_dir), max_gap)


USER_ACTIVITY_SESSIONS_SQL = """
WITH g AS (SELECT user_id, rated_at, rated_at - LAG(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS gap FROM movie_ratings),
s AS (SELECT user_id, rated_at, CASE WHEN gap > 86400 THEN gap END AS pause FROM g),
n AS (SELECT *, CAST(1 + COUNT(pause) OVER (PARTITION BY user_id ORDER BY rated_at) AS INT) AS session FROM s)
SELECT user_id, session, MIN(rated_at) AS started_at, MAX(rated_at) AS ended_at, COUNT(*) AS n_ratings, MAX(pause) AS gap_before,
       CASE WHEN COUNT(*) > 1 THEN (MAX(rated_at) - MIN(rated_at)) / (COUNT(*) - 1) END AS mean_gap
FROM n GROUP BY user_id, session
"""


def current_ratings_merge(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One current rating per user and movie, from the rating history and then the rating topic.

    Writes the table of the history to `out_path`/history, the table with the
    topic's lines merged into it to `out_path`/current, and what neither could
    use to `out_path`/quarantine.
    """
    out = out_path or scratch_path(spark, "current-ratings")
    history = merging.typed_candidates(_ratings(spark, data_dir), "movie_ratings")
    lines = _rating_lines(spark, data_dir).select("line", *messages.parse_rating_line())
    lines = merging.typed_candidates(lines, messages.RATING_LINES)
    merging.merge_current(history).write.parquet(out + "/history")
    merging.merge_current(lines, spark.read.parquet(out + "/history")).write.parquet(out + "/current")
    merging.unusable(history.unionByName(lines)).write.parquet(out + "/quarantine")
    return spark.read.parquet(out + "/current")


CURRENT_RATINGS_MERGE_SQL = f"""
WITH c AS (SELECT user_id, movie_id, rating, rated_at FROM movie_ratings UNION ALL SELECT * FROM ({DELIMITED_RATINGS_LOAD_SQL})),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS place FROM c
      WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
        AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2))
SELECT user_id, movie_id, rating, rated_at FROM r WHERE place = 1
"""
