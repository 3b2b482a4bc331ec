"""Rating preparation, repeatable splits and per-user rating lists.

All functions are DataFrame -> DataFrame. Repeated movies of a user are dropped
before the shuffle that gathers a user's list or set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import centered_rating, hash_bucket, relevance_flag

TRAIN, TEST = "train", "test"


def prepare_ratings(ratings: DataFrame, centre: float = 2.5) -> DataFrame:
    """Typed ratings with a centred score and a 0/1 relevance flag.

    Every input row is kept (repeats, re-rates, nulls and off-scale values);
    the time column is dropped.
    """
    rating = F.col("rating").cast("double")
    return ratings.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("movie_id").cast("int").alias("movie_id"),
        rating.alias("rating"),
        centered_rating(rating, centre).alias("rating_centered"),
        relevance_flag(rating, centre).alias("rating_binary"),
    )


def import_personal_ratings(prepared: DataFrame, personal: DataFrame, links: DataFrame,
                            user_id: int = 0, scale: float = 0.5,
                            centre: float = 2.5) -> DataFrame:
    """Append a personal ratings export to prepared ratings as one user.

    The export's key loses its two-letter prefix and must equal a link's
    `imdb_id` text exactly; matched scores are rescaled to stars. The link
    table is a catalogue keyed by `imdb_id`; the join is an ordinary
    equi-join, so Spark broadcasts it only when its measured size allows.
    """
    matched = (
        personal.select(F.substring(F.col("const"), 3, 1 << 30).alias("imdb_id"),
                        F.col("your_rating"))
        .join(links.select("imdb_id", "movie_id"), "imdb_id", "inner")
    )
    rating = (F.col("your_rating").cast("double") * F.lit(scale))
    imported = matched.select(
        F.lit(user_id).cast("int").alias("user_id"),
        F.col("movie_id").cast("int").alias("movie_id"),
        rating.alias("rating"),
        centered_rating(rating, centre).alias("rating_centered"),
        relevance_flag(rating, centre).alias("rating_binary"),
    )
    return prepared.unionByName(imported)


def split_by_hash(ratings: DataFrame, seed: int = 1492, train_share: float = 0.8,
                  user_col: str = "user_id", item_col: str = "movie_id") -> DataFrame:
    """Rated rows with a `side` column, 'train' or 'test'.

    The side follows from a hash of (seed, user, item), so all rows of one
    pair share a side and the split is independent of partitioning. Rows
    without a rating are left out.
    """
    bucket = hash_bucket(seed, user_col, item_col)
    cut = int(round(train_share * 10000))
    return (ratings.where(F.col("rating").isNotNull())
            .withColumn("side", F.when(bucket < F.lit(cut), F.lit(TRAIN)).otherwise(F.lit(TEST))))


def side(split: DataFrame, which: str) -> DataFrame:
    """Rows of one side of a split, without the side column."""
    return split.where(F.col("side") == which).drop("side")


def relevant_items(test_rows: DataFrame, threshold: float = 2.5,
                   user_col: str = "user_id", item_col: str = "movie_id") -> DataFrame:
    """Per user, the ascending distinct items rated above `threshold`."""
    pairs = (test_rows.where(F.col("rating") > F.lit(threshold))
             .select(F.col(user_col).cast("bigint").alias("user_id"),
                     F.col(item_col).cast("bigint").alias("movie_id"))
             .distinct())
    return pairs.groupBy("user_id").agg(
        F.array_sort(F.collect_list("movie_id")).alias("relevant"))


def user_rated_movie_sets(ratings: DataFrame) -> DataFrame:
    """Per user, the ascending distinct movies rated (null ratings count).

    Each task gathers its part of a user's set before the shuffle, so repeated movies and heavy users are
    reduced there and the ratings need no shuffle of their own.
    """
    return (ratings.groupBy("user_id")
            .agg(F.array_sort(F.collect_set("movie_id")).alias("movies"))
            .withColumn("n_movies", F.size("movies").cast("int")))


def user_ranked_movie_lists(ratings: DataFrame) -> DataFrame:
    """Per user, the movie of every rated row, best rating first, ties by id."""
    rated = ratings.where(F.col("rating").isNotNull())
    ordered = F.array_sort(F.collect_list(
        F.struct((-F.col("rating")).alias("neg_rating"), F.col("movie_id").alias("movie_id"))))
    return (rated.groupBy("user_id")
            .agg(ordered.alias("ordered"))
            .select("user_id", F.transform("ordered", lambda s: s["movie_id"]).alias("movies")))


def working_columns(ratings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Project the columns later jobs need, spread evenly, and keep them.

    Projection happens before persisting, so the cache holds only three
    columns. Range partitioning on (user, movie) uses sampled bounds, so even
    a user holding a large share of all rows is split over several partitions
    while each partition still covers a contiguous key range. The caller
    releases the table with `unpersist()` when done.
    """
    projected = ratings.select("user_id", "movie_id", "rating")
    spread = (projected.repartitionByRange(partitions, "user_id", "movie_id") if partitions
              else projected.repartitionByRange("user_id", "movie_id"))
    return spread.persist()
