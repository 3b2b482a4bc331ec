"""Rating predictions from users, movies and genres, also for movies without any rating.

A prediction is the mean rating plus four effects: how the movie's genres, the
movie itself and the user deviate from what the effects before explain, and how
the user takes to the movie's genres. Each effect is a mean that is drawn
towards zero when few ratings support it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.spreading import spread
from marquee.session import checkpointed

NO_GENRES = "(no genres listed)"


def movie_genres(movies: DataFrame) -> DataFrame:
    """Rows (movie_id, genre) of the pipe-separated `genres`."""
    genres = movies.select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
    return genres.where(F.col("genre") != NO_GENRES).distinct()


def _known(train_rows: DataFrame, genres: DataFrame, support: float) -> DataFrame:
    """(movie_id, known, genres): what a movie and its genres add to the mean, with the list of these genres."""
    by_movie = train_rows.groupBy("movie_id").agg(F.sum("rest").alias("total"), F.count("*").alias("n"))
    by_genre = (by_movie.join(genres, "movie_id").groupBy("genre")
                .agg((F.sum("total") / (F.sum("n") + F.lit(support))).alias("effect")))
    listed = (genres.join(by_genre, "genre", "left").groupBy("movie_id")
              .agg(F.coalesce(F.avg("effect"), F.lit(0.0)).alias("genre_part"), F.array_sort(F.collect_set("genre")).alias("genres")))
    genre_part = F.coalesce("genre_part", F.lit(0.0))
    movie_part = (F.col("total") - F.col("n") * genre_part) / (F.col("n") + F.lit(support))
    return by_movie.join(listed, "movie_id", "full").select(
        "movie_id", (genre_part + F.coalesce(movie_part, F.lit(0.0))).alias("known"), "genres")


def _tastes(rows: DataFrame, support: float) -> DataFrame:
    """(user_id, user_part, tastes): how a user deviates from `rest` in general, and further for each genre."""
    # The null genre stands for all ratings of the user.
    each = F.explode(F.array_append(F.coalesce("genres", F.array().cast("array<string>")), F.lit(None).cast("string")))
    sums = (rows.select("user_id", "rest", each.alias("genre")).groupBy("user_id", "genre")
            .agg(F.sum("rest").alias("total"), F.count("rest").alias("n")))
    own = F.max(F.when(F.col("genre").isNull(), F.col("total") / (F.col("n") + F.lit(support))))
    by_genre = F.collect_list(F.when(F.col("genre").isNotNull(), F.struct("genre", "total", "n")))
    taste = F.transform("by_genre", lambda g: F.struct(
        g["genre"], (g["total"] - g["n"] * F.col("user_part")) / (g["n"] + F.lit(support))))
    return (sums.groupBy("user_id").agg(own.alias("user_part"), by_genre.alias("by_genre"))
            .select("user_id", "user_part", F.map_from_entries(taste).alias("tastes")))


def predict_ratings(train: DataFrame, pairs: DataFrame, movies: DataFrame, support: float = 10.0) -> DataFrame:
    """Distinct (user_id, movie_id) of `pairs` with a `prediction`; train users and movies unknown to both count as average.

    Ratings meet the table of movies once and are then dealt by user. The number of tasks follows the number of
    ratings, so none holds more of them when the table grows.
    """
    mean, n_rows = train.agg(F.avg(F.col("rating").cast("double")), F.count("*")).first()
    rows = train.select("user_id", "movie_id", (F.col("rating").cast("double") - F.lit(mean)).alias("rest"))
    known = checkpointed(_known(rows, movie_genres(movies), support))
    left = rows.join(known, "movie_id", "left").select(
        "user_id", (F.col("rest") - F.coalesce("known", F.lit(0.0))).alias("rest"), "genres")
    tastes = _tastes(spread(left, n_rows, "user_id"), support)

    asked = pairs.select("user_id", "movie_id").distinct().join(known, "movie_id", "left").join(tastes, "user_id", "left")
    taste = F.aggregate("genres", F.lit(0.0), lambda total, g: total + F.coalesce(F.col("tastes")[g], F.lit(0.0)))
    parts = [F.col("known"), F.col("user_part"), taste / F.size("genres")]
    total = sum((F.coalesce(part, F.lit(0.0)) for part in parts), F.lit(mean))
    # Rounding hides the order in which a cluster adds up the effects.
    return asked.select("user_id", "movie_id", F.round(total, 6).alias("prediction"))
