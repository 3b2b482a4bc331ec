"""One current rating per user and movie, kept up to date from several sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("user_id", "movie_id")
STARS = [half / 2 for half in range(1, 11)]


def typed_candidates(ratings: DataFrame, source: str) -> DataFrame:
    """Ratings with their `source`, their original form and, where one cannot be used, the `reason`.

    `raw` is the text in the column `line`, if there is one, and otherwise the row as JSON, so that what
    could not be read can be repaired.
    """
    raw = F.col("line") if "line" in ratings.columns else F.to_json(F.struct(*ratings.columns))
    typed = ratings.select(F.col("user_id").cast("long"), F.col("movie_id").cast("long"),
                           F.col("rating").cast("float"), F.col("rated_at").cast("long"), F.lit(source).alias("source"),
                           raw.alias("raw"))
    missing = [F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in ("user_id", "movie_id", "rating", "rated_at")]
    off_scale = F.when(~F.col("rating").isin(STARS), F.lit("rating off the scale"))
    return typed.withColumn("reason", F.coalesce(*missing, off_scale))


def unusable(candidates: DataFrame) -> DataFrame:
    return candidates.where("reason is not null")


def merge_current(candidates: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The latest usable rating of each user and movie, ties to the higher one.

    The order of arrival and repeated rows do not matter, so merging in steps
    gives what merging everything at once gives.
    """
    columns = [*KEYS, "rating", "rated_at"]
    usable = candidates.where("reason is null").select(columns)
    rows = usable if current is None else current.select(columns).unionByName(usable)
    latest = rows.groupBy(*KEYS).agg(F.max(F.struct("rated_at", "rating")).alias("latest"))
    return latest.select(*KEYS, "latest.rating", "latest.rated_at")
