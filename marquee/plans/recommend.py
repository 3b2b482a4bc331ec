"""Recommendation jobs: popularity model, factor model, evaluation and serving.

The study split is seed 1492 with 80% train; the serving application uses
seed 42 with 70% train. Both split by a keyed hash (see
`marquee.operators.ratings.split_by_hash`), so a (user, movie) pair always
lands on one side whatever the partitioning.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import catalog, evaluation, factorization, messages, popularity
from marquee.operators.ratings import (
    TEST, TRAIN, import_personal_ratings, prepare_ratings, relevant_items, side, split_by_hash,
)
from marquee.operators.similarity import best_partners, liked_together
from marquee.session import checkpointed, scratch_path
from marquee.tables import read_table

STUDY_SEED, STUDY_SHARE = 1492, 0.8
APP_SEED, APP_SHARE = 42, 0.7
# Factor-model settings of the offline study and of the serving application.
STUDY_ALS = {"rank": 10, "max_iter": 10, "reg_param": 0.1, "nonnegative": True, "seed": 1492}
APP_ALS = {"rank": 30, "max_iter": 4, "reg_param": 0.1, "nonnegative": False, "seed": 42}


def split_sql(seed: int, share: float, source: str = "movie_ratings") -> str:
    """SQL CTE body of the keyed-hash split, for reference queries."""
    cut = int(round(share * 10000))
    return (
        "SELECT *, CASE WHEN CAST(('0x' || substr(md5('" + str(seed) + "|' || CAST(user_id AS VARCHAR)"
        " || '|' || CAST(movie_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < " + str(cut) +
        " THEN 'train' ELSE 'test' END AS side FROM " + source + " WHERE rating IS NOT NULL"
    )


def ranking_metrics_sql(lists_cte: str, k: int) -> str:
    """SQL computing precision@k, MAP and NDCG@k over a `lists` CTE."""
    return f"""WITH {lists_cte},
pos AS (SELECT user_id, unnest(predictions) AS m, generate_subscripts(predictions, 1) AS i,
               relevant FROM lists),
flag AS (SELECT user_id, i, CASE WHEN list_contains(relevant, m) THEN 1 ELSE 0 END AS rel FROM pos),
cum AS (SELECT *, SUM(rel) OVER (PARTITION BY user_id ORDER BY i) AS hits FROM flag),
ideal AS (SELECT j AS n, SUM(1.0 / log2(j + 1)) OVER (ORDER BY j) AS idcg FROM range(1, {k} + 1) t(j)),
per_user AS (
  SELECT l.user_id, len(l.relevant) AS nd,
         COALESCE(SUM(CASE WHEN c.i <= {k} THEN c.rel ELSE 0 END), 0) / {k}.0 AS p,
         COALESCE(SUM(c.rel * c.hits / c.i), 0) AS ap_sum,
         COALESCE(SUM(CASE WHEN c.i <= {k} THEN c.rel / log2(c.i + 1) ELSE 0 END), 0) AS dcg
  FROM lists l LEFT JOIN cum c ON l.user_id = c.user_id GROUP BY l.user_id, l.relevant),
scored AS (
  SELECT p, CASE WHEN nd > 0 THEN ap_sum / nd ELSE 0 END AS ap,
         CASE WHEN nd > 0 THEN dcg / (SELECT idcg FROM ideal WHERE n = least(nd, {k})) ELSE 0 END AS ndcg
  FROM per_user)
SELECT 'precision_at_k' AS metric, {k} AS k, AVG(p) AS value FROM scored
UNION ALL SELECT 'mean_average_precision', {k}, AVG(ap) FROM scored
UNION ALL SELECT 'ndcg_at_k', {k}, AVG(ndcg) FROM scored"""


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def _study_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_by_hash(_ratings(spark, data_dir), STUDY_SEED, STUDY_SHARE)


def _study_model(spark: SparkSession, data_dir: str):
    split = _study_split(spark, data_dir)
    return split, factorization.fit_als(side(split, TRAIN), **STUDY_ALS)


# --- popularity model ----------------------------------------------------------------------

def popular_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k movies by mean rating times ln(number of ratings), with titles."""
    return popularity.popular_movies(_ratings(spark, data_dir),
                                     read_table(spark, data_dir, "movies"), k)


POPULAR_MOVIES_SQL = """
WITH s AS (SELECT movie_id, COUNT(*) AS n_ratings, SUM(CAST(rating AS DOUBLE)) AS sum_rating
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id),
r AS (SELECT *, sum_rating / n_ratings * ln(n_ratings) AS score FROM s),
k AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY score DESC, n_ratings, movie_id) AS INT) AS rank, *
      FROM r)
SELECT k.rank, k.movie_id, k.n_ratings, k.sum_rating, k.score, m.title
FROM k LEFT JOIN movies m ON k.movie_id = m.movie_id WHERE k.rank <= 10
"""


def popularity_lists(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The train top-k list paired with each user's relevant test movies."""
    split = _study_split(spark, data_dir)
    return popularity.popularity_lists(side(split, TRAIN), side(split, TEST), k)


POPULARITY_LISTS_CTE = f"""split AS ({split_sql(STUDY_SEED, STUDY_SHARE)}),
scores AS (SELECT movie_id, COUNT(*) AS n, SUM(CAST(rating AS DOUBLE)) AS s
           FROM split WHERE side = 'train' GROUP BY movie_id),
ranked AS (SELECT movie_id, ROW_NUMBER() OVER (ORDER BY s / n * ln(n) DESC, n, movie_id) AS rk
           FROM scores),
toplist AS (SELECT list(movie_id ORDER BY rk) AS predictions FROM ranked WHERE rk <= 20),
relevant_sets AS (SELECT user_id, list(DISTINCT movie_id ORDER BY movie_id) AS relevant
                  FROM split WHERE side = 'test' AND rating > 2.5 GROUP BY user_id),
lists AS (SELECT user_id, (SELECT predictions FROM toplist) AS predictions, relevant
          FROM relevant_sets)"""

POPULARITY_LISTS_SQL = f"WITH {POPULARITY_LISTS_CTE}\nSELECT user_id, predictions, relevant FROM lists"


def popularity_ranking_metrics(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Precision@k, MAP and NDCG@k of the popularity lists."""
    return evaluation.ranking_metrics(popularity_lists(spark, data_dir, k), k)


POPULARITY_RANKING_METRICS_SQL = ranking_metrics_sql(POPULARITY_LISTS_CTE, 20)


def popularity_catalog_coverage(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Share of the catalogue on at least one popularity list."""
    return popularity.catalogue_coverage(popularity_lists(spark, data_dir, k),
                                         read_table(spark, data_dir, "movies"))


POPULARITY_CATALOG_COVERAGE_SQL = f"""WITH {POPULARITY_LISTS_CTE},
listed AS (SELECT COUNT(DISTINCT m) AS n_listed FROM (SELECT unnest(predictions) AS m FROM lists)),
cat AS (SELECT COUNT(DISTINCT movie_id) AS catalogue_size FROM movies)
SELECT n_listed, catalogue_size, n_listed / catalogue_size AS coverage FROM listed, cat"""


def movie_mean_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors when each rating is predicted by its movie's train mean."""
    split = _study_split(spark, data_dir)
    means = (side(split, TRAIN).groupBy("movie_id")
             .agg(F.avg(F.col("rating").cast("double")).alias("prediction")))
    scored = side(split, TEST).join(means, "movie_id", "inner")
    return evaluation.regression_errors(scored)


MOVIE_MEAN_BASELINE_ERRORS_SQL = f"""WITH split AS ({split_sql(STUDY_SEED, STUDY_SHARE)}),
means AS (SELECT movie_id, AVG(CAST(rating AS DOUBLE)) AS p FROM split WHERE side = 'train'
          GROUP BY movie_id),
t AS (SELECT CAST(rating AS DOUBLE) AS y, p FROM split JOIN means USING (movie_id)
      WHERE side = 'test')
SELECT COUNT(*) AS n_rows, sqrt(AVG((y - p) * (y - p))) AS rmse, AVG(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - AVG((y - p) * (y - p)) / var_pop(y) END AS r2 FROM t"""


# --- factor model ---------------------------------------------------------------------------

def als_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor vectors of every train user and movie."""
    _, model = _study_model(spark, data_dir)
    return factorization.factor_table(model)


def _test_pairs(split: DataFrame) -> DataFrame:
    return side(split, TEST).select("user_id", "movie_id", "rating")


def als_predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model score of each test row whose user and movie were both trained."""
    split, model = _study_model(spark, data_dir)
    scored = factorization.score_pairs(model, _test_pairs(split))
    return scored.select(F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"),
                         F.col("rating").cast("float"), F.col("prediction").cast("float"))


def als_top_movies_per_user(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Each train user's k best-scoring train movies."""
    _, model = _study_model(spark, data_dir)
    return factorization.top_items_per_user(model, k)


def als_top_users_per_movie(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each train movie's k best-scoring train users."""
    _, model = _study_model(spark, data_dir)
    return factorization.top_users_per_item(model, k)


def _held_out_ranking(model: ALSModel, split: DataFrame, users: DataFrame) -> DataFrame:
    pairs = (side(split, TEST).select(F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"))
             .join(users.select(F.col("user_id").cast("bigint")), "user_id", "left_semi")
             .distinct())
    scored = factorization.score_pairs(model, pairs)
    return factorization.rank_within(scored).select(
        "user_id", "movie_id", F.col("prediction").cast("float"), "rank")


def rank_held_out_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users requested on the topic, their held-out movies ranked by score."""
    split, model = _study_model(spark, data_dir)
    users = messages.requested_user_ids(read_table(spark, data_dir, "topic_records"))
    return _held_out_ranking(model, split, users)


def most_recommended_movies(spark: SparkSession, data_dir: str, k: int = 20,
                            top: int = 20) -> DataFrame:
    """The movies on the most users' top-k lists, with titles."""
    _, model = _study_model(spark, data_dir)
    lists = factorization.top_items_per_user(model, k)
    counts = lists.groupBy("movie_id").agg(F.count("*").alias("n_users"))
    order = [F.col("n_users").desc(), F.col("movie_id").asc()]
    ranked = (counts.orderBy(*order).limit(top)
              .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return (catalog.attach_by_key(ranked, movies, "movie_id", ["title"], bounded=True)
            .select("rank", "movie_id", "n_users", "title"))


def _study_ratings_with_import(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare_ratings(_ratings(spark, data_dir))
    return import_personal_ratings(prepared, read_table(spark, data_dir, "personal_ratings"),
                                   read_table(spark, data_dir, "links"))


def personal_recommendation_report(spark: SparkSession, data_dir: str, user_id: int = 0,
                                   k: int = 20) -> DataFrame:
    """The imported user's top-k movies with titles and the user's own rating."""
    ratings = _study_ratings_with_import(spark, data_dir)
    split = split_by_hash(ratings, STUDY_SEED, STUDY_SHARE)
    model = factorization.fit_als(side(split, TRAIN), **STUDY_ALS)
    me = side(split, TRAIN).where(F.col("user_id") == user_id).select("user_id").distinct()
    recs = factorization.top_items_for_users(model, me, k)
    mine = (ratings.where(F.col("user_id") == user_id)
            .groupBy(F.col("movie_id").cast("bigint").alias("movie_id"))
            .agg(F.max("rating").alias("my_rating")))
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    titled = catalog.attach_by_key(recs, movies, "movie_id", ["title"], bounded=True)
    return (titled.join(mine, "movie_id", "left")
            .select("rank", "movie_id", "score", "title", "my_rating"))


def als_model_roundtrip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the model, load it back, and score the test pairs with both."""
    split, model = _study_model(spark, data_dir)
    path = model_path or scratch_path(spark, "als-model")
    model.write().save(path)
    loaded = ALSModel.load(path)
    before = factorization.score_pairs(model, _test_pairs(split), "prediction_before")
    both = factorization.score_pairs(loaded, before, "prediction_after")
    return both.select(F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"),
                       F.col("prediction_before").cast("float"),
                       F.col("prediction_after").cast("float"))


def run_metrics(split: DataFrame, model: ALSModel, run_id: str) -> DataFrame:
    """Rows (run_id, metric, value): split sizes and test MAE of one run."""
    sizes = split.agg(
        F.count(F.when(F.col("side") == TRAIN, 1)).cast("double").alias("training_nrows"),
        F.count(F.when(F.col("side") == TEST, 1)).cast("double").alias("test_nrows"))
    mae = (factorization.score_pairs(model, _test_pairs(split))
           .agg(F.avg(F.abs(F.col("rating") - F.col("prediction"))).alias("test_mae")))
    row = sizes.select("training_nrows", "test_nrows", mae.select("test_mae").scalar().alias("test_mae"))
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(run_id).alias("run_id"), F.lit(m).alias("metric"),
                 F.col(m).cast("double").alias("value"))
        for m in ("training_nrows", "test_nrows", "test_mae")])))


def log_run_metrics(rows: DataFrame, metrics_path: str) -> None:
    """Append a run's metric rows to the metrics table; earlier rows are untouched."""
    rows.write.mode("append").parquet(metrics_path)


def _kept_split(ratings: DataFrame, seed: int, share: float) -> DataFrame:
    """The split's working columns, persisted: training, metrics and ranking all reread it."""
    split = split_by_hash(ratings.select("user_id", "movie_id", "rating"), seed, share)
    return split.persist(StorageLevel.MEMORY_AND_DISK)


def _app_run(spark: SparkSession, data_dir: str, metrics_path: str):
    split = _kept_split(_ratings(spark, data_dir), APP_SEED, APP_SHARE)
    model = factorization.fit_als(side(split, TRAIN), **APP_ALS)
    log_run_metrics(run_metrics(split, model, uuid.uuid4().hex), metrics_path)
    return split, model


def run_metrics_log(spark: SparkSession, data_dir: str, metrics_path: str | None = None) -> DataFrame:
    """Train the serving model once and append its run metrics to a table."""
    path = metrics_path or scratch_path(spark, "run-metrics")
    split, _ = _app_run(spark, data_dir, path)
    split.unpersist()
    return spark.read.parquet(path)


def serve_user_recommendations(spark: SparkSession, data_dir: str,
                               output_path: str | None = None) -> DataFrame:
    """Rank requested users' held-out movies and enrich them from the catalogue.

    Runs the serving application end to end: reads the requests, splits and
    trains, logs the run, saves the model, then writes the ranked, enriched
    lists and returns them as written. Each run has a folder of its own below
    `output_path`; all append to one table of metrics there.
    """
    out = output_path or scratch_path(spark, "serve")
    split, model = _app_run(spark, data_dir, out + "/metrics")
    run = f"{out}/run-{uuid.uuid4().hex}"
    model.write().save(run + "/model")
    users = messages.requested_user_ids(read_table(spark, data_dir, "topic_records"))
    ranked = _held_out_ranking(model, split, users)
    enriched = catalog.enrich_ranked(ranked, read_table(spark, data_dir, "links"),
                                     read_table(spark, data_dir, "movie_metadata"))
    result = enriched.select("user_id", "movie_id", "prediction", "rank", "title",
                             F.col("vote_average").cast("double"), "release_date")
    result.write.parquet(run + "/recommendations")
    split.unpersist()
    return spark.read.parquet(run + "/recommendations")


def _user_lists(scored: DataFrame, depth: int) -> DataFrame:
    distinct = scored.select("user_id", "movie_id", "prediction").distinct()
    ordered = F.array_sort(F.collect_list(
        F.struct((-F.col("prediction")).alias("neg"), F.col("movie_id").alias("movie_id"))))
    return (distinct.groupBy("user_id").agg(ordered.alias("o"))
            .select("user_id", F.slice(F.transform("o", lambda s: s["movie_id"]), 1, depth)
                    .alias("predictions")))


def als_held_out_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP and precision@5 of each user's scored test movies ordered by score."""
    pairs = checkpointed(als_predict_pairs(spark, data_dir))
    lists = _user_lists(pairs, 15)
    relevant = relevant_items(pairs)
    joined = lists.join(relevant, "user_id", "inner")
    pred, rel = F.col("predictions"), F.col("relevant")
    means = joined.agg(F.avg(evaluation.average_precision(pred, rel)).alias("map"),
                       F.avg(evaluation.precision_at(pred, rel, 5)).alias("p5"))
    return means.select(F.inline(F.array(
        F.struct(F.lit("mean_average_precision").alias("metric"), F.col("map").alias("value")),
        F.struct(F.lit("precision_at_5").alias("metric"), F.col("p5").alias("value")))))


def offline_recommender_study(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Popularity and factor models compared on one split, one row per model."""
    ratings = _study_ratings_with_import(spark, data_dir)
    split = _kept_split(ratings, STUDY_SEED, STUDY_SHARE)
    train, test = side(split, TRAIN), side(split, TEST)
    movies = read_table(spark, data_dir, "movies")
    relevant = relevant_items(test)
    pop_lists = checkpointed(popularity.popularity_lists(train, test, k))
    model = factorization.fit_als(train, **STUDY_ALS)
    als_lists = checkpointed(factorization.top_item_lists(model, k))
    als_judged = als_lists.join(relevant, "user_id", "inner")
    rmse = (factorization.score_pairs(model, test.select("user_id", "movie_id", "rating"))
            .agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse")))

    def summary(name: str, lists: DataFrame, judged: DataFrame, err: DataFrame | None) -> DataFrame:
        pred, rel = F.col("predictions"), F.col("relevant")
        quality = judged.agg(F.avg(evaluation.precision_at(pred, rel, k)).alias("precision_at_20"),
                            F.avg(evaluation.ndcg_at(pred, rel, k)).alias("ndcg_at_20"))
        cover = popularity.catalogue_coverage(lists, movies).select("coverage")
        rmse_col = (err.select("rmse").scalar() if err is not None
                    else F.lit(None).cast("double"))
        return quality.select(F.lit(name).alias("model"), "precision_at_20", "ndcg_at_20",
                              cover.scalar().alias("coverage"), rmse_col.alias("rmse"))

    result = checkpointed(
        summary("popularity", pop_lists, pop_lists, None).unionByName(summary("als", als_lists, als_judged, rmse)))
    split.unpersist()
    return result


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each movie, the k movies whose admirers overlap most with its own, with titles."""
    likes = _ratings(spark, data_dir).where((F.col("rating") > 2.5) & ~F.isnan("rating")).select("user_id", "movie_id").distinct()
    titles = read_table(spark, data_dir, "movies").groupBy(F.col("movie_id").alias("other_id")).agg(F.min("title").alias("title"))
    return (best_partners(liked_together(likes), k).join(titles, "other_id", "left")
            .select("movie_id", "rank", F.col("other_id").alias("similar_movie_id"), "n_common", "similarity", "title"))


SIMILAR_MOVIES_SQL = """
WITH likes AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating > 2.5 AND NOT isnan(rating)),
counts AS (SELECT movie_id, COUNT(*) AS n FROM likes GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS other_id, COUNT(*) AS n_common
          FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
          GROUP BY ALL HAVING COUNT(*) >= 2),
scored AS (SELECT pairs.*, n_common / (a.n + b.n - n_common) AS similarity
           FROM pairs JOIN counts a ON a.movie_id = pairs.movie_id JOIN counts b ON b.movie_id = pairs.other_id),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY similarity DESC, n_common DESC, other_id) AS rank FROM scored)
SELECT movie_id, CAST(rank AS INT) AS rank, other_id AS similar_movie_id, n_common, similarity,
       (SELECT MIN(title) FROM movies WHERE movies.movie_id = other_id) AS title
FROM ranked WHERE rank <= 10
"""
