"""Listings jobs: column picks, category encodings and the price regressions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import regression
from marquee.session import checkpointed
from marquee.tables import read_table

log = logging.getLogger(__name__)

CATEGORY_COLUMNS = ["host_is_superhost", "neighbourhood_cleansed", "property_type", "room_type"]
SPLIT_SEED, TRAIN_SHARE = 42, 0.8


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stay_listings")


def listings_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns the price study looks at; the scan reads only these."""
    return _listings(spark, data_dir).select(
        "listing_id", "neighbourhood_cleansed", "room_type", "bedrooms", "bathrooms",
        "number_of_reviews", "price")


LISTINGS_PARQUET_SCAN_SQL = """
SELECT listing_id, neighbourhood_cleansed, room_type, bedrooms, bathrooms, number_of_reviews, price
FROM stay_listings
"""


def listing_columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns and non-label double columns, picked from the schema."""
    return regression.columns_by_type(_listings(spark, data_dir))


LISTING_COLUMNS_BY_TYPE_SQL = """
SELECT listing_id, host_is_superhost, neighbourhood_cleansed, property_type, room_type,
       bathrooms, bedrooms, beds, review_scores_rating FROM stay_listings
"""


def listing_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank of each listing's four text categories."""
    return regression.index_categories(_listings(spark, data_dir), CATEGORY_COLUMNS)


def _levels_sql(c: str) -> str:
    return (f"lv_{c} AS (SELECT {c} AS v, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {c}) - 1 AS i, "
            f"COUNT(*) OVER () AS n_levels FROM stay_listings WHERE {c} IS NOT NULL GROUP BY {c})")


_LEVELS_CTE = ",\n".join(_levels_sql(c) for c in CATEGORY_COLUMNS)
_LEVEL_JOINS = "\n".join(f"JOIN lv_{c} ON s.{c} = lv_{c}.v" for c in CATEGORY_COLUMNS)

LISTING_CATEGORY_INDEX_SQL = (
    f"WITH {_LEVELS_CTE}\nSELECT s.listing_id, "
    + ", ".join(f"CAST(lv_{c}.i AS DOUBLE) AS {c}_index" for c in CATEGORY_COLUMNS)
    + f"\nFROM stay_listings s\n{_LEVEL_JOINS}")


def _onehot_sql(c: str) -> str:
    return (f"list_transform(range(lv_{c}.n_levels - 1), "
            f"lambda j: CASE WHEN j = lv_{c}.i THEN 1.0 ELSE 0.0 END)")


def listing_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator arrays of the category indices, last level dropped."""
    return regression.one_hot_categories(_listings(spark, data_dir), CATEGORY_COLUMNS)


LISTING_ONE_HOT_FEATURES_SQL = (
    f"WITH {_LEVELS_CTE}\nSELECT s.listing_id, "
    + ", ".join(f"{_onehot_sql(c)} AS {c}_onehot" for c in CATEGORY_COLUMNS)
    + f"\nFROM stay_listings s\n{_LEVEL_JOINS}")

NUMERIC_FEATURES = ["accommodates", "bathrooms", "bedrooms", "beds", "minimum_nights",
                    "number_of_reviews", "review_scores_rating"]


def listing_formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """`price ~ .` without ids: one numeric feature array per complete listing."""
    return regression.formula_features(_listings(spark, data_dir))


LISTING_FORMULA_FEATURES_SQL = (
    f"WITH {_LEVELS_CTE}\nSELECT s.listing_id, "
    + " || ".join(_onehot_sql(c) for c in CATEGORY_COLUMNS)
    + " || [" + ", ".join(f"CAST(s.{c} AS DOUBLE)" for c in NUMERIC_FEATURES) + "] AS features,"
    + " CAST(s.price AS DOUBLE) AS label"
    + f"\nFROM stay_listings s\n{_LEVEL_JOINS}\nWHERE "
    + " AND ".join(f"s.{c} IS NOT NULL" for c in NUMERIC_FEATURES))


def listing_price_one_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of price on bedrooms over all listings."""
    return regression.line_fit(_listings(spark, data_dir), "bedrooms")


LISTING_PRICE_ONE_FEATURE_SQL = """
SELECT COUNT(*) AS n_rows, regr_slope(price, bedrooms) AS slope, regr_intercept(price, bedrooms) AS intercept
FROM stay_listings WHERE bedrooms IS NOT NULL
"""


def _complete_split(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = _listings(spark, data_dir)
    used = regression.feature_columns(listings) + [regression.LABEL]
    complete = regression.without_nulls(listings, used)
    return regression.split_listings(complete, SPLIT_SEED, TRAIN_SHARE)


def listing_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test listings priced by least squares on all features fitted on train listings."""
    split = _complete_split(spark, data_dir)
    train = split.where(F.col("side") == "train").drop("side")
    test = split.where(F.col("side") == "test").drop("side")
    model = regression.fit_price_model(train)
    return model.transform(test).select("listing_id", F.col("price").cast("double"),
                                        F.col("prediction").cast("double"))


def listing_price_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bedrooms-only and all-feature price models scored on the test listings."""
    listings = _listings(spark, data_dir)
    split = regression.split_listings(listings, SPLIT_SEED, TRAIN_SHARE)
    train = split.where((F.col("side") == "train") & F.col("bedrooms").isNotNull())
    test = split.where((F.col("side") == "test") & F.col("bedrooms").isNotNull())
    line = checkpointed(regression.line_fit(train, "bedrooms"))
    slope, intercept = line.select("slope").scalar(), line.select("intercept").scalar()
    line_scored = test.select("price", (slope * F.col("bedrooms") + intercept).alias("prediction"))
    line_err = checkpointed(regression.squared_error_metrics(line_scored, "price", "prediction"))

    full = _complete_split(spark, data_dir)
    full_train = full.where(F.col("side") == "train").drop("side")
    full_test = full.where(F.col("side") == "test").drop("side")
    model = regression.fit_price_model(full_train)
    full_scored = model.transform(full_test)
    full_err = checkpointed(regression.squared_error_metrics(full_scored, "price", "prediction"))

    n_train_line = checkpointed(train.agg(F.count("*").cast("double").alias("v")))
    n_train_full = checkpointed(full_train.agg(F.count("*").cast("double").alias("v")))

    def row(model_name: str, metric: str, value) -> DataFrame:
        return n_train_line.select(F.lit(model_name).alias("model"), F.lit(metric).alias("metric"),
                                   value.cast("double").alias("value"))

    rows = [
        row("bedrooms", "slope", slope), row("bedrooms", "intercept", intercept),
        row("bedrooms", "rmse", line_err.select("rmse").scalar()),
        row("bedrooms", "r2", line_err.select("r2").scalar()),
        row("bedrooms", "n_train", n_train_line.select("v").scalar()),
        row("bedrooms", "n_test", line_err.select("n").scalar()),
        row("all_features", "rmse", full_err.select("rmse").scalar()),
        row("all_features", "r2", full_err.select("r2").scalar()),
        row("all_features", "n_train", n_train_full.select("v").scalar()),
        row("all_features", "n_test", full_err.select("n").scalar()),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    study = checkpointed(out)
    display_line(study)
    return study


def display_line(study: DataFrame) -> str:
    """'price = a * bedrooms + b' with both numbers rounded to two places."""
    vals = {r["metric"]: r["value"] for r in
            study.where((F.col("model") == "bedrooms") & F.col("metric").isin("slope", "intercept"))
            .collect()}
    text = f"price = {round(vals.get('slope') or 0.0, 2):.2f} * bedrooms + {round(vals.get('intercept') or 0.0, 2):.2f}"
    log.info(text)
    return text


LISTING_PRICE_STUDY_BEDROOMS_SQL = """
WITH s AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5('42|' || CAST(listing_id AS VARCHAR)), 1, 8)) AS BIGINT)
                             % 10000 < 8000 THEN 'train' ELSE 'test' END AS side
           FROM stay_listings WHERE bedrooms IS NOT NULL),
fit AS (SELECT regr_slope(price, bedrooms) AS slope, regr_intercept(price, bedrooms) AS intercept,
               COUNT(*) AS n FROM s WHERE side = 'train'),
t AS (SELECT price AS y, fit.slope * bedrooms + fit.intercept AS p FROM s, fit WHERE side = 'test')
SELECT 'bedrooms' AS model, 'slope' AS metric, slope AS value FROM fit
UNION ALL SELECT 'bedrooms', 'intercept', intercept FROM fit
UNION ALL SELECT 'bedrooms', 'n_train', CAST(n AS DOUBLE) FROM fit
UNION ALL SELECT 'bedrooms', 'n_test', CAST(COUNT(*) AS DOUBLE) FROM t
UNION ALL SELECT 'bedrooms', 'rmse', sqrt(AVG((y - p) * (y - p))) FROM t
UNION ALL SELECT 'bedrooms', 'r2', 1 - AVG((y - p) * (y - p)) / var_pop(y) FROM t
"""
