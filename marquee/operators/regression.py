"""Feature encoding and least-squares fits for the listings price study.

Encoding uses Spark ML stages (StringIndexer, OneHotEncoder, VectorAssembler): fitting a stage is one distributed aggregate, and only the level
lists (bounded by the number of distinct categories) reach the driver.
The single-feature line is two SQL aggregates (`regr_slope`,
`regr_intercept`), exact and map-side combinable. The all-feature model uses
the normal-equation solver, which aggregates a p x p Gram matrix in one pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import hash_bucket

ID_COLUMNS = ("listing_id", "host_id")
LABEL = "price"


def text_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def feature_columns(df: DataFrame, label: str = LABEL, exclude=ID_COLUMNS) -> list[str]:
    """Every column except ids and the label, in table order."""
    return [c for c in df.columns if c != label and c not in exclude]


def columns_by_type(df: DataFrame, label: str = LABEL, key: str = "listing_id") -> DataFrame:
    """The key, then text columns and double columns other than the label, in table order."""
    picked = [f.name for f in df.schema.fields
              if (isinstance(f.dataType, T.StringType)
                  or (isinstance(f.dataType, T.DoubleType) and f.name != label))]
    return df.select(key, *picked)


def category_indexer(columns: list[str], handle_invalid: str = "skip") -> StringIndexer:
    """Index each text column by falling frequency (ties alphabetical), most frequent = 0."""
    return StringIndexer(inputCols=list(columns), outputCols=[c + "_index" for c in columns],
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def index_categories(df: DataFrame, columns: list[str], key: str = "listing_id") -> DataFrame:
    """Rows without nulls in `columns`, with a double index per column."""
    model = category_indexer(columns).fit(df)
    return model.transform(df).select(key, *[c + "_index" for c in columns])


def one_hot_categories(df: DataFrame, columns: list[str], key: str = "listing_id") -> DataFrame:
    """Indicator arrays of L - 1 doubles per column; the last level is all zeros."""
    indexer = category_indexer(columns)
    encoder = OneHotEncoder(inputCols=[c + "_index" for c in columns],
                            outputCols=[c + "_vec" for c in columns], dropLast=True)
    model = Pipeline(stages=[indexer, encoder]).fit(df)
    out = model.transform(df)
    return out.select(key, *[vector_to_array(c + "_vec").alias(c + "_onehot") for c in columns])


def encoding_stages(df: DataFrame, label: str = LABEL, exclude=ID_COLUMNS,
                    features_col: str = "features") -> list:
    """Stages turning `label ~ .` (without ids) into one feature vector.

    Text columns are indexed by falling frequency and one-hot encoded with the
    last (least frequent) level dropped; numbers enter as they are; the vector
    follows table order. Rows with a null in a used column are skipped.
    """
    features = feature_columns(df, label, exclude)
    texts = [c for c in text_columns(df) if c in features]
    indexer = category_indexer(texts)
    encoder = OneHotEncoder(inputCols=[c + "_index" for c in texts],
                            outputCols=[c + "_vec" for c in texts], dropLast=True)
    assembled = [c + "_vec" if c in texts else c for c in features]
    assembler = VectorAssembler(inputCols=assembled, outputCol=features_col, handleInvalid="skip")
    return [indexer, encoder, assembler]


def formula_features(df: DataFrame, label: str = LABEL, exclude=ID_COLUMNS,
                     key: str = "listing_id") -> DataFrame:
    """`label ~ .` without the id columns, as (key, features array, label)."""
    model = Pipeline(stages=encoding_stages(df, label, exclude, "f_vec")).fit(df)
    out = model.transform(df)
    return out.select(key, vector_to_array("f_vec").alias("features"),
                      F.col(label).cast("double").alias("label"))


def without_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.dropna(how="any", subset=list(columns))


def split_listings(df: DataFrame, seed: int = 42, train_share: float = 0.8,
                   key: str = "listing_id") -> DataFrame:
    """Add `side` ('train'/'test') from a keyed hash of (seed, key)."""
    cut = int(round(train_share * 10000))
    return df.withColumn("side", F.when(hash_bucket(seed, key) < F.lit(cut), F.lit("train"))
                         .otherwise(F.lit("test")))


def price_pipeline(df: DataFrame, label: str = LABEL, exclude=ID_COLUMNS) -> Pipeline:
    """Feature encoding followed by an unregularised least-squares fit with intercept."""
    regression = LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                                  regParam=0.0, fitIntercept=True, standardization=False)
    return Pipeline(stages=encoding_stages(df, label, exclude) + [regression])


def fit_price_model(train: DataFrame, label: str = LABEL, exclude=ID_COLUMNS) -> PipelineModel:
    return price_pipeline(train, label, exclude).fit(train)


def line_fit(df: DataFrame, x: str, y: str = LABEL) -> DataFrame:
    """One row: n_rows, slope and intercept of the least-squares line y = slope * x + b."""
    data = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return data.agg(F.count("*").alias("n_rows"),
                    F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("slope"),
                    F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("intercept"))


def squared_error_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n, rmse and r2 = 1 - SSE / SST over scored rows."""
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    agg = scored.agg(F.count("*").alias("n"), F.avg(err * err).alias("mse"),
                     F.var_pop(y).alias("var_y"))
    r2: Column = F.when(F.col("var_y") > 0, F.lit(1.0) - F.col("mse") / F.col("var_y"))
    return agg.select("n", F.sqrt("mse").alias("rmse"), r2.alias("r2"))
