"""File readers: CSV (inferred, declared, all-text), JSON, Parquet, delimited text.

Declared schemas skip Spark's inference pass, which otherwise reads the data
twice; prefer them for anything large. CSV options make doubled quotes inside
quoted fields round-trip and keep leading and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.operators.messages import parse_rating_lines

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Declared schema of route counts; the count field carries metadata.
FLIGHT_SCHEMA = T.StructType([
    T.StructField("dest_country_name", T.StringType(), True),
    T.StructField("origin_country_name", T.StringType(), True),
    T.StructField("count", T.LongType(), False, metadata={"hello": "world"}),
])

# Declared schema of transport places.
PLACE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("latitude", T.FloatType(), True),
    T.StructField("longitude", T.FloatType(), True),
    T.StructField("population", T.IntegerType(), True),
])


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Headered CSV (a file, folder or glob) with column types inferred from the data."""
    return (spark.read.options(**CSV_OPTIONS).option("inferSchema", "true")
            .option("multiLine", str(multiline).lower()).csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   multiline: bool = False) -> DataFrame:
    """Headered CSV read with a declared schema, without an inference pass."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
            .schema(schema).csv(path))


def read_csv_strings(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Headered CSV with every column kept as text (leading zeros survive)."""
    return (spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
            .option("multiLine", str(multiline).lower()).csv(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines from a file or folder; inferred unless a schema is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_delimited_ratings(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """Rating lines 'user::movie::rating::time' from text files, typed."""
    return parse_rating_lines(spark.read.text(path).withColumnRenamed("value", "line"), "line", sep)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line (column `value`), line endings removed."""
    return spark.read.text(path)


def range_rows(spark: SparkSession, n: int) -> DataFrame:
    """Integers 0 to n - 1 in column `id`, generated in parallel."""
    return spark.range(n)


def inline_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A small table from literal rows."""
    return spark.createDataFrame(rows, schema)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headered CSV with the same quoting rules the readers expect; nulls as empty fields."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists",
                     keep_nulls: bool = True) -> None:
    """JSON lines; null fields are written as null rather than left out."""
    df.write.mode(mode).option("ignoreNullFields", str(not keep_nulls).lower()).json(path)
