"""Retail invoice lines: read a folder of CSV files as one table and profile invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import checkpointed, scratch_path
from marquee.sources.files import read_csv_typed
from marquee.sources.topics import glob_path
from marquee.streaming import runner
from marquee.streaming.activity import file_stream
from marquee.tables import read_table, table_path

# Declared schema of retail invoice lines.
RETAIL_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType(), True),
    T.StructField("stock_code", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("invoice_date", T.TimestampType(), True),
    T.StructField("unit_price", T.DoubleType(), True),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("country", T.StringType(), True),
])


def read_retail_folder(spark: SparkSession, folder: str, keep: bool = True) -> DataFrame:
    """Every CSV file of the folder as one typed table, optionally kept in memory.

    A kept table serves several separate aggregates from one scan; release it
    with `unpersist()` when done. A single aggregate with several functions
    (as in `invoice_profile`) needs one scan and no cache.
    """
    lines = read_csv_typed(spark, folder, RETAIL_SCHEMA)
    return lines.persist() if keep else lines


def invoice_profile(lines: DataFrame) -> DataFrame:
    """Per (invoice, customer): lines, non-null quantities, their mean and population deviation."""
    return lines.groupBy("invoice_no", "customer_id").agg(
        F.count("*").alias("n_lines"),
        F.count("quantity").alias("n_quantity"),
        F.avg("quantity").alias("mean_quantity"),
        F.stddev_pop("quantity").alias("stddev_quantity"))


def profile_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice profile of a folder of CSV files, whose lines are kept while its aggregates are computed."""
    lines = read_retail_folder(spark, folder)
    try:
        return checkpointed(invoice_profile(lines))
    finally:
        lines.unpersist()


RETAIL_INVOICE_PROFILE_SQL = """
SELECT invoice_no, customer_id, COUNT(*) AS n_lines, COUNT(quantity) AS n_quantity,
       AVG(quantity) AS mean_quantity, STDDEV_POP(quantity) AS stddev_quantity
FROM retail_lines GROUP BY invoice_no, customer_id
"""


def daily_spend(lines: DataFrame) -> DataFrame:
    """Lines, money spent and money returned per customer and UTC day; amounts that are no finite number count as lines only."""
    amount = F.col("quantity") * F.col("unit_price")
    amount = F.when(F.abs(amount) < F.lit(float("inf")), amount)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("invoice_date") / 86400).cast("int"))
    zero = F.lit(0.0)
    return lines.groupBy("customer_id", day.alias("day")).agg(
        F.count("*").alias("n_lines"),
        F.coalesce(F.sum(F.greatest(amount, zero)), zero).alias("spent"),
        F.coalesce(F.sum(F.greatest(-amount, zero)), zero).alias("returned"))


def added_daily_spend(totals: DataFrame) -> DataFrame:
    """Daily totals of several batches added up."""
    return totals.groupBy("customer_id", "day").agg(*[F.sum(c).alias(c) for c in ("n_lines", "spent", "returned")])


def retail_customer_daily_spend(spark: SparkSession, data_dir: str, out_path: str | None = None,
                                checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """What each customer spent and returned per day, from a stream of retail lines.

    Each batch writes totals of its own, which are added up here; so lines
    count however late they come, and nothing is held in state.
    """
    out = out_path or scratch_path(spark, "daily-spend")
    schema = read_table(spark, data_dir, "retail_lines").schema
    stream = file_stream(spark, glob_path(table_path(data_dir, "retail_lines")), schema, "parquet", files_per_trigger)
    runner.run_partial(stream, daily_spend, out, checkpoint or out + "-checkpoint", added_daily_spend)
    return added_daily_spend(runner.partial_results(spark, out))


RETAIL_CUSTOMER_DAILY_SPEND_SQL = """
WITH a AS (SELECT customer_id, CAST(invoice_date AT TIME ZONE 'UTC' AS DATE) AS day,
                  CASE WHEN isfinite(quantity * unit_price) THEN quantity * unit_price ELSE 0 END AS amount FROM retail_lines)
SELECT customer_id, day, COUNT(*) AS n_lines, SUM(greatest(amount, 0)) AS spent, SUM(greatest(-amount, 0)) AS returned
FROM a GROUP BY customer_id, day
"""
