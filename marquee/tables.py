"""Named tables of the shop's data folder.

A data folder holds one Parquet file (or folder) per table, named
`<table>.parquet`. Reads go through `spark.read.parquet`, so Catalyst prunes
columns and pushes filters into the scan of every job built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "movie_ratings", "movies", "links", "movie_metadata", "personal_ratings",
    "activity", "topic_records", "flights", "retail_lines", "stay_listings",
    "transport_nodes", "transport_edges",
)


def table_path(data_dir: str, name: str) -> str:
    return data_dir.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
