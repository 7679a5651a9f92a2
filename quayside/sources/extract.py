"""Extracts of store tables: full, incremental, and partitioned JDBC reads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.conform import tag_source


def extract_full(table: DataFrame, datasource: str) -> DataFrame:
    """Every row and column of a source table, plus a constant ``datasource``."""
    return tag_source(table, datasource)


def extract_incremental(table: DataFrame, datasource: str, watermark_column: str,
                        since: date) -> DataFrame:
    """Rows whose watermark column is on or after ``since`` (inclusive), tagged.

    ``since`` is a literal, so the filter is pushed into the Parquet or JDBC scan.
    Rows with a NULL watermark are never returned.
    """
    return tag_source(table.filter(F.col(watermark_column) >= F.lit(since)), datasource)


def extract_jdbc_partitioned(spark: SparkSession, url: str, table: str, datasource: str,
                             partition_column: str, lower_bound, upper_bound,
                             num_partitions: int, properties: dict | None = None,
                             watermark_column: str | None = None,
                             since: date | None = None) -> DataFrame:
    """Extract a table straight from a store's database with parallel range reads.

    Spark issues ``num_partitions`` queries, each reading one stride of
    ``partition_column`` between the bounds (the bounds only shape the strides; no
    row is filtered by them). With ``since``, the incremental bound is pushed into
    every query's WHERE clause.
    """
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    if since is not None and watermark_column:
        return extract_incremental(df, datasource, watermark_column, since)
    return extract_full(df, datasource)
