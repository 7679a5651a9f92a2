"""Readers for the stores' source tables.

A :class:`SourceSystem` hands out each source table as a DataFrame. The landed
form used here is one Parquet file or folder per table, named
``<store prefix><table>.parquet`` (``a_customers.parquet`` for store A's
``dbo.customers``); a :class:`JdbcSourceSystem` has the same role
when extracting straight from a store's database.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.model import STORE_A, STORE_B, entity_sources, table_layout

# File-name prefix of each store's landed tables.
LANDED_PREFIX = {STORE_A: "a_", STORE_B: "b_"}


class SourceSystem:
    """The source tables of both stores, as they stood at ``as_of`` (inclusive).

    ``as_of`` shows only rows whose watermark column is on or before that date,
    which replays what an extract running on that day could see; full-load tables
    have no watermark and are always shown whole. ``prefixes`` maps each store to the
    prefix of its files; a store that is not in it has its own name as prefix.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: date | None = None,
                 prefixes: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.prefixes = prefixes or LANDED_PREFIX

    def path(self, datasource: str, tablename: str) -> str:
        short = tablename.split(".")[-1]
        return f"{self.root}/{self.prefixes.get(datasource, f'{datasource}_')}{short}.parquet"

    def read(self, datasource: str, tablename: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(datasource, tablename))
        return self._as_it_stood(df)

    def _as_it_stood(self, table: DataFrame) -> DataFrame:
        """The rows of a source table that ``as_of`` shows."""
        watermark = table_layout(table.columns).watermark if self.as_of is not None else None
        return table.filter(F.col(watermark) <= F.lit(self.as_of)) if watermark else table

    def at(self, as_of: date | None) -> "SourceSystem":
        return SourceSystem(self.spark, self.root, as_of, self.prefixes)

    def entity(self, entity: str) -> dict[str, DataFrame]:
        """The stores' source tables feeding one silver entity, by store."""
        return {store: self.read(store, t.tablename)
                for store, t in entity_sources(entity).items()}


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table that is not a store table (the review feed, the load log)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class JdbcSourceSystem(SourceSystem):
    """The stores' tables read straight from their databases over JDBC.

    ``urls`` maps each store to its JDBC URL and ``properties`` to its connection
    properties (user, password, driver). ``partitioning`` maps ``(store, table)``
    to ``(column, lower, upper, partitions)``: such tables are read by that many
    parallel range queries on a numeric or date column; the bounds only shape
    the ranges, no row is filtered by them. Incremental bounds and ``as_of``
    filters are pushed into each query's WHERE clause by Spark.
    """

    def __init__(self, spark: SparkSession, urls: dict[str, str],
                 properties: dict[str, dict] | None = None,
                 partitioning: dict[tuple[str, str], tuple] | None = None,
                 as_of: date | None = None):
        super().__init__(spark, "", as_of)
        self.urls = urls
        self.properties = properties or {}
        self.partitioning = partitioning or {}

    def read(self, datasource: str, tablename: str) -> DataFrame:
        props = self.properties.get(datasource, {})
        spec = self.partitioning.get((datasource, tablename))
        if spec:
            column, lower, upper, partitions = spec
            df = self.spark.read.jdbc(self.urls[datasource], tablename, column=column,
                                      lowerBound=lower, upperBound=upper,
                                      numPartitions=partitions, properties=props)
        else:
            df = self.spark.read.jdbc(self.urls[datasource], tablename, properties=props)
        return self._as_it_stood(df)

    def at(self, as_of: date | None) -> "JdbcSourceSystem":
        return JdbcSourceSystem(self.spark, self.urls, self.properties, self.partitioning, as_of)
