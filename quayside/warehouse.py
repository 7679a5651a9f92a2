"""Named tables of one lakehouse, kept as Parquet under a shared root.

Each layer (bronze, silver, gold, ...) is a catalog database; each table is an
external Parquet table. A replacement writes a complete new folder and then points
the table at it with ``ALTER TABLE .. SET LOCATION``, so readers never see a
half-written table, a job may read the table it is replacing, and nothing is
deleted. Appends add files to the current folder through Spark's commit protocol.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Partition column of the tables that streams append to: the micro-batch that wrote a row.
MICRO_BATCH = "micro_batch"


class Warehouse:
    """Catalog databases ``<name>_<layer>`` with data under ``<root>/<layer>/``."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name or f"qs_{uuid.uuid4().hex[:10]}"

    # ---- naming -------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def ident(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def _new_folder(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table.replace('__', '/')}/v-{uuid.uuid4().hex[:12]}"

    def _ensure_database(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                       f"LOCATION '{self.root}/{layer}'")

    def ensure_layers(self, *layers: str) -> None:
        """Create the layers' databases up front (before concurrent writers use them)."""
        for layer in layers:
            self._ensure_database(layer)

    # ---- reads --------------------------------------------------------------
    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database(layer)}`.`{table}`")

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.ident(layer, table))

    def table_or_none(self, layer: str, table: str) -> DataFrame | None:
        return self.table(layer, table) if self.exists(layer, table) else None

    def location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.ident(layer, table)}")
        for row in rows.collect():
            if row[0] == "Location":
                return row[1]
        raise KeyError(f"{layer}.{table} has no location")

    def folders_in_use(self) -> list[str]:
        """Where the rows of all tables lie: a folder for each table, or for each partition."""
        from quayside.session import run_concurrently

        def described(ident: str, partition: str = "") -> dict[str, str]:
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {ident} {partition}").collect()
            return {r[0]: r[1] for r in reversed(rows)}  # a partition's entries precede its table's

        def folders(ident: str) -> list[str]:
            table = described(ident)
            if "# Partition Information" not in table:
                return [table["Location"]]
            specs = [r[0].split("=", 1) for r in self.spark.sql(f"SHOW PARTITIONS {ident}").collect()]
            return run_concurrently([
                (lambda c, v: lambda: described(ident, f"PARTITION (`{c}` = '{v}')")["Location"])(c, v)
                for c, v in specs])

        databases = self.spark.sql(f"SHOW DATABASES LIKE '{self.name}_*'").collect()
        tables = [f"`{d[0]}`.`{t['tableName']}`" for d in databases
                  for t in self.spark.sql(f"SHOW TABLES IN `{d[0]}`").collect() if not t["isTemporary"]]
        return [folder for ident in tables for folder in folders(ident)]

    # ---- writes -------------------------------------------------------------
    def replace(self, layer: str, table: str, df: DataFrame,
                partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new content of the table; returns its folder."""
        folder = self._new_folder(layer, table)
        writer = df.write.mode("error").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(folder)
        self._point(layer, table, folder, partition_by)
        return folder

    def append(self, layer: str, table: str, df: DataFrame, bucket_by: str | None = None,
               buckets: int | None = None) -> None:
        """Add the rows of ``df``; creates the table on first use.

        With ``bucket_by`` a new table is hash-bucketed on that column: joins on the
        column then read matching buckets side by side without shuffling the table.
        The bucket count is ``buckets``, else the setting ``spark.quayside.tableBuckets``,
        else the session's shuffle partitions. It is stored with the table, later appends
        keep to it, and :meth:`rebucket` changes it. One task joins one bucket, so choose
        a count that leaves a bucket of the grown table well below an executor's memory.
        """
        if not self.exists(layer, table):
            if bucket_by is None:
                self.replace(layer, table, df)
            else:
                self._ensure_database(layer)
                self._write_buckets(layer, table, df, bucket_by, buckets or self._default_buckets())
            return
        df = df.select(*self.table(layer, table).columns)
        stored = self.bucketing(layer, table)
        if stored is not None:
            self._write_buckets(layer, table, df, *stored)
            return
        df.write.mode("append").format("parquet").save(self.location(layer, table))
        self.spark.catalog.refreshTable(self.ident(layer, table))

    def bucketing(self, layer: str, table: str) -> tuple[str, int] | None:
        """The column and count of the table's buckets, if it has any."""
        info = {r[0]: r[1] for r in self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.ident(layer, table)}").collect()}
        if "Num Buckets" not in info:
            return None
        return info["Bucket Columns"].strip("[]`"), int(info["Num Buckets"])

    def rebucket(self, layer: str, table: str, buckets: int) -> None:
        """Rewrite a bucketed table with another bucket count (while nothing writes to it)."""
        column, _ = self.bucketing(layer, table)
        fresh = f"{table}__{buckets}_buckets"
        self._write_buckets(layer, fresh, self.table(layer, table), column, buckets)
        # Tables are external: dropping the old entry leaves its files in place.
        self.spark.sql(f"DROP TABLE {self.ident(layer, table)}")
        self.spark.sql(f"ALTER TABLE {self.ident(layer, fresh)} RENAME TO {self.ident(layer, table)}")

    def _default_buckets(self) -> int:
        conf = self.spark.conf
        return int(conf.get("spark.quayside.tableBuckets", None)
                   or conf.get("spark.sql.shuffle.partitions"))

    def _write_buckets(self, layer: str, table: str, df: DataFrame, column: str,
                       buckets: int) -> None:
        """Append to a bucketed table, creating it if needed; one file per bucket."""
        ident = self.ident(layer, table)
        writer = (df.repartition(buckets, column).write.format("parquet")
                  .bucketBy(buckets, column).sortBy(column))
        if self.exists(layer, table):
            writer.mode("append").saveAsTable(ident)
        else:
            writer.option("path", self._new_folder(layer, table)).saveAsTable(ident)
        self.spark.catalog.refreshTable(ident)

    def replace_partition(self, layer: str, table: str, df: DataFrame,
                          column: str, value: str, column_type: str = "date") -> None:
        """Write ``df`` (without ``column``) as the partition ``column=value``.

        An existing partition of that value is re-pointed at the new folder, even
        when ``df`` is empty; other partitions are untouched.
        """
        folder = self._new_folder(layer, f"{table}/{column}={value}")
        df.write.mode("error").format("parquet").save(folder)
        self._adopt(layer, table, df, column, value, column_type, folder)

    def append_micro_batch(self, layer: str, table: str, df: DataFrame, number: int) -> None:
        """Add a stream's micro-batch as a partition of its own.

        No earlier file is read or rewritten, and a micro-batch that is replayed after
        a failure takes the place of its first attempt.
        """
        self.replace_partition(layer, table, df, MICRO_BATCH, str(number), "bigint")

    def micro_batches(self, layer: str, table: str) -> list[int]:
        """The numbers of the micro-batches that a streamed table consists of, in order."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.ident(layer, table)}").collect()
        return sorted(int(r[0].split("=")[1]) for r in rows)

    def drop_micro_batches(self, layer: str, table: str, numbers: list[int]) -> None:
        """Take micro-batches out of a streamed table; their files stay."""
        parts = ", ".join(f"PARTITION (`{MICRO_BATCH}` = '{n}')" for n in numbers)
        self.spark.sql(f"ALTER TABLE {self.ident(layer, table)} DROP IF EXISTS {parts}")
        self.spark.catalog.refreshTable(self.ident(layer, table))

    def archive(self, layer: str, table: str, archive: str, column: str, value: str) -> None:
        """Keep the present content of ``table`` as the date partition ``column=value`` of
        ``archive``.

        Replacing a table leaves its old folder alone, so the partition points at that
        folder and no data is copied.
        """
        self._adopt(layer, archive, self.table(layer, table), column, value, "date",
                    self.location(layer, table))

    def _adopt(self, layer: str, table: str, df: DataFrame, column: str, value: str,
               column_type: str, folder: str) -> None:
        self._create_partitioned(layer, table, df.schema.fields, column, column_type)
        self._point_partitions(layer, table, column, [(value, folder)])
        self.spark.catalog.refreshTable(self.ident(layer, table))

    def replace_partitions(self, layer: str, table: str, df: DataFrame, column: str,
                           point_last: str | None = None,
                           also_empty: list[str] | None = None) -> list[str]:
        """Write ``df`` partitioned by ``column`` and re-point the partitions it holds.

        All rows go to one new folder in one pass; each partition value found there
        then replaces (or adds) that partition of the table, and partitions ``df``
        has no rows for are untouched, except the values in ``also_empty``, which are
        re-pointed at an empty folder. ``point_last`` names a value to re-point after
        all others, so a reader of that partition never sees a half-applied write.
        Returns the partition values replaced.
        """
        folder = self._new_folder(layer, table)
        df.write.mode("error").format("parquet").partitionBy(column).save(folder)
        fields = [f for f in df.schema.fields if f.name != column]
        self._create_partitioned(layer, table, fields, column,
                                 df.schema[column].dataType.simpleString())
        written = self._partition_values(folder, column)
        empty = sorted(set(also_empty or []) - set(written))
        if empty:
            blank = df.sparkSession.createDataFrame([], df.drop(column).schema)
            for value in empty:
                blank.write.mode("error").format("parquet").save(f"{folder}/{column}={value}")
        order = sorted(written + empty, key=lambda v: (v == point_last, v))
        self._point_partitions(layer, table, column,
                               [(v, f"{folder}/{column}={v}") for v in order])
        self.spark.catalog.refreshTable(self.ident(layer, table))
        return order

    def _create_partitioned(self, layer: str, table: str, fields, column: str,
                            column_type: str) -> None:
        if self.exists(layer, table):
            return
        self._ensure_database(layer)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields
                         if f.name != column)
        self.spark.sql(
            f"CREATE TABLE {self.ident(layer, table)} ({cols}, `{column}` {column_type}) "
            f"USING parquet PARTITIONED BY (`{column}`) "
            f"LOCATION '{self.root}/{layer}/{table.replace('__', '/')}'")

    def _point_partitions(self, layer: str, table: str, column: str,
                          targets: list[tuple[str, str]], chunk: int = 500) -> None:
        """Point partitions at folders, in order: new ones are added together in one
        statement per chunk, existing ones re-pointed one by one. A new partition
        listed last is added on its own, after everything else."""
        if not targets:
            return
        ident = self.ident(layer, table)
        existing = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {ident}").collect()}

        def spec(value):
            return f"(`{column}` = '{value}')"

        last = targets[-1]
        head = targets[:-1]
        new = [(v, f) for v, f in head if f"{column}={v}" not in existing]
        for i in range(0, len(new), chunk):
            parts = " ".join(f"PARTITION {spec(v)} LOCATION '{f}'" for v, f in new[i:i + chunk])
            self.spark.sql(f"ALTER TABLE {ident} ADD {parts}")
        for v, f in head + [last]:
            if f"{column}={v}" in existing:
                self.spark.sql(f"ALTER TABLE {ident} PARTITION {spec(v)} SET LOCATION '{f}'")
            elif (v, f) == last:
                self.spark.sql(f"ALTER TABLE {ident} ADD PARTITION {spec(v)} LOCATION '{f}'")

    def _partition_values(self, folder: str, column: str) -> list[str]:
        """The ``column=value`` subfolders a partitioned write created (names only)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        prefix = f"{column}="
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(n[len(prefix):] for n in names if n.startswith(prefix))

    def _point(self, layer: str, table: str, folder: str,
               partition_by: list[str] | None) -> None:
        ident = self.ident(layer, table)
        if self.exists(layer, table):
            self.spark.sql(f"ALTER TABLE {ident} SET LOCATION '{folder}'")
            if partition_by:
                self.spark.sql(f"MSCK REPAIR TABLE {ident}")
            self.spark.catalog.refreshTable(ident)
            return
        self._ensure_database(layer)
        self.spark.catalog.createTable(f"{self.database(layer)}.{table}", path=folder,
                                       source="parquet")
        if partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {ident}")
