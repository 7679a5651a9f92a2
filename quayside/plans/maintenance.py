"""Reports for the upkeep of a warehouse's storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.warehouse import Warehouse

STORED_FILES = "path string, modificationTime timestamp, length long, content binary"


def _without_scheme(path: Column) -> Column:
    """A path as it is compared: schemes and repeated slashes differ between listings."""
    return F.regexp_replace(F.regexp_replace(path, "^[A-Za-z0-9]+:", ""), "/+", "/")


def unreferenced_folders(warehouse: Warehouse, unchanged_since: datetime) -> DataFrame:
    """Folders below the warehouse's root that no table refers to any more.

    Replacing a table or a partition leaves its old folder behind, for readers that still use
    it. One row per folder whose files are all older than ``unchanged_since``: ``folder``,
    ``files``, ``bytes`` and ``newest_file``, the largest first. Archived extracts are still
    referred to. A write that is under way has a folder before its table does, so choose a
    time before any running job began. Spark lists the folders in parallel and reads no
    file's content. Nothing is removed.
    """
    spark = warehouse.spark
    files = (spark.read.format("binaryFile").schema(STORED_FILES)
             .option("recursiveFileLookup", True).load(warehouse.root))
    folders = files.groupBy(F.regexp_replace("path", "/[^/]*$", "").alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("newest_file")).filter(
        F.col("newest_file") < F.lit(unchanged_since))
    in_use = spark.createDataFrame([(f,) for f in warehouse.folders_in_use()], "location string").select(
        _without_scheme(F.col("location")).alias("above")).distinct()
    # A folder is in use if it is a table's or a partition's, or lies in one.
    steps = F.split(_without_scheme(F.col("folder")), "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("above"))
    kept = above.join(in_use, "above").select("folder").distinct()
    return folders.join(kept, "folder", "left_anti").orderBy(F.desc("bytes"), "folder")
