"""Config-driven ingestion: source tables to bronze, plus the review file.

For every active load spec: archive the bronze extract already present under the
run's UTC date, extract the source table (in full, or from its watermark), write
it as the new bronze extract and record one load-log row. Only specs and single
dates ever reach the driver; row counts come from write-time metrics, so no
extract is scanned twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.model import SOURCE_TABLES, table_layout
from quayside.sources.csv_records import read_csv_records
from quayside.sources.extract import extract_full, extract_incremental
from quayside.session import run_concurrently
from quayside.sources.load_log import NEVER_LOADED, new_log_rows, since_dates
from quayside.sources.store import SourceSystem
from quayside.warehouse import Warehouse

# The load config file's columns; every field is read as text.
LOAD_CONFIG_SCHEMA = T.StructType([
    T.StructField(name, T.StringType(), True) for name in
    ("database", "datasource", "tablename", "loadtype", "watermark", "is_active",
     "targetpath")])

# The review aggregator's landing file: seven text columns.
REVIEW_LANDING_SCHEMA = T.StructType([
    T.StructField(name, T.StringType(), True) for name in
    ("ReviewID", "ProductID", "CustomerID", "Rating", "ReviewText", "ReviewDate",
     "datasource")])

BRONZE = "bronze"
AUDIT = "audit"
REVIEWS_BRONZE = "landing__product_reviews"


@dataclass(frozen=True)
class LoadSpec:
    datasource: str
    tablename: str
    loadtype: str
    watermark: str
    targetpath: str

    @property
    def is_full(self) -> bool:
        return self.loadtype == "Full"

    @property
    def bronze_table(self) -> str:
        return f"{self.targetpath}__{self.tablename.split('.')[-1]}"


def read_load_config(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The load config file at ``path``, or one active line per table of the model."""
    if path is not None:
        return spark.read.schema(LOAD_CONFIG_SCHEMA).option("header", True).csv(path)
    lines = [(None, t.datasource, t.tablename, "Incremental" if t.watermark else "Full",
              t.watermark, "1", t.datasource.replace("-", "_")) for t in SOURCE_TABLES]
    return spark.createDataFrame(lines, LOAD_CONFIG_SCHEMA)


def active_specs(config: DataFrame) -> list[LoadSpec]:
    """Specs whose ``is_active`` is exactly '1'."""
    return load_specs(config.filter(F.col("is_active") == "1"))


def load_specs(config: DataFrame) -> list[LoadSpec]:
    """All specs of a load config (a small table, one row per source table)."""
    rows = config.collect()
    return [LoadSpec(r["datasource"], r["tablename"], r["loadtype"],
                     r["watermark"] or "", r["targetpath"]) for r in rows]


def archive_snapshot(warehouse: Warehouse, bronze_table: str, run_ts: datetime) -> bool:
    """Keep the bronze extract now present under ``archive_date`` = the run's UTC date.

    A second run on the same day replaces that day's archive partition; other
    days are untouched. Returns False when there was nothing to archive.
    """
    if not warehouse.exists(BRONZE, bronze_table):
        return False
    warehouse.archive(BRONZE, bronze_table, f"{bronze_table}_archive", "archive_date",
                      run_ts.astimezone(timezone.utc).date().isoformat())
    return True


def write_bronze(warehouse: Warehouse, bronze_table: str, extract: DataFrame) -> int:
    """Write ``extract`` as the table's bronze extract; returns the rows written."""
    seen = Observation(f"rows_{bronze_table}")
    warehouse.replace(BRONZE, bronze_table, extract.observe(seen, F.count(F.lit(1)).alias("n")))
    return int(seen.get["n"])


def extract_spec(sources: SourceSystem, spec: LoadSpec, since: dict | None = None) -> DataFrame:
    """The extract a spec asks for: everything, or rows from its watermark date on.

    ``since`` maps ``(datasource, tablename)`` to the watermark date (see
    :func:`quayside.sources.load_log.since_dates`); missing tables read everything.
    """
    table = sources.read(spec.datasource, spec.tablename)
    if spec.is_full:
        return extract_full(table, spec.datasource)
    start = (since or {}).get((spec.datasource, spec.tablename), NEVER_LOADED)
    return extract_incremental(table, spec.datasource, spec.watermark, start)


def ingest_by_config(warehouse: Warehouse, sources: SourceSystem, config: DataFrame,
                     run_ts: datetime, append_log: bool = True,
                     max_concurrent: int = 5) -> DataFrame:
    """Archive, extract and land every active spec; returns this run's log rows.

    All watermarks come from one aggregation of the log; then up to
    ``max_concurrent`` specs are archived, extracted and landed at once. The log
    rows are appended to the stored load log (``audit.load_log``) only when
    ``append_log`` is true; a refresh passes False and appends them after silver
    has been written, so a failed refresh is simply re-extracted.
    """
    spark = warehouse.spark
    load_log = warehouse.table_or_none(AUDIT, "load_log")
    since = since_dates(load_log) if load_log is not None else {}
    specs = active_specs(config)
    warehouse.ensure_layers(BRONZE)

    def land(spec: LoadSpec):
        extract = extract_spec(sources, spec, since)
        archive_snapshot(warehouse, spec.bronze_table, run_ts)
        rows = write_bronze(warehouse, spec.bronze_table, extract)
        return (spec.datasource, spec.tablename, rows, "" if spec.is_full else spec.watermark)

    loads = run_concurrently([(lambda s: lambda: land(s))(spec) for spec in specs],
                             max_concurrent)
    log_rows = new_log_rows(spark, load_log, loads, run_ts)
    if append_log:
        warehouse.append(AUDIT, "load_log", log_rows)
    return log_rows


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """The review landing CSV: header skipped, quoted line breaks kept, all text.

    Empty fields (and empty quoted text) come back as NULL; no folder is recursed.
    """
    return read_csv_records(spark, path, REVIEW_LANDING_SCHEMA)


def ingest_reviews_csv(warehouse: Warehouse, path: str) -> DataFrame:
    """Land the review CSV as the bronze ``product_reviews`` Parquet table."""
    warehouse.replace(BRONZE, REVIEWS_BRONZE, read_reviews_csv(warehouse.spark, path))
    return warehouse.table(BRONZE, REVIEWS_BRONZE)


def by_entity(extracts: dict[str, list[DataFrame]]) -> dict[str, dict[str, DataFrame]]:
    """Each silver entity's extracts by store; their columns tell which entity they hold."""
    found: dict[str, dict[str, DataFrame]] = {}
    for store, tables in extracts.items():
        for rows in tables:
            found.setdefault(table_layout(rows.columns).entity, {})[store] = rows
    return found


def latest_extracts(warehouse: Warehouse, specs: list[LoadSpec]) -> dict[str, list[DataFrame]]:
    """Every store's latest bronze extracts.

    An inactive spec contributes the extract of its last load; a table that was never
    loaded is left out.
    """
    found: dict[str, list[DataFrame]] = {}
    for spec in specs:
        if warehouse.exists(BRONZE, spec.bronze_table):
            found.setdefault(spec.datasource, []).append(
                warehouse.table(BRONZE, spec.bronze_table).drop("datasource"))
    return found


def archived_extract(warehouse: Warehouse, spec: LoadSpec, archived: date) -> DataFrame:
    """The extract of a spec that was archived on a day."""
    table = warehouse.table(BRONZE, f"{spec.bronze_table}_archive")
    return table.filter(F.col("archive_date") == F.lit(archived)).drop("archive_date", "datasource")
