"""CSV files with quoted line breaks, split over many tasks."""

import pytest
from pyspark.sql import functions as F

from quayside.sources.ingest import REVIEW_LANDING_SCHEMA, read_reviews_csv

# Field texts made up for the test, as they stand in the file.
FIELDS = ['plain', '"a, b"', '"two\nlines"', '"he said ""no"""', '', '""', ' 5" wide ', '"\n\n,""\n"',
          '"ends with a quote"""', "Zoë", '"one\n,two\n,""three""\n"', "tab\there"]


@pytest.fixture()
def small_blocks(spark):
    sizes = {"spark.sql.files.maxPartitionBytes": "1999", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in sizes}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    yield
    for name, size in before.items():
        spark.conf.set(name, size)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reviews_csv_is_split_and_keeps_every_record(spark, workdir, small_blocks, line_end):
    names = REVIEW_LANDING_SCHEMA.names
    rows = [",".join([str(i), *(FIELDS[(i * 5 + j * (i % 7 + 1)) % len(FIELDS)] for j in range(6))])
            for i in range(150)]
    rows[70] = '70,"' + "long\n" * 900 + '",,,,,x'  # a record longer than several blocks
    for part in ("a", "b"):
        with open(f"{workdir}/{part}.csv", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join([",".join(names), *rows, ""]).replace("\n", line_end))

    found = read_reviews_csv(spark, workdir)
    in_one_task = spark.read.schema(REVIEW_LANDING_SCHEMA).csv(
        workdir, header=True, multiLine=True, quote='"', escape='"')
    assert found.columns == names
    key = lambda row: tuple(v or "" for v in row)
    placed = found.withColumn("task", F.spark_partition_id()).collect()
    records = sorted((row[:-1] for row in placed), key=key)
    assert records == sorted(in_one_task.collect(), key=key)
    assert len(records) == 300
    assert len({row["task"] for row in placed}) > 4
