"""CSV files with line breaks inside quoted fields, read by many tasks.

Spark reads such a file in one task, since a part of it does not tell whether it begins inside
a quoted field. Here the file is read as lines, in blocks. A first pass finds which blocks begin
inside a field; then each task puts the lines of its blocks together to records.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.session import checkpoint_root

WHOLE, BEGUN, CONTINUED = 0, 1, 2  # a record, or what a block holds of one that crosses its border
BATCH_RECORDS = 10_000


def quoted_after(line: str, quoted: bool) -> bool:
    """Whether a quoted field is open after a line, given whether one was open before it.

    A quote opens a field only at the field's start, or again right after a closing quote.
    """
    if '"' not in line:
        return quoted
    closed = not quoted
    for text in line.split('"')[:-1]:
        if quoted:
            quoted, closed = False, True
        else:
            quoted = text.endswith(",") or (closed and not text)
            closed = False
    return quoted


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, str]]:
    return (row for part in batches for row in zip(part["file"], part["block"], part["value"]))


def _block_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whether each block ends inside a field: if it begins outside one, and if inside."""
    ends: dict[tuple[int, int], tuple[bool, ...]] = {}
    for file, block, line in _rows(batches):
        before = ends.get((file, block), (False, True))
        ends[file, block] = tuple(quoted_after(line, quoted) for quoted in before)
    yield pd.DataFrame([(*place, *after) for place, after in ends.items()],
                       columns=["file", "block", "from_outside", "from_inside"])


def _records(rows: Iterator[tuple[int, int, str]], begins_quoted: Callable[[int, int], bool]
             ) -> Iterator[tuple[int, int, int, str]]:
    """The records of every block without the file's header and empty lines."""
    for (file, block), lines in groupby(rows, key=itemgetter(0, 1)):
        quoted, header, text = begins_quoted(file, block), block == 0, []
        part = CONTINUED if quoted else WHOLE
        for *_, line in lines:
            text.append(line)
            quoted = quoted_after(line, quoted)
            if not quoted:
                record = "\n".join(text)
                if record and header:
                    header = False
                elif record or part == CONTINUED:
                    yield file, block, part, record
                part, text = WHOLE, []
        if text:
            yield file, block, part or BEGUN, "\n".join(text)


def _line_separator(spark: SparkSession, path: str) -> str:
    """What ends the header line: a line feed, a carriage return, or both."""
    header = spark.read.option("lineSep", "\n").text(path).select(
        F.instr("value", "\r").alias("at"), F.length("value").alias("length")).first()
    if header is None or header["at"] == 0:
        return "\n"
    return "\r\n" if header["at"] == header["length"] else "\r"


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of CSV files with a header; quotes inside quoted fields are doubled.

    Each field's text is kept as it is, and an empty one is NULL. The lines are checkpointed, so
    that both passes see the same blocks. Two values for each block pass through the driver.
    """
    checkpoint_root(spark)
    lines = (spark.read.option("lineSep", _line_separator(spark, path)).text(path)
             .select(F.xxhash64("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"), "value").checkpoint())
    ends = lines.filter(F.contains("value", F.lit('"'))).mapInPandas(
        _block_ends, "file long, block long, from_outside boolean, from_inside boolean").collect()
    blocks: dict[int, tuple[list[int], list[bool]]] = {}
    for file, block, from_outside, from_inside in sorted(ends):
        starts, quoted = blocks.setdefault(file, ([], []))
        quoted.append(from_inside if quoted and quoted[-1] else from_outside)
        starts.append(block)

    def begins_quoted(file: int, block: int) -> bool:
        starts, quoted = blocks.get(file, ([], []))
        before = bisect_left(starts, block)
        return before > 0 and quoted[before - 1]

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = _records(_rows(batches), begins_quoted)
        while batch := list(islice(records, BATCH_RECORDS)):
            yield pd.DataFrame(batch, columns=["file", "block", "part", "record"])

    records = lines.mapInPandas(assemble, "file long, block long, part int, record string")
    # At most two parts of a block belong to records that cross its borders.
    in_order = Window.partitionBy("file").orderBy("block", F.desc("part"))
    crossing = (records.filter(F.col("part") != WHOLE)
                .withColumns({"place": F.row_number().over(in_order),
                              "number": F.count_if(F.col("part") == BEGUN).over(in_order)})
                .groupBy("file", "number")
                .agg(F.array_sort(F.collect_list(F.struct("place", "record"))).alias("parts"))
                .select(F.array_join("parts.record", "\n").alias("record")))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
    return records.filter(F.col("part") == WHOLE).select("record").unionByName(crossing).select(
        F.from_csv("record", columns, options).alias("row")).select("row.*")
