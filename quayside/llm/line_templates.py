"""Line deduplication with a tree of line templates.

A line descends a tree of fixed depth: by its number of tokens, then by its leading tokens,
then by the remaining ones but for a variable field. Numbers are variable everywhere. In a
short line the field is any one token, in a longer one it is half of the tokens, so lines that
differ in a name or a date share a leaf. A template that recurs in enough documents is
boilerplate, and the longer it is, the fewer are enough: its first line stays, all others are
dropped. Copies of a document count as that document and keep what it keeps, so that whole
copies can still be recognised as such.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import stored

LEADING_TOKENS = 3
# Shorter lines have no halves worth comparing; all their tokens but one must agree.
SHORTEST_SPLIT = 10
# The variable token of a short line comes after so many, and at least one more agrees.
SHORT_LEADING_TOKENS = 2
# Lines of so many tokens hardly agree by chance; two documents make them recur.
LONG_LINE = 30
LONG_LINE_DOCUMENTS = 2
# Documents are copies if lines they share make up so much of the longer one. With less in
# common, a search for near-duplicates would not link them either.
COPY_SHARE = 0.8


def _tokens(line: Column, count: Column | int) -> Column:
    """The first ``count`` tokens of a line, or its last ones if ``count`` is negative."""
    return F.call_function("substring_index", line, F.lit(" "), F.lit(count))


def with_template_leaves(lines: DataFrame) -> DataFrame:
    """``lines`` with a row for each leaf that ``line`` reaches, one for every variable field."""
    size = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    half = F.floor((F.col("size") - LEADING_TOKENS) / 2).cast("int")
    line, size_of = F.col("line"), F.col("size")
    leaves = F.when(size_of >= SHORTEST_SPLIT, F.array(
        F.xxhash64(size_of, F.lit("first"), _tokens(line, half + LEADING_TOKENS)),
        F.xxhash64(size_of, F.lit("second"), _tokens(line, LEADING_TOKENS),
                   _tokens(line, half + LEADING_TOKENS - size_of)))).when(
        size_of >= SHORT_LEADING_TOKENS + 2, F.transform(
            F.sequence(F.lit(SHORT_LEADING_TOKENS), size_of - 1), lambda before: F.xxhash64(
                size_of, before, _tokens(line, before), _tokens(line, before + 1 - size_of)))
    ).otherwise(F.array(F.xxhash64(size_of, line)))
    return lines.withColumn("size", size).withColumn("leaf", F.explode(leaves)).withColumn(
        "chars", F.length("line")).drop("line")


def documents_needed(size: Column, min_documents: int) -> Column:
    """In how many documents a template of ``size`` tokens recurs.

    ``min_documents`` for short lines, falling evenly to LONG_LINE_DOCUMENTS for long ones.
    """
    fewest = min(LONG_LINE_DOCUMENTS, min_documents)
    share = (LONG_LINE - size) / (LONG_LINE - SHORTEST_SPLIT)
    needed = F.round(fewest + (min_documents - fewest) * share)
    return F.greatest(F.lit(fewest), F.least(F.lit(min_documents), needed.cast("int")))


def _copies(found: DataFrame) -> DataFrame:
    """``own_id`` and ``original``, the smallest id of a document that it is a copy of.

    Each document is compared only with the first one that holds each of its lines.
    """
    # Stored, so that adaptive execution can split a leaf that is in very many documents.
    first = stored(found.groupBy("leaf").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min(F.struct("own_id", "text_chars")).alias("first")).filter("documents > 1"), "first-lines")
    shared = found.join(first.select("leaf", "first"), "leaf").filter(
        F.col("own_id") != F.col("first.own_id"))
    # A line that reaches two leaves counts once.
    lines = shared.groupBy("own_id", "first", F.get("positions", F.lit(0))).agg(
        F.max("chars").alias("chars"), F.max("text_chars").alias("text_chars"))
    return lines.groupBy("own_id", "first").agg(
        F.sum("chars").alias("shared"), F.max("text_chars").alias("text_chars")).filter(
        F.col("shared") >= COPY_SHARE * F.greatest("text_chars", "first.text_chars")).groupBy(
        "own_id").agg(F.min("first.own_id").alias("original"))


def repeated_lines(docs: DataFrame, min_documents: int = 10, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``own_id`` and ``positions`` (from 0) of each document's lines that are to be dropped."""
    # Only texts with a digit pay for the replacement of numbers.
    text = F.when(F.col(text_col).rlike("[0-9]"), F.regexp_replace(text_col, "[0-9]+", "0")
                  ).otherwise(F.col(text_col))
    # Measured before the lines are spread, so once for each text.
    texts = docs.select(F.col(id_col).alias("own_id"), F.length(text).alias("text_chars"),
                        F.split(text, "\n").alias("lines"))
    lines = texts.select("own_id", "text_chars", F.posexplode("lines").alias("position", "line"))
    trimmed = lines.withColumn("line", F.trim("line")).filter("line <> ''")
    # Grouping by document first spreads a leaf that is in very many documents.
    found = stored(with_template_leaves(trimmed).groupBy("leaf", "own_id").agg(
        F.sort_array(F.collect_set("position")).alias("positions"), F.sum("chars").alias("chars"),
        F.max("text_chars").alias("text_chars"), F.first("size").alias("size")),
        "line-templates")
    copies = stored(_copies(found), "document-copies")
    known = found.select("leaf", "own_id", "positions", "size").join(copies, "own_id", "left") \
        .withColumn("original", F.coalesce("original", "own_id"))
    recurring = stored(
        known.groupBy("leaf", "original", "size").agg(F.lit(1).alias("one"))
        .groupBy("leaf", "size").agg(F.count(F.lit(1)).alias("documents"),
                                     F.min("original").alias("first"))
        .filter(F.col("documents") >= documents_needed(F.col("size"), min_documents))
        .select("leaf", "first"), "recurring-lines")
    dropped = known.join(recurring, "leaf").select("own_id", F.explode(
        F.when(F.col("original") == F.col("first"), F.slice("positions", 2, F.size("positions")))
        .otherwise(F.col("positions"))).alias("position"))
    return dropped.groupBy("own_id").agg(F.collect_set("position").alias("positions"))


def without_repeated_lines(docs: DataFrame, min_documents: int = 10, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` with recurring boilerplate lines removed from ``text_col``.

    All rows and columns stay, and ``dropped_lines`` is added (a column of that name is
    replaced). A template recurs when it is in at least ``min_documents`` documents, or in fewer
    if it is longer (see ``documents_needed``); copies of a document count once. The line with the
    smallest id and position is kept, also in the copies of its document. Blank lines are never dropped. A text
    whose lines all recur becomes empty; null texts, and rows without an id, stay as they
    are. Rows with the same id count as one document.
    """
    dropped = repeated_lines(docs.filter(F.col(id_col).isNotNull()), min_documents, id_col,
                             text_col).select(F.col("own_id").alias("__id"),
                                              F.col("positions").alias("__positions"))
    lines = F.split(text_col, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__positions")
    # As fields of a lambda's variable, both lists are made once, not for every line.
    kept = F.get(F.transform(
        F.array(F.struct(lines.alias("lines"), stay.alias("stay"))), lambda row: F.array_join(
            F.transform(row["stay"], lambda i: F.get(row["lines"], i)), "\n")), F.lit(0))
    joined = docs.join(dropped, F.col(id_col) == F.col("__id"), "left")
    return joined.withColumn(
        text_col, F.when(F.col("__positions").isNull(), F.col(text_col)).otherwise(kept)
    ).withColumn("dropped_lines", F.coalesce(F.size("__positions"), F.lit(0))
                 ).drop("__id", "__positions")
