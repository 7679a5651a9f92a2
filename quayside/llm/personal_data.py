"""Personal data in texts: exact patterns, widened by boosted trees over loose candidates.

Loose patterns propose number-like and address-like stretches, which may overlap. Boosted
trees score each one from its format and context. They learn from confirmed phone numbers and
addresses, rewritten in looser formats at their place in the text, and from stretches that are
neither. A threshold for each kind, set on candidates that were not used for training, selects
the ones to add. Everything is made of DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import stored

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 16
# Examples that a leaf of a tree needs, so that single odd ones are not learnt by heart.
MIN_LEAF_ROWS = 10
FEATURES = ("length", "digits", "separators", "dots", "brackets", "groups", "longest_group",
            "shortest_group", "address", "full_domain", "space_before", "space_after",
            "letters_before", "colon_before")

# Possessive quantifiers and the look-behinds only save time on long runs of characters:
# a match starts at the beginning of a run or where the previous match ended.
_LOCAL = r"A-Za-z0-9._%+-"
EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

LOOSE_NUMBER = r"[+(]?[0-9][\x20().,/0-9-]{7,}(?<=[0-9])"
AT_SIGN = r"(?:@|\x20?[(\[]at[)\]]\x20?)"
LOOSE_ADDRESS = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++{AT_SIGN}[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _short_running_totals(numbers: Column) -> Column:
    def add(so_far: Column, number: Column) -> Column:
        total = so_far["total"] + number
        return F.struct(total.alias("total"),
                        F.concat(so_far["all"], F.array(total)).alias("all"))

    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("all"))
    return F.aggregate(numbers, start, add, lambda so_far: so_far["all"])


def running_totals(numbers: Column) -> Column:
    """The running totals of a list of integers.

    Each step of a fold copies the list made so far, so long lists are added up in blocks
    of about the square root of their length.
    """
    def in_blocks(every: Column) -> Column:
        size = F.greatest(F.lit(64), F.ceil(F.sqrt(F.size(every))).cast("int"))
        last = F.floor(F.greatest(F.size(every) - 1, F.lit(0)) / size).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: _short_running_totals(
            F.slice(every, i * size + 1, size)))

    def joined(blocks: Column) -> Column:
        zero = F.array(F.lit(0))
        sums = F.transform(blocks, lambda block: F.element_at(F.concat(zero, block), -1))
        before = F.slice(F.concat(zero, _short_running_totals(sums)), 1, F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda block, offset: F.transform(
            block, lambda total: total + offset)))

    return _named(_named(numbers, in_blocks), joined)


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: start, end (code points), value, and the text before and
    after it, up to CONTEXT_CHARS and not beyond the neighbouring matches."""
    def located(found: Column) -> Column:
        count = F.size(found["values"])
        ends = running_totals(F.zip_with(
            F.slice(found["gaps"], 1, count), found["values"],
            lambda gap, value: F.length(gap) + F.length(value)))
        parts = F.arrays_zip(
            ends.alias("end"), found["values"].alias("value"),
            F.slice(found["gaps"], 1, count).alias("before"),
            F.slice(found["gaps"], 2, count).alias("after"))
        return F.transform(parts, lambda m: F.struct(
            (m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"), m["value"].alias("value"),
            F.right(m["before"], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(m["after"], F.lit(CONTEXT_CHARS)).alias("after")))

    return _named(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
                           F.split(text, pattern, -1).alias("gaps")), located)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def weighted(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return digit - F.when(digit > 9, 9).otherwise(0)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weighted),
                        F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _is_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


EXACT = {"email": (EMAIL, lambda value: F.lit(True)), "ip": (IP, _is_address),
         "card": (CARD, _is_card), "phone": (PHONE, _is_phone)}


def in_order(spans: Column) -> Column:
    """Spans by start, then in the order of KINDS, then by end."""
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit(list(KINDS)), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def exact_spans(text: Column) -> Column:
    """Email addresses, IP addresses, payment card and phone numbers of a text."""
    def of_kind(kind: str) -> Column:
        pattern, valid = EXACT[kind]
        return F.transform(
            F.filter(matches(text, pattern), lambda m: valid(m["value"])),
            lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                               m["end"].alias("end")))

    return in_order(F.concat(*[of_kind(kind) for kind in KINDS]))


def _holds(value: Column, kind: str) -> Column:
    """Whether an exact pattern matches within a value."""
    pattern, valid = EXACT[kind]
    return F.exists(F.regexp_extract_all(value, F.lit(pattern), F.lit(0)), valid)


def _candidates(rows: DataFrame) -> DataFrame:
    """One row per loose match. ``exact``: its own kind's pattern confirms it; ``known``: it
    holds a span of any exact pattern, or is a part of a longer word or address."""
    def proposed(kind: str, pattern: str) -> Column:
        return F.transform(matches(F.col("text"), pattern),
                           lambda m: m.withField("kind", F.lit(kind)))

    found = rows.select("row", F.explode(F.concat(
        proposed("phone", LOOSE_NUMBER), proposed("email", LOOSE_ADDRESS))).alias("m")).select(
        "row", "m.*")
    value = F.col("value")
    inside = F.col("before").rlike(r"[\w@%.+-]$") | F.col("after").rlike(rf"^(\w|[{_LOCAL}]*@)")
    return found.select(
        "*", F.when(F.col("kind") == "email", _holds(value, "email")).otherwise(
            _holds(value, "phone")).alias("exact"),
        (inside | _holds(value, "email") | _holds(value, "ip") | _holds(value, "card")
         | _holds(value, "phone")).alias("known"))


def _rewritten(confirmed: DataFrame) -> DataFrame:
    """Confirmed values in looser formats (label 1), and what is left of them when their
    format no longer tells what they are (label 0)."""
    value = F.col("value")
    digits = _digits(value)
    national = F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20.-]?", "")
    plain = F.trim(F.regexp_replace(national, "[()]", " "))
    part = lambda first, size: F.substring(digits, first, size)
    in_groups = national.rlike(r"[0-9][\x20().-]+[0-9]+[\x20.-]+[0-9]")
    loose_phones = F.when(in_groups, F.array(
        national, F.substring(value, 2, 1 << 20),
        *[F.regexp_replace(plain, r"[\x20.-]+", separator) for separator in ("-", " ", ".")]))
    forms = {
        # Plain digits, a number with a prefix, and two ways to write a date.
        "phone": (loose_phones, F.array(
            digits, part(2, 20), F.concat_ws("-", part(1, 4), part(5, 20)),
            F.concat_ws("-", part(1, 4), part(5, 2), part(7, 2)),
            F.concat_ws(".", part(1, 2), part(3, 2), part(5, 4)))),
        "email": (F.array(*[F.regexp_replace(value, "@", at) for at in
                            (" [at] ", "[at]", " (at) ", "(at)")]),
                  F.array(F.regexp_extract(value, r"^[^@]*@[^.]*", 0)))}
    variants = []
    for kind, by_label in forms.items():
        for label, values in zip((1.0, 0.0), by_label):
            variants.append(confirmed.filter(F.col("kind") == kind).withColumn(
                "value", F.explode(values)).withColumn("label", F.lit(label)))
    return reduce(DataFrame.unionByName, variants)


def _with_features(candidates: DataFrame) -> DataFrame:
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    groups = F.transform(F.split(F.trim(F.regexp_replace(value, "[^0-9]+", " ")), " "), F.length)
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    features = {
        "length": F.length(value), "digits": count("[0-9]"), "separators": count("[ ,/-]"),
        "dots": count(r"\."), "brackets": count(r"[()\[\]]"), "groups": F.size(groups),
        "longest_group": F.array_max(groups), "shortest_group": F.array_min(groups),
        "address": F.col("kind") == "email",
        "full_domain": value.rlike(AT_SIGN + r"[A-Za-z0-9-]+\.[A-Za-z0-9.-]+$"),
        "space_before": before.rlike(r"(^|\s)$"), "space_after": after.rlike(r"^(\s|$)"),
        "letters_before": F.length(F.regexp_replace(before, "[^A-Za-z]", "")),
        "colon_before": before.rlike(r"[:=]\s*$"),
    }
    return candidates.select("*", *[features[name].cast("double").alias(name) for name in FEATURES])


def _examples(candidates: DataFrame) -> DataFrame:
    """What the trees learn from: every candidate, equal ones as one row with their number.

    A quarter of the candidates, chosen by hash, ``calibrates`` and does not train.
    """
    labelled = _rewritten(candidates.filter("exact")).unionByName(
        candidates.filter("not exact").withColumn("label", F.lit(0.0)))
    calibrates = F.pmod(F.xxhash64("end", "row"), F.lit(4)) == 0
    return _with_features(labelled).groupBy(
        "kind", calibrates.alias("calibrates"), "label", *FEATURES).agg(
        F.count(F.lit(1)).cast("double").alias("rows"))


def _selected(candidates: DataFrame, precision: float) -> DataFrame | None:
    """The candidates to add: not known yet, and scored at or above their kind's threshold."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = assembler.transform(stored(_examples(candidates), "examples"))
    training = examples.filter("not calibrates")
    by_label = training.groupBy("label").agg(F.sum("rows").alias("rows")).collect()
    if len(by_label) < 2:
        return None
    smallest_leaf = min(0.49, MIN_LEAF_ROWS / sum(r["rows"] for r in by_label))
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7, weightCol="rows",
                          minWeightFractionPerNode=smallest_leaf).fit(training)

    def scored(rows: DataFrame) -> DataFrame:
        probability = F.get(vector_to_array("probability"), F.lit(1))
        return model.transform(rows).withColumn("cell", F.floor(probability * 100).cast("int"))

    cells = scored(examples.filter("calibrates")).groupBy("kind", "cell").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("label") * F.col("rows")).alias("hits")).collect()
    chosen = F.lit(False)
    for kind in ("email", "phone"):
        threshold, rows, hits = None, 0, 0
        for cell in sorted((c for c in cells if c["kind"] == kind), key=lambda c: -c["cell"]):
            rows, hits = rows + cell["rows"], hits + cell["hits"]
            if hits and hits >= precision * rows:
                threshold = cell["cell"]
        if threshold is not None:
            chosen |= (F.col("kind") == kind) & (F.col("cell") >= threshold)
    unknown = _with_features(candidates.filter("not known"))
    return scored(assembler.transform(unknown)).filter(chosen)


def find_personal_data(docs: DataFrame, precision: float = 0.98, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col``, ``base`` (spans of the exact patterns) and ``added`` (spans of the trees).

    Both are lists of kind, start and end in code points. The trees add phone numbers without
    a plus sign and addresses with a written-out at sign, from the lowest score on at which
    held-back candidates of the kind reach ``precision``. All other candidates train the trees.
    Null and empty texts have empty lists, and so does a table without candidates. Rows are told
    apart by position, so repeated and missing ids are no obstacle; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Only texts with a digit or an at sign can match; the others need no further look.
    marked = F.when(text.rlike(r"[0-9@]|[(\[]at[)\]]"), text)
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    rows = stored(docs.select(F.col(id_col).alias("own_id"), marked.alias("text"))
                  .withColumn("base", F.coalesce(exact_spans(F.col("text")), empty))
                  .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    candidates = stored(_candidates(rows.filter(F.col("text").isNotNull())), "candidates")
    chosen = _selected(candidates, precision)
    if chosen is None:
        return rows.select(F.col("own_id").alias(id_col), "base", empty.alias("added"))
    added = chosen.groupBy("row").agg(in_order(F.collect_set(
        F.struct("kind", "start", "end"))).alias("added"))
    return rows.select("row", "own_id", "base").join(added, "row", "left").select(
        F.col("own_id").alias(id_col), "base", F.coalesce("added", empty).alias("added"))
