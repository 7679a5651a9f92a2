"""History in two times: when a version was valid, and from when on this was known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def two_time_history(versions: DataFrame, key: str, valid_column: str, loaded_column: str) -> DataFrame:
    """``versions`` with the periods in which each one was valid and known to be.

    A version is valid until the key's next known one. A back-dated version that is loaded
    later ends an earlier version's validity sooner, so from then on the earlier one has
    another row. Added columns: ``valid_from``, ``valid_to``, ``known_from`` and ``known_to``;
    the ends are exclusive, and null while they are open. For any two dates, the only row of a
    key that covers both is its latest version on the first date as known on the second.

    ``versions`` has one row per key and ``valid_column``, a date, so a key has at most one
    version a day and its list of later versions stays short.
    """
    later = F.collect_list(F.struct(F.col(loaded_column).alias("loaded"), F.col(valid_column).alias("valid"))).over(
        Window.partitionBy(key).orderBy(valid_column).rowsBetween(1, Window.unboundedFollowing))
    listed = versions.withColumn("__later", later)
    known_first = F.array_min(F.transform(F.filter(
        "__later", lambda v: v["loaded"] <= F.col(loaded_column)), lambda v: v["valid"]))
    known_later = F.array_sort(F.filter("__later", lambda v: v["loaded"] > F.col(loaded_column)))

    def end_sooner(ends, version):
        """Add the end that a version loaded later brings, if it comes before the last one."""
        last = F.element_at(ends, -1)["valid_to"]
        sooner = last.isNull() | (version["valid"] < last)
        return F.when(sooner, F.concat(ends, F.array(F.struct(
            version["valid"].alias("valid_to"), version["loaded"].alias("known_from"))))).otherwise(ends)

    first_end = F.array(F.struct(known_first.alias("valid_to"), F.col(loaded_column).alias("known_from")))
    ends = listed.withColumn("__ends", F.aggregate(known_later, first_end, end_sooner)).drop("__later")
    return ends.select("*", F.posexplode("__ends").alias("__at", "__end")).select(
        *versions.columns, F.col(valid_column).alias("valid_from"), "__end.valid_to", "__end.known_from",
        F.get("__ends", F.col("__at") + 1)["known_from"].alias("known_to"))
