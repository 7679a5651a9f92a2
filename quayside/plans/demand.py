"""Forecast of the units that each product will sell, for purchasing.

How sales of all products changed from the half year before a forecast to the weeks after it, one
year ago, tells the season. Order lines may arrive late, so the half year of a year ago counts as
it was known then; that way both half years miss the same share. The total is dealt to products
by what they sold in the recent half year and in the same season a year ago.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 56
RECENT_DAYS = 182
YEAR_DAYS = 364  # whole weeks, so that weekdays match


def units_by_window(fact: DataFrame, on: date) -> DataFrame:
    """Units per ``product_key`` in the periods that a forecast made on ``on`` needs.

    ``fact`` has the day on which each line was recorded as ``src_insert_date``. Lines recorded
    on ``on`` or later count only for ``actual_units``, and products without an earlier line are
    left out.
    """
    day = F.to_date(F.col("FK_DateKey").cast("string"), "yyyyMMdd")
    recorded = F.col("src_insert_date")

    def units(first: date, days: int, known_on: date | None):
        counts = day.between(first, first + timedelta(days - 1))
        if known_on:
            counts &= recorded < known_on
        return F.coalesce(F.sum(F.when(counts, F.col("Quantity"))), F.lit(0)).cast("long")

    year_ago = on - timedelta(YEAR_DAYS)
    recent = timedelta(RECENT_DAYS)
    return fact.groupBy(F.col("FK_ProductKey").alias("product_key")).agg(
        F.min("src_insert_date").alias("first_recorded"),
        units(on, HORIZON_DAYS, None).alias("actual_units"),
        units(year_ago, HORIZON_DAYS, on).alias("year_ago_units"),
        units(on - recent, RECENT_DAYS, on).alias("recent_units"),
        units(year_ago - recent, RECENT_DAYS, year_ago).alias("recent_units_year_ago"),
    ).filter(F.col("first_recorded") < on).drop("first_recorded")


def forecast(windows: DataFrame) -> DataFrame:
    """``product_key, forecast_units, actual_units, year_ago_units``.

    Without sales a year ago, the recent daily rate goes on. A forecast is never negative.
    """
    recent, before, after = (total or 0 for total in windows.agg(
        F.sum("recent_units"), F.sum("recent_units_year_ago"), F.sum("year_ago_units")).first())
    season = after / before if before > 0 and after > 0 else HORIZON_DAYS / RECENT_DAYS
    # Units to expect for each unit that a product sold in the two periods.
    rate = recent * season / (recent + after) if recent + after > 0 else 0.0
    sold = F.col("recent_units") + F.col("year_ago_units")
    return windows.select(
        "product_key", F.greatest(sold * rate, F.lit(0.0)).alias("forecast_units"),
        "actual_units", "year_ago_units")
