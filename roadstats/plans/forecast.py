"""Crashes to expect per county and month of the coming year, and how the same method did on the latest year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roadstats.functions.texts import real_day
from roadstats.operators.lineage import interim, stored

#: A year weighs this much of the year after it.
FADING = 0.7
#: Crashes that a county must have in a calendar month before its own season weighs as much as that of all counties.
SEASON_CRASHES = 50.0


def _expected(counts: DataFrame, year: int, first: Row, last: Row) -> DataFrame:
    """(CNTY_ID, month, expected) of ``year`` from ``counts`` of the months ``first`` to ``last`` (year, month) before it.

    A county's level is its mean of the months so far, later years weighing more. It is spread over the year by
    the season of all counties, from which a county with many crashes departs as far as its own counts say.
    """
    months = range(1, 13)
    covered = {m: sum(FADING ** (last.year - y) for y in range(first.year, last.year + 1) if first <= (y, m) <= last) for m in months}
    weighted = F.col("crashes") * F.pow(F.lit(FADING), F.lit(last.year) - F.year("month"))
    per_month = [F.sum(F.when(F.month("month") == m, weighted).otherwise(0.0)).alias(f"m{m}") for m in months]
    everywhere = counts.agg(*per_month).first()
    means = {m: everywhere[f"m{m}"] / covered[m] for m in months if covered[m]}
    usual = sum(means.values()) / len(means)
    season = {m: means.get(m, usual) / usual for m in months}

    level = sum((F.col(f"m{m}") for m in months), F.lit(0.0)) / sum(covered[m] * season[m] for m in months)

    def of_month(m: int) -> Column:
        shared = F.col("level") * season[m]
        expected = shared * (F.col(f"m{m}") + SEASON_CRASHES) / (shared * covered[m] + SEASON_CRASHES)
        return F.struct(F.make_date(F.lit(year), F.lit(m), F.lit(1)).alias("month"), expected.alias("expected"))

    by_county = counts.groupBy("CNTY_ID").agg(*per_month).withColumn("level", level)
    return by_county.select("CNTY_ID", F.inline(F.array(*[of_month(m) for m in months])))


def crash_forecast(crashes: DataFrame) -> DataFrame:
    """(CNTY_ID, month, expected, actual) for the latest year, forecast from earlier ones, and for the year after it.

    actual is NULL in the coming year. Crashes without a real date are left out; NULL is a county like any
    other. With a single year of crashes only the year after it is forecast.
    """
    month = F.trunc(real_day(), "month").alias("month")
    named = crashes.select("CRASH_ID", "CNTY_ID", month).where("CRASH_ID is not null and month is not null").distinct()
    with interim(crashes.sparkSession) as kept:
        counts = kept(named.groupBy("CNTY_ID", "month").agg(F.count("*").alias("crashes")))
        at = F.struct(F.year("month").alias("year"), F.month("month").alias("month"))
        first, last = counts.agg(F.min(at), F.max(at)).first()
        if first is None:
            return stored(counts.select("CNTY_ID", "month", F.lit(0.0).alias("expected"), F.col("crashes").alias("actual")))
        coming = _expected(counts, last.year + 1, first, last).withColumn("actual", F.lit(None).cast("bigint"))
        earlier = counts.where(F.year("month") < last.year)
        until = earlier.agg(F.max(at)).first()[0]
        if until is None:
            return stored(coming)
        seen = counts.select(F.col("CNTY_ID").alias("county"), F.col("month").alias("of"), "crashes")
        latest = _expected(earlier, last.year, first, until).join(seen, F.col("CNTY_ID").eqNullSafe(F.col("county")) & (F.col("month") == F.col("of")), "left")
        return stored(latest.select("CNTY_ID", "month", "expected", F.coalesce("crashes", F.lit(0)).cast("bigint").alias("actual")).unionAll(coming))
