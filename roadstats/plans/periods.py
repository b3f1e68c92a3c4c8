"""When and where crashes happen and turn severe: by hour, by month, and by county, year and weather.

All three read the crash records (one row per crash, repeats and corrections included) and the persons'
injuries. Rows are first reduced to distinct crashes per value, so repeated rows change nothing.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.texts import minute_of_day, real_day

#: From the worst to the least injury.
INJURIES = ("KILLED", "INCAPACITATING INJURY", "NON-INCAPACITATING INJURY", "POSSIBLE INJURY", "NOT INJURED")


def with_fatal(df: DataFrame, persons: DataFrame) -> DataFrame:
    """``df`` with a column ``fatal``: whether a person of the row's crash was killed."""
    killed = persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select("CRASH_ID").distinct()
    return df.join(killed.withColumn("fatal", F.lit(True)), "CRASH_ID", "left").withColumn("fatal", F.coalesce("fatal", F.lit(False)))


def crash_severity_by_hour(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct crashes per hour of day and worst injury.

    A crash recorded with several hours counts in each, one without a valid time under NULL. worst_injury is
    NULL where no person has a known injury.
    """
    rank = F.array_position(F.array(*[F.lit(i) for i in INJURIES]), F.col("PRSN_INJRY_SEV_ID"))
    hour = F.floor(minute_of_day() / 60).cast("int")
    times = crashes.select("CRASH_ID", hour.alias("hour"), F.lit(True).alias("recorded"))
    injuries = persons.select("CRASH_ID", F.nullif(rank, F.lit(0)).cast("int").alias("rank"))
    per_crash = (
        times.unionByName(injuries, allowMissingColumns=True)
        .where("CRASH_ID is not null")
        .groupBy("CRASH_ID")
        .agg(F.collect_set("hour").alias("hours"), F.min("rank").alias("rank"), F.bool_or("recorded").alias("recorded"))
        .where("recorded")
    )
    worst = F.get(F.array(*[F.lit(i) for i in INJURIES]), F.col("rank") - 1)
    return (
        per_crash.select(F.explode_outer("hours").alias("hour"), worst.alias("worst_injury"))
        .groupBy("hour", "worst_injury")
        .agg(F.count("*").alias("crashes"))
    )


def crash_monthly_trend(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes and fatal crashes per county and month, with twelve-month sums and the change over a year.

    Every county has every month from the first to the last of the whole table. crashes_12m is NULL in the
    first 11 months, change_12m in the first 12.
    """
    month = F.trunc(real_day(), "month")
    named = crashes.select("CRASH_ID", "CNTY_ID", month.alias("month")).where("CRASH_ID is not null and month is not null").distinct()
    counts = with_fatal(named, persons).groupBy("CNTY_ID", "month").agg(F.count("*").alias("crashes"), F.count_if("fatal").alias("fatal_crashes"))
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    calendar = counts.select("CNTY_ID").distinct().select(F.col("CNTY_ID").alias("county"), F.explode(months).alias("of"))
    filled = calendar.join(counts, F.col("county").eqNullSafe(F.col("CNTY_ID")) & (F.col("of") == F.col("month")), "left").select(
        F.col("county").alias("CNTY_ID"),
        F.col("of").alias("month"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("crashes", "fatal_crashes")],
    )
    by_month = Window.partitionBy("CNTY_ID").orderBy("month")
    a_year = F.sum("crashes").over(by_month.rowsBetween(-11, 0))
    return filled.select(
        "*",
        F.when(F.row_number().over(by_month) >= 12, a_year).alias("crashes_12m"),
        (F.col("crashes") - F.lag("crashes", 12).over(by_month)).alias("change_12m"),
    )


def crash_cube(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes and fatal crashes per county, year and weather, with all subtotals and the total.

    NULL is a value like any other; the flags all_counties, all_years and all_weather tell it from a subtotal.
    A crash whose rows disagree counts once in each value they name, and once in a subtotal over them. Only such
    crashes are followed one by one into the subtotals; all others are counted first, and their counts added up.
    """
    by = ["CNTY_ID", "year", "WTHR_COND_ID"]
    flags = {"CNTY_ID": "all_counties", "year": "all_years", "WTHR_COND_ID": "all_weather"}
    named = crashes.select("CRASH_ID", "CNTY_ID", F.year(real_day()).alias("year"), "WTHR_COND_ID").where("CRASH_ID is not null").distinct()
    disagree = F.count("*").over(Window.partitionBy("CRASH_ID")) > 1
    counted = (
        with_fatal(named.withColumn("several", disagree), persons)
        .groupBy(F.when(F.col("several"), F.col("CRASH_ID")).alias("one_crash"), *by)
        .agg(F.count("*").alias("crashes"), F.count_if("fatal").alias("fatal_crashes"))
    )
    sets = [["one_crash", *kept] for n in range(4) for kept in combinations(by, n)]
    once = F.when(F.col("one_crash").isNotNull(), F.lit(1))
    subtotals = counted.groupingSets(sets, "one_crash", *by).agg(
        *[F.least(F.sum(c), once).alias(c) for c in ("crashes", "fatal_crashes")],
        *[(F.grouping(c) == 1).alias(flag) for c, flag in flags.items()],
    )
    return subtotals.groupBy(*by, *flags.values()).agg(*[F.sum(c).alias(c) for c in ("crashes", "fatal_crashes")])
