"""The analysts' crash store: typed tables split by the year of the crash.

Rows that cannot be placed in a year are set aside unchanged with the reason, so that every row read is
either in the store or there. A rerun replaces both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.config import JobConfig
from roadstats.functions.texts import decimal_text, integer_text, real_day
from roadstats.operators.aggregates import union_all
from roadstats.operators.joins import looked_up
from roadstats.operators.lineage import interim, stored
from roadstats.sources.tables import check_required_columns, read_table

YEAR = "crash_year"
REASON = "reason"
NO_ID, NO_DATE = "no_crash_id", "no_crash_date"

#: How the columns that are not plain text are read, in whichever table they occur.
TYPED = {
    "CRASH_DATE": real_day,
    "DEATH_CNT": integer_text,
    "PRSN_AGE": integer_text,
    "VEH_MOD_YEAR": integer_text,
    "CRASH_SPEED_LIMIT": integer_text,
    "LATITUDE": lambda c: decimal_text(c, spaces=True),
    "LONGITUDE": lambda c: decimal_text(c, spaces=True),
}


def crash_years(crashes: DataFrame) -> DataFrame:
    """(CRASH_ID, crash_year) for every crash with a valid date: the year of its earliest one."""
    dated = crashes.select("CRASH_ID", real_day().alias("day")).where("CRASH_ID is not null")
    return dated.groupBy("CRASH_ID").agg(F.year(F.min("day")).alias(YEAR)).where(F.col(YEAR).isNotNull())


def with_year(df: DataFrame, years: DataFrame) -> DataFrame:
    """``df`` with the year of each row's crash, NULL where it has none."""
    return df.join(looked_up(years), "CRASH_ID", "left").select(*df.columns, YEAR)


def typed(df: DataFrame) -> DataFrame:
    return df.withColumns({c: read(F.col(c)) for c, read in TYPED.items() if c in df.columns})


def _counts(name: str, placed: DataFrame) -> DataFrame:
    """One row about a table: how many of its rows went where, and how many values had no valid type."""
    kept = F.col(YEAR).isNotNull()
    blanked = [F.count_if(kept & F.col(c).isNotNull() & read(F.col(c)).isNull()) for c, read in TYPED.items() if c in placed.columns]
    return placed.agg(
        F.count("*").alias("rows_read"),
        F.count_if(kept).alias("rows_stored"),
        F.count_if(F.col("CRASH_ID").isNull()).alias(NO_ID),
        F.count_if(F.col("CRASH_ID").isNotNull() & ~kept).alias(NO_DATE),
        reduce(lambda a, b: a + b, blanked, F.lit(0).cast("bigint")).alias("blanked_values"),
    ).select(F.lit(name).alias("table_name"), "*")


def crash_store_build(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Store all five tables under ``config.store`` and return one row of counts per table.

    ``tables/<name>`` holds the typed rows in one folder per crash year, ``set_aside/<name>`` the others as
    they were read. A number or date that is not written as one becomes NULL and counts as blanked.
    """
    if not config.crashes:
        raise ValueError("configuration names no input path for: crashes")
    inputs = {**config.inputs, "crashes": config.crashes}
    tables = {name: read_table(spark, path, config.input_format, config.multiline) for name, path in inputs.items()}
    check_required_columns(tables)
    store = config.store.rstrip("/")
    with interim(spark) as kept:
        years, counts = kept(crash_years(tables["crashes"])), []
        for name, df in tables.items():
            placed = kept(with_year(df, years))
            counts.append(_counts(name, placed))
            by_year = typed(placed.where(F.col(YEAR).isNotNull())).hint("rebalance", YEAR)
            by_year.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(YEAR).parquet(f"{store}/tables/{name}")
            reason = F.when(F.col("CRASH_ID").isNull(), NO_ID).otherwise(NO_DATE)
            placed.where(F.col(YEAR).isNull()).drop(YEAR).withColumn(REASON, reason).write.mode("overwrite").parquet(f"{store}/set_aside/{name}")
        return stored(union_all(counts))
