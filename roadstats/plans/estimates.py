"""Estimated counts for very large extracts.

Distinct counts use Spark's HyperLogLog++ aggregate: each task keeps a fixed
size sketch per group and only sketches cross the shuffle, so no task ever
holds the distinct ids themselves. A relative standard error of 1% keeps
estimates well inside a 5% tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions import predicates as P
from roadstats.operators.aggregates import union_all
from roadstats.operators.ranking import counts_by, ranking_order
from roadstats.sources.tables import CrashTables

RELATIVE_SD = 0.01


def approx_distinct_crashes(tables: CrashTables, rsd: float = RELATIVE_SD) -> DataFrame:
    """Estimated distinct non-NULL crash ids per table (0 for an empty table).

    The four id columns are tagged with their table and estimated in one grouped
    aggregation, so only one sketch is kept per (task, table).
    """
    spark = tables.primary_person.sparkSession
    ids = union_all(df.select(F.lit(name).alias("table_name"), "CRASH_ID") for name, df in tables.items())
    estimates = ids.groupBy("table_name").agg(
        F.approx_count_distinct("CRASH_ID", rsd).cast("double").alias("est_crashes")
    )
    names = spark.createDataFrame([(name,) for name, _ in tables.items()], "table_name string")
    return names.join(F.broadcast(estimates), "table_name", "left").select(
        "table_name", F.coalesce(F.col("est_crashes"), F.lit(0.0)).alias("est_crashes")
    )


def approx_alcohol_zips_by_crashes(persons: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per driver ZIP, estimated distinct crashes with an alcohol result exactly 'Positive'.

    The sketch starts as a short list, so a ZIP with few crashes is counted exactly and takes little room.
    """
    return (
        persons.filter(P.has_crash() & P.is_positive_alcohol())
        .groupBy("DRVR_ZIP")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("CRASH_ID", sketch_bits)).cast("double").alias("est_crashes"))
    )


def approx_top_makes(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent recorded makes by unit rows, with their counts.

    The make vocabulary is small, so each task's partial count table is already
    as small as a frequency sketch would be; the counts are therefore exact, and
    the exchange carries one row per (task, make).
    """
    counts = counts_by(units.filter(P.has_make()).select("VEH_MAKE_ID"), "VEH_MAKE_ID")
    return (
        counts.orderBy(*ranking_order("VEH_MAKE_ID"))
        .limit(k)
        .select("VEH_MAKE_ID", F.col("cnt").cast("double").alias("est_cnt"))
    )
