"""Running answers over tables read as streams.

Each answer keeps its per-key figures in Spark's state store (recorded in the
checkpoint, so a restart neither loses nor recounts rows) and, after every
micro-batch, replaces its stored result with the ranking over everything seen
so far. The rankings are taken from the aggregated state, never from raw rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats.functions import predicates as P
from roadstats.operators.joins import product
from roadstats.operators.ranking import top_k
from roadstats.streaming.common import AVAILABLE_NOW, file_stream, read_if_stored, run

CRASH_ID = "CRASH_ID"
MAKE = "VEH_MAKE_ID"
ZIP = "DRVR_ZIP"


def _replace_with(path: str, rank: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A batch writer that replaces the result at ``path`` with ``rank(state)``."""

    def write(state: DataFrame, batch_id: int) -> None:
        rank(state).coalesce(1).write.mode("overwrite").parquet(path)

    return write


def _start(stream: DataFrame, name: str, writer, checkpoint: str, mode: str, trigger: dict | None):
    return (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def _stored(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    found = read_if_stored(spark, path)
    return empty if found is None else found


# --- motorcycle units: one running count ----------------------------------------------


def two_wheeler_count_stream(units: DataFrame) -> DataFrame:
    """Running count of motorcycle and police-motorcycle unit rows (complete mode, one row)."""
    return units.filter(P.is_two_wheeler()).groupBy().agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))


def stream_two_wheeler_count(
    spark: SparkSession,
    landing: str,
    result: str,
    checkpoint: str,
    fmt: str = "csv",
    trigger: dict | None = None,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Process the unit files landed so far and return the running count (0 when none)."""
    stream = two_wheeler_count_stream(file_stream(spark, "units", landing, fmt, columns))
    run(_start(stream, "two_wheeler_count", _replace_with(result, lambda s: s), checkpoint, "complete", trigger))
    empty = spark.createDataFrame([], "cnt bigint")
    return _stored(spark, result, empty).agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("cnt"))


# --- fatal no-airbag makes: per-crash driver and unit counts --------------------------


def fatal_make_state_stream(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per (crash, make) unit counts and per crash fatal-driver counts, as one running aggregate.

    Driver rows carry a NULL make, unit rows their make, so both sides of a
    crash meet in the state whichever arrives first.
    """
    drivers = persons.filter(P.has_crash() & P.is_fatal_driver()).select(
        CRASH_ID, F.lit(None).cast("string").alias(MAKE), F.lit(1).alias("d"), F.lit(0).alias("u")
    )
    vehicles = units.filter(P.has_crash() & P.has_make()).select(CRASH_ID, MAKE, F.lit(0).alias("d"), F.lit(1).alias("u"))
    return (
        drivers.unionByName(vehicles)
        .groupBy(CRASH_ID, MAKE)
        .agg(F.sum("d").cast("bigint").alias("d"), F.sum("u").cast("bigint").alias("u"))
    )


def rank_fatal_makes(state: DataFrame, top: int = 5) -> DataFrame:
    drivers = state.filter(F.col(MAKE).isNull()).select(CRASH_ID, "d")
    vehicles = state.filter(F.col(MAKE).isNotNull()).select(CRASH_ID, MAKE, "u")
    counts = vehicles.join(drivers, CRASH_ID).groupBy(MAKE).agg(F.sum(product("d", "u")).alias("cnt"))
    return top_k(counts, MAKE, top)


def stream_fatal_no_airbag_makes(
    spark: SparkSession,
    persons_landing: str,
    units_landing: str,
    result: str,
    checkpoint: str,
    fmt: str = "csv",
    trigger: dict | None = None,
    columns: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Process the person and unit files landed so far; return the top makes."""
    columns = columns or {}
    state = fatal_make_state_stream(
        file_stream(spark, "primary_person", persons_landing, fmt, columns.get("primary_person")),
        file_stream(spark, "units", units_landing, fmt, columns.get("units")),
    )
    run(_start(state, "fatal_no_airbag_makes", _replace_with(result, rank_fatal_makes), checkpoint, "complete", trigger))
    return _stored(spark, result, spark.createDataFrame([], ranked_schema(MAKE)))


# --- alcohol ZIPs by distinct crashes -------------------------------------------------


def alcohol_zip_state_stream(persons: DataFrame) -> DataFrame:
    """Rows per (driver ZIP, crash) with a positive alcohol result, as a running aggregate.

    Grouping by the pair (rather than dropping duplicates) lets each task fold
    the rows of a pair before the shuffle, so a crash with very many rows costs
    one row per task; a pair seen again in a later batch stays one state row.
    """
    return (
        persons.filter(P.has_crash() & P.is_positive_alcohol())
        .groupBy(ZIP, CRASH_ID)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def rank_alcohol_zips(state: DataFrame, top: int = 5) -> DataFrame:
    """Top ZIPs by distinct crashes, from the (ZIP, crash) state."""
    return top_k(state.groupBy(ZIP).agg(F.count(F.lit(1)).alias("cnt")), ZIP, top)


def stream_alcohol_zips_by_crashes(
    spark: SparkSession,
    landing: str,
    result: str,
    checkpoint: str,
    fmt: str = "csv",
    trigger: dict | None = None,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Process the person files landed so far; return the top ZIPs by distinct crashes."""
    state = alcohol_zip_state_stream(file_stream(spark, "primary_person", landing, fmt, columns))
    run(_start(state, "alcohol_zips", _replace_with(result, rank_alcohol_zips), checkpoint, "complete", trigger))
    return _stored(spark, result, spark.createDataFrame([], ranked_schema(ZIP)))


def ranked_schema(key: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField("rnk", T.LongType()),
            T.StructField(key, T.StringType()),
            T.StructField("cnt", T.LongType()),
        ]
    )
