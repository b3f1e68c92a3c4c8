"""Per-crash row counts kept current while rows of any table stream in.

The four tables arrive as one tagged stream. A running aggregation by crash id
holds each crash's totals in Spark's state store and, in update mode, emits
after each micro-batch only the crashes whose totals changed, with their new
totals. These rows are stored as the changes of the batch, and the newest row of
each crash is the current one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.functions.texts import integer_text
from roadstats.operators.aggregates import union_all
from roadstats.streaming.changes import newest, write_batch
from roadstats.streaming.common import AVAILABLE_NOW, file_stream, run
from roadstats.sources.tables import TABLE_NAMES

CRASH_ID = "CRASH_ID"
COUNTS = ("persons", "units", "charges", "damages")
ROLLUP_SCHEMA = "CRASH_ID string, persons bigint, units bigint, charges bigint, damages bigint, deaths bigint"


def crash_count_rows(streams: Mapping[str, DataFrame]) -> DataFrame:
    """All table streams projected to (crash id, one count column per table, deaths) and unioned."""
    parts = []
    for name in TABLE_NAMES:
        own = {"primary_person": "persons"}.get(name, name)
        deaths = integer_text("DEATH_CNT") if name == "primary_person" else F.lit(None).cast("bigint")
        parts.append(
            streams[name].select(
                CRASH_ID,
                *[F.lit(1 if c == own else 0).cast("bigint").alias(c) for c in COUNTS],
                deaths.alias("deaths"),
            )
        )
    return union_all(parts).filter(F.col(CRASH_ID).isNotNull())


def crash_totals_stream(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Running per-crash totals (stateful aggregation)."""
    return crash_count_rows(streams).groupBy(CRASH_ID).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS],
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"),
    )


def crash_rollup_stream_merge(
    spark: SparkSession,
    landing: Mapping[str, str],
    store: str,
    checkpoint: str,
    fmt: str = "csv",
    trigger: dict | None = None,
    columns: Mapping[str, tuple[str, ...]] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the files landed so far; return the current stored per-crash table.

    ``max_files_per_trigger`` bounds the files of each table taken into one
    micro-batch.
    """
    columns = columns or {}
    streams = {
        name: file_stream(spark, name, landing[name], fmt, columns.get(name), max_files_per_trigger)
        for name in TABLE_NAMES
    }
    query = (
        crash_totals_stream(streams)
        .writeStream.queryName("crash_rollup_merge")
        .outputMode("update")
        .foreachBatch(lambda changed, batch_id: write_batch(changed, store, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    run(query)
    return newest(spark, store, ROLLUP_SCHEMA, CRASH_ID)
