"""Continuous ingest: crash extract files, as they land, appended to four Parquet tables.

One streaming query per table reads new files with the declared schema and
appends them through Spark's file sink, whose commit log makes each file's
rows land exactly once however often the job is stopped and restarted.
Readers of the stored tables go through that log, so a half-written batch is
never visible.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.operators.aggregates import union_all
from roadstats.streaming.common import AVAILABLE_NOW, checkpoint_for, file_stream, run
from roadstats.sources.tables import EXTRACT_COLUMNS, TABLE_NAMES, string_schema


def start_ingest(
    spark: SparkSession,
    landing: Mapping[str, str],
    stored: Mapping[str, str],
    checkpoints: str,
    fmt: str = "csv",
    trigger: dict | None = None,
    columns: Mapping[str, tuple[str, ...]] | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start one append query per table; returns the started queries.

    ``columns`` gives each table's header in file order when the extracts do
    not carry the full standard layout; ``max_files_per_trigger`` bounds the
    files taken into one micro-batch (a backlog is then worked off in several).
    """
    queries = []
    for name in TABLE_NAMES:
        stream = file_stream(spark, name, landing[name], fmt, (columns or {}).get(name), max_files_per_trigger)
        queries.append(
            stream.writeStream.queryName(f"ingest_{name}")
            .format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint_for(checkpoints, f"ingest_{name}"))
            .trigger(**(trigger or AVAILABLE_NOW))
            .start(stored[name])
        )
    return queries


def stored_row_counts(spark: SparkSession, stored: Mapping[str, str]) -> DataFrame:
    """(table_name, row_count) of each stored table."""
    return union_all(
        spark.read.schema(string_schema(EXTRACT_COLUMNS[name]))
        .parquet(stored[name])
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLE_NAMES
    )


def crash_stream_ingest(
    spark: SparkSession,
    landing: Mapping[str, str],
    stored: Mapping[str, str],
    checkpoints: str,
    fmt: str = "csv",
    columns: Mapping[str, tuple[str, ...]] | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in every file landed so far (or keep running with an interval trigger),
    then return the stored tables' row counts."""
    for query in start_ingest(spark, landing, stored, checkpoints, fmt, trigger, columns, max_files_per_trigger):
        run(query)
    return stored_row_counts(spark, stored)
