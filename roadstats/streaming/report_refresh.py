"""The standard crash report kept current while crash files keep arriving.

The four tables arrive as one tagged stream. The files of a micro-batch are
parsed once, into an interim table. Its rows are then appended to four stored
tables, in a folder per batch id that a replayed batch overwrites (so a restart
never stores rows twice), and the batch ends with replacing the stored
summary with the ten answers over everything stored so far. Answers that
depend on the whole data, such as the commonest colours and states, are
therefore always taken over all rows seen, and a row arriving after other rows
of its crash joins them like any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roadstats.operators.lineage import interim
from roadstats.plans.report import STANDARD_ANSWERS, summary
from roadstats.sources.tables import EXTRACT_COLUMNS, TABLE_NAMES, CrashTables, string_schema
from roadstats.streaming.common import AVAILABLE_NOW, file_stream, read_if_stored, rows_of, run, tagged_union


def stored_tables(
    spark: SparkSession, tables_root: str, columns: Mapping[str, tuple[str, ...]] | None = None
) -> CrashTables:
    root = tables_root.rstrip("/")
    layout = {**EXTRACT_COLUMNS, **(columns or {})}
    return CrashTables(*[spark.read.parquet(f"{root}/{name}").select(*layout[name]) for name in TABLE_NAMES])


def refresh_writer(tables_root: str, summary_path: str, columns: Mapping[str, tuple[str, ...]] | None = None):
    """foreachBatch function: append the batch's rows, then replace the summary."""
    root = tables_root.rstrip("/")
    layout = {**EXTRACT_COLUMNS, **(columns or {})}

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with interim(spark) as kept:
            arrived = kept(batch)  # writing the tables from the batch itself would parse all files for each of them
            for name in TABLE_NAMES:
                rows_of(arrived, name, layout[name]).write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        answers = summary(stored_tables(spark, root, layout), STANDARD_ANSWERS)
        answers.coalesce(1).write.mode("overwrite").parquet(summary_path)

    return refresh


def crash_report_stream_refresh(
    spark: SparkSession,
    landing: Mapping[str, str],
    tables_root: str,
    summary_path: str,
    checkpoint: str,
    fmt: str = "csv",
    trigger: dict | None = None,
    columns: Mapping[str, tuple[str, ...]] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the files landed so far; return the stored summary (of empty tables if none has landed).

    ``tables_root`` must be a folder of this job's own: beside files of the ingest job its rows are not read.

    ``max_files_per_trigger`` bounds the files of each table taken into one
    micro-batch.
    """
    layout = {**EXTRACT_COLUMNS, **(columns or {})}
    stream = tagged_union(
        {name: file_stream(spark, name, landing[name], fmt, layout[name], max_files_per_trigger) for name in TABLE_NAMES}
    )
    query = (
        stream.writeStream.queryName("crash_report_refresh")
        .outputMode("append")
        .foreachBatch(refresh_writer(tables_root, summary_path, layout))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    run(query)
    found = read_if_stored(spark, summary_path)
    if found is not None:
        return found
    nothing = CrashTables(*[spark.createDataFrame([], string_schema(layout[name])) for name in TABLE_NAMES])
    return summary(nothing, STANDARD_ANSWERS)
