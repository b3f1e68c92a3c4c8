"""Shared pieces of the streaming jobs: file-stream sources with declared
all-string schemas, and running a query to the end of the available input.

Every streaming job records its progress in a checkpoint folder given by the
caller (on shared storage). Stopping a job at any point and starting it again
with the same checkpoint resumes after the last committed batch: the source
offsets say which files were taken, and every sink below either commits
through Spark's file-sink log or writes idempotently by batch id.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstats.operators.aggregates import union_all
from roadstats.sources.tables import CSV_READ_OPTIONS, EXTRACT_COLUMNS, string_schema

# Run every batch available now and stop; use {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW = {"availableNow": True}


def file_stream(
    spark: SparkSession,
    table: str,
    path: str,
    fmt: str = "csv",
    columns: tuple[str, ...] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files landing in ``path`` read as a stream with a declared all-string schema.

    CSV files bind columns by position, so ``columns`` must list the header in
    file order; the header is still checked against it. The default is the full
    extract layout of ``table``.
    """
    schema = string_schema(columns or EXTRACT_COLUMNS[table])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "inferSchema"}
        return reader.options(**options).csv(path)
    return reader.format(fmt).load(path)


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """The four table streams as one, with a ``table_name`` column; absent columns are NULL."""
    return union_all((df.withColumn("table_name", F.lit(name)) for name, df in streams.items()), allow_missing=True)


def rows_of(batch: DataFrame, table: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The rows of ``table`` in a tagged micro-batch, with that table's columns."""
    return batch.filter(F.col("table_name") == table).select(*(columns or EXTRACT_COLUMNS[table]))


def run(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {failure}")


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is stored there; other failures are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def checkpoint_for(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"

