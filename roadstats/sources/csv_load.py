"""Load job: the four raw comma-separated crash extracts into columnar tables.

Each extract is read by its header (never by position), every column a
nullable string, and checked for the columns the analyses need before anything
is written. Each table is then stored as Parquet under the configured tables
folder, replacing earlier output, so later analyses read only the columns
they use.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.config import JobConfig
from roadstats.operators.aggregates import union_all
from roadstats.sources.sink import write_result
from roadstats.sources.tables import TABLE_NAMES, check_required_columns, read_table


def load_extracts(spark: SparkSession, config: JobConfig) -> dict[str, DataFrame]:
    """Read the configured extracts and fail, naming table and column, if any required column is missing."""
    tables = {
        name: read_table(spark, config.inputs[name], config.input_format, config.multiline) for name in TABLE_NAMES
    }
    check_required_columns(tables)
    return tables


def crash_csv_load(spark: SparkSession, config: JobConfig, parallelism: int = 4) -> DataFrame:
    """Store each extract as Parquet in ``config.tables``; return (table_name, row_count) of what was stored.

    The four tables are written by concurrent Spark jobs; the counts are read
    from the stored files.
    """
    tables = load_extracts(spark, config)

    def store(item: tuple[str, DataFrame]) -> str:
        name, df = item
        spark.sparkContext.setJobDescription(f"crash_csv_load: {name}")
        return write_result(df, config.tables, name, "parquet")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(store, tables.items()))
    return union_all(
        spark.read.parquet(f"{config.tables.rstrip('/')}/{name}")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in tables
    )
