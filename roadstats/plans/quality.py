"""Data-quality views of the raw crash tables: column profiles, exact repeats and
required-column presence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats.config import JobConfig
from roadstats.functions.predicates import PLACEHOLDER_TEXTS
from roadstats.functions.texts import row_digest
from roadstats.operators.aggregates import union_all
from roadstats.sources.sink import write_result
from roadstats.sources.tables import REQUIRED_COLUMNS, CrashTables, read_table

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("number", T.IntegerType(), False),
    ]
)


def column_profile(tables: CrashTables) -> DataFrame:
    """Per (table, column): rows, NULLs, distinct non-NULL values and exact placeholder texts.

    Each table is unpivoted to (column, value) pairs and counted per distinct
    value with map-side combining; the per-column figures are sums over those
    counts. Columns go by numbers until then, as their names would take up most
    of the memory. Columns of an empty table still get a row of zeros.
    """
    spark = tables.primary_person.sparkSession
    pairs, columns = [], []
    for name, df in tables.items():
        numbers = [str(len(columns) + at) for at in range(len(df.columns))]
        columns.extend((name, c, int(number)) for c, number in zip(df.columns, numbers))
        as_text = df.select(*[F.col(c).cast("string").alias(number) for c, number in zip(df.columns, numbers)])
        pairs.append(as_text.unpivot([], numbers, "number", "value").select(F.col("number").cast("int").alias("number"), "value"))
    per_value = union_all(pairs).groupBy("number", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("number").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.sum(F.when(F.col("value").isin(*PLACEHOLDER_TEXTS), F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("placeholder_count"),
    )
    return spark.createDataFrame(columns, PROFILE_SCHEMA).join(F.broadcast(stats), "number", "left").select(
        "table_name",
        "column_name",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("row_count", "null_count", "distinct_count", "placeholder_count")
        ],
    )


def duplicate_rows(tables: CrashTables) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows and the most copies of one row.

    Rows are equal when every column is equal, NULL equal to NULL. They are counted by a digest of their
    values, which takes far less memory than the values.
    """
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(row_digest(df.columns).alias("row")).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
                F.coalesce(F.max("copies"), F.lit(0)).cast("bigint").alias("max_copies"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                "max_copies",
            )
        )
    return union_all(parts)


def required_columns_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per required (table, column): whether the table has a column of exactly that name.

    Only the tables' schemas are read. A table absent from ``tables`` has none
    of its columns.
    """
    rows = []
    for name, required in REQUIRED_COLUMNS.items():
        present = set(tables[name].columns) if name in tables else set()
        rows.extend((name, c, c in present) for c in required)
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("present", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def run_quality_report(spark: SparkSession, config: JobConfig) -> dict[str, str]:
    """Store the column profile, duplicate counts and required-column check of the configured
    tables under the results location; returns each result's path.

    Unlike the analyses, this does not stop on a missing column: reporting one
    is part of its job.
    """
    tables = {
        name: read_table(spark, path, config.input_format, config.multiline) for name, path in config.inputs.items()
    }
    results = {"required_columns_check": required_columns_check(spark, tables)}
    if all(name in tables for name in REQUIRED_COLUMNS):
        bundle = CrashTables(*[tables[name] for name in REQUIRED_COLUMNS])
        results["column_profile"] = column_profile(bundle)
        results["duplicate_rows"] = duplicate_rows(bundle)
    return {
        name: write_result(df, config.analysis_results, name, config.result_format) for name, df in results.items()
    }
