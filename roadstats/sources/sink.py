"""Storing result tables: one folder per result, CSV with header or Parquet.

Writes replace the folder's earlier content (``mode("overwrite")``); Spark's
file committer publishes the files only when every task has finished, so a
rerun after a failed or stopped write leaves one complete copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.sources.tables import CSV_READ_OPTIONS

# Every value is quoted, so line breaks, quotes, outer spaces and empty texts come
# back as they were. NULL is written as \N; texts that read so get one backslash more.
CSV_WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_RESULT_READ_OPTIONS = {**CSV_READ_OPTIONS, "multiLine": "true", "nullValue": "\\N", "emptyValue": ""}

FORMATS = ("parquet", "csv")

#: A file of quoted text is read back by one task, as its values may hold line breaks, so it is kept small.
ROWS_PER_FILE = 1_000_000


def _marked(df: DataFrame) -> DataFrame:
    """``df`` with a backslash added to every text that could be taken for a written NULL."""
    texts = [c for c, kind in df.dtypes if kind == "string"]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), r"\A(\\+N)\z", r"\\$1") for c in texts})


def _unmarked(df: DataFrame) -> DataFrame:
    """The texts as they were before :func:`_marked`."""
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), r"\A\\(\\+N)\z", "$1") for c in df.columns})


def result_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def write_result(df: DataFrame, folder: str, name: str, fmt: str = "parquet") -> str:
    """Store ``df`` as ``folder/name`` in ``fmt``, replacing what is there; returns the path."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    path = result_path(folder, name)
    if fmt == "csv":
        _marked(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return path


def read_result(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored result back with every column as a string."""
    path = result_path(folder, name)
    if fmt == "csv":
        return _unmarked(spark.read.options(**CSV_RESULT_READ_OPTIONS).csv(path))
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def result_sink_roundtrip(df: DataFrame, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as ``folder/name`` and return the rows read back, all columns as strings."""
    write_result(df, folder, name, fmt)
    return read_result(df.sparkSession, folder, name, fmt)
