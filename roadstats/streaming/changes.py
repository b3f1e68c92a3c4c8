"""A stored table kept as the changes of each micro-batch.

A batch writes the rows that it changed to a folder of its own, named by the batch id, and the newest row of
each key is the current one. A batch that runs again after a failure replaces its folder, so nothing counts
twice, and what is written grows with the changes rather than with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.streaming.common import read_if_stored

BATCH = "batch"


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Store the rows of one batch, replacing those of an earlier attempt."""
    rows.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """All stored rows with their batch id; only of batches ``before`` the given one, if any."""
    with_batch = f"{schema}, {BATCH} bigint"
    if read_if_stored(spark, folder) is None:
        return spark.createDataFrame([], with_batch)
    rows = spark.read.schema(with_batch).parquet(folder)
    return rows if before is None else rows.where(F.col(BATCH) < before)


def newest(spark: SparkSession, folder: str, schema: str, key: str, before: int | None = None) -> DataFrame:
    """The newest row of every key."""
    rows = read_batches(spark, folder, schema, before)
    columns = [c for c in rows.columns if c != BATCH]
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), BATCH).alias("row")).select("row.*")
