"""Cutting lineage on shared storage.

Jobs that must read one fixed intermediate twice (or survive losing an
executor midway) write it to the cluster's checkpoint folder, named by the
session setting ``spark.checkpoint.dir``. A machine-local folder is never used.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, if one is configured."""
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, registered with the SparkContext.

    When the session names none, a ``_checkpoints`` folder inside the SQL
    warehouse folder (the session's shared location for tables) is used.
    """
    folder = checkpoint_dir(spark)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a frame reading it back."""
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_path(spark: SparkSession, kind: str) -> str:
    """A path in the shared checkpoint folder that nothing else uses."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Unlike a checkpoint it is compressed and columnar, and later plans start from a plain scan.
    """
    return _written(df, new_path(df.sparkSession, "table"))


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the running job has made itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def interim(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like :func:`stored` whose tables are deleted at the end of the block.

    Whatever is still needed after the block must have been stored before it ends.
    """
    folder = new_path(spark, "interim")
    try:
        yield lambda df: _written(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        remove_folder(spark, folder)
