"""Helpers shared by the corpus operations."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.operators.lineage import require_checkpoint_dir

#: A key used by one row in HEAVY_SHARE or more is joined by broadcast: at most HEAVY_SHARE keys can be.
HEAVY_SHARE = 1000
#: So many wanted rows are looked up by broadcast at most.
BROADCAST_ROWS = 100_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _new_path(spark: SparkSession, kind: str) -> str:
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Unlike a checkpoint it is compressed and columnar, and later plans start from a plain scan.
    """
    return _written(df, _new_path(df.sparkSession, "table"))


@contextmanager
def interim(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like :func:`stored` whose tables are deleted at the end of the block.

    Whatever is still needed after the block must have been stored before it ends.
    """
    folder = _new_path(spark, "interim")
    try:
        yield lambda df: _written(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def attach(rows: DataFrame, table: DataFrame, key: str, uses: str, spread_by: list[str], to: str, share: int = HEAVY_SHARE) -> DataFrame:
    """Left join of ``rows`` with ``table`` on ``key``, safe for keys that hold a large share of the rows.

    ``table`` has one row per key, ``uses`` of them in ``rows``, and should be a stored
    frame because it is read more than once. Its columns arrive as the struct column ``to`` (null without
    a match). Keys used by one in ``share`` of all rows or more are joined by broadcast (there can be no
    more than ``share`` of them), and their rows are dealt out by ``spread_by`` in the shuffle join of the
    others.
    """
    total = table.agg(F.sum(uses)).first()[0] or 0
    found = table.select(F.col(key).alias("_key"), F.struct(*table.columns).alias("_found"), F.col(uses).alias("_uses"))
    is_heavy = F.col("_uses") * share >= F.lit(total)
    heavy = found.where(is_heavy).select(F.col("_key").alias("_heavy_key"), F.col("_found").alias("_heavy"))
    light = found.where(~is_heavy).select(F.col("_key").alias("_light_key"), F.lit(0).alias("_light_salt"), F.col("_found").alias("_light"))
    salt = F.when(F.col("_heavy").isNotNull(), 1 + F.pmod(F.xxhash64(*spread_by), F.lit(1_000_000))).otherwise(0).cast("int")
    return (
        rows.join(F.broadcast(heavy), rows[key] == F.col("_heavy_key"), "left")
        .withColumn("_salt", salt)
        .join(light, (F.col(key) == F.col("_light_key")) & (F.col("_salt") == F.col("_light_salt")), "left")
        .withColumn(to, F.coalesce("_heavy", "_light"))
        .drop("_heavy_key", "_heavy", "_salt", "_light_key", "_light_salt", "_light")
    )


def rows_of_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of every row of ``wanted`` (doc_id, text_hash, ...), which should be a stored frame.

    A few rows are sent to the texts, so that these stay where they are.
    """
    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text")
    few = wanted.count() <= BROADCAST_ROWS
    return texts.join(F.broadcast(wanted) if few else wanted, (F.col("_hash") == F.col("text_hash")) & F.col("_id").eqNullSafe(F.col("doc_id")))


def whole_row(docs: DataFrame) -> Column:
    """All columns as one struct, so that columns added on the way cannot clash with them."""
    return F.struct(*[docs[f"`{name}`"] for name in docs.columns])


def row_key() -> Column:
    """A key from a document's id and text: repeated rows share it, and everything found for them."""
    return F.md5(F.concat_ws("|", F.col("doc_id").cast("string"), F.col("text")))
