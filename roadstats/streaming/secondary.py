"""The list of secondary crashes, kept current while crash records arrive in any order.

A record can arrive years late, or correct an earlier one, and then change the entries of crashes that
followed. Each batch therefore looks up which crashes lie within reach of those it brings, and searches again
for these only. Their new entries, or their withdrawal, are stored as the changes of the batch. A batch that
brings a large part of all records reaches nearly every crash, so it searches for all of them without looking up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.functions.places import blocks_around, own_block, point
from roadstats.operators.lineage import interim
from roadstats.plans.secondary import MINUTES, REACH, REACHES, earlier_crashes, recorded_scenes, single_scenes
from roadstats.sources.tables import CRASHES_COLUMNS
from roadstats.streaming.changes import BATCH, newest, read_batches, write_batch
from roadstats.streaming.common import AVAILABLE_NOW, file_stream, run

RECORDS = "CRASH_ID string, minute bigint, LATITUDE double, LONGITUDE double"
ENTRIES = "CRASH_ID string, earlier_id string, minutes_after bigint"
#: A batch that brings one in so many of all records, or more, searches for every crash.
LARGE_PART = 10


def _located(records: DataFrame) -> DataFrame:
    place = F.struct(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"))
    return records.withColumn("place", place).withColumn("at", point("place")).withColumn("hour", F.floor(F.col("minute") / MINUTES))


def _within_reach(records: DataFrame, of: DataFrame) -> DataFrame:
    """Ids of the crashes that have a record near one of the records ``of``, in time and place; some more may be among them."""
    hours = _located(of).select("at", F.explode(F.sequence(F.col("hour") - 1, F.col("hour") + 1)).alias("hour"))
    around = hours.select(F.explode(blocks_around("at", REACH, F.col("hour"), reaches=REACHES)).alias("block")).distinct()
    return _located(records).withColumn("block", own_block("at", REACH, F.col("hour"), reaches=REACHES)).join(around, "block", "left_semi").select("CRASH_ID").distinct()


def _search_again(records: DataFrame, batch_id: int, kept: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The entries of all crashes that the records of a batch can have changed, and the ids of these crashes."""
    brought = kept(records.join(records.where(F.col(BATCH) == batch_id).select("CRASH_ID").distinct(), "CRASH_ID", "left_semi"))
    affected = kept(_within_reach(records, brought))
    needed = _within_reach(records, records.join(affected, "CRASH_ID", "left_semi"))
    found = earlier_crashes(single_scenes(records.join(needed, "CRASH_ID", "left_semi")))
    return found.join(affected, "CRASH_ID", "left_semi"), affected


def update_entries(batch: DataFrame, store: str, batch_id: int) -> None:
    """Store the records of a batch, and the entries that they add, change or withdraw."""
    spark = batch.sparkSession
    write_batch(recorded_scenes(batch).where("CRASH_ID is not null and minute is not null").distinct(), f"{store}/records", batch_id)
    records = read_batches(spark, f"{store}/records", RECORDS, batch_id + 1)
    brought, total = records.agg(F.count_if(F.col(BATCH) == batch_id), F.count("*")).first()
    with interim(spark) as kept:
        listed = newest(spark, f"{store}/entries", ENTRIES, "CRASH_ID", batch_id).where("earlier_id is not null")
        if brought * LARGE_PART >= total:
            found, searched = earlier_crashes(single_scenes(records)), listed
        else:
            found, affected = _search_again(records, batch_id, kept)
            searched = listed.join(affected, "CRASH_ID", "left_semi")
        found = kept(found.select("CRASH_ID", "earlier_id", F.col("minutes_after").cast("bigint")))
        gone = searched.join(found, "CRASH_ID", "left_anti")
        nothing = gone.select("CRASH_ID", F.lit(None).cast("string").alias("earlier_id"), F.lit(None).cast("bigint").alias("minutes_after"))
        write_batch(found.join(listed, found.columns, "left_anti").unionByName(nothing), f"{store}/entries", batch_id)


def stream_secondary_crashes(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    fmt: str = "csv",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the crash records landed so far; return the current list of secondary crashes."""
    records = file_stream(spark, "crashes", landing, fmt, CRASHES_COLUMNS, max_files_per_trigger)
    query = (
        records.writeStream.queryName("secondary_crashes")
        .foreachBatch(lambda batch, batch_id: update_entries(batch, store, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    run(query)
    return newest(spark, f"{store}/entries", ENTRIES, "CRASH_ID").where("earlier_id is not null")
