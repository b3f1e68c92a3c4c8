"""Crashes that follow shortly after another crash close by.

Crashes of one minute and position form a scene, and one search serves them all. Most earlier crashes are
found without comparing any distance: cubes of space are so small that everything in one is near, so the
latest earlier scene of the same cube is the answer unless a neighbouring cube holds a better one. Only those
better ones are compared, which keeps a crowded cube from comparing all of its crashes with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.places import CUBE_SHARE, blocks_around, cube, metres_apart, own_block, point, same_in_all, with_position
from roadstats.functions.texts import moment

REACH = 1000.0
MINUTES = 60
#: Width of the blocks in which scenes are looked up, and their length as a multiple of the time searched. Each scene
#: is sent to three or four of them on average; smaller ones would take more, larger ones compare more scenes.
REACHES = 6
PERIOD = 2


def recorded_scenes(crashes: DataFrame) -> DataFrame:
    """(CRASH_ID, minute, LATITUDE, LONGITUDE) of every row, NULL but for the id unless moment and position are valid."""
    read = with_position(crashes.select("CRASH_ID", moment().alias("minute"), "LATITUDE", "LONGITUDE"))
    complete = F.col("minute").isNotNull() & F.col("LATITUDE").isNotNull()
    return read.select("CRASH_ID", *[F.when(complete, F.col(c)).alias(c) for c in ("minute", "LATITUDE", "LONGITUDE")])


def single_scenes(recorded: DataFrame) -> DataFrame:
    """(CRASH_ID, minute, place) of the crashes whose recorded scenes are all the same."""
    values, one_scene = same_in_all("minute", "LATITUDE", "LONGITUDE")
    place = F.struct(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"))
    return recorded.where("CRASH_ID is not null").groupBy("CRASH_ID").agg(*values).where(one_scene).select("CRASH_ID", "minute", place.alias("place"))


def _candidate(minute: str, crash: str) -> Column:
    """An earlier crash such that the least of several is the latest, of one minute the one that sorts first."""
    return F.struct((-F.col(minute)).alias("back"), F.col(crash).alias("earlier_id"))


def earlier_crashes(scenes: DataFrame, reach: float = REACH, minutes: int = MINUTES) -> DataFrame:
    """The latest crash before each of ``scenes`` (CRASH_ID, minute, place), where there is one near enough."""
    together = scenes.groupBy("minute", "place").agg(F.min("CRASH_ID").alias("first_id"))
    in_cubes = together.withColumn("at", point("place")).withColumn("cube", cube("at", reach * CUBE_SHARE)).drop("at")
    by_time = Window.partitionBy("cube").orderBy("minute").rangeBetween(Window.unboundedPreceding, -1)
    latest = in_cubes.withColumn("latest", F.min(_candidate("minute", "first_id")).over(by_time))
    same_cube = latest.select("minute", "place", F.when(F.col("minute") + F.col("latest.back") <= minutes, F.col("latest")).alias("found"))

    period = minutes * PERIOD
    periods = F.explode(F.array_distinct(F.array(F.floor(F.col("minute") / period), F.floor((F.col("minute") - minutes) / period)))).alias("period")
    later = same_cube.select("minute", "place", "found", point("place").alias("at"), periods)
    later = later.select("minute", "place", "found", F.explode(blocks_around("at", reach, F.col("period"), reaches=REACHES)).alias("block"))
    earlier = together.withColumn("at", point("place")).select(
        own_block("at", reach, F.floor(F.col("minute") / period), reaches=REACHES).alias("block"),
        F.col("minute").alias("earlier_minute"),
        "first_id",
        F.col("place").alias("earlier_place"),
    )
    candidate = _candidate("earlier_minute", "first_id")
    near = (
        later.join(earlier, "block")
        .where((F.col("minute") - F.col("earlier_minute")).between(1, minutes) & F.coalesce(candidate < F.col("found"), F.lit(True)))
        .where(metres_apart("place", "earlier_place") <= reach)
        .select("minute", "place", candidate.alias("found"))
    )
    found = near.unionAll(same_cube.where("found is not null")).groupBy("minute", "place").agg(F.min("found").alias("best"))
    return scenes.join(found, ["minute", "place"]).select(
        "CRASH_ID", F.col("best.earlier_id").alias("earlier_id"), (F.col("minute") + F.col("best.back")).alias("minutes_after")
    )


def secondary_crashes(crashes: DataFrame, reach: float = REACH, minutes: int = MINUTES) -> DataFrame:
    """One row per crash that another one preceded by 1 to ``minutes`` minutes, at most ``reach`` metres away.

    earlier_id is the latest such crash, of several in one minute the one that sorts first as text;
    minutes_after is the time between the two. Crashes without a valid moment and position, or with several,
    take no part.
    """
    return earlier_crashes(single_scenes(recorded_scenes(crashes)), reach, minutes)
