"""Road stretches where crashes pile up.

A crash is dense if unusually many crashes lie within a short reach of it, and dense crashes within reach of
each other form one hot spot, however long the chain. Comparing all crashes with each other would take the
square of the crashes in the busiest town, so whole cubes of space are compared first. All positions in a
cube lie within reach of each other, hence:

* A cube with enough crashes makes all of its positions dense. Only positions in emptier cubes are compared
  with those around them, and these are few by the very limit that they fall short of.
* The dense positions of one cube always share a hot spot, so only pairs of cubes need a link. Two crowded
  cubes are cut into smaller and smaller ones until two of these are surely near, or none can be.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions.places import (
    CUBE_SHARE,
    blocks_around,
    cube,
    cubes_apart,
    metres_apart,
    own_block,
    point,
    same_in_all,
    with_position,
)
from roadstats.operators.components import components
from roadstats.operators.lineage import interim, stored

REACH = 200.0
#: A crash is dense with this many times the mean number of crashes per position around it.
TIMES_MEAN = 5
#: Two cubes are compared position by position if that takes at most so many comparisons.
COMPARISONS = 1000
#: Metres below which the size of a cube no longer matters.
EXACT = 1e-4


def _places(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """(place, crashes, fatal_crashes, first_id) for every position at which exactly located crashes happened."""
    positions = with_position(crashes.select("CRASH_ID", "LATITUDE", "LONGITUDE")).withColumn("fatal", F.lit(False))
    killed = persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select("CRASH_ID", F.lit(True).alias("fatal"))
    values, one_position = same_in_all("LATITUDE", "LONGITUDE")
    located = (
        positions.unionByName(killed, allowMissingColumns=True)
        .where("CRASH_ID is not null")
        .groupBy("CRASH_ID")
        .agg(*values, F.bool_or("fatal").alias("fatal"))
        .where(one_position)
    )
    counted = located.groupBy("LATITUDE", "LONGITUDE").agg(
        F.count("*").alias("crashes"), F.count_if("fatal").alias("fatal_crashes"), F.min("CRASH_ID").alias("first_id")
    )
    place = F.struct(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"))
    return counted.select(place.alias("place"), "crashes", "fatal_crashes", "first_id")


def _dense(places: DataFrame, reach: float, enough: int) -> DataFrame:
    """The places with at least ``enough`` crashes within ``reach``, their own included."""
    full = places.groupBy("cube").agg((F.sum("crashes") >= enough).alias("full"))
    sorted_out = places.join(full, "cube")
    around = places.select(own_block("at", reach).alias("block"), F.col("place").alias("near"), F.col("crashes").alias("n"))
    counted = (
        sorted_out.where("not full")
        .select("place", F.explode(blocks_around("at", reach)).alias("block"))
        .join(around, "block")
        .where(metres_apart("place", "near") <= reach)
        .groupBy("place")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= enough)
    )
    return sorted_out.where("full").drop("full").unionByName(places.join(counted.select("place"), "place"))


def _near_cubes(cubes: DataFrame, side: float, reach: float) -> DataFrame:
    """Pairs of different cubes with positions that may lie within ``reach``: (a, part_a, n_a, b, part_b, n_b).

    The parts compared first are the whole cubes.
    """
    steps = int(reach / side) + 1  # cubes farther apart than this cannot be near
    block = [F.floor(F.col(f"cube.{axis}") / (2 * steps)) for axis in "xyz"]
    ends = [[F.floor((F.col(f"cube.{axis}") + way * steps) / (2 * steps)) for way in (-1, 1)] for axis in "xyz"]
    corners = F.array_distinct(F.array(*[F.struct(x.alias("x"), y.alias("y"), z.alias("z")) for x in ends[0] for y in ends[1] for z in ends[2]]))
    one = cubes.select(F.explode(corners).alias("block"), F.col("cube").alias("a"), F.col("cube").alias("part_a"), F.col("n").alias("n_a"))
    other = cubes.select(
        F.struct(*[at.alias(axis) for at, axis in zip(block, "xyz")]).alias("block"), F.col("cube").alias("b"), F.col("cube").alias("part_b"), F.col("n").alias("n_b")
    )
    return one.join(other, "block").where(F.col("a") < F.col("b")).where(cubes_apart("a", "b", side) <= reach).drop("block")


def _links(dense: DataFrame, side: float, reach: float) -> DataFrame:
    """(a, b) for every two cubes that hold dense places within ``reach`` of each other."""
    with interim(dense.sparkSession) as kept:
        open_pairs, links = kept(_near_cubes(dense.groupBy("cube").agg(F.count("*").alias("n")), side, reach)), []
        while True:
            parts = dense.select("cube", cube("at", side).alias("part"), "place")
            few = F.col("n_a") * F.col("n_b") <= COMPARISONS
            compared = open_pairs.where(few).select("a", "part_a", "b", "part_b")
            for one in "ab":
                compared = compared.join(parts.toDF(one, f"part_{one}", f"place_{one}"), [one, f"part_{one}"])
            links.append(kept(compared.where(metres_apart("place_a", "place_b") <= reach).select("a", "b").distinct()))
            crowded = kept(open_pairs.where(~few).join(reduce(DataFrame.unionAll, links), ["a", "b"], "left_anti"))
            if crowded.isEmpty():
                return stored(reduce(DataFrame.unionAll, links).distinct())
            open_pairs = crowded.select("a", "part_a", "b", "part_b")
            for one in "ab":
                smaller = dense.groupBy(F.col("cube").alias(one), cube("at", side).alias(f"part_{one}"), cube("at", side / 4).alias("smaller")).agg(F.count("*").alias(f"n_{one}"))
                open_pairs = open_pairs.join(smaller, [one, f"part_{one}"]).drop(f"part_{one}").withColumnRenamed("smaller", f"part_{one}")
            side /= 4
            open_pairs = kept(open_pairs.where(cubes_apart("part_a", "part_b", side) <= reach))
            surely = (cubes_apart("part_a", "part_b", side, farthest=True) <= reach) | F.lit(side < EXACT)
            links.append(kept(open_pairs.where(surely).select("a", "b").distinct()))
            open_pairs = kept(open_pairs.join(links[-1], ["a", "b"], "left_anti"))


def _mean(column: str) -> Column:
    return F.sum(F.col(f"place.{column}") * F.col("crashes")) / F.sum("crashes")


def crash_hotspots(crashes: DataFrame, persons: DataFrame, reach: float = REACH, times_mean: int = TIMES_MEAN) -> DataFrame:
    """One row per hot spot: (spot_id, crashes, fatal_crashes, latitude, longitude).

    A crash counts where all of its valid positions are one and the same. It is dense if the crashes within
    ``reach`` metres, itself included, are at least ``times_mean`` times the mean number of crashes per
    position. spot_id is the crash id that sorts first as text; the position is the mean over the spot's
    crashes. Without located crashes the result is empty.
    """
    side = reach * CUBE_SHARE
    with interim(crashes.sparkSession) as kept:
        places = kept(_places(crashes, persons).withColumn("at", point("place")).withColumn("cube", cube("at", side)))
        n_crashes, n_places = places.agg(F.sum("crashes"), F.count("*")).first()
        enough = -(-times_mean * (n_crashes or 0) // max(n_places, 1))
        dense = kept(_dense(places, reach, enough))
        roots = components(_links(dense, side, reach)).withColumnRenamed("node", "cube")
        spots = dense.join(roots, "cube", "left").groupBy(F.coalesce("root", "cube").alias("spot"))
        return stored(
            spots.agg(
                F.min("first_id").alias("spot_id"),
                F.sum("crashes").alias("crashes"),
                F.sum("fatal_crashes").alias("fatal_crashes"),
                _mean("latitude").alias("latitude"),
                _mean("longitude").alias("longitude"),
            ).drop("spot")
        )
