"""Joins on the crash id.

``CRASH_ID`` repeats freely in every table, so a join multiplies rows: a crash
with ``p`` matching person rows and ``u`` matching unit rows yields ``p x u``
pairs. Queries that only count pairs never build them; they count rows per
crash on each side first (a map-side-combined aggregation that folds even a
crash holding a third of a table into one row), join those per-crash counts,
and multiply. :func:`join_on_key` is for callers that want the pairs
themselves; it spreads the few crashes with very many rows over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions.predicates import count_if

CRASH_ID = "CRASH_ID"

# Wide enough for a product of four row counts from one crash.
WIDE_COUNT = "decimal(38,0)"


# A key with more rows than this on one side has them split into parts of about this size.
ROWS_PER_PART = 1_000_000


def hot_keys(left: DataFrame, right: DataFrame, key: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Every key with more than ``rows_per_part`` rows on a side, with the number of parts for each side.

    There are fewer of them than both tables have rows divided by ``rows_per_part``.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    rows = left.select(key, one.alias("l"), none.alias("r")).unionAll(right.select(key, none, one))
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    parts = [F.greatest(one, F.ceil(F.col(side) / rows_per_part)) for side in ("l", "r")]
    return counts.filter(F.greatest("l", "r") > rows_per_part).select(
        key, parts[0].alias("_left_parts"), parts[1].alias("_right_parts")
    )


def _in_parts(df: DataFrame, hot: DataFrame, key: str, own: str, other: str) -> DataFrame:
    """``df`` with each row in one part of its own side, copied to every part of the other side.

    Rows are dealt by their place in the input, so equal rows are spread as well.
    """
    own_parts, other_parts = (F.coalesce(f"_{side}_parts", F.lit(1).cast("bigint")) for side in (own, other))
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    return (
        numbered.join(hot, key, "left")
        .withColumn(f"_{own}_part", F.pmod("_row", own_parts))
        .withColumn(f"_{other}_part", F.explode(F.sequence(F.lit(0).cast("bigint"), other_parts - 1)))
        .drop("_row", "_left_parts", "_right_parts")
    )


def join_on_key(left: DataFrame, right: DataFrame, key: str = CRASH_ID, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Inner equi-join keeping one copy of ``key``: key, left columns, right columns.

    NULL keys never match. A key with more than ``rows_per_part`` rows on either side has that side's rows
    split into parts, and the other side's rows copied to each of them, so that many tasks make its pairs.
    All other keys have one part. One shuffle join on (key, parts) yields every pair exactly once. The keys are
    counted first; where none has that many rows, a plain join follows.

    Both inputs should come from stored tables: a lost task that runs again must find its rows in the
    same order to deal them to the same parts.
    """
    hot = hot_keys(left, right, key, rows_per_part)
    columns = [key] + [c for c in left.columns if c != key] + [c for c in right.columns if c != key]
    if hot.isEmpty():
        return left.join(right, key).select(*columns)
    pairs = _in_parts(left, hot, key, "left", "right").join(
        _in_parts(right, hot, key, "right", "left"), [key, "_left_part", "_right_part"]
    )
    return pairs.select(*columns)


def looked_up(table: DataFrame) -> DataFrame:
    """``table`` marked so that a join finds its rows in memory, instead of sorting both sides.

    Sorting holds whole rows of the other side and soon spills them. Each task must hold its part of ``table``, so
    this is for narrow tables with few rows per key. One that Spark would broadcast is left as it is, because the
    mark would make Spark shuffle the other side.
    """
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    limit = table.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return table if size <= limit else table.hint("shuffle_hash")


def counts_per_key(
    df: DataFrame,
    conditions: Mapping[str, Column | None],
    key: str = CRASH_ID,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """One row per non-NULL ``key`` (and ``extra_keys``) with a count column per condition.

    A condition of ``None`` counts every row. Rows meeting no condition still
    form their group, with zero counts.
    """
    aggs = [
        (F.count(F.lit(1)).cast("bigint") if cond is None else count_if(cond)).alias(name)
        for name, cond in conditions.items()
    ]
    return df.filter(F.col(key).isNotNull()).groupBy(key, *extra_keys).agg(*aggs)


def rows_per_key(df: DataFrame, name: str, key: str = CRASH_ID, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Rows per non-NULL ``key`` (and ``extra_keys``) as column ``name``."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key, *extra_keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias(name))
    )


def product(*columns: str, wide: bool = True) -> Column:
    """Product of count columns, in 38-digit decimals when ``wide``."""
    cols = [F.col(c).cast(WIDE_COUNT) if wide else F.col(c) for c in columns]
    return reduce(lambda a, b: a * b, cols)


def join_multiway_counts(
    charges: DataFrame,
    persons: DataFrame,
    units: DataFrame,
    charge_filter: Column,
    person_filter: Column,
) -> DataFrame:
    """Per crash, rows of ``charges[filter] x persons[filter] x units x persons`` joined on the crash id.

    Counts are taken per crash on each table (persons once, for both of its
    roles) and multiplied as 38-digit integers; crashes with a zero factor give
    no row. The three per-crash tables share the crash-id partitioning, so the
    joins between them add no shuffle of their own.
    """
    s = counts_per_key(charges.select(CRASH_ID, "CHARGE"), {"s": charge_filter})
    lp = counts_per_key(persons, {"l": person_filter, "p": None})
    u = rows_per_key(units.select(CRASH_ID), "u")
    joined = (
        s.filter(F.col("s") > 0)
        .join(lp.filter(F.col("l") > 0), CRASH_ID)
        .join(u, CRASH_ID)
    )
    return joined.select(CRASH_ID, product("s", "l", "u", "p").alias("cnt"))
