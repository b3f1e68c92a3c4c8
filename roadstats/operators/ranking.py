"""Rankings over grouped counts: top-k, picked ranks, top per group, full ranking,
and keeping the rows whose value is among the most frequent.

One tie-break rule everywhere: count descending, then the ranked value
ascending with NULL last. Ranks are consecutive integers from 1.

Every top-k is cut with ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a merge of at most ``k`` rows per partition,
so the rank window only ever sees ``k`` rows. The full ranking never moves the
table into one task: it numbers rows inside each sorted range partition and
adds the sizes of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.operators.lineage import reliable_checkpoint


def ranking_order(key: str, count_col: str = "cnt") -> list[Column]:
    """Count descending, then the key ascending with NULL last."""
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]


def counts_by(df: DataFrame, key: str, count_col: str = "cnt") -> DataFrame:
    """Rows per value of ``key``; NULL forms a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def top_k(counts: DataFrame, key: str, k: int, count_col: str = "cnt") -> DataFrame:
    """The ``k`` best rows of a grouped count as ``(rnk, key, cnt)``.

    ``counts`` holds one row per key. The limit runs before the rank window,
    so the window's single partition holds at most ``k`` rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = ranking_order(key, count_col)
    best = counts.select(key, count_col).orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rnk"),
        F.col(key),
        F.col(count_col).cast("bigint").alias(count_col),
    )


def pick_ranks(counts: DataFrame, key: str, ranks: Iterable[int], count_col: str = "cnt") -> DataFrame:
    """Only the rows at the given ranks that exist; asking for rank 5 of four keys is no error."""
    wanted = sorted(set(int(r) for r in ranks))
    if not wanted or wanted[0] < 1:
        raise ValueError("ranks must be positive")
    return top_k(counts, key, wanted[-1], count_col).filter(F.col("rnk").isin(*wanted))


def top_value(counts: DataFrame, key: str, count_col: str = "cnt") -> DataFrame:
    """The single best row, with ``rnk`` 1; no row when ``counts`` is empty."""
    return top_k(counts, key, 1, count_col)


def top_per_group(
    counts: DataFrame,
    group: str | Sequence[str],
    key: str,
    count_col: str = "cnt",
) -> DataFrame:
    """For each group (NULL included), the key with the largest count.

    Spark turns ``row_number() ... == 1`` into a group limit applied on both sides
    of the shuffle, so a group never ships more than one candidate per partition.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*ranking_order(key, count_col))
    return (
        counts.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(*groups, key, F.col(count_col).cast("bigint").alias(count_col))
    )


def rank_all(counts: DataFrame, key: str, count_col: str = "cnt") -> DataFrame:
    """Every row of a grouped count with its consecutive rank, as ``(rnk, key, cnt)``.

    The table is range-partitioned by the ranking order and written to the
    session's checkpoint folder, so the numbering below reads one fixed
    partitioning. Each row's rank is its position inside its partition plus the
    sizes of all earlier partitions; only the per-partition sizes (one row per
    partition) are broadcast.
    """
    order = ranking_order(key, count_col)
    ordered = (
        counts.select(key, F.col(count_col).cast("bigint").alias(count_col))
        .orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ordered = reliable_checkpoint(ordered)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_part", "_first", "_offset")
    )
    return ordered.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("rnk"),
        F.col(key),
        F.col(count_col),
    )


def top_values(
    df: DataFrame,
    column: str,
    n: int,
    exclude: Sequence[str] = (),
    drop_null: bool = True,
) -> DataFrame:
    """The ``n`` most frequent values of ``column`` as a one-column frame of at most ``n`` rows.

    With ``drop_null`` False, NULL competes for a slot like any value (sorting
    last among ties); it still never matches in an equality join.
    """
    source = df.select(column)
    if drop_null:
        source = source.filter(F.col(column).isNotNull())
    if exclude:
        source = source.filter(~F.col(column).isin(*exclude))
    return top_keys(counts_by(source, column, "_cnt"), column, n, "_cnt")


def top_keys(counts: DataFrame, key: str, n: int, count_col: str = "cnt") -> DataFrame:
    """The ``n`` best keys of a grouped count, as a one-column frame of at most ``n`` rows."""
    return counts.orderBy(*ranking_order(key, count_col)).limit(n).select(key)


def keep_top_values(df: DataFrame, column: str, n: int, exclude: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among its ``n`` most frequent values.

    NULL and the ``exclude`` placeholders are removed before ranking. The kept
    list has at most ``n`` rows, so broadcasting it is bounded by ``n``.
    """
    kept = top_values(df, column, n, exclude)
    return df.join(F.broadcast(kept), column, "left_semi").select(*df.columns)


def keep_top_values_null_slot(df: DataFrame, column: str, n: int) -> DataFrame:
    """Like :func:`keep_top_values`, but NULL competes for a slot and then matches nothing."""
    kept = top_values(df, column, n, drop_null=False)
    return df.join(F.broadcast(kept), column, "left_semi").select(*df.columns)

