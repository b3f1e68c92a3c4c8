"""Circumstances that occur together in fatal crashes, and how much more often than in others."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.operators.lineage import interim, stored
from roadstats.plans.periods import with_fatal

#: A pattern holds in one of so many fatal crashes or more, and in at least so many.
SHARE = 20
LEAST_CRASHES = 5
#: Texts that describe no circumstance.
NOT_RECORDED = ("NA", "NULL", "UNKNOWN", "N/A")
#: Patterns that are counted in one pass over the crashes.
BLOCK = 50_000


def circumstances(crashes: DataFrame, persons: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """Distinct (CRASH_ID, condition), each condition written ``COLUMN=value``."""
    recorded = [
        (crashes, ("WTHR_COND_ID", "CRASH_SPEED_LIMIT")),
        (persons, ("PRSN_TYPE_ID", "PRSN_ALC_RSLT_ID", "PRSN_REST_ID")),
        (units, ("VEH_BODY_STYL_ID",)),
        (charges, ("CHARGE",)),
    ]
    parts = []
    for table, columns in recorded:
        named = [F.when(~F.col(c).isin(*NOT_RECORDED), F.concat(F.lit(f"{c}="), F.col(c))) for c in columns]
        parts.append(table.select("CRASH_ID", F.explode(F.array_compact(F.array(*named))).alias("condition")))
    first, *others = parts
    for part in others:
        first = first.unionAll(part)
    return first.distinct()


def _counter(patterns: list[list[str]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts the crashes in which each of the sorted ``patterns`` holds, from rows (conditions, crashes)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(len(patterns), np.int64)
        for batch in batches:
            sizes, named = batch["crashes"].to_numpy(), batch["conditions"].explode()
            having = {condition: np.isin(batch.index, rows) for condition, rows in named.groupby(named).groups.items()}
            nowhere = np.zeros(len(batch), bool)
            shared: list[tuple[str, np.ndarray]] = []  # conditions of the last pattern, and the rows with all up to each
            for number, pattern in enumerate(patterns):
                same = 0
                while same < min(len(shared), len(pattern)) and shared[same][0] == pattern[same]:
                    same += 1
                del shared[same:]
                for condition in pattern[same:]:
                    rows = having.get(condition, nowhere)
                    shared.append((condition, rows & shared[-1][1] if shared else rows))
                totals[number] += sizes[shared[-1][1]].sum()
        yield pd.DataFrame({"items": patterns, "crashes": totals})

    return count


def fatal_crash_patterns(crashes: DataFrame, persons: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """Sets of conditions that hold together in at least 5 % of the fatal crashes, and in at least 5 of them.

    crashes counts all crashes in which they do; lift is the fatal share of these, divided by that of all
    crashes. Only crashes with a crash record count. Without fatal crashes there is no pattern.

    FP-growth finds the patterns in the fatal crashes. They are then counted in blocks over all crashes, of
    which only the distinct sets of conditions are left by then.
    """
    spark = crashes.sparkSession
    with interim(spark) as kept:
        covered = kept(with_fatal(crashes.where("CRASH_ID is not null").select("CRASH_ID").distinct(), persons))
        n, fatal = covered.agg(F.count("*"), F.count_if("fatal")).first()
        least = max(LEAST_CRASHES, -(-fatal // SHARE))
        held = kept(circumstances(crashes, persons, units, charges).join(covered, "CRASH_ID"))
        frequent = held.where("fatal").groupBy("condition").count().where(F.col("count") >= least).select("condition")
        per_crash = held.join(frequent, "condition").groupBy("CRASH_ID", "fatal").agg(F.array_sort(F.collect_list("condition")).alias("conditions"))
        per_crash = kept(per_crash.drop("CRASH_ID"))
        in_fatal = per_crash.where("fatal")
        transactions = max(in_fatal.count(), 1)
        growth = FPGrowth(itemsCol="conditions", minSupport=min((least - 0.5) / transactions, 1.0))  # half a crash less, as the product is rounded up
        patterns = kept(growth.fit(in_fatal).freqItemsets.where(F.col("freq") >= least).select(F.array_sort("items").alias("items"), F.col("freq").alias("fatal_crashes")))

        sets = kept(per_crash.groupBy("conditions").agg(F.count("*").alias("crashes")))
        blocks = -(-patterns.count() // BLOCK)
        block = F.pmod(F.xxhash64("items"), F.lit(max(blocks, 1)))
        counts = spark.createDataFrame([], "items array<string>, crashes long")
        for number in range(blocks):
            some = sorted(row["items"] for row in patterns.where(block == number).select("items").toLocalIterator())
            counts = counts.unionAll(sets.mapInPandas(_counter(some), "items array<string>, crashes long"))
        total = counts.groupBy("items").agg(F.sum("crashes").alias("crashes"))
        lift = F.col("fatal_crashes") / F.col("crashes") / F.lit(fatal / max(n, 1))
        return stored(patterns.join(total, "items").select(F.array_join("items", " | ").alias("conditions"), "fatal_crashes", "crashes", lift.alias("lift")))
