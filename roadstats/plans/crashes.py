"""Per-crash views over all four tables.

Each is one shuffle: the four tables are projected to a common shape (crash
id plus the per-table measures, zero where a table does not contribute),
unioned, and aggregated by crash id. Map-side partial aggregation folds the
rows of a crash before the exchange, so a crash holding a large share of a
table costs one row per task, and no full outer join between tables is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions import predicates as P
from roadstats.functions.texts import integer_text
from roadstats.operators.aggregates import union_all
from roadstats.sources.tables import CrashTables

CRASH_ID = "CRASH_ID"
COUNT_COLUMNS = ("persons", "units", "charges", "damages")
FLAG_COLUMNS = (
    "fatal_driver",
    "licensed",
    "alcohol",
    "two_wheeler",
    "hit_and_run",
    "speeding",
    "property_none",
)


def _one_if(table: str, current: str) -> Column:
    return F.lit(1 if table == current else 0).cast("bigint")


def _table_counts(tables: CrashTables, with_deaths: bool) -> DataFrame:
    parts = []
    for name, df in tables.items():
        table_col = {"primary_person": "persons"}.get(name, name)
        cols = [F.col(CRASH_ID)] + [_one_if(table_col, c).alias(c) for c in COUNT_COLUMNS]
        if with_deaths:
            deaths = integer_text("DEATH_CNT") if name == "primary_person" else F.lit(None).cast("bigint")
            cols.append(deaths.alias("deaths"))
        parts.append(df.select(*cols))
    return union_all(parts).filter(F.col(CRASH_ID).isNotNull())


def crash_rollup(tables: CrashTables) -> DataFrame:
    """One row per crash id found in any table: its rows in each table and its recorded deaths.

    ``deaths`` adds ``DEATH_CNT`` over the crash's person rows where the text is
    an integer; other text and NULL add nothing.
    """
    rows = _table_counts(tables, with_deaths=True)
    return rows.groupBy(CRASH_ID).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"),
    )


def orphan_crashes(tables: CrashTables) -> DataFrame:
    """Crash ids with charges or damages rows but no person and no unit row."""
    rows = _table_counts(tables, with_deaths=False)
    per_crash = rows.groupBy(CRASH_ID).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    return per_crash.filter(
        (F.col("persons") == 0) & (F.col("units") == 0) & ((F.col("charges") > 0) | (F.col("damages") > 0))
    ).select(CRASH_ID, "charges", "damages")


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def crash_flags(tables: CrashTables) -> DataFrame:
    """One row per crash id with the yes/no conditions the analyses test (never NULL)."""
    no = F.lit(False)
    conditions = {
        "primary_person": {
            "fatal_driver": P.is_fatal_driver(),
            "licensed": P.is_licensed(),
            "alcohol": F.col("PRSN_ALC_RSLT_ID") == "Positive",
        },
        "units": {
            "two_wheeler": P.is_two_wheeler(),
            "hit_and_run": F.col("VEH_HNR_FL") == "Y",
        },
        "charges": {"speeding": P.is_speeding()},
        "damages": {"property_none": F.col("DAMAGED_PROPERTY") == "NONE"},
    }
    parts = []
    for name, df in tables.items():
        own = conditions[name]
        parts.append(
            df.select(F.col(CRASH_ID), *[(_flag(own[f]) if f in own else no).alias(f) for f in FLAG_COLUMNS])
        )
    return (
        union_all(parts)
        .filter(F.col(CRASH_ID).isNotNull())
        .groupBy(CRASH_ID)
        .agg(*[F.bool_or(f).alias(f) for f in FLAG_COLUMNS])
    )
