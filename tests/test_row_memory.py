"""Counting whole rows and values without keeping long keys in memory."""

import re

from roadstats.functions.texts import row_digest
from roadstats.plans.people import restraint_effectiveness
from roadstats.plans.periods import crash_cube
from roadstats.plans.quality import column_profile, duplicate_rows
from roadstats.sources.tables import CRASHES_COLUMNS, EXTRACT_COLUMNS, TABLE_NAMES, CrashTables, string_schema


def one_row_tables(spark):
    return CrashTables(*[spark.createDataFrame([("1",) * len(EXTRACT_COLUMNS[name])], string_schema(EXTRACT_COLUMNS[name])) for name in TABLE_NAMES])


def grouping_keys(df):
    """The keys of every aggregation in the plan of ``df``."""
    return re.findall(r"Aggregate \[([^\]]*)\]", df._jdf.queryExecution().optimizedPlan().toString())


def test_digests_tell_all_rows_apart(spark):
    rows = [("a", None), ("a", ""), (None, "a"), ("", "a"), ("a", "-"), ("a-", ""), ("ab", "c"), ("a", "bc"), (None, None), ("-", "-"), ("1:a", "b"), ("é", "a"), ("e", "a")]
    digests = spark.createDataFrame(rows + rows, "one string, other string").select(row_digest(["one", "other"]).alias("row"))
    assert digests.distinct().count() == len(rows)


def test_repeated_rows_are_grouped_by_digest(spark):
    assert not any("VEH_MAKE_ID" in keys or "PRSN_AGE" in keys for keys in grouping_keys(duplicate_rows(one_row_tables(spark))))


def test_profiled_values_are_grouped_without_names(spark):
    assert not any("name" in keys for keys in grouping_keys(column_profile(one_row_tables(spark))))


def test_distinct_people_are_grouped_by_digest(spark):
    assert not any("PRSN_AGE" in keys for keys in grouping_keys(restraint_effectiveness(one_row_tables(spark).primary_person)))


def test_subtotals_are_taken_from_counts(spark):
    crashes = spark.createDataFrame([("1",) * len(CRASHES_COLUMNS)], string_schema(CRASHES_COLUMNS))
    subtotals = [keys for keys in grouping_keys(crash_cube(crashes, one_row_tables(spark).primary_person)) if "spark_grouping_id" in keys]
    assert subtotals and not any("CRASH_ID" in keys for keys in subtotals)
