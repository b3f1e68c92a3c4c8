"""Physical plans: no Cartesian product, nested-loop join or Python evaluation in any batch
query, filters pushed into the Parquet scan, and rankings cut before any global sort."""

import contextlib
import io

import pytest

from roadstats import runs
from roadstats.plans.report import LITERAL_ANSWERS, STANDARD_ANSWERS
from roadstats.sources.tables import read_crash_folder

BATCH = [
    "male_fatality_rows", "two_wheeler_units", "fatal_no_airbag_makes", "licensed_hit_and_run_pairs",
    "top_state_non_female_persons", "injury_makes_third_and_fifth", "top_ethnicity_per_body_style",
    "alcohol_zips_by_persons", "severe_insured_property_none", "speeding_makes_weighted",
    "male_fatality_crashes", "fatal_no_airbag_makes_by_units", "licensed_hit_and_run_units",
    "top_state_female_free_crashes", "injury_makes_third_to_fifth", "alcohol_zips_by_crashes",
    "severe_insured_no_property_damage", "speeding_makes_by_units", "project_columns", "filter_all_equal",
    "filter_any", "filter_not_placeholder", "filter_numeric_text", "filter_in", "filter_not_in",
    "filter_contains", "join_on_crash", "join_multiway", "keep_top_values", "keep_top_values_null_slot",
    "count_rows", "count_by_key", "count_by_two_keys", "distinct_keys", "top_per_group", "top_k",
    "pick_ranks", "crash_rollup", "crash_flags", "orphan_crashes", "column_profile", "duplicate_rows",
    "approx_distinct_crashes", "approx_top_makes", "approx_alcohol_zips_by_crashes", "secondary_crashes",
    "crash_monthly_trend", "crash_severity_by_hour", "crash_cube",
    "restraint_effectiveness", "crash_public_release",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH)
def test_no_costly_or_python_nodes(spark, sf001, name):
    text = plan_text(getattr(runs, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in text, (name, node)


@pytest.mark.parametrize(
    "name,pushed",
    [
        ("filter_all_equal", "EqualTo(PRSN_TYPE_ID,DRIVER)"),
        ("filter_contains", "StringContains(CHARGE,SPEED)"),
        ("filter_in", "In(DRVR_LIC_TYPE_ID"),
        ("alcohol_zips_by_persons", "EqualTo(PRSN_ALC_RSLT_ID,Positive)"),
    ],
)
def test_filters_reach_the_scan(spark, sf001, name, pushed):
    assert pushed in plan_text(getattr(runs, name)(spark, sf001))


def test_pair_counts_read_only_needed_columns(spark, sf001):
    text = plan_text(runs.fatal_no_airbag_makes(spark, sf001))
    assert "ReadSchema: struct<CRASH_ID:string,VEH_MAKE_ID:string>" in text
    assert "DRVR_ZIP" not in text


def test_top_k_is_cut_before_ranking(spark, sf001):
    text = plan_text(runs.alcohol_zips_by_persons(spark, sf001))
    assert "TakeOrderedAndProject" in text


ANALYSES = {name: fn for name, _, fn in STANDARD_ANSWERS + LITERAL_ANSWERS}


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_crash_folder(spark, sf001)


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_building_an_analysis_runs_no_job(spark, tables, name):
    """Reading tables may start footer jobs; building an analysis on them must not."""
    group = f"build-{name}"
    spark.sparkContext.setJobGroup(group, f"building {name}")
    try:
        ANALYSES[name](tables)
        started = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert list(started) == [], name
