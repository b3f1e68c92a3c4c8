"""Every query as a function of ``(spark, folder)``.

``folder`` holds the crash tables as ``<folder>/<table>.parquet``. Each
function reads only the tables its query needs, checks their required columns
and returns the lazy result; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.functions import predicates as P
from roadstats.operators import aggregates, filters, joins, ranking
from roadstats.config import JobConfig, output_root
from roadstats.plans import analyses, breakdowns, crashes, estimates, forecast, hotspots, patterns, people, periods, quality, questions, report, risk, secondary
from roadstats.sources import sink, store
from roadstats.sources.tables import TABLE_NAMES, CrashTables, check_required_columns, read_table


def _read(spark: SparkSession, folder: str, *names: str, fmt: str = "parquet") -> list[DataFrame]:
    folder = folder.rstrip("/")
    tables = {name: read_table(spark, f"{folder}/{name}.{fmt}", fmt) for name in names}
    check_required_columns(tables, only_given=True)
    return [tables[name] for name in names]


# --- the ten analyses as the batch job computes them ---------------------------------


def male_fatality_rows(spark: SparkSession, folder: str) -> DataFrame:
    (persons,) = _read(spark, folder, "primary_person")
    return analyses.male_fatality_rows(persons)


def two_wheeler_units(spark: SparkSession, folder: str) -> DataFrame:
    (units,) = _read(spark, folder, "units")
    return analyses.two_wheeler_units(units)


def fatal_no_airbag_makes(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.fatal_no_airbag_makes(*_read(spark, folder, "primary_person", "units"))


def licensed_hit_and_run_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.licensed_hit_and_run_pairs(*_read(spark, folder, "primary_person", "units"))


def top_state_non_female_persons(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_state_non_female_persons(*_read(spark, folder, "primary_person"))


def injury_makes_third_and_fifth(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.injury_makes_third_and_fifth(*_read(spark, folder, "primary_person", "units"))


def top_ethnicity_per_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_ethnicity_per_body_style(*_read(spark, folder, "primary_person", "units"))


def alcohol_zips_by_persons(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.alcohol_zips_by_persons(*_read(spark, folder, "primary_person"))


def severe_insured_property_none(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.severe_insured_property_none(*_read(spark, folder, "units", "damages"))


def speeding_makes_weighted(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.speeding_makes_weighted(*_read(spark, folder, "primary_person", "units", "charges"))


# --- the questions read literally ----------------------------------------------------


def male_fatality_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return questions.male_fatality_crashes(*_read(spark, folder, "primary_person"))


def fatal_no_airbag_makes_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return questions.fatal_no_airbag_makes_by_units(*_read(spark, folder, "primary_person", "units"))


def licensed_hit_and_run_units(spark: SparkSession, folder: str) -> DataFrame:
    return questions.licensed_hit_and_run_units(*_read(spark, folder, "primary_person", "units"))


def top_state_female_free_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_state_female_free_crashes(*_read(spark, folder, "primary_person"))


def injury_makes_third_to_fifth(spark: SparkSession, folder: str) -> DataFrame:
    return questions.injury_makes_third_to_fifth(*_read(spark, folder, "primary_person", "units"))


def alcohol_zips_by_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return questions.alcohol_zips_by_crashes(*_read(spark, folder, "primary_person"))


def severe_insured_no_property_damage(spark: SparkSession, folder: str) -> DataFrame:
    return questions.severe_insured_no_property_damage(*_read(spark, folder, "units", "damages"))


def speeding_makes_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return questions.speeding_makes_by_units(*_read(spark, folder, "primary_person", "units", "charges"))


# --- relational building blocks, each on the column the analyses use it for ---------


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    (persons,) = _read(spark, folder, "primary_person")
    return filters.project_columns(persons, "PRSN_ALC_RSLT_ID", "DRVR_ZIP")


def filter_all_equal(spark: SparkSession, folder: str) -> DataFrame:
    (persons,) = _read(spark, folder, "primary_person")
    return filters.filter_all_equal(
        persons,
        {"PRSN_TYPE_ID": "DRIVER", "PRSN_INJRY_SEV_ID": "KILLED", "PRSN_AIRBAG_ID": "NOT DEPLOYED"},
    )


def filter_any(spark: SparkSession, folder: str) -> DataFrame:
    (units,) = _read(spark, folder, "units")
    return filters.filter_any(
        units, P.is_severe_label("VEH_DMAG_SCL_1_ID"), P.is_severe_label("VEH_DMAG_SCL_2_ID")
    )


def filter_not_placeholder(spark: SparkSession, folder: str) -> DataFrame:
    (units,) = _read(spark, folder, "units")
    return filters.filter_not_placeholder(units, "VEH_MAKE_ID", P.NA)


def filter_numeric_text(spark: SparkSession, folder: str) -> DataFrame:
    (persons,) = _read(spark, folder, "primary_person")
    return filters.filter_numeric_text(persons, "DEATH_CNT", 2)


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    (persons,) = _read(spark, folder, "primary_person")
    return filters.filter_in(persons, "DRVR_LIC_TYPE_ID", P.LICENSED_TYPES)


def filter_not_in(spark: SparkSession, folder: str) -> DataFrame:
    (units,) = _read(spark, folder, "units")
    return filters.filter_not_in(units, "VEH_BODY_STYL_ID", P.PLACEHOLDER_STYLES)


def filter_contains(spark: SparkSession, folder: str) -> DataFrame:
    (charges,) = _read(spark, folder, "charges")
    return filters.filter_contains(charges, "CHARGE", P.SPEED_MARKER)


def join_on_crash(spark: SparkSession, folder: str) -> DataFrame:
    persons, units = _read(spark, folder, "primary_person", "units")
    return joins.join_on_key(persons.filter(P.is_fatal_driver()), units, "CRASH_ID")


def join_multiway(spark: SparkSession, folder: str) -> DataFrame:
    persons, units, charges = _read(spark, folder, "primary_person", "units", "charges")
    return joins.join_multiway_counts(charges, persons, units, P.is_speeding(), P.is_licensed())


def keep_top_values(spark: SparkSession, folder: str) -> DataFrame:
    (units,) = _read(spark, folder, "units")
    return ranking.keep_top_values(units, "VEH_COLOR_ID", 10, exclude=(P.NA,))


def keep_top_values_null_slot(spark: SparkSession, folder: str) -> DataFrame:
    (persons,) = _read(spark, folder, "primary_person")
    return ranking.keep_top_values_null_slot(persons, "DRVR_LIC_STATE_ID", 25)


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    (units,) = _read(spark, folder, "units")
    return aggregates.count_rows(units)


def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    (persons,) = _read(spark, folder, "primary_person")
    return aggregates.count_by_key(persons, "DRVR_LIC_STATE_ID")


def count_by_two_keys(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.style_ethnicity_counts(*_read(spark, folder, "primary_person", "units"))


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    (damages,) = _read(spark, folder, "damages")
    return aggregates.distinct_keys(damages, "CRASH_ID")


def top_per_group(spark: SparkSession, folder: str) -> DataFrame:
    (units,) = _read(spark, folder, "units")
    counts = aggregates.count_by_key(units, "VEH_BODY_STYL_ID", "VEH_MAKE_ID")
    return ranking.top_per_group(counts, "VEH_BODY_STYL_ID", "VEH_MAKE_ID")


def sort_by_count(spark: SparkSession, folder: str) -> DataFrame:
    (units,) = _read(spark, folder, "units")
    return ranking.rank_all(aggregates.count_by_key(units, "VEH_MAKE_ID"), "VEH_MAKE_ID")


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    (units,) = _read(spark, folder, "units")
    colours = units.filter(P.has_real_colour()).select("VEH_COLOR_ID")
    return ranking.top_k(aggregates.count_by_key(colours, "VEH_COLOR_ID"), "VEH_COLOR_ID", 10)


def pick_ranks(spark: SparkSession, folder: str) -> DataFrame:
    (units,) = _read(spark, folder, "units")
    makes = units.filter(P.has_make()).select("VEH_MAKE_ID")
    return ranking.pick_ranks(aggregates.count_by_key(makes, "VEH_MAKE_ID"), "VEH_MAKE_ID", (3, 5))


# --- per-crash views, data quality and estimates -------------------------------------


def _all_tables(spark: SparkSession, folder: str) -> CrashTables:
    return CrashTables(*_read(spark, folder, *TABLE_NAMES))


def crash_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return crashes.crash_rollup(_all_tables(spark, folder))


def crash_flags(spark: SparkSession, folder: str) -> DataFrame:
    return crashes.crash_flags(_all_tables(spark, folder))


def orphan_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return crashes.orphan_crashes(_all_tables(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile(_all_tables(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows(_all_tables(spark, folder))


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    folder = folder.rstrip("/")
    tables = {name: read_table(spark, f"{folder}/{name}.parquet") for name in TABLE_NAMES}
    return quality.required_columns_check(spark, tables)


def approx_distinct_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_crashes(_all_tables(spark, folder))


def approx_top_makes(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_top_makes(*_read(spark, folder, "units"))


def approx_alcohol_zips_by_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_alcohol_zips_by_crashes(*_read(spark, folder, "primary_person"))


# --- stored outputs: the batch reports and the result sink ---------------------------


def crash_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """The standard batch report over ``folder``, stored under the session's output folder."""
    config = JobConfig.for_folder(folder, output_root(spark, "crash_analysis_report"))
    return report.run_report(spark, config, "crash_analysis_report")


def crash_questions_report(spark: SparkSession, folder: str) -> DataFrame:
    """The literal-questions batch report over ``folder``, stored under the session's output folder."""
    config = JobConfig.for_folder(folder, output_root(spark, "crash_questions_report"))
    return report.run_report(spark, config, "crash_questions_report")


def result_sink_roundtrip(spark: SparkSession, folder: str, fmt: str = "csv") -> DataFrame:
    """Store the units table as comma-separated text and read it back."""
    (units,) = _read(spark, folder, "units")
    return sink.result_sink_roundtrip(units, output_root(spark, "result_sink"), "units", fmt)


# --- breakdowns by recorded attributes ----------------------------------------------


def deaths_by_person_type(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.deaths_by_person_type(*_read(spark, folder, "primary_person"))


def casualties_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.casualties_by_age(*_read(spark, folder, "primary_person"))


def hit_and_run_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.hit_and_run_by_body_style(*_read(spark, folder, "units"))


def restraint_use_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.restraint_use_by_severity(*_read(spark, folder, "primary_person"))


def units_by_model_decade_and_damage(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.units_by_model_decade_and_damage(*_read(spark, folder, "units"))


def citations_per_charge(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.citations_per_charge(*_read(spark, folder, "charges"))


# --- crash records: time, place and circumstances ------------------------------------


def crash_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.crash_hotspots(*_read(spark, folder, "crashes", "primary_person"))


def secondary_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return secondary.secondary_crashes(*_read(spark, folder, "crashes"))


def crash_fatality_risk(spark: SparkSession, folder: str) -> DataFrame:
    return risk.crash_fatality_risk(*_read(spark, folder, "crashes", "primary_person", "units"))


def crash_store_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the typed crash store from ``folder`` under the session's output folder."""
    return store.crash_store_build(spark, JobConfig.for_folder(folder, output_root(spark, "crash_store_build")))


def crash_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return periods.crash_monthly_trend(*_read(spark, folder, "crashes", "primary_person"))


def crash_severity_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return periods.crash_severity_by_hour(*_read(spark, folder, "crashes", "primary_person"))


def crash_cube(spark: SparkSession, folder: str) -> DataFrame:
    return periods.crash_cube(*_read(spark, folder, "crashes", "primary_person"))


def crash_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.crash_forecast(*_read(spark, folder, "crashes"))


def fatal_crash_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.fatal_crash_patterns(*_read(spark, folder, "crashes", "primary_person", "units", "charges"))


# --- people in crashes ---------------------------------------------------------------


def restraint_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    return people.restraint_effectiveness(*_read(spark, folder, "primary_person"))


def crash_public_release(spark: SparkSession, folder: str) -> DataFrame:
    return people.crash_public_release(*_read(spark, folder, "primary_person"))
