"""Stored outputs: the result sink round trip, the CSV load job and the batch report."""

import os

import pytest
from pyspark.sql import functions as F

from roadstats.config import JobConfig
from roadstats.plans.report import LITERAL_ANSWERS, STANDARD_ANSWERS, run_report, summary
from roadstats.sources.csv_load import crash_csv_load
from roadstats.sources.sink import result_sink_roundtrip
from roadstats.sources.tables import EXTRACT_COLUMNS, MissingColumnsError, read_crash_tables, string_schema
from roadstats.streaming.changes import newest
from roadstats.streaming.rollup_merge import ROLLUP_SCHEMA

from .fixture import CSV_TEXT, EXPECTED, write_fixture

# Values that are easy to damage on the way through a text file (all made up).
AWKWARD = [
    ("1", "PASSENGER CAR, 4-DOOR", "Ford", "RED", "y", "NA", "DAMAGED 5", None, "2001"),
    ("1", "PASSENGER CAR, 4-DOOR", "Ford", "RED", "y", "NA", "DAMAGED 5", None, "2001"),
    (None, "OTHER  (EXPLAIN IN NARRATIVE)", "TOYOTA ", " BLK", "N", "NULL", "NA", "NA", None),
    ("2", "\\N", "\\\\N", "N", "\\", "a\\N", "\\N\n", "", "\n"),
    ("3", "VAN", "CITROËN", "GRY", "N", "N/A", "DAMAGED 7 HIGHEST", "NO DAMAGE", "NA"),
]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_sink_round_trip_keeps_rows_and_replaces(spark, tmp_path, fmt):
    units = spark.createDataFrame(AWKWARD, string_schema(EXTRACT_COLUMNS["units"]))
    folder = str(tmp_path)
    result_sink_roundtrip(units.limit(1), folder, "units", fmt).collect()
    back = result_sink_roundtrip(units, folder, "units", fmt)
    assert back.columns == list(EXTRACT_COLUMNS["units"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(AWKWARD, key=str)


def test_csv_load_stores_every_row(spark, tmp_path):
    paths = write_fixture(str(tmp_path / "in"))
    config = JobConfig(inputs=paths, input_format="csv", tables=str(tmp_path / "tables"))
    counts = {r["table_name"]: r["row_count"] for r in crash_csv_load(spark, config).collect()}
    expected = {name: len(text.strip().splitlines()) - 1 for name, text in CSV_TEXT.items()}
    assert counts == expected
    stored = spark.read.parquet(str(tmp_path / "tables" / "units"))
    assert stored.filter(F.col("VEH_BODY_STYL_ID") == "PASSENGER CAR, 4-DOOR").count() == 1
    crash_csv_load(spark, config).collect()
    assert spark.read.parquet(str(tmp_path / "tables" / "units")).count() == expected["units"]


def test_csv_load_fails_naming_missing_column(spark, tmp_path):
    text = dict(CSV_TEXT)
    text["damages"] = text["damages"].replace("DAMAGED_PROPERTY", "PROPERTY")
    paths = write_fixture(str(tmp_path / "in"), text)
    config = JobConfig(inputs=paths, input_format="csv", tables=str(tmp_path / "tables"))
    with pytest.raises(MissingColumnsError, match="damages: DAMAGED_PROPERTY"):
        crash_csv_load(spark, config)
    assert not os.path.exists(tmp_path / "tables")


def config_file(tmp_path, paths, fmt):
    text = "input:\n  format: csv\n"
    text += "".join(f"  {name}: {path}\n" for name, path in paths.items())
    text += f"output:\n  analysis_results: {tmp_path}/results\n  summary_reports: {tmp_path}/summary\n  format: {fmt}\n"
    path = tmp_path / "job.yaml"
    path.write_text(text)
    return str(path)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_report_writes_ten_results_and_summary(spark, tmp_path, fmt):
    paths = write_fixture(str(tmp_path / "in"))
    config = JobConfig.load(config_file(tmp_path, paths, fmt))
    first = sorted(map(tuple, run_report(spark, config).collect()), key=str)
    second = sorted(map(tuple, run_report(spark, config).collect()), key=str)
    assert first == second
    assert sorted(os.listdir(tmp_path / "results")) == sorted(name for name, _, _ in STANDARD_ANSWERS)
    tables = read_crash_tables(spark, paths, fmt="csv")
    assert first == sorted(map(tuple, summary(tables, STANDARD_ANSWERS).collect()), key=str)
    speeding = [r for r in first if r[0] == "speeding_makes_weighted"]
    assert [(r[1], r[2], r[4]) for r in sorted(speeding, key=lambda r: r[1])] == EXPECTED["speeding_makes_weighted"]


def test_questions_report(spark, tmp_path):
    paths = write_fixture(str(tmp_path / "in"))
    config = JobConfig.load(config_file(tmp_path, paths, "parquet"))
    rows = run_report(spark, config, "crash_questions_report").collect()
    assert {r["analysis"] for r in rows} == {name for name, _, _ in LITERAL_ANSWERS}
    counts = {r["analysis"]: r["cnt"] for r in rows if r["rnk"] is None and r["item"] is None}
    assert counts["male_fatality_crashes"] == 2
    assert counts["severe_insured_no_property_damage"] == 1


def test_report_stops_before_writing_when_a_column_is_missing(spark, tmp_path):
    text = dict(CSV_TEXT)
    text["units"] = text["units"].replace("VEH_HNR_FL", "HNR")
    paths = write_fixture(str(tmp_path / "in"), text)
    config = JobConfig.load(config_file(tmp_path, paths, "parquet"))
    with pytest.raises(MissingColumnsError, match="units: VEH_HNR_FL"):
        run_report(spark, config)
    assert not os.path.exists(tmp_path / "results")


def test_command_line_load_then_report(spark, tmp_path):
    from roadstats.__main__ import main

    paths = write_fixture(str(tmp_path / "in"))
    load_config = tmp_path / "load.yaml"
    load_config.write_text(
        "input:\n  format: csv\n"
        + "".join(f"  {name}: {path}\n" for name, path in paths.items())
        + f"output:\n  tables: {tmp_path}/tables\n"
    )
    assert main(["load", "--config", str(load_config)]) == 0
    report_config = tmp_path / "report.yaml"
    report_config.write_text(
        "input:\n  format: parquet\n"
        + "".join(f"  {name}: {tmp_path}/tables/{name}\n" for name in paths)
        + f"output:\n  analysis_results: {tmp_path}/results\n  summary_reports: {tmp_path}/summary\n"
    )
    assert main(["report", "--config", str(report_config), "--as-asked"]) == 0
    summary_rows = spark.read.parquet(str(tmp_path / "summary" / "crash_questions_report")).collect()
    assert {r["analysis"] for r in summary_rows} >= {"male_fatality_crashes", "speeding_makes_by_units"}


def test_short_and_long_lines_keep_their_rows(spark, tmp_path):
    from roadstats.sources.tables import read_csv_extract

    path = tmp_path / "charges.csv"
    path.write_text("CRASH_ID,CHARGE\n1,SPEEDING\n2\n3,NO LICENSE,EXTRA\n")
    rows = sorted(map(tuple, read_csv_extract(spark, str(path)).collect()))
    assert rows == [("1", "SPEEDING"), ("2", None), ("3", "NO LICENSE")]


def full_layout(name: str) -> str:
    """The hand-made extract with the unused trailing columns added, left empty."""
    header, *rows = CSV_TEXT[name].strip().splitlines()
    extra = [c for c in EXTRACT_COLUMNS[name] if c not in header.split(",")]
    pad = "," * len(extra)
    return "\n".join([",".join([header, *extra]) if extra else header, *[r + pad for r in rows]]) + "\n"


def test_command_line_streaming_jobs(spark, tmp_path):
    from roadstats.__main__ import main

    landing = {name: tmp_path / "landing" / name for name in CSV_TEXT}
    for name, folder in landing.items():
        folder.mkdir(parents=True)
        header, *rows = full_layout(name).strip().splitlines()
        half = len(rows) // 2
        (folder / "first.csv").write_text("\n".join([header, *rows[:half]]) + "\n")
        (folder / "second.csv").write_text("\n".join([header, *rows[half:]]) + "\n")
    config = tmp_path / "stream.yaml"
    config.write_text(
        "input:\n  format: csv\n"
        + "".join(f"  {name}: {folder}\n" for name, folder in landing.items())
        + f"output:\n  tables: {tmp_path}/tables\n  analysis_results: {tmp_path}/results\n"
        + f"  summary_reports: {tmp_path}/summary\n"
        + f"stream:\n  checkpoints: {tmp_path}/ck\n  trigger: available_now\n  max_files_per_trigger: 1\n"
    )
    for job in ("ingest", "rollup", "refresh"):
        assert main([job, "--config", str(config)]) == 0
    stored = spark.read.parquet(str(tmp_path / "tables" / "units"))
    assert stored.count() == len(CSV_TEXT["units"].strip().splitlines()) - 1
    assert stored.filter("VEH_MOD_YEAR IS NULL").count() == stored.count()
    rollup = newest(spark, str(tmp_path / "results" / "crash_rollup"), ROLLUP_SCHEMA, "CRASH_ID")
    assert rollup.count() == 7
    assert sorted(rollup.columns) == sorted(["CRASH_ID", "persons", "units", "charges", "damages", "deaths"])
    summary_rows = spark.read.parquet(str(tmp_path / "summary" / "crash_analysis_report")).collect()
    weighted = sorted((r["rnk"], r["item"], r["cnt"]) for r in summary_rows if r["analysis"] == "speeding_makes_weighted")
    assert weighted == EXPECTED["speeding_makes_weighted"]


def test_explain_prints_plans_and_writes_nothing(spark, tmp_path, capsys):
    from roadstats.__main__ import main

    paths = write_fixture(str(tmp_path / "in"))
    config = tmp_path / "job.yaml"
    config.write_text(
        "input:\n  format: csv\n"
        + "".join(f"  {name}: {path}\n" for name, path in paths.items())
        + f"output:\n  analysis_results: {tmp_path}/results\n  summary_reports: {tmp_path}/summary\n"
    )
    assert main(["report", "--config", str(config), "--explain"]) == 0
    out = capsys.readouterr().out
    assert all(f"== {name} ==" in out for name, _, _ in STANDARD_ANSWERS)
    assert out.count("== Physical Plan ==") == len(STANDARD_ANSWERS)
    assert not os.path.exists(tmp_path / "results")


def test_command_line_profile_reports_missing_columns(spark, tmp_path):
    from roadstats.__main__ import main

    text = dict(CSV_TEXT)
    text["charges"] = text["charges"].replace("CHARGE", "OFFENCE", 1)
    paths = write_fixture(str(tmp_path / "in"), text)
    config = tmp_path / "job.yaml"
    config.write_text(
        "input:\n  format: csv\n"
        + "".join(f"  {name}: {path}\n" for name, path in paths.items())
        + f"output:\n  analysis_results: {tmp_path}/results\n"
    )
    assert main(["profile", "--config", str(config)]) == 0
    check = spark.read.parquet(str(tmp_path / "results" / "required_columns_check"))
    assert [tuple(r) for r in check.filter("NOT present").collect()] == [("charges", "CHARGE", False)]
    profile = spark.read.parquet(str(tmp_path / "results" / "column_profile"))
    units = {r["column_name"]: r for r in profile.filter("table_name = 'units'").collect()}
    assert units["VEH_MAKE_ID"]["row_count"] == 10 and units["VEH_MAKE_ID"]["placeholder_count"] == 1
    dups = spark.read.parquet(str(tmp_path / "results" / "duplicate_rows")).collect()
    assert {r["table_name"] for r in dups} == {"primary_person", "units", "charges", "damages"}
