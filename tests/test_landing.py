"""Stored results keep every value, and streaming jobs cope with tables that have no file yet."""

import pytest

from roadstats.plans import estimates
from roadstats.sources import sink
from roadstats.sources.tables import EXTRACT_COLUMNS, TABLE_NAMES
from roadstats.streaming.ingest import crash_stream_ingest
from roadstats.streaming.report_refresh import crash_report_stream_refresh


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_awkward_values_survive_a_stored_result(spark, tmp_path, fmt):
    values = ["two\nlines", "", None, ' "quoted", ', "a\\b", "NULL", "line\r\nend", '"', ","]
    rows = [(value, str(at)) for at, value in enumerate(values)]
    found = sink.result_sink_roundtrip(spark.createDataFrame(rows, "value string, at string"), str(tmp_path), "r", fmt)
    assert sorted(map(tuple, found.collect()), key=lambda row: row[1]) == rows


def test_streams_before_and_after_the_first_files(spark, tmp_path):
    landing = {name: str(tmp_path / "in" / name) for name in TABLE_NAMES}
    for folder in landing.values():
        (tmp_path / "in").joinpath(folder.rsplit("/", 1)[1]).mkdir(parents=True)
    stored = {name: str(tmp_path / "tables" / name) for name in TABLE_NAMES}
    refresh = lambda: crash_report_stream_refresh(spark, landing, str(tmp_path / "tables/refresh"), str(tmp_path / "summary"), str(tmp_path / "c/refresh"))
    ingest = lambda: {row.table_name: row.row_count for row in crash_stream_ingest(spark, landing, stored, str(tmp_path / "c/ingest")).collect()}
    assert refresh().count() > 0

    def land(name, crash_id):
        header = EXTRACT_COLUMNS["units"]
        line = ",".join({"CRASH_ID": crash_id, "VEH_BODY_STYL_ID": "MOTORCYCLE"}.get(column, "NA") for column in header)
        (tmp_path / "in/units" / name).write_text(f"{','.join(header)}\n{line}\n")

    land("first.csv", "1")
    assert ingest() == {name: int(name == "units") for name in TABLE_NAMES}
    land("second.csv", "2")
    assert any("2" in map(str, row) for row in refresh().where("analysis like '%two_wheeler%'").collect())


def test_small_groups_are_estimated_closely(spark):
    rows = spark.range(30_000).selectExpr("cast(id as string) as CRASH_ID", "cast(id div 10 as string) as DRVR_ZIP", "'Positive' as PRSN_ALC_RSLT_ID")
    assert estimates.approx_alcohol_zips_by_crashes(rows).where("abs(est_crashes - 10) > 0.5").count() == 0


def test_text_results_are_split_into_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "ROWS_PER_FILE", 10)
    found = sink.result_sink_roundtrip(spark.range(25).coalesce(1), str(tmp_path), "r", "csv")
    assert len(found.inputFiles()) == 3
    assert sorted(int(row.id) for row in found.collect()) == list(range(25))
