"""Job configuration files: YAML or JSON, either style of input keys, clear errors."""

import json

import pytest

from roadstats.config import JobConfig, output_root


def test_yaml_with_path_suffixed_keys(tmp_path):
    path = tmp_path / "job.yaml"
    path.write_text(
        "input:\n"
        "  primary_person_path: data/persons.csv\n  units_path: data/units.csv\n"
        "  damages_path: data/damages.csv\n  charges_path: data/charges.csv\n"
        "output:\n  analysis_results: out/results/\n  summary_reports: out/summary/\n"
    )
    config = JobConfig.load(str(path))
    assert config.inputs["primary_person"] == "data/persons.csv"
    assert config.input_format == "csv" and config.result_format == "parquet"
    assert config.analysis_results == "out/results/"


def test_json_with_plain_keys(tmp_path):
    path = tmp_path / "job.json"
    path.write_text(json.dumps({
        "input": {"format": "parquet", "primary_person": "p", "units": "u", "charges": "c", "damages": "d"},
        "output": {"format": "csv", "tables": "t"},
    }))
    config = JobConfig.load(str(path))
    assert config.input_format == "parquet" and config.result_format == "csv" and config.tables == "t"


def test_missing_input_path_is_named(tmp_path):
    path = tmp_path / "job.yaml"
    path.write_text("input:\n  primary_person: p\n  units: u\n  charges: c\n")
    with pytest.raises(ValueError, match="damages"):
        JobConfig.load(str(path))


def test_unknown_result_format_is_refused():
    with pytest.raises(ValueError, match="result format"):
        JobConfig(inputs={"primary_person": "p", "units": "u", "charges": "c", "damages": "d"}, result_format="json")


def test_output_root_follows_the_session(spark):
    spark.conf.set("spark.roadstats.output.dir", "/shared/out/")
    try:
        assert output_root(spark, "report") == "/shared/out/report"
    finally:
        spark.conf.unset("spark.roadstats.output.dir")
    assert output_root(spark, "report").endswith("/roadstats/report")
