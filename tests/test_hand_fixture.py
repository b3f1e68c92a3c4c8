"""The eighteen analyses on the hand-made extract, loaded through the CSV reader."""

import pytest

from roadstats.plans import analyses as A
from roadstats.plans import questions as Q
from roadstats.sources.tables import read_crash_tables

from .fixture import EXPECTED, write_fixture

CALLS = {
    "male_fatality_rows": lambda t: A.male_fatality_rows(t.primary_person),
    "two_wheeler_units": lambda t: A.two_wheeler_units(t.units),
    "fatal_no_airbag_makes": lambda t: A.fatal_no_airbag_makes(t.primary_person, t.units),
    "licensed_hit_and_run_pairs": lambda t: A.licensed_hit_and_run_pairs(t.primary_person, t.units),
    "top_state_non_female_persons": lambda t: A.top_state_non_female_persons(t.primary_person),
    "injury_makes_third_and_fifth": lambda t: A.injury_makes_third_and_fifth(t.primary_person, t.units),
    "top_ethnicity_per_body_style": lambda t: A.top_ethnicity_per_body_style(t.primary_person, t.units),
    "alcohol_zips_by_persons": lambda t: A.alcohol_zips_by_persons(t.primary_person),
    "severe_insured_property_none": lambda t: A.severe_insured_property_none(t.units, t.damages),
    "speeding_makes_weighted": lambda t: A.speeding_makes_weighted(t.primary_person, t.units, t.charges),
    "male_fatality_crashes": lambda t: Q.male_fatality_crashes(t.primary_person),
    "fatal_no_airbag_makes_by_units": lambda t: Q.fatal_no_airbag_makes_by_units(t.primary_person, t.units),
    "licensed_hit_and_run_units": lambda t: Q.licensed_hit_and_run_units(t.primary_person, t.units),
    "top_state_female_free_crashes": lambda t: Q.top_state_female_free_crashes(t.primary_person),
    "injury_makes_third_to_fifth": lambda t: Q.injury_makes_third_to_fifth(t.primary_person, t.units),
    "alcohol_zips_by_crashes": lambda t: Q.alcohol_zips_by_crashes(t.primary_person),
    "severe_insured_no_property_damage": lambda t: Q.severe_insured_no_property_damage(t.units, t.damages),
    "speeding_makes_by_units": lambda t: Q.speeding_makes_by_units(t.primary_person, t.units, t.charges),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    paths = write_fixture(str(tmp_path_factory.mktemp("hand")))
    return read_crash_tables(spark, paths, fmt="csv")


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_expected_answer(tables, name):
    rows = [tuple(r) for r in CALLS[name](tables).collect()]
    assert sorted(rows, key=str) == sorted(EXPECTED[name], key=str)


def test_every_pair_of_readings_differs():
    twins = [
        ("male_fatality_rows", "male_fatality_crashes"),
        ("fatal_no_airbag_makes", "fatal_no_airbag_makes_by_units"),
        ("licensed_hit_and_run_pairs", "licensed_hit_and_run_units"),
        ("top_state_non_female_persons", "top_state_female_free_crashes"),
        ("injury_makes_third_and_fifth", "injury_makes_third_to_fifth"),
        ("alcohol_zips_by_persons", "alcohol_zips_by_crashes"),
        ("severe_insured_property_none", "severe_insured_no_property_damage"),
        ("speeding_makes_weighted", "speeding_makes_by_units"),
    ]
    for coded, asked in twins:
        assert EXPECTED[coded] != EXPECTED[asked]


def test_csv_keeps_text_exactly(tables):
    units = {r["VEH_BODY_STYL_ID"] for r in tables.units.collect()}
    assert "PASSENGER CAR, 4-DOOR" in units
    assert "OTHER  (EXPLAIN IN NARRATIVE)" in units
    zips = [r["DRVR_ZIP"] for r in tables.primary_person.collect()]
    assert "00501" in zips and "NULL" in zips and None in zips
    assert all(isinstance(f.dataType.typeName(), str) and f.dataType.typeName() == "string"
               for f in tables.primary_person.schema.fields)
