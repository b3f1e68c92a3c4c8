"""Edge cases: empty input, missing columns, few makes, NULL ids, repeated and reordered rows.

Rows built inline here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from roadstats.plans import analyses as A
from roadstats.plans import questions as Q
from roadstats.plans.report import LITERAL_ANSWERS, STANDARD_ANSWERS, COUNT, summary
from roadstats.sources.tables import (
    EXTRACT_COLUMNS,
    TABLE_NAMES,
    CrashTables,
    MissingColumnsError,
    check_required_columns,
    read_crash_tables,
    string_schema,
)

from .fixture import CSV_TEXT, write_fixture


def empty_tables(spark):
    return CrashTables(*[spark.createDataFrame([], string_schema(EXTRACT_COLUMNS[n])) for n in TABLE_NAMES])


@pytest.mark.parametrize("variant", [STANDARD_ANSWERS, LITERAL_ANSWERS], ids=["as_coded", "as_asked"])
def test_empty_tables_give_zero_counts_and_no_ranks(spark, variant):
    tables = empty_tables(spark)
    for name, kind, fn in variant:
        rows = fn(tables).collect()
        if kind == COUNT:
            assert [tuple(r) for r in rows] == [(0,)], name
        else:
            assert rows == [], name
    assert summary(tables, variant).count() == sum(1 for _, k, _ in variant if k == COUNT)


def test_missing_column_names_table_and_column(spark):
    tables = empty_tables(spark).as_dict()
    tables["units"] = tables["units"].drop("VEH_HNR_FL")
    tables["charges"] = tables["charges"].drop("CHARGE")
    with pytest.raises(MissingColumnsError) as err:
        check_required_columns(tables)
    message = str(err.value)
    assert "units: VEH_HNR_FL" in message and "charges: CHARGE" in message


def test_extra_and_reordered_columns_change_nothing(spark, tmp_path):
    text = dict(CSV_TEXT)
    lines = text["charges"].strip().splitlines()
    text["charges"] = "\n".join(["EXTRA,CHARGE,CRASH_ID"] + [f"x,{l.split(',', 1)[1]},{l.split(',', 1)[0]}" for l in lines[1:]]) + "\n"
    tables = read_crash_tables(spark, write_fixture(str(tmp_path), text), fmt="csv")
    rows = [tuple(r) for r in A.speeding_makes_weighted(tables.primary_person, tables.units, tables.charges).collect()]
    assert rows == [(1, "CHEVROLET", 12), (2, "FORD", 12), (3, "HONDA", 4)]


def make_units(spark, makes):
    rows = [(str(i), "PICKUP", m, "RED", "N", "NA", "NA", "NA") for i, m in enumerate(makes)]
    return spark.createDataFrame(rows, string_schema(EXTRACT_COLUMNS["units"][:8]))


def make_persons(spark, crash_ids):
    cols = EXTRACT_COLUMNS["primary_person"][:11]
    rows = [(c, "DRIVER", "MALE", "WHITE", "INJURED", "NA", "NA", "0", "NA", "NA", "NA") for c in crash_ids]
    return spark.createDataFrame(rows, string_schema(cols))


@pytest.mark.parametrize("n_makes,expected_ranks", [(2, []), (3, [3]), (4, [3]), (6, [3, 5])])
def test_few_makes_return_the_ranks_that_exist(spark, n_makes, expected_ranks):
    makes = [f"MAKE{i}" for i in range(n_makes)]
    units = make_units(spark, makes)
    persons = make_persons(spark, [str(i) for i in range(n_makes)])
    rows = A.injury_makes_third_and_fifth(persons, units).collect()
    assert sorted(r["rnk"] for r in rows) == expected_ranks


def test_null_crash_id_counts_alone_but_never_joins(spark):
    cols = EXTRACT_COLUMNS["primary_person"][:11]
    persons = spark.createDataFrame(
        [(None, "DRIVER", "MALE", "W", "KILLED", "NOT DEPLOYED", "Positive", "5", "DRIVER LICENSE", "Texas", "11111")],
        string_schema(cols),
    )
    units = spark.createDataFrame(
        [(None, "MOTORCYCLE", "HONDA", "RED", "Y", "NA", "NA", "NA")], string_schema(EXTRACT_COLUMNS["units"][:8])
    )
    assert A.male_fatality_rows(persons).first()["cnt"] == 1
    assert A.two_wheeler_units(units).first()["cnt"] == 1
    assert A.alcohol_zips_by_persons(persons).count() == 1
    assert A.licensed_hit_and_run_pairs(persons, units).first()["cnt"] == 0
    assert A.fatal_no_airbag_makes(persons, units).count() == 0
    assert Q.male_fatality_crashes(persons).first()["cnt"] == 0
    assert Q.alcohol_zips_by_crashes(persons).count() == 0


def test_doubled_person_rows(spark, tmp_path):
    tables = read_crash_tables(spark, write_fixture(str(tmp_path)), fmt="csv")
    doubled = CrashTables(tables.primary_person.unionByName(tables.primary_person), tables.units, tables.charges, tables.damages)

    def cnts(df):
        return {r[1]: r[2] for r in df.collect()}

    base3 = cnts(A.fatal_no_airbag_makes(tables.primary_person, tables.units))
    assert cnts(A.fatal_no_airbag_makes(doubled.primary_person, doubled.units)) == {k: 2 * v for k, v in base3.items()}
    base4 = A.licensed_hit_and_run_pairs(tables.primary_person, tables.units).first()["cnt"]
    assert A.licensed_hit_and_run_pairs(doubled.primary_person, doubled.units).first()["cnt"] == 2 * base4
    base10 = cnts(A.speeding_makes_weighted(tables.primary_person, tables.units, tables.charges))
    assert cnts(A.speeding_makes_weighted(doubled.primary_person, doubled.units, doubled.charges)) == {
        k: 4 * v for k, v in base10.items()
    }
    assert cnts(Q.fatal_no_airbag_makes_by_units(doubled.primary_person, doubled.units)) == cnts(
        Q.fatal_no_airbag_makes_by_units(tables.primary_person, tables.units)
    )
    assert Q.licensed_hit_and_run_units(doubled.primary_person, doubled.units).first()["cnt"] == Q.licensed_hit_and_run_units(
        tables.primary_person, tables.units
    ).first()["cnt"]


def test_shuffled_rows_give_the_same_answers(spark, tmp_path):
    tables = read_crash_tables(spark, write_fixture(str(tmp_path)), fmt="csv")
    shuffled = CrashTables(*[df.orderBy(F.rand(3)).repartition(5) for _, df in tables.items()])
    assert sorted(map(tuple, summary(tables).collect()), key=str) == sorted(
        map(tuple, summary(shuffled).collect()), key=str
    )


def test_unlisted_damage_label_is_severe(spark):
    units = spark.createDataFrame(
        [("9", "VAN", "KIA", "RED", "N", "PROOF OF LIABILITY INSURANCE", "DAMAGED 7 HIGHEST", None)],
        string_schema(EXTRACT_COLUMNS["units"][:8]),
    )
    damages = spark.createDataFrame([("9", "NONE")], string_schema(EXTRACT_COLUMNS["damages"]))
    assert A.severe_insured_property_none(units, damages).first()["cnt"] == 1


def test_tie_at_the_colour_cut_keeps_the_first_colour(spark):
    from roadstats.operators.ranking import top_values

    colours = [f"C{i:02d}" for i in range(12)]
    rows = [(str(i), "VAN", "KIA", c, "N", "NA", "NA", "NA") for i, c in enumerate(colours)]
    units = spark.createDataFrame(rows, string_schema(EXTRACT_COLUMNS["units"][:8]))
    kept = sorted(r[0] for r in top_values(units, "VEH_COLOR_ID", 10, exclude=("NA",)).collect())
    assert kept == colours[:10]


def test_null_takes_a_state_slot_but_matches_nothing(spark):
    from roadstats.operators.ranking import keep_top_values_null_slot

    cols = EXTRACT_COLUMNS["primary_person"][:11]
    states = [None, None, None, "A", "A", "B"]
    rows = [(str(i), "DRIVER", "MALE", "W", "K", "N", "N", "0", "N", s, "1") for i, s in enumerate(states)]
    persons = spark.createDataFrame(rows, string_schema(cols))
    kept = [r["DRVR_LIC_STATE_ID"] for r in keep_top_values_null_slot(persons, "DRVR_LIC_STATE_ID", 2).collect()]
    assert kept == ["A", "A"]


def test_estimates_on_empty_tables(spark):
    from roadstats.plans.estimates import approx_distinct_crashes

    rows = {r["table_name"]: r["est_crashes"] for r in approx_distinct_crashes(empty_tables(spark)).collect()}
    assert rows == {name: 0.0 for name in TABLE_NAMES}


def test_weighted_speeding_keeps_na_and_null_makes(spark):
    cols = EXTRACT_COLUMNS["primary_person"][:11]
    persons = spark.createDataFrame(
        [("7", "DRIVER", "MALE", "W", "K", "N", "N", "0", "DRIVER LICENSE", "Texas", "1")], string_schema(cols)
    )
    units = spark.createDataFrame(
        [("7", "VAN", "NA", "RED", "N", "NA", "NA", "NA"), ("7", "VAN", None, "RED", "N", "NA", "NA", "NA"),
         ("7", "VAN", "KIA", "RED", "N", "NA", "NA", "NA")],
        string_schema(EXTRACT_COLUMNS["units"][:8]),
    )
    charges = spark.createDataFrame([("7", "SPEEDING", None)], string_schema(EXTRACT_COLUMNS["charges"]))
    rows = [tuple(r) for r in A.speeding_makes_weighted(persons, units, charges).collect()]
    assert rows == [(1, "KIA", 1), (2, "NA", 1), (3, None, 1)]
