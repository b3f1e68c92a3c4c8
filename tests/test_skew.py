"""A crash holding a third of all person rows, plus NULLs, placeholders and case
variants: every query with reference SQL still agrees with DuckDB.

The tables are generated here from a fixed seed; all values are made up.
"""

import random

import pytest

from roadstats import runs
from roadstats.operators.joins import join_on_key
from roadstats.reference_sql import all_reference_sql
from roadstats.sources.tables import CRASHES_COLUMNS, EXTRACT_COLUMNS, string_schema

from .oracle import assert_same, duck

HOT = "100000001"
COLUMNS = {**EXTRACT_COLUMNS, "crashes": CRASHES_COLUMNS}

PERSON_VALUES = {
    "PRSN_TYPE_ID": ["DRIVER", "DRIVER", "PASSENGER/OCCUPANT", "DRIVER OF MOTORCYCLE TYPE VEHICLE", None],
    "PRSN_GNDR_ID": ["MALE", "MALE", "FEMALE", "UNKNOWN", "NA", "Male", " FEMALE", None],
    "PRSN_ETHNICITY_ID": ["WHITE", "HISPANIC", "BLACK", "NA", "OTHER", "UNKNOWN", None],
    "PRSN_INJRY_SEV_ID": ["NOT INJURED", "POSSIBLE INJURY", "KILLED", "KILLED", "UNKNOWN", "NA", None],
    "PRSN_AIRBAG_ID": ["NOT DEPLOYED", "NOT DEPLOYED", "DEPLOYED, FRONT", "NA", None],
    "PRSN_ALC_RSLT_ID": ["Positive", "Negative", "POSITIVE", "positive", "NA", None],
    "DEATH_CNT": ["0", "1", "3", " 4", "+5", "NA", "2.5", None],
    "DRVR_LIC_TYPE_ID": ["DRIVER LICENSE", "COMMERCIAL DRIVER LIC.", "COMMERCIAL DRIVER LIC", "DRIVER LICENSE ", "UNLICENSED", "NA", None],
    "DRVR_LIC_STATE_ID": ["Texas", "Texas", "Ohio", "TEXAS", "Texas ", "NA", "Unknown", None] + [f"State{i}" for i in range(30)],
    "DRVR_ZIP": ["78521", "00501", "NULL", "7852", "78521-0042", None] + [f"{70000 + i}" for i in range(20)],
    "PRSN_AGE": ["30", "NA", None],
    "PRSN_REST_ID": ["SHOULDER & LAP BELT", "NONE", "NA", None],
}
UNIT_VALUES = {
    "VEH_BODY_STYL_ID": ["MOTORCYCLE", "POLICE MOTORCYCLE", "PICKUP", "VAN", "NA", "UNKNOWN", "NOT REPORTED",
                         "OTHER  (EXPLAIN IN NARRATIVE)", "OTHER (EXPLAIN IN NARRATIVE)", None],
    "VEH_MAKE_ID": ["FORD", "CHEVROLET", "TOYOTA", "HONDA", "DODGE", "NISSAN", "KIA", "NA", "UNKNOWN", "Ford", "TOYOTA ", None],
    "VEH_COLOR_ID": [f"C{i:02d}" for i in range(14)] + ["98", "99", "NA", None],
    "VEH_HNR_FL": ["Y", "N", "N", "y", None],
    "FIN_RESP_TYPE_ID": ["PROOF OF LIABILITY INSURANCE", "LIABILITY INSURANCE POLICY", "SURETY BOND", "NA", None],
    "VEH_DMAG_SCL_1_ID": ["NA", "NO DAMAGE", "DAMAGED 2", "DAMAGED 4", "DAMAGED 5", "DAMAGED 7 HIGHEST", "INVALID VALUE", None],
    "VEH_DMAG_SCL_2_ID": ["NA", "DAMAGED 6", "NO DAMAGE", None],
    "VEH_MOD_YEAR": ["2010", "NA", None],
}
CHARGE_VALUES = {
    "CHARGE": ["SPEEDING", "FAIL TO CONTROL SPEED", "DEFECTIVE SPEEDOMETER", "speeding", "NO LICENSE", " SPEEDING ", None],
    "CITATION_NBR": ["C123456789", None],
}
DAMAGE_VALUES = {"DAMAGED_PROPERTY": ["NONE", "NONE", "None", "NONE ", "FENCE", None]}
RECORD_VALUES = {
    "CRASH_DATE": ["01/31/2019", "02/01/2019", "02/29/2020", "02/30/2020", "NA", None],
    "CRASH_TIME": ["0:10", "00:40", "23:50", "12:00", "99:99", None],
    "CNTY_ID": ["PEÑASCO, DISTRICT 1", "UNKNOWN", None],
    "LATITUDE": ["31.00000", "31.00500", "0.00000", None],
    "LONGITUDE": ["-99.00000", "-99.00100", "0.00000"],
    "CRASH_SPEED_LIMIT": ["30", "-1", "NA", None],
    "WTHR_COND_ID": ["CLEAR", "RAIN", "NA", None],
}


def make_rows(rng, table, values, crash_ids):
    columns = COLUMNS[table]
    rows = []
    for crash in crash_ids:
        rows.append(tuple(crash if c == "CRASH_ID" else rng.choice(values[c]) for c in columns))
    rows += rows[: len(rows) // 50]
    return rows


@pytest.fixture(scope="module")
def skewed_folder(spark, tmp_path_factory):
    rng = random.Random(20270109)
    crashes = [str(100000002 + i * 7) for i in range(600)]
    folder = str(tmp_path_factory.mktemp("skewed"))
    person_ids = [HOT] * 1500 + [rng.choice(crashes) for _ in range(3000)] + [None] * 20
    unit_ids = [HOT] * 6 + [rng.choice(crashes) for _ in range(1500)] + [None] * 10
    charge_ids = [HOT] * 2 + [rng.choice(crashes) for _ in range(500)] + ["999999999"] * 3
    damage_ids = [HOT] + [rng.choice(crashes) for _ in range(200)] + ["888888888"]
    specs = {
        "primary_person": (PERSON_VALUES, person_ids),
        "units": (UNIT_VALUES, unit_ids),
        "charges": (CHARGE_VALUES, charge_ids),
        "damages": (DAMAGE_VALUES, damage_ids),
        "crashes": (RECORD_VALUES, [HOT, HOT, None, *crashes, *crashes[:60]]),
    }
    for table, (values, ids) in specs.items():
        rows = make_rows(rng, table, values, ids)
        spark.createDataFrame(rows, string_schema(COLUMNS[table])).repartition(3).write.parquet(
            f"{folder}/{table}.parquet"
        )
    return folder


CHECKED = sorted(name for name in all_reference_sql() if hasattr(runs, name) and "report" not in name)


@pytest.mark.parametrize("name", CHECKED)
def test_hot_crash_matches_reference_sql(spark, skewed_folder, name):
    assert_same(getattr(runs, name)(spark, skewed_folder), duck(skewed_folder), all_reference_sql()[name])


def test_salted_join_on_the_hot_crash(spark, skewed_folder):
    persons = spark.read.parquet(f"{skewed_folder}/primary_person.parquet")
    units = spark.read.parquet(f"{skewed_folder}/units.parquet")
    split = join_on_key(persons, units, rows_per_part=200)
    plain = persons.join(units, "CRASH_ID")
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
