"""Restraints, the public table, forecasts and patterns, against answers worked out by hand or by trying every set (all rows made up)."""

import random
from collections import Counter
from itertools import combinations

import pytest

from roadstats import runs
from roadstats.plans.forecast import crash_forecast
from roadstats.plans.patterns import fatal_crash_patterns
from roadstats.plans.people import crash_public_release, restraint_effectiveness
from roadstats.sources.tables import EXTRACT_COLUMNS, string_schema

from .oracle import duck
from .test_crash_records import crash_rows, person_rows, record


def people(crash, restraint, injury, n=1):
    """``n`` persons who differ in their age only."""
    return [{"CRASH_ID": crash, "PRSN_REST_ID": restraint, "PRSN_INJRY_SEV_ID": injury, "PRSN_AGE": str(20 + i)} for i in range(n)]


def table(spark, name, rows):
    columns = EXTRACT_COLUMNS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], string_schema(columns))


def test_restraints_are_compared_within_crashes(spark):
    rows = [
        *people("1", "BELT", "KILLED"), *people("1", "BELT", "NOT INJURED", 3), *people("1", "NONE", "KILLED", 2), *people("1", "NONE", "NOT INJURED", 2),
        *people("2", "BELT", "NOT INJURED", 2), *people("2", "NONE", "KILLED", 2),
        *people("3", "BELT", "KILLED", 9), *people("4", "HELMET", "KILLED"), *people("4", "NONE", "NOT INJURED"),
        *people("4", "HELMET", "UNKNOWN", 5), *people("4", "UNKNOWN", "KILLED"), *people("4", None, "KILLED"), *people(None, "BELT", "KILLED"), *people(None, "NONE", "KILLED"),
    ]
    found = {r.PRSN_REST_ID: tuple(r)[1:] for r in restraint_effectiveness(person_rows(spark, *rows, *rows[:4])).collect()}
    assert found == {"BELT": (2, 6, pytest.approx((1 * 2 / 8) / (3 * 2 / 8 + 2 * 2 / 4))), "HELMET": (1, 1, None)}
    assert restraint_effectiveness(person_rows(spark)).collect() == []


@pytest.mark.parametrize("few,left", [(5, set()), (6, {(3, 30, "MALE", None, None, 10, 0)})])
def test_public_table_coarsens_and_withholds(spark, few, left):
    def person(n, zip_code, age="34", **more):
        return {"CRASH_ID": str(n), "DRVR_ZIP": zip_code, "PRSN_AGE": age, "PRSN_GNDR_ID": "MALE", **more}

    rows = [person(n, "78501") for n in range(10)]
    rows += [person(n, "78502") for n in range(6)] + [person(n, "78503", " 39 ", PRSN_INJRY_SEV_ID="KILLED") for n in range(4)]
    rows += [person(n, "NULL" if n % 2 else None) for n in range(4)] + [person(n, "1") for n in range(few)]
    rows += [person(n, "78501", "121") for n in range(9)] + [person(1, "78501", "121")] * 5
    found = set(map(tuple, crash_public_release(person_rows(spark, *rows)).collect()))
    assert found == {(1, 30, "MALE", None, "78501", 10, 0), (2, 30, "MALE", None, "785", 10, 4)} | left
    assert crash_public_release(person_rows(spark)).collect() == []


def test_forecast_of_steady_and_seasonal_counties(spark):
    rows, crash = [], 0
    for year in (2019, 2020, 2021):
        for month in range(1, 13):
            for county, n in (("A", 6), (None, 12 if month == 7 else 3)):
                for _ in range(n):
                    crash += 1
                    rows.append(record(f"{crash}", f"{month:02}/15/{year}", CNTY_ID=county))
    rows += [record("n", "05/01/2021", CNTY_ID="NEW"), record("1", "01/15/2019", CNTY_ID="A"), record("x", "NA", CNTY_ID="B")]
    found = {(r.CNTY_ID, str(r.month)): (r.expected, r.actual) for r in crash_forecast(crash_rows(spark, *rows)).collect()}
    assert len(found) == 12 * 2 + 12 * 3
    assert found["A", "2021-03-01"] == (pytest.approx(6, rel=0.15), 6) and found["A", "2022-03-01"] == (pytest.approx(6, rel=0.15), None)
    assert found[None, "2021-07-01"][0] > 1.5 * found[None, "2021-06-01"][0] and found[None, "2021-07-01"][1] == 12
    assert 0 < found["NEW", "2022-05-01"][0] < 1


def test_forecast_of_one_year_none_and_a_placeholder_year(spark):
    one = crash_forecast(crash_rows(spark, record("1", "03/01/2020", CNTY_ID="A"), record("2", "04/01/2020", CNTY_ID="A"))).collect()
    assert len(one) == 12 and all(r.month.year == 2021 and r.expected == pytest.approx(1) and r.actual is None for r in one)
    assert crash_forecast(crash_rows(spark)).collect() == []
    far = crash_forecast(crash_rows(spark, record("1", "03/01/2020", CNTY_ID="A"), record("2", "12/31/9999", CNTY_ID="B")))
    assert far.where("expected >= 0").count() == 12 + 24


def test_forecast_beats_the_year_before(spark, sf001):
    found = runs.crash_forecast(spark, sf001).where("actual is not null").collect()
    day = "try_strptime(CRASH_DATE, '%m/%d/%Y')"
    counts = duck(sf001).execute(f"SELECT CNTY_ID, year({day}), month({day}), count(DISTINCT CRASH_ID) FROM crashes GROUP BY ALL").fetchall()
    known = {row[:3]: row[3] for row in counts}
    before = [known.get((r.CNTY_ID, r.month.year - 1, r.month.month), 0) for r in found]
    assert sum(abs(r.expected - r.actual) for r in found) < 0.9 * sum(abs(b - r.actual) for b, r in zip(before, found))


def patterns_by_trying_all(held, fatal):
    """{pattern: (fatal crashes, crashes)} from {crash: conditions}."""
    least, counts = max(5, -(-len(fatal) // 20)), (Counter(), Counter())
    for crash, conditions in held.items():
        for size in range(1, len(conditions) + 1):
            for pattern in combinations(sorted(conditions), size):
                counts[0][pattern] += crash in fatal
                counts[1][pattern] += 1
    return {" | ".join(p): (n, counts[1][p]) for p, n in counts[0].items() if n >= least}


@pytest.mark.parametrize("n,share", [(400, 0.35), (60, 0.2), (30, 0.0)])
def test_patterns_match_every_set_tried(spark, n, share):
    rng = random.Random(n)
    crashes, persons, units, charges = [], [], [], []
    for crash in map(str, range(n)):
        crashes += [record(crash, WTHR_COND_ID=rng.choice(["RAIN", "CLEAR", "NA"]), CRASH_SPEED_LIMIT=rng.choice(["30", "70", None]))] * rng.choice([1, 2])
        persons += [{"CRASH_ID": crash, "PRSN_TYPE_ID": rng.choice(["DRIVER", "PEDESTRIAN"]), "PRSN_REST_ID": rng.choice(["NONE", "UNKNOWN", "BELT"])} for _ in range(2)]
        units.append({"CRASH_ID": crash, "VEH_BODY_STYL_ID": rng.choice(["VAN", "BUS | COACH", "N/A"])})
        charges.append({"CRASH_ID": crash, "CHARGE": rng.choice(["SPEEDING", f"RARE {crash}", " NA"])})
        if rng.random() < share:
            persons.append({"CRASH_ID": crash, "PRSN_INJRY_SEV_ID": "KILLED"})
    fatal = {r["CRASH_ID"] for r in persons if r.get("PRSN_INJRY_SEV_ID") == "KILLED"}
    held = {crash: set() for crash in map(str, range(n))}
    for r in crashes + persons + units + charges:
        for c in ("WTHR_COND_ID", "CRASH_SPEED_LIMIT", "PRSN_TYPE_ID", "PRSN_REST_ID", "VEH_BODY_STYL_ID", "CHARGE"):
            if r.get(c) not in (None, "NA", "NULL", "UNKNOWN", "N/A"):
                held[r["CRASH_ID"]].add(f"{c}={r[c]}")
    stray = [{"CRASH_ID": c, "PRSN_TYPE_ID": "DRIVER", "PRSN_INJRY_SEV_ID": "KILLED"} for c in ("other", None)]
    tables = crash_rows(spark, *crashes, record(None, WTHR_COND_ID="RAIN")), person_rows(spark, *persons, *stray), table(spark, "units", units), table(spark, "charges", charges)
    found = {r.conditions: r for r in fatal_crash_patterns(*tables).collect()}
    expected = patterns_by_trying_all(held, fatal)
    assert {p: (r.fatal_crashes, r.crashes) for p, r in found.items()} == expected
    for r in found.values():
        assert r.lift == pytest.approx((r.fatal_crashes / r.crashes) / (len(fatal) / n))


def test_patterns_of_empty_tables(spark):
    assert fatal_crash_patterns(crash_rows(spark), person_rows(spark), table(spark, "units", []), table(spark, "charges", [])).collect() == []
