"""Jobs over the crash records, against answers worked out by hand or by comparing every pair (all rows made up)."""

import datetime
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from roadstats.config import JobConfig
from roadstats.functions.places import blocks_around, point
from roadstats.functions.texts import minute_of_day, real_day
from roadstats.plans import periods
from roadstats.plans.hotspots import crash_hotspots
from roadstats.plans.risk import crash_fatality_risk
from roadstats.plans.secondary import REACHES, earlier_crashes, recorded_scenes, secondary_crashes, single_scenes
from roadstats.sources.store import crash_store_build, crash_years, with_year
from roadstats.sources.tables import CRASHES_COLUMNS, EXTRACT_COLUMNS, string_schema

RADIUS = 6371008.8


def crash_rows(spark, *rows):
    """Crash records from dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in CRASHES_COLUMNS) for r in rows], string_schema(CRASHES_COLUMNS))


def person_rows(spark, *rows):
    columns = EXTRACT_COLUMNS["primary_person"]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], string_schema(columns))


def killed(spark, *ids):
    return person_rows(spark, *[{"CRASH_ID": i, "PRSN_INJRY_SEV_ID": "KILLED"} for i in ids])


def record(crash, day="01/01/2020", time="12:00", lat=None, lon=None, **more):
    return {"CRASH_ID": crash, "CRASH_DATE": day, "CRASH_TIME": time, "LATITUDE": lat, "LONGITUDE": lon, **more}


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(float(x)) for x in p] for p in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * RADIUS * math.asin(math.sqrt(min(half, 1.0)))


@pytest.mark.parametrize(
    "text,day",
    [("02/29/2020", datetime.date(2020, 2, 29)), ("02/29/2019", None), ("2/9/2020", None), ("02/09/2020\n", None),
     (" 02/09/2020", None), ("13/01/2020", None), ("NA", None), ("", None), (None, None)],
)
def test_real_day(spark, text, day):
    assert spark.createDataFrame([(text,)], "t string").select(real_day("t")).first()[0] == day


@pytest.mark.parametrize(
    "text,minute",
    [("0:00", 0), ("7:05", 425), ("07:05", 425), ("23:59", 1439), ("24:00", None), ("99:99", None), ("7:5", None),
     ("007:05", None), ("7:05 ", None), ("7:05\n", None), ("NA", None), (None, None)],
)
def test_minute_of_day(spark, text, minute):
    assert spark.createDataFrame([(text,)], "t string").select(minute_of_day("t")).first()[0] == minute


# --- hot spots -------------------------------------------------------------------------


def spots_by_pairs(places, times_mean=5, reach=200):
    """{first id: sorted ids} of the hot spots of {id: position}, by comparing all pairs."""
    enough = times_mean * len(places) / len(set(places.values()))
    near = {i: [j for j in places if metres(places[i], places[j]) <= reach] for i in places}
    dense = {i for i in places if len(near[i]) >= enough}
    spots, left = {}, set(dense)
    while left:
        spot, queue = set(), [min(left)]
        while queue:
            i = queue.pop()
            if i not in spot:
                spot.add(i)
                queue += [j for j in near[i] if j in dense]
        spots[min(spot)] = sorted(spot)
        left -= spot
    return spots


def check_spots(spark, places):
    rows = [record(i, lat=f"{lat:.9f}", lon=f"{lon:.9f}") for i, (lat, lon) in places.items()]
    fatal = list(places)[::3]
    found = {r.spot_id: r for r in crash_hotspots(crash_rows(spark, *rows, *rows[:5]), killed(spark, *fatal)).collect()}
    expected = spots_by_pairs(places)
    assert {i: r.crashes for i, r in found.items()} == {i: len(ids) for i, ids in expected.items()}
    for i, ids in expected.items():
        assert found[i].fatal_crashes == len(set(ids) & set(fatal))
        assert found[i].latitude == pytest.approx(sum(places[j][0] for j in ids) / len(ids))
    return expected


def test_hot_spots_with_a_crowded_place_chains_and_stray_crashes(spark):
    rng = random.Random(3)
    places = {f"{n}": (round(31 + rng.random() * 0.0012, 5), round(-99 + rng.random() * 0.0012, 5)) for n in range(500)}
    for step in range(12):  # a road with a pile of crashes every 150 m
        places |= {f"r{step}-{n}": (round(32 + step * 0.00135, 5), -98.0) for n in range(20)}
    places |= {f"s{n}": (33 + n * 0.1, -97.0) for n in range(60)}
    assert len(check_spots(spark, places)) == 2


@pytest.mark.parametrize("gap,spots", [(199.0, 1), (201.0, 2)])
def test_two_crowded_places_link_only_within_reach(spark, gap, spots):
    """Each holds too many positions to compare them all; only their facing edges matter."""
    rng = random.Random(5)
    degree = math.degrees(1 / RADIUS)
    west = {f"a{n}": (rng.random() * 50 * degree + 1e-7, -rng.random() * 60 * degree) for n in range(150)}
    east = {f"b{n}": (rng.random() * 50 * degree + 1e-7, (gap + rng.random() * 60) * degree) for n in range(150)}
    edge = {"a-edge": (25 * degree, 0.0), "b-edge": (25 * degree, gap * degree)}
    lone = {f"c{n}": (10.0 + n, 10.0) for n in range(5)}
    places = {i: (float(f"{lat:.9f}"), float(f"{lon:.9f}")) for i, (lat, lon) in (west | east | edge | lone).items()}
    assert len(check_spots(spark, places)) == spots


def test_hot_spots_cross_the_date_line_and_the_pole(spark):
    places = {f"d{n}": (10.0, 179.9999 if n % 2 else -179.9999) for n in range(20)}
    places |= {f"p{n}": (89.9999, float(n * 18 - 170)) for n in range(19)}
    places |= {f"s{n}": (-30.0 - n, 20.0) for n in range(20)}
    assert set(check_spots(spark, places)) == {"d0", "p0"}


def test_hot_spots_need_one_valid_position(spark):
    pile = [record(f"{n}", lat="31.5", lon="-99.5") for n in range(9)]
    odd = [
        record("8", lat="31.50001", lon="-99.5"), record("90", lat="0.0", lon="-0.00"), record("91", lat="31.5"), record("92", lat=" 31.5", lon="-99.5"),
        record("93", lat="95", lon="-99.5"), record(None, lat="31.5", lon="-99.5"), record("7", lat="+31.500", lon="-99.50"), record("7", lat="NA", lon="NA"),
    ]
    lone = [record(f"l{n}", lat=f"{n + 40}", lon="5") for n in range(12)]
    found = crash_hotspots(crash_rows(spark, *pile, *odd, *lone), killed(spark, "3", "3", "8", "x")).collect()
    assert [(r.spot_id, r.crashes, r.fatal_crashes, r.latitude, r.longitude) for r in found] == [("0", 8, 1, 31.5, -99.5)]
    assert crash_hotspots(crash_rows(spark), killed(spark)).collect() == []


# --- secondary crashes -----------------------------------------------------------------


def test_secondary_crashes_by_hand(spark):
    here, near, far = {"lat": "31.0", "lon": "-99.0"}, {"lat": "31.008", "lon": "-99.0"}, {"lat": "31.02", "lon": "-99.0"}
    rows = [
        record("10", time="23:30", **here), record("9", time="23:30", **near), record("20", "01/02/2020", "0:10", **here),
        record("20", "01/02/2020", "00:10", **here), record("30", "01/02/2020", "0:30", **here), record("40", "01/02/2020", "1:31", **here),
        record("50", "01/02/2020", "0:11", **far), record("60", "01/02/2020", "0:12", **here), record("60", "01/02/2020", "0:13", **here),
        record("70", "01/02/2020", "0:14", lat="0", lon="0"), record(None, "01/02/2020", "0:29", **here), record("80", "01/02/2020", "0:30", **near),
    ]
    found = set(map(tuple, secondary_crashes(crash_rows(spark, *rows)).collect()))
    assert found == {("20", "10", 40), ("30", "20", 20), ("80", "20", 20)}


def test_scenes_are_sent_to_few_blocks(spark):
    places = spark.range(500).select(F.struct((F.rand(1) * 2 + 30).alias("latitude"), (F.rand(2) * 2 - 99).alias("longitude")).alias("place"))
    blocks = blocks_around("at", 1000.0, reaches=REACHES)
    assert places.withColumn("at", point("place")).agg(F.avg(F.size(blocks))).first()[0] < 4.5


def test_crashes_of_one_scene_are_gathered_once(spark):
    """Both sides of the search start from the same scenes, so Spark must find one shuffle for both."""
    scenes = single_scenes(recorded_scenes(crash_rows(spark, record("1"), record("2"))))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = earlier_crashes(scenes)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(re.findall(r"partial_min\(CRASH_ID", plan)) == 1


def test_secondary_crashes_in_a_crowded_place_match_all_pairs(spark):
    rng = random.Random(9)
    scenes = {f"{n}": (rng.randrange(300), (round(31 + rng.random() * 0.02, 5), round(-99 + rng.random() * 0.02, 5))) for n in range(400)}
    rows = [record(i, time=f"{m // 60}:{m % 60:02}", lat=str(p[0]), lon=str(p[1])) for i, (m, p) in scenes.items()]
    expected = set()
    for i, (m, p) in scenes.items():
        before = [(m - at, j) for j, (at, q) in scenes.items() if 1 <= m - at <= 60 and metres(p, q) <= 1000]
        if before:
            expected.add((i, min(before)[1], min(before)[0]))
    assert set(map(tuple, secondary_crashes(crash_rows(spark, *rows)).collect())) == expected


# --- by hour, month, county ------------------------------------------------------------


def test_severity_by_hour_by_hand(spark):
    rows = [record("1", time="7:05"), record("1", time="07:50"), record("1", time="9:00"), record("1", time="99:99"),
            record("2", time="NA"), record("2", time=None), record("3", time="7:00"), record(None, time="7:00")]
    persons = person_rows(
        spark,
        *[{"CRASH_ID": c, "PRSN_INJRY_SEV_ID": s} for c, s in [("1", "NOT INJURED"), ("1", "POSSIBLE INJURY"), ("2", "Killed"), ("4", "KILLED"), (None, "KILLED")]],
    )
    found = set(map(tuple, periods.crash_severity_by_hour(crash_rows(spark, *rows), persons).collect()))
    assert found == {(7, "POSSIBLE INJURY", 1), (9, "POSSIBLE INJURY", 1), (None, None, 1), (7, None, 1)}


def test_monthly_trend_fills_months_and_starts_with_nulls(spark):
    rows = [record("1", "01/31/2020", CNTY_ID="A"), record("1", "01/30/2020", CNTY_ID="A"), record("2", "01/05/2021", CNTY_ID="A"),
            record("3", "02/01/2021", CNTY_ID=None), record("3", "02/30/2021", CNTY_ID="B"), record("4", "12/31/2020", CNTY_ID="A")]
    found = {(r.CNTY_ID, str(r.month)): tuple(r)[2:] for r in periods.crash_monthly_trend(crash_rows(spark, *rows), killed(spark, "2", "3")).collect()}
    assert len(found) == 2 * 14 and {c for c, _ in found} == {"A", None}
    assert found["A", "2020-01-01"] == (1, 0, None, None)
    assert found["A", "2020-11-01"] == (0, 0, None, None)
    assert found["A", "2020-12-01"] == (1, 0, 2, None)
    assert found["A", "2021-01-01"] == (1, 1, 2, 0)
    assert found["A", "2021-02-01"] == (0, 0, 2, 0)
    assert found[None, "2021-02-01"] == (1, 1, 1, 1)
    assert periods.crash_monthly_trend(crash_rows(spark), killed(spark)).collect() == []


def test_cube_tells_null_values_from_subtotals(spark):
    rows = [record("1", CNTY_ID="A", WTHR_COND_ID="RAIN"), record("1", CNTY_ID="A", WTHR_COND_ID="FOG"), record("2", "NA", CNTY_ID=None, WTHR_COND_ID="RAIN")]
    cube = {tuple(r)[:6]: tuple(r)[6:] for r in periods.crash_cube(crash_rows(spark, *rows), killed(spark, "1")).collect()}
    assert cube[None, None, None, True, True, True] == (2, 1)
    assert cube["A", 2020, None, False, False, True] == (1, 1)
    assert cube[None, None, "RAIN", True, True, False] == (2, 1)
    assert cube[None, None, "RAIN", False, False, False] == (1, 0)
    assert len(cube) == 3 + 3 + 2 + 3 + 2 + 2 + 2 + 1


# --- risk ------------------------------------------------------------------------------


def made_up_years(spark, change=None):
    rng = random.Random(1)
    crashes, persons = [], []
    for n in range(3000):
        fatal, year = rng.random() < 0.1, 2018 + n % 3
        belt = "NONE" if rng.random() < (0.7 if fatal else 0.2) else "BELT"
        crashes.append(record(f"{n}", f"03/01/{year}", WTHR_COND_ID=rng.choice(["RAIN", None])))
        outcome = {"PRSN_INJRY_SEV_ID": "KILLED" if fatal else "NOT INJURED", "DEATH_CNT": str(int(fatal))}
        persons.append({"CRASH_ID": f"{n}", "PRSN_REST_ID": belt, **(change if change and year == 2020 else outcome)})
    units = spark.createDataFrame([], string_schema(EXTRACT_COLUMNS["units"]))
    return crash_rows(spark, *crashes), person_rows(spark, *persons), units


def test_risk_orders_crashes_and_meets_the_fatal_share_without_seeing_outcomes(spark):
    crashes, persons, units = made_up_years(spark)
    risk = {r.CRASH_ID: r.risk for r in crash_fatality_risk(crashes, persons, units).collect()}
    fatal = {r.CRASH_ID for r in persons.where("PRSN_INJRY_SEV_ID = 'KILLED'").collect()} & set(risk)
    assert len(risk) == 1000 and all(0 <= r <= 1 for r in risk.values())
    pairs = [(risk[i] > risk[j]) + (risk[i] == risk[j]) / 2 for i in fatal for j in risk if j not in fatal]
    assert sum(pairs) / len(pairs) >= 0.7
    assert 0.67 <= sum(risk.values()) / len(fatal) <= 1.5

    hidden = crash_fatality_risk(*made_up_years(spark, {"PRSN_INJRY_SEV_ID": "KILLED", "DEATH_CNT": "4"}))
    assert {r.CRASH_ID: r.risk for r in hidden.collect()} == pytest.approx(risk)


def test_risk_without_earlier_fatal_crashes(spark):
    units = spark.createDataFrame([], string_schema(EXTRACT_COLUMNS["units"]))
    rows = [record("1", "01/01/2019"), record("2"), record("2", "01/01/2021"), record("3", "NA"), record("4")]
    found = crash_fatality_risk(crash_rows(spark, *rows), killed(spark, "4"), units).collect()
    assert sorted(map(tuple, found)) == [("2", pytest.approx(1 / 3)), ("4", pytest.approx(1 / 3))]
    assert [tuple(r) for r in crash_fatality_risk(crash_rows(spark, rows[1]), killed(spark), units).collect()] == [("2", 0.5)]
    assert crash_fatality_risk(crash_rows(spark), killed(spark), units).collect() == []


# --- store -----------------------------------------------------------------------------


def test_store_keeps_sets_aside_and_replaces(spark, tmp_path):
    folder = str(tmp_path / "in")
    crashes = [record("1", "02/01/2020", lat=" 31.5 ", lon="x", CRASH_SPEED_LIMIT="-1"), record("1", "12/31/2019"), record("1", "NA"), record("2", "NA"), record(None)]
    persons = [{"CRASH_ID": "1", "PRSN_AGE": " 30 ", "DEATH_CNT": "NA"}] * 2 + [{"CRASH_ID": "01", "PRSN_AGE": "x"}, {"CRASH_ID": None, "PRSN_AGE": "7"}]
    crash_rows(spark, *crashes).write.parquet(f"{folder}/crashes.parquet")
    person_rows(spark, *persons).write.parquet(f"{folder}/primary_person.parquet")
    for name in ("units", "charges", "damages"):
        columns = EXTRACT_COLUMNS[name]
        spark.createDataFrame([("1",) + (None,) * (len(columns) - 1)], string_schema(columns)).write.parquet(f"{folder}/{name}.parquet")
    config = JobConfig.for_folder(folder, str(tmp_path / "out"))
    for _ in range(2):
        counts = {r.table_name: tuple(r)[1:] for r in crash_store_build(spark, config).collect()}
        assert counts == {"primary_person": (4, 2, 1, 1, 2), "crashes": (5, 3, 1, 1, 2), "units": (1, 1, 0, 0, 0), "charges": (1, 1, 0, 0, 0), "damages": (1, 1, 0, 0, 0)}
        stored = spark.read.parquet(f"{config.store}/tables/crashes")
        assert stored.count() == 3 and {r.crash_year for r in stored.collect()} == {2019}
        kinds = dict(stored.dtypes)
        assert (kinds["CRASH_DATE"], kinds["LATITUDE"], kinds["CRASH_SPEED_LIMIT"], kinds["CNTY_ID"]) == ("date", "double", "bigint", "string")
        assert stored.agg(F.max("LATITUDE"), F.min("CRASH_SPEED_LIMIT")).first() == (31.5, -1)
        aside = spark.read.parquet(f"{config.store}/set_aside/primary_person").select("CRASH_ID", "PRSN_AGE", "reason")
        assert set(map(tuple, aside.collect())) == {("01", "x", "no_crash_date"), (None, "7", "no_crash_id")}


def test_years_are_joined_without_sorting_rows(spark, tmp_path):
    crash_rows(spark, record("1", "02/01/2020"), record("2", "NA"), record("3", "02/01/2019")).write.parquet(str(tmp_path / "crashes"))
    years = crash_years(spark.read.parquet(str(tmp_path / "crashes")))
    persons = person_rows(spark, *[{"CRASH_ID": i} for i in ("1", "1", "2", None, "4", "3")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    joins = []
    try:
        for setting in (limit, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
            placed = with_year(persons, years)
            joins.append(re.findall(r"(\w+Join)\b", placed._jdf.queryExecution().executedPlan().toString()))
            found = sorted(((r.CRASH_ID, r.crash_year) for r in placed.collect()), key=str)
            assert found == [("1", 2020), ("1", 2020), ("2", None), ("3", 2019), ("4", None), (None, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert joins == [["BroadcastHashJoin"], ["ShuffledHashJoin"]]
