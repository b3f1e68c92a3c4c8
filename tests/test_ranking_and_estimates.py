"""Full ranking against a brute-force ranking, and estimates against exact counts."""

import os

from pyspark.sql import functions as F

from roadstats import runs
from roadstats.operators.ranking import rank_all


def brute_force_ranks(pairs):
    ordered = sorted(pairs, key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    return [(i + 1, k, c) for i, (k, c) in enumerate(ordered)]


def test_rank_all_matches_brute_force_with_ties_and_null(spark):
    pairs = [(f"K{i % 37:02d}" if i % 41 else None, (i * 7) % 13) for i in range(500)]
    counts = spark.createDataFrame(pairs, "k string, n int").groupBy("k").agg(F.sum("n").alias("cnt")).repartition(7)
    expected = brute_force_ranks([(r["k"], r["cnt"]) for r in counts.collect()])
    got = sorted(tuple(r) for r in rank_all(counts, "k").collect())
    assert got == expected


def test_rank_all_on_units(spark, sf001):
    got = runs.sort_by_count(spark, sf001).collect()
    ranks = sorted(r["rnk"] for r in got)
    assert ranks == list(range(1, len(got) + 1))


def test_estimated_distinct_crashes_within_five_percent(spark, sf001):
    est = {r["table_name"]: r["est_crashes"] for r in runs.approx_distinct_crashes(spark, sf001).collect()}
    for name in ("primary_person", "units", "charges", "damages"):
        exact = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).select("CRASH_ID").dropna().distinct().count()
        assert abs(est[name] - exact) <= 0.05 * exact, name


def test_estimated_alcohol_zips_within_five_percent(spark, sf001):
    est = {r["DRVR_ZIP"]: r["est_crashes"] for r in runs.approx_alcohol_zips_by_crashes(spark, sf001).collect()}
    persons = spark.read.parquet(os.path.join(sf001, "primary_person.parquet"))
    exact = {
        r["DRVR_ZIP"]: r["n"]
        for r in persons.filter(
            F.col("CRASH_ID").isNotNull() & (F.col("PRSN_ALC_RSLT_ID") == "Positive") & (F.col("DRVR_ZIP") != "NULL")
        )
        .groupBy("DRVR_ZIP")
        .agg(F.countDistinct("CRASH_ID").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[z] - exact[z]) <= 0.05 * exact[z] for z in exact)


def test_estimated_top_makes(spark, sf001):
    est = {r["VEH_MAKE_ID"]: r["est_cnt"] for r in runs.approx_top_makes(spark, sf001).collect()}
    units = spark.read.parquet(os.path.join(sf001, "units.parquet"))
    exact = sorted(
        ((r["VEH_MAKE_ID"], r["count"]) for r in units.filter(F.col("VEH_MAKE_ID") != "NA").groupBy("VEH_MAKE_ID").count().collect()),
        key=lambda kv: -kv[1],
    )
    assert len(est) == min(10, len(exact))
    tenth = exact[min(9, len(exact) - 1)][1]
    eleventh = exact[10][1] if len(exact) > 10 else 0
    counts = dict(exact)
    for make, n in counts.items():
        if n > eleventh * 1.02:
            assert make in est
    for make, value in est.items():
        assert abs(value - counts[make]) <= 0.02 * counts[make]
        assert counts[make] >= tenth * 0.98


def test_required_columns_check(spark, sf001):
    rows = runs.required_columns_check(spark, sf001).collect()
    assert len(rows) == 23 and all(r["present"] for r in rows)
