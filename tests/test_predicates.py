"""The shared row conditions on tricky texts (all values made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from roadstats.functions import predicates as P
from roadstats.functions.texts import integer_text


@pytest.mark.parametrize(
    "text,value",
    [("3", 3), (" 3 ", 3), ("+3", 3), ("-4", -4), ("003", 3), ("3.0", None), ("2.5", None), ("NA", None),
     ("", None), (None, None), ("0x3", None), ("3 4", None), ("\t7", None), ("7\n", None), ("99999999999999999999", None)],
)
def test_integer_text(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(integer_text("t").alias("v")).first()["v"] == value


@pytest.mark.parametrize(
    "one,two,severe",
    [
        ("DAMAGED 5", None, True),
        (None, "DAMAGED 6", True),
        ("DAMAGED 4", None, False),
        ("NA", "NO DAMAGE", False),
        ("INVALID VALUE", "DAMAGED 1 MINIMUM", False),
        ("DAMAGED 7 HIGHEST", "NA", True),
        ("damaged 5", None, True),
        (None, None, False),
    ],
)
def test_severe_damage(spark, one, two, severe):
    df = spark.createDataFrame([(one, two)], "VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string")
    assert bool(df.select(F.coalesce(P.is_severe(), F.lit(False)).alias("s")).first()["s"]) == severe


@pytest.mark.parametrize(
    "licence,licensed",
    [("DRIVER LICENSE", True), ("COMMERCIAL DRIVER LIC.", True), ("COMMERCIAL DRIVER LIC", False),
     ("DRIVER LICENSE ", False), ("driver license", False), ("UNLICENSED", False), (None, False)],
)
def test_licensed_is_exact(spark, licence, licensed):
    df = spark.createDataFrame([(licence,)], "DRVR_LIC_TYPE_ID string")
    assert bool(df.select(F.coalesce(P.is_licensed(), F.lit(False)).alias("l")).first()["l"]) == licensed


@pytest.mark.parametrize(
    "style,known",
    [("PICKUP", True), ("NA", False), ("UNKNOWN", False), ("NOT REPORTED", False),
     ("OTHER  (EXPLAIN IN NARRATIVE)", False), ("OTHER (EXPLAIN IN NARRATIVE)", True), (None, False)],
)
def test_known_style_needs_two_spaces(spark, style, known):
    df = spark.createDataFrame([(style,)], "VEH_BODY_STYL_ID string")
    assert bool(df.select(F.coalesce(P.is_known_style(), F.lit(False)).alias("k")).first()["k"]) == known


@pytest.mark.parametrize(
    "charge,speeding",
    [("SPEEDING", True), ("FAIL TO CONTROL SPEED", True), ("DEFECTIVE SPEEDOMETER", True),
     ("speeding", False), ("Speeding", False), (None, False)],
)
def test_speeding_is_case_sensitive(spark, charge, speeding):
    df = spark.createDataFrame([(charge,)], "CHARGE string")
    assert bool(df.select(F.coalesce(P.is_speeding(), F.lit(False)).alias("s")).first()["s"]) == speeding
