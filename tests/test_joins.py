"""The crash-id join with hot-key splitting returns exactly the plain join's rows."""

from pyspark.sql import functions as F

from roadstats.operators.joins import hot_keys, join_on_key


def test_hot_keys_are_split_without_changing_the_result(spark):
    left_rows = [("H", f"p{i % 7}") for i in range(300)] + [("A", "x"), ("B", "y"), (None, "z"), ("H", "p0")]
    right_rows = [("H", "u1"), ("H", "u2"), ("A", "u3"), ("C", "u4"), (None, "u5"), ("H", "u1")]
    left = spark.createDataFrame(left_rows, "CRASH_ID string, who string")
    right = spark.createDataFrame(right_rows, "CRASH_ID string, what string")
    split = join_on_key(left, right, rows_per_part=40)
    plain = left.join(right, "CRASH_ID")
    assert split.columns == ["CRASH_ID", "who", "what"]
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
    assert split.filter(F.col("CRASH_ID") == "H").count() == 301 * 3


def test_no_hot_keys_is_a_plain_join(spark):
    left = spark.createDataFrame([("1", "a"), ("2", "b")], "CRASH_ID string, x string")
    right = spark.createDataFrame([("1", "c"), ("1", "d")], "CRASH_ID string, y string")
    assert sorted(map(tuple, join_on_key(left, right).collect())) == [("1", "a", "c"), ("1", "a", "d")]


def test_keys_with_many_rows_on_the_right_are_split(spark):
    left = spark.createDataFrame([("H", "a"), ("H", "b"), ("A", "c")], "CRASH_ID string, x string")
    right = spark.createDataFrame([("H", "same")] * 200 + [("A", "d")], "CRASH_ID string, y string")
    parts = {row.CRASH_ID: (row._left_parts, row._right_parts) for row in hot_keys(left, right, "CRASH_ID", 50).collect()}
    assert parts == {"H": (1, 4)}
    found = {tuple(row) for row in join_on_key(left, right, rows_per_part=50).groupBy("CRASH_ID", "x", "y").count().collect()}
    assert found == {("H", "a", "same", 200), ("H", "b", "same", 200), ("A", "c", "d", 1)}


def test_every_hot_key_is_split(spark):
    keys = spark.range(1500).select(F.col("id").cast("string").alias("CRASH_ID"))
    left = keys.withColumn("x", F.explode(F.sequence(F.lit(1), F.lit(3))))
    right = keys.withColumn("y", F.explode(F.sequence(F.lit(1), F.lit(4))))
    hot = hot_keys(left, right, "CRASH_ID", 2)
    assert hot.filter("_left_parts = 2 and _right_parts = 2").count() == 1500
    found = join_on_key(left, right, rows_per_part=2)
    assert found.count() == found.distinct().count() == 1500 * 12
