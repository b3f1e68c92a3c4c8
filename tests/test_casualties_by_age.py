from roadstats.plans.breakdowns import casualties_by_age


def test_age_bands_keep_odd_ages_apart(spark):
    ages = ["0", "9", " 10 ", "019", "120", "121", "-1", "3.5", "NA", None, "99999999999", "12\n"]
    rows = [(age, "DRIVER", "KILLED" if age == "9" else None) for age in ages] + [("9", None, "KILLED")]
    found = casualties_by_age(spark.createDataFrame(rows, "PRSN_AGE string, PRSN_TYPE_ID string, PRSN_INJRY_SEV_ID string"))
    expected = {(0, "DRIVER", 2, 1), (10, "DRIVER", 2, 0), (120, "DRIVER", 1, 0), (None, "DRIVER", 7, 0), (0, None, 1, 1)}
    assert set(map(tuple, found.collect())) == expected
