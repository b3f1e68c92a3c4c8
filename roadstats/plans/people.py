"""Answers about the people in crashes: what restraints save, and whom a public table may show.

Both take each distinct person row as one person, so exact copies change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.predicates import count_if
from roadstats.functions.texts import integer_text, row_digest

#: Persons who must share a description before it may be published.
LEAST_PERSONS = 10
#: Texts that say nothing about a restraint or an injury.
NOT_RECORDED = ("NA", "UNKNOWN")


def restraint_effectiveness(persons: DataFrame) -> DataFrame:
    """Odds of being killed with each restraint against those without any, among people of the same crash.

    Crashes are the strata of a Mantel-Haenszel odds ratio: each adds its own comparison, so that how hard it
    was cancels out. Only crashes with persons of both kinds count. Below 1, the restraint protects. The ratio
    is NULL if nobody without a restraint was killed in a crash that somebody with it survived.
    """
    known = [F.col(c).isNotNull() & ~F.col(c).isin(*NOT_RECORDED) for c in ("PRSN_REST_ID", "PRSN_INJRY_SEV_ID")]
    counts = (
        persons.where(F.col("CRASH_ID").isNotNull() & known[0] & known[1])
        .select("CRASH_ID", "PRSN_REST_ID", "PRSN_INJRY_SEV_ID", row_digest(persons.columns).alias("row"))
        .distinct()
        .groupBy("CRASH_ID", "PRSN_REST_ID")
        .agg(count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed"), count_if(F.col("PRSN_INJRY_SEV_ID") != "KILLED").alias("alive"))
    )
    crash, free = Window.partitionBy("CRASH_ID"), F.col("PRSN_REST_ID") == "NONE"
    both = (
        counts.withColumn("free_killed", F.sum(F.when(free, F.col("killed"))).over(crash))
        .withColumn("free_alive", F.sum(F.when(free, F.col("alive"))).over(crash))
        .where(~free & F.col("free_killed").isNotNull())
        .withColumn("n", F.col("killed") + F.col("alive") + F.col("free_killed") + F.col("free_alive"))
    )
    saved = F.sum(F.col("alive") * F.col("free_killed") / F.col("n"))
    return both.groupBy("PRSN_REST_ID").agg(
        F.count("*").alias("crashes"),
        F.sum(F.col("killed") + F.col("alive")).alias("persons"),
        F.try_divide(F.sum(F.col("killed") * F.col("free_alive") / F.col("n")), saved).alias("odds_ratio"),
    )


def crash_public_release(persons: DataFrame, least: int = LEAST_PERSONS) -> DataFrame:
    """Persons and killed persons per age band, gender, ethnicity and ZIP that at least ``least`` persons share.

    Whoever is too few with the whole ZIP (level 1) is described by its first three characters (level 2), then
    without it (level 3), together with the others left over. Who is still too few is withheld.
    """
    age = F.when(F.col("PRSN_AGE").rlike(r"\A *[0-9]+ *\z"), integer_text("PRSN_AGE"))
    who = ["age_from", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID"]
    described = (
        persons.distinct()
        .withColumn("age_from", F.when(age <= 120, age - age % 10).cast("int"))
        .groupBy(*who, F.nullif("DRVR_ZIP", F.lit("NULL")).alias("whole"))
        .agg(F.count("*").alias("persons"), count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed"))
        .withColumn("start", F.substring("whole", 1, 3))
    )
    small = F.when(F.col("persons") < least, F.col("persons"))
    by_start = described.withColumn("left", F.sum(small).over(Window.partitionBy(*who, "start")))
    level = F.when(F.col("persons") >= least, 1).when(F.col("left") >= least, 2).otherwise(3)
    zip_shown = F.when(F.col("level") == 1, F.col("whole")).when(F.col("level") == 2, F.col("start"))
    return (
        by_start.withColumn("level", level)
        .groupBy("level", *who, zip_shown.alias("DRVR_ZIP"))
        .agg(F.sum("persons").alias("persons"), F.sum("killed").alias("killed"))
        .where(F.col("persons") >= least)
    )
