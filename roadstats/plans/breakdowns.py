"""Breakdowns of the crash tables by one or two recorded attributes.

Each is a single map-side-combined aggregation; shares are taken over the
aggregated groups (one window partition per severity over at most one row per
restraint value), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.predicates import count_if
from roadstats.functions.texts import integer_text
from roadstats.sources.tables import MissingColumnsError


def deaths_by_person_type(persons: DataFrame) -> DataFrame:
    """Per person type (NULL one group): person rows, rows of killed persons, and recorded deaths.

    ``deaths`` adds ``DEATH_CNT`` where its text is an integer; 0 if none.
    """
    return persons.groupBy("PRSN_TYPE_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("persons"),
        count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed"),
        F.coalesce(F.sum(integer_text("DEATH_CNT")), F.lit(0)).cast("bigint").alias("deaths"),
    )


def casualties_by_age(persons: DataFrame) -> DataFrame:
    """Person rows and rows of killed persons per ten-year age band and person type.

    ``age_from`` is the band's lowest age. Ages that are not whole numbers up to 120 are counted under NULL.
    """
    age = F.when(F.col("PRSN_AGE").rlike(r"\A *[0-9]+ *\z"), integer_text("PRSN_AGE"))
    return persons.groupBy(F.when(age <= 120, (age - age % 10)).cast("int").alias("age_from"), "PRSN_TYPE_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("persons"),
        count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed"),
    )


def hit_and_run_by_body_style(units: DataFrame) -> DataFrame:
    """Per body style (NULL one group): unit rows, hit-and-run unit rows and their share."""
    return (
        units.groupBy("VEH_BODY_STYL_ID")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("units"),
            count_if(F.col("VEH_HNR_FL") == "Y").alias("hit_and_run"),
        )
        .withColumn("share", F.col("hit_and_run") / F.col("units"))
    )


def restraint_use_by_severity(persons: DataFrame) -> DataFrame:
    """Per (injury severity, restraint): person rows and their share of that severity's rows.

    NULL severity and NULL restraint each form a group of their own.
    """
    if "PRSN_REST_ID" not in persons.columns:
        raise MissingColumnsError({"primary_person": ["PRSN_REST_ID"]})
    counts = persons.groupBy("PRSN_INJRY_SEV_ID", "PRSN_REST_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("persons")
    )
    per_severity = Window.partitionBy("PRSN_INJRY_SEV_ID")
    return counts.withColumn("share", F.col("persons") / F.sum("persons").over(per_severity))


def units_by_model_decade_and_damage(units: DataFrame) -> DataFrame:
    """Unit rows per model-year decade and first damage-scale label.

    The decade is the model year rounded down to ten when ``VEH_MOD_YEAR`` is
    integer text; 'NA', other text and NULL form the NULL decade. NULL damage
    labels form a group of their own.
    """
    if "VEH_MOD_YEAR" not in units.columns:
        raise MissingColumnsError({"units": ["VEH_MOD_YEAR"]})
    decade = (F.floor(integer_text("VEH_MOD_YEAR") / 10) * 10).cast("bigint").alias("model_decade")
    return units.groupBy(decade, F.col("VEH_DMAG_SCL_1_ID")).agg(F.count(F.lit(1)).cast("bigint").alias("units"))


def citations_per_charge(charges: DataFrame) -> DataFrame:
    """Per charge text, exactly as written: charge rows, rows with a citation number, and their share."""
    if "CITATION_NBR" not in charges.columns:
        raise MissingColumnsError({"charges": ["CITATION_NBR"]})
    return (
        charges.groupBy("CHARGE")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("charges"),
            F.count("CITATION_NBR").cast("bigint").alias("cited"),
        )
        .withColumn("cited_share", F.col("cited") / F.col("charges"))
    )
