"""The ten crash analyses, answered the way the standard crash report computes them.

Several of these differ from a literal reading of their question (they count
person-vehicle pairs rather than crashes, keep placeholder values, or test one
row at a time); :mod:`roadstats.plans.questions` holds the literal readings.
Every function returns a lazy DataFrame:

* a count is one row ``cnt: bigint`` (0 on empty input);
* a ranking is ``(rnk: bigint, <value>: string, cnt: bigint)``, ordered by
  count descending, then value ascending with NULL last.

Pair counts are computed without building the pairs: rows are counted per crash
(and per make, style or ethnicity) on each side, the per-crash counts are
joined, and their products summed. A crash holding a large share of a table is
folded to a handful of rows by the map-side partial aggregation, so neither the
join nor any task sees its rows one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions import predicates as P
from roadstats.functions.texts import integer_text
from roadstats.operators.aggregates import count_rows, total
from roadstats.operators.joins import CRASH_ID, counts_per_key, product, rows_per_key
from roadstats.operators.ranking import (
    counts_by,
    pick_ranks,
    top_k,
    top_per_group,
    top_value,
    top_values,
)

MAKE = "VEH_MAKE_ID"
STYLE = "VEH_BODY_STYL_ID"
COLOUR = "VEH_COLOR_ID"
ETHNICITY = "PRSN_ETHNICITY_ID"
STATE = "DRVR_LIC_STATE_ID"
ZIP = "DRVR_ZIP"


def _sum_as_count(*factors: str) -> F.Column:
    return F.sum(product(*factors)).alias("cnt")


def male_fatality_rows(persons: DataFrame, above: int = 2) -> DataFrame:
    """Person rows of a male whose own ``DEATH_CNT`` exceeds ``above``; each row alone."""
    return count_rows(
        persons.filter((F.col("PRSN_GNDR_ID") == "MALE") & (integer_text("DEATH_CNT") > above))
    )


def two_wheeler_units(units: DataFrame) -> DataFrame:
    """Unit rows that are motorcycles or police motorcycles."""
    return count_rows(units.filter(P.is_two_wheeler()))


def make_counts_per_crash(units: DataFrame, name: str = "u") -> DataFrame:
    """Unit rows per (crash, make), make recorded (not NULL, not 'NA')."""
    return rows_per_key(units.filter(P.has_make()).select(CRASH_ID, MAKE), name, extra_keys=[MAKE])


def fatal_no_airbag_make_counts(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per make: pairs of a killed, airbag-not-deployed driver and a unit of the same crash."""
    drivers = rows_per_key(persons.filter(P.is_fatal_driver()).select(CRASH_ID), "d")
    return make_counts_per_crash(units).join(drivers, CRASH_ID).groupBy(MAKE).agg(_sum_as_count("d", "u"))


def fatal_no_airbag_makes(persons: DataFrame, units: DataFrame, top: int = 5) -> DataFrame:
    """Top makes by (fatal driver, unit) pairs; each unit is credited once per such driver."""
    return top_k(fatal_no_airbag_make_counts(persons, units), MAKE, top)


def licensed_hit_and_run_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs of a licensed person and a hit-and-run unit of the same crash."""
    licensed = rows_per_key(persons.filter(P.is_licensed()).select(CRASH_ID), "l")
    hit_and_run = rows_per_key(units.filter(F.col("VEH_HNR_FL") == "Y").select(CRASH_ID), "h")
    pairs = licensed.join(hit_and_run, CRASH_ID).select(product("l", "h").alias("pairs"))
    return total(pairs, "pairs")


def top_state_non_female_persons(persons: DataFrame) -> DataFrame:
    """The licence state with most person rows of non-NULL gender other than 'FEMALE'."""
    kept = persons.filter(F.col("PRSN_GNDR_ID") != "FEMALE").select(STATE)
    return top_value(counts_by(kept, STATE), STATE)


def injury_make_counts(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per make: pairs of a person with any recorded severity and a unit of the same crash."""
    injured = rows_per_key(persons.filter(F.col("PRSN_INJRY_SEV_ID").isNotNull()).select(CRASH_ID), "p")
    return make_counts_per_crash(units).join(injured, CRASH_ID).groupBy(MAKE).agg(_sum_as_count("p", "u"))


def injury_makes_third_and_fifth(persons: DataFrame, units: DataFrame, ranks: tuple[int, ...] = (3, 5)) -> DataFrame:
    """The makes at ranks 3 and 5 by (person with severity, unit) pairs; missing ranks are skipped."""
    return pick_ranks(injury_make_counts(persons, units), MAKE, ranks)


def style_ethnicity_counts(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person-unit pairs of the same crash per (body style, ethnicity), placeholders removed."""
    people = rows_per_key(
        persons.filter(P.is_known_ethnicity()).select(CRASH_ID, ETHNICITY), "p", extra_keys=[ETHNICITY]
    )
    vehicles = rows_per_key(units.filter(P.is_known_style()).select(CRASH_ID, STYLE), "u", extra_keys=[STYLE])
    return (
        vehicles.join(people, CRASH_ID)
        .groupBy(STYLE, ETHNICITY)
        .agg(F.sum(product("p", "u")).cast("bigint").alias("cnt"))
    )


def top_ethnicity_per_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """For each known body style, the ethnicity with most person-unit pairs (ties: first in order)."""
    return top_per_group(style_ethnicity_counts(persons, units), STYLE, ETHNICITY)


def alcohol_zips_by_persons(persons: DataFrame, top: int = 5) -> DataFrame:
    """Top driver ZIPs by person rows with alcohol result exactly 'Positive'."""
    positive = persons.filter(P.is_positive_alcohol()).select(ZIP)
    return top_k(counts_by(positive, ZIP), ZIP, top)


def severe_insured_crashes(units: DataFrame) -> DataFrame:
    """Distinct crashes having a unit that is insured and damaged above level 4."""
    return (
        units.filter(P.has_crash() & P.is_insured() & P.is_severe())
        .select(CRASH_ID)
        .distinct()
    )


def severe_insured_property_none(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes with a 'NONE' property entry and an insured, severely damaged unit."""
    none_entries = damages.filter(F.col("DAMAGED_PROPERTY") == "NONE").select(CRASH_ID).distinct()
    return count_rows(severe_insured_crashes(units).join(none_entries, CRASH_ID, "left_semi"))


def top_colours(units: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` commonest real colours over all units ('NA' and NULL removed first)."""
    return top_values(units, COLOUR, n, exclude=(P.NA,))


def top_states(persons: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` commonest licence-state values over all person rows, NULL competing."""
    return top_values(persons, STATE, n, drop_null=False)


def speeding_make_counts(
    persons: DataFrame,
    units: DataFrame,
    charges: DataFrame,
    colours: int = 10,
    states: int = 25,
) -> DataFrame:
    """Per make: units in a top colour, weighted by speeding charges x licensed persons x
    top-state persons of their crash. NULL and 'NA' makes are kept."""
    kept_colours = top_colours(units, colours)
    kept_states = top_states(persons, states).withColumn("_kept", F.lit(True))

    speeding = rows_per_key(charges.filter(P.is_speeding()).select(CRASH_ID), "s")
    people = counts_per_key(
        persons.select(CRASH_ID, "DRVR_LIC_TYPE_ID", STATE).join(F.broadcast(kept_states), STATE, "left"),
        {"l": P.is_licensed(), "t": F.col("_kept").isNotNull()},
    ).filter((F.col("l") > 0) & (F.col("t") > 0))
    vehicles = rows_per_key(
        units.select(CRASH_ID, COLOUR, MAKE).join(F.broadcast(kept_colours), COLOUR, "left_semi"),
        "u",
        extra_keys=[MAKE],
    )
    return (
        vehicles.join(people, CRASH_ID)
        .join(speeding, CRASH_ID)
        .groupBy(MAKE)
        .agg(_sum_as_count("s", "l", "t", "u"))
    )


def speeding_makes_weighted(
    persons: DataFrame,
    units: DataFrame,
    charges: DataFrame,
    top: int = 5,
    colours: int = 10,
    states: int = 25,
) -> DataFrame:
    """Top makes weighted by speeding charges, licensed and top-state persons of each crash."""
    return top_k(speeding_make_counts(persons, units, charges, colours, states), MAKE, top)
