"""The crash questions read literally, as the analysis brief words them.

Where :mod:`roadstats.plans.analyses` counts person-vehicle pairs or person
rows, these count crashes or vehicles once. Attribution stays at crash level:
the tables carry no key linking a person or a charge to one vehicle, so "a
licensed driver's vehicle" becomes "a vehicle of a crash with a licensed
person". Rows with a NULL crash id never count where crashes are counted.
Output shapes match the twin analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions import predicates as P
from roadstats.functions.texts import integer_text
from roadstats.operators.aggregates import count_rows, total
from roadstats.operators.joins import CRASH_ID, rows_per_key
from roadstats.operators.ranking import counts_by, pick_ranks, top_k, top_keys, top_value
from roadstats.plans.analyses import MAKE, STATE, ZIP, make_counts_per_crash, severe_insured_crashes, top_colours

# Injury severities that do not count as an injury.
NOT_INJURED = ("NOT INJURED", "UNKNOWN")


def male_fatality_crashes(persons: DataFrame, above: int = 2) -> DataFrame:
    """Crashes whose male person rows add up to more than ``above`` deaths."""
    deaths = (
        persons.filter(P.has_crash() & (F.col("PRSN_GNDR_ID") == "MALE"))
        .groupBy(CRASH_ID)
        .agg(F.sum(integer_text("DEATH_CNT")).alias("deaths"))
    )
    return count_rows(deaths.filter(F.col("deaths") > above))


def fatal_crashes(persons: DataFrame) -> DataFrame:
    """Distinct crashes where a driver was killed and the airbag did not deploy."""
    return persons.filter(P.has_crash() & P.is_fatal_driver()).select(CRASH_ID).distinct()


def fatal_no_airbag_makes_by_units(persons: DataFrame, units: DataFrame, top: int = 5) -> DataFrame:
    """Top makes among units of fatal no-airbag crashes, each unit row once."""
    counts = (
        make_counts_per_crash(units)
        .join(fatal_crashes(persons), CRASH_ID, "left_semi")
        .groupBy(MAKE)
        .agg(F.sum("u").alias("cnt"))
    )
    return top_k(counts, MAKE, top)


def licensed_crashes(persons: DataFrame) -> DataFrame:
    """Distinct crashes with a person holding a valid licence."""
    return persons.filter(P.has_crash() & P.is_licensed()).select(CRASH_ID).distinct()


def licensed_hit_and_run_units(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Hit-and-run unit rows of crashes that have a licensed person."""
    hit_and_run = rows_per_key(units.filter(F.col("VEH_HNR_FL") == "Y").select(CRASH_ID), "h")
    return total(hit_and_run.join(licensed_crashes(persons), CRASH_ID, "left_semi"), "h")


def top_state_female_free_crashes(persons: DataFrame) -> DataFrame:
    """The licence state with most distinct crashes involving no female person."""
    with_crash = persons.filter(P.has_crash())
    female = with_crash.filter(F.col("PRSN_GNDR_ID") == "FEMALE").select(CRASH_ID).distinct()
    pairs = (
        with_crash.filter(F.col(STATE) != P.NA)
        .select(CRASH_ID, STATE)
        .distinct()
        .join(female, CRASH_ID, "left_anti")
    )
    return top_value(counts_by(pairs.select(STATE), STATE), STATE)


def injury_make_credits(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per make: injured or killed persons of each crash, credited once per make in the crash."""
    injured = rows_per_key(
        persons.filter(~F.col("PRSN_INJRY_SEV_ID").isin(*NOT_INJURED)).select(CRASH_ID), "w"
    )
    makes = units.filter(P.has_crash() & P.has_make()).select(CRASH_ID, MAKE).distinct()
    return makes.join(injured, CRASH_ID).groupBy(MAKE).agg(F.sum("w").alias("cnt"))


def injury_makes_third_to_fifth(
    persons: DataFrame, units: DataFrame, ranks: tuple[int, ...] = (3, 4, 5)
) -> DataFrame:
    """The makes at ranks 3 to 5 by injuries of their crashes."""
    return pick_ranks(injury_make_credits(persons, units), MAKE, ranks)


def alcohol_zips_by_crashes(persons: DataFrame, top: int = 5) -> DataFrame:
    """Top driver ZIPs by distinct crashes with an alcohol result exactly 'Positive'."""
    pairs = persons.filter(P.has_crash() & P.is_positive_alcohol()).select(ZIP, CRASH_ID).distinct()
    return top_k(counts_by(pairs.select(ZIP), ZIP), ZIP, top)


def severe_insured_no_property_damage(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes with an insured, severely damaged unit and no damaged property recorded.

    A crash without any damages row qualifies; a row naming property other than
    'NONE' disqualifies it; a NULL property does not.
    """
    damaged = (
        damages.filter(F.col("DAMAGED_PROPERTY") != "NONE")
        .filter(P.has_crash())
        .select(CRASH_ID)
        .distinct()
    )
    return count_rows(severe_insured_crashes(units).join(damaged, CRASH_ID, "left_anti"))


def crash_states(persons: DataFrame) -> DataFrame:
    """Distinct (crash, licence state) pairs, state present and not 'NA', with whether
    a licensed person of that state is in the crash."""
    return (
        persons.filter(P.has_crash() & (F.col(STATE) != P.NA))
        .groupBy(CRASH_ID, STATE)
        .agg(F.bool_or(F.coalesce(P.is_licensed(), F.lit(False))).alias("licensed"))
    )


def offence_states(pairs: DataFrame, charges: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` licence states with most charges, each crash's charges counted once per state in it.

    ``pairs`` is :func:`crash_states`. All of its columns are used here, so that a query that needs it for
    something else as well shuffles the persons only once.
    """
    per_crash = rows_per_key(charges.select(CRASH_ID), "c")
    totals = pairs.filter(F.col("licensed").isNotNull()).join(per_crash, CRASH_ID).groupBy(STATE).agg(F.sum("c").alias("_cnt"))
    return top_keys(totals, STATE, n, "_cnt")


def speeding_makes_by_units(
    persons: DataFrame,
    units: DataFrame,
    charges: DataFrame,
    top: int = 5,
    colours: int = 10,
    states: int = 25,
) -> DataFrame:
    """Top makes of units in a top colour whose crash has a speeding charge and a licensed
    person from a top-offence state; each unit row once.

    Persons are reduced to distinct (crash, state) pairs with a licensed flag
    before either the state ranking or the licensed-person test uses them.
    """
    pairs = crash_states(persons)
    kept_states = offence_states(pairs, charges, states)
    speeding = charges.filter(P.has_crash() & P.is_speeding()).select(CRASH_ID).distinct()
    licensed_in_state = (
        pairs.filter(F.col("licensed"))
        .join(F.broadcast(kept_states), STATE, "left_semi")
        .select(CRASH_ID)
        .distinct()
    )
    vehicles = make_counts_per_crash(
        units.select(CRASH_ID, "VEH_COLOR_ID", MAKE).join(
            F.broadcast(top_colours(units, colours)), "VEH_COLOR_ID", "left_semi"
        )
    )
    counts = (
        vehicles.join(speeding, CRASH_ID, "left_semi")
        .join(licensed_in_state, CRASH_ID, "left_semi")
        .groupBy(MAKE)
        .agg(F.sum("u").alias("cnt"))
    )
    return top_k(counts, MAKE, top)
