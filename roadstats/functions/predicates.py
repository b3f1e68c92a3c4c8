"""Named row conditions and scalar helpers shared by the crash analyses.

Every predicate is a plain Spark ``Column``, so it stays inside whole-stage
code generation and reaches the Parquet scan as a pushed filter where Spark can
push it. Matching is exact: case, inner and outer spaces all count, and a NULL
value never satisfies a condition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body styles that count as two-wheelers.
TWO_WHEELER_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")

# Licence types that count as a valid driving licence (note the final dot).
LICENSED_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Ethnicity values treated as unknown; 'NA' is deliberately not among them.
UNKNOWN_ETHNICITIES = ("UNKNOWN", "OTHER")

# Body-style placeholders; two spaces after OTHER, as in the extracts.
PLACEHOLDER_STYLES = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")

# Financial-responsibility types that count as insured.
INSURED_TYPES = ("PROOF OF LIABILITY INSURANCE", "LIABILITY INSURANCE POLICY")

# Damage-scale labels at or below level 4; any other non-NULL label is severe.
LOW_DAMAGE_LABELS = (
    "NA",
    "NO DAMAGE",
    "DAMAGED 1 MINIMUM",
    "DAMAGED 2",
    "DAMAGED 3",
    "DAMAGED 4",
    "INVALID VALUE",
)

# Case-sensitive marker of a speeding-related charge.
SPEED_MARKER = "SPEED"

# Texts counted as placeholders by the column profile.
PLACEHOLDER_TEXTS = ("NA", "NULL", "UNKNOWN", "N/A")

# The make and colour placeholder.
NA = "NA"


def col(name: str) -> Column:
    return F.col(name)


def has_crash() -> Column:
    return F.col("CRASH_ID").isNotNull()


def is_two_wheeler() -> Column:
    return F.col("VEH_BODY_STYL_ID").isin(*TWO_WHEELER_STYLES)


def is_fatal_driver() -> Column:
    """A driver who was killed and whose airbag did not deploy."""
    return (
        (F.col("PRSN_TYPE_ID") == "DRIVER")
        & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
        & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
    )


def is_licensed() -> Column:
    return F.col("DRVR_LIC_TYPE_ID").isin(*LICENSED_TYPES)


def is_known_ethnicity() -> Column:
    """Ethnicity present and not an unknown marker (NULL is dropped)."""
    return ~F.col("PRSN_ETHNICITY_ID").isin(*UNKNOWN_ETHNICITIES)


def is_known_style() -> Column:
    """Body style present and not a placeholder (NULL is dropped)."""
    return ~F.col("VEH_BODY_STYL_ID").isin(*PLACEHOLDER_STYLES)


def is_insured() -> Column:
    return F.col("FIN_RESP_TYPE_ID").isin(*INSURED_TYPES)


def is_severe_label(c: Column | str) -> Column:
    """A damage label above level 4: present and not in the low list."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~c.isin(*LOW_DAMAGE_LABELS)


def is_severe() -> Column:
    """Either damage scale above level 4; a NULL scale only passes through the other."""
    return is_severe_label("VEH_DMAG_SCL_1_ID") | is_severe_label("VEH_DMAG_SCL_2_ID")


def is_speeding() -> Column:
    return F.col("CHARGE").contains(SPEED_MARKER)


def has_make() -> Column:
    """Make recorded: neither NULL nor the 'NA' placeholder."""
    return F.col("VEH_MAKE_ID") != NA


def has_real_colour() -> Column:
    return F.col("VEH_COLOR_ID") != NA


def is_positive_alcohol() -> Column:
    """Alcohol result exactly 'Positive' and a usable ZIP (not NULL, not the text 'NULL')."""
    return (F.col("PRSN_ALC_RSLT_ID") == "Positive") & (F.col("DRVR_ZIP") != "NULL")


def count_if(cond: Column) -> Column:
    """Rows meeting ``cond`` as ``bigint`` (NULL conditions do not count)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")
