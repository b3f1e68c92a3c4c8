"""The batch report: answer the ten crash questions in one run and store the answers.

Each answer is written to its own folder under the configured results location
(replacing earlier output), then one summary table is built from the stored
answers and written to the summary location. Two variants exist: the answers
as the standard report computes them (:data:`STANDARD_ANSWERS`) and the questions read
literally (:data:`LITERAL_ANSWERS`).

Summary rows are ``(analysis, rnk, item, detail, cnt)``: ``item`` is the ranked
value (make, state, ZIP, or the body style for the per-style ethnicity),
``detail`` the ethnicity of that per-style answer, and ``rnk`` is NULL for
one-row counts and per-style answers.

The analyses are independent Spark jobs, so they are submitted from a small
thread pool and share the cluster; each reads only the columns it needs from
the columnar tables, and nothing is cached.
"""

from __future__ import annotations

import contextlib
import io
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.config import JobConfig
from roadstats.operators.aggregates import union_all
from roadstats.operators.lineage import interim
from roadstats.plans import analyses as A
from roadstats.plans import questions as Q
from roadstats.sources.sink import read_result, write_result
from roadstats.sources.tables import CrashTables, read_crash_tables

log = logging.getLogger(__name__)

COUNT, RANKING, PER_STYLE = "count", "ranking", "per_style"

Analysis = tuple[str, str, Callable[[CrashTables], DataFrame]]

STANDARD_ANSWERS: tuple[Analysis, ...] = (
    ("male_fatality_rows", COUNT, lambda t: A.male_fatality_rows(t.primary_person)),
    ("two_wheeler_units", COUNT, lambda t: A.two_wheeler_units(t.units)),
    ("fatal_no_airbag_makes", RANKING, lambda t: A.fatal_no_airbag_makes(t.primary_person, t.units)),
    ("licensed_hit_and_run_pairs", COUNT, lambda t: A.licensed_hit_and_run_pairs(t.primary_person, t.units)),
    ("top_state_non_female_persons", RANKING, lambda t: A.top_state_non_female_persons(t.primary_person)),
    ("injury_makes_third_and_fifth", RANKING, lambda t: A.injury_makes_third_and_fifth(t.primary_person, t.units)),
    ("top_ethnicity_per_body_style", PER_STYLE, lambda t: A.top_ethnicity_per_body_style(t.primary_person, t.units)),
    ("alcohol_zips_by_persons", RANKING, lambda t: A.alcohol_zips_by_persons(t.primary_person)),
    ("severe_insured_property_none", COUNT, lambda t: A.severe_insured_property_none(t.units, t.damages)),
    (
        "speeding_makes_weighted",
        RANKING,
        lambda t: A.speeding_makes_weighted(t.primary_person, t.units, t.charges),
    ),
)

LITERAL_ANSWERS: tuple[Analysis, ...] = (
    ("male_fatality_crashes", COUNT, lambda t: Q.male_fatality_crashes(t.primary_person)),
    ("two_wheeler_units", COUNT, lambda t: A.two_wheeler_units(t.units)),
    ("fatal_no_airbag_makes_by_units", RANKING, lambda t: Q.fatal_no_airbag_makes_by_units(t.primary_person, t.units)),
    ("licensed_hit_and_run_units", COUNT, lambda t: Q.licensed_hit_and_run_units(t.primary_person, t.units)),
    ("top_state_female_free_crashes", RANKING, lambda t: Q.top_state_female_free_crashes(t.primary_person)),
    ("injury_makes_third_to_fifth", RANKING, lambda t: Q.injury_makes_third_to_fifth(t.primary_person, t.units)),
    ("top_ethnicity_per_body_style", PER_STYLE, lambda t: A.top_ethnicity_per_body_style(t.primary_person, t.units)),
    ("alcohol_zips_by_crashes", RANKING, lambda t: Q.alcohol_zips_by_crashes(t.primary_person)),
    ("severe_insured_no_property_damage", COUNT, lambda t: Q.severe_insured_no_property_damage(t.units, t.damages)),
    (
        "speeding_makes_by_units",
        RANKING,
        lambda t: Q.speeding_makes_by_units(t.primary_person, t.units, t.charges),
    ),
)

VARIANTS = {"crash_analysis_report": STANDARD_ANSWERS, "crash_questions_report": LITERAL_ANSWERS}

def summary_rows(name: str, kind: str, result: DataFrame) -> DataFrame:
    """One analysis result in the summary shape."""
    null_text = F.lit(None).cast("string")
    null_rank = F.lit(None).cast("bigint")
    cnt = F.col("cnt").cast("bigint").alias("cnt")
    if kind == COUNT:
        cols = [null_rank.alias("rnk"), null_text.alias("item"), null_text.alias("detail"), cnt]
    elif kind == RANKING:
        key = [c for c in result.columns if c not in ("rnk", "cnt")][0]
        cols = [F.col("rnk").cast("bigint").alias("rnk"), F.col(key).alias("item"), null_text.alias("detail"), cnt]
    elif kind == PER_STYLE:
        cols = [
            null_rank.alias("rnk"),
            F.col("VEH_BODY_STYL_ID").alias("item"),
            F.col("PRSN_ETHNICITY_ID").alias("detail"),
            cnt,
        ]
    else:
        raise ValueError(f"unknown result kind {kind!r}")
    return result.select(F.lit(name).alias("analysis"), *cols)


def summary(tables: CrashTables, variant: tuple[Analysis, ...] = STANDARD_ANSWERS) -> DataFrame:
    """The summary of all ten answers as one lazy DataFrame, without storing anything."""
    return union_all(summary_rows(name, kind, fn(tables)) for name, kind, fn in variant)


def explain_report(spark: SparkSession, config: JobConfig, report: str = "crash_analysis_report") -> dict[str, str]:
    """The formatted physical plan of each answer, without running any of them."""
    tables = read_crash_tables(spark, config.inputs, config.input_format, multiline=config.multiline)
    plans = {}
    for name, _, fn in VARIANTS[report]:
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            fn(tables).explain(mode="formatted")
        plans[name] = buffer.getvalue()
    return plans


def run_report(
    spark: SparkSession,
    config: JobConfig,
    report: str = "crash_analysis_report",
    parallelism: int = 4,
) -> DataFrame:
    """Read the configured tables, store each answer and the summary; return the stored summary.

    Fails before writing anything when a required column is missing.
    """
    variant = VARIANTS[report]
    tables = read_crash_tables(spark, config.inputs, config.input_format, multiline=config.multiline)
    fmt = config.result_format

    def store(entry: Analysis) -> str:
        name, _, fn = entry
        spark.sparkContext.setJobDescription(f"{report}: {name}")
        path = write_result(fn(tables), config.analysis_results, name, fmt)
        log.info("%s: stored %s at %s", report, name, path)
        return path

    with interim(spark) as kept:
        if config.input_format == "csv":  # every answer reads its tables again, so parse the text only once
            tables = CrashTables(**{name: kept(df) for name, df in tables.items()})
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            list(pool.map(store, variant))

    combined = union_all(
        summary_rows(name, kind, read_result(spark, config.analysis_results, name, fmt)) for name, kind, _ in variant
    )
    summary_path = write_result(combined.coalesce(1), config.summary_reports, report, fmt)
    log.info("%s: stored the summary at %s", report, summary_path)
    stored_summary = read_result(spark, config.summary_reports, report, fmt)
    return stored_summary.select(
        "analysis",
        F.col("rnk").cast("bigint").alias("rnk"),
        "item",
        "detail",
        F.col("cnt").cast("bigint").alias("cnt"),
    )
