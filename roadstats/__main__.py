"""Command line for the crash jobs, for ``spark-submit`` or ``python -m roadstats``.

    roadstats load    --config job.yaml     # CSV extracts -> Parquet tables
    roadstats store   --config job.yaml     # all five extracts -> typed tables by crash year
    roadstats profile --config job.yaml     # column profile, exact repeats, required columns
    roadstats report  --config job.yaml     # ten standard answers + summary
    roadstats report  --config job.yaml --as-asked
    roadstats report  --config job.yaml --explain   # print each answer's physical plan, run nothing
    roadstats ingest  --config job.yaml     # landing extract files -> appended tables, exactly once
    roadstats refresh --config job.yaml     # keep the standard summary current as files land
    roadstats rollup  --config job.yaml     # keep per-crash row counts current as files land

Input and output locations come only from the configuration file.
"""

from __future__ import annotations

import argparse
import logging
import sys

from roadstats.config import JobConfig
from roadstats.plans.quality import run_quality_report
from roadstats.plans.report import explain_report, run_report
from roadstats.session import get_session
from roadstats.sources.csv_load import crash_csv_load
from roadstats.sources.store import crash_store_build
from roadstats.streaming import ingest, report_refresh, rollup_merge


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadstats", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=("load", "store", "profile", "report", "ingest", "refresh", "rollup"))
    parser.add_argument("--config", required=True, help="YAML or JSON job configuration")
    parser.add_argument("--as-asked", action="store_true", help="answer the questions as worded")
    parser.add_argument("--parallelism", type=int, default=4, help="analyses submitted at once")
    parser.add_argument("--explain", action="store_true", help="print the report's physical plans and stop")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")

    config = JobConfig.load(args.config)
    spark = get_session(f"roadstats-{args.job}")
    trigger = config.stream_trigger()
    checkpoints = config.checkpoints.rstrip("/")
    tables = {name: f"{config.tables.rstrip('/')}/{name}" for name in config.inputs}
    if args.job == "load":
        crash_csv_load(spark, config).show(truncate=False)
    elif args.job == "store":
        crash_store_build(spark, config).show(truncate=False)
    elif args.job == "profile":
        for name, path in run_quality_report(spark, config).items():
            print(f"{name}: {path}")
    elif args.job == "report":
        name = "crash_questions_report" if args.as_asked else "crash_analysis_report"
        if args.explain:
            for analysis, plan in explain_report(spark, config, name).items():
                print(f"== {analysis} ==\n{plan}")
        else:
            run_report(spark, config, name, args.parallelism).show(100, truncate=False)
    elif args.job == "ingest":
        ingest.crash_stream_ingest(
            spark,
            config.inputs,
            tables,
            f"{checkpoints}/ingest",
            config.input_format,
            trigger=trigger,
            max_files_per_trigger=config.max_files_per_trigger,
        ).show(truncate=False)
    elif args.job == "refresh":
        report_refresh.crash_report_stream_refresh(
            spark,
            config.inputs,
            f"{config.tables.rstrip('/')}/refresh",  # ingest owns the folders beside it
            f"{config.summary_reports.rstrip('/')}/crash_analysis_report",
            f"{checkpoints}/report_refresh",
            config.input_format,
            trigger,
            max_files_per_trigger=config.max_files_per_trigger,
        ).show(100, truncate=False)
    else:
        rollup_merge.crash_rollup_stream_merge(
            spark,
            config.inputs,
            f"{config.analysis_results.rstrip('/')}/crash_rollup",
            f"{checkpoints}/crash_rollup",
            config.input_format,
            trigger,
            max_files_per_trigger=config.max_files_per_trigger,
        ).show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
