"""Job configuration: where the crash extracts are and where results go.

A YAML (or JSON) file such as::

    input:
      format: csv                 # csv extracts or parquet tables
      primary_person: data/Primary_Person_use.csv
      units: data/Units_use.csv
      charges: data/Charges_use.csv
      damages: data/Damages_use.csv
      crashes: data/Crashes_use.csv    # only for the crash store
    output:
      analysis_results: output/analysis_results/
      summary_reports: output/summary_reports/
      tables: output/tables/      # columnar copies written by the load job
      store: output/store/        # typed tables by crash year, written by the store job
      format: parquet             # format of stored results: parquet or csv
    stream:                       # only for the streaming jobs
      checkpoints: output/checkpoints/
      trigger: available_now      # or an interval such as "5 minutes"
      max_files_per_trigger: 100  # optional bound on files per micro-batch

For the streaming jobs the input paths are the folders extract files land in.
Set ``input.multiline: true`` when quoted fields contain line breaks (such
files cannot be split between tasks). Paths may be anything Spark can read and
write (HDFS, S3, local).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from roadstats.operators.lineage import checkpoint_dir
from roadstats.sources.tables import TABLE_NAMES

OUTPUT_ROOT_SETTING = "spark.roadstats.output.dir"
RESULT_FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class JobConfig:
    inputs: dict[str, str]
    input_format: str = "csv"
    analysis_results: str = "output/analysis_results"
    summary_reports: str = "output/summary_reports"
    tables: str = "output/tables"
    result_format: str = "parquet"
    multiline: bool = False
    checkpoints: str = "output/checkpoints"
    trigger: str = "available_now"
    max_files_per_trigger: int | None = None
    crashes: str | None = None
    store: str = "output/store"
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        absent = [t for t in TABLE_NAMES if t not in self.inputs]
        if absent:
            raise ValueError(f"configuration names no input path for: {', '.join(absent)}")
        if self.result_format not in RESULT_FORMATS:
            raise ValueError(f"result format must be one of {RESULT_FORMATS}")

    @classmethod
    def from_dict(cls, raw: dict) -> JobConfig:
        inp = dict(raw.get("input", {}))
        out = dict(raw.get("output", {}))
        stream = dict(raw.get("stream", {}))
        fmt = inp.pop("format", "csv")
        multiline = bool(inp.pop("multiline", False))
        inputs = {name: inp[f"{name}_path"] if f"{name}_path" in inp else inp.get(name) for name in TABLE_NAMES}
        inputs = {k: v for k, v in inputs.items() if v}
        crashes = inp.get("crashes_path", inp.get("crashes"))
        return cls(
            inputs=inputs,
            input_format=fmt,
            analysis_results=out.get("analysis_results", cls.analysis_results),
            summary_reports=out.get("summary_reports", cls.summary_reports),
            tables=out.get("tables", cls.tables),
            result_format=out.get("format", cls.result_format),
            multiline=multiline,
            checkpoints=stream.get("checkpoints", cls.checkpoints),
            trigger=str(stream.get("trigger", cls.trigger)),
            max_files_per_trigger=stream.get("max_files_per_trigger"),
            crashes=crashes,
            store=out.get("store", cls.store),
            extra={k: v for k, v in raw.items() if k not in ("input", "output", "stream")},
        )

    def stream_trigger(self) -> dict:
        """The streaming trigger: run what has landed and stop, or run at an interval."""
        if self.trigger.replace("-", "_").lower() in ("available_now", "availablenow", "once"):
            return {"availableNow": True}
        return {"processingTime": self.trigger}

    @classmethod
    def load(cls, path: str) -> JobConfig:
        """Read a YAML or JSON configuration file."""
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith(".json"):
            return cls.from_dict(json.loads(text))
        import yaml

        return cls.from_dict(yaml.safe_load(text))

    @classmethod
    def for_folder(cls, folder: str, output_root: str, input_format: str = "parquet") -> JobConfig:
        """Tables laid out as ``<folder>/<table>.<format>``; outputs under ``output_root``."""
        folder = folder.rstrip("/")
        root = output_root.rstrip("/")
        return cls(
            inputs={name: f"{folder}/{name}.{input_format}" for name in TABLE_NAMES},
            input_format=input_format,
            analysis_results=f"{root}/analysis_results",
            summary_reports=f"{root}/summary_reports",
            tables=f"{root}/tables",
            crashes=f"{folder}/crashes.{input_format}",
            store=f"{root}/store",
        )


def output_root(spark: SparkSession, job: str) -> str:
    """Shared folder for a job's stored output, from the session settings.

    ``spark.roadstats.output.dir`` if set, else a ``roadstats`` folder inside the
    checkpoint folder, else inside the SQL warehouse folder.
    """
    root = spark.conf.get(OUTPUT_ROOT_SETTING, None)
    if not root:
        base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
        root = f"{base.rstrip('/')}/roadstats"
    return f"{root.rstrip('/')}/{job}"
