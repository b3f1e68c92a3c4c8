"""The four crash tables: names, required columns, loading and validation.

Every column of the crash extracts is a nullable string. Nothing is trimmed,
upper-cased or mapped to NULL on load: the texts ``NA``, ``NULL`` and
``UNKNOWN`` are ordinary values that some analyses keep and others drop.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns each analysis relies on, per table, in extract order.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "primary_person": (
        "CRASH_ID",
        "PRSN_TYPE_ID",
        "PRSN_GNDR_ID",
        "PRSN_ETHNICITY_ID",
        "PRSN_INJRY_SEV_ID",
        "PRSN_AIRBAG_ID",
        "PRSN_ALC_RSLT_ID",
        "DEATH_CNT",
        "DRVR_LIC_TYPE_ID",
        "DRVR_LIC_STATE_ID",
        "DRVR_ZIP",
    ),
    "units": (
        "CRASH_ID",
        "VEH_BODY_STYL_ID",
        "VEH_MAKE_ID",
        "VEH_COLOR_ID",
        "VEH_HNR_FL",
        "FIN_RESP_TYPE_ID",
        "VEH_DMAG_SCL_1_ID",
        "VEH_DMAG_SCL_2_ID",
    ),
    "charges": ("CRASH_ID", "CHARGE"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
}

TABLE_NAMES: tuple[str, ...] = tuple(REQUIRED_COLUMNS)

# Every column of the raw extracts, in file order: the required ones plus the
# columns carried along unused (age, restraint, model year, citation number).
EXTRACT_COLUMNS: dict[str, tuple[str, ...]] = {
    "primary_person": REQUIRED_COLUMNS["primary_person"] + ("PRSN_AGE", "PRSN_REST_ID"),
    "units": REQUIRED_COLUMNS["units"] + ("VEH_MOD_YEAR",),
    "charges": REQUIRED_COLUMNS["charges"] + ("CITATION_NBR",),
    "damages": REQUIRED_COLUMNS["damages"],
}

CRASH_ID = "CRASH_ID"

# The crash records: time, place and circumstances of each crash. Only some jobs read them.
CRASHES_COLUMNS: tuple[str, ...] = (
    "CRASH_ID",
    "CRASH_DATE",
    "CRASH_TIME",
    "CNTY_ID",
    "LATITUDE",
    "LONGITUDE",
    "CRASH_SPEED_LIMIT",
    "WTHR_COND_ID",
)


class MissingColumnsError(ValueError):
    """Raised when input tables lack columns the analyses need.

    ``missing`` maps each table name to the absent column names.
    """

    def __init__(self, missing: Mapping[str, list[str]]):
        self.missing = {t: list(c) for t, c in missing.items()}
        parts = [f"{t}: {', '.join(cols)}" for t, cols in self.missing.items()]
        super().__init__("missing required columns - " + "; ".join(parts))


def string_schema(columns: list[str] | tuple[str, ...]) -> T.StructType:
    """An all-string, all-nullable schema with the given column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def missing_columns(tables: Mapping[str, DataFrame], only_given: bool = False) -> dict[str, list[str]]:
    """Required columns absent from each table (by exact name).

    The crash records are checked where they are given. With ``only_given``, tables not in ``tables`` are not reported; otherwise an
    absent table is missing all of its columns.
    """
    missing: dict[str, list[str]] = {}
    needed = {**REQUIRED_COLUMNS, "crashes": CRASHES_COLUMNS} if "crashes" in tables else REQUIRED_COLUMNS
    for name, required in needed.items():
        if name not in tables:
            if not only_given:
                missing[name] = list(required)
            continue
        present = set(tables[name].columns)
        absent = [c for c in required if c not in present]
        if absent:
            missing[name] = absent
    return missing


def check_required_columns(tables: Mapping[str, DataFrame], only_given: bool = False) -> None:
    """Fail with :class:`MissingColumnsError` naming every absent table column."""
    missing = missing_columns(tables, only_given)
    if missing:
        raise MissingColumnsError(missing)


@dataclass(frozen=True)
class CrashTables:
    """The four crash tables an analysis run works on.

    The frames are kept as given: extra columns and column order do not matter,
    since every query selects columns by name.
    """

    primary_person: DataFrame
    units: DataFrame
    charges: DataFrame
    damages: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        return iter(self.as_dict().items())

    def validated(self) -> CrashTables:
        check_required_columns(self.as_dict())
        return self

    @classmethod
    def from_mapping(cls, tables: Mapping[str, DataFrame], validate: bool = True) -> CrashTables:
        if validate:
            check_required_columns(tables)
        return cls(**{name: tables[name] for name in TABLE_NAMES})


# Reader options for the raw comma-separated extracts. Every field is read as
# text; an unquoted empty field is NULL, everything else (including the texts
# NA and NULL, spaces and case) is kept verbatim. Quotes are escaped by doubling.
# A short line is padded with NULL and surplus fields are dropped, so no row is lost.
CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "inferSchema": "false",
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_extract(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read one header CSV extract, every column a nullable string, bound by header name."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if multiline:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Read one crash table stored as ``parquet`` or as a header ``csv`` extract."""
    if fmt == "csv":
        return read_csv_extract(spark, path, multiline)
    return spark.read.format(fmt).load(path)


def read_crash_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    fmt: str = "parquet",
    validate: bool = True,
    multiline: bool = False,
) -> CrashTables:
    """Read the four tables from ``paths`` (table name -> path) and check their columns."""
    tables = {name: read_table(spark, paths[name], fmt, multiline) for name in TABLE_NAMES if name in paths}
    return CrashTables.from_mapping(tables, validate=validate)


def table_paths(folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Conventional layout: ``<folder>/<table>.<fmt>`` for each of the four tables."""
    folder = folder.rstrip("/")
    return {name: f"{folder}/{name}.{fmt}" for name in TABLE_NAMES}


def read_crash_folder(spark: SparkSession, folder: str, fmt: str = "parquet") -> CrashTables:
    """Read the four tables laid out as ``<folder>/<table>.<fmt>``."""
    return read_crash_tables(spark, table_paths(folder, fmt), fmt)
