"""Reference SQL kept beside the queries it describes.

Some queries carry a ``<name>.sql`` file in their own package: the same answer
written as plain SQL over views named after the four tables. The tests run it
on an independent engine and compare results.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = (
    "roadstats.plans",
    "roadstats.operators",
    "roadstats.sources",
    "roadstats.streaming",
)


def reference_sql(name: str) -> str | None:
    """The SQL text stored as ``<name>.sql`` in one of the query packages, if any."""
    for package in _PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    return None


def all_reference_sql() -> dict[str, str]:
    """Every stored reference query, by name."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return found
