"""Reading numbers, days and times from text columns.

Each function gives NULL for text that is not written as it should be and never fails, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _if_written(c: Column | str, pattern: str, read) -> Column:
    r"""``read`` of the text if all of it matches; unlike ``$``, ``\z`` does not match before a final line break."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(rf"\A(?:{pattern})\z"), read(c))


def integer_text(c: Column | str) -> Column:
    """A whole number with an optional sign and spaces around it, as ``bigint``.

    ``' 3'`` and ``'+3'`` read as 3; ``'3.0'``, ``'NA'`` and numbers beyond 64 bits read as NULL.
    """
    return _if_written(c, " *[+-]?[0-9]+ *", lambda text: F.trim(text).try_cast("bigint"))


def decimal_text(c: Column | str, spaces: bool = False) -> Column:
    """A number with an optional sign and optional decimals as ``double``; with ``spaces``, these may surround it."""
    around = " *" if spaces else ""
    return _if_written(c, rf"{around}[+-]?[0-9]+(?:\.[0-9]+)?{around}", lambda text: F.trim(text).try_cast("double"))


def real_day(c: Column | str = "CRASH_DATE") -> Column:
    """A day that exists, written MM/DD/YYYY."""

    def read(text: Column) -> Column:
        return F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2)).try_cast("date")

    return _if_written(c, "[0-9]{2}/[0-9]{2}/[0-9]{4}", read)


def minute_of_day(c: Column | str = "CRASH_TIME") -> Column:
    """Minutes since midnight of a time from 0:00 to 23:59, written H:MM or HH:MM."""

    def read(text: Column) -> Column:
        hour, minute = F.substring_index(text, ":", 1), F.substring_index(text, ":", -1)
        return hour.try_cast("int") * 60 + minute.try_cast("int")

    return _if_written(c, "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]", read)


def moment(day: Column | str = "CRASH_DATE", time: Column | str = "CRASH_TIME") -> Column:
    """Minutes since the start of 1970, on a calendar without time zones or clock changes."""
    return F.unix_date(real_day(day)).cast("bigint") * 1440 + minute_of_day(time)


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values as text: 32 bytes that stand for the row when rows are compared.

    Each value goes in with its length, so that NULL, empty texts and the borders between values all count.
    """
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))
