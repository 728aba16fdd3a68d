"""Timestamp parsing and rendering shared by the jobs (UTC session assumed)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dated(text: Column) -> Column:
    """The text if it begins with a full date; a cast would complete a lone time with today's date."""
    return F.when(text.rlike(r"\A\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"), text)


def iso_to_instant(text: Column) -> Column:
    """ISO date-time text to an instant; no zone means UTC, ``Z``/offsets convert.

    Unreadable text gives null.
    """
    return _dated(text).try_cast("timestamp")


def iso_to_ntz(text: Column) -> Column:
    """ISO date-time text to UTC wall-clock time without zone; unreadable gives null."""
    return _dated(text).try_cast("timestamp").cast("timestamp_ntz")


def instant_to_ntz(ts: Column) -> Column:
    """An instant as UTC wall-clock time."""
    return ts.cast("timestamp_ntz")


def iso_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff``, the fraction left out when zero.

    This is the text form the archive and alerts use; no zone suffix.
    """
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).when(
        frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as double, microsecond precision."""
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / F.lit(1e6)
