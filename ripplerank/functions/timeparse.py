"""Strict parsing of zone-less timestamp text as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
SPACE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _utc(text: Column, fmt: str) -> Column:
    # Appending an explicit offset makes the reading independent of the session zone.
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(fmt + "Z"))


def parse_iso_utc(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with an optional 1-6 digit fraction, as UTC; else null."""
    return F.when(text.rlike(ISO_PATTERN), _utc(text, "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))


def parse_event_time(text: Column) -> Column:
    """ISO form or ``yyyy-MM-dd HH:mm:ss``, as UTC, only when it is a real date and time."""
    return F.coalesce(
        parse_iso_utc(text),
        F.when(text.rlike(SPACE_PATTERN), _utc(text, "yyyy-MM-dd HH:mm:ss")),
    )


def format_micros_utc(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC, no zone suffix."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
