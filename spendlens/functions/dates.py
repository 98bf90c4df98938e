"""Calendar helpers; months are represented by their first day (a DATE)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


ISO_DATE = "yyyy-MM-dd"


def parse_date(col: Column | str, strict: bool = False, fmt: str = ISO_DATE) -> Column:
    """Type a text column as DATE.

    Lenient (default): a value that is not a real date in ``fmt`` becomes
    NULL.  Strict: such a value fails the job (ANSI ``to_date``).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c, fmt) if strict else F.try_to_date(c, fmt)


def month_start(col: Column | str) -> Column:
    """First day of the date's month, as a DATE; NULL stays NULL."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def month_number(col: Column | str) -> Column:
    """Calendar month number, 1 to 12."""
    return F.month(col)


def month_label(col: Column | str) -> Column:
    """Month formatted as ``yyyy-MM``."""
    return F.date_format(col, "yyyy-MM")


def utc_midnight(day: Column | str) -> Column:
    """The instant of midnight UTC starting ``day``, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.col(day) if isinstance(day, str) else day).cast("long") * 86400)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_instant(text: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` wall-clock time read as UTC."""
    return F.lit(text.strip() + "+00:00").cast("timestamp")


def next_month_start(month: Column | str) -> Column:
    """Midnight UTC of the first day of the following month."""
    return utc_midnight(F.add_months(month, 1))
