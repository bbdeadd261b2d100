"""Typing rules for change-record fields, and the load clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
FULL_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"
WITHOUT_SECONDS = r"^(.{10}[T ]\d{2}:\d{2})(Z|[+-])"


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)``, rounding half up.

    Anything that is not a number, or does not fit, becomes null rather than
    failing the job (``try_cast``; the session may run in ANSI mode).
    """
    return text.try_cast(f"decimal({precision},{scale})")


def to_instant(text: Column) -> Column:
    """ISO-8601 text with ``Z`` or an offset (``±hh:mm``, ``±hhmm``, ``±hh``) to a UTC instant; null when invalid.

    Date, time and zone must all be there: the parser would fill in today's date
    or the session's zone.  Seconds may be missing.
    """
    return F.when(text.rlike(FULL_INSTANT), F.try_to_timestamp(F.regexp_replace(text, WITHOUT_SECONDS, "$1:00$2")))


def to_day(ts: Column) -> Column:
    """The calendar date of an instant in the session time zone (UTC in every job)."""
    return F.to_date(ts)


def delete_flag(text: Column) -> Column:
    """Connector delete marker: ``"true"`` exactly, case-sensitive; null stays null."""
    return text == F.lit("true")


def scheduled_load_time(arrival: Column, every_hours: int = 3) -> Column:
    """Load time of a record under an ingest that runs every ``every_hours`` hours.

    Runs start on UTC boundaries (00:00, 03:00, ... for three hours); a record
    is picked up by the first run strictly after it arrived.  Replaying the
    topic with this clock gives the Bronze log a scheduled ingest would have
    written, which makes load-time queries reproducible.
    """
    step = every_hours * MICROS_PER_HOUR
    micros = F.unix_micros(arrival)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)) + F.lit(step))
