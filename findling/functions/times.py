"""Helpers for timezone-naive timestamps that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Aware datetimes are converted to UTC; naive ones are not."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def hour_start(column: str) -> Column:
    """Truncate to the hour. Unlike ``date_trunc``, this is safe in the session zone's DST gap."""
    return _truncate_timestamp(column, minute="0")


def truncate_to_minute(column: str) -> Column:
    return _truncate_timestamp(column, minute=f"minute({column})")


def _truncate_timestamp(column: str, minute: str) -> Column:
    parts = ", ".join(f"{unit}({column})" for unit in ("year", "month", "day", "hour"))
    return F.expr(f"make_timestamp_ntz({parts}, {minute}, 0)")
