"""Validation rules for live messages, which have both an event time and an arrival time."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridfall.schemas import MOVE_FIELDS

CLOCK_TOLERANCE = timedelta(hours=1)
# Deduplication key: messages that match on these columns report the same move.
LIVE_MOVE_FIELDS = (*MOVE_FIELDS, "played_at")


def arrival_delay() -> Column:
    return F.col("received_at") - F.col("played_at")


def is_within_clock_tolerance() -> Column:
    """Check whether event and arrival times differ by at most `CLOCK_TOLERANCE`. Never null."""
    return F.isnotnull("played_at") & arrival_delay().between(
        -CLOCK_TOLERANCE, CLOCK_TOLERANCE
    )


def delay_band() -> Column:
    return (
        F.when(F.isnull("played_at"), "unknown")
        .when(arrival_delay() < timedelta(0), "clock_ahead")
        .when(arrival_delay() <= timedelta(minutes=1), "within_minute")
        .when(arrival_delay() <= timedelta(hours=1), "within_hour")
        .when(arrival_delay() <= timedelta(days=1), "within_day")
        .otherwise("later")
    )
