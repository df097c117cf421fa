"""Capture-time text edits.  No parsing and no time-zone shift."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def default_capture_time(captured: Column, run_ts: str) -> Column:
    """The capture time, or ``run_ts`` when it is null or empty."""
    return F.when(captured.isNull() | (captured == ""), F.lit(run_ts)).otherwise(captured)


def listing_timestamp(captured: Column) -> Column:
    """SQL-style text of an ISO capture time.

    With a trailing ``Z``: drop every ``Z``, turn every ``T`` into a space and
    append ``.000000`` when no dot is left.  Otherwise only turn ``T`` into a
    space, keeping any offset.
    """
    spaced = F.replace(captured, F.lit("T"), F.lit(" "))
    zulu = F.replace(spaced, F.lit("Z"), F.lit(""))
    zulu = F.when(zulu.contains("."), zulu).otherwise(F.concat(zulu, F.lit(".000000")))
    return F.when(captured.endswith("Z"), zulu).otherwise(spaced)
