"""Epoch-aligned tumbling windows over event time in epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_start_s(seconds: Column, width_s: int) -> Column:
    """Start of the half-open window ``[start, start + width)`` holding ``seconds``."""
    return seconds - F.pmod(seconds, F.lit(width_s))


def to_timestamp_s(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, keeping microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def truncate_seconds(ts: Column, width_s: int) -> Column:
    """Timestamp rounded down to an epoch-aligned multiple of ``width_s`` seconds."""
    micros = F.unix_micros(ts)
    width = F.lit(width_s * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def with_window(df, width_s: int, seconds: str = "timestamp", prefix: str = "window", when: Column | None = None):
    """Adds ``window_start_s``, ``window_end_s`` (longs) and their timestamps.

    Window columns are computed only where ``when`` holds (null elsewhere);
    pass the validity condition so that extreme rejected times never reach
    an overflowing conversion.
    """
    start = window_start_s(F.col(seconds), width_s)
    if when is not None:
        start = F.when(when, start)
    return (
        df.withColumn(f"{prefix}_start_s", start)
        .withColumn(f"{prefix}_end_s", F.col(f"{prefix}_start_s") + F.lit(width_s))
        .withColumn(f"{prefix}_start", to_timestamp_s(F.col(f"{prefix}_start_s")))
        .withColumn(f"{prefix}_end", to_timestamp_s(F.col(f"{prefix}_end_s")))
    )
