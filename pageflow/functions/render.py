"""Text forms of events and window results, rendered only at the sink."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of a dead-letter line for an event that arrived after its window's grace period.
LATE_TAG = "[LATE] "
# ISO-8601 UTC form of window bounds, e.g. 2024-01-01T00:00:00Z (session zone must be UTC).
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

EVENT_FIELDS = ("user_id", "postcode", "webpage", "timestamp")


def event_line(*fields: str) -> Column:
    """The event as one JSON object, fields in schema order, nulls kept."""
    names = fields or EVENT_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def late_line(line: Column) -> Column:
    return F.concat(F.lit(LATE_TAG), line)


def iso_utc(ts: Column) -> Column:
    return F.date_format(ts, ISO_UTC_FORMAT)


def window_line(postcode: str = "postcode", start: str = "window_start", end: str = "window_end", count: str = "count") -> Column:
    """Compact JSON result line; ``to_json`` escapes quotes and control characters."""
    return F.to_json(
        F.struct(
            F.col(postcode).alias("postcode"),
            iso_utc(F.col(start)).alias("window_start"),
            iso_utc(F.col(end)).alias("window_end"),
            F.col(count).alias("count"),
        )
    )
