"""Settings shared by the batch replay and the streaming job.

Every threshold of the pipeline lives here so that a replay, a stream and a
report built from the same settings agree row for row.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

# Event times before this instant (2020-01-01T00:00:00Z, epoch seconds) are rejected.
EARLIEST_VALID_S = 1577836800
# Event times more than this many seconds past the reference clock are rejected.
FUTURE_DRIFT_S = 3600
# The watermark trails the largest event time by this many seconds.
OUT_OF_ORDERNESS_S = 5
# A window keeps accepting corrections this long after the watermark passes its end.
ALLOWED_LATENESS_S = 30
# Tumbling window width in minutes.
WINDOW_MINUTES = 1
# Reference clock of the captured traffic: 2024-05-08T00:00:00Z.
CAPTURE_AS_OF_S = 1715126400

# Reasons given to dead-lettered rows, in the order the rules are checked.
REASON_BLANK_POSTCODE = "blank_postcode"
REASON_MISSING_TIMESTAMP = "missing_timestamp"
REASON_OLD_TIMESTAMP = "old_timestamp"
REASON_FUTURE_TIMESTAMP = "future_timestamp"
REASON_TOO_LATE = "too_late"

CLASS_ON_TIME = "on_time"
CLASS_LATE_ACCEPTED = "late_accepted"
CLASS_TOO_LATE = "too_late"

# Arrival order of the captured web feed: broker time, then partition, offset, topic.
EVENT_ARRIVAL_ORDER = ("received_at", "partition", "offset", "topic")
# Arrival order of raw topic records: broker time, then topic, partition, offset.
MESSAGE_ARRIVAL_ORDER = ("timestamp", "topic", "partition", "offset")
# A message is identified by these columns; rows equal on them are copies.
MESSAGE_KEY = ("topic", "partition", "offset")


@dataclass(frozen=True)
class PipelineSettings:
    """Thresholds of validation, windowing and lateness.

    ``as_of_s`` is the clock the future-timestamp rule compares with. ``None``
    means the wall clock when the plan is built; replays and tests pass a fixed
    value so that results do not depend on when they run.
    """

    window_minutes: int = WINDOW_MINUTES
    out_of_orderness_s: int = OUT_OF_ORDERNESS_S
    allowed_lateness_s: int = ALLOWED_LATENESS_S
    earliest_valid_s: int = EARLIEST_VALID_S
    future_drift_s: int = FUTURE_DRIFT_S
    as_of_s: int | None = CAPTURE_AS_OF_S

    @property
    def window_s(self) -> int:
        return 60 * self.window_minutes

    @property
    def close_after_s(self) -> int:
        """Seconds after a window's end at which the watermark closes it."""
        return self.out_of_orderness_s

    @property
    def expire_after_s(self) -> int:
        """Seconds after a window's end at which its grace period is over."""
        return self.out_of_orderness_s + self.allowed_lateness_s

    def clock_s(self) -> int:
        if self.as_of_s is not None:
            return int(self.as_of_s)
        return int(_dt.datetime.now(tz=_dt.timezone.utc).timestamp())

    def with_(self, **changes) -> "PipelineSettings":
        return replace(self, **changes)


@dataclass(frozen=True)
class StreamPaths:
    """Where the streaming job writes. Every path is required: the checkpoint
    is what makes a restart resume instead of starting over."""

    raw: str
    aggregated: str
    dead_letter: str
    quarantine: str
    state: str
    checkpoint: str
    progress: str


@dataclass(frozen=True)
class KafkaSettings:
    """Connection settings of the page-view topic.

    Credentials are read from the environment first, as a deployment would
    inject them, and fall back to the given values.
    """

    bootstrap_servers: str
    topic: str
    # Where a new query starts: "earliest", "latest", or offsets by topic and
    # partition as JSON. A restarted one continues from its checkpoint.
    starting_offsets: str = "earliest"
    sasl_username: str | None = None
    sasl_password: str | None = None
    extra: dict = field(default_factory=dict)
