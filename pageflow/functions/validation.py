"""Validation rules as column expressions.

Each captured event gets at most one reason; the first rule that holds wins,
and valid rows are passed on unchanged (no trimming or case folding).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pageflow.config import (
    REASON_BLANK_POSTCODE,
    REASON_FUTURE_TIMESTAMP,
    REASON_MISSING_TIMESTAMP,
    REASON_OLD_TIMESTAMP,
    PipelineSettings,
)

# A postcode made only of white space in the JVM's sense (Character.isWhitespace):
# ASCII space, tab, newline, vertical tab, form feed, carriage return, U+001C-U+001F,
# and the Unicode space, line and paragraph separators other than U+00A0, U+2007, U+202F.
BLANK_PATTERN = r"\A\p{javaWhitespace}*\z"
# White space removed when a postcode is reduced to its comparable form: the blank
# characters above plus the no-break space U+00A0.
FORM_SPACE_PATTERN = r"[\p{javaWhitespace}\u00A0]"


def is_blank(col: Column) -> Column:
    return col.isNull() | col.rlike(BLANK_PATTERN)


def postcode_form(col: Column) -> Column:
    """Upper case with all white space removed: how variants of one district compare."""
    return F.regexp_replace(F.upper(col), FORM_SPACE_PATTERN, "")


def reject_reason(settings: PipelineSettings, postcode: str = "postcode", timestamp: str = "timestamp") -> Column:
    """The first failed rule as a string, or null for a valid event.

    Times are compared in seconds, so extreme values such as the largest long
    are rejected without any arithmetic that could overflow.
    """
    pc = F.col(postcode)
    ts = F.col(timestamp)
    latest = settings.clock_s() + settings.future_drift_s
    return (
        F.when(is_blank(pc), F.lit(REASON_BLANK_POSTCODE))
        .when(ts.isNull(), F.lit(REASON_MISSING_TIMESTAMP))
        .when(ts < F.lit(settings.earliest_valid_s), F.lit(REASON_OLD_TIMESTAMP))
        .when(ts > F.lit(latest), F.lit(REASON_FUTURE_TIMESTAMP))
    )


def is_valid(settings: PipelineSettings, postcode: str = "postcode", timestamp: str = "timestamp") -> Column:
    """True exactly when ``reject_reason`` is null, written as a conjunction
    so that its null checks and time bounds reach the Parquet scan."""
    pc = F.col(postcode)
    ts = F.col(timestamp)
    return (
        pc.isNotNull()
        & ts.isNotNull()
        & (ts >= F.lit(settings.earliest_valid_s))
        & (ts <= F.lit(settings.clock_s() + settings.future_drift_s))
        & ~pc.rlike(BLANK_PATTERN)
    )


def route(df, settings: PipelineSettings, reason_col: str = "reason"):
    """Adds the reject reason; valid rows have a null reason."""
    return df.withColumn(reason_col, reject_reason(settings))
