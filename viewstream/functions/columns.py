"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Time arithmetic works on epoch microseconds, which makes it
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
DAY = 24 * 60 * MINUTE

# A word is a maximal run of ASCII letters, digits and underscore; every
# other character, non-ASCII letters included, separates words.
WORD_PATTERN = r"[A-Za-z0-9_]+"
# Text that makes a regex splitter emit a leading empty word: empty text, or
# separators followed by a word character.
LEADING_EMPTY_WORD_PATTERN = r"^([^A-Za-z0-9_]+[A-Za-z0-9_]|\z)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c: str | Column) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(col(c))


def event_time(c: str | Column = "viewed_at") -> Column:
    """The payload time truncated to the millisecond, as the log stores it."""
    return F.date_trunc("millisecond", col(c))


def floor_time(c: str | Column, step_us: int) -> Column:
    """Floor a timestamp to an epoch-aligned multiple of ``step_us``."""
    us = micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us)))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(c) / F.lit(DAY)).cast("int"))


def iso_millis(c: str | Column) -> Column:
    """ISO-8601 UTC text with millisecond precision and a ``Z`` suffix.

    Built from epoch arithmetic, so the text is UTC whatever the session time
    zone is.
    """
    us = micros(c)
    of_day = F.pmod(us, F.lit(DAY))

    def part(value: Column, width: int) -> Column:
        return F.lpad(value.cast("long").cast("string"), width, "0")

    return F.concat(
        utc_date(c).cast("string"), F.lit("T"),
        part(F.floor(of_day / F.lit(60 * MINUTE)), 2), F.lit(":"),
        part(F.floor(F.pmod(of_day, F.lit(60 * MINUTE)) / F.lit(MINUTE)), 2), F.lit(":"),
        part(F.floor(F.pmod(of_day, F.lit(MINUTE)) / F.lit(SECOND)), 2), F.lit("."),
        part(F.floor(F.pmod(of_day, F.lit(SECOND)) / F.lit(MS)), 3), F.lit("Z"))


def words(c: str | Column) -> Column:
    """Array of the words of a text, in text order."""
    return F.regexp_extract_all(col(c), F.lit(WORD_PATTERN), 0)


def doc_id(topic: str, partition: str | Column = "partition_no",
           offset: str | Column = "log_offset") -> Column:
    """Identity of a log record as ``topic+partition+offset``."""
    return F.concat_ws("+", F.lit(topic), col(partition).cast("string"), col(offset).cast("string"))
