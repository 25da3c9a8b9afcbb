"""Wall-clock time parsing, formatting and step arithmetic.

Series arithmetic is done on epoch seconds: flooring to a step and shifting by
a day or a week are then exact integer operations that do not depend on the
session time zone's daylight-saving rules.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
MINUTE_FORMAT = "yyyy-MM-dd HH:mm:00"
DAY_FORMAT = "yyyy-MM-dd"

# Forecast granularities: label -> step in seconds.
GRANULARITY_SECONDS = {"15m": 900, "1m": 60}
DAY_SECONDS = 86400
WEEK_SECONDS = 7 * DAY_SECONDS


def parse_exact(col: Column | str, pattern: str = SECOND_FORMAT) -> Column:
    """Parse text that matches ``pattern`` exactly; anything else is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(pattern))


def parse_lenient(col: Column | str) -> Column:
    """Accept 'yyyy-MM-dd' or 'yyyy/MM/dd', a space or 'T', then 'HH:mm' or 'HH:mm:ss'."""
    c = F.col(col) if isinstance(col, str) else col
    shape = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?$"
    canon = F.regexp_replace(F.regexp_replace(c, "/", "-"), "T", " ")
    canon = F.when(F.length(canon) == 16, F.concat(canon, F.lit(":00"))).otherwise(canon)
    return F.when(c.rlike(shape), F.try_to_timestamp(canon, F.lit(SECOND_FORMAT)))


def fmt_second(ts: Column) -> Column:
    return F.date_format(ts, SECOND_FORMAT)


def fmt_day(ts: Column) -> Column:
    return F.date_format(ts, DAY_FORMAT)


def epoch(ts: Column) -> Column:
    """Seconds since the epoch as a long."""
    return F.unix_seconds(ts.cast("timestamp"))


def from_epoch(sec: Column) -> Column:
    return F.timestamp_seconds(sec)


def floor_epoch(sec: Column, step: Column | int) -> Column:
    s = F.lit(step) if isinstance(step, int) else step
    return F.floor(sec / s).cast("long") * s


def as_datetime(now) -> datetime:
    """Accept a ``datetime`` or 'yyyy-MM-dd HH:mm[:ss]' text."""
    if isinstance(now, datetime):
        return now.replace(tzinfo=None)
    text = str(now).strip().replace("T", " ").replace("/", "-")
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            pass
    raise ValueError(f"cannot read forecast time {now!r}")


def ts_literal(now) -> Column:
    """A wall-clock timestamp literal built from text, so no Python time zone is involved."""
    return F.to_timestamp(F.lit(as_datetime(now).strftime("%Y-%m-%d %H:%M:%S")), SECOND_FORMAT)
