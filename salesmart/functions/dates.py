"""Date and time columns: reading the feed's texts and calendar parts.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, optionally followed by a space and a clock time with an optional
# fraction of a second: 2012-02-29, 2012-02-29 00:00:00, 2012-02-29 00:00:00.000
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd[ HH:mm:ss[.f]]`` text as a timestamp; a bare date is midnight.

    Text of any other shape, impossible days (2012-02-30) and impossible clock
    times give NULL instead of an error, whatever the session's ANSI or
    parser-policy settings.  A timestamp passes through unchanged.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("timestamp"))


def parse_timestamp_ntz(c: Column | str) -> Column:
    """As :func:`parse_timestamp`, as a wall-clock time without zone."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def landed_at(arrival: str = "arrival_time", event: str = "event_time") -> Column:
    """The arrival-time text read as a timestamp; the send time where the
    arrival text is NULL (an unreadable arrival text stays NULL)."""
    return F.when(F.col(arrival).isNull(), parse_timestamp(event)).otherwise(
        parse_timestamp(arrival)
    )


def order_date(c: Column | str = "order_date") -> Column:
    """The day named by an order-date text, or NULL when it names no real day."""
    return parse_timestamp(c).cast("date")


def date_key(d: Column | str) -> Column:
    """Encode a date as the integer yyyyMMdd; NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday, false otherwise (a NULL date included)."""
    return F.coalesce(F.dayofweek(_col(d)).isin(1, 7), F.lit(False))


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, zone ignored.

    The wall-clock parts are rebuilt as a UTC instant, so no zone's
    daylight-saving shift enters (casting to ``timestamp`` would use the
    session's zone).
    """
    instant = F.make_timestamp(
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        F.minute(ts),
        F.date_part(F.lit("SECOND"), ts),
        F.lit("UTC"),
    )
    return F.unix_micros(instant)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (wall-clock times), rounded down."""
    micros = wall_clock_micros(end) - wall_clock_micros(start)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
