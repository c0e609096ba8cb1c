"""Column expressions shared by batch and streaming jobs.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation; no Python runs per row. Time arithmetic is done on epoch
seconds so that results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.settings import DEFAULT_DETECTION, EARTH_RADIUS_KM, Detection

# Exactly ``yyyy-MM-dd HH:mm:ss`` with a year from 0001 on.
EVENT_TIME_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


NUMBER_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_event_time(text: str | Column) -> Column:
    """Timestamp from the first 19 characters of ``yyyy-MM-dd HH:mm:ss`` text, read as UTC.

    Anything after the seconds (such as ``.0``) is ignored. NULL, short,
    slash-separated or impossible values (``0000-00-00 00:00:00``, 30 February)
    give NULL. The shape is checked first and the calendar check is left to
    Spark's native text-to-timestamp cast, which is several times faster than a
    pattern-based parser.
    """
    head = F.substring(col(text), 1, 19)
    return F.when(head.rlike(EVENT_TIME_SHAPE), F.concat(head, F.lit("Z")).try_cast("timestamp"))


def parse_speed(text: str | Column) -> Column:
    """Measured speed as a double; NULL when the text without surrounding white space is not a finite number.

    The cast alone would also take texts such as ``61d``, ``0x1p3`` and ``NaN``.
    """
    number = F.regexp_replace(col(text), r"(?U)^\s+|\s+$", "")
    value = number.try_cast("double")
    return F.when(number.rlike(NUMBER_SHAPE) & (F.abs(value) < float("inf")), value)


def is_valid_plate(plate: str | Column, settings: Detection = DEFAULT_DETECTION) -> Column:
    """True for a read plate: not NULL and not one of the placeholder texts (exact match)."""
    p = col(plate)
    return p.isNotNull() & ~p.isin(*settings.placeholder_plates)


def epoch_seconds(ts: str | Column) -> Column:
    return F.unix_seconds(col(ts))


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the epoch (UTC)."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def minute_of(ts: str | Column) -> Column:
    return floor_time(ts, 60)


def hour_of(ts: str | Column) -> Column:
    return floor_time(ts, 3600)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_of_day(ts: str | Column) -> Column:
    return F.pmod(F.floor(epoch_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def minute_number(ts: str | Column) -> Column:
    """Whole minutes since the epoch; used as an ordering bucket."""
    return F.floor(epoch_seconds(ts) / F.lit(60)).cast("long")


def utc_text(ts: str | Column, pattern: str) -> Column:
    """Format a timestamp as UTC wall-clock text whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(col(ts), F.current_timezone()), pattern)


def grid_distance_km(x1, y1, x2, y2) -> Column:
    """Street-grid (Manhattan) distance in km between two points given in degrees.

    ``(|x1 - x2| + |y1 - y2|) * pi * R / 180``, with no latitude correction and no
    wrap-around, evaluated in this order of operations.
    """
    return (
        (F.abs(col(x1) - col(x2)) + F.abs(col(y1) - col(y2)))
        * F.pi()
        * F.lit(EARTH_RADIUS_KM)
        / F.lit(180)
    )


def adjusted_gap_s(prev_ts, ts, settings: Detection = DEFAULT_DETECTION) -> Column:
    """Absolute whole-second difference plus the pad, or the same-second gap when equal."""
    diff = F.abs(epoch_seconds(ts) - epoch_seconds(prev_ts))
    return F.when(diff == 0, F.lit(settings.same_second_gap_s).cast("long")).otherwise(
        diff + F.lit(settings.gap_pad_s)
    )


def implied_speed_mps(distance_km, gap_s) -> Column:
    return col(distance_km) * F.lit(1000) / col(gap_s).cast("double")


def is_impossible(speed_mps, distance_km, settings: Detection = DEFAULT_DETECTION) -> Column:
    return (col(speed_mps) > F.lit(settings.speed_mps)) & (
        col(distance_km) > F.lit(settings.distance_km)
    )


def double_text(x: str | Column) -> Column:
    """Shortest decimal text that reads back as the same double, with a fractional digit.

    Spark's cast of a double to string already yields the shortest round-trip
    digits; values from 0.001 up to 10,000,000 come out in plain notation.
    NULL stays NULL.
    """
    return col(x).cast("string")


def flow_key_expr(device: str | Column, time_text: str | Column) -> Column:
    """``device-yyyy-MM-dd-HH-mm``: the first 16 characters of the time text with ':' and ' ' as '-'."""
    t = F.translate(col(time_text), ": ", "--")
    return F.concat(col(device), F.lit("-"), F.substring(t, 1, 16))
