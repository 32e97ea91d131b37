"""Time expressions: epoch seconds to instants and wall clocks, parsing, ages, durations."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: _dt.datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, built from text so no zone is applied."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def ntz_epoch() -> Column:
    return ntz_literal(_dt.datetime(1970, 1, 1))


def utc_instant(epoch_seconds) -> Column:
    """Epoch seconds as a UTC instant (``timestamp``)."""
    return F.timestamp_seconds(_col(epoch_seconds))


def local_wall_clock(epoch_seconds, offset_seconds) -> Column:
    """Epoch seconds shifted by a UTC offset, as a wall-clock ``timestamp_ntz``.

    Built by adding seconds to the NTZ epoch, so the session time zone never
    enters the computation.
    """
    secs = _col(epoch_seconds).cast("long") + _col(offset_seconds).cast("long")
    return F.timestamp_add("SECOND", secs, ntz_epoch())


def observation_times(epoch_seconds, offset_seconds) -> dict[str, Column]:
    """UTC instant, local wall clock and both as 'yyyy-MM-dd HH:mm:ss' text."""
    utc = utc_instant(epoch_seconds)
    local = local_wall_clock(epoch_seconds, offset_seconds)
    return {
        "utc_timestamp": utc,
        "local_timestamp": local,
        "utc_text": F.date_format(utc, WALL_CLOCK_FORMAT),
        "local_text": F.date_format(local, WALL_CLOCK_FORMAT),
    }


def parse_timestamp(c, fmt: str = WALL_CLOCK_FORMAT, *, strict: bool = False,
                    wall_clock: bool = False) -> Column:
    """Parse text to a timestamp.

    ``strict`` fails the job on unparseable text (a batch load that must not
    silently lose rows); otherwise bad text gives NULL (a stream keeps going).
    ``wall_clock`` returns ``timestamp_ntz`` instead of a UTC instant.
    """
    c = _col(c)
    if wall_clock:
        return F.to_timestamp_ntz(c, F.lit(fmt)) if strict else F.try_to_timestamp(
            c, F.lit(fmt)).cast("timestamp_ntz")
    return F.to_timestamp(c, fmt) if strict else F.try_to_timestamp(c, F.lit(fmt))


def calendar_parts(ts) -> dict[str, Column]:
    """Date, hour of day, 'yyyy-MM' month label, ISO weekday number and English day name."""
    ts = _col(ts)
    return {
        "date": F.to_date(ts),
        "hour": F.hour(ts),
        "month": F.date_format(ts, "yyyy-MM"),
        "day_number": (F.weekday(ts) + 1),
        "day_name": F.date_format(ts, "EEEE"),
    }


def age_years(dob, as_of) -> Column:
    """Completed years at ``as_of``.

    Year difference, minus one when as_of's month-day sorts before the birthday's,
    so a 29 February birthday ages on 1 March in other years.  (``months_between``
    would age it on 28 February.)
    """
    dob, as_of = _col(dob), _col(as_of)
    before_birthday = F.date_format(as_of, "MM-dd") < F.date_format(dob, "MM-dd")
    return (F.year(as_of) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def duration_days(start, end) -> Column:
    """(end - start) in fractional days; negative when end precedes start."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)).cast("double") / 86400.0
