"""Placement time parsing and UTC bucketing.

The log stores time as text: ``yyyy-MM-dd HH:mm:ss``, an optional fraction of
one to six digits, one blank, then ``UTC`` or an offset ``±HH:MM``.  Anything
else (null, blank, other layouts, impossible dates) has no time.

Bucketing is done on epoch microseconds, so the UTC date and hour do not depend
on the session or machine time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted placement time text: date, time, optional 1-6 digit fraction, blank, UTC or ±HH:MM.
PLACEMENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})? (UTC|[+-]\d{2}:\d{2})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Letters of a time pattern, with the text each stands for.
PATTERN_FIELDS: dict[str, str] = {
    "yyyy": r"\d{4}", "MM": r"\d{2}", "dd": r"\d{2}", "HH": r"\d{2}", "mm": r"\d{2}", "ss": r"\d{2}",
    "SSS": r"\d{1,3}", "z": r"UTC|[+-]\d{2}:\d{2}", "X": r"Z|[+-]\d{2}:\d{2}",
}


def parse_with_pattern(text: Column | str, pattern: str) -> Column:
    """The instant in ``text`` if the whole text has the form of ``pattern``, else null.

    ``pattern`` is made of ``PATTERN_FIELDS``, other signs as they are, and text in
    single quotes.  Date and time down to the second are required; without a
    zone the time is UTC.
    """
    form, groups = "^", {}
    for quoted, letters, _, sign in re.findall(r"'([^']*)'|(([A-Za-z])\3*)|([^A-Za-z'])", pattern):
        if letters:
            if letters not in PATTERN_FIELDS or letters in groups:
                raise ValueError(f"cannot read {letters!r} in time pattern {pattern!r}")
            groups[letters] = len(groups) + 1
            form += f"({PATTERN_FIELDS[letters]})"
        else:
            form += re.escape(quoted or sign)
    missing = {"yyyy", "MM", "dd", "HH", "mm", "ss"} - set(groups)
    if missing:
        raise ValueError(f"time pattern {pattern!r} lacks {', '.join(sorted(missing))}")
    usual = "${yyyy}-${MM}-${dd} ${HH}:${mm}:${ss}" + (".${SSS}" if "SSS" in groups else "")
    usual += " ${z}" if "z" in groups else " ${X}" if "X" in groups else " UTC"
    usual = re.sub(r"\$\{(\w+)\}", lambda field: f"${groups[field[1]]}", usual)
    c, form = _col(text), form + r"\z"
    return F.when(c.rlike(form), F.regexp_replace(c, form, usual).try_cast("timestamp"))


def parse_placement_time(text: Column | str, pattern: str | None = None) -> Column:
    """The instant written in ``text``, with its fraction; null when the text is not a valid time.

    ``pattern`` reads logs that write time in another form (see ``parse_with_pattern``).

    The pattern check makes the layout strict; Spark's cast reads the zone
    suffix (`` UTC`` or `` ±HH:MM``) itself, so the instant never depends on the
    session time zone, and ``try_cast`` turns impossible dates into null under
    ANSI mode.  The expression is kept small on purpose: it is inlined wherever
    ``ts`` is used, and large inlined trees make generated code too big to be
    compiled by the JIT.
    """
    if pattern is not None:
        return parse_with_pattern(text, pattern)
    c = _col(text)
    return F.when(c.rlike(PLACEMENT_TIME_PATTERN), c.try_cast("timestamp"))


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def floor_micros(ts: Column | str, width_micros: int) -> Column:
    """Epoch microseconds of ``ts`` rounded down to a multiple of ``width_micros``."""
    us = epoch_micros(ts)
    return F.floor(us / F.lit(width_micros)) * F.lit(width_micros)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return F.pmod(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """Day of month, 1-31, of the UTC date."""
    return F.dayofmonth(utc_date(ts))


def hour_start(ts: Column | str) -> Column:
    return F.timestamp_micros(floor_micros(ts, MICROS_PER_HOUR))


def floor_to_seconds(ts: Column | str, seconds: int = 1) -> Column:
    """``ts`` cut down to a whole multiple of ``seconds`` since the epoch."""
    return F.timestamp_micros(floor_micros(ts, seconds * MICROS_PER_SECOND))


def date_label(date: Column | str) -> Column:
    """A date written ``yyyy/MM/dd``."""
    return F.date_format(_col(date), "yyyy/MM/dd")


def utc_instant(at: str | dt.datetime) -> Column:
    """A given instant as a column; without a zone it is UTC, whatever the session's zone."""
    value = dt.datetime.fromisoformat(at) if isinstance(at, str) else at
    value = value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value
    since = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)))
