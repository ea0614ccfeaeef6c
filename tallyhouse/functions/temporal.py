"""Time parsing and date helpers.

Feeds send ISO text with ``T`` or a space, optional fractions, and sometimes a
``Z`` or a ``+hh:mm`` offset.  The warehouse keeps the wall-clock time as
written: an offset is dropped without shifting the time, and a date alone means
midnight.  Everything is ``TIMESTAMP_NTZ`` so the session zone never applies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, optional time (hh:mm[:ss[.fraction]]), optional Z or numeric offset
_ISO = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
)


def parse_wallclock(col: Column) -> Column:
    """ISO date or date-time text to TIMESTAMP_NTZ, keeping the written wall-clock.

    Returns null for null input and for text that does not parse; callers that
    must reject bad text compare ``col.isNotNull()`` with the result.
    """
    day = F.regexp_extract(col, _ISO, 1)
    clock = F.regexp_extract(col, _ISO, 2)
    text = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    return F.when(day == "", F.lit(None).cast("timestamp_ntz")).otherwise(
        text.try_cast("timestamp_ntz")
    )


def date_key(col: Column) -> Column:
    """A date as the ``YYYYMMDD`` text used in landing file names."""
    return F.date_format(col, "yyyyMMdd")


def load_time_for(day: Column) -> Column:
    """The scheduled load time of a day's run: the next day at 01:00:00."""
    return F.make_timestamp_ntz(
        F.year(F.date_add(day, 1)), F.month(F.date_add(day, 1)), F.dayofmonth(F.date_add(day, 1)),
        F.lit(1), F.lit(0), F.lit(0),
    )


def load_time_literal(day: dt.date) -> dt.datetime:
    """Python value of :func:`load_time_for` for one day."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(1, 0, 0))
