"""Date expressions for compact ``yyyyMMdd`` dates.

The ledger stores dates as strings such as ``20140301``. Dirty values occur
(``20140231``, ``2014-03-05``, ``0``, surrounding spaces), so parsing is strict:
anything that is not eight digits forming a real calendar date becomes null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_FORMAT = "yyyyMMdd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_date(c: Column | str, trim: bool = True) -> Column:
    """Parse a ``yyyyMMdd`` string into a DATE, or null when it is not one.

    With ``trim`` the surrounding spaces are removed first. The digit check
    keeps out forms the date parser would otherwise read leniently.
    """
    s = F.trim(_col(c)) if trim else _col(c)
    return F.when(s.rlike(r"^[0-9]{8}\z"), F.try_to_date(s, COMPACT_FORMAT))


def compact_date_prefilter(c: Column | str, start: dt.date | None, end: dt.date | None) -> Column:
    """A superset predicate on the raw string that the Parquet reader can push down.

    A value whose trimmed form is a date in ``[start, end]`` either starts with
    a space (so sorts before ``'0'``) or starts with that date's digits and
    carries only trailing spaces, so it sorts between ``start`` and
    ``end + '~'``. The exact test is :func:`compact_date` afterwards; this
    predicate only lets the scan skip row groups by their min/max statistics.
    """
    raw = _col(c)
    conds = []
    if start is not None:
        conds.append(raw >= F.lit(start.strftime("%Y%m%d")))
    if end is not None:
        conds.append(raw <= F.lit(end.strftime("%Y%m%d") + "~"))
    if not conds:
        return F.lit(True)
    bounded = conds[0]
    for extra in conds[1:]:
        bounded = bounded & extra
    return bounded | (raw < F.lit("0"))


def format_compact(c: Column | str) -> Column:
    """Render a DATE as ``yyyyMMdd``."""
    return F.date_format(_col(c), COMPACT_FORMAT)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a DATE."""
    return F.trunc(_col(c), "month")


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """Year, month and day of week (Sunday is 1, Saturday 7) of a DATE."""
    d = _col(c)
    return {"year": F.year(d), "month": F.month(d), "dayofweek": F.dayofweek(d)}
