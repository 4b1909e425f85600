"""Calendar parts of a date pair and whether the pair crosses a period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(c: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(c)) + 1).cast("int")


def calendar_features(start: Column | str, end: Column | str) -> dict[str, Column]:
    """Duration, weekday, day, month and quarter of both dates, and crossings.

    ``diff_month`` and ``diff_quarter`` compare the month and quarter numbers
    with the year ignored; ``diff_year`` compares the years.
    """
    s, e = _col(start), _col(end)
    return {
        "time_span": F.datediff(e, s).cast("int"),
        "start_wday": iso_weekday(s),
        "end_wday": iso_weekday(e),
        "start_day": F.dayofmonth(s).cast("int"),
        "end_day": F.dayofmonth(e).cast("int"),
        "start_month": F.month(s).cast("int"),
        "end_month": F.month(e).cast("int"),
        "start_quarter": F.quarter(s).cast("int"),
        "end_quarter": F.quarter(e).cast("int"),
        "diff_month": F.month(s) != F.month(e),
        "diff_quarter": F.quarter(s) != F.quarter(e),
        "diff_year": F.year(s) != F.year(e),
    }


def floor_quarter(c: Column | str) -> Column:
    """First day of the calendar quarter."""
    return F.trunc(_col(c), "quarter")
