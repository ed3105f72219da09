"""Service-day parsing for the drifting date formats of the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake.functions.text import trim_spaces


def clean_day(col: Column | str) -> Column:
    """Parse a service day written dd/MM/yyyy, dd/MM/yy (year 20yy) or yyyy-MM-dd.

    The whole trimmed text must match one format, with two-digit day and month,
    and name a real date; anything else is NULL.  Two-digit years are read in
    2000-2099 by rebuilding a four-digit year, which keeps the rule explicit.
    """
    t = trim_spaces(col)
    long_year = F.try_to_date(t, "dd/MM/yyyy")
    short_year = F.try_to_date(
        F.concat(F.substring(t, 1, 6), F.lit("20"), F.substring(t, 7, 2)), "dd/MM/yyyy"
    )
    iso = F.try_to_date(t, "yyyy-MM-dd")
    return (
        F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), long_year)
        .when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z"), short_year)
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso)
    )


def month_start(day: Column | str) -> Column:
    """First day of the day's month, as a DATE (NULL stays NULL)."""
    d = F.col(day) if isinstance(day, str) else day
    return F.trunc(d, "month")
