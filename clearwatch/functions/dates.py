"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string patterns: \z, unlike $, does not also match before a final newline.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT = r"^[0-9]{8}\z"


def parse_image_date(text: Column | str) -> Column:
    """Image date text to a date: ``yyyy-MM-dd`` or eight digits ``yyyyMMdd``.

    Anything else, or a day that does not exist in the calendar
    (``2023-02-30``, ``2021-13-01``, ``0000-00-00``), gives null instead of an
    error, so one bad record never fails a whole job.
    """
    c = F.col(text) if isinstance(text, str) else text
    return (
        F.when(c.rlike(_ISO), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(_COMPACT), F.try_to_date(c, "yyyyMMdd"))
    )


def year_month(date: Column | str) -> Column:
    """``yyyy-MM`` text of a date; null for a null date."""
    return F.date_format(date, "yyyy-MM")


def semester(month: Column | str) -> Column:
    """1 for January to June, 2 for July to December, null for null."""
    m = F.col(month) if isinstance(month, str) else month
    return F.when(m <= 6, F.lit(1)).when(m > 6, F.lit(2))


def date_parts(date: Column | str) -> dict[str, Column]:
    """Year, month, day, year-month and semester of a date, by output name."""
    d = F.col(date) if isinstance(date, str) else date
    return {
        "ano": F.year(d),
        "mes": F.month(d),
        "dia": F.dayofmonth(d),
        "ano_mes": year_month(d),
        "semestre": semester(F.month(d)),
    }


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
