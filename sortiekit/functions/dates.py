"""Mission dates: strict parsing of keyed date text, month and year buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of a keyed mission date: month/day/four-digit year, or ISO.
US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_mission_date(text: Column | str) -> Column:
    """Text to ``date``; null for anything that is not a real calendar day.

    Accepts ``M/d/yyyy`` (one or two digits for month and day) and ``yyyy-MM-dd``.
    The whole text must match: surrounding spaces, two-digit years, impossible
    days (2/30/1944) and words give null instead of failing the job. The shape is
    checked first so the strict resolver only sees candidate dates.
    """
    c = F.col(text) if isinstance(text, str) else text
    return (
        F.when(c.rlike(US_DATE_SHAPE), F.try_to_date(c, "M/d/yyyy"))
        .when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
    )


def month_bucket(date: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text (null stays null)."""
    c = F.col(date) if isinstance(date, str) else date
    return F.date_format(c, "yyyy-MM")


def year_of(date: Column | str) -> Column:
    """Calendar year of a date as ``bigint``."""
    c = F.col(date) if isinstance(date, str) else date
    return F.year(c).cast("bigint")


def year_range_predicate(date: Column | str, year: int) -> Column:
    """``date`` within one calendar year, written as a half-open range so Parquet
    statistics and partition pruning can use it."""
    c = F.col(date) if isinstance(date, str) else date
    return (c >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (
        c < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    )
