"""Column -> Column helpers for dates, labels, codes and tickers.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quarter_label(date) -> Column:
    """Calendar quarter of a date as ``YYYY-Qn``."""
    d = _c(date)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def quarter_of_year(label) -> Column:
    """The ``Qn`` part of a ``YYYY-Qn`` label."""
    return F.split_part(_c(label), F.lit("-"), F.lit(2))


def month_end(date) -> Column:
    """Roll a date to its month end; a month end stays put."""
    return F.last_day(_c(date))


def quarter_end(date) -> Column:
    """Last day of the calendar quarter holding ``date``."""
    d = _c(date)
    return F.last_day(F.make_date(F.year(d), F.quarter(d) * 3, F.lit(1)))


def parse_month(text) -> Column:
    """``YYYY-MM`` (or a longer date text's first 7 characters) to that month's end."""
    return F.last_day(F.try_to_date(F.substring(_c(text), 1, 7), "yyyy-MM"))


def month_label(date) -> Column:
    """A date as ``yyyy-MM``."""
    return F.date_format(_c(date), "yyyy-MM")


def parse_yyyymmdd(value) -> Column:
    """A numeric ``yyyymmdd`` date, optionally with a trailing ``.0``; invalid gives null."""
    text = F.substring_index(_c(value).cast("string"), ".", 1)
    return F.try_to_date(text, "yyyyMMdd")


def parse_offset_timestamp(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss+hh:mm`` text to the zone-free UTC wall-clock time; invalid gives null.

    The parsed instant is read back in the session zone and then moved to
    UTC, so the result does not depend on the session's time zone.
    """
    instant = F.try_to_timestamp(_c(text), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))


def industry_group(sic) -> Column:
    """First two characters of the industry code left-padded to four digits; null stays null."""
    s = _c(sic)
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.substring(F.lpad(s.cast("string"), 4, "0"), 1, 2)
    )


def fiscal_quarter(fp) -> Column:
    """The number of quarters that a fiscal period's year-to-date figures cover: Q1 1, Q2 2, Q3 3, FY 4; else null."""
    return F.when(_c(fp) == "Q1", 1).when(_c(fp) == "Q2", 2).when(_c(fp) == "Q3", 3).when(_c(fp) == "FY", 4)


def normalize_ticker(col) -> Column:
    """Upper-case and trim a ticker."""
    return F.upper(F.trim(_c(col)))


def scale_round(col, unit: float = 1.0, places: int = 2) -> Column:
    """Divide by ``unit`` and round half-to-even."""
    return F.bround(_c(col) / F.lit(unit), places)


def is_ytd(fp="fp", qtrs="qtrs") -> Column:
    """Year-to-date statement rows: any Q1, Q2 with 2 quarters, Q3 with 3, FY with 4."""
    p, q = _c(fp), _c(qtrs)
    return (
        (p == "Q1")
        | ((p == "Q2") & (q == 2))
        | ((p == "Q3") & (q == 3))
        | ((p == "FY") & (q == 4))
    )
