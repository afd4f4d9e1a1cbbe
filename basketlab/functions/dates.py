"""Date and time texts of invoice and point-of-sale lines.

Sale days are written month/day/year (``12/1/2010``) and sale times add
hour and minute (``12/1/2010 8:26``).  Parsing is strict: the layout is
checked with a pattern first and the calendar date by ``try_to_date``, so
day-first, ISO, junk and impossible dates all give NULL instead of failing
the job or being read as another date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
TIME_TEXT_PATTERN = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
DAY_ID_PATTERN = r"^[0-9]{8}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_invoice_day(c, fmt: str = "M/d/yyyy") -> Column:
    """Month/day/year text to a date; NULL unless the text is a real date."""
    c = _col(c)
    return F.when(c.rlike(DAY_TEXT_PATTERN), F.try_to_date(c, fmt))


def weekday_name(date_col) -> Column:
    """English full weekday name of a date (Monday ... Sunday)."""
    return F.date_format(_col(date_col), "EEEE")


def is_valid_day_text(c) -> Column:
    """True when the text is month/day/year naming a real date; NULL is invalid."""
    return F.coalesce(parse_invoice_day(c).isNotNull(), F.lit(False))


def is_valid_time_text(c) -> Column:
    """True for a valid day text, one space, hour 0-23, a colon and minutes 00-59."""
    c = _col(c)
    day = F.regexp_extract(c, TIME_TEXT_PATTERN, 1)
    hour = F.regexp_extract(c, TIME_TEXT_PATTERN, 2)
    minute = F.regexp_extract(c, TIME_TEXT_PATTERN, 3)
    ok = (
        c.rlike(TIME_TEXT_PATTERN)
        & parse_invoice_day(day).isNotNull()
        & (hour.cast("int") <= 23)
        & (minute.cast("int") <= 59)
    )
    return F.coalesce(ok, F.lit(False))


def parse_day_id(c) -> Column:
    """A ``yyyyMMdd`` day key (int) to a date; NULL unless eight digits and a real date."""
    text = _col(c).cast("string")
    return F.when(text.rlike(DAY_ID_PATTERN), F.try_to_date(text, "yyyyMMdd"))


def month_number(date_col) -> Column:
    """Month 1-12 of a date, NULL for NULL."""
    return F.month(_col(date_col))


def load_day(ts_col) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts_col))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
