"""Date expressions: lenient and strict parsing of date text, next trading day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def next_trading_day(date) -> Column:
    """First Monday-to-Friday date strictly after ``date``; no holiday calendar.

    ``dayofweek`` is 1 for Sunday through 7 for Saturday, so Friday moves three
    days, Saturday two and every other day one.
    """
    d = _col(date)
    dow = F.dayofweek(d)
    step = F.when(dow == 6, 3).when(dow == 7, 2).otherwise(1)
    return F.date_add(d, step)


def strict_iso_date(text) -> Column:
    """``yyyy-MM-dd`` text of a real calendar date as a date, else null."""
    t = _col(text)
    shaped = (F.length(t) == 10) & t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(t, "yyyy-MM-dd"))


def lenient_quote_date(text) -> Column:
    """Provider date text as a date.

    Valid when the first ten characters are a real ``yyyy-MM-dd`` date and the rest
    is empty or starts with a space or ``T`` (a time, maybe with an offset, which
    is ignored). Anything else - null, junk, impossible dates - gives null.
    """
    t = _col(text)
    head = F.substring(t, 1, 10)
    rest = F.substring(t, 11, 1)
    tail_ok = (F.length(t) == 10) | rest.isin(" ", "T")
    return F.when(tail_ok, strict_iso_date(head))


def is_malformed_mark(text) -> Column:
    """True for stored watermark text that is neither empty/null nor a real yyyy-MM-dd date."""
    t = _col(text)
    return t.isNotNull() & (t != "") & strict_iso_date(t).isNull()


def weekdays_through(date) -> Column:
    """Number of Monday-to-Friday dates from Monday 1970-01-05 through ``date``.

    Differences of this count give weekdays between two dates without expanding
    the range.
    """
    x = F.datediff(_col(date), F.lit("1970-01-05").cast("date"))
    return F.floor(x / 7) * 5 + F.least(F.pmod(x, F.lit(7)) + 1, F.lit(5))
