"""Release-date text parsing.

The service returns release dates as text of varying precision (``2020``,
``2020-05``, ``2020-05-17``) plus junk.  The catalog judges a date only by its
year: the text before the first ``-`` read as a base-10 integer of ASCII
digits.  Everything here is a built-in Column expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[0-9]+\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits_to_long(text: Column) -> Column:
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def date_part(release_date: Column | str, index: int) -> Column:
    """The ``index``-th (1-based) ``-``-separated part of the text; null when absent."""
    parts = F.split(_as_col(release_date), "-", -1)
    return F.try_element_at(parts, F.lit(index))


def release_year(release_date: Column | str) -> Column:
    """Integer before the first ``-`` (the whole text when none); null unless ASCII digits."""
    return _digits_to_long(F.split_part(_as_col(release_date), F.lit("-"), F.lit(1)))


def release_month(release_date: Column | str) -> Column:
    """Month between the first and second ``-`` when it is ASCII digits in 1..12, else null."""
    month = _digits_to_long(date_part(release_date, 2))
    return F.when(month.between(1, 12), month)


def quarter(release_date: Column | str) -> Column:
    """Calendar quarter of the month; null when the month is missing or invalid."""
    return F.ceil(release_month(release_date) / F.lit(3)).cast("bigint")


def in_year_range(release_date: Column | str, start: int = 2010, end: int = 2025) -> Column:
    """Inclusive year check; null or unparsable dates are false."""
    return F.coalesce(release_year(release_date).between(start, end), F.lit(False))


_YEAR = r"[0-9]{4}"
_MONTH = r"[0-9]{2}"


def date_precision(release_date: Column | str) -> Column:
    """``year``, ``month`` or ``day`` for text that is a valid date of that precision, else null.

    Accepted: ``YYYY``; ``YYYY-MM`` with month 1..12; ``YYYY-MM-DD`` that is a
    real calendar date.  Digits are ASCII and there are no spaces.
    """
    d = _as_col(release_date)
    month = date_part(d, 2).try_cast("int")
    day_date = F.try_to_date(d, "yyyy-MM-dd")
    return (
        F.when(d.rlike(rf"\A{_YEAR}\z"), F.lit("year"))
        .when(d.rlike(rf"\A{_YEAR}-{_MONTH}\z") & month.between(1, 12), F.lit("month"))
        .when(
            d.rlike(rf"\A{_YEAR}-{_MONTH}-{_MONTH}\z")
            & day_date.isNotNull()
            & (F.date_format(day_date, "yyyy-MM-dd") == d),
            F.lit("day"),
        )
    )


def day_date(release_date: Column | str) -> Column:
    """The calendar date for full ``YYYY-MM-DD`` text that is a real date, else null."""
    d = _as_col(release_date)
    return F.when(date_precision(d) == "day", F.try_to_date(d, "yyyy-MM-dd"))
