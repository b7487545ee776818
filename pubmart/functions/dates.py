"""Resolution of a work's publication date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date that stands for an unknown publication date.
UNKNOWN_DATE = dt.date(1900, 1, 1)

# A four-digit year, a month of one or two digits and a day of one or two digits.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def resolve_date(date_text: Column, year: Column) -> Column:
    """Date from the first ten characters of ``date_text``, else 1 January of ``year``.

    The text must be a real calendar date in years 1-9999 and nothing else;
    otherwise a year of 1-9999 gives its first of January, and anything else
    gives :data:`UNKNOWN_DATE`.
    """
    head = F.substring(date_text, 1, 10)
    parsed = F.when(
        head.rlike(_DATE_TEXT) & (F.substring(head, 1, 4) != "0000"),
        F.try_to_date(head, "yyyy-M-d"),
    )
    from_year = F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(1)))
    return F.coalesce(parsed, from_year, F.lit(UNKNOWN_DATE))


# The same rule in portable SQL, for a date text {t} and a year {y}.
RESOLVE_DATE_SQL = (
    "COALESCE(CASE WHEN regexp_full_match(substr({t}, 1, 10), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    "AND TRY_CAST(split_part(substr({t}, 1, 10), '-', 1) AS INTEGER) >= 1 "
    "THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(split_part(substr({t}, 1, 10), '-', 1) AS INTEGER), "
    "TRY_CAST(split_part(substr({t}, 1, 10), '-', 2) AS INTEGER), "
    "TRY_CAST(split_part(substr({t}, 1, 10), '-', 3) AS INTEGER)) AS DATE) END, "
    "CASE WHEN {y} BETWEEN 1 AND 9999 THEN make_date({y}, 1, 1) END, DATE '1900-01-01')"
)
