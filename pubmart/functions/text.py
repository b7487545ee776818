"""Text helpers: title choice, previews and country codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chosen_title(title: Column, alternative: Column) -> Column:
    """``title`` unless null or empty, else ``alternative`` unless null or empty.

    A title made only of spaces counts as present and is kept as it is.
    """
    return F.coalesce(F.nullif(title, F.lit("")), F.nullif(alternative, F.lit("")))


def left(text: Column, n: int) -> Column:
    """The first ``n`` characters (code points) of ``text``; null stays null."""
    return F.substring(text, 1, n)


def two_letter_country(code: Column) -> Column:
    """First two characters of a country code; an empty result is null."""
    return F.nullif(F.substring(code, 1, 2), F.lit(""))
