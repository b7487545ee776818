"""Column expressions shared by the operators; all run inside the JVM."""

from pubmart.functions.dates import UNKNOWN_DATE, resolve_date
from pubmart.functions.ids import DEFAULT_ID_PREFIX, clean_id, clean_ids
from pubmart.functions.numeric import round_half_up_ratio
from pubmart.functions.text import chosen_title, left, two_letter_country

__all__ = [
    "DEFAULT_ID_PREFIX",
    "UNKNOWN_DATE",
    "chosen_title",
    "clean_id",
    "clean_ids",
    "left",
    "resolve_date",
    "round_half_up_ratio",
    "two_letter_country",
]
