"""Normalisation of entity ids to their short form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The URL prefix that the feed puts in front of short ids.
DEFAULT_ID_PREFIX = "https://ids.example/"

# Every Unicode white-space character (tabs, line breaks, no-break spaces...).
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def clean_id(raw: Column, prefix: str = DEFAULT_ID_PREFIX) -> Column:
    """Short clean form of a raw id, or null when nothing usable remains.

    White space is stripped from both ends. A value that then starts with
    ``prefix`` (exact, case-sensitive) keeps only the text after its last
    ``/``; any other value passes unchanged. An empty result is null.
    """
    stripped = F.trim(raw, F.lit(WHITE_SPACE))
    short = F.when(
        stripped.startswith(prefix), F.substring_index(stripped, "/", -1)
    ).otherwise(stripped)
    return F.when(short != "", short)


def clean_ids(raws: Column, prefix: str = DEFAULT_ID_PREFIX) -> Column:
    """:func:`clean_id` for each element of an array.

    Inside arrays Spark evaluates an expression each time it is named, so every
    step is a pass of its own and each id is stripped once.
    """
    stripped = F.transform(raws, lambda raw: F.trim(raw, F.lit(WHITE_SPACE)))
    short = F.transform(stripped, lambda s: F.when(s.startswith(prefix), F.substring_index(s, "/", -1)).otherwise(s))
    return F.transform(short, lambda s: F.when(s != "", s))


# The same rule in portable SQL, for a value written in place of {x}: strip
# Unicode white space, shorten prefixed ids, empty becomes null.
CLEAN_ID_SQL = (
    "NULLIF(CASE WHEN starts_with(regexp_replace({x}, '^[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+"
    "|[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g'), 'https://ids.example/') "
    "THEN regexp_extract(regexp_replace({x}, '^[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+"
    "|[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g'), '[^/]*$', 0) "
    "ELSE regexp_replace({x}, '^[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+"
    "|[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g') END, '')"
)
