"""Cleaning of numbers delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.text import WHITE_SPACE

# A signed run of ASCII digits: the only shape accepted after dots are removed.
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def parse_grouped_int(text: Column | str) -> Column:
    """Read a count written with '.' as thousands separator as a 64-bit integer.

    White space around the text is removed and every '.' is deleted, so '1.234'
    gives 1234 and '12.5' gives 125.  Anything that is then not a signed run of
    ASCII digits ('1.234,5', 'n/a', '..', '', NULL) or that does not fit in 64 bits
    gives NULL.  The expression never raises, whatever the ANSI setting.

    The digit check runs before the cast on purpose: a failing cast is far slower
    than a pattern test, and most non-numbers are rejected by the test.
    """
    c = F.col(text) if isinstance(text, str) else text
    digits = F.replace(F.btrim(c, F.lit(WHITE_SPACE)), F.lit("."), F.lit(""))
    return F.when(digits.rlike(_SIGNED_DIGITS), digits.try_cast("bigint"))
