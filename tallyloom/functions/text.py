"""Text normalisation that stays inside the JVM.

Spark has no built-in Unicode normaliser, but it ships ICU4J for collations, so
NFC composition and full case folding are called through ``try_reflect``; rows
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nfc(text: Column | str) -> Column:
    """Unicode NFC form of the text (NULL stays NULL)."""
    c = _c(text)
    return F.when(
        c.isNotNull(),
        F.try_reflect(
            F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)
        ),
    )


def case_fold(text: Column | str) -> Column:
    """Full Unicode case folding ('ß' folds to 'ss'), for caseless comparison."""
    c = _c(text)
    return F.when(
        c.isNotNull(),
        F.try_reflect(
            F.lit("com.ibm.icu.lang.UCharacter"), F.lit("foldCase"), c, F.lit(True)
        ),
    )


# White space trimmed at both ends: space, tab, newline, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(_c(text), F.lit(WHITE_SPACE))


def collapse_space(text: Column | str) -> Column:
    """Trim and collapse inner runs of white space to a single space."""
    return F.regexp_replace(strip_space(text), r"\s+", " ")


def normalize_name(text: Column | str) -> Column:
    """NFC, trimmed, inner white space collapsed; empty text becomes NULL."""
    v = collapse_space(nfc(text))
    return F.when(v != F.lit(""), v)


def strip_accents(text: Column | str) -> Column:
    """Text with combining marks removed after canonical decomposition ('ñ' -> 'n')."""
    c = _c(text)
    decomposed = F.when(
        c.isNotNull(),
        F.try_reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), c, F.lit(False)),
    )
    return F.regexp_replace(decomposed, r"\p{M}+", "")


def match_key(text: Column | str) -> Column:
    """Caseless, accent-free, space-normalised form used to match names."""
    return case_fold(collapse_space(strip_accents(text)))
