"""Title and text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = " "

# Leading or trailing Unicode white space (U+00A0 included).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# Maximal runs of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner characters stay."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def normalize_title(c: Column) -> Column:
    """Every U+00A0 becomes a space, then outer white space is trimmed.

    Idempotent; NULL stays NULL. Used for display and for matching titles
    shown to users against the catalogue.
    """
    return strip_unicode(F.translate(c, NBSP, " "))


def build_text(title: Column, keywords: Column) -> Column:
    """Text-model input: the stripped title, a space, then the keywords with
    each pipe turned into a space. Inner U+00A0 of the title is kept."""
    return F.concat(strip_unicode(title), F.lit(" "), F.translate(keywords, "|", " "))


def words(text: Column) -> Column:
    """Lower-cased maximal runs of letters and digits, in text order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def trimmed(c: Column) -> Column:
    """Outer Unicode white space removed (alias of strip_unicode for verdict text)."""
    return strip_unicode(c)
