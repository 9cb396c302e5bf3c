"""Column expressions for cleaning and parsing manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

from starmart.rules import NOT_APPLICABLE

# Unicode whitespace and the separators U+001C to U+001F. Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Sentinel strings that exports write for missing values. Case-sensitive.
MISSING_MARKERS = ("", "nan", "None", "NaT")

_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)(?:\.0*)?\s*\z"


def _replace_missing(text: Column, missing_markers: tuple[str, ...]) -> Column:
    return when(~text.isin(*missing_markers), text).otherwise(NOT_APPLICABLE)


def clean_text(text: Column) -> Column:
    """Trim whitespace, then replace missing values with ``NOT_APPLICABLE``."""
    return _replace_missing(btrim(text, lit(WHITE_SPACE)), MISSING_MARKERS)


def replace_blank(text: Column) -> Column:
    """Replace null, empty and single-space strings with ``NOT_APPLICABLE``; leave others as is."""
    return _replace_missing(text, ("", " "))


def has_meaningful_text(text: Column) -> Column:
    """Check that ``text`` is not blank, ``NOT_APPLICABLE`` or a null sentinel, ignoring case."""
    return ~lower(clean_text(text)).isin(NOT_APPLICABLE.lower(), "nan", "none")


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the first and last name with a space, or return null if both are missing."""
    return nullif(trim(concat_ws(" ", first_name, last_name)), lit(""))


def whole_number(text: Column) -> Column:
    """Parse strings such as ``3``, `` 003 `` or ``3.0`` as a bigint; return null for non-integers.

    The value is never cast to a double, so 64-bit integers keep their full precision.
    """
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def lower_and_strip_accents(text: Column) -> Column:
    """Lowercase Spanish text and strip accents, in both composed and decomposed Unicode forms."""
    return translate(regexp_replace(lower(text), r"\p{M}", ""), "áéíóúüñ", "aeiouun")


def words(text: Column) -> Column:
    """Tokenize text into words after ``lower_and_strip_accents``. Null returns an empty array."""
    return regexp_extract_all(
        lower_and_strip_accents(coalesce(text, lit(""))), lit(r"\p{L}+"), 0
    )
