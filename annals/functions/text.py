"""Normalisation and parsing of manually entered names and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nine digits always fit in a 32-bit integer.
WHOLE_NUMBER_PATTERN = r"\A[0-9]{1,9}\z"
DECIMAL_NUMBER_PATTERN = r"\A[0-9]{1,9}(?:\.[0-9]+)?\z"


def whole_number(text: Column) -> Column:
    """Parse a string of one to nine ASCII digits as an integer; return null for other input."""
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("int"))


def fold_name(name: Column) -> Column:
    """Normalise to lowercase Unicode NFC, collapsing and trimming spaces but preserving accents."""
    # Spark has no normalisation function, but it ships ICU for its collations.
    nfc_name = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(False)
    )
    return F.when(
        name.isNotNull(), F.trim(F.regexp_replace(F.lower(nfc_name), "[ \t\xa0]+", " "))
    )


def looks_mistyped(name: Column) -> Column:
    """Flag names that are all lower or upper case, or have irregular spacing or combining marks."""
    is_single_case = (name == F.lower(name)) | (name == F.upper(name))
    return is_single_case | name.rlike(r"\A | \z|  |[\t\xa0\p{M}]")


def inches(height: Column) -> Column:
    """Convert a feet-inches height such as ``6-7`` to inches; return null if it is malformed."""
    feet_part, inches_part = (
        F.substring_index(height, "-", index).try_cast("int") for index in (1, -1)
    )
    return F.when(height.rlike(r"\A[0-9]-[0-9]{1,2}\z"), feet_part * 12 + inches_part)
