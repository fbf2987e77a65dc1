"""String cleaning expressions for names and descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(
    first_name_col: str = "first_name", last_name_col: str = "last_name"
) -> Column:
    """Concatenate first and last name with a space, without trimming; null if either is null."""
    return F.concat(first_name_col, F.lit(" "), last_name_col)


def normalise_name(name_col: str) -> Column:
    """Trim and lowercase a name for case-insensitive matching. Accents are preserved."""
    return F.lower(F.trim(name_col))


def strip_leading_comma(text: str) -> Column:
    """Remove a leading comma and any ASCII whitespace that follows it."""
    return F.regexp_replace(text, r"^,\s*", "")
