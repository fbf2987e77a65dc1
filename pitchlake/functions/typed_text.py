"""Strict parsing of numbers, dates and timestamps from strings.

Spark's casts are lenient: they accept ' 7', '2012-4' and 'NaN'. Loading such values would hide
corrupt files, so a string must match the exact format of its type before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.functions.expressions import quoted

_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
_YEAR = r"(?!0000)[0-9]{4}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_DATE_LENGTH = len("yyyy-MM-dd")
_NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")

# All valid month-day combinations except 29 February.
_NON_LEAP_MONTH_DAYS = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
    r"(?:0[13-9]|1[0-2])-(?:29|30)",
    r"(?:0[13578]|1[02])-31",
)
_SAFE_DATE = rf"{_YEAR}-(?:{'|'.join(_NON_LEAP_MONTH_DAYS)})"

# Expected format of each non-string type.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": _DECIMAL,
    "date": _DATE,
    "timestamp": rf"{_DATE}(?: {_TIME})?",
}

# Stricter patterns that match only in-range values, so validation needs no cast.
SAFE_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": _DECIMAL,
    "date": _SAFE_DATE,
    "timestamp": rf"{_SAFE_DATE}(?: {_TIME})?",
}


def matches_sql(text: str, pattern: str) -> str:
    """Return SQL that checks whether the entire string matches `pattern`."""
    return rf"{text} RLIKE r'\A{pattern}\z'"


def cast_sql(text: str, data_type: str) -> str:
    """Return SQL that casts a well-formed string. Timestamps are UTC in any session time zone."""
    if data_type == "timestamp":
        text = f"concat({text}, if(length({text}) = {_DATE_LENGTH}, ' 00:00:00Z', 'Z'))"
    return f"try_cast({text} AS {data_type})"


def parse_sql(text: str, data_type: str) -> str:
    """Return SQL that parses a string as `data_type`; null if malformed or out of range."""
    return f"if({matches_sql(text, TYPE_PATTERNS[data_type])}, {cast_sql(text, data_type)}, NULL)"


def convert_sql(value: str, source_type: str, target_type: str) -> str:
    """Return SQL that converts a value to `target_type`; null if lossy or ambiguous."""
    if source_type == target_type:
        return value
    if source_type.startswith(_NUMBER_TYPES) and target_type in ("bigint", "double"):
        cast_expr = f"try_cast({value} AS {target_type})"
        return f"if({cast_expr} = {value}, {cast_expr}, NULL)"
    if source_type == "timestamp":
        value = f"timestampadd(MICROSECOND, unix_micros({value}), TIMESTAMP_NTZ '1970-01-01')"
    text = f"string({value})"
    if source_type.startswith("timestamp") and target_type == "date":
        text = f"regexp_replace({text}, ' 00:00:00$', '')"
    return (
        parse_sql(text, target_type)
        if target_type in TYPE_PATTERNS
        else cast_sql(text, target_type)
    )


def utc_timestamp(text: str) -> Column:
    """Trim a string column and parse it as a UTC timestamp (time optional); null if invalid."""
    return F.expr(parse_sql(f"trim({quoted(text)})", "timestamp"))
