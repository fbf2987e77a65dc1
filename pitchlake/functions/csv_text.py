"""SQL expressions for parsing and validating the CSV dialect of the source files.

Fields are comma-separated. A field that starts with a double quote may contain commas, line breaks
and doubled quotes, and must end with a closing quote. Quotes elsewhere are literal characters, as
are backslashes. These expressions are needed because Spark's CSV reader silently repairs malformed
quoting. The patterns use possessive quantifiers, so they run in linear time on any input.
"""

from collections.abc import Iterable

from pitchlake.functions.typed_text import SAFE_TYPE_PATTERNS, matches_sql

_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_UNQUOTED_FIELD = r'(?:[^",][^,]*)?+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|{_UNQUOTED_FIELD})'


def well_quoted_sql(record: str) -> str:
    """Return SQL that checks that every quoted field in a record ends with its closing quote."""
    return matches_sql(record, f"{_FIELD}(?:,{_FIELD})*+")


def strictly_quoted_sql(record: str) -> str:
    """Return SQL that checks that a record has valid quoting and no quotes in unquoted fields."""
    field_pattern = f'(?>"{_QUOTED_TEXT}"|[^",]*+)'
    return matches_sql(record, f"{field_pattern}(?:,{field_pattern})*+")


def fast_validation_sql(record: str, data_types: Iterable[str]) -> str:
    """Return a single-regex SQL check that accepts nearly all valid records and no invalid ones."""
    field_patterns = (
        (
            f"(?:{SAFE_TYPE_PATTERNS[data_type]})?+"
            if data_type in SAFE_TYPE_PATTERNS
            else _FIELD
        )
        for data_type in data_types
    )
    return matches_sql(record, ",".join(field_patterns))


def split_fields_sql(record: str) -> str:
    """Return SQL that splits a record into an array of unquoted fields; null on invalid quoting."""
    return f"""
        CASE
            WHEN NOT contains({record}, '"') THEN split({record}, ',')
            WHEN {well_quoted_sql(record)} THEN transform(
                regexp_extract_all(concat({record}, ','), r'({_FIELD}),', 1),
                field -> if(
                    startswith(field, '"'),
                    replace(substr(field, 2, length(field) - 2), r'""', '"'),
                    field))
        END"""


def has_unclosed_quote_sql(text: str) -> str:
    """Return SQL that checks whether an otherwise well-formed record ends inside a quoted field."""
    return matches_sql(text, f'(?:{_FIELD},)*+"{_QUOTED_TEXT}')


def field_count_sql(record: str) -> str:
    """Return SQL that counts the fields in a record with valid quoting."""
    return f"regexp_count(concat({record}, ','), r'{_FIELD},')"
