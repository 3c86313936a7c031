"""Column functions for parsing typed values from manually entered text.

Malformed input returns null and never fails a job, whether or not the session runs in ANSI mode.
The patterns are stricter than Spark's casts, which would also accept '1e3', 'NaN' or '2016-1'.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, split, trim, upper, when

INTEGER_PATTERN = r"[+-]?[0-9]+"
UNSIGNED_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
NUMBER_PATTERN = rf"[+-]?{UNSIGNED_NUMBER_PATTERN}"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return col(value) if isinstance(value, str) else value


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A *{pattern} *\z"), text.try_cast(data_type))


def as_int(text: Column | str) -> Column:
    """Parse a 32-bit integer from an optional sign and digits, allowing surrounding spaces."""
    return _cast_if_matches(text, INTEGER_PATTERN, "int")


def as_number(text: Column | str, data_type: str = "double") -> Column:
    """Parse a plain decimal number, allowing surrounding spaces."""
    return _cast_if_matches(text, NUMBER_PATTERN, data_type)


def as_date(text: Column | str) -> Column:
    """Parse a valid YYYY-MM-DD date, allowing surrounding spaces."""
    return _cast_if_matches(text, ISO_DATE_PATTERN, "date")


def normalize_name(text: Column | str) -> Column:
    """Trim and uppercase a name so it can be matched across data sources."""
    return upper(trim(text))


def split_part(text: Column | str, separator: str, position: int) -> Column:
    """Split on a character and return the part at a zero-based position, or null if missing."""
    return get(split(text, f"[{separator}]"), position)


def is_not_blank(text: Column | str) -> Column:
    """Return whether a string contains a non-space character, or null for null input."""
    return trim(text) != ""


def to_feature_tokens(column_names: Iterable[str]) -> Column:
    """Encode columns as an array of 'name=value' feature tokens; nulls become just 'name'."""
    tokens_sql = ", ".join(
        f"concat_ws('=', '{name}', string(`{name}`))" for name in column_names
    )
    return expr(f"array({tokens_sql})")
