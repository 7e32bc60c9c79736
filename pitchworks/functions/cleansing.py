"""Load-time cleansing rules: convert blanks to null, truncate long text and round numbers.

These functions take column names and build SQL expression strings. They are applied to a hundred
columns at a time, where one JVM call per operator would cost seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import DataType, DecimalType

from pitchworks.functions.columns import quoted
from pitchworks.schemas import TEXT, MAX_TEXT_BYTES, WHOLE_NUMBER

# All whitespace sorts before "!", so the comparison skips the regex unless the text could be blank.
_HAS_TEXT_SQL = r"({text} IS NOT NULL AND ({text} >= '!' OR {text} RLIKE r'\S'))"

# The last character that starts within width + 1 bytes is the first one that does not fit.
_TRUNCATE_SQL = """
    IF(octet_length({text}) <= {width}, {text},
       left({text}, length(string(substring(binary({text}), 1, {width} + 1))) - 1))
"""

# rint rounds half to even, so ties are handled separately. A direct cast to decimal would go via a string.
_ROUND_HALF_UP_SQL = "IF(abs({number} - rint({number})) = 0.5, {number} + signum({number}) / 2, rint({number}))"


def has_text(name: str) -> Column:
    """Return false for null, empty or ASCII-whitespace-only text, and true otherwise (never null)."""
    return expr(_HAS_TEXT_SQL.format(text=quoted(name)))


def empty_as_null(name: str) -> Column:
    """Convert empty strings to null, preserving whitespace-only strings."""
    return expr(f"nullif({quoted(name)}, '')")


def blank_as_null(name: str) -> Column:
    """Convert blank text to null, leaving other text untrimmed."""
    return when(has_text(name), col(quoted(name)))


def blank_as_unknown(name: str) -> Column:
    """Replace blank text with "unknown" so that it can be used as a group label in reports."""
    return blank_as_null(name).otherwise("unknown")


def truncate_bytes(name: str, width: int = MAX_TEXT_BYTES) -> Column:
    """Truncate text to at most `width` UTF-8 bytes without splitting a character."""
    return expr(_TRUNCATE_SQL.format(text=quoted(name), width=width))


def loaded_text(name: str, width: int = MAX_TEXT_BYTES) -> Column:
    """Apply the load rules for text: null if blank, otherwise truncated to `width` bytes."""
    return expr(
        f"IF({_HAS_TEXT_SQL}, {_TRUNCATE_SQL}, NULL)".format(
            text=quoted(name), width=width
        )
    )


def whole_number(name: str) -> Column:
    """Round to the nearest integer, with ties away from zero; null if the result exceeds 18 digits."""
    rounded_sql = _ROUND_HALF_UP_SQL.format(number=quoted(name))
    return expr(
        f"try_cast(try_cast({rounded_sql} AS BIGINT) AS {WHOLE_NUMBER.simpleString()})"
    )


def normalize_name(name: str) -> Column:
    """Trim and lowercase text for name matching."""
    return expr(f"lower(trim({quoted(name)}))")


def cast_csv_field(name: str, data_type: DataType) -> Column:
    """Cast a CSV field to its declared type. Blank values become null and invalid values raise an error."""
    if data_type == TEXT:
        return loaded_text(name)
    quoted_name = quoted(name)
    type_name = data_type.simpleString()
    error_prefix = repr(f"Column {name} takes {type_name}, not: ")
    return expr(
        rf"""coalesce(try_cast({quoted_name} AS {type_name}),
                      IF({quoted_name} RLIKE r'\S', raise_error({error_prefix} || {quoted_name}), NULL))"""
    )


def parse_plain_number(name: str, data_type: DataType) -> Column:
    """Parse an optionally signed number, allowing a fractional part if `data_type` is a decimal.

    Return null for anything else, including scientific notation and values that overflow the type.
    """
    quoted_name = quoted(name)
    fraction_pattern = r"(\.\d+)?" if isinstance(data_type, DecimalType) else ""
    return expr(rf"""IF({quoted_name} RLIKE r'\A\s*[+-]?\d+{fraction_pattern}\s*\z',
                try_cast({quoted_name} AS {data_type.simpleString()}), NULL)""")


def apply_load_rules(df: DataFrame) -> DataFrame:
    """Cleanse typed source rows so that their values match those of a CSV load."""
    rules = {"string": loaded_text, "double": whole_number}
    return df.withColumns(
        {name: rules[dtype](name) for name, dtype in df.dtypes if dtype in rules}
    )
