"""Strict parsers for numeric strings.

A plain cast is too lenient for monetary values: it accepts padding, ``NaN``, ``Infinity``,
hexadecimal and type suffixes. Each parser returns null unless the whole string matches its format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DOUBLE_PATTERN = r"\A[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"
# Up to 15 integer digits, which a double represents exactly; surrounding spaces are allowed.
LENIENT_NUMBER_PATTERN = r"\A *+[+-]?[0-9]{1,15}(\.[0-9]++)? *+\z"


def parse_integer(text: Column, dtype: str = "bigint") -> Column:
    """Parse an optional sign and ASCII digits. Return null if the value overflows ``dtype``."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(DOUBLE_PATTERN), F.when(F.abs(value) < float("inf"), value)
    )


def parse_typed_number(text: Column) -> Column:
    """Parse a user-entered number from a form field. Exponents and decimal commas are rejected."""
    return F.when(text.rlike(LENIENT_NUMBER_PATTERN), text.try_cast("double"))
