"""Parsing, cleaning and classification of string and numeric readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, when

from isopleth.functions import ColumnOrName, column

FLOAT32_MAX = 3.4028234663852886e38

# Spark's built-in cast is too lenient for readings: it accepts '7.5f' and '0x1p3' as numbers.
_DECIMAL = r"^[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_MISSING = r"(?i)^(?:[+-]?(?:nan|inf|infinity))?\z"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so they don't distort aggregates such as ``max``."""
    return when(is_finite(number), column(number))


def parse_reading(reading: ColumnOrName) -> Column:
    """Parse a string reading as a double. Return null unless it is a decimal number within float32 range."""
    text = trim_whitespace(reading)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) <= FLOAT32_MAX), number)


def classify_reading(reading: ColumnOrName) -> Column:
    """Classify a string reading as ``finite``, ``overflow`` (outside float32 range), ``missing`` or ``junk``."""
    text = trim_whitespace(reading)
    fits_float32 = F.abs(text.try_cast("double")) <= FLOAT32_MAX
    return (
        when(text.rlike(_DECIMAL), when(fits_float32, "finite").otherwise("overflow"))
        .when(text.isNull() | text.rlike(_MISSING), "missing")
        .otherwise("junk")
    )


def classify_number(number: ColumnOrName) -> Column:
    """Classify a numeric column using the same labels as ``classify_reading``."""
    return (
        when(F.abs(number) <= FLOAT32_MAX, "finite")
        .when(is_finite(number), "overflow")
        .otherwise("missing")
    )
