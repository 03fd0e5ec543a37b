"""Parse raw strings into currency codes, dates and rates. Unparseable values become null.

Spark's built-in casts are too lenient: they parse ``2026-10`` as the first day of the month and
``1.25d`` as a number. Values are therefore validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

_DATE_PATTERN = r"\A((?!0000)\d{4}[-/]\d\d?[-/]\d\d?)(?:[ T]\d\d?:\d\d|\z)"
_NUMBER_PATTERN = r"(?i)\A[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)\z"
_NAN_PATTERN = r"(?i)\A[+-]?nan\z"

# Fast path: nearly all values match these formats, and checking them first halves the parsing cost.
_ISO_DATE_PATTERN = r"\A[1-9]\d\d\d-\d\d-\d\d\z"
_PLAIN_DECIMAL_PATTERN = r"\A\d++\.\d++\z"


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing spaces, including no-break spaces."""
    return F.btrim(text, F.lit(f" {_NO_BREAK_SPACE}"))


def currency_code(text: Column) -> Column:
    """Normalize a currency code by trimming and uppercasing it."""
    # Trimming plain spaces is several times faster, and nearly always enough.
    return F.upper(
        F.when(text.contains(_NO_BREAK_SPACE), trim_spaces(text)).otherwise(
            F.trim(text)
        )
    )


def readable_date(text: Column) -> Column:
    """Parse a valid year-first date separated by ``-`` or ``/``, ignoring any trailing time."""
    date_str = F.replace(
        F.regexp_extract(trim_spaces(text), _DATE_PATTERN, 1), F.lit("/"), F.lit("-")
    )
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), text).otherwise(date_str).try_cast("date")
    )


def readable_rate(text: Column) -> Column:
    """Parse a rate as a double. Accepts NaN, infinity and decimals with an optional sign and exponent."""
    trimmed = trim_spaces(text)
    return (
        F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text)
        .when(trimmed.rlike(_NUMBER_PATTERN), trimmed)
        .when(trimmed.rlike(_NAN_PATTERN), "NaN")
        .try_cast("double")
    )
