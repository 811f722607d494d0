"""Permissive parsing of source strings: invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermogate.functions.columns import text

# Unicode space separators (category Zs), which exclude tabs and line breaks.
SPACE_SEPARATORS = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
# An ASCII decimal number with optional sign, decimal point, exponent and surrounding whitespace.
DECIMAL_NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
)


def _trim_spaces(value: str) -> str:
    # ASCII fast path: the plain space is the only separator, and trimming it is several times cheaper.
    return f"IF(length({value}) = octet_length({value}), trim({value}), btrim({value}, {text(SPACE_SEPARATORS)}))"


def normalize_identifier(value: str) -> str:
    """Trim space separators from an identifier and convert it to upper case; null if the result is empty."""
    return f"nullif(upper({_trim_spaces(value)}), '')"


def is_blank(value: str) -> str:
    """Check whether a string is null, empty or contains only space separators."""
    return f"({value} IS NULL OR {_trim_spaces(value)} = '')"


def is_full_match(column: str, pattern: str) -> Column:
    """Check whether the entire string matches. False for null and, unlike ``$``, for an extra trailing newline."""
    return F.coalesce(F.regexp_like(column, F.lit(rf"\A(?:{pattern})\z")), F.lit(False))


def parse_finite_number(value: str) -> str:
    """Parse a finite decimal number as a double. A plain cast would also accept 'NaN', '1e400' and '1.5d'."""
    number = f"IF({value} RLIKE {text(DECIMAL_NUMBER_PATTERN)}, try_cast({value} AS DOUBLE), NULL)"
    return f"nullif(nullif({number}, double('inf')), double('-inf'))"


def parse_exact_hundredths(value: str, number: str) -> str:
    """Text as decimal(8,2), rounded from its digits, half away from zero; null if it does not fit.

    ``number`` is its ``finite_number``, which keeps extreme exponents away from decimal arithmetic.
    """
    return (
        f"CASE WHEN abs({number}) < 1e-3 THEN CAST(0 AS DECIMAL(8,2)) "
        f"WHEN abs({number}) < 1e7 THEN try_cast({value} AS DECIMAL(8,2)) END"
    )


def to_celsius(value: str, unit: str) -> str:
    """Convert a temperature to Celsius without rounding; null for units other than C and F."""
    return f"CASE {unit} WHEN 'C' THEN {value} WHEN 'F' THEN ({value} - 32) * 5 / 9 END"


def to_hundredths(value: str) -> str:
    """A double as decimal(8,2), scaled before rounding: 1.005 is stored just below the tie and gives 1.00."""
    return f"CAST(round({value} * 100) / 100 AS DECIMAL(8,2))"
