"""Strict parsing of numeric feed fields. Invalid input returns null and never raises an error."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark's built-in casts also accept "2f", "NaN" and "Infinity", so validate the syntax first.
_NUMBER_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_PLAIN_INTEGER_PATTERN = r"^\d{1,18}+\z"
_NONZERO_PATTERN = r"^[^1-9eE]*+[1-9]"
# A 64-bit integer has at most 19 significant digits. Reject longer values, which a cast would round.
_SHORT_NUMBER_PATTERN = (
    rf"(?!{_NONZERO_PATTERN}(?:\.?+\d){{18}}[0.]*+[1-9]){_NUMBER_PATTERN}"
)


def parse_number(field: str) -> Column:
    """Parse a finite double from a decimal string with optional surrounding whitespace, sign and exponent."""
    # Modulo infinity leaves finite values unchanged and converts an overflow such as "1e999" to NaN.
    finite_double = f"nanvl(try_cast({field} AS double) % double('inf'), NULL)"
    return expr(
        f"CASE WHEN {field} RLIKE r'{_NUMBER_PATTERN}' THEN {finite_double} END"
    )


def parse_whole_number(field: str) -> Column:
    """Parse a 64-bit integer in any notation `parse_number` accepts: "014", "14.0" and "1.4e1" all return 14."""
    as_double = f"try_cast({field} AS double)"
    # The decimal cast preserves precision that a double loses. It is evaluated only for integral,
    # non-zero doubles, because rescaling a decimal such as "1e-999999999" would hang.
    as_decimal = f"try_cast({field} AS decimal(38, 19))"
    return expr(f"""
        CASE WHEN {field} RLIKE r'{_PLAIN_INTEGER_PATTERN}' THEN try_cast({field} AS bigint)
             WHEN {field} NOT RLIKE r'{_SHORT_NUMBER_PATTERN}' OR {as_double} % 1 != 0 THEN NULL
             WHEN {as_double} = 0 THEN if({field} RLIKE r'{_NONZERO_PATTERN}', NULL, 0)
             WHEN {as_decimal} % 1 = 0 THEN try_cast({as_decimal} AS bigint)
        END""")
