"""Monetary amounts. They are exact decimals inside the library, so sums don't depend on row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(21,2)"
TOTAL_TYPE = "decimal(31,2)"

_MANTISSA_PATTERN = r"^ *[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?0*[0-9]{1,4})? *\z"
# Rescaling a decimal with a huge negative exponent would stall the task, and the result is known to be zero.
_UNDERFLOW_PATTERN = _MANTISSA_PATTERN + r"[eE]-[0-9]+ *\z"


def parse_amount(text: Column) -> Column:
    """Parse a string as an amount rounded to cents, or null if it is invalid.

    A decimal comma, a sign, an exponent and surrounding spaces are accepted. Thousands separators (``1.234,56``),
    ``NaN``, ``Infinity`` and magnitudes of 1e18 or more are rejected.
    """
    number = F.replace(text, F.lit(","), F.lit("."))
    overflow_fallback = F.when(
        number.try_cast("decimal(38,20)").isNotNull(), number.try_cast(AMOUNT_TYPE)
    )
    amount = F.coalesce(number.try_cast("decimal(20,2)"), overflow_fallback)
    return F.when(text.rlike(_NUMBER_PATTERN), amount).when(
        text.rlike(_UNDERFLOW_PATTERN), F.lit(0).cast(AMOUNT_TYPE)
    )


def ratio(numerator: str, denominator: str, scale: int = 1) -> Column:
    """Compute ``scale * numerator / denominator`` from two columns: null for a zero divisor, never negative zero."""
    return F.expr(
        f"try_divide({scale} * double(`{numerator}`), double(`{denominator}`)) + 0d"
    )


def percentage(numerator: str, denominator: str) -> Column:
    return ratio(numerator, denominator, scale=100)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every top-level decimal column to double for output."""
    return df.selectExpr(
        *(
            (
                f"double(`{name}`) AS `{name}`"
                if dtype.startswith("decimal")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )
