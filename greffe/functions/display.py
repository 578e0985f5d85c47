"""Number formatting for the dashboard. Values are rounded half away from zero using exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from greffe.functions.amounts import TOTAL_TYPE

MISSING = "-"
# Units in which large amounts are shown, largest first.
MONEY_UNITS = ((1_000_000_000, " Md"), (1_000_000, " M"), (1_000, " k"))


def _format_quotient(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Format a quotient of decimals. Rounding uses the remainder, since plain division would cause double rounding."""
    scaled = F.abs(numerator) * 10**decimals
    divisor = F.abs(denominator)
    remainder = F.try_mod(scaled, divisor)
    rounded = F.try_divide(scaled - remainder, divisor) + (
        remainder * 2 >= divisor
    ).cast("int")
    signed = F.when((numerator < 0) != (denominator < 0), -rounded).otherwise(rounded)
    return (signed / 10**decimals).cast(f"decimal(38,{decimals})").cast("string")


def money_text(amount: Column) -> Column:
    """Format an amount as ``-2.50 M``, ``1000.00 k`` or, below a thousand, ``100,00``. Null shows as a dash."""
    decimal_amount = amount.try_cast(TOTAL_TYPE)
    unit_formats = [
        F.when(
            F.abs(decimal_amount) >= unit,
            F.concat(_format_quotient(decimal_amount, F.lit(unit), 2), F.lit(suffix)),
        )
        for unit, suffix in MONEY_UNITS
    ]
    return F.coalesce(
        *unit_formats,
        F.translate(decimal_amount.cast("string"), ".", ","),
        F.lit(MISSING),
    )


def format_percentage(amount: Column, total: Column) -> Column:
    """Format ``amount`` as a percentage of ``total``, as in ``20.0 %``. A zero ``total`` gives ``0.0 %``."""
    formatted = _format_quotient(
        amount.try_cast(TOTAL_TYPE) * 100, total.try_cast(TOTAL_TYPE), 1
    )
    return F.coalesce(
        F.concat(F.when(total == 0, "0.0").otherwise(formatted), F.lit(" %")),
        F.lit(MISSING),
    )


def number_text(value: Column) -> Column:
    """Format a number in Belgian French style, as in ``-1 234,5``: thousands separators and at most two decimals."""
    formatted = F.format_number(value.try_cast("decimal(38,2)"), 2)
    return F.translate(
        F.regexp_replace(formatted, r"\.?0{1,2}\z", ""),
        ",.",
        "\N{NARROW NO-BREAK SPACE},",
    )
