"""Enterprise numbers: dotted (``0123.456.789``) in the register, ten digits in paths and accounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_only(number: Column | str) -> Column:
    """Remove all non-digit characters from a number, without padding or validating it."""
    return F.regexp_replace(number, "[^0-9]", "")


def undotted(number: Column | str) -> Column:
    """Remove the dots from a register number, leaving other characters unchanged."""
    return F.replace(number, F.lit("."))


def format_dotted_number(number: Column | str) -> Column:
    """Format a number as in the register, with dots after the fourth and seventh characters."""
    return F.concat(
        F.substring(number, 1, 4),
        F.lit("."),
        F.substring(number, 5, 3),
        F.lit("."),
        F.substr(number, F.lit(8)),
    )


def is_dotted_number(text: Column) -> Column:
    return text.rlike(r"^[0-9]{4}\.[0-9]{3}\.[0-9]{3}\z")
