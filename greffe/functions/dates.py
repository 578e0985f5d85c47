"""Strict date parsers that return null for other formats and invalid dates, regardless of session settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4})\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def day_first_date(text: Column) -> Column:
    """Parse the register's ``day-month-year`` format; day and month may be unpadded."""
    return F.when(
        text.rlike(_DAY_FIRST_PATTERN),
        F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def iso_date(text: Column) -> Column:
    """Parse the ``yyyy-mm-dd`` format used in listings."""
    return F.regexp_substr(text, F.lit(_ISO_DATE_PATTERN)).try_cast("date")
