"""Date expressions that are independent of the session time zone and time parser policy."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, month, year

from homeworth.functions import sql

# Day/month/year with optional leading zeros. Year 0000 is rejected, as the calendar has no year 0.
_DAY_MONTH_YEAR_PATTERN = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"


def parse_date(column: str) -> Column:
    """Parse a day/month/year string, returning null for other formats and invalid dates."""
    quoted_column = sql.quoted(column)
    return expr(
        f"if({quoted_column} RLIKE r'{_DAY_MONTH_YEAR_PATTERN}', "
        f"try_cast(array_join(reverse(split({quoted_column}, '/')), '-') AS date), NULL)"
    )


def extract_date_parts(column: str, prefix: str) -> dict[str, Column]:
    """Return the year, month and day of a date as a mapping for ``withColumns``."""
    return {
        f"{prefix}_year": year(column),
        f"{prefix}_month": month(column),
        f"{prefix}_day": dayofmonth(column),
    }


def to_utc_date(column: str) -> Column:
    """Convert a timestamp to its UTC date."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({sql.quoted(column)}) / 86400)))"
    )
