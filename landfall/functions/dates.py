"""Date, month and season helpers."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, datediff, expr, lit, when

from landfall.functions.text import as_column

# The arrival files store dates as day offsets from the SAS epoch.
EPOCH = date(1960, 1, 1)

# The meteorological seasons of the northern hemisphere and their months.
SEASONS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
    "Winter": (12, 1, 2),
}


def date_from_offset(days: Column | str) -> Column:
    """Convert a day offset from `EPOCH` to a date, truncating fractional days toward zero.

    Returns null if the date falls outside the years 1 to 9999.
    """
    days = as_column(days)
    in_range = (days > (date.min - EPOCH).days - 1) & (
        days < (date.max - EPOCH).days + 1
    )
    return when(in_range, date_add(lit(EPOCH), days.try_cast("int")))


def stay_days() -> Column:
    """Return the days between a fact row's arrival and departure, or null if either is null."""
    return datediff("departure_date", "arrival_date")


def season(month_column: str = "arrival_month") -> Column:
    """Map a month number to its season, or '' for null and invalid months."""
    cases = (
        f"WHEN `{month_column}` IN {months} THEN '{name}'"
        for name, months in SEASONS.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE '' END")


def month_index(day: Column | str) -> Column:
    """Return a date's sequential month index, for month arithmetic and range windows."""
    return F.year(day) * 12 + F.month(day)


def shift_month(day: date, months: int) -> date:
    """Add `months` months to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of `start` to that of `end`, inclusive."""
    month_count = (end.year - start.year) * 12 + end.month - start.month + 1
    return [shift_month(start, offset) for offset in range(month_count)]
