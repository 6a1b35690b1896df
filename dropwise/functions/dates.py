"""Parsing the feed's day-first date texts into dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month of one or two digits, year of two or four digits, separated by '/'.
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"
# Two-digit years below this pivot are 20yy, the others 19yy.
CENTURY_PIVOT = 70


def parse_day_first(col: Column | str) -> Column:
    """Text such as ``01/02/23`` or ``1/2/2023`` to a date; anything else to NULL.

    Two-digit years 00-69 mean 20yy and 70-99 mean 19yy: they are widened to four
    digits in the text, then one ``try_to_date`` parses every accepted form.
    Impossible days such as ``31/02/23`` give NULL.
    """
    text = F.col(col) if isinstance(col, str) else col
    year = F.substring_index(text, "/", -1)
    century = F.when(year < F.lit(f"{CENTURY_PIVOT:02d}"), F.lit("20")).otherwise(F.lit("19"))
    widened = F.when(
        F.length(year) == 2, F.concat(F.substring_index(text, "/", 2), F.lit("/"), century, year)
    ).otherwise(text)
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_date(widened, "d/M/yyyy"))
