"""Expressions for sign-up timestamps, which are local wall-clock values and must not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported formats: day-first (e.g. 3/2/2025 9:05) and ISO. The time and its seconds are optional.
DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}( \d{1,2}:\d\d(:\d\d)?)?\z"
ISO_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?\z"


def parse_signup_time(column: str = "data_inscricao") -> Column:
    """Parse a string column as ``timestamp_ntz``, returning null for unsupported formats and invalid dates or times.

    The regexes validate only the format. The cast validates the date and time, and requires year-first input.
    """
    text = f"trim({column})"
    day = f"substring_index({text}, '/', 1)"
    month = f"substring_index(substring_index({text}, '/', 2), '/', -1)"
    year_and_time = f"substring_index({text}, '/', -1)"
    year_first = f"concat(left({year_and_time}, 4), '-', {month}, '-', {day}, substring({year_and_time}, 5))"
    return F.expr(
        f"""try_cast(CASE WHEN {text} RLIKE r'{DAY_FIRST_PATTERN}' THEN {year_first}
                          WHEN {text} RLIKE r'{ISO_PATTERN}' THEN {text} END AS TIMESTAMP_NTZ)"""
    )


def epoch_second(column: str) -> str:
    """Return SQL that converts a ``timestamp_ntz`` to wall-clock seconds since 1970-01-01."""
    return f"BIGINT({column} - TIMESTAMP_NTZ '1970-01-01')"
