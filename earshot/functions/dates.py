"""Column expressions for timestamps and dates.

Timestamps are UTC values of type ``timestamp_ntz``, so nothing here depends on the session time
zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    element_at,
    expr,
    lit,
    month,
    to_date,
    trunc,
    when,
    year,
)

WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# The separators in yyyy-MM-ddTHH:mm:ss by 1-based position, and the valid UTC offset suffixes.
_SEPARATORS = {5: "-", 8: "-", 11: "T", 14: ":", 17: ":"}
_UTC_OFFSET_PATTERN = r"\A[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00)\z"


def parse_iso_timestamp(column: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` plus ``Z`` or an offset to UTC. Return null for other input.

    Spark's cast validates the digits and the date but accepts many formats. Checking the
    separators and the last digit restricts it to this one. This runs on every play, so the checks
    use byte comparisons, which are much cheaper than a regex match.
    """

    def byte_at(position: int) -> str:
        return f"string(substr(binary({column}), {position}, 1))"

    has_separators = " AND ".join(
        f"{byte_at(pos)} = '{sep}'" for pos, sep in _SEPARATORS.items()
    )
    local_ts = f"try_cast(string(substr(binary({column}), 1, 19)) AS timestamp_ntz)"
    offset = f"string(substr(binary({column}), 20))"
    return expr(f"""
        CASE WHEN {has_separators} AND {byte_at(19)} BETWEEN '0' AND '9' AND {column} >= '0001' THEN
            CASE WHEN {offset} = 'Z' THEN {local_ts}
                 WHEN {offset} RLIKE r'{_UTC_OFFSET_PATTERN}'
                 THEN {local_ts} - try_cast({offset} AS INTERVAL HOUR TO MINUTE) END
        END""")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (timestamp - expr("timestamp_ntz'1970-01-01 00:00:00'")).cast("bigint")


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(to_date(date), "month")


def weekday_name(day_of_week: Column) -> Column:
    """Return the English name for a day of the week, where 1 is Sunday."""
    return element_at(lit(list(WEEKDAYS)), day_of_week)


def hour_label(hour: Column) -> Column:
    """Format an hour from 0 to 23 as ``12 AM`` to ``11 PM``."""
    am_pm = when(hour < 12, " AM").otherwise(" PM")
    return concat(((hour + 11) % 12 + 1).cast("string"), am_pm)
