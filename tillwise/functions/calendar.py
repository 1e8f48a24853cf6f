"""Date and time expressions for timezone-naive timestamps.

Receipt timestamps have no time zone and are never converted to timezone-aware ones here, so
results do not depend on the session time zone, even for times inside a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(ts_col: str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.expr(f"weekday({ts_col}) + 1")


def is_weekend(ts_col: str) -> Column:
    """Return 1 for Saturdays and Sundays, and 0 for other days and null timestamps."""
    return F.expr(f"if(weekday({ts_col}) >= 5, 1, 0)")


def week_start(ts_col: str) -> Column:
    """Return the date of the Monday on or before ``ts_col``."""
    return F.expr(f"date_sub(date({ts_col}), weekday({ts_col}))")


def hour_start(ts_col: str) -> Column:
    """Truncate ``ts_col`` to the hour."""
    return F.expr(
        f"CAST(date({ts_col}) AS timestamp_ntz) + make_dt_interval(0, hour({ts_col}))"
    )
