"""Date and time expressions for sales.

POS terminals record wall-clock time without a time zone. Epoch seconds here therefore count
wall-clock seconds since 1970-01-01 00:00, which makes results independent of the session time zone
and daylight saving time.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.defaults import WEEKDAY_LABELS
from tillroll.functions.measures import ColumnOrName, as_column

Period = Literal["day", "week", "month"]

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400
TUESDAY = 2
SATURDAY = 6
SUNDAY = 7


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date, or return null if it is invalid or the year does not have four digits."""
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        year.between(1000, 9999) & month.between(1, 12) & (day >= 1),
        F.when((day <= 28) | (day <= days_in_month), F.make_date(year, month, day)),
    )


def period_start(date: ColumnOrName, period: Period) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first date of its day, week or month."""
    day = as_column(date).cast("date")
    return day if period == "day" else F.trunc(day, period)


def sale_month() -> Column:
    """Truncate ``sale_date`` to the first day of its month."""
    return period_start("sale_date", "month").alias("sale_month")


def sale_week() -> Column:
    """Truncate ``sale_date`` to the Monday of its week."""
    return period_start("sale_date", "week").alias("sale_week")


def iso_weekday(date: ColumnOrName) -> Column:
    """Return a date's ISO weekday (1 for Monday to 7 for Sunday), matching the POS numbering."""
    return F.weekday(date) + 1


def has_valid_weekday() -> Column:
    """Check whether the stored ``weekday`` is between 1 and 7."""
    return F.col("weekday").between(1, SUNDAY)


def weekday_label(labels: Sequence[str] = WEEKDAY_LABELS) -> Column:
    """Return the label for the stored ``weekday``, or null if it is not between 1 and 7."""
    return F.when(has_valid_weekday(), F.get(F.lit(list(labels)), F.col("weekday") - 1))


def has_valid_sale_time() -> Column:
    """Check whether a line has a sale date and a valid time of day."""
    return (
        F.col("sale_date").isNotNull()
        & F.col("hour").between(0, 23)
        & F.col("minute").between(0, 59)
        & F.col("second").between(0, 59)
    )


def sale_epoch_seconds() -> Column:
    """Return the sale time in epoch seconds, or null if it is incomplete or invalid."""
    parts = (F.col(name) for name in ("sale_date", "hour", "minute", "second"))
    return F.when(has_valid_sale_time(), _make_epoch_seconds(*parts))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds, rounding down."""
    date = as_column(timestamp).cast("date")
    return _make_epoch_seconds(
        date, F.hour(timestamp), F.minute(timestamp), F.second(timestamp)
    )


def from_epoch_seconds(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return timestamp_ntz_literal(EPOCH) + F.expr("INTERVAL 1 SECOND") * as_column(
        epoch_seconds
    )


def _make_epoch_seconds(
    date: Column, hour: Column, minute: Column, second: Column
) -> Column:
    return (
        F.unix_date(date).cast("bigint") * SECONDS_PER_DAY
        + hour * 3600
        + minute * 60
        + second
    )
