"""Predicates, aggregates and integer arithmetic that is safe from overflow and division by zero."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

INT32_MIN = -(2**31)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def array_literal(values: list, data_type: str) -> Column:
    """Build a large array literal, sending it to the JVM in one call; ``lit`` uses one per item."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def is_one_of(column: ColumnOrName, values: Iterable[str]) -> Column:
    """Check for an exact match in ``values``. False for null; supports predicate pushdown."""
    column = as_column(column)
    return column.isNotNull() & column.isin(
        [values] if isinstance(values, str) else list(values)
    )


def in_categories(categories: Iterable[str]) -> Column:
    """Check whether a line's ``category_name`` exactly matches one of ``categories``."""
    return is_one_of("category_name", categories)


def revenue() -> Column:
    """Return price times quantity. Markdowns make this differ from the stored ``line_total``."""
    return F.col("unit_price").cast("bigint") * F.col("quantity").cast("bigint")


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to a decimal so that its sums and products can exceed 64 bits."""
    return as_column(value).cast("decimal(32,0)")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the values in a group, returning 0 if all are null."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_where(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum ``value`` over a group's rows that match ``condition``, returning 0 if none do."""
    return sum_or_zero(F.when(as_column(condition), as_column(value)))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    quotient = F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )
    # Adding zero normalises -0.0, which occurs on refund-only days, to 0.0.
    return quotient + 0.0


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def bit_mask(position: Column) -> Column:
    """Return a mask with only bit ``position`` modulo 64 set. Use ``bit_or`` to build a bitset."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )


def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Round the exact quotient of two integers to two decimal places, half away from zero.

    The quotient is truncated to three decimal places with integer arithmetic before rounding,
    because floating-point error can push it across a rounding boundary. Returns null if the
    divisor is 0.
    """
    scaled = to_wide_decimal(dividend) * 1000
    divisor = to_wide_decimal(divisor)
    thousandths = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return F.round(thousandths / 1000, 2).cast("double")


def legacy_weight() -> Column:
    """Return price squared times quantity, which the legacy daily share sums instead of revenue."""
    return to_wide_decimal("unit_price") * to_wide_decimal(revenue())


def wrap_int32(value: ColumnOrName) -> Column:
    """Emulate signed 32-bit overflow. For a sum, the result is independent of addition order."""
    return (F.pmod(as_column(value) - INT32_MIN, F.lit(2**32)) + INT32_MIN).cast("int")
