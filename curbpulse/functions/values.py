"""Column helpers for missing, non-finite and fractional values."""

import functools
import math
import operator
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

ColumnLike = Column | str

BILLION = 10**9


def as_column(column: ColumnLike) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return F.col(column) if isinstance(column, str) else column


def is_floating(field: StructField) -> bool:
    """Check whether the field has a floating-point type, which can hold NaN and infinities."""
    return isinstance(field.dataType, DoubleType | FloatType)


def is_missing(field: StructField) -> Column:
    """Check for null or NaN. Empty strings and infinities do not count as missing."""
    value = F.col(field.name)
    return value.isNull() | F.isnan(value) if is_floating(field) else value.isNull()


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), as_column(value))


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(F.abs(as_column(value).cast("double")) < math.inf, as_column(value))


def normalize_nan_and_zero(field: StructField) -> Column:
    """Canonicalize floating-point values: NaN becomes null and -0.0 becomes 0.0."""
    if not is_floating(field):
        return F.col(field.name)
    return nan_to_null(field.name) + F.lit(0).cast(field.dataType)


def whole_count(value: ColumnLike) -> Column:
    """Truncate toward zero to a ``bigint``. Missing and infinite values become 0, and overflow fails the job."""
    number = as_column(value).cast("double")
    overflow_error = F.raise_error(
        F.concat(F.lit("A count does not fit into 64 bits: "), number)
    )
    in_range_count = F.when(F.abs(number) < 2.0**63, as_column(value).cast("bigint"))
    return in_range_count.when(F.abs(number) < math.inf, overflow_error).otherwise(0)


def whole_total(value: ColumnLike) -> Column:
    """Sum the finite values with exact decimal arithmetic, then truncate toward zero.

    Ten values of 0.1 therefore sum to 1 in any order. The integer part and the high and low nine fractional digits
    are summed separately, because Spark adds integers much faster than high-precision decimals.
    """
    number = finite_or_null(value)
    fraction = F.when(number != F.rint(number), number.cast("decimal(34, 18)") % 1)
    scaled_fraction = (
        fraction.cast("decimal(18, 18)") * F.lit(Decimal(BILLION**2))
    ).cast("bigint")
    parts = (
        whole_count(value),
        F.call_function("div", scaled_fraction, F.lit(BILLION)),
        scaled_fraction % BILLION,
    )
    integer_sum, high_sum, low_sum = (
        F.coalesce(F.sum(part), F.lit(0)).cast("decimal(38, 0)") for part in parts
    )
    return F.call_function(
        "div",
        (integer_sum * BILLION + high_sum) * BILLION + low_sum,
        F.lit(Decimal(BILLION**2)),
    )


def has_multiple_values(value: ColumnLike) -> Column:
    """Return an aggregate that checks for at least two distinct values. It is null if there are no non-null values.

    Variance is unreliable for this: merging partial aggregates can leave it slightly above 0 for a constant column.
    """
    return F.min(value) < F.max(value)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true. The conditions must be non-null."""
    return functools.reduce(
        operator.add, (condition.cast("int") for condition in conditions), F.lit(0)
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
