"""Guards for doubles that may be null, NaN or infinite."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`; return an existing `Column` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """True for finite numbers, null for null. Uses a range check to allow predicate pushdown."""
    return column(value).between(-sys.float_info.max, sys.float_info.max)


def is_quantity(value: ColumnOrName) -> Column:
    """True for a finite, non-negative number; false for anything else, including null."""
    return coalesce(column(value).between(0.0, sys.float_info.max), lit(False))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace a null count or sum with zero."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows that meet `condition`; zero if there are none."""
    return coalesce_zero(F.sum(when(condition, column(value))))
