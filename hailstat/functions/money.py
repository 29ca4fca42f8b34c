"""Money arithmetic in whole cents, so that sums are exact and break-even is exactly zero.

Cents are stored as doubles. Sums of whole numbers are exact and order-independent as long as the
total stays below 2**53 cents, and an extreme value in one record can't overflow and fail the job,
as it would with integers or decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

from hailstat.functions.numbers import ColumnOrName, column, is_finite


def cents(amount: ColumnOrName) -> Column:
    """Round an amount half up to whole cents; null, NaN and infinities become zero."""
    amount = column(amount)
    scaled = amount * 100
    rounded = rint(scaled)
    # Decimal rounding is slow, so use it only for amounts near a half-cent boundary.
    return (
        when(F.abs(scaled - rounded) < 0.49, rounded + 0.0)
        .when(is_finite(amount), rint(F.round(amount, 2) * 100))
        .otherwise(0.0)
    )


def from_cents(amount_cents: ColumnOrName) -> Column:
    """Convert whole cents back to currency units."""
    return column(amount_cents) / 100


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum amounts exactly to the cent, regardless of row order."""
    return from_cents(F.sum(cents(amount)))
