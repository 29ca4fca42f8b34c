"""Human-readable number formatting for dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, when

from hailstat.functions.money import cents, from_cents
from hailstat.functions.numbers import ColumnOrName


def currency_text(amount: ColumnOrName) -> Column:
    """Format an amount as US currency, such as `$1,234.50` or `-$7.05`; null becomes `$0.00`."""
    amount_cents = cents(amount)
    prefix = when(amount_cents < 0, "-$").otherwise("$")
    return concat(prefix, format_number(from_cents(F.abs(amount_cents)), 2))


def percent_text(ratio: ColumnOrName) -> Column:
    """Format a ratio as a percentage, rounded half up to one decimal place, such as `6.3%`."""
    return concat(format_number(F.round(ratio, 3) * 100, 1), lit("%"))
