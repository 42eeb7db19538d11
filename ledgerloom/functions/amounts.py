"""Column expressions for amounts and quantities. A positive amount is a debit; arithmetic stays decimal."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, negative, try_divide, when

from ledgerloom.functions import ColumnOrName, as_column
from ledgerloom.functions.codes import map_lookup
from ledgerloom.schemas import TOTAL

# This division bills by the metre but reports by weight. The unit code may be upper or lower case.
WEIGHT_BASED_DIVISION = "02"
METRE_UNITS = ("M", "m")


def null_to_zero(col: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(col, lit(0))


def cast_to_total_type(amount: Column) -> Column:
    """Cast an amount to the high-precision decimal type used for all reported totals."""
    return amount.cast(TOTAL.simpleString())


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: return the sum of `amount`, or 0 if there are no non-null values."""
    return cast_to_total_type(null_to_zero(F.sum(amount)))


def debit_amount(net_amount: ColumnOrName) -> Column:
    """Return the signed amount if it is positive, otherwise 0."""
    return greatest(net_amount, lit(0))


def credit_amount(net_amount: ColumnOrName) -> Column:
    """Return the absolute value of the signed amount if it is negative, otherwise 0."""
    return greatest(negative(net_amount), lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def divide_if_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double if the denominator is positive, otherwise null."""
    return when(as_column(denominator) > 0, safe_divide(numerator, denominator))


def cost_per_head(cost: ColumnOrName, headcount: ColumnOrName) -> Column:
    """Divide cost by headcount, returning 0 if either is null or 0."""
    return null_to_zero(safe_divide(cost, headcount))


def normalise_quantity(
    quantity: ColumnOrName,
    weight: ColumnOrName,
    uom: ColumnOrName,
    division: ColumnOrName,
) -> Column:
    """Return the weight for goods billed by length but managed by weight, otherwise the quantity."""
    is_weight_based = (as_column(division) == WEIGHT_BASED_DIVISION) & as_column(
        uom
    ).isin(*METRE_UNITS)
    return when(is_weight_based, as_column(weight)).otherwise(as_column(quantity))


def convert_price(price: ColumnOrName, exchange_rate: ColumnOrName) -> Column:
    """Convert a price to local currency. Local-currency lines have a null rate, which defaults to 1."""
    return as_column(price) * coalesce(exchange_rate, lit(1))


def rescale_currency(
    amount: ColumnOrName, currency: ColumnOrName, scale_factors: Mapping[str, int]
) -> Column:
    """Undo the decimal shift that the source applies to amounts of the currencies in `scale_factors`."""
    return cast_to_total_type(
        as_column(amount) * map_lookup(scale_factors, currency, 1)
    )
