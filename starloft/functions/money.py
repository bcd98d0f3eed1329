"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, zeroifnull

from starloft.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"

# Line revenue after discount. Null measures are treated as 0; half cents round away from zero.
NET_AMOUNT_SQL = f"CAST(coalesce(quantity, 0) * coalesce(unit_price, 0) * (1 - coalesce(discount, 0)) AS {MONEY_TYPE})"


def net_amount() -> Column:
    """Compute the net amount from the `quantity`, `unit_price` and `discount` columns."""
    return expr(NET_AMOUNT_SQL)


def to_money(amount: ColumnOrName) -> Column:
    """Cast the amount to `MONEY_TYPE`, rounding half cents away from zero."""
    return as_column(amount).cast(MONEY_TYPE)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the amounts as `MONEY_TYPE`, returning 0 for empty or all-null input."""
    return to_money(zeroifnull(F.sum(amount)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if `denominator` is 0 or null."""
    return try_divide(as_column(numerator).cast("double"), denominator)
