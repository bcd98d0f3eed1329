"""Allocate a group's amount across its rows, exact to the cent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starloft.functions.money import MONEY_TYPE
from starloft.operators.ordered import ordered_groups, group_aggregate, row_number
from starloft.sources.scratch import materialize


def allocate(
    df: DataFrame, group: str, row_id: str, amount: str, weight: str
) -> DataFrame:
    """Add `group_amount`, the group's maximum amount, and `allocated`, the row's weighted share of it.

    Uses the largest remainder method: each row gets its exact share rounded down, and the remaining cents go to
    the rows with the largest remainders, with ties broken by lowest `row_id`. Amounts and weights are monetary
    values and are treated as 0 if null or negative. A group with zero total weight is split evenly.
    """
    cents_sql = "CAST(greatest({}, 0) * 100 AS decimal(18,0))"
    in_cents = df.selectExpr(
        "*",
        f"{cents_sql.format(amount)} AS _amount",
        f"{cents_sql.format(weight)} AS _weight",
    )
    totals = ordered_groups(in_cents, [group], [row_id], [row_id]).scan(
        _pot=group_aggregate(F.max, "_amount"),
        _weights=group_aggregate(F.sum, "_weight"),
        _size=group_aggregate(F.sum, lit(1)),
    )
    numerator = "_pot * if(_weights = 0, 1, _weight)"
    denominator = "if(_weights = 0, _size, _weights)"
    shares = totals.rows.selectExpr(
        *df.columns,
        "_pot",
        f"({numerator}) DIV {denominator} AS _floor",
        f"-(({numerator}) % {denominator}) AS _priority",
    )
    by_remainder = ordered_groups(
        materialize(shares), [group], ["_priority", row_id], [row_id]
    )
    ranked = by_remainder.scan(
        _turn=row_number(), _given=group_aggregate(F.sum, "_floor")
    ).rows
    return ranked.selectExpr(
        *df.columns,
        f"CAST(_pot * 0.01 AS {MONEY_TYPE}) AS group_amount",
        f"CAST((_floor + int(_turn <= _pot - _given)) * 0.01 AS {MONEY_TYPE}) AS allocated",
    )
