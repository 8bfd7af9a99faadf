"""Column expressions for exact money, the shop's pricing rules and its text forms.

Money is ``decimal(19,4)``. Spark widens decimal types after arithmetic (a product
with ``1.15`` is ``decimal(23,6)``, a sum ``decimal(29,4)``), so every result is
cast back with :func:`money`, which rounds half away from zero. Division and
averages of money truncate toward zero at four decimals, as the shop's money
type does; they are computed in integer ten-thousandths to stay exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockledger.schemas import DEFAULT_POLICY, Policy

_TEN_THOUSANDTH = Decimal("0.0001")


def money(c: Column) -> Column:
    """Cast to decimal(19,4), rounding half away from zero."""
    return c.cast("decimal(19,4)")


def _ten_thousandths(c: Column) -> Column:
    """A money value as a whole number of ten-thousandths (exact)."""
    return (c * F.lit(10000)).cast("decimal(38,0)")


def _from_ten_thousandths(c: Column) -> Column:
    return money(c.cast("decimal(38,0)") * F.lit(_TEN_THOUSANDTH))


def int_div(a: Column, b: Column) -> Column:
    """Whole-number division truncating toward zero, exact for any decimal(38,0)
    numerator and positive whole-number divisor. Null when either is null."""
    magnitude = F.abs(a)
    quotient = ((magnitude - magnitude % b) / b).cast("decimal(38,0)")
    return F.when(a < 0, -quotient).otherwise(quotient)


def truncating_divide(numerator: Column, denominator: Column) -> Column:
    """Money ``numerator / denominator`` truncated toward zero at four decimals.

    ``denominator`` is a positive whole number.
    """
    return _from_ten_thousandths(int_div(_ten_thousandths(numerator), denominator))


def money_avg(c: Column) -> Column:
    """Aggregate: mean of money values, truncated toward zero at four decimals
    (1, 2, 2 -> 1.6666). Null when the group has no non-null value."""
    n = F.count(c)
    return F.when(n > 0, _from_ten_thousandths(int_div(F.sum(_ten_thousandths(c)), n)))


def price_with_tax(price: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The price with tax added (15%), rounded half away from zero: 20.9895 -> 24.1379."""
    return money(price * F.lit(Decimal(1) + policy.tax_rate))


def retail_price(cost: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Cost plus the markup (5%), rounded half away from zero."""
    return money(cost * F.lit(Decimal(1) + policy.markup))


def cost_from_retail(price: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Recover a cost from a retail price: price * 100 / 105, truncated at four decimals."""
    pct = int((Decimal(1) + policy.markup) * 100)
    return _from_ten_thousandths(int_div(_ten_thousandths(price) * F.lit(100), F.lit(pct)))


def quantity_with_free(q: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Units shipped when the offer applies: one free per two bought (q + q div 2,
    the division truncating toward zero)."""
    return (q + int_div(q.cast("decimal(38,0)"), F.lit(policy.free_per))).cast("long")


def delivery_date(ts: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The calendar date ``delivery_days`` after the time's date; null stays null."""
    return F.date_add(F.to_date(ts), policy.delivery_days)


def order_date_text(ts: Column) -> Column:
    """The shop's default text form of a time: 'Jan  5 2024  9:07AM'.

    Month abbreviation, day right-aligned in two characters, four-digit year,
    12-hour clock hour right-aligned in two characters, minutes, AM/PM.
    """
    months = F.array(*map(F.lit, "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()))
    hour = F.hour(ts)
    # Read from the parts of the time, which no session time zone can move.
    return F.concat(
        F.get(months, F.month(ts) - 1),
        F.lit(" "),
        F.lpad(F.dayofmonth(ts).cast("string"), 2, " "),
        F.lit(" "),
        F.lpad(F.year(ts).cast("string"), 4, "0"),
        F.lit(" "),
        F.lpad(((hour + 11) % 12 + 1).cast("string"), 2, " "),
        F.lit(":"),
        F.lpad(F.minute(ts).cast("string"), 2, "0"),
        F.when(hour < 12, "AM").otherwise("PM"),
    )


def name_key(name: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The form product names are matched on: cut to 20 characters, trailing spaces
    removed, lower-cased. Null stays null."""
    return F.lower(F.rtrim(F.substring(name, 1, policy.name_length)))


def cut_name(name: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """A product name cut to its declared length, as stored."""
    return F.substring(name, 1, policy.name_length)


def normal_operation(op: Column) -> Column:
    """'Insert', 'Update' or 'Delete' when the operation, trailing spaces removed,
    equals that word ignoring case; otherwise null (leading spaces included)."""
    key = F.lower(F.rtrim(op))
    return (
        F.when(key == "insert", F.lit("Insert"))
        .when(key == "update", F.lit("Update"))
        .when(key == "delete", F.lit("Delete"))
    )


def register_sql_functions(spark, policy: Policy = DEFAULT_POLICY) -> None:
    """Make the shop's two scalar functions callable from SQL as
    ``price_with_tax(money)`` and ``quantity_with_free(int)``. They are SQL
    functions, so they run inside generated code like any built-in."""
    rate = Decimal(1) + policy.tax_rate
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION price_with_tax(price DECIMAL(19,4)) "
        f"RETURNS DECIMAL(19,4) RETURN CAST(price * {rate} AS DECIMAL(19,4))"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION quantity_with_free(q INT) "
        f"RETURNS INT RETURN CAST(q + (q div {policy.free_per}) AS INT)"
    )
