"""Analyses of sales: wrong bills, products bought together, returning customers, and what
the free-unit offer costs. Each ``*_SQL`` constant states the same result in plain SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.money import money
from stockledger.operators.customers import resolve_customers
from stockledger.schemas import DEFAULT_POLICY, Policy
from stockledger.sources.tables import cut_lineage


def _free_units(quantity: Column, policy: Policy) -> Column:
    """Free units in a shipped quantity that earned the offer."""
    return F.floor(quantity / (policy.free_per + 1)).cast("long")


def billing_audit(
    sales_orders: DataFrame, order_details: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Orders whose details don't add up to the product's price times the units paid for, with
    both amounts. Orders of unknown quantity, product or price can't be judged."""
    offer = (F.col("product_id") == policy.offer_product_id) & (F.col("quantity") >= policy.offer_min_quantity)
    paid = F.col("quantity") - F.when(offer, _free_units(F.col("quantity"), policy)).otherwise(0)
    priced = products.where(F.col("retail_unit_price").isNotNull()).select("product_id", "retail_unit_price")
    due = sales_orders.where(F.col("quantity").isNotNull()).join(priced, "product_id").select(
        "order_id", money(F.col("retail_unit_price") * paid).alias("expected_amount"))
    billed = order_details.groupBy("order_id").agg(money(F.sum("total_amount")).alias("billed_amount"))
    difference = money(F.coalesce("billed_amount", F.lit(0)) - F.col("expected_amount"))
    return (
        due.join(billed, "order_id", "left")
        .where(~F.col("expected_amount").eqNullSafe(F.col("billed_amount")))
        .select(
            "order_id", "expected_amount", "billed_amount", difference.alias("difference"),
            F.when(F.col("billed_amount").isNull(), "unbilled").when(difference > 0, "overbilled").otherwise("underbilled").alias("status"),
        )
    )


BILLING_AUDIT_SQL = """
WITH e AS (
  SELECT o.order_id, CAST(p.retail_unit_price * (o.quantity - CASE WHEN o.product_id = 2 AND o.quantity >= 2
           THEN o.quantity // 3 ELSE 0 END) AS DECIMAL(19,4)) AS expected
  FROM sales_orders o JOIN products p ON o.product_id = p.product_id
  WHERE o.quantity IS NOT NULL AND p.retail_unit_price IS NOT NULL),
b AS (SELECT order_id, CAST(SUM(total_amount) AS DECIMAL(19,4)) AS billed FROM order_details GROUP BY order_id)
SELECT e.order_id, expected, billed, CAST(COALESCE(billed, 0) - expected AS DECIMAL(19,4)),
       CASE WHEN billed IS NULL THEN 'unbilled' WHEN billed > expected THEN 'overbilled' ELSE 'underbilled' END
FROM e LEFT JOIN b ON e.order_id = b.order_id WHERE billed IS NULL OR billed <> expected
"""


def bought_together(sales_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products that one customer ordered on one day: the number of such baskets, and
    how many times more than chance would have it (``lift``).

    Only baskets with several products are paired, each on its own; pairs are counted before
    they are shuffled."""
    basket = [F.col("customer_id"), F.to_date("ordered_at").alias("day")]
    known = (F.col("quantity") > 0) & F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull()
    items = cut_lineage(
        sales_orders.where(known).join(products.select("product_id"), "product_id", "left_semi").select(*basket, "product_id").distinct())
    held = items.groupBy("product_id").agg(F.count("*").alias("held"))
    other = items.withColumnRenamed("product_id", "other_product_id")
    pairs = items.join(other, ["customer_id", "day"]).where(F.col("product_id") < F.col("other_product_id"))
    counts = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("baskets"))
    every = items.select("customer_id", "day").distinct().agg(F.count("*")).scalar()
    with_other = held.select(F.col("product_id").alias("other_product_id"), F.col("held").alias("other_held"))
    lift = F.col("baskets") * every.cast("double") / (F.col("held").cast("double") * F.col("other_held"))
    return counts.join(held, "product_id").join(with_other, "other_product_id").select(
        "product_id", "other_product_id", "baskets", lift.alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH i AS (
  SELECT DISTINCT customer_id, CAST(ordered_at AS DATE) AS day, product_id FROM sales_orders
  WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL AND quantity > 0
    AND product_id IN (SELECT product_id FROM products)),
h AS (SELECT product_id, COUNT(*) AS held FROM i GROUP BY product_id),
p AS (
  SELECT a.product_id, b.product_id AS other, COUNT(*) AS baskets
  FROM i a JOIN i b ON a.customer_id = b.customer_id AND a.day = b.day AND a.product_id < b.product_id GROUP BY ALL)
SELECT p.product_id, other, baskets,
       baskets * (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, day FROM i))::DOUBLE / (a.held::DOUBLE * b.held)
FROM p JOIN h a ON p.product_id = a.product_id JOIN h b ON p.other = b.product_id
"""


def customer_retention(customers: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Per month of a person's first order and number of months since, how many of that month's
    persons ordered. Records of one person count as one."""
    person = resolve_customers(customers).select("customer_id", F.col("cluster_id").alias("person"))
    month = F.trunc("ordered_at", "month").alias("month")
    active = cut_lineage(
        sales_orders.where(F.col("ordered_at").isNotNull()).join(person, "customer_id").select("person", month).distinct())
    first = active.groupBy("person").agg(F.min("month").alias("first_month"))
    later = F.months_between("month", "first_month").cast("int").alias("months_later")
    counts = cut_lineage(active.join(first, "person").groupBy("first_month", later).agg(F.count("*").alias("persons")))
    cohort = counts.where(F.col("months_later") == 0).select("first_month", F.col("persons").alias("cohort_size"))
    return counts.join(cohort, "first_month").select("first_month", "months_later", "persons", "cohort_size")


def offer_cost(
    sales_orders: DataFrame, products: DataFrame, purchases: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Free units given away per month, at the retail price and the cost of the offer product."""
    offer = (F.col("product_id") == policy.offer_product_id) & (F.col("quantity") >= policy.offer_min_quantity)
    months = (
        sales_orders.where(offer & F.col("ordered_at").isNotNull())
        .groupBy(F.trunc("ordered_at", "month").alias("order_month"))
        .agg(F.count("*").alias("orders"), F.sum(_free_units(F.col("quantity"), policy)).alias("free_units"))
    )
    product = products.where(F.col("product_id") == policy.offer_product_id)
    price = product.agg(F.max("retail_unit_price")).scalar()
    cost = purchases.join(product.select("purchase_id"), "purchase_id").agg(F.max("unit_price")).scalar()
    return months.select(
        "order_month", "orders", "free_units",
        money(F.col("free_units") * price).alias("retail_value"), money(F.col("free_units") * cost).alias("purchase_cost"))


OFFER_COST_SQL = """
SELECT CAST(date_trunc('month', ordered_at) AS DATE), COUNT(*), CAST(SUM(quantity // 3) AS BIGINT),
       CAST(SUM(quantity // 3) * (SELECT retail_unit_price FROM products WHERE product_id = 2) AS DECIMAL(19,4)),
       CAST(SUM(quantity // 3) * (SELECT u.unit_price FROM purchases u JOIN products p ON u.purchase_id = p.purchase_id
                                  WHERE p.product_id = 2) AS DECIMAL(19,4))
FROM sales_orders WHERE product_id = 2 AND quantity >= 2 AND ordered_at IS NOT NULL GROUP BY 1
"""
