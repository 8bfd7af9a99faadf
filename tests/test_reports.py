"""Reports compared with their plain SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from stockledger.plans import jobs as J


# Made-up orders 1 to 4 of products 7 and 8; order 4 has no detail, one detail has no order.
@pytest.fixture(scope="module")
def small(spark):
    products = spark.createDataFrame([(7, "Lamp"), (8, "Lamp"), (9, "Quilt")], "product_id long, product_name string")
    orders = spark.createDataFrame(
        [(1, 7, 1, 2), (2, 8, 1, 3), (3, 7, 2, None), (4, 9, 2, 1)],
        "order_id long, product_id long, customer_id long, quantity int",
    ).selectExpr("*", "timestamp_ntz'2024-03-01 10:00:00' AS ordered_at")
    details = spark.createDataFrame(
        [(1, 100), (2, 100), (3, 700), (3, 0), (None, 900)], "order_id long, total int"
    ).selectExpr("order_id", "cast(total AS decimal(19,4)) AS total_amount")
    return products, orders, details


def _values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_orders_of_a_busy_product_are_not_sorted_in_one_task(spark, data_root, capsys):
    held = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(held)
    spark.conf.set(held, "-1")
    try:
        J.revenue_by_category(spark, f"{data_root}/sf0.001").explain()
    finally:
        spark.conf.set(held, before)
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [product_id" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)
