"""Table maintenance helpers, order pricing, stock decrement and the SQL functions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockledger.functions.money import order_date_text, register_sql_functions
from stockledger.operators.allocation import allocate_stock
from stockledger.operators.customers import fold_case
from stockledger.plans.ordering import decrement_stock, order_price
from stockledger.schemas import SCHEMAS
from stockledger.sources.tables import default_timestamp, delete_where, insert_rows, update_where


def _suppliers(spark):
    # Made-up suppliers for the test.
    return spark.createDataFrame(
        [(1, "Rhona", "Birch Row"), (2, "Ragna", "Elm Row"), (3, "Fenna", None)], SCHEMAS["suppliers"]
    )


def test_insert_by_position_and_by_columns(spark):
    table = _suppliers(spark)
    by_position = insert_rows(table, spark.createDataFrame([(4, "Nadia", "Willow Row")], "a int, b string, c string"))
    assert by_position.where("supplier_id = 4").first().address == "Willow Row"
    assert dict(by_position.dtypes)["supplier_id"] == "bigint"
    by_columns = insert_rows(table, spark.createDataFrame([("Tanvir", 5)], "n string, i int"),
                             ["supplier_name", "supplier_id"])
    row = by_columns.where("supplier_id = 5").first()
    assert (row.supplier_name, row.address) == ("Tanvir", None)


def test_update_and_delete_leave_null_predicates_alone(spark):
    table = _suppliers(spark)
    pred = F.col("address") == "Elm Row"
    updated = {r.supplier_id: r.supplier_name for r in update_where(table, pred, {"supplier_name": F.lit("X")}).collect()}
    assert updated == {1: "Rhona", 2: "X", 3: "Fenna"}
    kept = {r.supplier_id for r in delete_where(table, F.col("address") != "Elm Row").collect()}
    assert kept == {2, 3}


def test_default_timestamp(spark):
    as_of = dt.datetime(2024, 1, 5, 9, 7)
    rows = spark.createDataFrame([(1,)], "purchase_id long")
    assert default_timestamp(rows, "purchased_at", as_of).first().purchased_at == as_of
    given = spark.createDataFrame([(1, None)], "purchase_id long, purchased_at timestamp_ntz")
    assert default_timestamp(given, "purchased_at", as_of).first().purchased_at is None


def test_order_price_and_decrement(spark):
    products = spark.createDataFrame(
        [(1, "Monitor", 1, 3, Decimal("3150.0000")), (2, "Mouse", 1, 100, None)], SCHEMAS["products"]
    )
    requests = spark.createDataFrame([(10, 1, 2), (11, 2, 4), (12, 9, 1)], "request_seq long, product_id long, quantity int")
    totals = {r.request_seq: r.total_amount for r in order_price(requests, products).collect()}
    assert totals == {10: Decimal("6300.0000"), 11: None, 12: None}
    shipped = spark.createDataFrame([(1, 2), (2, 6), (2, -1)], "product_id long, shipped_units int")
    assert {r.product_id: r.units for r in decrement_stock(products, shipped).collect()} == {1: 1, 2: 95}


def test_sql_functions(spark):
    register_sql_functions(spark)
    row = spark.sql(
        "SELECT price_with_tax(CAST(20.9895 AS DECIMAL(19,4))) AS p, quantity_with_free(5) AS q,"
        " quantity_with_free(-3) AS n"
    ).first()
    assert (row.p, row.q, row.n) == (Decimal("24.1379"), 7, -4)


def test_date_text_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS t UNION ALL SELECT timestamp_ntz'2024-12-05 12:07:00'")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r[0] for r in times.select(order_date_text(F.col("t"))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {"Mar 10 2024  2:30AM", "Dec  5 2024 12:07PM"}


def test_dotless_i_is_a_letter_of_its_own(spark):
    names = spark.createDataFrame([("I\u0131STRASSE",), ("i\u0131stra\u00dfe",), ("iistrasse",)], "n string")
    got = [r[0] for r in names.select(fold_case(F.col("n"))).collect()]
    assert got[0] == got[1] != got[2]


def test_an_order_beyond_any_stock_is_refused(spark):
    # Made-up requests: product 2 gives free units, which take this order past an int.
    requests = spark.createDataFrame([(1, 2, 1, 2_000_000_000), (2, 2, 1, 4)], "request_seq long, product_id long, customer_id long, quantity int").selectExpr("*", "timestamp_ntz'2025-01-01 00:00:00' AS requested_at")
    products = spark.createDataFrame([(2, 100)], "product_id long, units int")
    customers = spark.createDataFrame([(1,)], "customer_id long")
    got = {r.request_seq: (r.status, r.shipped_units) for r in allocate_stock(requests, products, customers).collect()}
    assert got == {1: ("shortage_or_unknown_product", 0), 2: ("accepted", 6)}
