"""The shop's own demonstration, end to end, and the edge cases it never reaches.

All rows here are made up for the test: three suppliers, categories, brands and
item kinds, five customers (two registered twice), one purchase of monitors and
one order, with results derived by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockledger.operators.allocation import allocate_stock
from stockledger.plans import ordering as O
from stockledger.plans import purchasing as P
from stockledger.schemas import SCHEMAS

T = dt.datetime(2024, 1, 5, 9, 7)
D = "Jan  5 2024  9:07AM"
M = Decimal


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture(scope="module")
def shop(spark):
    dims = {
        "suppliers": _df(spark, "suppliers", [(1, "Rhona", "Birch Row"), (2, "Ragna", "Elm Row"),
                                              (3, "Fenna", "Cedar Row")]),
        "categories": _df(spark, "categories", [(1, "Lighting"), (2, "Bedding"), (3, "Garden")]),
        "brands": _df(spark, "brands", [(1, "Norrlux"), (2, "Softfold"), (3, "Greenway")]),
        "item_kinds": _df(spark, "item_kinds", [(1, "Lamp"), (2, "Quilt"), (3, "Trowel")]),
    }
    customers = _df(spark, "customers", [
        (1, "Keld", "0165551201", "Birch Row"), (2, "Runa", "0185551202", "Elm Row"),
        (3, "Sunna", "0175551203", "Alder Row"), (4, "Runa", "0185551202", "Elm Row"),
        (5, "Sunna", "0175551203", "Alder Row"),
    ])
    empty = {n: _df(spark, n, []) for n in ("purchases", "products", "sales_orders", "order_details", "shipments")}
    return dims, customers, empty


def _purchase_log(spark, rows):
    """rows: (seq, operation, purchase_id, supplier, category, brand, item, units, cost, name)."""
    return _df(spark, "purchase_requests", [
        (seq, T, op, pid, s, c, b, i, units, cost, name) for seq, op, pid, s, c, b, i, units, cost, name in rows
    ])


def _apply(spark, shop, rows, purchases=None, products=None, orders=None):
    dims, _, empty = shop
    return P.apply_purchase_log(
        P.land_purchase_requests(_purchase_log(spark, rows)),
        empty["purchases"] if purchases is None else purchases,
        empty["products"] if products is None else products,
        empty["sales_orders"] if orders is None else orders,
        dims,
    )


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def scenario(spark, shop):
    """One Insert of 3 monitors at 3000 (its purchase id 2 is ignored), then one order
    of 1 monitor by customer 2."""
    _, customers, empty = shop
    bought = _apply(spark, shop, [(1, "Insert", 2, 3, 3, 3, 3, 3, M("3000"), "Monitor")])
    order = _df(spark, "order_requests", [(1, T, 1, 2, 1)])
    ids = O.current_last_ids(empty["sales_orders"], empty["order_details"], empty["shipments"])
    run = O.place_orders(order, bought.products, customers, ids)
    return bought, run, customers


def test_purchase_then_order(scenario):
    bought, run, _ = scenario
    assert [tuple(r) for r in bought.purchases.collect()] == [(1, 3, 3, 3, 3, 3, M("3000.0000"), T)]
    assert [tuple(r) for r in bought.products.collect()] == [(1, "Monitor", 1, 3, M("3150.0000"))]
    assert [tuple(r) for r in run.products.collect()] == [(1, "Monitor", 1, 2, M("3150.0000"))]
    assert [tuple(r) for r in run.sales_orders.collect()] == [(1, 1, 2, 1, T)]
    assert [tuple(r) for r in run.order_details.collect()] == [(1, 1, M("3150.0000"))]
    assert [tuple(r) for r in run.invoices.collect()] == [(1, 1, "15%", M("3622.5000"))]
    assert [tuple(r) for r in run.shipments.collect()] == [(1, 1, dt.date(2024, 1, 8))]


def test_restock_update_insert_delete(spark, shop):
    run = _apply(spark, shop, [
        (1, "Insert", None, 3, 3, 3, 3, 3, M("3000"), "Monitor"),
        (2, "Insert", None, 3, 3, 3, 3, 2, M("3000"), "Monitor"),   # restocks product 1
        (3, "Insert", None, 3, 3, 3, 3, 1, M("2900"), "Monitor"),   # new price: product 2
        (4, "Update", 1, None, 3, 3, 3, 9, M("2000"), None),        # product 1 now at 2000
        (5, "Insert", None, 3, 3, 3, 3, 1, M("2000"), "Monitor"),   # 2100 matches nothing: product 3
        (6, "Delete", 2, None, None, None, None, None, None, None),  # a restock: no product
        (7, "Delete", 3, None, None, None, None, None, None, None),  # removes product 2
    ])
    assert _rows(run.products, "product_id", "product_name", "purchase_id", "units", "retail_unit_price") == [
        (1, "Monitor", 1, 5, M("2000.0000")), (3, "Monitor", 4, 1, M("2100.0000"))]
    assert _rows(run.purchases, "purchase_id", "units", "unit_price") == [
        (1, 9, M("2000.0000")), (2, 2, M("3000.0000")), (3, 1, M("2900.0000")), (4, 1, M("2000.0000"))]
    status = dict(_rows(run.outcomes, "request_seq", "status"))
    assert status == {1: P.CREATED, 2: P.RESTOCKED, 3: P.CREATED, 4: P.UPDATED, 5: P.CREATED,
                      6: P.NO_PRODUCT, 7: P.DELETED}


def test_blocked_delete_and_bad_inserts(spark, shop, scenario):
    bought, run, _ = scenario
    blocked = _apply(spark, shop, [
        (1, "Delete", 1, None, None, None, None, None, None, None),
        (2, "Insert", None, 99, 3, 3, 3, 1, M("10"), "Ghost"),      # unknown supplier
        (3, "Insert", None, 3, 3, 3, 3, 1, M("10"), None),          # null name
    ], purchases=bought.purchases, products=run.products, orders=run.sales_orders)
    assert _rows(blocked.products, "product_id", "units") == [(1, 2)]
    assert blocked.purchases.count() == 1
    assert dict(_rows(blocked.outcomes, "request_seq", "status")) == {
        1: P.BLOCKED, 2: P.INVALID_REFERENCE, 3: P.NULL_NAME}


def test_null_and_four_decimal_costs(spark, shop):
    run = _apply(spark, shop, [
        (1, "Insert", None, 1, 1, 1, 1, 1, None, "Cable"),
        (2, "Insert", None, 1, 1, 1, 1, 1, None, "Cable"),
        (3, "Insert", None, 1, 1, 1, 1, 1, M("1.0010"), "Plug"),
        (4, "Insert", None, 1, 1, 1, 1, 1, M("1.0010"), "Plug"),
    ])
    assert _rows(run.products, "product_name", "units", "retail_unit_price") == [
        ("Cable", 1, None), ("Cable", 1, None), ("Plug", 2, M("1.0511"))]


def _allocate(spark, shop, units, price, requests):
    """requests: (seq, product, customer, quantity) against products 1 and 2."""
    _, customers, _ = shop
    products = _df(spark, "products", [(1, "Lamp", 1, units, price), (2, "Offer", 2, units, price)])
    reqs = _df(spark, "order_requests", [(s, T, p, c, q) for s, p, c, q in requests])
    out = {r.request_seq: (r.status, r.shipped_units, r.stock_after)
           for r in allocate_stock(reqs, products, customers).collect()}
    run = O.place_orders(reqs, products, customers, {k: 0 for k in
                         ("order_id", "order_detail_id", "invoice_id", "shipment_id")})
    return out, {r.request_seq: (r.total_amount, r.amount_including_tax) for r in run.outcomes.collect()}


def test_order_after_a_rejection(spark, shop):
    out, _ = _allocate(spark, shop, 10, M("105"), [(i + 1, 1, 1, q) for i, q in enumerate([6, 6, 3, 2, 1])])
    assert [out[i][0] for i in range(1, 6)] == ["accepted", "shortage_or_unknown_product", "accepted",
                                               "shortage_or_unknown_product", "accepted"]
    assert out[5][2] == 0


def test_offer_and_its_shortage(spark, shop):
    out, money_out = _allocate(spark, shop, 10, M("105"), [(1, 2, 1, 4), (2, 2, 1, 4), (3, 2, 1, 3),
                                                         (4, 99, 1, 1), (5, 1, 99, 1)])
    assert out[1] == ("accepted", 6, 4)
    assert money_out[1] == (M("420.0000"), M("483.0000"))
    assert out[2] == ("promo_shortage", 0, 4)
    assert out[3] == ("accepted", 4, 0)
    assert money_out[3] == (M("315.0000"), M("362.2500"))
    assert out[4][0] == "shortage_or_unknown_product"
    assert out[5] == ("unknown_customer", 0, 10)


def test_negative_quantity_adds_stock(spark, shop):
    out, money_out = _allocate(spark, shop, 1, M("105"), [(1, 1, 1, -2)])
    assert out[1] == ("accepted", -2, 3)
    assert money_out[1][0] == M("-210.0000")
