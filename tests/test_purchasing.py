"""Purchasing: single-operation jobs against plain SQL, and the mixed log against
a plain loop over the requests."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest

from stockledger.plans import jobs as J
from stockledger.plans import purchasing as P
from stockledger.sources.tables import Tables
from tests.allocation_loop import allocation_oracle
from tests.oracle import assert_same, norm_rows

CASES = {
    "ingest_order_requests": (J.ingest_order_requests, J.INGEST_ORDER_REQUESTS_SQL),
    "ingest_purchase_requests": (J.ingest_purchase_requests, P.LANDED_PURCHASE_REQUESTS_SQL),
    "purchase_record": (J.purchase_record, P.PURCHASE_RECORD_SQL),
    "purchase_upsert_product": (J.purchase_upsert_product, P.PURCHASE_UPSERT_PRODUCT_SQL),
    "purchase_update": (J.purchase_update, P.PURCHASE_UPDATE_SQL),
    "purchase_delete": (J.purchase_delete, P.PURCHASE_DELETE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), data_dir, sql)


def _key(name):
    return None if name is None else name[:20].rstrip(" ").lower()


def _op(operation):
    if operation is None:
        return None
    return {"insert": "Insert", "update": "Update", "delete": "Delete"}.get(operation.rstrip(" ").lower())


def log_oracle(requests, purchases, products, ordered_ids, dims):
    """The purchase log applied one request at a time, as the buying procedure does."""
    purchases = {p["purchase_id"]: dict(p) for p in purchases}
    products = {p["product_id"]: dict(p) for p in products}
    next_purchase = max(purchases, default=0) + 1
    next_product = max(products, default=0) + 1
    outcomes = {}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        seq, op, pid = r["request_seq"], _op(r["operation"]), r["purchase_id"]
        refs = {c: r[c] is None or r[c] in dims[c] for c in dims}
        if op == "Insert":
            if not all(refs.values()):
                outcomes[seq] = (op, P.INVALID_REFERENCE, None, 0)
                continue
            if r["product_name"] is None:
                outcomes[seq] = (op, P.NULL_NAME, None, 0)
                continue
            new = next_purchase
            next_purchase += 1
            purchases[new] = {"purchase_id": new, **{c: r[c] for c in ("supplier_id", "category_id",
                              "brand_id", "item_id", "units", "unit_price")}, "purchased_at": r["requested_at"]}
            retail = None if r["unit_price"] is None else (r["unit_price"] * Decimal("1.05")).quantize(
                Decimal("0.0001"), ROUND_HALF_UP)
            hits = [p for p in products.values() if retail is not None and p["retail_unit_price"] == retail
                    and _key(p["product_name"]) == _key(r["product_name"])]
            if hits:
                for p in hits:
                    p["units"] = None if p["units"] is None or r["units"] is None else p["units"] + r["units"]
                outcomes[seq] = (op, P.RESTOCKED, new, len(hits))
            else:
                products[next_product] = {"product_id": next_product, "product_name": r["product_name"][:20],
                                          "purchase_id": new, "units": r["units"], "retail_unit_price": retail}
                next_product += 1
                outcomes[seq] = (op, P.CREATED, new, 1)
        elif op == "Update":
            if pid not in purchases:
                outcomes[seq] = (op, P.UNKNOWN_PURCHASE, pid, 0)
            elif not (refs["category_id"] and refs["brand_id"] and refs["item_id"]):
                outcomes[seq] = (op, P.INVALID_REFERENCE, pid, 0)
            else:
                for c in ("category_id", "brand_id", "item_id", "units", "unit_price"):
                    purchases[pid][c] = r[c]
                hits = [p for p in products.values() if p["purchase_id"] == pid]
                for p in hits:
                    p["retail_unit_price"] = r["unit_price"]
                outcomes[seq] = (op, P.UPDATED, pid, len(hits))
        elif op == "Delete":
            hits = [p for p in products.values() if pid is not None and p["purchase_id"] == pid]
            if not hits:
                outcomes[seq] = (op, P.NO_PRODUCT, pid, 0)
            elif any(p["product_id"] in ordered_ids for p in hits):
                outcomes[seq] = (op, P.BLOCKED, pid, 0)
            else:
                for p in hits:
                    del products[p["product_id"]]
                outcomes[seq] = (op, P.DELETED, pid, len(hits))
        else:
            outcomes[seq] = (op, P.UNKNOWN_OPERATION, pid, 0)
    return outcomes, list(purchases.values()), list(products.values())


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _check_log(spark, t: Tables, requests_df):
    dims = {
        "supplier_id": {r.supplier_id for r in t.suppliers.collect()},
        "category_id": {r.category_id for r in t.categories.collect()},
        "brand_id": {r.brand_id for r in t.brands.collect()},
        "item_id": {r.item_id for r in t.item_kinds.collect()},
    }
    ordered = {r.product_id for r in t.sales_orders.collect()}
    requests = {r["request_seq"]: r for r in _rows(requests_df)}.values()
    want_out, want_purchases, want_products = log_oracle(
        requests, _rows(t.purchases), _rows(t.products), ordered,
        dims,
    )
    run = P.apply_purchase_log(
        P.land_purchase_requests(requests_df), t.purchases, t.products, t.sales_orders,
        {k: t[k] for k in ("suppliers", "categories", "brands", "item_kinds")},
    )
    got_out = {r.request_seq: (r.op, r.status, r.purchase_id, r.products_changed) for r in run.outcomes.collect()}
    assert got_out == want_out
    cols = [f.name for f in t.products.schema.fields]
    assert norm_rows([tuple(r) for r in run.products.select(*cols).collect()]) == norm_rows(
        [tuple(p[c] for c in cols) for p in want_products])
    cols = [f.name for f in t.purchases.schema.fields]
    assert norm_rows([tuple(r) for r in run.purchases.select(*cols).collect()]) == norm_rows(
        [tuple(p[c] for c in cols) for p in want_purchases])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mixed_log_matches_loop(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    _check_log(spark, t, t.purchase_requests)


def interleaved_log(spark, t: Tables):
    """Hand-made log: an Update moves a price that a later Insert then matches, a
    Delete makes the next Insert create a product again, and a request names a
    purchase made later in the log."""
    top = t.purchases.agg({"purchase_id": "max"}).first()[0]
    rows = [
        # seq, op, purchase_id, units, price, name
        (1, "Insert", None, 5, Decimal("100.0000"), "Widget"),      # creates (top+1), retail 105
        (2, "insert ", None, 3, Decimal("100.0000"), "widget  "),   # restocks it (case, spaces)
        (3, "Update", top + 1, 9, Decimal("200.0000"), None),       # reprices it to 200
        (4, "Insert", None, 2, Decimal("100.0000"), "Widget"),      # 105 no longer matches: creates
        (5, "Delete", top + 4, None, None, None),                   # deletes the product of seq 4
        (6, "Insert", None, 1, Decimal("100.0000"), "WIDGET"),      # creates again
        (7, "Update", top + 9, 1, Decimal("1.0000"), None),         # purchase not made yet
        (8, "Insert", None, None, None, "Gadget"),                  # null price: creates
        (9, "Insert", None, 4, None, "Gadget"),                     # null price: creates again
        (10, " Delete", top + 1, None, None, None),                 # leading space: unknown
        (11, "Delete", top + 2, None, None, None),                  # restock purchase: no product
        (12, "Insert", None, None, Decimal("190.4762"), "widget"),  # retail 200.0000: null units
        (13, "Delete", top + 8, None, None, None),                  # deletes the newest product
        (14, "Insert", None, 7, Decimal("55.0000"), "Gizmo"),       # its id must not be reused
    ]
    data = [
        (seq, None, op, pid, None, None, None, None, units, price, name)
        for seq, op, pid, units, price, name in rows
    ]
    return spark.createDataFrame(data, t.purchase_requests.schema)


def test_mixed_log_interleaved(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    _check_log(spark, t, interleaved_log(spark, t))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_close_matches_loops(spark, data_root, folder):
    """Purchases then orders, replayed by the two plain loops; every product balances."""
    data_dir = f"{data_root}/{folder}"
    t = Tables(spark, data_dir)
    dims = {
        "supplier_id": {r.supplier_id for r in t.suppliers.collect()},
        "category_id": {r.category_id for r in t.categories.collect()},
        "brand_id": {r.brand_id for r in t.brands.collect()},
        "item_id": {r.item_id for r in t.item_kinds.collect()},
    }
    ordered = {r.product_id for r in t.sales_orders.collect()}
    requests = {r["request_seq"]: r for r in _rows(t.purchase_requests)}.values()
    _, _, after_purchases = log_oracle(requests, _rows(t.purchases), _rows(t.products), ordered, dims)
    units = {p["product_id"]: p["units"] for p in after_purchases}
    orders = {r.request_seq: r for r in t.order_requests.collect()}.values()
    alloc = allocation_oracle(
        [(r.request_seq, r.product_id, r.customer_id, r.quantity) for r in orders],
        units, {r.customer_id for r in t.customers.collect()},
    )
    product_of = {r.request_seq: r.product_id for r in orders}
    closing = dict(units)
    for seq, (status, ship, _) in alloc.items():
        if status == "accepted":
            closing[product_of[seq]] -= ship
    got = {r.product_id: r for r in J.daily_stock_close(spark, data_dir).collect()}
    assert {pid: r.closing_units for pid, r in got.items() if r.status != "deleted"} == closing
    assert not [r for r in got.values() if r.status == "unbalanced"]
    opening = {r.product_id for r in t.products.collect()}
    assert {pid for pid, r in got.items() if r.status == "deleted"} == opening - set(closing)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_logs_with_repeated_names_and_prices(spark, data_root, seed):
    """Made-up logs that hit the same few names and prices over and over, with
    Updates and Deletes in between, including ones naming purchases made earlier in
    the same log."""
    import random

    rng = random.Random(seed)
    t = Tables(spark, f"{data_root}/sf0.001")
    top = t.purchases.agg({"purchase_id": "max"}).first()[0]
    names = ["Widget", "widget ", "Gadget"]
    prices = [Decimal("100.0000"), Decimal("200.0000"), Decimal("190.4762"), None]
    rows, made = [], 0
    for seq in range(1, 81):
        roll = rng.random()
        if roll < 0.7 or made == 0:
            units = rng.choice([1, 2, 5, None]) if rng.random() < 0.9 else None
            rows.append((seq, None, "Insert", None, None, None, None, None, units, rng.choice(prices),
                         rng.choice(names)))
            made += 1
        elif roll < 0.85:
            target = top + rng.randint(1, made + 2)
            rows.append((seq, None, "Update", target, None, None, None, None, 3, rng.choice(prices[:3]), None))
        else:
            target = top + rng.randint(1, made + 2)
            rows.append((seq, None, "Delete", target, None, None, None, None, None, None, None))
    _check_log(spark, t, spark.createDataFrame(rows, t.purchase_requests.schema))
