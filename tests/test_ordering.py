"""The order flow: outcomes, new tables, numbering and resumable batches."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stockledger.operators.quality import distinct_requests
from stockledger.plans import jobs as J
from stockledger.plans import ordering as O
from stockledger.schemas import SCHEMAS
from stockledger.sources.tables import Tables, new_output_path
from tests.allocation_loop import allocation_oracle
from tests.oracle import assert_same

FOUR = Decimal("0.0001")


def _expected(t):
    reqs = distinct_requests(t.order_requests).collect()
    prods = {r.product_id: r for r in t.products.collect()}
    custs = {r.customer_id for r in t.customers.collect()}
    alloc = allocation_oracle(
        [(r.request_seq, r.product_id, r.customer_id, r.quantity) for r in reqs],
        {p: r.units for p, r in prods.items()}, custs,
    )
    out = {}
    for r in reqs:
        status, ship, _ = alloc[r.request_seq]
        total = tax = day = None
        if status == "accepted":
            price = prods[r.product_id].retail_unit_price
            if price is not None:
                total = (price * r.quantity).quantize(FOUR, ROUND_HALF_UP)
                tax = (total * Decimal("1.15")).quantize(FOUR, ROUND_HALF_UP)
            if r.requested_at is not None:
                day = r.requested_at.date() + dt.timedelta(days=3)
        out[r.request_seq] = (status, ship, total, tax, day)
    return out, alloc


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_place_orders_outcomes(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {
        r.request_seq: (r.status, r.shipped_units, r.total_amount, r.amount_including_tax, r.delivery_date)
        for r in J.place_orders(spark, data_dir).collect()
    }
    want, _ = _expected(Tables(spark, data_dir))
    assert got == want


def test_place_orders_tables(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    ids = O.current_last_ids(t.sales_orders, t.order_details, t.shipments)
    requests = distinct_requests(t.order_requests)
    run = O.place_orders(requests, t.products, t.customers, ids)
    orders = run.sales_orders.orderBy("order_id").collect()
    accepted = sorted(
        r.request_seq for r in run.outcomes.where("status = 'accepted'").collect()
    )
    assert [o.order_id for o in orders] == list(range(ids["order_id"] + 1, ids["order_id"] + 1 + len(accepted)))
    assert run.order_details.count() == run.invoices.count() == run.shipments.count() == len(accepted)
    assert {r.tax for r in run.invoices.collect()} == {"15%"}
    # Opening stock less shipped units equals closing stock.
    _, alloc = _expected(t)
    product_of = {r.request_seq: r.product_id for r in requests.collect()}
    shipped = {}
    for seq, (status, ship, _) in alloc.items():
        if status == "accepted":
            pid = product_of[seq]
            shipped[pid] = shipped.get(pid, 0) + ship
    opening = {r.product_id: r.units for r in t.products.collect()}
    closing = {r.product_id: r.units for r in run.products.collect()}
    for pid, units in opening.items():
        if units is not None:
            assert closing[pid] == units - shipped.get(pid, 0)


def test_restart_resumes_after_last_commit(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    requests = distinct_requests(t.order_requests)
    ids = O.current_last_ids(t.sales_orders, t.order_details, t.shipments)
    one_go = {r.product_id: r.units for r in O.run_in_batches(
        spark, new_output_path(spark, "one_go"), requests, t.products, t.customers, ids, 10**9
    ).collect()}
    root = new_output_path(spark, "restart")
    with pytest.raises(O.BatchStop):
        O.run_in_batches(spark, root, requests, t.products, t.customers, ids, 1500, stop_after=1)
    with pytest.raises(O.BatchStop):
        O.run_in_batches(spark, root, requests, t.products, t.customers, ids, 1500, stop_after=1)
    final = O.run_in_batches(spark, root, requests, t.products, t.customers, ids, 1500)
    assert {r.product_id: r.units for r in final.collect()} == one_go
    orders = O.committed_table(spark, root, "sales_orders", SCHEMAS["sales_orders"])
    assert orders.count() == orders.select("order_id").distinct().count()
    accepted = sum(1 for v in _expected(t)[1].values() if v[0] == "accepted")
    assert orders.count() == accepted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assign_identity_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(J.assign_identity(spark, data_dir), data_dir, J.ASSIGN_IDENTITY_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_allocation_and_stockouts_match_loop(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    t = Tables(spark, data_dir)
    _, alloc = _expected(t)
    got = {r.request_seq: (r.status, r.shipped_units, r.stock_after) for r in J.order_allocate_stock(spark, data_dir).collect()}
    assert got == alloc
    products = {r.product_id for r in t.products.collect()}
    want = {}
    for r in distinct_requests(t.order_requests).collect():
        status = alloc[r.request_seq][0]
        if r.product_id in products and status in ("shortage_or_unknown_product", "promo_shortage"):
            n, units, first = want.get(r.product_id, (0, None, r.request_seq))
            if r.quantity is not None:
                units = (units or 0) + r.quantity
            want[r.product_id] = (n + 1, units, min(first, r.request_seq))
    got = {r.product_id: (r.rejected_requests, r.rejected_units, r.first_rejected_seq)
           for r in J.stockout_products(spark, data_dir).collect()}
    assert got == want


def test_stockouts_read_the_request_log_once(spark, data_root):
    """The log was read for the allocation; what is left to do needs only its outcomes."""
    files = J.stockout_products(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not any("order_requests" in f for f in files)


def test_restart_after_a_stop_inside_a_batch(spark, data_root):
    """A stop after some of a batch's tables were written, before its commit: the
    restart redoes that batch over the partial files."""
    t = Tables(spark, f"{data_root}/sf0.001")
    requests = distinct_requests(t.order_requests)
    ids = O.current_last_ids(t.sales_orders, t.order_details, t.shipments)
    one_go = {r.product_id: r.units for r in O.run_in_batches(
        spark, new_output_path(spark, "one_go"), requests, t.products, t.customers, ids, 10**9
    ).collect()}
    root = new_output_path(spark, "restart_inside")
    with pytest.raises(O.BatchStop):
        O.run_in_batches(spark, root, requests, t.products, t.customers, ids, 2000, stop_after=1)
    # What a stop in the middle of batch 1 leaves behind: some orders, no commit.
    t.sales_orders.limit(5).write.parquet(f"{root}/b000001/sales_orders")
    final = O.run_in_batches(spark, root, requests, t.products, t.customers, ids, 2000)
    assert {r.product_id: r.units for r in final.collect()} == one_go
    orders = O.committed_table(spark, root, "sales_orders", SCHEMAS["sales_orders"])
    accepted = sum(1 for v in _expected(t)[1].values() if v[0] == "accepted")
    assert orders.count() == orders.select("order_id").distinct().count() == accepted
