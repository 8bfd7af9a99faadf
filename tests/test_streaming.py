"""Stream jobs: micro-batches, replays, late rows and restarts give the batch answers.

Each test cuts a request log into files in request_seq order and adds a last file
of replayed requests, then streams the first files, stops, adds the rest and
restarts from the same checkpoint.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest

from stockledger.operators.allocation import allocate_stock
from stockledger.operators.quality import distinct_requests
from stockledger.plans import jobs as J
from stockledger.plans.ordering import decrement_stock
from stockledger.plans import purchasing as P
from stockledger.schemas import SCHEMAS
from stockledger.sources.tables import Tables
from stockledger.streaming import batches as B
from stockledger.streaming import orders as SO
from stockledger.streaming import purchases as SP
from tests.oracle import assert_same, norm_rows


def _cut(log, parts: int):
    """The log's rows in ``parts`` request_seq ranges, then a sample of them again."""
    lo, hi = log.agg({"request_seq": "min"}).first()[0], log.agg({"request_seq": "max"}).first()[0]
    step = (hi - lo) // parts + 1
    pieces = [log.where(f"request_seq >= {lo + i * step} AND request_seq < {lo + (i + 1) * step}")
              for i in range(parts)]
    pieces.append(log.sample(fraction=0.1, seed=7))
    return pieces


def _write(pieces, folder: str, start: int, stop: int) -> None:
    for i in range(start, stop):
        pq.write_table(pieces[i].toArrow(), os.path.join(folder, f"{i:04d}.parquet"))


def _run_in_two_goes(spark, log, schema, start_stream, parts=3):
    """Stream the first two files, stop, add the rest, restart; returns the root folder."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    checkpoint = os.path.join(root, "_checkpoint")
    pieces = _cut(log, parts)
    _write(pieces, src, 0, 2)
    start_stream(B.read_table_stream(spark, src, schema, files_per_trigger=1), root, checkpoint)
    _write(pieces, src, 2, len(pieces))
    start_stream(B.read_table_stream(spark, src, schema, files_per_trigger=1), root, checkpoint)
    return root


def test_intake_stream(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    root = _run_in_two_goes(spark, t.order_requests, SCHEMAS["order_requests"],
                            lambda s, r, c: SO.intake_stream(s, f"{r}/landed", c))
    got = SO.landed_requests(spark, f"{root}/landed")
    assert got.count() == got.select("request_seq").distinct().count()
    assert norm_rows(got.collect()) == norm_rows(distinct_requests(t.order_requests).collect())


def test_allocation_stream(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    root = _run_in_two_goes(
        spark, t.order_requests, SCHEMAS["order_requests"],
        lambda s, r, c: SO.allocation_stream(s, r, c, t.products, t.customers),
    )
    got = SO.stream_outcomes(spark, root)
    assert got.count() == got.select("request_seq").distinct().count()
    requests = distinct_requests(t.order_requests)
    want = allocate_stock(requests, t.products, t.customers)
    stored = spark.read.parquet(f"{root}/outcomes").select("request_seq", "product_id")
    assert norm_rows(stored.collect()) == norm_rows(requests.select("request_seq", "product_id").collect())
    assert norm_rows(got.collect()) == norm_rows(want.collect())
    shipped = want.where("status = 'accepted'").join(requests.select("request_seq", "product_id"), "request_seq")
    closing = decrement_stock(t.products, shipped).select("product_id", "units")
    assert norm_rows(SO.stream_stock(spark, root).collect()) == norm_rows(closing.collect())


def test_hourly_volume_stream(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    t = Tables(spark, data_dir)
    root = _run_in_two_goes(spark, t.order_requests, SCHEMAS["order_requests"],
                            lambda s, r, c: SO.hourly_volume_stream(s, f"{r}/hours", c))
    assert_same(SO.hourly_table(spark, f"{root}/hours"), data_dir, J.HOURLY_ORDER_VOLUME_SQL)
    final = B.read_or_empty(spark, f"{root}/hours/final", B.with_batch(SO.HOURLY))
    assert final.count() == final.select("hour_start").distinct().count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_volume_job(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(J.hourly_order_volume_stream(spark, data_dir), data_dir, J.HOURLY_ORDER_VOLUME_SQL)


def test_purchase_stream(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    dims = {k: t[k] for k in ("suppliers", "categories", "brands", "item_kinds")}
    root = _run_in_two_goes(
        spark, t.purchase_requests, SCHEMAS["purchase_requests"],
        lambda s, r, c: SP.purchase_stream(s, r, c, t.purchases, t.products, t.sales_orders, dims),
    )
    batch = P.apply_purchase_log(
        P.land_purchase_requests(t.purchase_requests), t.purchases, t.products, t.sales_orders, dims
    )
    purchases, products = SP.current_tables(spark, root, t.purchases, t.products)
    assert norm_rows(products.collect()) == norm_rows(batch.products.collect())
    assert norm_rows(purchases.collect()) == norm_rows(batch.purchases.collect())
    got = SP.stream_outcomes(spark, root)
    assert norm_rows(got.collect()) == norm_rows(batch.outcomes.collect())


def test_purchase_stream_keeps_issued_ids(spark, data_root):
    """The hand-made log in three micro-batches: a product created and deleted in an
    early batch keeps its id, so later products are numbered as in one run."""
    from tests.test_purchasing import interleaved_log

    t = Tables(spark, f"{data_root}/sf0.001")
    dims = {k: t[k] for k in ("suppliers", "categories", "brands", "item_kinds")}
    log = interleaved_log(spark, t)
    src = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    for i, (lo, hi) in enumerate([(1, 5), (6, 13), (14, 14)]):
        pq.write_table(log.where(f"request_seq BETWEEN {lo} AND {hi}").toArrow(),
                       os.path.join(src, f"{i:04d}.parquet"))
    SP.purchase_stream(B.read_table_stream(spark, src, SCHEMAS["purchase_requests"], files_per_trigger=1),
                       root, os.path.join(root, "_checkpoint"), t.purchases, t.products, t.sales_orders, dims)
    batch = P.apply_purchase_log(P.land_purchase_requests(log), t.purchases, t.products, t.sales_orders, dims)
    purchases, products = SP.current_tables(spark, root, t.purchases, t.products)
    assert norm_rows(products.collect()) == norm_rows(batch.products.collect())
    assert norm_rows(purchases.collect()) == norm_rows(batch.purchases.collect())
    assert norm_rows(SP.stream_outcomes(spark, root).collect()) == norm_rows(batch.outcomes.collect())


def test_named_runs_go_on_where_they_stopped(spark, data_root):
    data_dir, run = f"{data_root}/sf0.001", uuid.uuid4().hex
    once = J.order_request_stream(spark, data_dir, run).count()
    again = J.order_request_stream(spark, data_dir, run)
    assert again.count() == again.select("request_seq").distinct().count() == once > 0
    stock = J.place_orders_restart(spark, data_dir, run=run).collect()
    assert sorted(J.place_orders_restart(spark, data_dir, run=run).collect()) == sorted(stock)
