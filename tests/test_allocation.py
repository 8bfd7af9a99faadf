"""Stock allocation against a plain sequential loop, on real and hand-made logs."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockledger.operators.allocation import allocate_stock
from stockledger.operators.numbering import dense_number, global_rank
from stockledger.operators.quality import distinct_requests
from stockledger.sources.tables import Tables
from tests.allocation_loop import allocation_oracle


def _run(spark, requests, products, customers, chunk=1 << 20):
    out = allocate_stock(requests, products, customers, chunk=chunk).collect()
    return {r.request_seq: (r.status, r.shipped_units, r.stock_after) for r in out}


def _oracle_from_frames(requests, products, customers):
    rows = [tuple(r) for r in requests.select("request_seq", "product_id", "customer_id", "quantity").collect()]
    units = {r.product_id: r.units for r in products.collect()}
    custs = {r.customer_id for r in customers.collect()}
    return allocation_oracle(rows, units, custs)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_loop_on_request_log(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    requests = distinct_requests(t.order_requests)
    got = _run(spark, requests, t.products, t.customers)
    want = _oracle_from_frames(requests, t.products, t.customers)
    assert got == want


def test_small_chunks_give_the_same_answer(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    requests = distinct_requests(t.order_requests)
    assert _run(spark, requests, t.products, t.customers, chunk=64) == _run(
        spark, requests, t.products, t.customers
    )


def _frames(spark, reqs, stock, customers=(1,)):
    requests = spark.createDataFrame(
        [(i + 1, None, p, c, q) for i, (p, c, q) in enumerate(reqs)],
        "request_seq long, requested_at timestamp_ntz, product_id long, customer_id long, quantity int",
    )
    products = spark.createDataFrame(
        [(pid, units) for pid, units in stock.items()], "product_id long, units int"
    )
    custs = spark.createDataFrame([(c,) for c in customers], "customer_id long")
    return requests, products, custs


def test_rejected_order_takes_nothing(spark):
    r, p, c = _frames(spark, [(1, 1, q) for q in (6, 6, 3, 2, 1)], {1: 10})
    got = _run(spark, r, p, c)
    assert [got[i][0] for i in range(1, 6)] == [
        "accepted", "shortage_or_unknown_product", "accepted",
        "shortage_or_unknown_product", "accepted",
    ]
    assert got[5][2] == 0


def test_offer_cases(spark):
    r, p, c = _frames(spark, [(2, 1, 4), (2, 1, 4), (2, 1, 3)], {2: 10})
    got = _run(spark, r, p, c)
    assert got[1] == ("accepted", 6, 4)
    assert got[2] == ("promo_shortage", 0, 4)
    assert got[3] == ("accepted", 4, 0)


def test_unknowns_and_negative_quantity(spark):
    r, p, c = _frames(spark, [(99, 1, 1), (1, 99, 1), (1, 1, -2), (1, None, None)], {1: 1})
    got = _run(spark, r, p, c)
    assert got[1] == ("shortage_or_unknown_product", 0, None)
    assert got[2] == ("unknown_customer", 0, 1)
    assert got[3] == ("accepted", -2, 3)
    assert got[4] == ("shortage_or_unknown_product", 0, 3)


request_lists = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, 7, None]), st.sampled_from([1, 2, None, 5]),
              st.one_of(st.none(), st.integers(-3, 9))),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(reqs=request_lists, s1=st.integers(0, 20), s2=st.integers(0, 30))
def test_property_matches_loop(spark, reqs, s1, s2):
    stock = {1: s1, 2: s2, 3: None}
    r, p, c = _frames(spark, reqs, stock, customers=(1, 2))
    got = _run(spark, r, p, c, chunk=4)
    rows = [(i + 1, pid, cid, q) for i, (pid, cid, q) in enumerate(reqs)]
    assert got == allocation_oracle(rows, stock, {1, 2})


def test_results_do_not_depend_on_partitioning(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    requests = distinct_requests(t.order_requests)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            ids = {r.request_seq: r.n for r in dense_number(
                requests.select("request_seq"), "request_seq", "n", partitions=int(parts)).collect()}
            ranks = {r.customer_id: r.rk for r in global_rank(
                t.customers, "customer_name", "rk", partitions=int(parts)).collect()}
            alloc = {r.request_seq: tuple(r) for r in allocate_stock(
                requests, t.products, t.customers, chunk=97).collect()}
            results.append((ids, ranks, alloc))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
    assert sorted(results[0][0].values()) == list(range(1, len(results[0][0]) + 1))


def test_large_stock_with_large_orders_and_returns(spark):
    """Made-up logs over many chunks, where orders of all sizes miss the stock and returns
    raise it above what a chunk's table covers."""
    rng = Random(3)
    sizes = [-3000, -40, -1, 0, 1, 2, 3, 5, 90, 700, 2_000, 9_000, 60_000]
    reqs = [(rng.choice([1, 1, 1, 2, 3, 4]), 1, rng.choice(sizes)) for _ in range(3000)]
    stock = {1: 50_000, 2: 20_000, 3: 10, 4: -30}
    got = _run(spark, *_frames(spark, reqs, stock), chunk=400)
    assert got == allocation_oracle([(i + 1, *r) for i, r in enumerate(reqs)], stock, {1})


def test_chunks_stay_whole_when_joins_are_planned_anew(spark):
    """A made-up log of busy products, whose chunks are each spread over several files. As in
    large logs, Spark finds only while it runs that one side of a join is small."""
    stock = dict.fromkeys(range(1, 11), 100)
    reqs = [(1 + i % 10, 1, 1 + i % 7) for i in range(6000)]
    r, p, c = _frames(spark, reqs, stock)
    settings = {
        "spark.sql.files.openCostInBytes": str(1 << 27),  # one task a file
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = allocate_stock(r.repartition(8), p, c, chunk=200).collect()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert len(rows) == len(reqs)
    got = {o.request_seq: (o.status, o.shipped_units, o.stock_after) for o in rows}
    assert got == allocation_oracle([(i + 1, *q) for i, q in enumerate(reqs)], stock, {1})
