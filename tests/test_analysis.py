"""Analyses of sales compared with plain SQL and plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from stockledger.operators.customers import resolve_customers
from stockledger.plans import analysis as A
from stockledger.sources.tables import Tables
from tests.oracle import assert_same

CASES = {
    "billing_audit": (lambda t: A.billing_audit(t.sales_orders, t.order_details, t.products), A.BILLING_AUDIT_SQL),
    "bought_together": (lambda t: A.bought_together(t.sales_orders, t.products), A.BOUGHT_TOGETHER_SQL),
    "offer_cost": (lambda t: A.offer_cost(t.sales_orders, t.products, t.purchases), A.OFFER_COST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name):
    build, sql = CASES[name]
    assert_same(build(Tables(spark, f"{data_root}/sf0.01")), f"{data_root}/sf0.01", sql)


def test_retention_counts_persons_by_month(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    person = {r.customer_id: r.cluster_id for r in resolve_customers(t.customers).collect()}
    months = defaultdict(set)
    for r in t.sales_orders.collect():
        if r.ordered_at is not None and r.customer_id in person:
            months[person[r.customer_id]].add(12 * r.ordered_at.year + r.ordered_at.month)
    want = defaultdict(int)
    for own in months.values():
        for month in own:
            want[min(own), month - min(own)] += 1
    got = A.customer_retention(t.customers, t.sales_orders).collect()
    assert {(12 * r.first_month.year + r.first_month.month, r.months_later): r.persons for r in got} == want
    assert all(r.cohort_size == want[12 * r.first_month.year + r.first_month.month, 0] for r in got)
