"""Customer matching, demand sketches, the forecast and the order notice."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from stockledger.operators import customers as C
from stockledger.plans import demand as D
from stockledger.plans import jobs as J
from stockledger.sources.tables import Tables
from tests.oracle import sql_rows


def _norm(s):
    return None if s is None else re.sub(" +", " ", s.strip()).casefold()


def _phone(s):
    if s is None:
        return None
    d = re.sub("[^0-9]", "", s)
    return "0" + d[3:] if d.startswith("880") else d


def clusters_by_union_find(rows):
    parent = {r.customer_id: r.customer_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for r in rows:
        keys = []
        p = _phone(r.cell_phone)
        if p:
            keys.append(("p", p))
        n, a = _norm(r.customer_name), _norm(r.address)
        if n is not None and a is not None:
            keys.append(("n", n, a))
        for k in keys:
            if k in first:
                union(first[k], r.customer_id)
            else:
                first[k] = r.customer_id
    members = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    out = {}
    for ids in members.values():
        for cid in ids:
            out[cid] = (min(ids), len(ids))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entity_resolution_matches_union_find(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in J.customer_entity_resolution(
        spark, f"{data_root}/{folder}").collect()}
    assert got == clusters_by_union_find(t.customers.collect())


def test_entity_resolution_chains(spark):
    # Made-up customers: 1-2 share a phone, 2-3 share name and address, 4 stands alone,
    # 5 matches 1's phone only after removing dashes and the country code.
    rows = [
        (1, "Keld", "01711-000000", "Elm Row"),
        (2, "Runa", "01711000000", "Birch Row"),
        (3, "  RUNA ", None, "birch row"),
        (4, "Sunna", "", "Alder Row"),
        (5, None, "+880 1711 000000", None),
    ]
    customers = spark.createDataFrame(rows, "customer_id long, customer_name string, cell_phone string, address string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in C.resolve_customers(customers).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (4, 1), 5: (1, 4)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = dict(sql_rows(data_dir, """
        SELECT product_id, COUNT(DISTINCT customer_id) FROM (SELECT DISTINCT * FROM order_requests)
        WHERE product_id IS NOT NULL GROUP BY product_id"""))
    got = {r.product_id: r.customers for r in J.approx_distinct_customers_per_product(spark, data_dir).collect()}
    assert set(got) == set(exact)
    close = 0
    for pid, n in exact.items():
        assert abs(got[pid] - n) <= math.ceil(0.15 * n)
        close += abs(got[pid] - n) <= math.ceil(0.05 * n)
        if n == 0:
            assert got[pid] == 0
    assert close >= 0.99 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    values = [r[0] for r in sql_rows(
        data_dir, "SELECT total_amount FROM order_details WHERE total_amount IS NOT NULL ORDER BY 1")]
    n = len(values)
    got = {r.p: r.value for r in J.approx_order_total_quantiles(spark, data_dir).collect()}
    assert sorted(got) == list(D.QUANTILES)
    for p, v in got.items():
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions, f"{v} is not a stored total"
        assert min(abs(pos - p * n) for pos in positions) <= 0.01 * n


def test_top_products_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    counts = dict(sql_rows(data_dir, """
        SELECT product_id, COUNT(*) FROM (SELECT DISTINCT * FROM order_requests)
        WHERE product_id IS NOT NULL GROUP BY product_id"""))
    n = sum(counts.values())
    got = {r.product_id: r.requests for r in J.approx_top_products(spark, data_dir).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, c in got.items():
        assert abs(c - counts[pid]) <= 0.001 * n


def test_entity_resolution_long_chain(spark):
    # Made-up customers in one long chain: record i shares a phone with i + 1 when
    # i is even and a name and address with i + 1 when i is odd.
    n = 1000
    rows = []
    for i in range(n):
        phone = f"017{(i // 2):08d}" if i % 2 == 0 else f"017{((i - 1) // 2):08d}"
        name, address = (f"name{(i - 1) // 2}", f"addr{(i - 1) // 2}") if i % 2 else (f"x{i}", None)
        rows.append((n - i, name, phone, address))
    # Ids run against the chain, so the smallest id sits at its far end.
    customers = spark.createDataFrame(rows, "customer_id long, customer_name string, cell_phone string, address string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in C.resolve_customers(customers).collect()}
    want = clusters_by_union_find(customers.collect())
    assert got == want
    assert len({v for v in got.values()}) < n


def _error(orders, forecast):
    """Root mean square error of a forecast (product_id, forecast_date, forecast_units)."""
    sold = orders.where(F.col("quantity") > 0).groupBy("product_id", F.to_date("ordered_at").alias("forecast_date")).agg(
        F.sum("quantity").alias("sold"))
    off = F.col("forecast_units") - F.coalesce("sold", F.lit(0))
    return forecast.join(sold, ["product_id", "forecast_date"], "left").agg(F.sqrt(F.avg(off * off))).first()[0]


def test_forecast_beats_recent_mean_on_held_out_weeks(spark, data_root):
    """Each product's plain daily mean over the eight weeks before four held-out ones."""
    t = Tables(spark, f"{data_root}/sf0.01")
    day = F.to_date("ordered_at")
    cut = t.sales_orders.agg(F.date_sub(F.max(day), 28)).first()[0]
    past = t.sales_orders.where(day <= F.lit(cut))
    got = D.daily_demand_forecast(past, t.products)
    recent = past.where((day > F.date_sub(F.lit(cut), 56)) & (F.col("quantity") > 0)).groupBy("product_id").agg(
        (F.sum("quantity") / 56).alias("mean"))
    plain = got.join(recent, "product_id", "left").select(
        "product_id", "forecast_date", F.coalesce("mean", F.lit(0.0)).alias("forecast_units"))
    assert _error(t.sales_orders, got) < _error(t.sales_orders, plain)


def test_forecast_follows_the_week(spark):
    """Made-up orders: a shop that sells three times as much on Saturdays."""
    start = dt.date(2024, 1, 1)
    rows = [(n, 1, 1, 2, dt.datetime.combine(start + dt.timedelta(n), dt.time(9)))
            for n in range(70) for _ in range(3 if n % 7 == 5 else 1)]
    orders = spark.createDataFrame(rows, "order_id long, product_id long, customer_id long, quantity int, ordered_at timestamp_ntz")
    products = spark.createDataFrame([(1,), (2,), (None,)], "product_id long")
    got = {(r.product_id, r.forecast_date): r.forecast_units for r in D.daily_demand_forecast(orders, products, horizon_days=7).collect()}
    ahead = [start + dt.timedelta(70 + n) for n in range(7)]
    assert [round(got[1, d], 9) for d in ahead] == [2, 2, 2, 2, 2, 6, 2]
    assert [got[2, d] for d in ahead] == [0] * 7 and len(got) == 14
    assert D.daily_demand_forecast(orders.limit(0), products).count() == 0
