"""Jobs that leave changed tables for the next job: totals add up and runs continue."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockledger.operators.quality import distinct_requests
from stockledger.plans import jobs, trading
from stockledger.plans import ordering as O
from stockledger.plans import purchasing as P
from stockledger.plans.current import dimensions, issued, last_order_ids, last_purchase_ids, sales_run
from stockledger.sources import ledger
from stockledger.sources.ledger import Ledger
from stockledger.sources.tables import Tables, cut_lineage, new_output_path
from tests.oracle import norm_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_the_snapshot_outlasts_its_session_and_later_sales(spark, few_days):
    root = new_output_path(spark, "ledger")
    copy = norm_rows(jobs.product_snapshot(spark, few_days, root).collect())
    jobs.place_orders(spark, few_days, root)
    assert norm_rows(Ledger(spark.newSession(), few_days, root).product_snapshot.collect()) == copy
    assert norm_rows(jobs.product_snapshot(spark, few_days, root).collect()) != copy


def test_merging_customers_loses_no_order_and_leaves_nothing_to_merge(spark, data_dir):
    root = new_output_path(spark, "ledger")
    old = Tables(spark, data_dir)
    rows = trading.merge_customers(spark, data_dir, root).collect()
    t = Ledger(spark, data_dir, root)
    assert rows and old.customers.count() - t.customers.count() == sum(r.records_merged for r in rows)
    assert t.sales_orders.count() == old.sales_orders.count()
    named = {r.customer_id: r["count"] for r in t.sales_orders.groupBy("customer_id").count().collect()}
    assert all(named.get(r.customer_id, 0) == r.orders for r in rows)
    gone = old.customers.join(t.customers, "customer_id", "left_anti")
    assert t.sales_orders.join(gone, "customer_id", "left_semi").count() == 0
    assert trading.merge_customers(spark, data_dir, root).count() == 0


def test_restocking_buys_what_was_turned_away(spark, data_dir):
    root = new_output_path(spark, "ledger")
    old = Tables(spark, data_dir)
    rows = sorted(trading.restock_stockouts(spark, data_dir, root).collect(), key=lambda r: r.product_id)
    t = Ledger(spark, data_dir, root)
    last = O.highest_id(old.purchases, "purchase_id")
    assert rows and [r.purchase_id for r in rows] == [last + n for n in range(1, len(rows) + 1)]
    assert len({r.purchased_at for r in rows}) == 1 and rows[0].purchased_at is not None
    units = {r.product_id: r.units for r in t.products.collect()}
    assert len(units) == old.products.count() and all(units[r.product_id] == r.units_after for r in rows)
    assert t.purchases.count() == old.purchases.count() + len(rows)


@pytest.fixture(scope="module")
def few_days(spark, data_dir):
    """The tables with the requests of two dates and those without a time."""
    folder = new_output_path(spark, "few_days")
    for name in ("purchase_requests", "order_requests"):
        log = Tables(spark, data_dir)[name]
        day = F.to_date("requested_at")
        log.where(day.isNull() | day.isin("2025-01-07", "2025-01-08")).write.parquet(f"{folder}/{name}.parquet")
    for name in ("purchases", "products", "customers", "suppliers", "categories", "brands", "item_kinds",
                 "sales_orders", "order_details", "shipments"):
        Tables(spark, data_dir)[name].write.parquet(f"{folder}/{name}.parquet")
    return folder


def _day_by_day(spark, folder):
    """The same days, each applied to the tables by itself: (date, purchases, orders, refused, shipped, stock)."""
    t = Ledger(spark, folder, new_output_path(spark, "ledger"))
    log, requests = P.land_purchase_requests(t.purchase_requests), t.order_requests.distinct()
    purchases, products, orders = t.purchases, t.products, t.sales_orders
    ids, last = last_order_ids(t), last_purchase_ids(t)
    day, lines = F.to_date("requested_at"), []
    dates = log.select(day.alias("d")).union(requests.select(day.alias("d"))).distinct().collect()
    for date in sorted((r.d for r in dates), key=lambda d: (d is None, str(d))):
        today = day.eqNullSafe(F.lit(date).cast("date"))
        bought = P.apply_purchase_log(log.where(today), purchases, products, orders, dimensions(t), last_ids=last)
        last = issued(last, purchase_id=bought.new_purchases, product_id=bought.created)
        purchases, products = cut_lineage(bought.purchases), cut_lineage(bought.products)
        sold = O.place_orders(requests.where(today), products, t.customers, ids)
        ids, products = sold.last_ids, cut_lineage(sold.products)
        orders = cut_lineage(orders.unionByName(sold.sales_orders))
        outcomes = sold.outcomes.collect()
        accepted = [r for r in outcomes if r.status == "accepted"]
        lines.append((date, bought.new_purchases.count(), len(accepted), len(outcomes) - len(accepted),
                      sum(r.shipped_units for r in accepted), products.agg(F.sum("units")).first()[0]))
    return lines, products, purchases, orders


def test_days_at_once_equal_days_one_by_one(spark, few_days):
    lines, products, purchases, orders = _day_by_day(spark, few_days)
    root = new_output_path(spark, "ledger")
    got = trading.trading_days(spark, few_days, root).collect()
    assert {(r.trade_date, r.purchases, r.orders, r.refused, r.units_shipped, r.closing_units) for r in got} == set(lines)
    t = Ledger(spark, few_days, root)
    for mine, theirs in ((t.products, products), (t.purchases, purchases), (t.sales_orders, orders)):
        assert norm_rows(mine.select(theirs.columns).collect()) == norm_rows(theirs.collect())
    # Each day's tables stay readable.
    first = Ledger(spark, few_days, root, version=1)
    assert first.products.agg(F.sum("units")).first()[0] == lines[0][-1]


def test_rows_that_stay_the_same_are_stored_once_for_all_days(spark):
    days = 35
    changes = [(1, 0, "a"), (2, 0, "b"), (2, 7, "c"), (2, 8, "d"), (3, 34, "e")]
    blocks = trading._Blocks(days)
    stored = blocks.of(spark.createDataFrame(changes, "id long, day long, value string"), "id").collect()
    assert [r.id for r in stored].count(1) == 1 and len(stored) < days
    for day in range(days):
        last = {key: value for key, since, value in changes if since <= day}
        table = [(r.id, r.value) for r in stored if r.block in blocks.around(day)]
        assert sorted(table) == sorted(last.items())


def test_trading_days_resume_after_a_stop(spark, few_days, monkeypatch):
    trade, calls = trading._trade, []

    def stop_on_the_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        trade(*args)

    root = new_output_path(spark, "ledger")
    monkeypatch.setattr(trading, "_trade", stop_on_the_second)
    with pytest.raises(InterruptedError):
        trading.trading_days(spark, few_days, root, at_once=1)
    resumed = trading.trading_days(spark, few_days, root).collect()
    assert sorted(map(str, resumed)) == sorted(map(str, trading.trading_days(spark, few_days).collect())) and len(resumed) >= 2
    t = Ledger(spark, few_days, root)
    old = Tables(spark, few_days)
    assert sum(r.orders for r in resumed) == t.sales_orders.count() - old.sales_orders.count()
    assert t.order_details.count() == t.order_details.select("order_detail_id").distinct().count()
    # A finished run has no day left to trade.
    assert trading.trading_days(spark, few_days, root).count() == len(resumed)


def test_a_purchase_is_not_deleted_once_an_order_names_its_new_product(spark, few_days):
    """A log that creates a product and deletes its purchase, while an old order names the id."""
    t = Tables(spark, few_days)
    last = O.highest_id(t.products, "product_id"), O.highest_id(t.purchases, "purchase_id")
    rows = [(1, "Insert", None, "made up a"), (2, "Insert", None, "made up b"), (3, "Delete", last[1] + 1, None), (4, "Delete", last[1] + 2, None)]
    log = spark.createDataFrame(rows, "request_seq long, operation string, purchase_id long, product_name string").select(
        "*", F.lit(None).cast("timestamp_ntz").alias("requested_at"), F.lit(5).alias("units"), F.lit(1).cast("decimal(19,4)").alias("unit_price"),
        *(F.lit(None).cast("long").alias(c) for c in ("supplier_id", "category_id", "brand_id", "item_id")))
    orders = t.sales_orders.limit(1).withColumn("product_id", F.lit(last[0] + 2))
    run = P.apply_purchase_log(P.land_purchase_requests(log), t.purchases, t.products, orders, dimensions(t))
    assert {r.request_seq: r.status for r in run.outcomes.collect()} == {1: P.CREATED, 2: P.CREATED, 3: P.DELETED, 4: P.BLOCKED}
    assert run.products.where(F.col("product_id") > last[0]).count() == 1


def test_the_later_of_two_jobs_is_refused_and_runs_again(spark, few_days):
    root = new_output_path(spark, "ledger")
    rows = trading.concurrent_trading(spark, few_days, root).collect()
    assert [(r.attempt, r.job, r.committed) for r in rows] == [(1, "purchases", True), (2, "orders", False), (3, "orders", True)]
    assert rows[1].purchases_added == rows[1].orders_added == 0 and rows[1].units_after == rows[0].units_after
    assert rows[0].purchases_added > 0 and rows[2].orders_added > 0
    close = jobs.daily_stock_close(spark, few_days)
    assert close.agg(F.sum("closing_units")).first()[0] == rows[2].units_after


def test_ids_go_on_after_deleted_rows(spark, few_days):
    root = new_output_path(spark, "ledger")
    first = jobs.assign_identity(spark, few_days, root).agg(F.max("order_id")).first()[0]
    assert jobs.assign_identity(spark, few_days, root).agg(F.min("order_id")).first()[0] == first + 1
    jobs.place_orders(spark, few_days, root)
    t = Ledger(spark, few_days, root)
    old = Tables(spark, few_days).sales_orders
    new = t.sales_orders.where(F.col("order_id") > O.highest_id(old, "order_id"))
    assert new.count() == t.invoices.count() == t.sales_orders.count() - old.count() > 0
    assert new.agg(F.min("order_id")).first()[0] > 2 * first - O.highest_id(old, "order_id")
    highest = O.highest_id(t.sales_orders, "order_id")
    t.commit({"sales_orders": t.sales_orders.where(F.col("order_id") != highest)})
    assert jobs.assign_identity(spark, few_days, root).agg(F.min("order_id")).first()[0] == highest + 1


def test_archived_orders_leave_the_current_tables(spark, few_days):
    root = new_output_path(spark, "ledger")
    old = Tables(spark, few_days)
    rows = trading.archive_orders(spark, few_days, root).collect()
    t = Ledger(spark, few_days, root)
    for name, moved in (("sales_orders", "orders"), ("order_details", "details"), ("shipments", "shipments")):
        archive = t[f"archived_{name}"]
        assert archive.count() == sum(r[moved] for r in rows) > 0
        assert norm_rows(t[name].unionByName(archive).collect()) == norm_rows(old[name].collect())
    assert t.order_details.join(t.archived_sales_orders, "order_id").count() == 0
    latest = old.sales_orders.agg(F.max("ordered_at")).first()[0]
    assert {r.order_month.year for r in rows} and all(r.order_month.year < latest.year for r in rows)
    assert trading.archive_orders(spark, few_days, root).count() == 0
    assert Ledger(spark, few_days, root).archived_shipments.count() == t.archived_shipments.count()


def test_backorders_are_served_from_new_stock(spark, data_dir):
    root = new_output_path(spark, "ledger")
    rows = trading.serve_backorders(spark, data_dir, root).collect()
    first = {r.request_seq: r.status for r in jobs.place_orders(spark, data_dir).collect()}
    refused = {seq: status for seq, status in first.items() if status in ("shortage_or_unknown_product", "promo_shortage")}
    assert {r.request_seq: r.first_status for r in rows} == refused
    served = [r for r in rows if r.second_status == "accepted"]
    assert served and all(r.shipped_units == 0 and r.total_amount is None for r in rows if r not in served)
    t = Ledger(spark, data_dir, root)
    assert t.sales_orders.count() - Tables(spark, data_dir).sales_orders.count() == len(served) + sum(s == "accepted" for s in first.values())


def test_no_requests_give_no_closing_line(spark, few_days):
    folder = new_output_path(spark, "no_requests")
    for name in ("purchase_requests", "order_requests", "purchases", "products", "customers", "suppliers", "categories", "brands",
                 "item_kinds", "sales_orders", "order_details", "shipments"):
        rows = Tables(spark, few_days)[name]
        (rows.limit(0) if name.endswith("requests") else rows).write.parquet(f"{folder}/{name}.parquet")
    assert trading.trading_days(spark, folder).count() == 0
    rows = trading.concurrent_trading(spark, folder).collect()
    assert [r.committed for r in rows] == [True, False, True] and len({r.units_after for r in rows}) == 1


def test_a_late_job_writes_no_tables(spark, few_days, monkeypatch):
    root = new_output_path(spark, "ledger")
    late = Ledger(spark, few_days, root)
    Ledger(spark, few_days, root).commit(state={"order_id": 1})
    monkeypatch.setattr(ledger, "write_table", lambda *_: pytest.fail("written in vain"))
    with pytest.raises(ledger.StaleTables):
        late.commit({"products": late.products})


def test_a_run_keeps_the_columns_of_each_request(spark, data_dir):
    """Later steps find products and quantities there, so they need not read the log again."""
    t = Ledger(spark, data_dir, new_output_path(spark, "ledger"))
    log = distinct_requests(t.order_requests)
    kept = sales_run(t).requests
    assert norm_rows(kept.select(log.columns).collect()) == norm_rows(log.collect())
    assert not any("order_requests" in f for f in kept.inputFiles())
