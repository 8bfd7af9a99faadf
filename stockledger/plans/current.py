"""Buying and selling on the shop's current tables, kept in a ledger.

Every job that changes tables reads them from a :class:`~stockledger.sources.ledger.Ledger`
and commits its changes there. With ``ledger``, a folder on shared storage, a job goes on
from the tables, ids and stock that the job before it left. Without one it starts from the
tables of ``data_dir`` in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators.quality import distinct_requests
from stockledger.plans import ordering as O
from stockledger.plans import purchasing as P
from stockledger.sources.ledger import Ledger
from stockledger.sources.tables import cut_lineage, new_output_path

ORDER_TABLES = ("sales_orders", "order_details", "invoices", "shipments")


def open_ledger(spark: SparkSession, data_dir: str, ledger: str | None) -> Ledger:
    return Ledger(spark, data_dir, ledger or new_output_path(spark, "ledger"))


def dimensions(t: Ledger) -> dict[str, DataFrame]:
    return {name: t[name] for name in ("suppliers", "categories", "brands", "item_kinds")}


def last_order_ids(t: Ledger) -> dict:
    """Last ids issued. Ids that rows name although no such order or detail exists count as
    issued, so that a new order never picks up an old stray detail."""
    ids = O.current_last_ids(t.sales_orders, t.order_details, t.shipments)
    ids["order_id"] = max(ids["order_id"], O.highest_id(t.order_details, "order_id"))
    ids["order_detail_id"] = max(ids["order_detail_id"], O.highest_id(t.shipments, "order_detail_id"))
    return {name: max(last, t.state.get(name, 0)) for name, last in ids.items()}


def last_purchase_ids(t: Ledger) -> dict:
    """Last purchase and product ids issued, those of deleted rows included."""
    tables = (("purchase_id", "purchases"), ("product_id", "products"))
    return {name: max(t.state.get(name, 0), O.highest_id(t[table], name)) for name, table in tables}


def issued(last_ids: dict, **tables: DataFrame) -> dict:
    """``last_ids`` after the ids in new rows, given as ``<id column>=<rows>``."""
    return {**last_ids, **{name: max(last_ids[name], O.highest_id(rows, name)) for name, rows in tables.items()}}


def sell(t: Ledger, requests: DataFrame | None = None) -> DataFrame:
    """Apply order requests (the order log by default) and commit the new orders and the
    lowered stock. Returns one outcome per request."""
    return sales_run(t, requests).outcomes


def sales_run(t: Ledger, requests: DataFrame | None = None) -> O.OrderRun:
    """:func:`sell`, with all that it produced."""
    requests = distinct_requests(t.order_requests) if requests is None else requests
    run = O.place_orders(requests, t.products, t.customers, last_order_ids(t))
    t.commit({"products": run.products}, {name: getattr(run, name) for name in ORDER_TABLES}, run.last_ids)
    return run


def buy(t: Ledger) -> DataFrame:
    """Apply the purchase log and commit the purchases and products. Returns one outcome per
    request."""
    last = last_purchase_ids(t)
    log = P.land_purchase_requests(t.purchase_requests)
    run = P.apply_purchase_log(log, t.purchases, t.products, t.sales_orders, dimensions(t), last_ids=last)
    outcomes = cut_lineage(run.outcomes)
    t.commit(
        {"purchases": run.purchases, "products": run.products},
        state=issued(last, purchase_id=run.new_purchases, product_id=run.created),
    )
    return outcomes
