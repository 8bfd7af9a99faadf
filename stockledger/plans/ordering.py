"""The ordering flow: allocate stock to order requests, then record accepted orders
with their details, invoices and shipments, and lower the stock.

``place_orders`` derives every output from one materialized allocation, so the
request log is allocated once however many tables are written from it. New ids
follow the highest id already issued, in request_seq order, without gaps.
``run_in_batches`` applies a log in committed batches that survive a stop and
restart: each batch writes its tables to fresh folders and only then records a
commit entry naming them; a restart resumes after the last committed request.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.functions.money import delivery_date, money, price_with_tax
from stockledger.operators.allocation import allocate_classified, classify_requests
from stockledger.operators.numbering import dense_number
from stockledger.operators.quality import distinct_requests
from stockledger.schemas import (
    ACCEPTED,
    DEFAULT_POLICY,
    PROMO_SHORTAGE,
    SHORTAGE,
    Policy,
)
from stockledger.sources.tables import cut_lineage, write_table


def highest_id(df: DataFrame, col: str) -> int:
    """The highest id in a column (0 for an empty table): one aggregate row."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long")).first()[0]


@dataclass
class OrderRun:
    """Everything one application of an order log produces."""

    outcomes: DataFrame
    requests: DataFrame  # every request's own columns beside its status and shipped units
    sales_orders: DataFrame
    order_details: DataFrame
    invoices: DataFrame
    shipments: DataFrame
    products: DataFrame
    last_ids: dict


def place_orders(
    requests: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    last_ids: dict,
    policy: Policy = DEFAULT_POLICY,
) -> OrderRun:
    """Apply deduplicated order requests to ``products``.

    ``last_ids`` holds the highest ids already issued: ``order_id``,
    ``order_detail_id``, ``invoice_id`` and ``shipment_id``. The new tables hold
    only the appended rows.
    """
    priced = ("retail_unit_price",)
    classified = cut_lineage(classify_requests(requests, products, customers, policy, details=priced))
    outcome = cut_lineage(with_total(allocate_classified(classified)))
    shipped = outcome.where(F.col("status") == ACCEPTED)
    return record_orders(outcome, decrement_stock(products, shipped), last_ids, policy)


def record_orders(
    outcome: DataFrame, new_products: DataFrame, last_ids: dict, policy: Policy = DEFAULT_POLICY
) -> OrderRun:
    """The orders, details, invoices and shipments of the accepted requests in ``outcome``, which
    holds every request with its ``total_amount``, numbered in request order. A column ``day``
    is kept."""
    day = [c for c in ("day",) if c in outcome.columns]
    is_accepted = F.col("status") == ACCEPTED
    accepted = outcome.where(is_accepted).select(
        "request_seq", "product_id", "customer_id", "shipped_units", "requested_at", "total_amount", *day
    )
    # dense_number materializes its range-partitioned rows; the numbering on top is
    # a broadcast join of a per-partition offset table, cheap to repeat per output.
    numbered = dense_number(accepted, "request_seq", "_n")
    n = F.col("_n")
    sales_orders = numbered.select(
        (F.lit(last_ids["order_id"]) + n).alias("order_id"),
        "product_id",
        "customer_id",
        F.col("shipped_units").alias("quantity"),
        F.col("requested_at").alias("ordered_at"),
        *day,
    )
    details = numbered.select(
        (F.lit(last_ids["order_detail_id"]) + n).alias("order_detail_id"),
        (F.lit(last_ids["order_id"]) + n).alias("order_id"),
        "total_amount",
        *day,
    )
    invoices = numbered.select(
        (F.lit(last_ids["invoice_id"]) + n).alias("invoice_id"),
        (F.lit(last_ids["order_detail_id"]) + n).alias("order_detail_id"),
        F.lit(policy.tax_label).alias("tax"),
        price_with_tax(F.col("total_amount"), policy).alias("amount_including_tax"),
        *day,
    )
    shipments = numbered.select(
        (F.lit(last_ids["shipment_id"]) + n).alias("shipment_id"),
        (F.lit(last_ids["order_detail_id"]) + n).alias("order_detail_id"),
        delivery_date(F.col("requested_at"), policy).alias("delivery_date"),
        *day,
    )
    total = F.when(is_accepted, F.col("total_amount"))
    outcomes = outcome.select(
        "request_seq", "status", "shipped_units", total.alias("total_amount"),
        price_with_tax(total, policy).alias("amount_including_tax"),
        F.when(is_accepted, delivery_date(F.col("requested_at"), policy)).alias("delivery_date"),
    )
    accepted_count = numbered.count()
    new_last = {k: v + accepted_count for k, v in last_ids.items()}
    return OrderRun(outcomes, outcome, sales_orders, details, invoices, shipments, new_products, new_last)


def order_price(requests: DataFrame, products: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Add ``total_amount``: the product's retail price, found by ``keys``, times the quantity
    asked for (free units are not charged); null for an unknown product or a null price."""
    price = products.select(*keys, "retail_unit_price")
    return with_total(requests.join(price, list(keys), "left"))


def with_total(requests: DataFrame) -> DataFrame:
    """Turn the ``retail_unit_price`` of each request into its ``total_amount``."""
    total = money(F.col("retail_unit_price") * F.col("quantity"))
    return requests.withColumn("total_amount", total).drop("retail_unit_price")


def decrement_stock(products: DataFrame, shipped: DataFrame) -> DataFrame:
    """Products with each one's units lowered by the ``shipped_units`` of its rows in
    ``shipped`` (free units included; negative shipments add stock)."""
    taken = shipped.groupBy("product_id").agg(F.sum("shipped_units").alias("_taken"))
    return (
        products.join(taken, "product_id", "left")
        .withColumn("units", (F.col("units") - F.coalesce(F.col("_taken"), F.lit(0))).cast(products.schema["units"].dataType))
        .select(*products.columns)
    )


def current_last_ids(
    sales_orders: DataFrame, order_details: DataFrame, shipments: DataFrame
) -> dict:
    """Highest ids issued so far; invoices share the detail numbering."""
    detail = highest_id(order_details, "order_detail_id")
    return {
        "order_id": highest_id(sales_orders, "order_id"),
        "order_detail_id": detail,
        "invoice_id": detail,
        "shipment_id": highest_id(shipments, "shipment_id"),
    }


def stockout_products(outcomes: DataFrame, products: DataFrame) -> DataFrame:
    """Products that turned away at least one request for lack of stock. ``outcomes`` holds the
    product_id and quantity of each request."""
    return (
        outcomes.where(F.col("status").isin(SHORTAGE, PROMO_SHORTAGE))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rejected_requests"),
            F.sum("quantity").cast("long").alias("rejected_units"),
            F.min("request_seq").alias("first_rejected_seq"),
        )
        .join(products.select("product_id"), "product_id", "left_semi")
    )


# ---------------------------------------------------------------- committed batches

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("state", T.StringType()),
    ]
)


class BatchStop(Exception):
    """Raised by a stop hook to interrupt a batched run (used to test restarts)."""


def _committed(spark: SparkSession, root: str) -> list:
    try:
        rows = spark.read.schema(_COMMIT_SCHEMA).json(f"{root}/commits/*").collect()
    except Exception as err:  # no commit written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise
    return sorted(rows, key=lambda r: r.batch)


def run_in_batches(
    spark: SparkSession,
    root: str,
    requests: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    last_ids: dict,
    batch_span: int,
    policy: Policy = DEFAULT_POLICY,
    stop_after: int | None = None,
) -> DataFrame:
    """Apply ``requests`` in batches of ``batch_span`` request_seq values, committing
    after each; resumes after the last committed batch found under ``root``.

    Returns the products table after the last batch. ``stop_after`` raises
    :class:`BatchStop` after that many batches in this call, to simulate a stop.
    """
    reqs = distinct_requests(requests)
    bounds = requests.agg(F.min("request_seq"), F.max("request_seq")).first()
    commits = _committed(spark, root)
    if commits:
        state = json.loads(commits[-1].state)
        stock = spark.read.schema(products.schema).parquet(state["products"])
        ids = state["last_ids"]
        next_batch = commits[-1].batch + 1
        start = commits[-1].last_seq + 1
    else:
        stock, ids, next_batch, start = products, dict(last_ids), 0, None
    if bounds[0] is None:
        return stock
    lo = bounds[0] if start is None else start
    done_here = 0
    while lo <= bounds[1]:
        hi = lo + batch_span - 1
        batch = reqs.where((F.col("request_seq") >= lo) & (F.col("request_seq") <= hi))
        run = place_orders(batch, stock, customers, ids, policy)
        folder = f"{root}/b{next_batch:06d}"
        stock_path = f"{folder}/products"
        # The folder belongs to this uncommitted batch: a stop in the middle of it
        # leaves partial tables that the retry replaces.
        for name in ("sales_orders", "order_details", "invoices", "shipments", "outcomes"):
            write_table(getattr(run, name), f"{folder}/{name}", replace=True)
        stock = write_table(run.products, stock_path, replace=True)
        state = json.dumps({"products": stock_path, "last_ids": run.last_ids})
        spark.createDataFrame([(next_batch, hi, state)], _COMMIT_SCHEMA).coalesce(1).write.mode(
            "overwrite"
        ).json(f"{root}/commits/c{next_batch:06d}")
        ids = run.last_ids
        next_batch += 1
        lo = hi + 1
        done_here += 1
        if stop_after is not None and done_here >= stop_after and lo <= bounds[1]:
            raise BatchStop(f"stopped after batch {next_batch - 1}")
    return stock


def committed_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """All rows of one appended table over the committed batches."""
    commits = _committed(spark, root)
    paths = [f"{root}/b{c.batch:06d}/{name}" for c in commits]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
