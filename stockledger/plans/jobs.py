"""Runnable jobs: each reads the shop's tables from a folder and returns its result.

Every function here takes ``(spark, data_dir)``, reads the whole tables it needs
with their declared schemas, and returns a DataFrame. Jobs that produce tables
(invoices, shipments, snapshots, landed logs, new stock) also write them under
the output root (see :mod:`stockledger.sources.tables`) and return what was
written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.money import delivery_date, price_with_tax
from stockledger.operators import customers as C
from stockledger.operators import quality as Q
from stockledger.operators.allocation import allocate_requests, allocate_stock
from stockledger.operators.numbering import dense_number
from stockledger.plans import analysis as A
from stockledger.plans import demand as D
from stockledger.plans.close import close_day
from stockledger.plans.current import buy, dimensions, issued, last_purchase_ids, open_ledger, sell
from stockledger.plans import ordering as O
from stockledger.plans import purchasing as P
from stockledger.plans import reports as R
from stockledger.schemas import DEFAULT_POLICY, MASTER_TABLES, PRIMARY_KEYS, SCHEMAS
from stockledger.sources.tables import Tables, cut_lineage, new_output_path, table_path, write_table
from stockledger.streaming import batches as SB
from stockledger.streaming import orders as SO
from stockledger.streaming import purchases as SP


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _declared(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the declared types of a table; ledgers keep units in 64 bits."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


# ---------------------------------------------------------------- reports


def product_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales view, published as ``vw_product_order_details`` for SQL readers."""
    t = _t(spark, data_dir)
    report = R.product_sales_report(t.products, t.sales_orders, t.order_details)
    return R.publish_view(report, "vw_product_order_details")


def agg_max(spark, data_dir):
    return R.agg_max(_t(spark, data_dir).products)


def agg_min(spark, data_dir):
    return R.agg_min(_t(spark, data_dir).products)


def agg_avg(spark, data_dir):
    return R.agg_avg(_t(spark, data_dir).order_details)


def agg_distinct(spark, data_dir):
    return R.agg_distinct(_t(spark, data_dir).customers)


def agg_cube(spark, data_dir):
    return R.agg_cube(_t(spark, data_dir).products)


def agg_rollup(spark, data_dir):
    return R.agg_rollup(_t(spark, data_dir).products)


def agg_grouping_sets(spark, data_dir):
    return R.agg_grouping_sets(_t(spark, data_dir).products)


def agg_grouping_flag(spark, data_dir):
    return R.agg_grouping_flag(_t(spark, data_dir).customers)


def window_rank(spark, data_dir):
    return R.window_rank(_t(spark, data_dir).customers)


def top_n(spark, data_dir):
    return R.top_n(_t(spark, data_dir).products)


def join_inner(spark, data_dir):
    t = _t(spark, data_dir)
    return R.join_inner(t.purchases, t.products)


def join_left(spark, data_dir):
    t = _t(spark, data_dir)
    return R.join_left(t.sales_orders, t.order_details)


def join_right(spark, data_dir):
    t = _t(spark, data_dir)
    return R.join_right(t.sales_orders, t.order_details)


def join_self(spark, data_dir):
    return R.join_self(_t(spark, data_dir).sales_orders)


def filter_between(spark, data_dir):
    return R.filter_between(_t(spark, data_dir).products)


def subquery_in(spark, data_dir):
    t = _t(spark, data_dir)
    return R.subquery_in(t.products, t.sales_orders)


def subquery_eq_any(spark, data_dir):
    t = _t(spark, data_dir)
    return R.subquery_eq_any(t.products, t.sales_orders)


def subquery_eq_all(spark, data_dir):
    t = _t(spark, data_dir)
    return R.subquery_eq_all(t.products, t.sales_orders)


def subquery_gt_some(spark, data_dir):
    t = _t(spark, data_dir)
    return R.subquery_gt_some(t.products, t.purchases)


def subquery_exists(spark, data_dir):
    t = _t(spark, data_dir)
    return R.subquery_exists(t.products, t.sales_orders)


def customer_cte(spark, data_dir):
    return R.customer_cte(_t(spark, data_dir).customers)


def set_union(spark, data_dir):
    t = _t(spark, data_dir)
    return R.set_union(t.customers, t.suppliers)


def set_union_all(spark, data_dir):
    t = _t(spark, data_dir)
    return R.set_union_all(t.customers, t.suppliers)


def set_intersect(spark, data_dir):
    t = _t(spark, data_dir)
    return R.set_intersect(t.products, t.sales_orders)


def set_except(spark, data_dir):
    t = _t(spark, data_dir)
    return R.set_except(t.products, t.sales_orders)


def case_price_band(spark, data_dir):
    return R.case_price_band(_t(spark, data_dir).products)


def choose_label(spark, data_dir):
    return R.choose_label(_t(spark, data_dir).products)


def coalesce_name(spark, data_dir):
    return R.coalesce_name(_t(spark, data_dir).customers)


def round_price(spark, data_dir):
    return R.round_price(_t(spark, data_dir).products)


def floor_price(spark, data_dir):
    return R.floor_price(_t(spark, data_dir).products)


def ceiling_price(spark, data_dir):
    return R.ceiling_price(_t(spark, data_dir).products)


def order_date_text(spark, data_dir):
    return R.order_date_report(_t(spark, data_dir).sales_orders)


def retail_markup(spark, data_dir):
    return R.retail_markup(_t(spark, data_dir).purchases)


def unshipped_orders(spark, data_dir):
    t = _t(spark, data_dir)
    return R.unshipped_orders(t.order_details, t.sales_orders, t.shipments)


def revenue_by_category(spark, data_dir):
    t = _t(spark, data_dir)
    return R.revenue_by_category(
        t.order_details, t.sales_orders, t.products, t.purchases, t.categories
    )


def customer_spend_rank(spark, data_dir):
    t = _t(spark, data_dir)
    return R.customer_spend_rank(t.sales_orders, t.order_details, t.customers)


def stock_valuation(spark, data_dir):
    t = _t(spark, data_dir)
    return R.stock_valuation(t.products, t.purchases, t.categories)


def daily_sales(spark, data_dir):
    t = _t(spark, data_dir)
    return R.daily_sales(t.sales_orders, t.order_details)


def delivery_punctuality(spark, data_dir):
    t = _t(spark, data_dir)
    return R.delivery_punctuality(t.sales_orders, t.order_details, t.shipments)


def monthly_customer_statement(spark, data_dir):
    t = _t(spark, data_dir)
    return R.monthly_customer_statement(t.customers, t.sales_orders, t.order_details)


def product_abc_classes(spark, data_dir):
    t = _t(spark, data_dir)
    return R.product_abc_classes(t.products, t.sales_orders, t.order_details)


def product_profit(spark, data_dir):
    t = _t(spark, data_dir)
    return R.product_profit(t.products, t.purchases, t.sales_orders, t.order_details)


# ---------------------------------------------------------------- tables built from details


def invoices_from_details(order_details: DataFrame, policy=DEFAULT_POLICY) -> DataFrame:
    """One invoice per order detail: same id, the tax label and the taxed total."""
    return order_details.select(
        F.col("order_detail_id").alias("invoice_id"),
        "order_detail_id",
        F.lit(policy.tax_label).alias("tax"),
        price_with_tax(F.col("total_amount"), policy).alias("amount_including_tax"),
    )


ORDER_INVOICE_SQL = """
SELECT order_detail_id AS invoice_id, order_detail_id, '15%' AS tax,
       CAST(total_amount * 1.15 AS DECIMAL(19,4)) AS amount_including_tax
FROM order_details
"""


def shipments_from_details(
    order_details: DataFrame, sales_orders: DataFrame, policy=DEFAULT_POLICY
) -> DataFrame:
    """Each detail's delivery date, from its own order's time (null when unmatched)."""
    o = sales_orders.select("order_id", "ordered_at")
    return order_details.select("order_detail_id", "order_id").join(o, "order_id", "left").select(
        "order_detail_id", "order_id", delivery_date(F.col("ordered_at"), policy).alias("delivery_date")
    )


ORDER_SHIPMENT_SQL = """
SELECT od.order_detail_id, od.order_id, CAST(o.ordered_at AS DATE) + 3 AS delivery_date
FROM order_details od LEFT JOIN sales_orders o ON od.order_id = o.order_id
"""


def order_invoice(spark, data_dir):
    """Build and write the invoices table; returns it read back."""
    invoices = invoices_from_details(_t(spark, data_dir).order_details)
    return write_table(invoices, new_output_path(spark, "invoices"))


def order_shipment(spark, data_dir):
    """Write the shipments table (one per detail, keyed by the detail's own id) and
    return each detail's delivery date."""
    t = _t(spark, data_dir)
    dated = shipments_from_details(t.order_details, t.sales_orders)
    written = write_table(dated, new_output_path(spark, "shipment_dates"))
    shipments = written.select(
        F.col("order_detail_id").alias("shipment_id"), "order_detail_id", "delivery_date"
    )
    write_table(shipments, new_output_path(spark, "shipments"), sort_by=["shipment_id"])
    return written


def product_snapshot(spark, data_dir, ledger: str | None = None):
    """A fixed copy of product id, name, stock and price, kept in the ledger in place of any
    earlier one and published as the ``product_snapshot`` view. Later sales don't reach it."""
    t = open_ledger(spark, data_dir, ledger)
    t.commit({"product_snapshot": t.products})
    return R.publish_view(_declared(t.product_snapshot, "product_snapshot"), "product_snapshot")


PRODUCT_SNAPSHOT_SQL = "SELECT product_id, product_name, units, retail_unit_price FROM products"


def sorted_write(spark, data_dir):
    """Rewrite shipments sorted by shipment id and products sorted by purchase id;
    returns the shipments read back, in shipment id order."""
    t = _t(spark, data_dir)
    shipments = write_table(t.shipments, new_output_path(spark, "shipments_sorted"), ["shipment_id"])
    write_table(t.products, new_output_path(spark, "products_sorted"), ["purchase_id"])
    return shipments.orderBy(F.col("shipment_id").asc_nulls_first())


SORTED_WRITE_SQL = "SELECT * FROM shipments ORDER BY shipment_id NULLS FIRST"


# ---------------------------------------------------------------- integrity


def _source(spark, data_dir):
    t = _t(spark, data_dir)
    return lambda name: t[name]


def check_primary_key(spark, data_dir):
    return Q.check_primary_key(_source(spark, data_dir))


def check_foreign_key(spark, data_dir):
    return Q.check_foreign_key(_source(spark, data_dir))


def check_not_null(spark, data_dir):
    return Q.check_not_null(_source(spark, data_dir))


def check_length(spark, data_dir):
    return Q.check_length(_source(spark, data_dir))


def check_phone_prefix(spark, data_dir):
    return Q.check_phone_prefix(_t(spark, data_dir).customers)


def integrity_summary(spark, data_dir):
    """Violation counts of all checks; each check's offending rows are written as a
    side table under ``integrity/<check>``."""
    violations = Q.violation_sets(_source(spark, data_dir))
    written = {
        name: write_table(df, new_output_path(spark, f"integrity/{name}"))
        for name, df in violations.items()
    }
    return Q.integrity_summary(written)


def load_master_data(spark, data_dir):
    """Load the five master tables under their declared rules: accepted rows become the
    master tables, rejected rows go to a quarantine with their reasons."""
    t = _t(spark, data_dir)
    flagged = []
    for table in MASTER_TABLES:
        marked = write_table(
            Q.master_rejections(table, t[table]), new_output_path(spark, f"master_flagged/{table}")
        )
        write_table(
            marked.where(F.size("reasons") == 0).drop("reasons"),
            new_output_path(spark, f"master/{table}"),
            sort_by=[PRIMARY_KEYS[table]],
        )
        write_table(
            marked.where(F.size("reasons") > 0), new_output_path(spark, f"quarantine/{table}")
        )
        flagged.append((table, marked))
    return Q.load_summary(flagged)


# ---------------------------------------------------------------- ordering



def _requests(t: Tables) -> DataFrame:
    return Q.distinct_requests(t.order_requests)


def order_allocate_stock(spark, data_dir):
    """Status, shipped units and stock after each order request."""
    t = _t(spark, data_dir)
    return allocate_stock(_requests(t), t.products, t.customers)


def stockout_products(spark, data_dir):
    """Products that turned away requests for lack of stock, for reordering."""
    t = _t(spark, data_dir)
    return O.stockout_products(allocate_requests(_requests(t), t.products, t.customers), t.products)


def assign_identity(spark, data_dir, ledger: str | None = None):
    """Number order requests after the last order id issued, in request order. The ledger keeps
    the last id, so the next run goes on after it, whatever rows are deleted."""
    t = open_ledger(spark, data_dir, ledger)
    last = max(O.highest_id(t.sales_orders, "order_id"), t.state.get("order_id", 0))
    numbered = cut_lineage(dense_number(_requests(t).select("request_seq"), "request_seq", "order_id", start_after=last))
    t.commit(state=issued({"order_id": last}, order_id=numbered))
    return numbered


ASSIGN_IDENTITY_SQL = """
SELECT request_seq,
       (SELECT COALESCE(MAX(order_id), 0) FROM sales_orders) + ROW_NUMBER() OVER (ORDER BY request_seq)
         AS order_id
FROM (SELECT DISTINCT request_seq FROM order_requests)
"""


def place_orders(spark, data_dir, ledger: str | None = None):
    """The ordering entry point: allocate, add orders, details, invoices and shipments to the
    current tables, lower stock, and return one outcome per request."""
    return sell(open_ledger(spark, data_dir, ledger))


def place_orders_restart(spark, data_dir, batches: int = 4, run: str | None = None):
    """The order flow in committed batches; returns the final stock. After a stop, a call with
    the same ``run`` goes on after the last committed batch."""
    t = _t(spark, data_dir)
    requests = t.order_requests
    lo, hi = requests.agg(F.min("request_seq"), F.max("request_seq")).first()
    span = max(1, ((hi or 0) - (lo or 0)) // batches + 1)
    ids = O.current_last_ids(t.sales_orders, t.order_details, t.shipments)
    root = new_output_path(spark, "order_batches", run)
    final = O.run_in_batches(spark, root, requests, t.products, t.customers, ids, span)
    return final.select("product_id", "units")


# ---------------------------------------------------------------- landing request logs


def ingest_order_requests(spark, data_dir):
    """Land the order request log with its declared schema, each request once,
    stored sorted by request_seq; returns the landed table read back."""
    landed = Q.distinct_requests(_t(spark, data_dir).order_requests)
    return write_table(landed, new_output_path(spark, "landed/order_requests"), sort_by=["request_seq"])


INGEST_ORDER_REQUESTS_SQL = "SELECT DISTINCT * FROM order_requests"


def ingest_purchase_requests(spark, data_dir):
    """Land the purchase request log: each request once, operation normalised, name
    key added; requests with an unknown operation also go to a quarantine table."""
    landed = write_table(
        P.land_purchase_requests(_t(spark, data_dir).purchase_requests),
        new_output_path(spark, "landed/purchase_requests"),
        sort_by=["request_seq"],
    )
    write_table(landed.where(F.col("op").isNull()), new_output_path(spark, "quarantine/purchase_requests"))
    return landed


# ---------------------------------------------------------------- purchasing


_dims = dimensions


def _landed_purchases(t: Tables) -> DataFrame:
    return P.land_purchase_requests(t.purchase_requests)


def purchase_record(spark, data_dir, ledger: str | None = None):
    """Add valid Inserts to the purchases. Returns the new rows."""
    t = open_ledger(spark, data_dir, ledger)
    last = last_purchase_ids(t)
    recorded = cut_lineage(
        P.record_purchases(P.valid_inserts(_landed_purchases(t), t.purchases, _dims(t), last["purchase_id"]))
    )
    t.commit(appended={"purchases": recorded}, state=issued(last, purchase_id=recorded))
    return recorded


def purchase_upsert_product(spark, data_dir, ledger: str | None = None):
    """Merge valid Inserts into products, and record them as purchases. Returns every product
    after the merge."""
    t = open_ledger(spark, data_dir, ledger)
    last = last_purchase_ids(t)
    inserts = cut_lineage(P.valid_inserts(_landed_purchases(t), t.purchases, _dims(t), last["purchase_id"]))
    products = cut_lineage(P.upsert_products(inserts, t.products, last_product_id=last["product_id"]))
    t.commit(
        {"products": products},
        {"purchases": P.record_purchases(inserts)},
        issued(last, purchase_id=inserts, product_id=products),
    )
    return _declared(products, "products")


def purchase_update(spark, data_dir, ledger: str | None = None):
    """Apply Update requests to purchases and products. Returns one row per updated purchase."""
    t = open_ledger(spark, data_dir, ledger)
    changes, purchases, products = P.update_purchases(
        _landed_purchases(t), t.purchases, t.products, _dims(t)
    )
    changes = cut_lineage(changes)
    t.commit({"purchases": purchases, "products": products})
    return changes


def purchase_delete(spark, data_dir, ledger: str | None = None):
    """Apply Delete requests: the products go, the purchases stay. Returns the status per named
    purchase."""
    t = open_ledger(spark, data_dir, ledger)
    last = last_purchase_ids(t)
    status, products = P.delete_purchases(_landed_purchases(t), t.products, t.sales_orders)
    status = cut_lineage(status)
    t.commit({"products": products}, state=last)
    return status


def apply_purchase_log(spark, data_dir, ledger: str | None = None):
    """The buying entry point: apply the purchase log in request order to purchases and
    products, and return one outcome per request."""
    return buy(open_ledger(spark, data_dir, ledger))


# ---------------------------------------------------------------- customers


def assign_sequence(spark, data_dir, start: int = 1, step: int = 1):
    """Customer numbers from a sequence (start, step) in registration order."""
    customers = _t(spark, data_dir).customers.select("customer_id")
    numbered = dense_number(customers, "customer_id", "_n")
    return numbered.select(
        "customer_id", (F.lit(start) + F.lit(step) * (F.col("_n") - 1)).cast("long").alias("sequence_id")
    )


ASSIGN_SEQUENCE_SQL = """
SELECT customer_id, 1 + 1 * (ROW_NUMBER() OVER (ORDER BY customer_id) - 1) AS sequence_id FROM customers
"""


def customer_duplicates(spark, data_dir):
    """Records of the same person registered more than once."""
    return C.duplicate_customers(_t(spark, data_dir).customers)


CUSTOMER_DUPLICATES_SQL = """
WITH k AS (
  SELECT customer_id, lower(upper(regexp_replace(trim(customer_name), ' +', ' ', 'g'))) AS n,
         cell_phone, address
  FROM customers WHERE customer_name IS NOT NULL),
g AS (SELECT n, cell_phone, address, MIN(customer_id) AS person_id, COUNT(*) AS group_size
      FROM k GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT k.customer_id, g.person_id, g.group_size
FROM k JOIN g ON k.n IS NOT DISTINCT FROM g.n AND k.cell_phone IS NOT DISTINCT FROM g.cell_phone
           AND k.address IS NOT DISTINCT FROM g.address
"""


def customer_entity_resolution(spark, data_dir):
    """Clusters of customer records linked by a phone or by a name and address."""
    return C.resolve_customers(_t(spark, data_dir).customers)


# ---------------------------------------------------------------- demand


def approx_distinct_customers_per_product(spark, data_dir):
    return D.distinct_customers_per_product(_requests(_t(spark, data_dir)))


def approx_order_total_quantiles(spark, data_dir):
    return D.order_total_quantiles(_t(spark, data_dir).order_details)


def approx_top_products(spark, data_dir):
    return D.top_products(_requests(_t(spark, data_dir)))


def demand_forecast(spark, data_dir):
    """Daily units per product for the four weeks after the order history."""
    t = _t(spark, data_dir)
    return D.daily_demand_forecast(t.sales_orders, t.products)


# ---------------------------------------------------------------- order notice


def order_offer_notice(spark, data_dir):
    """The order insert notice for every order (batch form; see
    ``streaming.order_offer_notice_stream`` for the stream form)."""
    return R.offer_notice(_t(spark, data_dir).sales_orders)


# ---------------------------------------------------------------- closing a day


def daily_stock_close(spark, data_dir):
    """Apply the purchase log, then the order log; write the new purchases, products
    and appended order tables; return the stock reconciliation per product."""
    t = _t(spark, data_dir)
    day = close_day(
        t.purchase_requests, t.order_requests, t.purchases, t.products, t.customers,
        t.sales_orders, t.order_details, t.shipments, _dims(t),
    )
    write_table(day.purchases.purchases, new_output_path(spark, "close/purchases"), sort_by=["purchase_id"])
    write_table(day.purchases.outcomes, new_output_path(spark, "close/purchase_outcomes"))
    for name in ("sales_orders", "order_details", "invoices", "shipments", "outcomes"):
        write_table(getattr(day.orders, name), new_output_path(spark, f"close/{name}"))
    write_table(day.orders.products, new_output_path(spark, "close/products"), sort_by=["product_id"])
    return write_table(day.reconciliation, new_output_path(spark, "close/reconciliation"))


# ---------------------------------------------------------------- streams
#
# Called again with the same ``run``, a stream goes on from its checkpoint.


def _stream(spark, data_dir: str, name: str):
    return SB.read_table_stream(spark, table_path(data_dir, name), SCHEMAS[name])


def order_intake_stream(spark, data_dir, run: str | None = None):
    """Land order requests read as a stream; returns the landed table once drained."""
    return SO.intake_stream(
        _stream(spark, data_dir, "order_requests"),
        new_output_path(spark, "stream/order_intake", run),
        new_output_path(spark, "stream/order_intake_checkpoint", run),
    )


def order_request_stream(spark, data_dir, run: str | None = None):
    """Allocate stock to order requests read as a stream; returns every outcome."""
    t = _t(spark, data_dir)
    return SO.allocation_stream(
        _stream(spark, data_dir, "order_requests"),
        new_output_path(spark, "stream/order_allocation", run),
        new_output_path(spark, "stream/order_allocation_checkpoint", run),
        t.products,
        t.customers,
    )


def hourly_order_volume_stream(spark, data_dir, run: str | None = None):
    """Requests and units per hour from the request stream, late rows included."""
    return SO.hourly_volume_stream(
        _stream(spark, data_dir, "order_requests"),
        new_output_path(spark, "stream/hourly_volume", run),
        new_output_path(spark, "stream/hourly_volume_checkpoint", run),
    )


HOURLY_ORDER_VOLUME_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS hour_start, COUNT(*) AS requests,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM order_requests) WHERE requested_at IS NOT NULL GROUP BY 1
"""


def purchase_request_stream(spark, data_dir, run: str | None = None):
    """Apply purchase requests read as a stream; returns the products table once drained."""
    t = _t(spark, data_dir)
    return SP.purchase_stream(
        _stream(spark, data_dir, "purchase_requests"),
        new_output_path(spark, "stream/purchases", run),
        new_output_path(spark, "stream/purchases_checkpoint", run),
        t.purchases,
        t.products,
        t.sales_orders,
        _dims(t),
    )


def reorder_plan(spark, data_dir):
    """Units to buy per product to cover the next week of forecast demand."""
    t = _t(spark, data_dir)
    return D.reorder_plan(t.sales_orders, t.products)


def supplier_spend(spark, data_dir):
    """Purchases, units and money spent per supplier."""
    t = _t(spark, data_dir)
    return R.supplier_spend(t.purchases, t.suppliers)


def billing_audit(spark, data_dir):
    """Orders never billed, or not at the price of the units paid for."""
    t = _t(spark, data_dir)
    return A.billing_audit(t.sales_orders, t.order_details, t.products)


def bought_together(spark, data_dir):
    """Products that customers buy on the same day."""
    t = _t(spark, data_dir)
    return A.bought_together(t.sales_orders, t.products)


def customer_retention(spark, data_dir):
    """How many new customers order again in later months."""
    t = _t(spark, data_dir)
    return A.customer_retention(t.customers, t.sales_orders)


def offer_cost(spark, data_dir):
    """What the free units of the offer cost each month."""
    t = _t(spark, data_dir)
    return A.offer_cost(t.sales_orders, t.products, t.purchases)
