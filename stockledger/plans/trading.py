"""Jobs that change the shop's tables and leave them for the next job.

Each takes a ``ledger``, see :mod:`stockledger.plans.current`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.functions.money import money
from stockledger.operators.allocation import allocate_classified, classify_requests
from stockledger.operators.customers import resolve_customers
from stockledger.operators.numbering import dense_number
from stockledger.operators.quality import distinct_requests
from stockledger.plans import ordering as O
from stockledger.plans import purchasing as P
from stockledger.plans import reports as R
from stockledger.plans.current import (
    ORDER_TABLES, buy, dimensions, issued, last_order_ids, last_purchase_ids, open_ledger, sales_run, sell,
)
from stockledger.schemas import ACCEPTED, PROMO_SHORTAGE, SCHEMAS, SHORTAGE
from stockledger.sources.ledger import Ledger, StaleTables, stored_schema
from stockledger.sources.tables import cut_lineage, default_timestamp, update_where

# ---------------------------------------------------------------- selling


def uncounted(t: Ledger, counted: dict[str, list[str]]) -> tuple[dict[str, DataFrame], bool]:
    """The rows added to some tables since the files ``counted``, and whether there are such
    files: if a table was rewritten, all its rows count as added, and those of the others too."""
    files = {name: t.files(name) for name in ("sales_orders", "order_details")}
    known = bool(counted) and all(files[name][: len(done)] == done for name, done in counted.items())
    rows = {name: t.rows_of(name, own[len(counted[name]) :] if known else own) for name, own in files.items()}
    return rows, known


def sales_report_refresh(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Sell the order log, store the new orders and lowered stock, and give the sales report
    over old and new orders, published as ``vw_product_order_details``.

    The ledger keeps the report's totals, so the next refresh reads only the orders that other
    jobs have added since. New orders never share an id with old details, so their totals come
    straight from the sale."""
    t = open_ledger(spark, data_dir, ledger)
    rows, known = uncounted(t, t.state.get("counted", {}))
    totals = R.sales_totals(t.products, rows["sales_orders"], rows["order_details"])
    sold = sales_run(t).requests.where(F.col("status") == ACCEPTED)
    new = R.sold_totals(t.products, sold.select("product_id", F.col("shipped_units").alias("quantity"), "total_amount"))
    totals = R.added_totals(totals.unionByName(t.sales_totals) if known else totals, new)
    t.commit({"sales_totals": totals}, state={"counted": {name: t.files(name) for name in rows}})
    return R.publish_view(t.sales_totals.drop("total_amount"), "vw_product_order_details")


def restock_stockouts(
    spark: SparkSession, data_dir: str, ledger: str | None = None, purchased_at: dt.datetime | None = None
) -> DataFrame:
    """Sell the order log, then buy what it had to turn away: one purchase for each sold-out
    product, from the source of its first purchase. Products of unknown stock are left alone.
    ``purchased_at`` defaults to the time of the run."""
    t = open_ledger(spark, data_dir, ledger)
    run = O.place_orders(distinct_requests(t.order_requests), t.products, t.customers, last_order_ids(t))
    products = cut_lineage(run.products)
    wanted = O.stockout_products(run.requests, products).where(F.col("rejected_units") > 0)
    source = t.purchases.select(
        "purchase_id", "supplier_id", "category_id", "brand_id", "item_id", "unit_price"
    )
    lacking = (
        products.where(F.col("units").isNotNull())
        .join(wanted, "product_id")
        .join(source, "purchase_id", "left")
        .drop("purchase_id")
    )
    last = last_purchase_ids(t)
    numbered = dense_number(lacking, "product_id", "purchase_id", start_after=last["purchase_id"])
    stamped = default_timestamp(numbered, "purchased_at", purchased_at or F.localtimestamp())
    bought = cut_lineage(
        stamped.select(
            "product_id", "purchase_id", "supplier_id", "category_id", "brand_id", "item_id",
            F.col("rejected_units").alias("units_bought"), "unit_price", "purchased_at",
            (F.col("units") + F.col("rejected_units")).alias("units_after"),
        )
    )
    raised = update_where(
        products.join(bought.select("product_id", "units_after"), "product_id", "left"),
        F.col("units_after").isNotNull(),
        {"units": F.col("units_after")},
    )
    t.commit(
        {"products": raised},
        {
            "purchases": bought.withColumnRenamed("units_bought", "units"),
            **{name: getattr(run, name) for name in ORDER_TABLES},
        },
        issued({**last, **run.last_ids}, purchase_id=bought),
    )
    return bought


def serve_backorders(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Sell the order log, apply the purchase log, then offer again what was refused for lack of
    stock, in request order. One row per request offered again, with its status each time."""
    t = open_ledger(spark, data_dir, ledger)
    refused = sales_run(t).requests.where(F.col("status").isin(SHORTAGE, PROMO_SHORTAGE))
    again = refused.select(*SCHEMAS["order_requests"].fieldNames(), F.col("status").alias("first_status"))
    buy(t)
    second = sell(t, again).select("request_seq", F.col("status").alias("second_status"), "shipped_units", "total_amount")
    return again.join(second, "request_seq").select(
        "request_seq", "product_id", "first_status", "second_status", "shipped_units", "total_amount"
    )


def concurrent_trading(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Buy and sell from the same tables at the same time. The purchases commit first, so the
    orders are refused and run again. One row per attempt to commit."""
    buying = open_ledger(spark, data_dir, ledger)
    root = buying.root
    selling = Ledger(spark, data_dir, root)

    def sizes(t: Ledger) -> tuple[int, int, int]:
        return t.purchases.count(), t.sales_orders.count(), t.products.agg(F.coalesce(F.sum("units"), F.lit(0))).first()[0]

    attempts, before = [], sizes(buying)
    for job, work, t in (("purchases", buy, buying), ("orders", sell, selling), ("orders", sell, None)):
        committed = True
        try:
            work(t or Ledger(spark, data_dir, root))
        except StaleTables:
            committed = False
        after = sizes(Ledger(spark, data_dir, root))
        attempts.append((len(attempts) + 1, job, committed, after[0] - before[0], after[1] - before[1], after[2]))
        before = after
    columns = "attempt int, job string, committed boolean, purchases_added long, orders_added long, units_after long"
    return spark.createDataFrame(attempts, columns)


# ---------------------------------------------------------------- closing past years


def archive_orders(spark: SparkSession, data_dir: str, ledger: str | None = None, cutoff: dt.date | None = None) -> DataFrame:
    """Move orders placed before ``cutoff``, with their details and shipments, to the archive
    tables. ``cutoff`` defaults to the first day of the year of the latest order. One row per
    month with a moved order."""
    t = open_ledger(spark, data_dir, ledger)
    if cutoff is None:
        cutoff = t.sales_orders.agg(F.date_trunc("year", F.max("ordered_at"))).first()[0]
    month = F.trunc("ordered_at", "month").alias("order_month")
    past = cut_lineage(t.sales_orders.where(F.col("ordered_at") < F.lit(cutoff)).select("order_id", month))
    named = cut_lineage(t.order_details.join(past, "order_id").select("order_detail_id", "order_month", "total_amount"))
    moved = {
        "sales_orders": (past.select("order_id"), "order_id"),
        "order_details": (past.select("order_id"), "order_id"),
        "shipments": (named.select("order_detail_id"), "order_detail_id"),
    }
    summary = cut_lineage(
        past.groupBy("order_month").agg(F.count("*").alias("orders"))
        .join(named.groupBy("order_month").agg(F.count("*").alias("details"), F.sum("total_amount").alias("_total")), "order_month", "left")
        .join(t.shipments.join(named, "order_detail_id").groupBy("order_month").agg(F.count("*").alias("shipments")), "order_month", "left")
        .select("order_month", "orders", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("details", "shipments")),
                money(F.coalesce("_total", F.lit(0))).alias("total_amount"))
    )
    t.commit(
        {name: t[name].join(keys, key, "left_anti") for name, (keys, key) in moved.items()},
        {f"archived_{name}": t[name].join(keys, key, "left_semi") for name, (keys, key) in moved.items()},
        last_order_ids(t),
    )
    return summary


# ---------------------------------------------------------------- customers


def merge_customers(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Keep the oldest record of each person registered more than once, move the orders of the
    others to it and delete them. Deleted ids stay in ``merged_customers``, with the id each was
    merged into."""
    t = open_ledger(spark, data_dir, ledger)
    members = cut_lineage(resolve_customers(t.customers).where(F.col("cluster_size") > 1))
    merged = cut_lineage(
        members.where(F.col("customer_id") != F.col("cluster_id")).select(
            "customer_id", F.col("cluster_id").alias("merged_into")
        )
    )
    orders = t.sales_orders
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    own = F.col("customer_id") == F.col("cluster_id")
    named = F.coalesce(F.col("_orders"), F.lit(0))
    summary = cut_lineage(
        members.join(counts, "customer_id", "left")
        .groupBy(F.col("cluster_id").alias("customer_id"))
        .agg(
            F.count_if(~own).alias("records_merged"),
            F.sum(F.when(own, 0).otherwise(named)).cast("long").alias("orders_moved"),
            F.sum(named).cast("long").alias("orders"),
        )
    )
    moved = update_where(
        orders.join(merged, "customer_id", "left"),
        F.col("merged_into").isNotNull(),
        {"customer_id": F.col("merged_into")},
    )
    t.commit(
        {"customers": t.customers.join(merged, "customer_id", "left_anti"), "sales_orders": moved},
        {"merged_customers": merged},
    )
    return summary


# ---------------------------------------------------------------- day by day


#: Bits of a turn that hold the request number, so numbers must lie within 2 ** 45 of zero.
_NUMBER_BITS = 46
_SUPPLY = "supply"


def _turns(log: DataFrame, calendar: DataFrame) -> DataFrame:
    """The requests of some days with the ``day``'s number. ``request_seq`` becomes the turn of
    the request, which counts day by day; a day's first turn is left free."""
    turn = F.shiftleft("day", _NUMBER_BITS) + F.lit(1 << (_NUMBER_BITS - 1)) + F.col("request_seq")
    dated = log.join(F.broadcast(calendar), log.trade_date.eqNullSafe(calendar.date)).drop("date", "trade_date")
    return dated.withColumn("request_seq", turn)


def _day() -> Column:
    return F.shiftright("request_seq", _NUMBER_BITS).alias("day")


def _daily(steps: DataFrame, key: str, days: int) -> DataFrame:
    """``steps`` (one row for each key and day with a change) repeated on every day until the
    next one."""
    later = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
    held = steps.withColumn("_until", F.coalesce(later, F.lit(days)) - 1)
    return held.withColumn("day", F.explode(F.sequence("day", "_until"))).drop("_until")


class _Blocks:
    """Blocks of 1, 2, 4, ... days, by which a table is stored for every day without repeating the
    rows that stay the same: a row goes into the few blocks that make up the days it holds for,
    and the table of a day is made up of the blocks around that day. Block 1 holds all days;
    blocks 2 n and 2 n + 1 are the halves of block n."""

    def __init__(self, days: int):
        self.levels = range((days - 1).bit_length() + 1)
        self.size = 1 << self.levels[-1]  # also the block of day 0 alone

    def around(self, day: int) -> list[int]:
        return [self.size + day >> level for level in self.levels]

    def of(self, steps: DataFrame, key: str) -> DataFrame:
        """``steps`` (one row for each key and day with a change) in each ``block`` of the days
        until the next one."""
        later = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
        held = steps.withColumn("_until", F.coalesce(later, F.lit(self.size)))
        blocks = []
        for level in self.levels:
            start = F.shiftright(F.col("day") + self.size + (1 << level) - 1, level)
            end = F.shiftright(F.col("_until") + self.size, level)
            blocks += [F.when((start < end) & (start % 2 == 1), start), F.when((start < end) & (end % 2 == 1), end - 1)]
        return held.withColumn("block", F.explode(F.array_compact(F.array(*blocks)))).drop("_until", "day")


def _shelf_steps(products: DataFrame, changes: DataFrame) -> DataFrame:
    """For each product and day with a purchase that changed it: the units ``added``, those
    bought so far (``units``, null once unknown), its price, and whether it is ``gone``."""
    same = ["product_id", "product_name", "purchase_id", "units", "retail_unit_price"]
    first = products.select(*same, F.lit(0).cast("long").alias("day"), F.lit(-1).cast("long").alias("turn"), F.lit(False).alias("gone"))
    later = changes.select(*same, "day", F.col("request_seq").alias("turn"), (F.col("status") == P.DELETED).alias("gone"))
    last = F.max(F.struct("turn", "product_name", "purchase_id", "retail_unit_price", "gone"))
    added = F.when(F.count("*") == F.count("units"), F.sum(F.col("units").cast("long")))
    steps = first.unionByName(later).groupBy("product_id", "day").agg(added.alias("added"), last.alias("last"))
    so_far = Window.partitionBy("product_id").orderBy("day")
    units = F.when(F.count("*").over(so_far) == F.count("added").over(so_far), F.sum("added").over(so_far))
    return steps.select("product_id", "day", "added", units.alias("units"), "last.*").drop("turn")


def _sell(t: Ledger, requests: DataFrame, steps: DataFrame, days: int) -> DataFrame:
    """Allocate the stock that each day's purchases leave (see :func:`_shelf_steps`) to its
    requests. Returns the outcomes with the total of each request."""
    shelf = _daily(steps, "product_id", days).where(~F.col("gone"))
    stocked = shelf.select("product_id", "day", "retail_unit_price", (F.col("units") * 0).alias("units"))
    asked = classify_requests(
        requests, stocked, t.customers, keys=("product_id", "day"), details=("retail_unit_price",)
    )
    supply = steps.where(~F.col("gone") & F.col("units").isNotNull()).select(
        F.shiftleft("day", _NUMBER_BITS).alias("request_seq"), "product_id", "day",
        F.lit(True).alias("_tracked"), F.lit(_SUPPLY).alias("_forced"), F.lit(False).alias("_offer"),
        (-F.col("added")).alias("_ship"), F.lit(0).cast("long").alias("_opening"))
    classified = cut_lineage(asked.unionByName(supply, allowMissingColumns=True))
    outcomes = allocate_classified(classified).where(F.col("status") != _SUPPLY)
    return cut_lineage(O.with_total(outcomes))


def _stock_steps(steps: DataFrame, accepted: DataFrame) -> DataFrame:
    """The products after each day that changed them, by purchases (``steps``) or by sales."""
    shipped = accepted.groupBy("product_id", "day").agg(F.sum("shipped_units").alias("_shipped"))
    values = F.struct("product_name", "purchase_id", "units", "retail_unit_price", "gone")
    bought = steps.select("product_id", "day", values.alias("_bought"))
    so_far = Window.partitionBy("product_id").orderBy("day")
    changed = bought.join(shipped, ["product_id", "day"], "full").select(
        "product_id", "day", F.last("_bought", ignorenulls=True).over(so_far).alias("_bought"),
        F.coalesce(F.sum("_shipped").over(so_far), F.lit(0)).alias("_sold"),
    )
    return changed.select("product_id", "day", "_bought.*", "_sold").withColumn("units", F.col("units") - F.col("_sold"))


def _purchase_steps(t: Ledger, log: DataFrame, run: P.PurchaseRun) -> DataFrame:
    """The purchases after each day that changed them: new rows, and old ones as updated until then."""
    values = ["category_id", "brand_id", "item_id", "units", "unit_price"]
    made = ["supplier_id", "purchased_at"]
    start = F.lit(-1).cast("long").alias("request_seq"), F.lit(0).cast("long").alias("day")
    old = t.purchases.select("purchase_id", *made, *values, *start)
    new = run.new_purchases.select("purchase_id", *made, *values, "request_seq", _day())
    updates = run.outcomes.where(F.col("status") == P.UPDATED).select("request_seq")
    updated = log.join(updates, "request_seq").select("purchase_id", *values, "request_seq", "day")
    rows = old.unionByName(new).unionByName(updated, allowMissingColumns=True)
    first = Window.partitionBy("purchase_id").orderBy("request_seq")
    rows = rows.select("purchase_id", "day", "request_seq", *values, *(F.first(c).over(first).alias(c) for c in made))
    steps = rows.groupBy("purchase_id", "day").agg(F.max_by(F.struct(*made, *values), "request_seq").alias("row"))
    return steps.select("day", "purchase_id", "row.*")


def _total(column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _trade(t: Ledger, days: list[dt.date | None], purchases: DataFrame, orders: DataFrame) -> None:
    """Some days at once, each day's purchases before its orders. Their tables are written
    together and then entered one version a day."""
    calendar = t.spark.createDataFrame(list(enumerate(days)), "day long, date date")
    bought, asked = cut_lineage(_turns(purchases, calendar)), _turns(orders, calendar)
    last = last_purchase_ids(t)

    def ordered(run: P.PurchaseRun, products: DataFrame) -> DataFrame:
        # Products sell independently of each other, so these few can be sold by themselves.
        stock, changes, requests = (df.join(products, "product_id", "left_semi") for df in (t.products, run.changes, asked))
        outcomes = _sell(t, requests, cut_lineage(_shelf_steps(stock, changes)), len(days))
        return outcomes.where(F.col("status") == ACCEPTED).groupBy("product_id").agg(F.min("day").alias("since"))

    run = P.apply_purchase_log(bought, t.purchases, t.products, t.sales_orders, dimensions(t), last_ids=last, ordered=ordered)
    steps = cut_lineage(_shelf_steps(t.products, run.changes))
    outcomes = _sell(t, asked, steps, len(days))
    accepted = outcomes.where(F.col("status") == ACCEPTED)
    last_ids = last_order_ids(t)
    made = O.record_orders(outcomes, t.products, last_ids)

    folder, blocks = t.new_folder(), _Blocks(len(days))
    tables = {
        "products": blocks.of(_stock_steps(steps, accepted), "product_id").where(~F.col("gone")),
        "purchases": blocks.of(_purchase_steps(t, bought, run), "purchase_id"),
    }
    for name, df in (tables | {name: getattr(made, name) for name in ORDER_TABLES}).items():
        part = "block" if name in tables else "day"
        typed = df.select(part, *[F.col(f.name).cast(f.dataType) for f in stored_schema(name).fields])
        typed.write.partitionBy(part).parquet(f"{folder}/{name}")
    units = t.spark.read.schema(stored_schema("products").add("block", "long")).parquet(f"{folder}/products").groupBy("block").agg(_total("units").alias("units"))
    around = t.spark.createDataFrame([(day, block) for day in range(len(days)) for block in blocks.around(day)], "day long, block long")
    closing = around.join(units, "block")

    accepts = F.col("status") == ACCEPTED
    # One row for each day in each of these.
    lines = (
        calendar.join(closing.groupBy("day").agg(_total("units").alias("closing_units")), "day", "left")
        .join(run.new_purchases.groupBy(_day()).agg(F.count("*").alias("purchases"), _total("units").alias("units_bought")), "day", "left")
        .join(run.created.groupBy(_day()).agg(F.count("*").alias("_created")), "day", "left")
        .join(outcomes.groupBy(_day()).agg(F.count_if(accepts).alias("orders"), F.count_if(~accepts).alias("refused")), "day", "left")
        .join(accepted.groupBy("day").agg(_total("shipped_units").alias("units_shipped"), money(_total("total_amount")).alias("revenue")), "day", "left")
        .withColumnRenamed("date", "trade_date")
        .fillna(0)
    )
    lines = cut_lineage(lines.withColumn("revenue", F.coalesce("revenue", money(F.lit(0)))))
    typed = lines.select("day", *[F.col(f.name).cast(f.dataType) for f in stored_schema("closings").fields])
    typed.write.partitionBy("day").parquet(f"{folder}/closings")
    # At most two blocks for each day.
    held = {name: {r.block for r in t.spark.read.parquet(f"{folder}/{name}").select("block").distinct().collect()} for name in tables}
    for line in sorted(lines.collect(), key=lambda r: r.day):
        part = f"day={line.day}"
        files = {name: [f"{folder}/{name}/block={block}" for block in blocks.around(line.day) if block in held[name]] for name in held}
        files["closings"] = [*t.files("closings"), f"{folder}/closings/{part}"]
        if line.orders:
            files |= {name: [*t.files(name), f"{folder}/{name}/{part}"] for name in ORDER_TABLES}
        last = {"purchase_id": last["purchase_id"] + line.purchases, "product_id": last["product_id"] + line["_created"]}
        last_ids = {name: number + line.orders for name, number in last_ids.items()}
        t.enter(files, {**last_ids, **last, "last_day": str(line.trade_date)})


def trading_days(spark: SparkSession, data_dir: str, ledger: str | None = None, at_once: int = 62) -> DataFrame:
    """Run both request logs day by day and give one closing line for each day.

    Each day starts from the tables that the day before left, and buys before it sells.
    Requests without a time form a last day. Every day becomes a version of the ledger, so its
    tables stay readable. ``at_once`` days are worked out in one pass; a run that stops goes on
    after its last finished day when called again with the same ``ledger``.
    """
    t = open_ledger(spark, data_dir, ledger)
    day = F.to_date("requested_at").alias("trade_date")
    purchases = cut_lineage(P.land_purchase_requests(t.purchase_requests).select("*", day))
    orders = cut_lineage(distinct_requests(t.order_requests).select("*", day))
    # One row for each calendar day.
    dates = purchases.select("trade_date").union(orders.select("trade_date")).distinct()
    days = [r.trade_date for r in dates.orderBy(F.col("trade_date").asc_nulls_last()).collect()]
    done = t.state.get("last_day")
    if done is not None:
        days = [d for d in days if done != "None" and (d is None or str(d) > done)]
    for k in range(0, len(days), at_once):
        _trade(t, days[k : k + at_once], purchases, orders)
    return t.closings
