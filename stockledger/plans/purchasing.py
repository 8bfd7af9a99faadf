"""Buying stock: apply purchase requests (Insert, Update, Delete) to purchases and
products.

Single-operation jobs are plain joins and aggregates:

- ``record_purchases``: valid Inserts become purchases numbered after the
  highest purchase id, in request order.
- ``upsert_products``: Inserts restock the products with the same name key and
  retail price, or create one product per (name key, retail price) at cost plus
  5%; a group of Inserts is one aggregate, however many requests it holds.
- ``update_purchases`` / ``delete_purchases``: the last valid Update per
  purchase wins; Deletes remove a purchase's products unless an order refers to
  them.

A mixed log depends on order: an Update changes the price later Inserts match
on, and a Delete makes the next Insert create a product again. No operation
changes a name, so names are independent of each other. ``apply_purchase_log``
routes every event to the product name(s) it touches. Between two Updates or
Deletes of a name, Inserts at one price act as one (the first restocks or
creates, the rest restock the same products), so they are pre-aggregated per
(name, stretch, price) with map-side combining. The remaining events stream per
name in request order through ``mapInPandas`` over rows hash-partitioned by name
and sorted by request_seq, carrying only that name's products as state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.functions.money import cut_name, name_key, normal_operation, retail_price
from stockledger.operators.numbering import dense_number
from stockledger.operators.quality import distinct_requests
from stockledger.schemas import DEFAULT_POLICY, SCHEMAS, Policy
from stockledger.sources.tables import cut_lineage

# Outcome statuses of purchase requests.
CREATED = "created_product"
RESTOCKED = "restocked"
UPDATED = "updated"
DELETED = "deleted"
BLOCKED = "blocked_by_orders"
NO_PRODUCT = "no_product"
UNKNOWN_PURCHASE = "unknown_purchase"
INVALID_REFERENCE = "invalid_reference"
NULL_NAME = "null_name"
UNKNOWN_OPERATION = "unknown_operation"

DIMENSIONS = (
    ("supplier_id", "suppliers"),
    ("category_id", "categories"),
    ("brand_id", "brands"),
    ("item_id", "item_kinds"),
)


def land_purchase_requests(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each request once, with the normalised operation ``op`` (null when unknown)
    and the name key products are matched on."""
    return distinct_requests(raw).select(
        "request_seq",
        "requested_at",
        normal_operation(F.col("operation")).alias("op"),
        "purchase_id",
        "supplier_id",
        "category_id",
        "brand_id",
        "item_id",
        "units",
        "unit_price",
        "product_name",
        name_key(F.col("product_name"), policy).alias("name_key"),
    )


def _known(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null key values of a dimension, flagged; one row per key."""
    return (
        df.select(col).where(F.col(col).isNotNull()).distinct().withColumn(f"_ok_{col}", F.lit(True))
    )


def _references_ok(requests: DataFrame, dims: dict[str, DataFrame], cols: list[str]) -> DataFrame:
    """Add ``_refs_ok``: every listed key is null or exists in its dimension table."""
    out = requests
    ok: Column = F.lit(True)
    for col, table in DIMENSIONS:
        if col not in cols:
            continue
        out = out.join(_known(dims[table], col), col, "left")
        ok = ok & (F.col(col).isNull() | F.col(f"_ok_{col}").isNotNull())
    return out.withColumn("_refs_ok", ok).drop(*[f"_ok_{c}" for c in cols])


def max_id(df: DataFrame, col: str) -> Column:
    """The highest id in ``col`` as a scalar subquery (0 for an empty table)."""
    return df.select(F.coalesce(F.max(col), F.lit(0)).cast("long")).scalar()


def valid_inserts(
    landed: DataFrame,
    purchases: DataFrame,
    dims: dict[str, DataFrame],
    last_purchase_id: int | Column | None = None,
) -> DataFrame:
    """Valid Insert requests numbered as new purchases after the last purchase id
    issued (by default the highest in ``purchases``)."""
    inserts = landed.where(F.col("op") == "Insert").drop("purchase_id")
    checked = _references_ok(inserts, dims, [c for c, _ in DIMENSIONS])
    valid = checked.where(F.col("_refs_ok") & F.col("product_name").isNotNull()).drop("_refs_ok")
    start = max_id(purchases, "purchase_id") if last_purchase_id is None else last_purchase_id
    return dense_number(valid, "request_seq", "purchase_id", start_after=start)


def record_purchases(new_purchases: DataFrame) -> DataFrame:
    """The purchase rows of numbered Inserts (``purchased_at`` = the request time)."""
    return new_purchases.select(
        "request_seq",
        "purchase_id",
        "supplier_id",
        "category_id",
        "brand_id",
        "item_id",
        "units",
        "unit_price",
        F.col("requested_at").alias("purchased_at"),
    )


def _null_safe_units_sum(c: str) -> Column:
    """Sum of units that is null when any of them is null."""
    return F.when(F.count(F.lit(1)) == F.count(c), F.sum(c)).cast("long")


def upsert_products(
    new_purchases: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY, last_product_id: int | None = None
) -> DataFrame:
    """Products after applying numbered Inserts (no Updates or Deletes in between).

    Requests with the same name key and retail price form one group: the group
    either restocks every existing product with that key and price, or creates
    one product (from its first request) that its later requests restock. A null
    price never matches, so each such request creates its own product.
    """
    req = new_purchases.select(
        "request_seq",
        "purchase_id",
        "name_key",
        cut_name(F.col("product_name"), policy).alias("product_name"),
        "units",
        retail_price(F.col("unit_price"), policy).alias("retail_unit_price"),
    )
    priced = req.where(F.col("retail_unit_price").isNotNull())
    groups = priced.groupBy("name_key", "retail_unit_price").agg(
        _null_safe_units_sum("units").alias("_add"),
        F.min(F.struct("request_seq", "purchase_id", "product_name")).alias("_first"),
    )
    keyed = products.withColumn("name_key", name_key(F.col("product_name"), policy))
    restock = groups.select("name_key", "retail_unit_price", "_add", F.lit(True).alias("_g"))
    existing_keys = keyed.select("name_key", "retail_unit_price").distinct()
    # A matched group always adds its sum (null when any request had null units).
    updated = (
        keyed.join(restock, ["name_key", "retail_unit_price"], "left")
        .withColumn(
            "units",
            F.when(F.col("_g").isNull(), F.col("units")).otherwise(
                (F.col("units").cast("long") + F.col("_add")).cast("int")
            ),
        )
        .select(*products.columns)
    )
    created_groups = groups.join(existing_keys, ["name_key", "retail_unit_price"], "left_anti").select(
        F.col("_first.request_seq").alias("request_seq"),
        F.col("_first.product_name").alias("product_name"),
        F.col("_first.purchase_id").alias("purchase_id"),
        F.col("_add").cast("int").alias("units"),
        "retail_unit_price",
    )
    created_unpriced = req.where(F.col("retail_unit_price").isNull()).select(
        "request_seq", "product_name", "purchase_id", "units", "retail_unit_price"
    )
    created = dense_number(
        created_groups.unionByName(created_unpriced),
        "request_seq",
        "product_id",
        start_after=max_id(products, "product_id") if last_product_id is None else last_product_id,
    )
    return updated.unionByName(created.select(*products.columns))


def _valid_updates(landed: DataFrame, purchases: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    updates = landed.where((F.col("op") == "Update") & F.col("purchase_id").isNotNull())
    existing = purchases.select("purchase_id").distinct()
    named = updates.join(existing, "purchase_id", "left_semi")
    checked = _references_ok(named, dims, ["category_id", "brand_id", "item_id"])
    return checked.where(F.col("_refs_ok")).drop("_refs_ok")


def update_purchases(
    landed: DataFrame, purchases: DataFrame, products: DataFrame, dims: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply Update requests on existing purchases.

    Returns (changes, new purchases, new products). ``changes`` has one row per
    updated purchase with its new values and ``products_repriced``.
    """
    valid = _valid_updates(landed, purchases, dims)
    payload = F.struct("request_seq", "category_id", "brand_id", "item_id", "units", "unit_price")
    last = valid.groupBy("purchase_id").agg(F.max_by(payload, F.col("request_seq")).alias("_u"))
    last = last.select(
        "purchase_id",
        F.col("_u.category_id").alias("category_id"),
        F.col("_u.brand_id").alias("brand_id"),
        F.col("_u.item_id").alias("item_id"),
        F.col("_u.units").alias("units"),
        F.col("_u.unit_price").alias("unit_price"),
    )
    new_purchases = purchases.join(
        last.select("purchase_id", *[F.col(c).alias(f"_new_{c}") for c in last.columns[1:]]).withColumn(
            "_hit", F.lit(True)
        ),
        "purchase_id",
        "left",
    )
    for c in last.columns[1:]:
        new_purchases = new_purchases.withColumn(
            c, F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c))
        )
    new_purchases = new_purchases.select(*purchases.columns)
    price = last.select("purchase_id", F.col("unit_price").alias("_price"), F.lit(True).alias("_hit"))
    new_products = (
        products.join(price, "purchase_id", "left")
        .withColumn(
            "retail_unit_price",
            F.when(F.col("_hit"), F.col("_price")).otherwise(F.col("retail_unit_price")),
        )
        .select(*products.columns)
    )
    repriced = (
        products.where(F.col("purchase_id").isNotNull())
        .groupBy("purchase_id")
        .agg(F.count(F.lit(1)).alias("products_repriced"))
    )
    changes = last.join(repriced, "purchase_id", "left").select(
        *last.columns,
        F.coalesce(F.col("products_repriced"), F.lit(0)).cast("long").alias("products_repriced"),
    )
    return changes, new_purchases, new_products


def blocked_purchases(products: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Purchase ids with at least one product that some order refers to."""
    ordered = sales_orders.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return (
        products.where(F.col("purchase_id").isNotNull())
        .join(ordered, "product_id", "left_semi")
        .select("purchase_id")
        .distinct()
    )


def delete_purchases(
    landed: DataFrame, products: DataFrame, sales_orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply Delete requests. Returns (status per named purchase, new products)."""
    named = (
        landed.where((F.col("op") == "Delete") & F.col("purchase_id").isNotNull())
        .select("purchase_id")
        .distinct()
    )
    counts = (
        products.where(F.col("purchase_id").isNotNull())
        .groupBy("purchase_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    blocked = blocked_purchases(products, sales_orders).withColumn("_blocked", F.lit(True))
    status = (
        named.join(counts, "purchase_id", "left")
        .join(blocked, "purchase_id", "left")
        .select(
            "purchase_id",
            F.when(F.col("_n").isNull(), F.lit(NO_PRODUCT))
            .when(F.col("_blocked"), F.lit(BLOCKED))
            .otherwise(F.lit(DELETED))
            .alias("status"),
            F.when(F.col("_n").isNotNull() & F.col("_blocked").isNull(), F.col("_n"))
            .otherwise(F.lit(0))
            .cast("long")
            .alias("products_deleted"),
        )
    )
    gone = status.where(F.col("status") == DELETED).select("purchase_id")
    return status, products.join(gone, "purchase_id", "left_anti")


# ---------------------------------------------------------------- mixed log

_FOLD_SCHEMA = T.StructType(
    [
        # 'product': one at the end of the log; 'outcome': of an event; 'change': to one product
        T.StructField("kind", T.StringType()),
        T.StructField("name_key", T.StringType()),
        T.StructField("request_seq", T.LongType()),  # of the event; product: of its creation
        T.StructField("day", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("created_seq", T.LongType()),  # stands for the id of a created product
        T.StructField("product_name", T.StringType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("units", T.LongType()),  # change: units added
        T.StructField("retail_unit_price", SCHEMAS["products"]["retail_unit_price"].dataType),
        T.StructField("bought", T.LongType()),  # product: units added during the run
    ]
)


def _none(v):
    return None if v is None or v != v or v is pd.NaT or v is pd.NA else v


def _int(v):
    v = _none(v)
    return None if v is None else int(v)


class _NameState:
    """The products of one name while its events are replayed, found by price and by purchase."""

    def __init__(self) -> None:
        self.products: dict[int, dict] = {}
        self.by_purchase: dict[int, set[int]] = {}
        self.by_price: dict[Decimal, set[int]] = {}
        self.next_key = 0

    def add(self, row: dict) -> None:
        self.products[self.next_key] = row
        for index, column in ((self.by_purchase, "purchase_id"), (self.by_price, "retail_unit_price")):
            if row[column] is not None:
                index.setdefault(row[column], set()).add(self.next_key)
        self.next_key += 1

    def of_purchase(self, purchase: int) -> list[int]:
        return sorted(self.by_purchase.get(purchase, ()))

    def of_price(self, price: Decimal | None) -> list[int]:
        return [] if price is None else sorted(self.by_price.get(price, ()))

    def reprice(self, key: int, price: Decimal | None) -> None:
        row = self.products[key]
        if row["retail_unit_price"] is not None:
            self.by_price[row["retail_unit_price"]].discard(key)
        row["retail_unit_price"] = price
        if price is not None:
            self.by_price.setdefault(price, set()).add(key)

    def remove(self, key: int) -> dict:
        self.reprice(key, None)
        row = self.products.pop(key)
        if row["purchase_id"] is not None:
            self.by_purchase[row["purchase_id"]].discard(key)
        return row


def _fold_names(batches: Iterator[pd.DataFrame], history: bool = False) -> Iterator[pd.DataFrame]:
    """Replay rows sorted by (name_key, request_seq); state rows (existing products)
    come first in each name with request_seq null. ``history`` adds a row for every change
    to a product."""
    out: list[tuple] = []
    current = None
    state = _NameState()
    started = False

    def product(kind: str, row: dict, units, seq=None, day=None, status=None) -> None:
        out.append(
            (kind, current, seq, day, status, None, row["product_id"], row["created_seq"], row["product_name"],
             row["purchase_id"], units, row["retail_unit_price"], row["bought"])
        )

    def finish() -> None:
        for row in state.products.values():
            product("product", row, row["units"], row["created_seq"])

    def plus(a, b):
        return None if a is None or b is None else a + b

    for pdf in batches:
        for r in pdf.itertuples(index=False):
            if not started or r.name_key != current:
                if started:
                    finish()
                state, current, started = _NameState(), r.name_key, True
            event, purchase = r.event, _int(r.purchase_id)
            price, units = _none(r.retail_unit_price), _int(r.units)
            if event == "product":
                state.add(
                    {"product_id": _int(r.product_id), "created_seq": None, "product_name": r.product_name,
                     "purchase_id": purchase, "units": units, "retail_unit_price": price, "bought": 0}
                )
                continue
            seq, day, added = int(r.request_seq), int(r.day), 0
            if event == "Insert":
                added, status = units, RESTOCKED
                rows = [state.products[k] for k in state.of_price(price)]
                for row in rows:
                    row["units"], row["bought"] = plus(row["units"], units), plus(row["bought"], units)
                if not rows:
                    status = CREATED
                    rows = [
                        {"product_id": None, "created_seq": seq, "product_name": r.product_name, "purchase_id": purchase,
                         "units": units, "retail_unit_price": price, "bought": units}
                    ]
                    state.add(rows[0])
            else:
                keys = state.of_purchase(purchase)
                if event == "Update":
                    status = UPDATED
                    for k in keys:
                        state.reprice(k, price)
                    rows = [state.products[k] for k in keys]
                elif keys and bool(r.blocked):
                    status, rows = BLOCKED, []
                else:
                    status = DELETED if keys else NO_PRODUCT
                    rows = [state.remove(k) for k in keys]
            out.append(("outcome", current, seq, day, status, len(rows), *[None] * 7))
            for row in rows if history else ():
                product("change", row, added, seq, day, status)
        if out:
            yield _frame(out)
            out = []
    if started:
        finish()
    if out:
        yield _frame(out)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    pdf = pd.DataFrame.from_records(rows, columns=[f.name for f in _FOLD_SCHEMA.fields])
    for field in _FOLD_SCHEMA.fields:
        if isinstance(field.dataType, T.LongType):
            pdf[field.name] = pd.array(pdf[field.name].tolist(), dtype="Int64")
    return pdf


SEGMENT_CHUNK = 1 << 20  # request_seq values per chunk of the stretch count


def _with_stretches(inserts: DataFrame, structure: DataFrame, chunk: int = SEGMENT_CHUNK) -> DataFrame:
    """Add ``_stretch`` to each Insert: how many Updates and Deletes routed to its
    name come before it. Between two such events a name's products and prices only
    grow by creation, so Inserts of one (name, stretch, price) act as one.

    The count is a prefix sum per (name, chunk of request_seq) plus per-chunk
    offsets, so a name holding much of the log is spread over many tasks.
    """
    marks = inserts.select("name_key", "request_seq", (F.col("request_seq") * 0).alias("_s")).unionByName(
        structure.select("name_key", "request_seq", (F.col("request_seq") * 0 + 1).alias("_s"))
    )
    c = marks.withColumn("_chunk", F.floor(F.col("request_seq") / F.lit(chunk)).cast("long"))
    in_chunk = (
        Window.partitionBy("name_key", "_chunk")
        .orderBy("request_seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    c = c.withColumn("_local", F.sum("_s").over(in_chunk))
    totals = c.groupBy("name_key", "_chunk").agg(F.sum("_s").alias("_tot"))
    earlier = Window.partitionBy("name_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "name_key", "_chunk", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off")
    )
    stretch = (
        c.where(F.col("_s") == 0)
        .join(offsets, ["name_key", "_chunk"])
        .select("name_key", "request_seq", (F.col("_off") + F.col("_local")).cast("long").alias("_stretch"))
    )
    return inserts.join(stretch, ["name_key", "request_seq"])


@dataclass
class PurchaseRun:
    """Everything one application of a purchase log produces."""

    outcomes: DataFrame
    purchases: DataFrame
    products: DataFrame
    new_purchases: DataFrame
    bought: DataFrame  # product_id, units added by Inserts (touched products only)
    created: DataFrame  # request_seq, product_id of every product created, deleted ones included
    changes: DataFrame  # with ``history``: product_id, day, status and values of every change


def apply_purchase_log(
    landed: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    sales_orders: DataFrame,
    dims: dict[str, DataFrame],
    policy: Policy = DEFAULT_POLICY,
    last_ids: dict | None = None,
    ordered: Callable[[PurchaseRun, DataFrame], DataFrame] | None = None,
) -> PurchaseRun:
    """Apply a landed purchase log (see :func:`land_purchase_requests`) in request order.

    ``last_ids`` may give the last ``purchase_id`` and ``product_id`` issued; by
    default they are the highest ids in the tables. A caller applying a log in
    parts passes them on, since the highest id falls when a product is deleted.

    Outcomes: one row per request with ``op``, ``status``, ``purchase_id`` (the new
    id for Inserts, the named one otherwise) and ``products_changed``.

    An order for a product blocks its deletion. Which orders there are may depend on the log
    itself: they may name products that it creates, or be placed between its days (column
    ``day`` of ``landed``). ``ordered`` then gives, for a run and the products whose purchase
    some Delete names, the product_id and ``since``, the first day after whose purchases each
    was ordered. The log is replayed until the blocked Deletes are those that its own orders
    block; each replay settles at least the earliest one that was wrong.
    """
    history = ordered is not None
    landed = cut_lineage(landed if "day" in landed.columns else landed.withColumn("day", F.lit(0).cast("long")))
    last_ids = last_ids or {}
    last_product = last_ids.get("product_id")
    if last_product is None:
        last_product = max_id(products, "product_id")
    inserts = cut_lineage(valid_inserts(landed, purchases, dims, last_ids.get("purchase_id")))

    # Inserts rejected before any product work.
    all_inserts = landed.where(F.col("op") == "Insert")
    insert_checked = _references_ok(all_inserts.drop("purchase_id"), dims, [c for c, _ in DIMENSIONS])
    rejected_inserts = insert_checked.where(
        ~(F.col("_refs_ok") & F.col("product_name").isNotNull())
    ).select(
        "request_seq",
        "op",
        F.when(~F.col("_refs_ok"), F.lit(INVALID_REFERENCE)).otherwise(F.lit(NULL_NAME)).alias("status"),
        F.lit(None).cast("long").alias("purchase_id"),
        F.lit(0).cast("long").alias("products_changed"),
    )

    # Updates and Deletes: which purchase exists when the request runs.
    upd_del = landed.where(F.col("op").isin("Update", "Delete"))
    made = inserts.select(
        "purchase_id", F.col("request_seq").alias("_made_seq"), F.col("name_key").alias("_new_name")
    )
    existing = purchases.select("purchase_id").distinct().withColumn("_old", F.lit(True))
    named = upd_del.join(existing, "purchase_id", "left").join(made, "purchase_id", "left")
    exists_now = F.col("_old").isNotNull() | (
        F.col("_made_seq").isNotNull() & (F.col("_made_seq") < F.col("request_seq"))
    )
    dim_checked = _references_ok(named, dims, ["category_id", "brand_id", "item_id"])
    valid_upd = (F.col("op") == "Delete") | F.col("_refs_ok")
    resolvable = dim_checked.where(exists_now & valid_upd)
    void = dim_checked.where(~(exists_now & valid_upd)).select(
        "request_seq",
        "op",
        F.when(~exists_now & (F.col("op") == "Delete"), F.lit(NO_PRODUCT))
        .when(~exists_now, F.lit(UNKNOWN_PURCHASE))
        .otherwise(F.lit(INVALID_REFERENCE))
        .alias("status"),
        "purchase_id",
        F.lit(0).cast("long").alias("products_changed"),
    )

    # Route each resolvable Update/Delete to the names of the products it touches.
    keyed = products.withColumn("name_key", name_key(F.col("product_name"), policy))
    old_names = keyed.where(F.col("purchase_id").isNotNull()).select("purchase_id", "name_key").distinct()
    routed_old = resolvable.where(F.col("_old").isNotNull()).drop("name_key").join(old_names, "purchase_id")
    routed_new = resolvable.where(F.col("_old").isNull()).withColumn("name_key", F.col("_new_name"))
    routed = (
        routed_old.unionByName(routed_new)
        .select(
            "name_key",
            F.col("op").alias("event"),
            "request_seq",
            "day",
            "purchase_id",
            F.lit(None).cast("long").alias("product_id"),
            F.lit(None).cast("string").alias("product_name"),
            F.col("units").cast("long").alias("units"),
            F.col("unit_price").alias("retail_unit_price"),
        )
    )
    insert_rows = inserts.select(
        "name_key",
        "op",
        "request_seq",
        "day",
        "purchase_id",
        cut_name(F.col("product_name"), policy).alias("product_name"),
        F.col("units").cast("long").alias("units"),
        retail_price(F.col("unit_price"), policy).alias("retail_unit_price"),
    )
    # A day's priced Inserts of one (name, stretch, price) collapse into one event: the first
    # decides between restocking and creating, the rest restock the same products.
    priced = cut_lineage(
        _with_stretches(insert_rows.where(F.col("retail_unit_price").isNotNull()), routed)
    )
    group_keys = ["name_key", "_stretch", "retail_unit_price", "day"]
    groups = priced.groupBy(*group_keys).agg(
        F.min(F.struct("request_seq", "purchase_id", "product_name", "op")).alias("_first"),
        _null_safe_units_sum("units").alias("units"),
    )
    grouped_events = groups.select(
        "name_key",
        F.col("_first.op").alias("event"),
        F.col("_first.request_seq").alias("request_seq"),
        "day",
        F.col("_first.purchase_id").alias("purchase_id"),
        F.lit(None).cast("long").alias("product_id"),
        F.col("_first.product_name").alias("product_name"),
        "units",
        "retail_unit_price",
    )
    # A null price never matches, so each such Insert stays its own event.
    unpriced_events = insert_rows.where(F.col("retail_unit_price").isNull()).select(
        "name_key",
        F.col("op").alias("event"),
        "request_seq",
        "day",
        "purchase_id",
        F.lit(None).cast("long").alias("product_id"),
        "product_name",
        "units",
        "retail_unit_price",
    )
    events = cut_lineage(grouped_events.unionByName(unpriced_events).unionByName(routed))
    touched = events.select("name_key").distinct()
    state_rows = keyed.join(touched, "name_key", "left_semi").select(
        "name_key",
        F.lit("product").alias("event"),
        F.lit(None).cast("long").alias("request_seq"),
        F.lit(None).cast("long").alias("day"),
        "purchase_id",
        "product_id",
        "product_name",
        F.col("units").cast("long").alias("units"),
        "retail_unit_price",
    )
    deletes = cut_lineage(routed.where(F.col("event") == "Delete").select("purchase_id", "day").distinct())
    old_orders = sales_orders.select("product_id", F.lit(-1).cast("long").alias("since")).distinct()
    owned = products.select("product_id", "purchase_id")

    def blocking(owned: DataFrame, orders: DataFrame) -> DataFrame:
        """The Deletes (purchase_id, day) that an order for one of the purchase's products blocks."""
        named = owned.join(deletes, "purchase_id").join(orders, "product_id")
        return named.where(F.col("since") < F.col("day")).select("purchase_id", "day").distinct()

    def replay(blocked: DataFrame) -> PurchaseRun:
        folded = cut_lineage(
            state_rows.unionByName(events)
            .join(blocked.withColumn("_hit", F.lit(True)), ["purchase_id", "day"], "left")
            .withColumn("blocked", F.col("_hit").isNotNull())
            .drop("_hit")
            .repartition("name_key")
            .sortWithinPartitions(F.col("name_key"), F.col("request_seq").asc_nulls_first())
            .mapInPandas(partial(_fold_names, history=history), _FOLD_SCHEMA)
        )
        return settled(folded)

    def settled(folded: DataFrame) -> PurchaseRun:
        # Products: untouched names pass through; new products numbered in creation order.
        untouched = keyed.join(touched, "name_key", "left_anti").select(*products.columns)
        fold_products = folded.where(F.col("kind") == "product")
        kept_old = fold_products.where(F.col("product_id").isNotNull())
        # New ids follow creation order and count products created and later deleted too.
        created_all = folded.where((F.col("kind") == "outcome") & (F.col("status") == CREATED))
        numbered_all = dense_number(
            created_all.select("request_seq"), "request_seq", "product_id", start_after=last_product
        )
        created = (
            fold_products.where(F.col("product_id").isNull()).drop("product_id").join(numbered_all, "request_seq")
        )
        product_cols = [F.col(f.name).cast(f.dataType) for f in SCHEMAS["products"].fields]
        new_products = untouched.unionByName(kept_old.select(*product_cols)).unionByName(
            created.select(*product_cols)
        )
        bought = kept_old.select("product_id", "bought").unionByName(created.select("product_id", "bought"))

        # Purchases: the new rows, then the last valid Update per purchase.
        recorded = record_purchases(inserts).drop("request_seq")
        all_purchases = purchases.unionByName(recorded)
        upd = resolvable.where(F.col("op") == "Update")
        payload = F.struct("category_id", "brand_id", "item_id", "units", "unit_price")
        last = upd.groupBy("purchase_id").agg(F.max_by(payload, F.col("request_seq")).alias("_u"))
        patched = all_purchases.join(last, "purchase_id", "left")
        for c in ("category_id", "brand_id", "item_id", "units", "unit_price"):
            patched = patched.withColumn(c, F.when(F.col("_u").isNotNull(), F.col(f"_u.{c}")).otherwise(F.col(c)))
        new_purchases_table = patched.select(*purchases.columns)

        # Outcomes: fold outcomes, the grouped Inserts after each group's first, and
        # rejections.
        fold_outcomes = folded.where(F.col("kind") == "outcome").select("request_seq", "status", "changed")
        first_result = groups.select(*group_keys, F.col("_first.request_seq").alias("_gseq")).join(
            fold_outcomes.select(
                F.col("request_seq").alias("_gseq"), F.col("status").alias("_gstatus"), F.col("changed").alias("_gn")
            ),
            "_gseq",
        )
        followers = (
            priced.select("request_seq", *group_keys)
            .join(first_result, group_keys)
            .where(F.col("request_seq") != F.col("_gseq"))
            .select(
                "request_seq",
                F.lit(RESTOCKED).alias("status"),
                F.when(F.col("_gstatus") == CREATED, F.lit(1)).otherwise(F.col("_gn")).cast("long").alias("changed"),
            )
        )
        fold_out = fold_outcomes.unionByName(followers).groupBy("request_seq").agg(
            F.max(F.when(F.col("status") == BLOCKED, 1).otherwise(0)).alias("_blocked"),
            F.first("status").alias("_status"),
            F.sum("changed").alias("products_changed"),
        )
        ops = landed.select("request_seq", "op", "purchase_id")
        ins_ids = inserts.select("request_seq", F.col("purchase_id").alias("_new_pid"))
        routed_seq = resolvable.select("request_seq")
        fold_status = F.when(F.col("op") == "Insert", F.col("_status")).when(
            F.col("op") == "Update", F.lit(UPDATED)
        ).when(F.col("_blocked") == 1, F.lit(BLOCKED)).when(
            F.col("products_changed") > 0, F.lit(DELETED)
        ).otherwise(F.lit(NO_PRODUCT))
        applied = (
            ops.join(routed_seq.unionByName(inserts.select("request_seq")), "request_seq", "left_semi")
            .join(fold_out, "request_seq", "left")
            .join(ins_ids, "request_seq", "left")
            .select(
                "request_seq",
                "op",
                fold_status.alias("status"),
                F.coalesce(F.col("_new_pid"), F.col("purchase_id")).alias("purchase_id"),
                F.coalesce(F.col("products_changed"), F.lit(0)).cast("long").alias("products_changed"),
            )
        )
        unknown = landed.where(F.col("op").isNull()).select(
            "request_seq",
            "op",
            F.lit(UNKNOWN_OPERATION).alias("status"),
            "purchase_id",
            F.lit(0).cast("long").alias("products_changed"),
        )
        outcomes = applied.unionByName(rejected_inserts).unionByName(void).unionByName(unknown)
        ids = numbered_all.select(F.col("request_seq").alias("created_seq"), F.col("product_id").alias("_new_id"))
        changes = folded.where(F.col("kind") == "change").join(ids, "created_seq", "left")
        changes = changes.withColumn("product_id", F.coalesce("product_id", "_new_id")).drop("_new_id")
        return PurchaseRun(
            outcomes, new_purchases_table, new_products, record_purchases(inserts), bought, numbered_all, changes
        )

    blocked = cut_lineage(blocking(owned, old_orders))
    # Stored orders for stored products are all known now; only a product made here adds some.
    settled_now = ordered is None and deletes.join(inserts, "purchase_id", "left_semi").isEmpty()
    while True:
        run = replay(blocked)
        if settled_now:
            return run
        made = run.created.join(inserts.select("request_seq", "purchase_id"), "request_seq").select("product_id", "purchase_id")
        owners, orders = owned.unionByName(made), old_orders
        if ordered:
            at_risk = owners.join(deletes, "purchase_id", "left_semi").select("product_id").distinct()
            orders = orders.unionByName(ordered(run, cut_lineage(at_risk)))
        found = cut_lineage(blocking(owners, orders))
        differing = found.unionByName(blocked).groupBy("purchase_id", "day").count().where(F.col("count") == 1)
        if differing.limit(1).count() == 0:
            return run
        blocked = found


# ---------------------------------------------------------------- plain SQL

LANDED_PURCHASE_REQUESTS_SQL = """
SELECT request_seq, requested_at,
       CASE lower(rtrim(operation, ' ')) WHEN 'insert' THEN 'Insert' WHEN 'update' THEN 'Update'
            WHEN 'delete' THEN 'Delete' END AS op,
       purchase_id, supplier_id, category_id, brand_id, item_id, units, unit_price, product_name,
       lower(rtrim(substr(product_name, 1, 20), ' ')) AS name_key
FROM (SELECT DISTINCT * FROM purchase_requests)
"""

_VALID_INSERTS_SQL = f"""
SELECT r.*, (SELECT COALESCE(MAX(purchase_id), 0) FROM purchases)
            + ROW_NUMBER() OVER (ORDER BY request_seq) AS new_purchase_id
FROM ({LANDED_PURCHASE_REQUESTS_SQL}) r
WHERE op = 'Insert' AND product_name IS NOT NULL
  AND (supplier_id IS NULL OR supplier_id IN (SELECT supplier_id FROM suppliers))
  AND (category_id IS NULL OR category_id IN (SELECT category_id FROM categories))
  AND (brand_id IS NULL OR brand_id IN (SELECT brand_id FROM brands))
  AND (item_id IS NULL OR item_id IN (SELECT item_id FROM item_kinds))
"""

PURCHASE_RECORD_SQL = f"""
SELECT request_seq, new_purchase_id AS purchase_id, supplier_id, category_id, brand_id, item_id,
       units, unit_price, requested_at AS purchased_at
FROM ({_VALID_INSERTS_SQL})
"""

PURCHASE_UPSERT_PRODUCT_SQL = f"""
WITH req AS (
  SELECT request_seq, new_purchase_id AS purchase_id, name_key,
         substr(product_name, 1, 20) AS product_name, units,
         CAST(unit_price * 1.05 AS DECIMAL(19,4)) AS retail
  FROM ({_VALID_INSERTS_SQL})),
g AS (
  SELECT name_key, retail, CASE WHEN COUNT(*) = COUNT(units) THEN SUM(units) END AS add_units,
         MIN(request_seq) AS first_seq, arg_min(product_name, request_seq) AS first_name,
         arg_min(purchase_id, request_seq) AS first_purchase
  FROM req WHERE retail IS NOT NULL GROUP BY name_key, retail),
p AS (SELECT *, lower(rtrim(substr(product_name, 1, 20), ' ')) AS name_key FROM products),
created AS (
  SELECT first_seq AS request_seq, first_name AS product_name, first_purchase AS purchase_id,
         CAST(add_units AS INTEGER) AS units, retail
  FROM g WHERE NOT EXISTS (
    SELECT 1 FROM p WHERE p.name_key = g.name_key AND p.retail_unit_price = g.retail)
  UNION ALL
  SELECT request_seq, product_name, purchase_id, units, retail FROM req WHERE retail IS NULL)
SELECT p.product_id, p.product_name, p.purchase_id,
       CASE WHEN g.name_key IS NULL THEN p.units ELSE CAST(p.units + g.add_units AS INTEGER) END AS units,
       p.retail_unit_price
FROM p LEFT JOIN g ON p.name_key = g.name_key AND p.retail_unit_price = g.retail
UNION ALL
SELECT (SELECT COALESCE(MAX(product_id), 0) FROM products) + ROW_NUMBER() OVER (ORDER BY request_seq),
       product_name, purchase_id, units, retail
FROM created
"""

PURCHASE_UPDATE_SQL = f"""
WITH u AS (
  SELECT * FROM ({LANDED_PURCHASE_REQUESTS_SQL})
  WHERE op = 'Update' AND purchase_id IN (SELECT purchase_id FROM purchases)
    AND (category_id IS NULL OR category_id IN (SELECT category_id FROM categories))
    AND (brand_id IS NULL OR brand_id IN (SELECT brand_id FROM brands))
    AND (item_id IS NULL OR item_id IN (SELECT item_id FROM item_kinds))),
last AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id ORDER BY request_seq DESC) AS rn
                 FROM u) WHERE rn = 1)
SELECT l.purchase_id, l.category_id, l.brand_id, l.item_id, l.units, l.unit_price,
       CAST((SELECT COUNT(*) FROM products p WHERE p.purchase_id = l.purchase_id) AS BIGINT)
         AS products_repriced
FROM last l
"""

PURCHASE_DELETE_SQL = f"""
WITH d AS (
  SELECT DISTINCT purchase_id FROM ({LANDED_PURCHASE_REQUESTS_SQL})
  WHERE op = 'Delete' AND purchase_id IS NOT NULL),
c AS (SELECT purchase_id, COUNT(*) AS n FROM products WHERE purchase_id IS NOT NULL GROUP BY purchase_id),
b AS (SELECT DISTINCT p.purchase_id FROM products p JOIN sales_orders o ON o.product_id = p.product_id
      WHERE p.purchase_id IS NOT NULL)
SELECT d.purchase_id,
       CASE WHEN c.n IS NULL THEN 'no_product' WHEN b.purchase_id IS NOT NULL THEN 'blocked_by_orders'
            ELSE 'deleted' END AS status,
       CAST(CASE WHEN c.n IS NOT NULL AND b.purchase_id IS NULL THEN c.n ELSE 0 END AS BIGINT)
         AS products_deleted
FROM d LEFT JOIN c ON d.purchase_id = c.purchase_id LEFT JOIN b ON d.purchase_id = b.purchase_id
"""
