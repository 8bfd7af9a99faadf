"""Closing a day: apply the purchase log, then the order log, and reconcile.

For every product present at the opening or at the close, the reconciliation
states opening units + units bought - units shipped = closing units. Bought
units come from the purchase fold itself (units each Insert added), and shipped
units from the allocation outcomes, so the check compares independent records
rather than restating one difference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.operators.quality import distinct_requests
from stockledger.plans import ordering as O
from stockledger.plans import purchasing as P
from stockledger.schemas import ACCEPTED, DEFAULT_POLICY, Policy
from stockledger.sources.tables import cut_lineage

BALANCED = "balanced"
UNBALANCED = "unbalanced"
DELETED = "deleted"
UNKNOWN_UNITS = "unknown_units"


@dataclass
class DayClose:
    purchases: P.PurchaseRun
    orders: O.OrderRun
    reconciliation: DataFrame


def reconcile(
    opening: DataFrame, bought: DataFrame, shipped: DataFrame, closing: DataFrame
) -> DataFrame:
    """One row per product at the opening or the close:
    product_id, opening_units, bought_units, shipped_units, closing_units, status."""
    o = opening.select("product_id", F.col("units").alias("opening_units"), F.lit(True).alias("_open"))
    c = closing.select("product_id", F.col("units").alias("closing_units"), F.lit(True).alias("_close"))
    rows = (
        o.join(c, "product_id", "full")
        .join(bought.select("product_id", F.col("bought").alias("_bought"), F.lit(True).alias("_b")),
              "product_id", "left")
        .join(shipped, "product_id", "left")
    )
    bought_units = F.when(F.col("_b").isNull(), F.lit(0)).otherwise(F.col("_bought")).cast("long")
    shipped_units = F.coalesce(F.col("shipped"), F.lit(0)).cast("long")
    start = F.when(F.col("_open").isNull(), F.lit(0)).otherwise(F.col("opening_units")).cast("long")
    expected = start + bought_units - shipped_units
    status = (
        F.when(F.col("_close").isNull(), F.lit(DELETED))
        .when(expected.isNull() | F.col("closing_units").isNull(), F.lit(UNKNOWN_UNITS))
        .when(expected == F.col("closing_units").cast("long"), F.lit(BALANCED))
        .otherwise(F.lit(UNBALANCED))
    )
    return rows.select(
        "product_id",
        "opening_units",
        bought_units.alias("bought_units"),
        shipped_units.alias("shipped_units"),
        "closing_units",
        status.alias("status"),
    )


def close_day(
    purchase_requests: DataFrame,
    order_requests: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sales_orders: DataFrame,
    order_details: DataFrame,
    shipments: DataFrame,
    dims: dict[str, DataFrame],
    policy: Policy = DEFAULT_POLICY,
) -> DayClose:
    """Purchases first, then orders against the restocked products."""
    prun = P.apply_purchase_log(
        P.land_purchase_requests(purchase_requests, policy), purchases, products, sales_orders, dims, policy
    )
    restocked = cut_lineage(prun.products)
    bought = cut_lineage(prun.bought)
    ids = O.current_last_ids(sales_orders, order_details, shipments)
    orun = O.place_orders(distinct_requests(order_requests), restocked, customers, ids, policy)
    shipped = (
        orun.requests.where(F.col("status") == ACCEPTED)
        .groupBy("product_id")
        .agg(F.sum("shipped_units").alias("shipped"))
    )
    return DayClose(prun, orun, reconcile(products, bought, shipped, orun.products))
