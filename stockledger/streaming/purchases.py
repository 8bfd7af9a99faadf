"""Stream form of the buying entry point: apply purchase requests as they arrive.

Each micro-batch applies its new requests (replays dropped) with the same fold as
the batch log, against the purchases and products the previous batch committed.
The last purchase and product ids issued are carried in the commit, so ids stay
the same as in one run over the whole log even after a delete lowers the
highest id in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.plans import purchasing as P
from stockledger.schemas import DEFAULT_POLICY, SCHEMAS, Policy
from stockledger.streaming import batches as B

OUTCOMES = T.StructType(
    [
        T.StructField("request_seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("products_changed", T.LongType()),
    ]
)


def purchase_batch(
    root: str,
    purchases: DataFrame,
    products: DataFrame,
    sales_orders: DataFrame,
    dims: dict[str, DataFrame],
    policy: Policy = DEFAULT_POLICY,
):
    """foreachBatch function applying each micro-batch of purchase requests."""
    outcomes_root = f"{root}/outcomes"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = B.last_commit_before(spark, root, batch_id)
        if state is None:
            cur_purchases, cur_products, last_ids = purchases, products, {}
        else:
            cur_purchases = spark.read.schema(SCHEMAS["purchases"]).parquet(state["purchases"])
            cur_products = spark.read.schema(SCHEMAS["products"]).parquet(state["products"])
            last_ids = state["last_ids"]
        landed = P.land_purchase_requests(batch, policy)
        hi = landed.agg(F.max("request_seq")).first()[0]
        if hi is None:
            return
        previous = None if state is None else state.get("high_water")
        run = P.apply_purchase_log(
            B.unseen(landed, outcomes_root, OUTCOMES, batch_id, previous),
            cur_purchases,
            cur_products,
            sales_orders,
            dims,
            policy,
            last_ids=last_ids or None,
        )
        B.write_batch(run.outcomes, outcomes_root, batch_id)
        purchases_path = f"{root}/purchases/v={batch_id}"
        products_path = f"{root}/products/v={batch_id}"
        run.purchases.write.mode("overwrite").parquet(purchases_path)
        run.products.write.mode("overwrite").parquet(products_path)
        issued = {
            "purchase_id": run.new_purchases.agg(F.max("purchase_id")).first()[0],
            "product_id": run.created.agg(F.max("product_id")).first()[0],
        }
        if not last_ids:
            last_ids = {
                "purchase_id": purchases.agg(F.coalesce(F.max("purchase_id"), F.lit(0))).first()[0],
                "product_id": products.agg(F.coalesce(F.max("product_id"), F.lit(0))).first()[0],
            }
        next_ids = {k: issued[k] if issued[k] is not None else last_ids[k] for k in issued}
        B.commit(
            spark,
            root,
            batch_id,
            {
                "purchases": purchases_path,
                "products": products_path,
                "last_ids": next_ids,
                "high_water": B.next_high_water(previous, hi),
            },
        )

    return apply


def purchase_stream(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    purchases: DataFrame,
    products: DataFrame,
    sales_orders: DataFrame,
    dims: dict[str, DataFrame],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Drain ``stream``; return the products table after the last batch."""
    B.drain(
        stream.writeStream.foreachBatch(purchase_batch(root, purchases, products, sales_orders, dims, policy)),
        checkpoint,
    )
    return current_tables(stream.sparkSession, root, purchases, products)[1]


def current_tables(spark, root: str, purchases: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(purchases, products) as the last committed batch left them."""
    state = B.last_commit_before(spark, root, 1 << 62)
    if state is None:
        return purchases, products
    return (
        spark.read.schema(SCHEMAS["purchases"]).parquet(state["purchases"]),
        spark.read.schema(SCHEMAS["products"]).parquet(state["products"]),
    )


def stream_outcomes(spark, root: str) -> DataFrame:
    return B.latest_rows(spark, f"{root}/outcomes", OUTCOMES)
