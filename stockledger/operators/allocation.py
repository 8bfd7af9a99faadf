"""Stock allocation: accept or reject each order request against the stock that
earlier accepted requests left, with no partial fills and the free-unit offer.

The rule is sequential per product: a rejected request takes nothing, so a later,
smaller one can still succeed (stock 10, requests 6, 6, 3, 2, 1 give yes, no,
yes, no, yes). A running sum alone is therefore wrong. The requests of a product are
walked through in order, streaming through ``mapInArrow``, and each gets the stock
before it. Products are dealt over all tasks.

No task has to walk through all requests of a product that has very many of them:

1. **Prefix sums.** Assume that every competing request is accepted. A running sum
   then gives the stock before each, and is right up to the first request that
   does not fit, which settles all up to that one. The sum is computed per (product,
   chunk of request_seq): a window inside each chunk plus per-chunk totals.
2. **Effects of chunks.** What is left of a product's stock by then is mostly little,
   so for each further chunk a table can say which stock it leaves for each stock it
   may find. Looking the chunks up in turn gives the stock before every chunk.
3. **Replay.** All chunks are then walked through at once, each from its own stock.

A chunk that finds more stock than its table covers goes back to step 1 with all
later ones of its product. From then on only requests for at most half the stock are
assumed to be accepted, and larger ones to be refused. Without new stock, such a pass
ends with half the stock at most, so large orders that don't fit cause few passes.

Rows that can never take stock (unknown customer, null quantity) ride along in
the same per-product order so that their ``stock_after`` is exact; requests for
unknown products or products with null units are decided without any ordering.
New stock that comes in between requests rides along too, as a row of fixed status
that ships less than nothing.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.functions.money import quantity_with_free
from stockledger.schemas import (
    ACCEPTED,
    DEFAULT_POLICY,
    PROMO_SHORTAGE,
    SHORTAGE,
    UNKNOWN_CUSTOMER,
    Policy,
)
from stockledger.sources.tables import cut_lineage

DEFAULT_CHUNK = 1 << 20  # the most requests of a product that one task walks through
LOW_STOCK = 1023  # the most stock that the table of a chunk's effects covers

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("request_seq", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("shipped_units", T.IntegerType()),
        T.StructField("stock_after", T.IntegerType()),
    ]
)


def classify_requests(
    requests: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys: tuple[str, ...] = ("product_id",),
    details: tuple[str, ...] = (),
) -> DataFrame:
    """Join each request to its customer check and its product's opening stock, found by
    ``keys``, and to the columns ``details`` of that product.

    Adds: ``_tracked`` (known product with non-null units), ``_forced`` (a status
    fixed before any stock test, or null), ``_ship`` (units the request takes if
    accepted; 0 when it cannot compete), ``_offer`` and ``_opening``.
    """
    known = (
        customers.select("customer_id")
        .where(F.col("customer_id").isNotNull())
        .distinct()
        .withColumn("_cust_ok", F.lit(True))
    )
    stock = products.select(
        *keys, *details, F.col("units").alias("_opening"), F.lit(True).alias("_known_p")
    )
    more = [k for k in keys if k != "product_id"]
    r = requests.select("request_seq", "product_id", "customer_id", "quantity", "requested_at", *more)
    # Hashing the customers saves sorting the whole log by customer.
    r = r.join(known.hint("shuffle_hash"), "customer_id", "left").join(stock, list(keys), "left")
    q = F.col("quantity")
    unknown_cust = F.col("customer_id").isNotNull() & F.col("_cust_ok").isNull()
    tracked = F.col("_known_p").isNotNull() & F.col("_opening").isNotNull()
    offer = (F.col("product_id") == policy.offer_product_id) & (q >= policy.offer_min_quantity)
    ship = F.when(offer, quantity_with_free(q, policy)).otherwise(q)
    forced = F.when(unknown_cust, F.lit(UNKNOWN_CUSTOMER)).when(
        q.isNull() | ~tracked, F.lit(SHORTAGE)
    )
    return r.select(
        "request_seq",
        "product_id",
        "customer_id",
        "quantity",
        "requested_at",
        *more,
        *details,
        tracked.alias("_tracked"),
        forced.alias("_forced"),
        F.coalesce(offer, F.lit(False)).alias("_offer"),
        F.when(forced.isNull(), ship).otherwise(F.lit(0)).cast("long").alias("_ship"),
        F.col("_opening").cast("long").alias("_opening"),
    )


def _assumed(rest: DataFrame, chunk: int, halving: bool) -> DataFrame:
    """Stock before each request (``_s``) if all competing ones are accepted or, when
    ``halving``, those for at most half of ``_start``. ``_wrong`` marks requests whose own
    outcome differs from that."""
    c = rest.withColumn("_chunk", F.floor(F.col("request_seq") / F.lit(chunk)).cast("long"))
    small = (F.col("_start") >= 0) & (F.col("_ship") * 2 <= F.col("_start")) if halving else F.lit(True)
    c = c.withColumn("_taken", F.when(F.col("_forced").isNotNull() | small, F.col("_ship")).otherwise(0))
    in_chunk = (
        Window.partitionBy("product_id", "_chunk")
        .orderBy("request_seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    c = c.withColumn("_local", F.sum("_taken").over(in_chunk))
    totals = c.groupBy("product_id", "_chunk").agg(F.sum("_taken").alias("_tot"))
    earlier = (
        Window.partitionBy("product_id")
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        "product_id", "_chunk", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off")
    )
    taken_before = F.col("_off") + F.col("_local") - F.col("_taken")
    return (
        c.join(offsets, ["product_id", "_chunk"])
        .withColumn("_s", F.col("_start") - taken_before)
        .withColumn("_wrong", F.col("_forced").isNull() & (small != (F.col("_ship") <= F.col("_s"))))
        .drop("_local", "_off", "_taken", "_start")
    )


def _carried(rows: DataFrame) -> list[str]:
    """The columns of the requests themselves, which outcomes keep."""
    return [c for c in rows.columns if not c.startswith("_")]


def _settled(rows: DataFrame) -> DataFrame:
    """Outcomes of requests before which the stock ``_s`` is known."""
    fits = F.col("_ship") <= F.col("_s")
    shipped = F.when(F.col("_forced").isNull() & fits, F.col("_ship")).otherwise(0)
    short = F.when(F.col("_offer") & (F.col("quantity") <= F.col("_s")), PROMO_SHORTAGE).otherwise(SHORTAGE)
    return rows.select(
        *_carried(rows),
        F.coalesce(F.col("_forced"), F.when(fits, ACCEPTED).otherwise(short)).alias("status"),
        shipped.cast("int").alias("shipped_units"),
        (F.col("_s") - F.when(F.col("_forced").isNull(), shipped).otherwise(F.col("_ship"))).cast("int").alias("stock_after"),
    )


def _effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each chunk, from rows in request order, the stock it leaves for every stock that it
    may find: ``_start`` alone where that is known, else 0 to ``LOW_STOCK``."""
    current, lowest, left, place = None, 0, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def done() -> pd.DataFrame:
        return pd.DataFrame({"product_id": [current[0]], "_chunk": [current[1]], "_lowest": [lowest], "_left": [left[place]]})

    for pdf in batches:
        keys = zip(pdf["product_id"].tolist(), pdf["_chunk"].tolist(), strict=True)
        starts, known = pdf["_start"].tolist(), pdf["_first"].tolist()
        ships, forced = pdf["_ship"].tolist(), pdf["_forced"].notna().tolist()
        for i, key in enumerate(keys):
            if key != current:
                if current is not None:
                    yield done()
                current, lowest = key, starts[i] if known[i] else 0
                left = np.arange(lowest, lowest + (1 if known[i] else LOW_STOCK + 1), dtype=np.int64)
                place = np.arange(len(left))
            if len(left) == 1:
                if forced[i] or left[0] >= ships[i]:
                    left[0] -= ships[i]
                continue
            left = left - ships[i] if forced[i] else np.where(left >= ships[i], left - ships[i], left)
            if i % 16 == 0 and len(left) > 1:  # different stocks soon come to the same
                left, same = np.unique(left, return_inverse=True)
                place = same[place]
    if current is not None:
        yield done()


def _chain(chunks: pd.DataFrame) -> pd.DataFrame:
    """The stock that each chunk of one product finds. From the first chunk whose table does
    not cover it, ``_known`` is false and ``_stock`` is what that chunk finds."""
    chunks = chunks.sort_values("_chunk")
    stock, known, found = int(chunks["_start"].iloc[0]), True, []
    for i, (lowest, left) in enumerate(zip(chunks["_lowest"], chunks["_left"], strict=True)):
        last = i == len(chunks) - 1
        known = known and (last or 0 <= stock - int(lowest) < len(left))
        found.append((stock, known))
        if known and not last:
            stock = int(left[stock - int(lowest)])
    return chunks[["product_id", "_chunk"]].assign(_stock=[s for s, _ in found], _known=[k for _, k in found])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the stock before each request (``_s``) to rows in request order. Each product, or
    chunk of one, begins with the stock ``_start``."""
    left: dict = {}
    for batch in batches:
        products, starts, ships = (batch[c].to_numpy().tolist() for c in ("product_id", "_start", "_ship"))
        keys = zip(products, batch["_chunk"].to_numpy().tolist(), strict=True) if "_chunk" in batch.schema.names else products
        fixed = batch["_forced"].is_valid().to_numpy(zero_copy_only=False).tolist()
        before = []
        for key, start, ship, is_fixed in zip(keys, starts, ships, fixed, strict=True):
            stock = left.get(key, start)
            before.append(stock)
            left[key] = stock - ship if is_fixed or ship <= stock else stock
        columns = [*batch.columns, pa.array(before, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "_s"])


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one partition. The hash matters: after a join on the same keys,
    Spark would drop a repartition by the bare keys and might then split a key's rows."""
    return rows.repartition(F.xxhash64(*keys))


def _replayed(rows: DataFrame, *keys: str) -> DataFrame:
    """Outcomes of requests whose ``keys`` (product, or product and chunk) find the stock
    ``_start``. Sorting by one number is much cheaper than by product and number."""
    walked = T.StructType([*rows.schema.fields, T.StructField("_s", T.LongType())])
    return _settled(_dealt(rows, *keys).sortWithinPartitions("request_seq").mapInArrow(_walk, walked))


def allocate_classified(classified: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Outcomes for classified requests (see :func:`classify_requests`), with the columns of
    the requests. ``classified`` is read more than once, so it should be materialized."""
    untracked = classified.where(~F.col("_tracked")).select(
        *_carried(classified),
        F.col("_forced").alias("status"),
        F.lit(0).cast("int").alias("shipped_units"),
        F.lit(None).cast("int").alias("stock_after"),
    )
    tracked = classified.where(F.col("_tracked")).select(
        *_carried(classified), "_forced", "_ship", "_offer", F.col("_opening").alias("_start")
    )
    sizes = tracked.groupBy("product_id").agg(F.count("*").alias("_n"))
    large = cut_lineage(sizes.where(F.col("_n") > chunk).select("product_id"))
    if large.isEmpty():
        return untracked.unionByName(_replayed(tracked, "product_id"))
    whole = tracked.join(F.broadcast(large), "product_id", "left_anti")
    in_chunks = _allocate_chunks(tracked.join(F.broadcast(large), "product_id", "left_semi"), chunk)
    return untracked.unionByName(_replayed(whole, "product_id")).unionByName(in_chunks)


def _allocate_chunks(rest: DataFrame, chunk: int) -> DataFrame:
    """Outcomes for products with more requests than one task should walk through."""
    outcomes, halving = None, False
    while True:
        settled, tail = _first_part(cut_lineage(_assumed(rest, chunk, halving)), chunk)
        found = cut_lineage(_found_stock(tail))
        placed = tail.drop("_start").join(found, ["product_id", "_chunk"]).withColumnRenamed("_stock", "_start")
        done = settled.unionByName(_replayed(placed.where("_known").drop("_known"), "product_id", "_chunk"))
        outcomes = done if outcomes is None else outcomes.unionByName(done)
        if found.where(~F.col("_known")).isEmpty():
            return outcomes
        rest, halving = placed.where(~F.col("_known")).drop("_known", "_chunk"), True


def _first_part(assumed: DataFrame, chunk: int) -> tuple[DataFrame, DataFrame]:
    """Outcomes up to each product's first wrong assumption, and the requests after it with
    the stock left by then, in chunks of about ``chunk`` requests of one product."""
    after = F.col("_s") - F.when(F.col("_ship") <= F.col("_s"), F.col("_ship")).otherwise(0)
    stop = (
        assumed.where("_wrong")
        .groupBy("product_id")
        .agg(F.min(F.struct(F.col("request_seq").alias("seq"), after.alias("stock"))).alias("_stop"))
    )
    # Attach each product's stop through the small (product, chunk) table and
    # join on both keys, so a product holding much of the log stays spread over
    # its chunks instead of landing in one join partition.
    earlier = Window.partitionBy("product_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = assumed.groupBy("product_id", "_chunk").agg(F.count("*").alias("_n"))
    merged = F.floor(F.coalesce(F.sum("_n").over(earlier), F.lit(0)) / chunk).alias("_merged")
    stops = sizes.select("product_id", "_chunk", merged).join(stop, "product_id", "left")
    joined = assumed.join(stops, ["product_id", "_chunk"], "left")
    settled = F.col("_stop").isNull() | (F.col("request_seq") <= F.col("_stop.seq"))
    tail = joined.where(~settled).select(
        *_carried(assumed), "_forced", "_ship", "_offer",
        F.col("_merged").alias("_chunk"), F.col("_stop.stock").alias("_start"),
    )
    return _settled(joined.where(settled)), tail


def _found_stock(tail: DataFrame) -> DataFrame:
    """The stock that each chunk of ``tail`` finds (see :func:`_chain`)."""
    chunks = tail.groupBy("product_id", "_chunk").agg(F.first("_start").alias("_start"))
    turn = Window.partitionBy("product_id").orderBy("_chunk")
    chunks = chunks.select(
        "*", F.lag("_chunk").over(turn).isNull().alias("_first"), F.lead("_chunk").over(turn).isNull().alias("_last")
    )
    rows = tail.select("product_id", "_chunk", "request_seq", "_forced", "_ship").join(chunks.where(~F.col("_last")), ["product_id", "_chunk"])
    ordered = _dealt(rows, "product_id", "_chunk").sortWithinPartitions("product_id", "_chunk", "request_seq")
    effects = ordered.mapInPandas(_effects, "product_id long, _chunk long, _lowest long, _left array<long>")
    only = F.col("_first") & F.col("_last")
    several = chunks.where(~only).join(effects, ["product_id", "_chunk"], "left").groupBy("product_id")
    return (
        chunks.where(only)
        .select("product_id", "_chunk", F.col("_start").alias("_stock"), F.lit(True).alias("_known"))
        .unionByName(several.applyInPandas(_chain, "product_id long, _chunk long, _stock long, _known boolean"))
    )


def allocate_requests(
    requests: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """The outcomes of :func:`allocate_stock` beside the product_id and quantity of each request."""
    classified = classify_requests(requests, products, customers, policy).drop("customer_id", "requested_at")
    return allocate_classified(cut_lineage(classified), chunk)


def allocate_stock(
    requests: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """One outcome per request: request_seq, status, shipped_units, stock_after.

    ``requests`` must hold each request_seq once (see ``distinct_requests``).
    """
    return allocate_requests(requests, products, customers, policy, chunk).select(*OUTCOME_SCHEMA.fieldNames())
