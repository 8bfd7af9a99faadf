"""Stream forms of the order jobs.

- ``intake_stream``: land order requests from a stream, each request once.
- ``allocation_stream``: allocate stock to requests as they arrive; the stock
  per product is the stream's state, kept copy-on-write in hash buckets so a
  batch rewrites only the buckets of the products it touched.
- ``hourly_volume``: requests and units per hour of request time, with a
  three-day watermark so late rows still land in their own hour; each hour is
  written once, when it is final.
- ``offer_notice_stream``: the stateless order notice over a stream of orders.

Requests arrive in request_seq order apart from replays, so allocating each
micro-batch after the previous one applies requests in request_seq order.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.operators.allocation import OUTCOME_SCHEMA, allocate_requests
from stockledger.operators.quality import distinct_requests
from stockledger.plans.reports import offer_notice
from stockledger.schemas import ACCEPTED, DEFAULT_POLICY, SCHEMAS, Policy
from stockledger.streaming import batches as B

REQUESTS = SCHEMAS["order_requests"]
STOCK = T.StructType(
    [T.StructField("product_id", T.LongType()), T.StructField("units", T.IntegerType())]
)
OF_PRODUCTS = T.StructType([*OUTCOME_SCHEMA.fields, T.StructField("product_id", T.LongType())])
STOCK_BUCKETED = T.StructType(list(STOCK.fields) + [T.StructField("bucket", T.LongType())])
HOURLY = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("requests", T.LongType()),
        T.StructField("units", T.LongType()),
    ]
)


def _new_requests(
    batch: DataFrame, batch_id: int, written_root: str, written_schema: T.StructType, state: dict | None
) -> tuple[DataFrame, int] | None:
    """The batch's requests, each once, less those earlier batches already wrote
    under ``written_root``, and the new high-water request_seq; None for an empty
    batch."""
    hi = batch.agg(F.max("request_seq")).first()[0]
    if hi is None:
        return None
    previous = None if state is None else state.get("high_water")
    new = B.unseen(distinct_requests(batch), written_root, written_schema, batch_id, previous)
    return new, B.next_high_water(previous, hi)


# ---------------------------------------------------------------- intake


def intake_batch(table_root: str):
    """foreachBatch function landing each new request once under ``table_root``."""

    state_root = f"{table_root}/_state"

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = _new_requests(
            batch, batch_id, table_root, REQUESTS, B.last_commit_before(spark, state_root, batch_id)
        )
        if found is None:
            return
        new, high_water = found
        B.write_batch(new.select(*REQUESTS.fieldNames()), table_root, batch_id)
        B.commit(spark, state_root, batch_id, {"high_water": high_water})

    return land


def intake_stream(stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Drain ``stream`` into the landed table and return the table."""
    B.drain(stream.writeStream.foreachBatch(intake_batch(table_root)), checkpoint)
    return landed_requests(stream.sparkSession, table_root)


def landed_requests(spark, table_root: str) -> DataFrame:
    return B.latest_rows(spark, table_root, REQUESTS)


# ---------------------------------------------------------------- allocation


STOCK_BUCKETS = 64


def _bucket(c: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(c), F.lit(buckets))


def _read_stock(spark, layout: dict) -> DataFrame:
    """The stock held in the given buckets' latest versions."""
    if not layout:
        return spark.createDataFrame([], STOCK)
    return spark.read.schema(STOCK).parquet(*layout.values())


def allocation_batch(
    root: str,
    products: DataFrame,
    customers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    buckets: int = STOCK_BUCKETS,
):
    """foreachBatch function allocating each micro-batch against the stock the
    previous batch committed (initially ``products``).

    The stock is kept copy-on-write in ``buckets`` hash buckets of product_id: a
    batch rewrites only the buckets holding products it touched, and its commit
    maps every bucket to the folder of its latest version.
    """
    outcomes_root = f"{root}/outcomes"

    def allocate(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = B.last_commit_before(spark, root, batch_id)
        found = _new_requests(batch, batch_id, outcomes_root, OUTCOME_SCHEMA, state)
        if found is None:
            return
        new, high_water = found
        if state is None:
            stock, touched, layout = products.select("product_id", "units"), None, {}
        else:
            # Only the buckets of this batch's products are read and rewritten.
            layout = dict(state["stock"])
            touched = sorted(
                {r[0] for r in new.select(_bucket(F.col("product_id"), buckets)).distinct().collect()}
            )
            stock = _read_stock(spark, {b: layout[str(b)] for b in touched if str(b) in layout})
        # The product of each request is stored with its outcome, to lower the stock by.
        outcomes = allocate_requests(new, stock, customers, policy).select(*OF_PRODUCTS.fieldNames())
        path = B.write_batch(outcomes, outcomes_root, batch_id)
        taken = (
            spark.read.schema(OF_PRODUCTS).parquet(path)
            .where(F.col("status") == ACCEPTED)
            .groupBy("product_id")
            .agg(F.sum("shipped_units").alias("_taken"))
        )
        next_stock = stock.join(taken, "product_id", "left").select(
            "product_id",
            (F.col("units") - F.coalesce(F.col("_taken"), F.lit(0))).cast("int").alias("units"),
            _bucket(F.col("product_id"), buckets).alias("bucket"),
        )
        version = f"{root}/stock/v={batch_id}"
        next_stock.write.mode("overwrite").partitionBy("bucket").parquet(version)
        written_buckets = (
            spark.read.schema(STOCK_BUCKETED).parquet(version).select("bucket").distinct()
        )
        for (b,) in written_buckets.collect():
            layout[str(b)] = f"{version}/bucket={b}"
        B.commit(spark, root, batch_id, {"stock": layout, "high_water": high_water})

    return allocate


def allocation_stream(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    products: DataFrame,
    customers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Drain ``stream`` through the allocation and return every outcome written."""
    B.drain(stream.writeStream.foreachBatch(allocation_batch(root, products, customers, policy)), checkpoint)
    return stream_outcomes(stream.sparkSession, root)


def stream_outcomes(spark, root: str) -> DataFrame:
    return B.latest_rows(spark, f"{root}/outcomes", OUTCOME_SCHEMA)


def stream_stock(spark, root: str) -> DataFrame | None:
    """The stock after the last committed batch (None before the first)."""
    state = B.last_commit_before(spark, root, 1 << 62)
    return None if state is None else _read_stock(spark, state["stock"])


# ---------------------------------------------------------------- hourly volume


def event_instant(ts: Column) -> Column:
    """A wall-clock time without zone as the instant it names in UTC (watermarks
    need a zoned timestamp); independent of the session time zone."""
    micros = (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    )
    return F.timestamp_micros(micros)


def hour_start(ts: Column) -> Column:
    """The start of the wall-clock hour holding ``ts`` (no time zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_volume(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Requests and units per hour of request time. A replay counts once; rows up to
    ``lateness`` behind the newest row still reach their hour."""
    return (
        stream.where(F.col("requested_at").isNotNull())
        .withColumn("_event", event_instant(F.col("requested_at")))
        # Spark drops rows at the watermark too, so it trails one second more.
        .withWatermark("_event", f"{lateness} 1 second")
        .dropDuplicatesWithinWatermark(["request_seq"])
        .groupBy(F.window("_event", "1 hour"), hour_start(F.col("requested_at")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("quantity").cast("long").alias("units"))
        .select("hour_start", "requests", "units")
    )


def hourly_batch(root: str):
    """foreachBatch function writing the hours each micro-batch finalized."""

    def write(batch: DataFrame, batch_id: int) -> None:
        B.write_batch(batch, root, batch_id)

    return write


def _open_hours(spark, checkpoint: str) -> DataFrame:
    """Hours the watermark has not passed yet, read from the stream's saved state
    (the state data source): the windowed aggregate is the operator whose key
    holds the window; its value holds the request count and the units sum."""
    for operator in count():
        try:
            state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
            keys = state.select("key.*").columns
        except Exception as err:
            if "STDS_" in str(err) or "PATH_NOT_FOUND" in str(err):
                if operator == 0:  # nothing was read yet
                    return spark.createDataFrame([], HOURLY)
                raise RuntimeError(f"no window state in {checkpoint}: open hours can't be read") from err
            raise
        if "window" not in keys:
            continue
        hour = next(k for k in keys if k != "window")
        requests, units = state.select("value.*").columns[:2]
        return state.select(
            F.col(f"key.{hour}").alias("hour_start"),
            F.col(f"value.{requests}").cast("long").alias("requests"),
            F.col(f"value.{units}").cast("long").alias("units"),
        )


def hourly_volume_stream(stream: DataFrame, root: str, checkpoint: str, lateness: str = "3 days") -> DataFrame:
    """Drain ``stream``. Each hour is written once, by the micro-batch in which the
    watermark passes its end; hours still open when the stream is drained are
    read from the stream's state and kept as provisional rows, replaced at every
    drain. Returns every hour."""
    spark = stream.sparkSession
    writer = hourly_volume(stream, lateness).writeStream.outputMode("append").foreachBatch(
        hourly_batch(f"{root}/final")
    )
    B.drain(writer, checkpoint)
    _open_hours(spark, checkpoint).write.mode("overwrite").parquet(f"{root}/open")
    return hourly_table(spark, root)


def hourly_table(spark, root: str) -> DataFrame:
    """One row per hour: final hours, and provisional ones not final yet."""
    final = B.read_or_empty(spark, f"{root}/final", B.with_batch(HOURLY)).drop("batch")
    provisional = B.read_or_empty(spark, f"{root}/open", HOURLY)
    return final.unionByName(provisional.join(final.select("hour_start"), "hour_start", "left_anti"))


# ---------------------------------------------------------------- order notice


def offer_notice_stream(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The order notice over a stream of newly inserted orders (append mode)."""
    return offer_notice(orders, policy)
