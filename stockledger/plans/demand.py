"""Demand reports over the request log and the order history: sketches that stay
cheap at full scale, and a daily demand forecast for purchase planning.

All of them are single-pass aggregates with map-side combining: the shuffle
carries one partial aggregate per (task, group), so a product holding a third of
all requests costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Percentiles reported by the order total summary.
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def distinct_customers_per_product(requests: DataFrame, precision: int = 13) -> DataFrame:
    """Estimated distinct non-null customers per non-null product, by HyperLogLog sketches.

    A sketch of ``precision`` 13 grows to 8192 registers at most: a standard error near 1.2%,
    so practically every estimate is within 5% of the exact count. Products with few
    customers have small sketches. A product whose requests all lack a customer shows 0.
    """
    return (
        requests.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)).alias("customers"))
    )


def order_total_quantiles(
    order_details: DataFrame, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """One stored total per percentile p; its rank is within N / ``accuracy`` of p*N
    (Greenwald-Khanna summaries merged across tasks). Nulls are ignored."""
    ps = F.array(*[F.lit(float(p)) for p in quantiles])
    values = order_details.agg(F.percentile_approx("total_amount", ps, accuracy).alias("values"))
    return values.select(F.posexplode("values").alias("i", "value")).select(
        F.element_at(ps, F.col("i") + 1).alias("p"), F.col("value").cast("decimal(19,4)").alias("value")
    )


def top_products(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the requests with a product id, with
    their request counts.

    The counts are exact: a grouped count with map-side combining is one pass over
    the log and shuffles one row per (task, product), which is what a
    heavy-hitter sketch would save. The threshold is compared in integers.
    """
    counts = (
        requests.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    total = counts.select(F.sum("requests")).scalar()
    basis_points = int(round(share * 10000))
    return counts.where(F.col("requests") * F.lit(10000) >= total * F.lit(basis_points))


# ---------------------------------------------------------------- forecast


def daily_demand_forecast(
    sales_orders: DataFrame,
    products: DataFrame,
    weeks: int = 52,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast units per product and day for ``horizon_days`` after the last order date.

    A product's forecast is its mean daily units over the trailing ``weeks`` weeks (or the
    whole weeks since the first order, if fewer), times the day's share of the week. That
    share is how the orders of the whole shop spread over the weekdays: most products sell
    too seldom to show a pattern of their own.

    Demand counts positive quantities of known products with an order time. One row per
    (product, forecast day), products without orders included; ``forecast_units`` is a double.
    Without any order there is no row.
    """
    orders = (
        sales_orders.where(
            F.col("ordered_at").isNotNull() & (F.col("quantity") > 0) & F.col("product_id").isNotNull()
        )
        .join(products.select("product_id").distinct(), "product_id", "left_semi")
        .select("product_id", F.to_date("ordered_at").alias("day"), "quantity")
    )
    span = orders.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    last_day = F.lit(span["last"]).cast("date")
    past = max(1, min(weeks, ((span["last"] - span["first"]).days + 1) // 7)) if span["last"] else 1
    window = orders.where(F.col("day") > F.date_sub(last_day, past * 7))
    sold = window.groupBy("product_id").agg(F.sum("quantity").cast("double").alias("units"))
    total = window.select(F.count("*")).scalar()
    week = window.groupBy(F.dayofweek("day").alias("weekday")).agg((F.count("*") / total).alias("share"))
    known = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    days = F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("ahead")
    return (
        known.join(sold, "product_id", "left")
        .select("product_id", "units", days)
        .withColumn("forecast_date", F.date_add(last_day, F.col("ahead")))
        .where(F.col("forecast_date").isNotNull())
        .withColumn("weekday", F.dayofweek("forecast_date"))
        .join(F.broadcast(week), "weekday", "left")
        .select(
            "product_id",
            "forecast_date",
            F.coalesce(F.col("units") / past * F.col("share"), F.lit(0.0)).alias("forecast_units"),
        )
    )


def forecast_sql(horizon_days: int = 28, weeks: int = 52) -> str:
    """The forecast in plain SQL over tables named after themselves."""
    return f"""
WITH o AS (
  SELECT product_id, CAST(ordered_at AS DATE) AS day, quantity FROM sales_orders
  WHERE ordered_at IS NOT NULL AND quantity > 0 AND product_id IS NOT NULL
    AND product_id IN (SELECT product_id FROM products)),
last AS (SELECT MAX(day) AS d, GREATEST(1, LEAST({weeks}, (MAX(day) - MIN(day) + 1) // 7)) AS weeks FROM o),
w AS (SELECT o.* FROM o, last WHERE o.day > last.d - CAST(last.weeks * 7 AS INTEGER)),
sold AS (SELECT product_id, SUM(quantity) AS units FROM w GROUP BY 1),
share AS (SELECT dayofweek(day) AS wd, COUNT(*) / (SELECT COUNT(*) FROM w) AS share FROM w GROUP BY 1),
cal AS (SELECT CAST(last.d + CAST(i AS INTEGER) AS DATE) AS forecast_date, last.weeks,
               dayofweek(last.d + CAST(i AS INTEGER)) AS wd
        FROM last, range(1, {horizon_days + 1}) t(i) WHERE last.d IS NOT NULL)
SELECT a.product_id, cal.forecast_date, COALESCE(sold.units / cal.weeks * share.share, 0) AS forecast_units
FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL) a
JOIN cal ON TRUE
LEFT JOIN sold ON sold.product_id = a.product_id
LEFT JOIN share ON share.wd = cal.wd
"""


DEMAND_FORECAST_SQL = forecast_sql()

APPROX_TOP_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, COUNT(*) AS requests
           FROM (SELECT DISTINCT * FROM order_requests) WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, requests FROM c WHERE requests * 10000 >= (SELECT SUM(requests) FROM c) * 100
"""


# ---------------------------------------------------------------- reordering


def reorder_plan(
    sales_orders: DataFrame,
    products: DataFrame,
    lead_days: int = 7,
    weeks: int = 52,
) -> DataFrame:
    """Units to buy per product so stock covers the forecast demand of the next
    ``lead_days`` days (the forecast of :func:`daily_demand_forecast`).

    One row per product with a forecast and known stock that falls short:
    product_id, units (stock on hand, summed over rows of the product), demand
    (forecast units over the lead time, a double), reorder_units = the whole
    units needed to cover that demand, rounded up. Products with null stock are
    left out: their shortfall is unknown.
    """
    forecast = daily_demand_forecast(sales_orders, products, weeks=weeks, horizon_days=lead_days)
    demand = forecast.groupBy("product_id").agg(F.round(F.sum("forecast_units"), 6).alias("demand"))
    stock = (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("units").cast("long").alias("units"))
        .where(F.col("units").isNotNull())
    )
    need = F.ceil(F.col("demand") - F.col("units")).cast("long")
    return (
        demand.join(stock, "product_id")
        .select("product_id", "units", "demand", need.alias("reorder_units"))
        .where(F.col("reorder_units") > 0)
    )


REORDER_PLAN_SQL = f"""
WITH f AS ({forecast_sql(horizon_days=7)}),
d AS (SELECT product_id, ROUND(SUM(forecast_units), 6) AS demand FROM f GROUP BY product_id),
s AS (SELECT product_id, CAST(SUM(units) AS BIGINT) AS units FROM products
      WHERE product_id IS NOT NULL GROUP BY product_id HAVING SUM(units) IS NOT NULL)
SELECT * FROM (
  SELECT d.product_id, s.units, d.demand, CAST(CEIL(d.demand - s.units) AS BIGINT) AS reorder_units
  FROM d JOIN s ON d.product_id = s.product_id)
WHERE reorder_units > 0
"""
