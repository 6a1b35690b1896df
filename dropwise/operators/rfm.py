"""Recency, frequency and monetary (RFM) scoring of customers and zip codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.config import DEFAULTS, Settings
from dropwise.functions.ranking import global_rank
from dropwise.functions.running import Keep
from dropwise.sources import feed as feed_sql

#: What a customer's monetary value is computed from.
BOUGHT = ("customer_id", "order_number", "sku_code")


def customer_orders(headers: DataFrame) -> DataFrame:
    """Per customer, the latest order date and the number of distinct orders: what recency and frequency rank."""
    return headers.groupBy("customer_id").agg(
        F.max("order_placed_date").alias("last_order_date"), F.count_distinct("order_number").alias("order_count")
    )


def recency(orders: DataFrame) -> DataFrame:
    """Latest order date per customer; the most recent ranks 1 (ties share, gaps follow)."""
    return global_rank(orders, "last_order_date", "recency_rank").select("customer_id", "last_order_date", "recency_rank")


def frequency(orders: DataFrame) -> DataFrame:
    """Distinct orders per customer; the most orders ranks 1."""
    return global_rank(orders, "order_count", "frequency_rank").select("customer_id", "order_count", "frequency_rank")


def monetary(lines: DataFrame, products: DataFrame, keep: Keep = lambda df, name: df) -> DataFrame:
    """Monetary value per customer, counting each distinct price once per order.

    total = sum over distinct prices p of p x (distinct orders with a line at p);
    two items of equal price in one order count once. Computed as distinct
    (customer, price, order) triples, which aggregate map-side before any shuffle.
    The ranking reads the totals more than once: ``keep`` should store them.
    """
    priced = lines.select(*BOUGHT).join(
        products.select("sku_code", "price"), "sku_code"
    )
    triples = priced.select("customer_id", "price", "order_number").distinct()
    totals = triples.groupBy("customer_id").agg(
        F.sum("price").cast("decimal(38,2)").alias("total_monetary_value")
    )
    return global_rank(keep(totals, "customer_spend"), "total_monetary_value", "monetary_rank").select(
        "customer_id", "total_monetary_value", "monetary_rank"
    )


def customer_ranks(customers: DataFrame, rec: DataFrame, freq: DataFrame, mon: DataFrame) -> DataFrame:
    """Every customer with all three ranks, or none when any ranking lacks it."""
    ranked = (
        rec.select("customer_id", "recency_rank")
        .join(freq.select("customer_id", "frequency_rank"), "customer_id")
        .join(mon.select("customer_id", "monetary_rank"), "customer_id")
    )
    return customers.select("customer_id", "zip_code", "hub_code").join(ranked, "customer_id", "left")


def score(ranks: DataFrame) -> DataFrame:
    """Exact product of the three ranks, a missing rank counting as 0 (lower is better)."""
    def d(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(10,0)")

    product = (d("recency_rank") * d("frequency_rank") * d("monetary_rank")).cast("decimal(38,0)")
    return ranks.withColumn("rfm_product", product)


def normalized(scored: DataFrame) -> DataFrame:
    """Product divided by the largest product (not min-max); NULL when the maximum is 0."""
    top = scored.agg(F.max("rfm_product").alias("__max"))
    metric = F.when(F.col("__max") != 0, F.col("rfm_product").cast("double") / F.col("__max").cast("double"))
    return scored.crossJoin(F.broadcast(top)).withColumn("rfm_metric", metric).drop("__max")


def zip_scores(norm: DataFrame) -> DataFrame:
    """Mean normalised score per zip code (exact text; NULL zip is its own row).

    The scores' exact products are summed and divided once, so the mean doesn't depend on the order in which rows arrive.
    """
    sums = norm.groupBy("zip_code").agg(
        F.sum("rfm_product").alias("__sum"), F.max("rfm_product").alias("__max"), F.count("rfm_product").alias("__n")
    )
    top = F.max("__max").over(Window.partitionBy()).cast("double")  # one row per zip code
    return sums.select("zip_code", F.when(top != 0, F.col("__sum").cast("double") / (top * F.col("__n"))).alias("avg_metric"))


def priority_zips(zips: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The k zips with the lowest mean score: the target set of every report."""
    return zips.orderBy(
        F.col("avg_metric").asc_nulls_first(), F.col("zip_code").asc_nulls_first()
    ).limit(settings.top_zips)


def highest_zips(zips: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The k zips with the highest mean score."""
    return zips.orderBy(
        F.col("avg_metric").desc_nulls_last(), F.col("zip_code").asc_nulls_first()
    ).limit(settings.top_zips)


def priority_customers(norm: DataFrame, priority: DataFrame) -> DataFrame:
    """Customers whose (non-NULL) zip is in the priority set, with ranks and score."""
    zips = priority.select("zip_code").where(F.col("zip_code").isNotNull())
    return norm.join(F.broadcast(zips), "zip_code", "left_semi").select(*norm.columns)


# Reference SQL (DuckDB) of the RFM chain, written from the definitions above.
RFM_ONLY_CTES = """heads AS (SELECT DISTINCT order_number, customer_id, order_placed_date FROM order_headers),
rec AS (SELECT customer_id, max(order_placed_date) AS last_order_date,
               CAST(rank() OVER (ORDER BY max(order_placed_date) DESC) AS INT) AS recency_rank
        FROM heads GROUP BY customer_id),
freq AS (SELECT customer_id, count(DISTINCT order_number) AS order_count,
                CAST(rank() OVER (ORDER BY count(DISTINCT order_number) DESC) AS INT) AS frequency_rank
         FROM heads GROUP BY customer_id),
mon_base AS (SELECT l.customer_id, p.price, count(DISTINCT l.order_number) AS n
             FROM current_lines l JOIN products p ON l.sku_code = p.sku_code GROUP BY l.customer_id, p.price),
mon AS (SELECT customer_id, CAST(sum(price * n) AS DECIMAL(38,2)) AS total_monetary_value,
               CAST(rank() OVER (ORDER BY sum(price * n) DESC NULLS LAST) AS INT) AS monetary_rank
        FROM mon_base GROUP BY customer_id),
ranks AS (SELECT c.customer_id, c.zip_code, c.hub_code, r.recency_rank, r.frequency_rank, r.monetary_rank
          FROM customers c LEFT JOIN (
            SELECT customer_id, recency_rank, frequency_rank, monetary_rank
            FROM rec JOIN freq USING (customer_id) JOIN mon USING (customer_id)) r USING (customer_id)),
scored AS (SELECT *, CAST(CAST(coalesce(recency_rank, 0) AS HUGEINT) * coalesce(frequency_rank, 0)
                          * coalesce(monetary_rank, 0) AS DECIMAL(38,0)) AS rfm_product FROM ranks),
norm AS (SELECT s.*, CASE WHEN m.mx <> 0 THEN CAST(s.rfm_product AS DOUBLE) / CAST(m.mx AS DOUBLE) END AS rfm_metric
         FROM scored s CROSS JOIN (SELECT max(rfm_product) AS mx FROM scored) m),
zips AS (SELECT zip_code, avg(rfm_metric) AS avg_metric FROM norm GROUP BY zip_code),
prio AS (SELECT * FROM zips ORDER BY avg_metric ASC NULLS FIRST, zip_code ASC NULLS FIRST LIMIT 100)"""
RFM_CTES = f"{feed_sql.CURRENT_LINES_CTE},\n{RFM_ONLY_CTES}"

RFM_RECENCY_SQL = f"WITH {RFM_CTES} SELECT * FROM rec"
RFM_FREQUENCY_SQL = f"WITH {RFM_CTES} SELECT * FROM freq"
RFM_MONETARY_SQL = f"WITH {RFM_CTES} SELECT * FROM mon"
RFM_CUSTOMER_RANKS_SQL = f"WITH {RFM_CTES} SELECT * FROM ranks"
RFM_SCORE_SQL = f"WITH {RFM_CTES} SELECT * FROM scored"
RFM_SCORE_NORMALIZED_SQL = f"WITH {RFM_CTES} SELECT * FROM norm"
ZIP_RFM_SQL = f"WITH {RFM_CTES} SELECT * FROM zips"
PRIORITY_ZIPS_SQL = f"WITH {RFM_CTES} SELECT * FROM prio"
ZIP_RFM_HIGHEST_SQL = (
    f"WITH {RFM_CTES} SELECT * FROM zips ORDER BY avg_metric DESC NULLS LAST, zip_code ASC NULLS FIRST LIMIT 100"
)
PRIORITY_ZIP_CUSTOMERS_SQL = (
    f"WITH {RFM_CTES} SELECT * FROM norm WHERE zip_code IN (SELECT zip_code FROM prio WHERE zip_code IS NOT NULL)"
)
