"""Cost, delay and capacity reports over the final allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.config import DEFAULTS, Settings
from dropwise.functions.joins import look_up
from dropwise.functions.numeric import mean_of_cents, mean_of_means, mean_parts, share_of
from dropwise.operators import drivers as drivers_sql
from dropwise.operators import rfm as rfm_sql


def _late(df: DataFrame) -> DataFrame:
    return df.where(F.col("delay_status").isin(1, 2))


def _in_priority_zips(lines: DataFrame, customers: DataFrame, priority: DataFrame, frequent: DataFrame | None) -> DataFrame:
    """Lines of customers in a priority zip; ``frequent`` names the customers with the most lines (see ``look_up``)."""
    zips = F.broadcast(priority.select("zip_code").where(F.col("zip_code").isNotNull()))
    cust = customers.select("customer_id", "zip_code").where(F.col("zip_code").isNotNull()).join(zips, "zip_code", "left_semi")
    return look_up(lines, cust, "customer_id", frequent).where(F.col("zip_code").isNotNull())


def priority_zip_shipments(final: DataFrame, customers: DataFrame, priority: DataFrame, frequent: DataFrame | None = None) -> DataFrame:
    """Allocated lines of customers living in a priority zip, with that zip."""
    return _in_priority_zips(final, customers, priority, frequent)


def order_costs(lines: DataFrame, products: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per late order: product value, opportunity cost and delivery cost before and after."""
    priced = _late(lines).join(products.select("sku_code", "price"), "sku_code", "left")
    per_order = priced.groupBy("order_number").agg(
        F.sum("price").cast("decimal(22,2)").alias("order_price"),
        F.sum("orig_order_delivery_price").alias("__orig_sum"),
        F.count("orig_order_delivery_price").alias("__orig_n"),
        F.max("new_order_delivery_price").alias("new_order_delivery_price"),
        F.max("zip_code").alias("zip_code"),
    )
    rate = F.lit(settings.opportunity_rate).cast("decimal(4,3)")
    return per_order.select(
        "order_number",
        "order_price",
        F.round(F.col("order_price") * rate, 2).cast("decimal(22,2)").alias("opportunity_cost"),
        F.when(F.col("__orig_n") > 0, F.col("__orig_sum").cast("double") / F.col("__orig_n")).alias("orig_order_delivery_price"),
        # exact mean kept alongside for the per-zip averages
        mean_parts("__orig_sum", "__orig_n").alias("__orig_exact"),
        "new_order_delivery_price",
        "zip_code",
    )


def _cost_averages(per_order: DataFrame, keys: list[str], count_expr) -> DataFrame:
    agg = per_order.groupBy(*keys).agg(
        count_expr.alias("order_count"),
        mean_of_means("__orig_exact").alias("__init"),
        F.sum("new_order_delivery_price").alias("__fin_sum"),
        F.count("new_order_delivery_price").alias("__fin_n"),
    )
    init = F.col("__init")
    fin = mean_of_cents("__fin_sum", "__fin_n")
    return agg.select(
        *keys,
        "order_count",
        init.alias("avg_initial_cost"),
        fin.alias("avg_final_cost"),
        (init - fin).cast("decimal(14,2)").alias("avg_savings"),
    )


def zip_cost_savings(costs: DataFrame) -> DataFrame:
    """Per priority zip: late orders, mean opportunity cost, mean cost before and after, saving."""
    agg = costs.groupBy("zip_code").agg(
        F.count_distinct("order_number").alias("order_count"),
        F.sum("opportunity_cost").alias("__opp_sum"),
        F.count("opportunity_cost").alias("__opp_n"),
        mean_of_means("__orig_exact").alias("__init"),
        F.sum("new_order_delivery_price").alias("__fin_sum"),
        F.count("new_order_delivery_price").alias("__fin_n"),
    )
    init = F.col("__init")
    fin = mean_of_cents("__fin_sum", "__fin_n")
    return agg.select(
        "zip_code",
        "order_count",
        mean_of_cents("__opp_sum", "__opp_n").alias("avg_opportunity_cost"),
        init.alias("avg_initial_cost"),
        fin.alias("avg_final_cost"),
        (init - fin).cast("decimal(14,2)").alias("avg_savings"),
    )


def net_cost_savings(per_zip: DataFrame) -> DataFrame:
    """One row: unweighted mean of the per-zip figures, each zip weighing equally."""
    cols = ["avg_opportunity_cost", "avg_initial_cost", "avg_final_cost", "avg_savings"]
    sums = per_zip.agg(*[F.sum(c).alias(f"__s_{c}") for c in cols], *[F.count(c).alias(f"__n_{c}") for c in cols])
    return sums.select(*[mean_of_cents(f"__s_{c}", f"__n_{c}").alias(c) for c in cols])


def _per_order_cost(final: DataFrame, keys: list[str]) -> DataFrame:
    return _late(final).groupBy("order_number", *keys).agg(
        F.sum("orig_order_delivery_price").alias("__s"),
        F.count("orig_order_delivery_price").alias("__n"),
        F.max("new_order_delivery_price").alias("new_order_delivery_price"),
    ).withColumn("__orig_exact", mean_parts("__s", "__n"))


def cost_per_order_summary(final: DataFrame) -> DataFrame:
    """Mean cost per late order before and after, per delay status, over all zips."""
    per = _per_order_cost(final, ["delay_status"])
    return _cost_averages(per, ["delay_status"], F.count(F.lit(1)))


def daily_cost_savings(final: DataFrame) -> DataFrame:
    """Mean cost per late order before and after, per order date, over all zips."""
    per = _late(final).groupBy("order_number").agg(
        F.sum("orig_order_delivery_price").alias("__s"),
        F.count("orig_order_delivery_price").alias("__n"),
        F.max("new_order_delivery_price").alias("new_order_delivery_price"),
        F.max("order_placed_date").alias("order_placed_date"),
    ).withColumn("__orig_exact", mean_parts("__s", "__n"))
    return _cost_averages(per, ["order_placed_date"], F.count(F.lit(1)))


def zip_delay_spend_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per priority zip with a late line: product value on late lines over value on all lines."""
    priced = lines.join(products.select("sku_code", "price"), "sku_code", "left")
    late = F.col("delay") > 0
    agg = priced.groupBy("zip_code").agg(
        F.sum(F.when(late, F.col("price"))).cast("decimal(22,2)").alias("delay_spending"),
        F.sum("price").cast("decimal(22,2)").alias("total_spending"),
        F.avg(F.when(late, F.col("delay"))).alias("avg_delay"),
        F.count(F.when(late, F.lit(1))).alias("__late_lines"),
    )
    share = share_of("delay_spending", "total_spending")
    return agg.where(F.col("__late_lines") > 0).select(
        "zip_code", "delay_spending", "total_spending", "avg_delay", share.alias("delay_spend_share")
    )


def zip_company_delay(company: DataFrame, customers: DataFrame, priority: DataFrame, frequent: DataFrame | None = None) -> DataFrame:
    """Mean delay of store-fault late lines per priority zip."""
    return _in_priority_zips(company.select("customer_id", "delay"), customers, priority, frequent).groupBy("zip_code").agg(F.avg("delay").alias("company_avg_delay"))


def zip_delay_report(share: DataFrame, company_delay: DataFrame) -> DataFrame:
    """Late spend share beside mean store-fault delay, per priority zip with a late line."""
    return share.select("zip_code", "delay_spend_share").join(company_delay, "zip_code", "left")


def late_order_lines(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines whose order header is late, with the header delay and the product type."""
    late_headers = headers.where(F.col("delay") > 0).select("order_number", F.col("delay").alias("order_delay"))
    return lines.select("order_number", "sku_code").join(late_headers, "order_number").join(
        products.select("sku_code", "product_type"), "sku_code"
    )


def top_delayed_skus(joined: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The k SKUs with the most lines in late orders (lines, not orders), ties by SKU."""
    counts = joined.groupBy("sku_code", "product_type").agg(F.count(F.lit(1)).alias("delayed_order_count"))
    return counts.orderBy(F.col("delayed_order_count").desc(), F.col("sku_code").asc()).limit(settings.top_skus)


def delay_by_product_type(joined: DataFrame) -> DataFrame:
    """Lines in late orders and their mean order delay per product type, largest count first."""
    return joined.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("delayed_orders"), F.avg("order_delay").alias("average_delay")
    )


def daily_driver_counts(final: DataFrame) -> DataFrame:
    """Drivers in the field per day before and after reallocation; NULL counts as one driver."""
    def distinct_with_null(c: str):
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))

    return final.groupBy("order_placed_date").agg(
        distinct_with_null("orig_driver_id").cast("long").alias("driver_count_orig"),
        distinct_with_null("new_driver_id").cast("long").alias("driver_count_new"),
    )


# Reference SQL (DuckDB) of the reports, written from the definitions above.
# Money means use the exact-cents rounding, halves away from zero.
def _cents_mean(total: str, n: str) -> str:
    s = f"CAST({total} * 100 AS HUGEINT)"
    return f"CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) / 100 AS DECIMAL(14,2))"


REPORT_CTES = f"""{drivers_sql.DRIVER_CTES},
{rfm_sql.RFM_ONLY_CTES},
prio_lines AS (SELECT f.*, c.zip_code FROM final f JOIN customers c ON f.customer_id = c.customer_id
               WHERE c.zip_code IN (SELECT zip_code FROM prio WHERE zip_code IS NOT NULL)),
costs AS (SELECT order_number, CAST(sum(p.price) AS DECIMAL(22,2)) AS order_price,
                 CAST(round(sum(p.price) * 0.05, 2) AS DECIMAL(22,2)) AS opportunity_cost,
                 avg(orig_order_delivery_price) AS orig_order_delivery_price,
                 max(new_order_delivery_price) AS new_order_delivery_price, max(zip_code) AS zip_code
          FROM prio_lines l LEFT JOIN products p ON l.sku_code = p.sku_code
          WHERE delay_status IN (1, 2) GROUP BY order_number),
zip_costs AS (SELECT zip_code, count(DISTINCT order_number) AS order_count,
                     {_cents_mean('sum(opportunity_cost)', 'count(opportunity_cost)')} AS avg_opportunity_cost,
                     CAST(round(avg(orig_order_delivery_price), 2) AS DECIMAL(14,2)) AS avg_initial_cost,
                     {_cents_mean('sum(new_order_delivery_price)', 'count(new_order_delivery_price)')} AS avg_final_cost
              FROM costs GROUP BY zip_code),
late_joined AS (SELECT l.order_number, l.sku_code, p.product_type, h.delay AS order_delay
                 FROM current_lines l JOIN (SELECT DISTINCT order_number, delay FROM order_headers WHERE delay > 0) h
                   ON l.order_number = h.order_number
                 JOIN products p ON l.sku_code = p.sku_code)"""

PRIORITY_ZIP_SHIPMENTS_SQL = f"WITH {REPORT_CTES} SELECT * FROM prio_lines"
ORDER_COSTS_SQL = f"WITH {REPORT_CTES} SELECT * FROM costs"
ZIP_COST_SAVINGS_SQL = (
    f"WITH {REPORT_CTES} SELECT *, CAST(avg_initial_cost - avg_final_cost AS DECIMAL(14,2)) AS avg_savings FROM zip_costs"
)
TOP_DELAYED_SKUS_SQL = (
    f"WITH {REPORT_CTES} SELECT sku_code, product_type, count(*) AS delayed_order_count FROM late_joined "
    "GROUP BY sku_code, product_type ORDER BY delayed_order_count DESC, sku_code LIMIT 100"
)
DELAY_BY_PRODUCT_TYPE_SQL = (
    f"WITH {REPORT_CTES} SELECT product_type, count(*) AS delayed_orders, avg(order_delay) AS average_delay "
    "FROM late_joined GROUP BY product_type"
)
ZIP_DELAY_SPEND_SHARE_SQL = f"""WITH {REPORT_CTES}
SELECT zip_code, delay_spending, total_spending, avg_delay,
       CASE WHEN total_spending <> 0 THEN CAST(round(delay_spending / total_spending, 2) AS DECIMAL(10,2)) END AS delay_spend_share
FROM (SELECT zip_code, CAST(sum(CASE WHEN delay > 0 THEN p.price END) AS DECIMAL(22,2)) AS delay_spending,
             CAST(sum(p.price) AS DECIMAL(22,2)) AS total_spending, avg(CASE WHEN delay > 0 THEN delay END) AS avg_delay,
             count(CASE WHEN delay > 0 THEN 1 END) AS n_late
      FROM prio_lines l LEFT JOIN products p ON l.sku_code = p.sku_code GROUP BY zip_code)
WHERE n_late > 0"""
ZIP_COMPANY_DELAY_SQL = f"""WITH {REPORT_CTES}
SELECT c.zip_code, avg(delay) AS company_avg_delay FROM comp l JOIN customers c ON l.customer_id = c.customer_id
WHERE c.zip_code IN (SELECT zip_code FROM prio WHERE zip_code IS NOT NULL) GROUP BY c.zip_code"""
COST_PER_ORDER_SUMMARY_SQL = f"""WITH {REPORT_CTES},
per AS (SELECT order_number, delay_status, avg(orig_order_delivery_price) AS i, max(new_order_delivery_price) AS f
        FROM final WHERE delay_status IN (1, 2) GROUP BY order_number, delay_status)
SELECT delay_status, count(*) AS order_count, CAST(round(avg(i), 2) AS DECIMAL(14,2)) AS avg_initial_cost,
       {_cents_mean('sum(f)', 'count(f)')} AS avg_final_cost,
       CAST(CAST(round(avg(i), 2) AS DECIMAL(14,2)) - {_cents_mean('sum(f)', 'count(f)')} AS DECIMAL(14,2)) AS avg_savings
FROM per GROUP BY delay_status"""
