"""The out-for-delivery feed: typed current lines, quarantine and header loading.

The feed re-sends AWBs (corrections with a later ``recorded_at``) and repeats
rows. Every job reads *current lines*: one row per AWB, the latest version,
with the three day-first date texts parsed into dates.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwise.functions.dates import parse_day_first
from dropwise.functions.joins import null_safe_join

DATE_COLUMNS = ("order_placed_date", "promised_delivery_date", "out_for_delivery_date")
LINE_COLUMNS = (
    "awb_number",
    "order_number",
    "customer_id",
    "sku_code",
    "driver_id",
    "hub",
    "order_placed_date",
    "promised_delivery_date",
    "out_for_delivery_date",
    "delay",
    "recorded_at",
)


def parse_dates(feed: DataFrame) -> DataFrame:
    """Replace the three date texts by dates (bad or missing text becomes NULL)."""
    return feed.withColumns({c: parse_day_first(c) for c in DATE_COLUMNS})


def latest_versions(feed: DataFrame, ids: tuple[str, ...] = ("awb_number",)) -> DataFrame:
    """Keep the version with the greatest ``recorded_at`` of every AWB (or other ``ids``).

    A grouped ``max`` over a struct led by ``recorded_at`` sorts its rows. They are
    dealt out by ``ids`` first, so that they are sorted once, in even parts, and not
    also before the shuffle, where few rows repeat and whole input files would spill.
    Versions tied on ``recorded_at`` are exact repeats; the struct order makes the
    pick deterministic anyway.
    """
    rest = [c for c in feed.columns if c not in (*ids, "recorded_at")]
    latest = feed.repartition(*ids).groupBy(*ids).agg(F.max(F.struct("recorded_at", *rest)).alias("__v"))
    return latest.select(*ids, *[F.col(f"__v.{c}").alias(c) for c in rest], F.col("__v.recorded_at").alias("recorded_at"))


def current_lines(feed: DataFrame) -> DataFrame:
    """One typed current row per AWB, the input of every allocation and report."""
    return parse_dates(latest_versions(feed.select(*LINE_COLUMNS))).select(*LINE_COLUMNS)


def recorded_before(until: datetime) -> Column:
    return F.col("recorded_at") < F.lit(str(until)).cast("timestamp_ntz")


def _latest_and_earlier(feed: DataFrame, until: datetime, *ids: str) -> DataFrame:
    """Per ``ids``: the latest version of all (`after`) and of those recorded before ``until`` (`before`, may be NULL)."""
    version = F.struct("recorded_at", *[c for c in feed.columns if c not in (*ids, "recorded_at")])
    return feed.groupBy(*ids).agg(F.max(F.when(recorded_before(until), version)).alias("before"), F.max(version).alias("after"))


def lines_before_and_after(feed: DataFrame, until: datetime, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The current lines of two moments: of the ``feed`` before ``until``, and of the whole feed; dealt out by order.

    Orders whose lines are the same at both moments are there once, with `moment` 'both'. All lines of other orders are there
    for each moment, 'before' and 'after'. Whole rows are shuffled once, by order. That finds the latest version of an AWB
    if all its versions name one order; AWBs that moved between orders are looked up (``keep`` stores them). Dates are
    parsed; the feed's columns beyond LINE_COLUMNS stay.
    """
    order = F.col("order_number")
    orders = feed.select("awb_number", order).repartition("awb_number").groupBy("awb_number").agg(
        F.min(order).alias("least"), F.max(order).alias("most"), F.bool_or(order.isNull()).alias("none")
    )
    moved = keep(orders.where("least != most OR none").select("awb_number"), "moved")
    rows = parse_dates(feed)
    places = _latest_and_earlier(null_safe_join(rows, moved, ["awb_number"], "left_semi"), until, "awb_number").select(
        "awb_number", F.lit(True).alias("moved"), F.col("before.order_number").alias("order_before"), F.col("after.order_number").alias("order_after")
    )
    lines = _latest_and_earlier(rows.repartition("order_number"), until, "order_number", "awb_number")
    lines = null_safe_join(lines, keep(places, "places"), ["awb_number"], "left").withColumns(
        {m: F.when(F.col("moved").isNull() | order.eqNullSafe(F.col(f"order_{m}")), F.col(m)) for m in ("before", "after")}
    )
    changed = F.max(~F.col("before").eqNullSafe(F.col("after"))).over(Window.partitionBy("order_number"))

    def at(moment: str, version: str) -> Column:
        return F.struct(F.lit(moment).alias("moment"), F.col(version).alias("version"))

    moments = F.when(F.col("changed"), F.array(at("before", "before"), at("after", "after"))).otherwise(F.array(at("both", "after")))
    each = lines.withColumn("changed", changed).select("order_number", "awb_number", F.explode(moments).alias("line"))
    versions = {c: F.col(f"line.version.{c}") for c in feed.columns if c not in ("order_number", "awb_number")}
    return each.where("line.version IS NOT NULL").withColumns(versions).select(*feed.columns, "line.moment")


def quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows of kept versions that the allocation cannot use, with a reason.

    Every input row (repeats included) whose (awb_number, recorded_at) is the
    AWB's current version and that fails a rule gives one row; the first failing
    rule wins: bad_date, no_delay, no_sku, no_driver.
    """
    newest = feed.groupBy("awb_number").agg(F.max("recorded_at").alias("__latest"))
    kept = parse_dates(feed).join(newest, "awb_number").where(F.col("recorded_at") == F.col("__latest"))
    bad_date = F.lit(False)
    for c in DATE_COLUMNS:
        bad_date = bad_date | F.col(c).isNull()
    reason = (
        F.when(bad_date, "bad_date")
        .when(F.col("delay").isNull(), "no_delay")
        .when(F.col("sku_code").isNull(), "no_sku")
        .when(F.col("driver_id").isNull(), "no_driver")
    )
    return kept.select("awb_number", "recorded_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def clean_lines(current: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Current lines minus every quarantined AWB."""
    return current.join(quarantined.select("awb_number").distinct(), "awb_number", "left_anti")


def order_headers(headers: DataFrame) -> DataFrame:
    """One row per order; repeated header rows are copies and collapse to one."""
    return headers.dropDuplicates(["order_number"]).select("order_number", "customer_id", "order_placed_date", "delay")


# Reference SQL (DuckDB dialect over the raw tables registered as views) of the
# current lines; later reference queries build on this common table expression.
def _duck_day_first(c: str) -> str:
    y = f"CAST(split_part({c}, '/', 3) AS INT)"
    year = f"CASE WHEN length(split_part({c}, '/', 3)) = 4 THEN {y} WHEN {y} < 70 THEN 2000 + {y} ELSE 1900 + {y} END"
    iso = f"printf('%04d-%02d-%02d', {year}, CAST(split_part({c}, '/', 2) AS INT), CAST(split_part({c}, '/', 1) AS INT))"
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{2}}|[0-9]{{4}})') THEN try_cast({iso} AS DATE) END"


CURRENT_LINES_CTE = f"""current_lines AS (
  SELECT awb_number, order_number, customer_id, sku_code, driver_id, hub,
         {_duck_day_first('order_placed_date')} AS order_placed_date,
         {_duck_day_first('promised_delivery_date')} AS promised_delivery_date,
         {_duck_day_first('out_for_delivery_date')} AS out_for_delivery_date,
         delay, recorded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY awb_number ORDER BY recorded_at DESC) AS rn FROM shipments)
  WHERE rn = 1)"""

CURRENT_LINES_SQL = f"WITH {CURRENT_LINES_CTE} SELECT * FROM current_lines"

ORDER_HEADERS_SQL = "SELECT DISTINCT order_number, customer_id, order_placed_date, delay FROM order_headers"
