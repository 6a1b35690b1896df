"""Late-line risk: a model of the probability that a line runs late, and the delay reduction report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("hub", "orig_vendor_id", "weight_bucket", "distance_category", "product_type", "order_month")
NUMERIC = ("promised_lead_time",)


def risk_features(split: DataFrame, products: DataFrame) -> DataFrame:
    """Features known when an order is placed; never the delay or later dates."""
    return split.join(products.select("sku_code", "product_type"), "sku_code", "left").select(
        "awb_number",
        F.col("is_late").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CATEGORICAL if c not in ("order_month", "product_type")],
        F.coalesce(F.col("product_type"), F.lit("?")).alias("product_type"),
        F.coalesce(F.month("order_placed_date").cast("string"), F.lit("?")).alias("order_month"),
        F.coalesce(F.col("promised_lead_time").cast("double"), F.lit(-1.0)).alias("promised_lead_time"),
    )


def is_held_out(key: str | Column = "awb_number") -> Column:
    """Held-out rows: lower-case hex MD5 of the key's text starts with 0, 1 or 2."""
    return F.substring(F.md5(key), 1, 1).isin("0", "1", "2")


def late_line_risk(features: DataFrame) -> DataFrame:
    """Train a logistic regression on the training rows, score the held-out rows.

    Categorical features are one-hot encoded (unseen levels kept), the promised
    lead time is also one-hot encoded as a category, so the model can learn
    non-linear lead-time effects. Training and scoring are distributed Spark ML.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    df = features.withColumn("lead_level", F.col("promised_lead_time").cast("string"))
    cats = list(CATEGORICAL) + ["lead_level"]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}__i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}__i" for c in cats], outputCols=[f"{c}__v" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}__v" for c in cats] + list(NUMERIC), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]
    train = df.where(~is_held_out())
    test = df.where(is_held_out())
    model = Pipeline(stages=stages).fit(train)
    return model.transform(test).select(
        "awb_number", vector_to_array("probability")[1].alias("late_probability")
    )


def vendor_lateness(split: DataFrame, least_lines: int) -> tuple[DataFrame, DataFrame]:
    """Mean delay days and on-time share of every vendor's lines: per lane with at least `least_lines` lines, and overall."""
    figures = [
        F.avg(F.greatest("delay", F.lit(0))).alias("days"),
        F.avg((F.col("delay") <= 0).cast("int")).alias("on_time"),
    ]
    known = split.where("orig_vendor_id IS NOT NULL").withColumnRenamed("orig_vendor_id", "new_vendor_id")
    lanes = known.groupBy("new_vendor_id", "weight_bucket", "distance_category").agg(F.count("*").alias("n"), *figures)
    return lanes.where(F.col("n") >= least_lines).drop("n"), known.groupBy("new_vendor_id").agg(*figures)


def delay_reduction(alloc: DataFrame, split: DataFrame, least_lines: int = 30) -> DataFrame:
    """Delay days that reallocation should remove, per delay status and overall.

    A late line that moves to another vendor is expected to be as late as that
    vendor's lines have been: on the same lane if there are `least_lines` of
    them, else on all lanes. A line that stays with its vendor, gets no offer,
    or moves to a vendor without history keeps its delay. A line with several
    equally good offers counts once, with their mean. The expected delay may
    exceed the old one; then the reduction is negative.
    """
    lanes, overall = vendor_lateness(split, least_lines)
    moved = F.col("new_vendor_id").isNotNull() & ~F.col("new_vendor_id").eqNullSafe(F.col("orig_vendor_id"))
    late = alloc.where(F.col("delay_status").isin(1, 2))
    seen = late.join(
        lanes.withColumnsRenamed({"days": "lane_days", "on_time": "lane_on_time"}),
        ["new_vendor_id", "weight_bucket", "distance_category"], "left",
    ).join(overall, "new_vendor_id", "left")
    per_line = seen.groupBy(F.col("delay_status").cast("string").alias("delay_status"), "awb_number").agg(
        F.max("delay").alias("delay_before"),
        F.avg(F.when(moved, F.coalesce("lane_days", "days", "delay")).otherwise(F.col("delay"))).alias("delay_after"),
        F.avg(F.when(moved, F.coalesce("lane_on_time", "on_time", F.lit(0.0))).otherwise(0.0)).alias("on_time_after"),
    )
    sums = per_line.rollup("delay_status").agg(
        F.count("*").alias("late_lines"),
        F.sum("delay_before").alias("delay_days_before"),
        F.round(F.sum("delay_after"), 2).alias("delay_days_after"),
        F.round(F.avg("delay_before"), 4).alias("avg_delay_before"),
        F.round(F.avg("delay_after"), 4).alias("avg_delay_after"),
        F.round(F.sum("on_time_after"), 2).alias("lines_on_time_after"),
    )
    return sums.select(
        F.coalesce("delay_status", F.lit("all")).alias("delay_status"),
        "late_lines",
        "delay_days_before",
        "delay_days_after",
        F.round(F.col("delay_days_before") - F.col("delay_days_after"), 2).alias("delay_days_reduced"),
        F.when(F.col("delay_days_before") > 0, F.round(1 - F.col("delay_days_after") / F.col("delay_days_before"), 6)).alias("reduction_share"),
        "avg_delay_before",
        "avg_delay_after",
        "lines_on_time_after",
    )
