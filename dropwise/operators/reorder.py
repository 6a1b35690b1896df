"""How likely each customer is to order again soon, learned from recency, frequency and monetary value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.operators.risk import is_held_out

FEATURES = ["recency", "frequency", "monetary", "tenure"]


def reorder_features(headers: DataFrame, lines: DataFrame, products: DataFrame, cutoff: str = "2023-10-01", days: int = 30) -> DataFrame:
    """Per customer with an order before `cutoff`: features from those orders, and whether one follows within `days`.

    Amounts are on a log scale, as a bulk buyer orders thousands of times what others do.
    """
    start = F.lit(cutoff).cast("date")
    since = lambda day: F.log1p(F.datediff(start, day).cast("double"))
    orders = headers.where("customer_id IS NOT NULL").groupBy("customer_id", "order_number").agg(F.min("order_placed_date").alias("day"))
    before = F.col("day") < start
    after = F.col("day").between(start, F.date_add(start, days - 1))
    customers = orders.groupBy("customer_id").agg(
        since(F.max(F.when(before, F.col("day")))).alias("recency"),
        since(F.min(F.when(before, F.col("day")))).alias("tenure"),
        F.log1p(F.count_if(before).cast("double")).alias("frequency"),
        F.coalesce(F.max(after), F.lit(False)).cast("double").alias("label"),
    )
    spent = lines.where(F.col("order_placed_date") < start).join(products.select("sku_code", "price"), "sku_code").groupBy("customer_id").agg(F.sum("price").alias("spent"))
    monetary = F.log1p(F.greatest(F.coalesce(F.col("spent"), F.lit(0)), F.lit(0)).cast("double"))
    return customers.where("recency IS NOT NULL").join(spent, "customer_id", "left").withColumn("monetary", monetary).select("customer_id", *FEATURES, "label")


def reorder_probability(features: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training customers and score the held-out ones."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    held_out = is_held_out(F.col("customer_id").cast("string"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(maxIter=50, regParam=0.001)])
    scored = model.fit(features.where(~held_out)).transform(features.where(held_out))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("reorder_probability"))
