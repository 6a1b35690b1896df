"""Looking up values for keys of which one holds most rows."""

from pyspark.sql import functions as F

from dropwise.functions import joins
from dropwise.functions.joins import look_up


def test_a_frequent_key_is_spread_over_tasks(spark, monkeypatch):
    """Customer 7 has 60 % of the rows; 8 is frequent, but unknown; some rows have no customer."""
    monkeypatch.setattr(joins, "FREQUENT_KEYS", 2)
    key = F.when(F.col("id") % 10 < 6, 7).when(F.col("id") % 10 == 6, 8).when(F.col("id") % 100 == 9, None).otherwise(F.col("id") % 97 + 10)
    rows = spark.range(20_000).select(F.col("id").alias("line"), key.cast("long").alias("customer_id"))
    table = spark.range(60).where("id <> 8").select(F.col("id").alias("customer_id"), F.when(F.col("id") % 5 > 0, F.concat(F.lit("z"), "id")).alias("zip_code"))
    expected = rows.join(table, "customer_id", "left").select("line", "customer_id", "zip_code")
    assert look_up(rows, table, "customer_id").exceptAll(expected).isEmpty() and look_up(rows, table, "customer_id").count() == 20_000
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        share = look_up(rows, table, "customer_id").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert share < 20_000 * 0.2
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_look_up_takes_empty_tables(spark):
    rows, table = spark.range(3).withColumnRenamed("id", "k"), spark.createDataFrame([], "k long, v string")
    assert [r["v"] for r in look_up(rows, table, "k").collect()] == [None] * 3
    assert look_up(rows.limit(0), table, "k").isEmpty()
