"""Declared schemas of the delivery inputs; files are always read with these."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()

SHIPMENTS_RAW = T.StructType(
    [
        T.StructField("awb_number", _S),
        T.StructField("order_number", _L),
        T.StructField("customer_id", _L),
        T.StructField("sku_code", _S),
        T.StructField("driver_id", _S),
        T.StructField("hub", _S),
        T.StructField("order_placed_date", _S),
        T.StructField("promised_delivery_date", _S),
        T.StructField("out_for_delivery_date", _S),
        T.StructField("delay", _I),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("order_number", _L),
        T.StructField("customer_id", _L),
        T.StructField("order_placed_date", T.DateType()),
        T.StructField("delay", _I),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", _L),
        T.StructField("zip_code", _S),
        T.StructField("hub_code", _S),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("sku_code", _S),
        T.StructField("product_type", _S),
        T.StructField("product_name", _S),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("volume", T.DecimalType(12, 4)),
    ]
)

DISTANCES = T.StructType(
    [
        T.StructField("hub_code", _S),
        T.StructField("zip_code", _S),
        T.StructField("distance_km", T.DecimalType(9, 4)),
    ]
)

FLEET = T.StructType(
    [
        T.StructField("driver_id", _S),
        T.StructField("vendor_id", _S),
        T.StructField("capacity", T.DecimalType(12, 4)),
        T.StructField("vehicle_type", _S),
        T.StructField("vehicle_number", _S),
        T.StructField("fuel_chip_code", _S),
        T.StructField("vehicle_model", _S),
    ]
)

RATE_CARD = T.StructType(
    [
        T.StructField("vendor_id", _S),
        T.StructField("weight_bucket", _S),
        T.StructField("distance_category", _S),
        T.StructField("lead_time", _I),
        T.StructField("price_per_delivery", T.DecimalType(12, 2)),
    ]
)

TRIAL_DELIVERIES = T.StructType(
    [
        T.StructField("order_number", _L),
        T.StructField("customer_id", _L),
        T.StructField("allocation", _S),
        T.StructField("hub", _S),
        T.StructField("vendor_id", _S),
        T.StructField("driver_id", _S),
        T.StructField("order_placed_date", T.DateType()),
        T.StructField("promised_delivery_date", T.DateType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("delivery_price", T.DecimalType(12, 2)),
    ]
)

SCHEMAS = {
    "shipments": SHIPMENTS_RAW,
    "order_headers": ORDER_HEADERS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "distances": DISTANCES,
    "fleet": FLEET,
    "rate_card": RATE_CARD,
    "trial_deliveries": TRIAL_DELIVERIES,
}
