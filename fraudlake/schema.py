"""Column names and types of the transaction record and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The transaction record in wire order (the order of the Avro schema and of the
# raw history file).  Bronze and Silver use the typed form.
TXN_COLUMNS = [
    "txn_id", "event_ts", "customer_id", "merchant_id", "terminal_id", "channel",
    "card_hash", "amount", "currency", "mcc", "card_present", "country", "lat",
    "lon", "device_id", "source_ip", "is_fraud",
]

AMOUNT_TYPE = T.DecimalType(12, 2)

TXN_SCHEMA = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("terminal_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("card_hash", T.StringType()),
    T.StructField("amount", AMOUNT_TYPE),
    T.StructField("currency", T.StringType()),
    T.StructField("mcc", T.IntegerType()),
    T.StructField("card_present", T.BooleanType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
])

# The raw history file: time as epoch milliseconds, amount as a float.
RAW_HISTORY_SCHEMA = T.StructType([
    T.StructField("event_time_ms", T.LongType()) if f.name == "event_ts"
    else T.StructField("amount", T.DoubleType()) if f.name == "amount"
    else f
    for f in TXN_SCHEMA.fields
])

BRONZE_SCHEMA = T.StructType([*TXN_SCHEMA.fields, T.StructField("event_date", T.DateType())])
BRONZE_COLUMNS = TXN_COLUMNS + ["event_date"]
SILVER_COLUMNS = BRONZE_COLUMNS

CHANNELS = ["POS", "ECOMMERCE", "APP_MOVIL"]
REMOTE_CHANNELS = ["ECOMMERCE", "APP_MOVIL"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SCORE_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("probability", T.DoubleType()),
])

CONFIRMATION_SCHEMA = T.StructType([
    T.StructField("notice_id", T.LongType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("confirmed_at", T.TimestampType()),
])

MERCHANT_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("mcc", T.IntegerType()),
    T.StructField("country", T.StringType()),
])

# Gold feature columns in model order.
FEATURE_COLUMNS = [
    "log_amount", "txn_count_5m", "amount_sum_60m", "amount_z", "geo_distance_km",
    "geo_speed_kmh", "merchant_fraud_rate", "new_device", "odd_hour",
]
