"""Declared schemas and column lists of the transaction data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 documented transaction columns, in export order.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("merchant_country", T.StringType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_latitude", T.DoubleType()),
    T.StructField("merchant_longitude", T.DoubleType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("fraud_type", T.StringType()),
])

TRANSACTION_COLUMNS = tuple(f.name for f in TRANSACTION_SCHEMA.fields)

# Columns read as numbers when raw CSV exports are parsed; the rest stay text.
CSV_NUMERIC_COLUMNS = ("merchant_latitude", "merchant_longitude", "amount", "is_fraud")

# Columns labelling needs; the narrative columns are optional.
REQUIRED_LABEL_COLUMNS = ("is_fraud", "fraud_type")

# Narrative lines: caption and source column, in print order.
NARRATIVE_FIELDS = (
    ("Transaction ID", "transaction_id"),
    ("Timestamp", "timestamp"),
    ("Customer ID", "customer_id"),
    ("Merchant Category", "merchant_category"),
    ("Transaction Type", "transaction_type"),
    ("Amount (USD)", "amount"),
    ("Merchant Country", "merchant_country"),
    ("Merchant City", "merchant_city"),
    ("Card ID", "card_id"),
    ("Device ID", "device_id"),
    ("IP Address", "ip_address"),
)

NARRATIVE_COLUMNS = tuple(column for _, column in NARRATIVE_FIELDS)

# Tokens pandas reads as missing by default (19 spellings, the empty string included).
DEFAULT_NA_VALUES = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
