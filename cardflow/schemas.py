"""Schemas of the stored tables and of the intermediate frames, declared once."""

from pyspark.sql import types as T

LINEAGE_FIELDS = [
    T.StructField("path", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("record_no", T.IntegerType()),
]
BATCH_FIELD = T.StructField("batch_id", T.LongType())

STATEMENT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

INGEST_LEDGER = T.StructType([T.StructField("path", T.StringType()), BATCH_FIELD])

PAYMENT_COLUMNS = ["posted_at", "description", "amount"]
TRANSACTION_COLUMNS = ["posted_at", "description", "merchant_key", "cashback_rate", "cashback", "amount"]
INSTALLMENT_COLUMNS = ["posted_at", "location", "installment_id", "amount"]
MERCHANT_COLUMNS = ["match_key", "merchant_name", "category", "address", "phone"]
LINEAGE_COLUMNS = ["path", "page_no", "record_no"]

PAYMENTS = T.StructType([
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("description", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    *LINEAGE_FIELDS,
    BATCH_FIELD,
])

TRANSACTIONS = T.StructType([
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("description", T.StringType()),
    T.StructField("merchant_key", T.StringType()),
    T.StructField("cashback_rate", T.DecimalType(14, 6)),
    T.StructField("cashback", T.DecimalType(10, 2)),
    T.StructField("amount", T.DecimalType(10, 2)),
    *LINEAGE_FIELDS,
    BATCH_FIELD,
])

INSTALLMENTS = T.StructType([
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("location", T.StringType()),
    T.StructField("installment_id", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    *LINEAGE_FIELDS,
    BATCH_FIELD,
])

MERCHANTS = T.StructType([T.StructField(c, T.StringType()) for c in MERCHANT_COLUMNS])

# Merchant mappings with the time in which they held; NULL is an open end.
MERCHANT_HISTORY = T.StructType([*MERCHANTS.fields, T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())])

REJECTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
    BATCH_FIELD,
])

FILE_LOADS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("payments", T.IntegerType()),
    T.StructField("transactions", T.IntegerType()),
    T.StructField("installments", T.IntegerType()),
    T.StructField("rejects", T.IntegerType()),
    BATCH_FIELD,
])

# Sketches of the merchant keys of one day and batch; ``files`` tells which stored rows they were made from.
MERCHANT_SKETCHES = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("merchants", T.BinaryType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("files", T.LongType()),
    BATCH_FIELD,
])

TABLE_SCHEMAS = {
    "statement_files": STATEMENT_FILES,
    "ingest_ledger": INGEST_LEDGER,
    "card_payments": PAYMENTS,
    "card_transactions": TRANSACTIONS,
    "card_installments": INSTALLMENTS,
    "merchant_dim": MERCHANTS,
    "merchant_additions": MERCHANTS,
    "merchant_history": MERCHANT_HISTORY,
    "statement_rejects": REJECTS,
    "file_loads": FILE_LOADS,
    "merchant_sketches": MERCHANT_SKETCHES,
}

# The ten categories the merchant dimension is meant to use, as curated.
CATEGORIES = [
    "Dining Out", "Transportation", "Grocery", "Online Shopping", "Personal Care",
    "subscription", "Entertainment", "Rent", "Travel", "Other",
]
