"""Streaming jobs run against a folder of stored tables.

The landing folder here is the folder's ``statement_files`` Parquet drop and
the appended fact table is its ``card_transactions`` table.  Warehouse and
checkpoint go to a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.warehouse import Warehouse
from ..session import ensure_utc, scratch_dir
from ..sources.tables import Tables
from . import jobs as J
from . import refunds as RF


def drop_glob(folder: str, name: str) -> str:
    """A glob that matches the table's Parquet drop in ``folder`` and nothing else.

    The file source takes a folder or a glob; a glob lets one folder hold
    several tables while each stream reads only its own.
    """
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def _setup(spark: SparkSession, folder: str, name: str):
    ensure_utc(spark)
    root = scratch_dir(spark, name)
    return Tables(spark, folder), Warehouse(spark, f"{root}/warehouse"), f"{root}/checkpoint"


def ingest_statements_stream(spark: SparkSession, folder: str) -> DataFrame:
    t, wh, ckpt = _setup(spark, folder, "ingest-stream")
    wh.import_tables(t, ["ingest_ledger"])
    return J.ingest_statements_stream(spark, drop_glob(folder, "statement_files"), wh, ckpt)


def stream_enriched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t, wh, ckpt = _setup(spark, folder, "enriched-stream")
    return J.stream_enriched_transactions(spark, drop_glob(folder, "statement_files"), t.merchant_dim, wh, ckpt)


def stream_monthly_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    t, wh, ckpt = _setup(spark, folder, "category-stream")
    return J.stream_monthly_category_totals(spark, drop_glob(folder, "statement_files"), t.merchant_dim, wh, ckpt)


def stream_new_merchant_alerts(spark: SparkSession, folder: str) -> DataFrame:
    t, wh, ckpt = _setup(spark, folder, "alerts-stream")
    return J.stream_new_merchant_alerts(spark, drop_glob(folder, "statement_files"), t.merchant_dim, wh, ckpt)


def stream_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    t, wh, ckpt = _setup(spark, folder, "rejects-stream")
    return J.stream_rejects_by_reason(spark, drop_glob(folder, "statement_files"), wh, ckpt)


def stream_batch_totals(spark: SparkSession, folder: str) -> DataFrame:
    t, wh, ckpt = _setup(spark, folder, "batch-stream")
    return J.stream_batch_totals(spark, drop_glob(folder, "card_transactions"), wh, ckpt)


def stream_missed_charges(spark: SparkSession, folder: str) -> DataFrame:
    t, wh, ckpt = _setup(spark, folder, "missed-charges")
    return J.stream_missed_charges(spark, drop_glob(folder, "card_transactions"), t.account_statements, wh, ckpt)


def stream_refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    _, wh, ckpt = _setup(spark, folder, "refund-stream")
    return RF.stream_refund_matching(spark, drop_glob(folder, "card_transactions"), wh, ckpt)
