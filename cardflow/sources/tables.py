"""Read the stored tables of a folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "statement_files", "ingest_ledger", "card_transactions", "card_payments",
    "card_installments", "merchant_dim", "merchant_dim_earlier", "merchant_additions", "account_statements",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder`` as a DataFrame (columns pruned lazily by Catalyst)."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
