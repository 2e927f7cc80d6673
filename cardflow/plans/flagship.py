"""Every transaction in the landing folder's statements, with merchant and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.merchants import enrich
from ..operators.statements import StatementExtraction
from ..schemas import LINEAGE_COLUMNS, TRANSACTION_COLUMNS
from ..session import ensure_utc
from ..sources.tables import Tables


def enriched_statement_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Decode, extract and type the statements, then join the merchant dimension.

    One narrow stage from the file scan to typed transactions, then a
    broadcast left join to the (size-checked) dimension.
    """
    ensure_utc(spark)
    t = Tables(spark, folder)
    tx = StatementExtraction(t.statement_files).transactions()
    return enrich(tx, t.merchant_dim, keep=TRANSACTION_COLUMNS + LINEAGE_COLUMNS)
