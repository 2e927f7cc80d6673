"""Changes that a curator makes to the tables of a given warehouse."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ledger
from ..operators.history import change_history, start_history
from ..operators.merchants import (
    categorise_once, conflicting_mappings, merchant_additions_plan, unmapped_merchant_keys, with_current_keys,
)
from ..schemas import MERCHANT_COLUMNS
from .enriched import rebuild_enriched, register_enriched
from .ingest import ingest_new_statements
from .warehouse import Warehouse, materialize


def add_mappings(wh: Warehouse, additions: DataFrame) -> DataFrame:
    """Add proposed merchant mappings to the dimension; gives each row with the action taken.

    Rows already present are skipped.  If any row is refused, nothing is added.
    """
    plan = materialize(merchant_additions_plan(wh.read("merchant_dim"), additions))
    if plan.where(F.col("action").startswith("refused")).isEmpty():
        wh.append("merchant_dim", plan.where(F.col("action") == "inserted").drop("action"))
    return plan


def record_dimension(wh: Warehouse, dim: DataFrame, changed_at: dt.datetime | None = None) -> DataFrame:
    """Store in ``merchant_history`` since when each mapping of ``dim`` holds; returns that history.

    The first dimension recorded counts as having held always; ``changed_at`` says when it became a later one.
    """
    if changed_at is None:
        history = start_history(dim)
    else:
        history = change_history(wh.read("merchant_history"), dim, changed_at)
    wh.replace("merchant_history", materialize(history))
    return wh.read("merchant_history")


def recategorise_history(wh: Warehouse) -> DataFrame:
    """Store the current merchant keys in the transaction table and categorise every transaction exactly once.

    Dimension rows that contradict each other go to the table
    ``merchant_dim_review`` for a curator; the dimension itself stays as it is.
    """
    dim = wh.read("merchant_dim")
    wh.rewrite_batches("card_transactions", with_current_keys(wh.read("card_transactions")))
    wh.replace("merchant_dim_review", conflicting_mappings(dim))
    return categorise_once(wh.read("card_transactions"), dim)


def month_end_run(wh: Warehouse, files: DataFrame, additions: DataFrame) -> DataFrame:
    """Load new statements, add merchant mappings and rebuild the enriched table, which is returned.

    A refused batch of mappings changes nothing and does not stop the run.  Keys that
    are still unmapped go to the table ``unmapped_merchant_keys``.
    """
    ingest_new_statements(files, wh)
    add_mappings(wh, additions)
    transactions, dim = wh.read("card_transactions"), wh.read("merchant_dim")
    enriched = rebuild_enriched(transactions, dim, wh)
    wh.replace("unmapped_merchant_keys", unmapped_merchant_keys(transactions, dim))
    return enriched


SET_UP_TABLES = ("card_payments", "card_transactions", "card_installments", "statement_rejects", "ingest_ledger", "merchant_dim")


def set_up(wh: Warehouse, files: DataFrame, dim: DataFrame, database: str = "default") -> None:
    """Build the warehouse anew from the statement files and the merchant dimension, and name its tables.

    Facts, rejects and ledger of earlier loads are removed together.  Afterwards ``SET_UP_TABLES`` and
    ``enriched_transactions`` can be queried by name from every session that shares the catalog.
    """
    wh.reset()
    wh.replace("merchant_dim", materialize(dim.select(*MERCHANT_COLUMNS)))
    ingest_new_statements(files, wh)
    rebuild_enriched(wh.read("card_transactions"), wh.read("merchant_dim"), wh)
    wh.register_tables(SET_UP_TABLES, database)
    register_enriched(wh, database=database)


def table_totals(spark: SparkSession, names: tuple[str, ...], database: str = "default") -> DataFrame:
    """``table_name, rows, amount_total`` of named tables; the total is NULL for a table without amounts."""
    parts = []
    for name in names:
        table = spark.table(f"`{database}`.`{name}`")
        total = F.coalesce(F.sum("amount"), F.lit(0)) if "amount" in table.columns else F.lit(None)
        parts.append(table.agg(F.count(F.lit(1)).alias("rows"), total.cast("decimal(20,2)").alias("amount_total")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def compact_ledger(wh: Warehouse) -> DataFrame:
    """Replace the ledger with one row per path; gives the rows it now has."""
    compacted = materialize(ledger.compact_ledger(wh.read("ingest_ledger")))
    wh.replace("ingest_ledger", compacted.select("path", "batch_id"))
    return compacted
