"""Runnable jobs: each takes a session and the folder holding the stored tables.

These are the entry points a scheduler calls.  Read-only reports only read the
folder.  Jobs that write (ingest, reprocessing, rebuilds, exports, curation)
work on a warehouse in a new folder under the session's checkpoint folder,
seeded from the tables they start from, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import clusters as CL
from ..operators import history as H
from ..operators import extract as X
from ..operators import ledger as L
from ..operators import merchants as M
from ..operators import models as MO
from ..operators import reports as R
from ..operators import sketches as K
from ..operators.allocation import payment_allocation as _allocation
from ..operators.layout_mining import layout_candidates as _layouts
from ..operators.page_breaks import records_across_pages as _across_pages
from ..operators.reissues import reissued_statements as _reissued
from ..operators.similar import similar_merchants as _similar
from ..operators.statements import StatementExtraction
from ..operators.store_names import learned_merchant_keys as _learned
from ..operators.validate import validate_statement_files as _validate
from ..session import ensure_utc, scratch_dir
from ..sources import statements as S
from ..sources.tables import Tables
from . import curation
from . import enriched as E
from . import ingest as I
from . import period_sketches as PS
from .warehouse import FACT_TABLES, Warehouse


def _tables(spark: SparkSession, folder: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, folder)


def _extraction(spark: SparkSession, folder: str) -> StatementExtraction:
    return StatementExtraction(_tables(spark, folder).statement_files)


def _enriched(t: Tables) -> DataFrame:
    return M.enrich(t.card_transactions, t.merchant_dim)


# Landing folder and extraction ------------------------------------------------

def list_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    return S.list_statement_files(_tables(spark, folder).statement_files)


def decode_statement_pages(spark: SparkSession, folder: str) -> DataFrame:
    return _extraction(spark, folder).pages


def extract_statement_records(spark: SparkSession, folder: str) -> DataFrame:
    return _extraction(spark, folder).records


def split_record_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _extraction(spark, folder).fields.drop("raw")


def page_remainders(spark: SparkSession, folder: str) -> DataFrame:
    return X.page_remainders(_extraction(spark, folder).scan)


def statement_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _extraction(spark, folder).payments()


def statement_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _extraction(spark, folder).transactions()


def statement_installments(spark: SparkSession, folder: str) -> DataFrame:
    return _extraction(spark, folder).installments()


def statement_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _extraction(spark, folder).rejects()


def validate_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    return _validate(_tables(spark, folder).statement_files)


def reject_summary_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return R.reject_summary_by_reason(_extraction(spark, folder).rejects())


# Ledger and folder ------------------------------------------------------------

def find_new_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return L.find_new_statement_files(t.statement_files, t.ingest_ledger)


def ledger_folder_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return L.ledger_folder_reconciliation(t.ingest_ledger, t.statement_files, t.card_payments, t.card_transactions, t.card_installments)


def late_arriving_files(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return L.late_arriving_files(t.statement_files, t.ingest_ledger)


def duplicate_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    return L.duplicate_statement_files(_tables(spark, folder).statement_files)


def compact_ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a warehouse ledger with one row per path; returns the compacted rows."""
    wh = Warehouse(spark, scratch_dir(spark, "compact-ledger"))
    wh.import_tables(_tables(spark, folder), ["ingest_ledger"])
    return curation.compact_ledger(wh)


# Ingest -------------------------------------------------------------------------

def ingest_new_statements(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "ingest"))
    wh.import_tables(t, ["ingest_ledger", *FACT_TABLES])
    return I.ingest_new_statements(t.statement_files, wh)


def reprocess_statement_batch(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "reprocess"))
    wh.import_tables(t, ["ingest_ledger", *FACT_TABLES])
    return I.reprocess_batch(t.statement_files, wh)


def roll_back_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Undo the newest load; returns what was removed per file."""
    t = _tables(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "roll-back"))
    wh.import_tables(t, ["ingest_ledger", *FACT_TABLES])
    return I.roll_back_batch(t.statement_files, wh)


def month_end_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load new statements, add mappings, rebuild the enriched table and list unmapped keys."""
    t = _tables(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "month-end"))
    wh.import_tables(t, ["ingest_ledger", *FACT_TABLES, "merchant_dim"])
    return curation.month_end_run(wh, t.statement_files, t.merchant_additions)


def set_up_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from the statements, name its tables and add them up by name in another session."""
    t = _tables(spark, folder)
    curation.set_up(Warehouse(spark, scratch_dir(spark, "set-up")), t.statement_files, t.merchant_dim)
    return curation.table_totals(spark.newSession(), (*curation.SET_UP_TABLES, "enriched_transactions"))


def reissued_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of statement files that share at least four fifths of their records."""
    return _reissued(_tables(spark, folder).statement_files, _extraction(spark, folder).records)


def records_across_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records that a page break hides from extraction, with their money."""
    return _across_pages(_extraction(spark, folder).remainders())


def layout_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Record layouts that extraction does not know, proposed from what it leaves of the pages."""
    return _layouts(_extraction(spark, folder).remainders())


# Merchant dimension -----------------------------------------------------------

def search_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return M.search_merchants(_tables(spark, folder).merchant_dim)


def unmapped_merchant_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return M.unmapped_merchant_keys(t.card_transactions, t.merchant_dim)


def add_merchant_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Decide every proposed mapping and append the batch only if none is refused."""
    t = _tables(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "merchants"))
    wh.import_tables(t, ["merchant_dim"])
    return curation.add_mappings(wh, t.merchant_additions)


def rebuild_enriched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "enriched"))
    return E.rebuild_enriched(t.card_transactions, t.merchant_dim, wh)


def recategorise_history(spark: SparkSession, folder: str) -> DataFrame:
    """Bring stored transactions to the current merchant keys and categorise each once."""
    t = _tables(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "recategorise"))
    wh.import_tables(t, ["card_transactions", "merchant_dim"])
    return curation.recategorise_history(wh)


def learned_merchant_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Store names for the descriptions that the merchant key rule leaves blank."""
    return _learned(_tables(spark, folder).card_transactions)


def similar_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """The three mapped merchants spelt most like each unmapped key."""
    t = _tables(spark, folder)
    return _similar(t.card_transactions, t.merchant_dim)


def enrich_as_of_date(spark: SparkSession, folder: str, change_date: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Transactions with the mapping that held on their date; the dimension changed at ``change_date``."""
    t = _tables(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "as-of-date"))
    curation.record_dimension(wh, t.merchant_dim_earlier)
    return H.enrich_as_of_date(t.card_transactions, curation.record_dimension(wh, t.merchant_dim, change_date))


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Which payment or refund settled which charge, oldest first, and what is left of both."""
    t = _tables(spark, folder)
    return _allocation(t.card_transactions, t.card_installments, t.card_payments, t.account_statements)


def write_enriched_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return E.write_enriched_by_month(_enriched(t), scratch_dir(spark, "enriched-by-month"))


def merchant_key_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return M.merchant_key_backfill(_tables(spark, folder).card_transactions)


def merchant_dim_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return M.merchant_dim_conflicts(_tables(spark, folder).merchant_dim)


def merchant_dim_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return M.merchant_dim_audit(t.merchant_dim, t.card_transactions)


def enrichment_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return M.enrichment_coverage_by_month(t.card_transactions, t.merchant_dim)


def unmapped_keys_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return M.unmapped_keys_by_spend(t.card_transactions, t.merchant_dim)


def description_variants_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return M.description_variants_per_key(_tables(spark, folder).card_transactions)


def merchant_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return M.merchant_first_last_seen(_tables(spark, folder).card_transactions)


# Reports ------------------------------------------------------------------------

def monthly_spend_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_spend_by_category(_enriched(_tables(spark, folder)))


def monthly_cashback_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_cashback_by_rate(_tables(spark, folder).card_transactions)


def top_merchants_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_merchants_by_month(_tables(spark, folder).card_transactions)


def statement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.statement_reconciliation(t.card_payments, t.card_transactions, t.card_installments)


def duplicate_transaction_groups(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_transaction_groups(_tables(spark, folder).card_transactions)


def batch_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.batch_load_summary(t.ingest_ledger, t.card_payments, t.card_transactions, t.card_installments)


def recurring_merchant_charges(spark: SparkSession, folder: str) -> DataFrame:
    return R.recurring_merchant_charges(_tables(spark, folder).card_transactions)


def installment_plan_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.installment_plan_summary(_tables(spark, folder).card_installments)


def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    return R.refund_matching(_tables(spark, folder).card_transactions)


def cashback_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.cashback_consistency_audit(_tables(spark, folder).card_transactions)


def daily_spend_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_spend_running_total(_tables(spark, folder).card_transactions)


def category_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_month_over_month(R.monthly_spend_by_category(_enriched(_tables(spark, folder))))


def payments_vs_spend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.payments_vs_spend_by_month(t.card_payments, t.card_transactions, t.card_installments)


def category_merchant_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_merchant_share(_enriched(_tables(spark, folder)))


def large_purchase_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return R.large_purchase_outliers(_tables(spark, folder).card_transactions)


def installment_missing_months(spark: SparkSession, folder: str) -> DataFrame:
    return R.installment_missing_months(_tables(spark, folder).card_installments)


def payment_sources(spark: SparkSession, folder: str) -> DataFrame:
    return R.payment_sources(_tables(spark, folder).card_payments)


# Sketches -----------------------------------------------------------------------

def approx_distinct_merchants_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_distinct_merchants_by_month(_tables(spark, folder).card_transactions)


def stored_period_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct merchants of every month, quarter and year, and of all time, from sketches stored per batch and day."""
    wh = Warehouse(spark, scratch_dir(spark, "period-sketches"))
    wh.import_tables(_tables(spark, folder), ["card_transactions"])
    PS.refresh_merchant_sketches(wh)
    sketches = PS.merchant_sketches(wh)
    return K.merchants_in_periods(sketches, K.calendar_periods(sketches))


def approx_amount_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_amount_quantiles_by_category(_enriched(_tables(spark, folder)))


def approx_top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_top_merchants(_tables(spark, folder).card_transactions)


# Variant clusters and models --------------------------------------------------

def merchant_key_clusters(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return CL.merchant_key_clusters(t.card_transactions, t.merchant_dim)


def cluster_category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return CL.cluster_category_suggestions(t.card_transactions, t.merchant_dim)


def merchant_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return MO.merchant_category_classifier(t.card_transactions, t.merchant_dim)


def monthly_spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return MO.monthly_spend_forecast(_enriched(_tables(spark, folder)))


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return MO.transaction_anomaly_scores(t.card_transactions, t.merchant_dim)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return MO.forecast_backtest(_enriched(_tables(spark, folder)))


def merchant_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return M.merchant_category_drift(t.card_transactions, t.merchant_dim_earlier, t.merchant_dim)


def statement_gaps_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return L.statement_gaps_by_account(_tables(spark, folder).account_statements)
