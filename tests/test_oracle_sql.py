"""Queries over stored tables against DuckDB SQL that states their result."""

import pytest

from cardflow.operators import allocation, history, ledger, merchants, reports, similar, sketches
from cardflow.plans import ingest, jobs
from cardflow.streaming import jobs as stream_jobs
from cardflow.streaming import refunds, runs

from .oracle import assert_same_rows, spark_rows, sql_rows

CASES = [
    ("find_new_statement_files", jobs.find_new_statement_files, ledger.FIND_NEW_STATEMENT_FILES_SQL, False),
    ("roll_back_batch", jobs.roll_back_batch, ingest.ROLL_BACK_BATCH_SQL, False),
    ("search_merchants", jobs.search_merchants, merchants.SEARCH_MERCHANTS_SQL, False),
    ("unmapped_merchant_keys", jobs.unmapped_merchant_keys, merchants.UNMAPPED_MERCHANT_KEYS_SQL, True),
    ("merchant_dim_conflicts", jobs.merchant_dim_conflicts, merchants.MERCHANT_DIM_CONFLICTS_SQL, False),
    ("enrichment_coverage_by_month", jobs.enrichment_coverage_by_month, merchants.ENRICHMENT_COVERAGE_BY_MONTH_SQL, False),
    ("unmapped_keys_by_spend", jobs.unmapped_keys_by_spend, merchants.UNMAPPED_KEYS_BY_SPEND_SQL, False),
    ("merchant_first_last_seen", jobs.merchant_first_last_seen, merchants.MERCHANT_FIRST_LAST_SEEN_SQL, False),
    ("monthly_spend_by_category", jobs.monthly_spend_by_category, reports.MONTHLY_SPEND_BY_CATEGORY_SQL, False),
    ("monthly_cashback_by_rate", jobs.monthly_cashback_by_rate, reports.MONTHLY_CASHBACK_BY_RATE_SQL, False),
    ("top_merchants_by_month", jobs.top_merchants_by_month, reports.TOP_MERCHANTS_BY_MONTH_SQL, False),
    ("statement_reconciliation", jobs.statement_reconciliation, reports.STATEMENT_RECONCILIATION_SQL, False),
    ("duplicate_transaction_groups", jobs.duplicate_transaction_groups, reports.DUPLICATE_TRANSACTION_GROUPS_SQL, False),
    ("batch_load_summary", jobs.batch_load_summary, reports.BATCH_LOAD_SUMMARY_SQL, False),
    ("recurring_merchant_charges", jobs.recurring_merchant_charges, reports.RECURRING_MERCHANT_CHARGES_SQL, False),
    ("installment_plan_summary", jobs.installment_plan_summary, reports.INSTALLMENT_PLAN_SUMMARY_SQL, False),
    ("refund_matching", jobs.refund_matching, reports.REFUND_MATCHING_SQL, False),
    ("cashback_consistency_audit", jobs.cashback_consistency_audit, reports.CASHBACK_CONSISTENCY_AUDIT_SQL, False),
    ("daily_spend_running_total", jobs.daily_spend_running_total, reports.DAILY_SPEND_RUNNING_TOTAL_SQL, False),
    ("payments_vs_spend_by_month", jobs.payments_vs_spend_by_month, reports.PAYMENTS_VS_SPEND_BY_MONTH_SQL, False),
    ("large_purchase_outliers", jobs.large_purchase_outliers, reports.LARGE_PURCHASE_OUTLIERS_SQL, False),
    ("payment_sources", jobs.payment_sources, reports.PAYMENT_SOURCES_SQL, False),
    ("approx_top_merchants", jobs.approx_top_merchants, sketches.APPROX_TOP_MERCHANTS_SQL, False),
    ("compact_ingest_ledger", jobs.compact_ingest_ledger, ledger.COMPACT_INGEST_LEDGER_SQL, False),
    ("rebuild_enriched_transactions", jobs.rebuild_enriched_transactions, merchants.ENRICHED_SQL, False),
    ("list_statement_files", jobs.list_statement_files, ledger.LIST_STATEMENT_FILES_SQL, False),
    ("late_arriving_files", jobs.late_arriving_files, ledger.LATE_ARRIVING_FILES_SQL, False),
    ("ledger_folder_reconciliation", jobs.ledger_folder_reconciliation, ledger.LEDGER_FOLDER_RECONCILIATION_SQL, False),
    ("duplicate_statement_files", jobs.duplicate_statement_files, ledger.DUPLICATE_STATEMENT_FILES_SQL, False),
    ("description_variants_per_key", jobs.description_variants_per_key, merchants.DESCRIPTION_VARIANTS_PER_KEY_SQL, False),
    ("merchant_dim_audit", jobs.merchant_dim_audit, merchants.MERCHANT_DIM_AUDIT_SQL, False),
    ("add_merchant_mappings", jobs.add_merchant_mappings, merchants.ADD_MERCHANT_MAPPINGS_SQL, False),
    ("category_month_over_month", jobs.category_month_over_month, reports.CATEGORY_MONTH_OVER_MONTH_SQL, False),
    ("category_merchant_share", jobs.category_merchant_share, reports.CATEGORY_MERCHANT_SHARE_SQL, False),
    ("installment_missing_months", jobs.installment_missing_months, reports.INSTALLMENT_MISSING_MONTHS_SQL, False),
    ("merchant_category_drift", jobs.merchant_category_drift, merchants.MERCHANT_CATEGORY_DRIFT_SQL, False),
    ("statement_gaps_by_account", jobs.statement_gaps_by_account, ledger.STATEMENT_GAPS_BY_ACCOUNT_SQL, False),
    ("enrich_as_of_date", jobs.enrich_as_of_date, history.ENRICH_AS_OF_DATE_SQL, False),
    ("payment_allocation", jobs.payment_allocation, allocation.PAYMENT_ALLOCATION_SQL, False),
    ("similar_merchants", jobs.similar_merchants, similar.SIMILAR_MERCHANTS_SQL, False),
    ("stream_missed_charges", runs.stream_missed_charges, stream_jobs.STREAM_MISSED_CHARGES_SQL, False),
    ("stream_refund_matching", runs.stream_refund_matching, refunds.STREAM_REFUND_MATCHING_SQL, False),
    ("stream_batch_totals", runs.stream_batch_totals, stream_jobs.STREAM_BATCH_TOTALS_SQL, False),
]


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(request, spark, folder_fixture, name, job, sql, ordered):
    folder = request.getfixturevalue(folder_fixture)
    df = job(spark, folder)
    got = spark_rows(df)
    expected = sql_rows(folder, sql, df.columns)
    assert_same_rows(got, expected, ordered=ordered)
