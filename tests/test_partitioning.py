"""Results do not depend on how Spark partitions the work."""

from collections import Counter

import pytest

from cardflow.plans import jobs

QUERIES = [
    jobs.statement_transactions, jobs.statement_rejects, jobs.validate_statement_files, jobs.top_merchants_by_month,
    jobs.unmapped_keys_by_spend, jobs.refund_matching, jobs.recurring_merchant_charges, jobs.large_purchase_outliers,
    jobs.merchant_key_clusters, jobs.daily_spend_running_total,
]


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("job", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_for_any_partitioning(spark, odd_dir, job):
    settings = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in settings}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        one = rows(job(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        many = rows(job(spark, odd_dir))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert one == many
