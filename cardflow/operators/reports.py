"""Spending reports over the stored fact tables and the enriched transactions.

Every report is a grouped aggregation with map-side partial aggregation, so a
hot merchant key (a tenth of all rows) is combined before the shuffle.  Windows
are only used over already-aggregated, bounded partitions (months of a key,
keys of a month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from .joins import small_side

def _zero():
    return F.lit(0).cast("decimal(20,2)")


def _csum(c):
    """Sum of non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(c), _zero())


def monthly_spend_by_category(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(C.month_start("posted_at").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("amount_total"),
        F.sum("cashback").alias("cashback_total"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
    )


MONTHLY_SPEND_BY_CATEGORY_SQL = """
SELECT date_trunc('month', timezone('UTC', t.posted_at))::DATE AS month, d.category,
       count(*) AS transactions, sum(t.amount)::DECIMAL(20,2) AS amount_total,
       sum(t.cashback)::DECIMAL(20,2) AS cashback_total, count(*) FILTER (WHERE t.amount < 0) AS refunds
FROM card_transactions t LEFT JOIN merchant_dim d ON t.merchant_key = d.match_key
GROUP BY ALL
"""


def monthly_cashback_by_rate(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy(C.month_start("posted_at").alias("month"), "cashback_rate").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("cashback").alias("cashback_total"),
        F.sum("amount").alias("amount_total"),
    )


MONTHLY_CASHBACK_BY_RATE_SQL = """
SELECT date_trunc('month', timezone('UTC', posted_at))::DATE AS month, cashback_rate,
       count(*) AS transactions, sum(cashback)::DECIMAL(20,2) AS cashback_total,
       sum(amount)::DECIMAL(20,2) AS amount_total
FROM card_transactions GROUP BY ALL
"""


def top_merchants_by_month(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the highest net spend per month (a top-k report).

    Spark plans the ``row_number() <= k`` filter as a window group limit, so
    each partition keeps only its local top ``k`` per month before the shuffle.
    """
    t = transactions.where(F.col("posted_at").isNotNull() & F.col("merchant_key").isNotNull() & F.col("amount").isNotNull())
    per_key = t.groupBy(C.month_start("posted_at").alias("month"), "merchant_key").agg(
        F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("transactions")
    )
    w = Window.partitionBy("month").orderBy(F.col("spend").desc(), F.col("merchant_key").asc())
    ranked = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int"), "merchant_key", "spend", "transactions")


TOP_MERCHANTS_BY_MONTH_SQL = """
WITH k AS (
  SELECT date_trunc('month', timezone('UTC', posted_at))::DATE AS month, merchant_key,
         sum(amount)::DECIMAL(20,2) AS spend, count(*) AS transactions
  FROM card_transactions
  WHERE posted_at IS NOT NULL AND merchant_key IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY spend DESC, merchant_key ASC) AS rank FROM k)
SELECT month, rank::INTEGER AS rank, merchant_key, spend, transactions FROM r WHERE rank <= 10
"""


def _fact_rows(payments: DataFrame, transactions: DataFrame, installments: DataFrame) -> DataFrame:
    """The three fact tables as one narrow frame: kind, path, date, amount, cashback, batch."""
    def pick(df, kind, cashback):
        return df.select(
            F.lit(kind).alias("kind"), "path", "posted_at", "amount",
            (F.col("cashback") if cashback else F.lit(None).cast("decimal(10,2)")).alias("cashback"), "batch_id",
        )

    return pick(payments, "payment", False).unionByName(pick(transactions, "transaction", True)).unionByName(pick(installments, "installment", False))


def statement_reconciliation(payments: DataFrame, transactions: DataFrame, installments: DataFrame) -> DataFrame:
    rows = _fact_rows(payments, transactions, installments).where(F.col("path").isNotNull())
    kind = F.col("kind")
    agg = rows.groupBy("path").agg(
        F.count_if(kind == "payment").alias("payments"),
        F.count_if(kind == "transaction").alias("transactions"),
        F.count_if(kind == "installment").alias("installments"),
        _csum(F.when(kind == "payment", F.col("amount"))).alias("payment_total"),
        _csum(F.when(kind == "transaction", F.col("amount"))).alias("transaction_total"),
        _csum(F.col("cashback")).alias("cashback_total"),
        _csum(F.when(kind == "installment", F.col("amount"))).alias("installment_total"),
        F.count_distinct("batch_id").alias("batches"),
    )
    net = (F.col("transaction_total") + F.col("installment_total") - F.col("payment_total")).cast("decimal(22,2)")
    return agg.select(
        "path", "payments", "transactions", "installments", "payment_total", "transaction_total",
        "cashback_total", "installment_total", net.alias("net_change"), "batches",
    )


STATEMENT_RECONCILIATION_SQL = """
WITH f AS (
  SELECT 'payment' AS kind, path, amount, NULL::DECIMAL(10,2) AS cashback, batch_id FROM card_payments
  UNION ALL SELECT 'transaction', path, amount, cashback, batch_id FROM card_transactions
  UNION ALL SELECT 'installment', path, amount, NULL, batch_id FROM card_installments),
a AS (
  SELECT path,
    count(*) FILTER (WHERE kind = 'payment') AS payments,
    count(*) FILTER (WHERE kind = 'transaction') AS transactions,
    count(*) FILTER (WHERE kind = 'installment') AS installments,
    coalesce(sum(amount) FILTER (WHERE kind = 'payment'), 0)::DECIMAL(20,2) AS payment_total,
    coalesce(sum(amount) FILTER (WHERE kind = 'transaction'), 0)::DECIMAL(20,2) AS transaction_total,
    coalesce(sum(cashback), 0)::DECIMAL(20,2) AS cashback_total,
    coalesce(sum(amount) FILTER (WHERE kind = 'installment'), 0)::DECIMAL(20,2) AS installment_total,
    count(DISTINCT batch_id) AS batches
  FROM f WHERE path IS NOT NULL GROUP BY path)
SELECT path, payments, transactions, installments, payment_total, transaction_total, cashback_total,
       installment_total, (transaction_total + installment_total - payment_total)::DECIMAL(22,2) AS net_change, batches
FROM a
"""


def duplicate_transaction_groups(transactions: DataFrame) -> DataFrame:
    cols = [
        "posted_at", "description", "merchant_key", "cashback_rate", "cashback", "amount",
        "path", "page_no", "record_no", "batch_id",
    ]
    return transactions.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


DUPLICATE_TRANSACTION_GROUPS_SQL = """
SELECT posted_at, description, merchant_key, cashback_rate, cashback, amount, path, page_no, record_no, batch_id,
       count(*) AS copies
FROM card_transactions GROUP BY ALL HAVING count(*) > 1
"""


def batch_load_summary(ledger: DataFrame, payments: DataFrame, transactions: DataFrame, installments: DataFrame) -> DataFrame:
    """Per batch_id: ledger rows and paths, fact paths, fact rows and transaction spend."""
    led = ledger.select(F.lit("ledger").alias("kind"), "path", "batch_id", F.lit(None).cast("decimal(10,2)").alias("amount"))
    facts = _fact_rows(payments, transactions, installments).select("kind", "path", "batch_id", "amount")
    rows = led.unionByName(facts)
    kind = F.col("kind")
    return rows.groupBy("batch_id").agg(
        F.count_if(kind == "ledger").alias("ledger_rows"),
        F.count_distinct(F.when(kind == "ledger", F.col("path"))).alias("ledger_paths"),
        F.count_distinct(F.when(kind != "ledger", F.col("path"))).alias("fact_paths"),
        F.count_if(kind == "payment").alias("payments"),
        F.count_if(kind == "transaction").alias("transactions"),
        F.count_if(kind == "installment").alias("installments"),
        _csum(F.when(kind == "transaction", F.col("amount"))).alias("amount_total"),
    )


BATCH_LOAD_SUMMARY_SQL = """
WITH r AS (
  SELECT 'ledger' AS kind, path, batch_id, NULL::DECIMAL(10,2) AS amount FROM ingest_ledger
  UNION ALL SELECT 'payment', path, batch_id, amount FROM card_payments
  UNION ALL SELECT 'transaction', path, batch_id, amount FROM card_transactions
  UNION ALL SELECT 'installment', path, batch_id, amount FROM card_installments)
SELECT batch_id,
  count(*) FILTER (WHERE kind = 'ledger') AS ledger_rows,
  count(DISTINCT path) FILTER (WHERE kind = 'ledger') AS ledger_paths,
  count(DISTINCT path) FILTER (WHERE kind <> 'ledger') AS fact_paths,
  count(*) FILTER (WHERE kind = 'payment') AS payments,
  count(*) FILTER (WHERE kind = 'transaction') AS transactions,
  count(*) FILTER (WHERE kind = 'installment') AS installments,
  coalesce(sum(amount) FILTER (WHERE kind = 'transaction'), 0)::DECIMAL(20,2) AS amount_total
FROM r GROUP BY batch_id
"""


def _month_index(month_col):
    return F.year(month_col) * 12 + F.month(month_col)


def recurring_merchant_charges(transactions: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of consecutive months in which a key charged the same amount.

    Rows reduce to (key, amount, month) first; the gaps-and-islands window then
    sees at most one row per month of a (key, amount) pair.
    """
    t = transactions.where(
        F.col("merchant_key").isNotNull() & (F.col("merchant_key") != "") & F.col("posted_at").isNotNull() & (F.col("amount") > 0)
    )
    monthly = t.groupBy("merchant_key", "amount", C.month_start("posted_at").alias("month")).agg(F.count(F.lit(1)).alias("charges"))
    w = Window.partitionBy("merchant_key", "amount").orderBy("month")
    islands = monthly.withColumn("_island", _month_index(F.col("month")) - F.row_number().over(w))
    runs = islands.groupBy("merchant_key", "amount", "_island").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("charges").cast("long").alias("charges"),
    )
    return runs.where(F.col("months") >= min_months).drop("_island")


RECURRING_MERCHANT_CHARGES_SQL = """
WITH m AS (
  SELECT merchant_key, amount, date_trunc('month', timezone('UTC', posted_at))::DATE AS month, count(*) AS charges
  FROM card_transactions
  WHERE merchant_key IS NOT NULL AND merchant_key <> '' AND posted_at IS NOT NULL AND amount > 0
  GROUP BY ALL),
i AS (
  SELECT *, (year(month) * 12 + month(month)) - row_number() OVER (PARTITION BY merchant_key, amount ORDER BY month) AS island
  FROM m)
SELECT merchant_key, amount, min(month) AS first_month, max(month) AS last_month,
       count(*)::INTEGER AS months, sum(charges)::BIGINT AS charges
FROM i GROUP BY merchant_key, amount, island HAVING count(*) >= 3
"""


def installment_plan_summary(installments: DataFrame) -> DataFrame:
    return installments.groupBy("installment_id", "location").agg(
        F.count(F.lit(1)).alias("charges"),
        _csum("amount").alias("total"),
        F.count_distinct("amount").alias("distinct_amounts"),
        F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"),
        F.count_distinct("path").alias("statements"),
    )


INSTALLMENT_PLAN_SUMMARY_SQL = """
SELECT installment_id, location, count(*) AS charges, coalesce(sum(amount), 0)::DECIMAL(20,2) AS total,
       count(DISTINCT amount) AS distinct_amounts, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
       count(DISTINCT path) AS statements
FROM card_installments GROUP BY installment_id, location
"""


def refund_matching(transactions: DataFrame) -> DataFrame:
    """Each distinct refund with the latest purchase of the same amount and key on or before it.

    An as-of join as a window: refunds and distinct candidate purchases are
    unioned, partitioned by (key, absolute amount), ordered by date with
    purchases first on the same day, and each refund takes the last purchase
    date seen.
    """
    base = transactions.where(F.col("merchant_key").isNotNull() & F.col("posted_at").isNotNull() & F.col("amount").isNotNull())
    refunds = base.where(F.col("amount") < 0).groupBy("merchant_key", "posted_at", "amount").agg(F.count(F.lit(1)).alias("refunds"))
    purchases = base.where(F.col("amount") > 0).select("merchant_key", "posted_at", F.col("amount").alias("_abs")).distinct()
    events = refunds.select(
        "merchant_key", "posted_at", F.abs("amount").alias("_abs"), "amount", "refunds", F.lit(1).alias("_order"), F.lit(None).cast("timestamp").alias("_purchase")
    ).unionByName(
        purchases.select(
            "merchant_key", "posted_at", "_abs", F.lit(None).cast("decimal(10,2)").alias("amount"),
            F.lit(None).cast("long").alias("refunds"), F.lit(0).alias("_order"), F.col("posted_at").alias("_purchase"),
        )
    )
    w = Window.partitionBy("merchant_key", "_abs").orderBy("posted_at", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = events.withColumn("matched_purchase_at", F.last("_purchase", ignorenulls=True).over(w)).where(F.col("_order") == 1)
    days = F.floor((F.unix_micros("posted_at") - F.unix_micros("matched_purchase_at")) / F.lit(86_400_000_000)).cast("int")
    return matched.select("merchant_key", "posted_at", "amount", "refunds", "matched_purchase_at", days.alias("days_since_purchase"))


REFUND_MATCHING_SQL = """
WITH r AS (
  SELECT merchant_key, posted_at, amount, count(*) AS refunds FROM card_transactions
  WHERE amount < 0 AND merchant_key IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL),
m AS (
  SELECT r.*, (SELECT max(p.posted_at) FROM card_transactions p
               WHERE p.merchant_key = r.merchant_key AND p.amount = -r.amount AND p.posted_at <= r.posted_at) AS matched_purchase_at
  FROM r)
SELECT *, floor(epoch_us(posted_at) - epoch_us(matched_purchase_at)) // 86400000000 AS days_since_purchase FROM m
"""


def cashback_consistency_audit(transactions: DataFrame) -> DataFrame:
    """Rows whose cashback differs from |amount| x rate rounded half up, signed like amount."""
    t = transactions.where(F.col("amount").isNotNull() & F.col("cashback_rate").isNotNull() & F.col("cashback").isNotNull())
    magnitude = F.round(F.abs("amount") * F.col("cashback_rate"), 2)
    expected = F.when(F.col("amount") < 0, -magnitude).otherwise(magnitude).cast("decimal(10,2)")
    out = t.withColumn("expected_cashback", expected)
    out = out.withColumn("difference", (F.col("cashback") - F.col("expected_cashback")).cast("decimal(11,2)"))
    return out.where(F.col("difference") != 0)


CASHBACK_CONSISTENCY_AUDIT_SQL = """
WITH e AS (
  SELECT *, (CASE WHEN amount < 0 THEN -1 ELSE 1 END * round(abs(amount) * cashback_rate, 2))::DECIMAL(10,2) AS expected_cashback
  FROM card_transactions WHERE amount IS NOT NULL AND cashback_rate IS NOT NULL AND cashback IS NOT NULL)
SELECT *, (cashback - expected_cashback)::DECIMAL(11,2) AS difference FROM e WHERE cashback <> expected_cashback
"""


def daily_spend_running_total(transactions: DataFrame) -> DataFrame:
    """Per UTC day: rows, spend and the month-to-date running spend."""
    daily = transactions.where(F.col("posted_at").isNotNull()).groupBy(F.to_date("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), _csum("amount").alias("day_total")
    )
    w = Window.partitionBy(F.trunc("day", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("month_to_date", F.sum("day_total").over(w).cast("decimal(30,2)"))


DAILY_SPEND_RUNNING_TOTAL_SQL = """
WITH d AS (
  SELECT timezone('UTC', posted_at)::DATE AS day, count(*) AS transactions,
         coalesce(sum(amount), 0)::DECIMAL(20,2) AS day_total
  FROM card_transactions WHERE posted_at IS NOT NULL GROUP BY ALL)
SELECT *, (sum(day_total) OVER (PARTITION BY date_trunc('month', day) ORDER BY day
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(30,2) AS month_to_date
FROM d
"""


def category_month_over_month(monthly: DataFrame) -> DataFrame:
    """Each (month, category) spend against the same category one calendar month before.

    ``monthly`` is :func:`monthly_spend_by_category` output; the previous month
    is found by an equi-join on (category, month - 1), NULL-safe on category.
    """
    cur = monthly.where(F.col("month").isNotNull()).select("month", "category", "amount_total")
    prev = cur.select(
        F.add_months("month", 1).alias("_next"), F.col("category").alias("_cat"), F.col("amount_total").alias("prev_amount")
    )
    joined = cur.join(prev, (cur["month"] == prev["_next"]) & cur["category"].eqNullSafe(prev["_cat"]), "left")
    change = (F.col("amount_total") - F.col("prev_amount")).cast("decimal(21,2)")
    ratio = F.when((F.col("prev_amount") != 0) & change.isNotNull(), change.cast("double") / F.col("prev_amount").cast("double"))
    return joined.select("month", "category", "amount_total", "prev_amount", change.alias("change"), ratio.alias("change_ratio"))


def payments_vs_spend_by_month(payments: DataFrame, transactions: DataFrame, installments: DataFrame) -> DataFrame:
    rows = _fact_rows(payments, transactions, installments).where(F.col("posted_at").isNotNull())
    kind = F.col("kind")
    agg = rows.groupBy(C.month_start("posted_at").alias("month")).agg(
        _csum(F.when(kind == "payment", F.col("amount"))).alias("payments_total"),
        _csum(F.when(kind == "transaction", F.col("amount"))).alias("purchases_total"),
        _csum(F.col("cashback")).alias("cashback_total"),
        _csum(F.when(kind == "installment", F.col("amount"))).alias("installments_total"),
    )
    net = (F.col("purchases_total") + F.col("installments_total") - F.col("payments_total")).cast("decimal(22,2)")
    return agg.withColumn("net", net)


PAYMENTS_VS_SPEND_BY_MONTH_SQL = """
WITH f AS (
  SELECT 'payment' AS kind, posted_at, amount, NULL::DECIMAL(10,2) AS cashback FROM card_payments
  UNION ALL SELECT 'transaction', posted_at, amount, cashback FROM card_transactions
  UNION ALL SELECT 'installment', posted_at, amount, NULL FROM card_installments),
a AS (
  SELECT date_trunc('month', timezone('UTC', posted_at))::DATE AS month,
    coalesce(sum(amount) FILTER (WHERE kind = 'payment'), 0)::DECIMAL(20,2) AS payments_total,
    coalesce(sum(amount) FILTER (WHERE kind = 'transaction'), 0)::DECIMAL(20,2) AS purchases_total,
    coalesce(sum(cashback), 0)::DECIMAL(20,2) AS cashback_total,
    coalesce(sum(amount) FILTER (WHERE kind = 'installment'), 0)::DECIMAL(20,2) AS installments_total
  FROM f WHERE posted_at IS NOT NULL GROUP BY 1)
SELECT *, (purchases_total + installments_total - payments_total)::DECIMAL(22,2) AS net FROM a
"""


def category_merchant_share(enriched: DataFrame) -> DataFrame:
    """Each key's share of its category's yearly spend (category totals joined back)."""
    e = enriched.where(F.col("posted_at").isNotNull() & F.col("amount").isNotNull())
    per_key = e.groupBy(F.year("posted_at").alias("year"), "category", "merchant_key").agg(F.sum("amount").alias("spend"))
    totals = per_key.groupBy(F.col("year").alias("_y"), F.col("category").alias("_c")).agg(F.sum("spend").alias("_total"))
    joined = per_key.join(small_side(totals, computed=True), (F.col("year") == F.col("_y")) & F.col("category").eqNullSafe(F.col("_c")), "left")
    share = F.when(F.col("_total") != 0, F.col("spend").cast("double") / F.col("_total").cast("double"))
    return joined.select("year", "category", "merchant_key", "spend", share.alias("share"))


def large_purchase_outliers(transactions: DataFrame, factor: int = 10, min_purchases: int = 5) -> DataFrame:
    """Purchases above ``factor`` times the exact median purchase of their key.

    The median is computed in cents from (key, amount) counts, so a hot key is
    combined map-side and only its distinct amounts reach the final merge;
    comparing in integer cents keeps the ``>`` exact.
    """
    p = transactions.where(F.col("merchant_key").isNotNull() & (F.col("amount") > 0))
    cents = (F.col("amount") * 100).cast("long")
    counts = p.groupBy("merchant_key", cents.alias("_cents")).agg(F.count(F.lit(1)).alias("_n"))
    medians = counts.groupBy("merchant_key").agg(
        F.sum("_n").alias("_purchases"), F.percentile("_cents", F.lit(0.5), F.col("_n")).alias("_median_cents")
    ).where(F.col("_purchases") >= min_purchases)
    joined = p.join(small_side(medians.select("merchant_key", "_median_cents"), computed=True), "merchant_key")
    out = joined.where(cents.cast("double") > F.col("_median_cents") * factor)
    return out.select(
        "posted_at", "description", "merchant_key", "amount", "path", "page_no", "record_no",
        (F.col("_median_cents") / 100).alias("key_median"),
    )


LARGE_PURCHASE_OUTLIERS_SQL = """
WITH p AS (SELECT * FROM card_transactions WHERE merchant_key IS NOT NULL AND amount > 0),
m AS (SELECT merchant_key, median((amount * 100)::BIGINT) AS median_cents FROM p GROUP BY merchant_key HAVING count(*) >= 5)
SELECT p.posted_at, p.description, p.merchant_key, p.amount, p.path, p.page_no, p.record_no,
       m.median_cents / 100 AS key_median
FROM p JOIN m USING (merchant_key)
WHERE (p.amount * 100)::BIGINT > 10 * m.median_cents
"""


def installment_missing_months(installments: DataFrame) -> DataFrame:
    """Months strictly inside a plan's span with no recorded charge."""
    i = installments.where(F.col("posted_at").isNotNull() & F.col("installment_id").isNotNull() & (F.col("installment_id") != ""))
    months = i.select("installment_id", "location", C.month_start("posted_at").alias("month")).distinct()
    spans = months.groupBy("installment_id", "location").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    candidates = spans.select(
        "installment_id", "location", "_first", "_last",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("missing_month"),
    ).where((F.col("missing_month") > F.col("_first")) & (F.col("missing_month") < F.col("_last")))
    present = months.withColumnRenamed("month", "missing_month")
    cond = (
        candidates["installment_id"].eqNullSafe(present["installment_id"])
        & candidates["location"].eqNullSafe(present["location"])
        & (candidates["missing_month"] == present["missing_month"])
    )
    return candidates.join(present, cond, "left_anti").select("installment_id", "location", "missing_month")


def reject_summary_by_reason(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("path", "reason").agg(F.count(F.lit(1)).alias("rejects"), F.count_distinct("page_no").alias("pages"))


def payment_sources(payments: DataFrame) -> DataFrame:
    """Payments grouped by their description with digits removed and spaces squeezed."""
    source = F.trim(F.regexp_replace(F.regexp_replace("description", "[0-9]", ""), " +", " "))
    return payments.groupBy(source.alias("source")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("description").alias("distinct_descriptions"),
        _csum("amount").alias("amount_total"),
    )


PAYMENT_SOURCES_SQL = """
SELECT trim(regexp_replace(regexp_replace(description, '[0-9]', '', 'g'), ' +', ' ', 'g'), ' ') AS source,
       count(*) AS payments, count(DISTINCT description) AS distinct_descriptions,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS amount_total
FROM card_payments GROUP BY 1
"""


CATEGORY_MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT date_trunc('month', timezone('UTC', t.posted_at))::DATE AS month, d.category, sum(t.amount)::DECIMAL(20,2) AS amount_total
  FROM card_transactions t LEFT JOIN merchant_dim d ON t.merchant_key = d.match_key GROUP BY ALL),
c AS (SELECT * FROM m WHERE month IS NOT NULL)
SELECT c.month, c.category, c.amount_total, p.amount_total AS prev_amount,
       (c.amount_total - p.amount_total)::DECIMAL(21,2) AS change,
       CASE WHEN p.amount_total IS NULL OR p.amount_total = 0 OR c.amount_total IS NULL THEN NULL
            ELSE (c.amount_total - p.amount_total)::DOUBLE / p.amount_total::DOUBLE END AS change_ratio
FROM c LEFT JOIN c p ON p.category IS NOT DISTINCT FROM c.category AND p.month = (c.month - INTERVAL 1 MONTH)::DATE
"""


CATEGORY_MERCHANT_SHARE_SQL = """
WITH k AS (
  SELECT year(timezone('UTC', t.posted_at))::INTEGER AS year, d.category, t.merchant_key, sum(t.amount)::DECIMAL(20,2) AS spend
  FROM card_transactions t LEFT JOIN merchant_dim d ON t.merchant_key = d.match_key
  WHERE t.posted_at IS NOT NULL AND t.amount IS NOT NULL GROUP BY ALL),
s AS (SELECT year, category, sum(spend) AS total FROM k GROUP BY ALL)
SELECT k.year, k.category, k.merchant_key, k.spend,
       CASE WHEN s.total = 0 THEN NULL ELSE k.spend::DOUBLE / s.total::DOUBLE END AS share
FROM k JOIN s ON k.year = s.year AND k.category IS NOT DISTINCT FROM s.category
"""


INSTALLMENT_MISSING_MONTHS_SQL = """
WITH i AS (
  SELECT DISTINCT installment_id, location, date_trunc('month', timezone('UTC', posted_at))::DATE AS month
  FROM card_installments WHERE posted_at IS NOT NULL AND installment_id IS NOT NULL AND installment_id <> ''),
s AS (SELECT installment_id, location, min(month) AS f, max(month) AS l FROM i GROUP BY ALL)
SELECT s.installment_id, s.location, g.m::DATE AS missing_month
FROM s, generate_series(s.f, s.l, INTERVAL 1 MONTH) AS g(m)
WHERE g.m::DATE > s.f AND g.m::DATE < s.l
  AND NOT EXISTS (SELECT 1 FROM i WHERE i.installment_id = s.installment_id
                  AND i.location IS NOT DISTINCT FROM s.location AND i.month = g.m::DATE)
"""
