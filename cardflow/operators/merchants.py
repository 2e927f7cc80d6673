"""Merchant dimension curation and transaction enrichment.

The dimension is hand-curated and small, so it is joined through
:func:`small_side` (a proven row bound, otherwise a shuffle join).  Transaction
keys are reduced to distinct values before any comparison with the dimension.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..schemas import CATEGORIES, MERCHANT_COLUMNS, TRANSACTION_COLUMNS
from .joins import BROADCAST_ROW_LIMIT, fits_broadcast, small_side


def search_merchants(dim: DataFrame, pattern: str = "%Market%") -> DataFrame:
    """Dimension rows whose ``match_key`` matches a case-sensitive SQL LIKE pattern."""
    return dim.where(F.col("match_key").like(pattern)).select(*MERCHANT_COLUMNS)


SEARCH_MERCHANTS_SQL = """
SELECT match_key, merchant_name, category, address, phone
FROM merchant_dim WHERE match_key LIKE '%Market%'
"""


def unmapped_merchant_keys(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct keys for which ``key NOT IN (all match_key)`` holds, ascending.

    SQL three-valued logic is kept on purpose: a NULL dimension key empties the
    result, and a NULL transaction key survives only an empty dimension.
    Whether the dimension is empty or has a NULL key is settled first; what remains is an
    ordinary anti join, which needs no broadcast.
    """
    keys = transactions.select("merchant_key").distinct()
    rows = dim.agg(F.count(F.lit(1)).alias("all"), F.count("match_key").alias("known")).first()
    if rows["all"]:
        keys = keys.where(F.lit(rows["all"] == rows["known"]) & F.col("merchant_key").isNotNull())
        keys = keys.join(dim.select(F.col("match_key").alias("merchant_key")), "merchant_key", "left_anti")
    return keys.orderBy("merchant_key")


UNMAPPED_MERCHANT_KEYS_SQL = """
SELECT DISTINCT merchant_key FROM card_transactions
WHERE merchant_key NOT IN (SELECT match_key FROM merchant_dim)
ORDER BY merchant_key
"""


# Salt values per key when the dimension is too large to broadcast: a key
# holding a third of all transactions is spread over this many join tasks.
JOIN_SALTS = 16


def enrich(transactions: DataFrame, dim: DataFrame, keep: list[str] | None = None,
           max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left outer join of transactions to the dimension on the exact key.

    Unmatched rows get five NULLs; a key mapped twice yields two rows.
    ``keep`` chooses the transaction columns carried (default: the six
    business columns).  A dimension within ``max_broadcast_rows`` is
    broadcast.  A larger one is joined with salting: each transaction takes one
    of ``JOIN_SALTS`` salts from a hash of its own columns (deterministic, so a
    retried task routes rows the same way) and every dimension row is repeated
    once per salt, so a hot key is split over many tasks and each transaction
    still meets every dimension row of its key exactly once.
    """
    cols = keep or TRANSACTION_COLUMNS
    d = dim.select(*MERCHANT_COLUMNS)
    t = transactions.select(*cols)
    if fits_broadcast(d, max_broadcast_rows):
        d = F.broadcast(d)
        return t.join(d, t["merchant_key"] == d["match_key"], "left").select(*[t[c] for c in cols], *[d[c] for c in MERCHANT_COLUMNS])
    ts = t.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(JOIN_SALTS)))
    ds = d.withColumn("_dsalt", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALTS - 1)))).withColumn("_dsalt", F.col("_dsalt").cast("long"))
    cond = (ts["merchant_key"] == ds["match_key"]) & (ts["_salt"] == ds["_dsalt"])
    return ts.join(ds, cond, "left").select(*[ts[c] for c in cols], *[ds[c] for c in MERCHANT_COLUMNS])


ENRICHED_SQL = """
SELECT t.posted_at, t.description, t.merchant_key, t.cashback_rate, t.cashback, t.amount,
       d.match_key, d.merchant_name, d.category, d.address, d.phone
FROM card_transactions t LEFT JOIN merchant_dim d ON t.merchant_key = d.match_key
"""


def merchant_dim_conflicts(dim: DataFrame) -> DataFrame:
    """Keys mapped more than once, with their distinct rows and categories."""
    return (
        dim.groupBy("match_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*MERCHANT_COLUMNS)).alias("distinct_rows"),
            F.sort_array(F.collect_set("category")).alias("categories"),
        )
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("distinct_rows") > 1)
    )


MERCHANT_DIM_CONFLICTS_SQL = """
SELECT match_key, count(*) AS rows,
       count(DISTINCT (match_key, merchant_name, category, address, phone)) AS distinct_rows,
       coalesce(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))), []) AS categories,
       count(DISTINCT (match_key, merchant_name, category, address, phone)) > 1 AS conflicting
FROM merchant_dim GROUP BY match_key HAVING count(*) > 1
"""


def merchant_dim_audit(dim: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per distinct dimension row and data-quality issue that applies."""
    rows = dim.groupBy(*MERCHANT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    key = F.col("match_key")
    variants = (
        rows.where(key.isNotNull()).select("match_key").distinct()
        .groupBy(F.lower("match_key").alias("_lower")).agg(F.count(F.lit(1)).alias("_spellings"))
    )
    dim_keys = rows.where(key.isNotNull()).select("match_key").distinct()
    used = transactions.select(F.col("merchant_key").alias("match_key")).join(
        small_side(dim_keys), "match_key", "left_semi"
    ).distinct().withColumn("_used", F.lit(True))
    flagged = (
        rows.join(small_side(variants), F.lower(key) == F.col("_lower"), "left")
        .join(used, "match_key", "left")
    )
    issues = F.array(
        F.when(key.isNull(), F.lit("null_key")),
        F.when(key.rlike(r"^[ \t\u00A0]|[ \t\u00A0]\z"), F.lit("untrimmed_key")),
        F.when(F.col("_spellings") > 1, F.lit("case_variant")),
        F.when(F.col("category").isNull() | ~F.col("category").isin(CATEGORIES), F.lit("off_list_category")),
        F.when(F.col("copies") > 1, F.lit("repeated_row")),
        F.when(key.isNotNull() & F.col("_used").isNull(), F.lit("unused_key")),
    )
    return flagged.select(*MERCHANT_COLUMNS, F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"), "copies")


def merchant_key_backfill(transactions: DataFrame) -> DataFrame:
    """Stored keys that differ from the key the current rule derives (NULL-safe)."""
    pairs = transactions.groupBy("description", F.col("merchant_key").alias("stored_key")).agg(F.count(F.lit(1)).alias("rows"))
    derived = pairs.withColumn("derived_key", C.merchant_key("description"))
    return derived.where(~F.col("derived_key").eqNullSafe(F.col("stored_key"))).select("description", "stored_key", "derived_key", "rows")


def with_current_keys(transactions: DataFrame) -> DataFrame:
    """The transactions with the key that the current rule derives; the stored key stays where there is no description."""
    return transactions.withColumn("merchant_key", F.coalesce(C.merchant_key("description"), F.col("merchant_key")))


def _folded(key: str) -> Column:
    """A key without outer spaces and with ASCII letters in lower case."""
    return F.translate(F.trim(F.col(key)), ascii_uppercase, ascii_lowercase)


def agreed_mappings(dim: DataFrame) -> DataFrame:
    """One row per key, whatever its case and outer spaces: ``folded_key, merchant_name, category, mapping``.

    A name or category on which the key's rows differ is NULL, and ``mapping`` is then ``conflict``, else ``mapped``.
    """
    least = {c: F.min(F.struct(c)) for c in ("merchant_name", "category")}
    same = {c: least[c].eqNullSafe(F.max(F.struct(c))) for c in least}
    return dim.where(F.col("match_key").isNotNull()).groupBy(_folded("match_key").alias("folded_key")).agg(
        *(F.when(same[c], least[c][c]).alias(c) for c in least),
        F.when(same["merchant_name"] & same["category"], "mapped").otherwise("conflict").alias("mapping"),
    )


def categorise_once(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """Every transaction once, with the name and category on which all dimension rows of its key agree."""
    mappings = small_side(agreed_mappings(dim), computed=True)
    return (
        transactions.withColumn("folded_key", _folded("merchant_key")).join(mappings, "folded_key", "left")
        .select(*transactions.columns, "merchant_name", "category", F.coalesce("mapping", F.lit("unmapped")).alias("mapping"))
    )


def conflicting_mappings(dim: DataFrame) -> DataFrame:
    """The dimension rows of keys whose rows differ in name or category."""
    conflicts = agreed_mappings(dim).where("mapping = 'conflict'").select("folded_key")
    return dim.withColumn("folded_key", _folded("match_key")).join(conflicts, "folded_key", "left_semi").select(*MERCHANT_COLUMNS)


def enrichment_coverage_by_month(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """Per month: rows, NULL and blank keys, mapped and unmapped rows and spend."""
    dim_keys = small_side(dim.where(F.col("match_key").isNotNull()).select(F.col("match_key").alias("merchant_key")).distinct().withColumn("_mapped", F.lit(True)))
    t = transactions.select("posted_at", "merchant_key", "amount").join(dim_keys, "merchant_key", "left")
    mapped = F.col("_mapped").isNotNull()
    zero = F.lit(0).cast("decimal(20,2)")
    return t.groupBy(C.month_start("posted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("merchant_key").isNull()).alias("null_key"),
        F.count_if(F.col("merchant_key") == "").alias("blank_key"),
        F.count_if(mapped).alias("mapped"),
        F.count_if(F.col("merchant_key").isNotNull() & ~mapped).alias("unmapped"),
        F.coalesce(F.sum("amount"), zero).alias("amount_total"),
        F.coalesce(F.sum(F.when(mapped, F.col("amount"))), zero).alias("mapped_amount"),
    )


ENRICHMENT_COVERAGE_BY_MONTH_SQL = """
WITH keys AS (SELECT DISTINCT match_key FROM merchant_dim WHERE match_key IS NOT NULL),
t AS (
  SELECT date_trunc('month', timezone('UTC', posted_at))::DATE AS month, merchant_key, amount,
         merchant_key IN (SELECT match_key FROM keys) AS mapped
  FROM card_transactions)
SELECT month, count(*) AS transactions,
       count(*) FILTER (WHERE merchant_key IS NULL) AS null_key,
       count(*) FILTER (WHERE merchant_key = '') AS blank_key,
       count(*) FILTER (WHERE mapped) AS mapped,
       count(*) FILTER (WHERE merchant_key IS NOT NULL AND NOT mapped) AS unmapped,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS amount_total,
       coalesce(sum(amount) FILTER (WHERE mapped), 0)::DECIMAL(20,2) AS mapped_amount
FROM t GROUP BY month
"""


def unmapped_keys_by_spend(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """Keys missing from the dimension, ranked by the spend they carry."""
    from .joins import global_row_number

    dim_keys = small_side(dim.where(F.col("match_key").isNotNull()).select(F.col("match_key").alias("merchant_key")).distinct())
    t = transactions.where(F.col("merchant_key").isNotNull()).join(dim_keys, "merchant_key", "left_anti")
    per_key = t.groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(20,2)")).alias("amount_total"),
        F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"),
        F.min("description").alias("example_description"),
    )
    return global_row_number(per_key, [F.col("amount_total").desc(), F.col("merchant_key").asc()], "rank")


UNMAPPED_KEYS_BY_SPEND_SQL = """
WITH t AS (
  SELECT * FROM card_transactions
  WHERE merchant_key IS NOT NULL
    AND merchant_key NOT IN (SELECT match_key FROM merchant_dim WHERE match_key IS NOT NULL)),
k AS (
  SELECT merchant_key, count(*) AS transactions, coalesce(sum(amount), 0)::DECIMAL(20,2) AS amount_total,
         min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
         min(description) AS example_description
  FROM t GROUP BY merchant_key)
SELECT *, row_number() OVER (ORDER BY amount_total DESC, merchant_key ASC)::INTEGER AS rank FROM k
"""


def description_variants_per_key(transactions: DataFrame) -> DataFrame:
    """Distinct descriptions per key, deduplicated before they are gathered."""
    t = transactions.where(F.col("merchant_key").isNotNull())
    counts = t.groupBy("merchant_key").agg(F.count(F.lit(1)).alias("transactions"))
    distinct_pairs = t.where(F.col("description").isNotNull()).select("merchant_key", "description").distinct()
    variants = distinct_pairs.groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("distinct_descriptions"),
        F.sort_array(F.collect_list("description")).alias("descriptions"),
    )
    return counts.join(variants, "merchant_key", "left").select(
        "merchant_key", "transactions",
        F.coalesce("distinct_descriptions", F.lit(0)).alias("distinct_descriptions"),
        F.coalesce("descriptions", F.array().cast("array<string>")).alias("descriptions"),
    )


def merchant_first_last_seen(transactions: DataFrame) -> DataFrame:
    """First and last date, active months and row count per key."""
    return transactions.where(F.col("merchant_key").isNotNull()).groupBy("merchant_key").agg(
        F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"),
        F.count_distinct(C.month_start("posted_at")).alias("active_months"),
        F.count(F.lit(1)).alias("transactions"),
    )


MERCHANT_FIRST_LAST_SEEN_SQL = """
SELECT merchant_key, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
       count(DISTINCT date_trunc('month', timezone('UTC', posted_at))::DATE) AS active_months,
       count(*) AS transactions
FROM card_transactions WHERE merchant_key IS NOT NULL GROUP BY merchant_key
"""


def merchant_additions_plan(dim: DataFrame, additions: DataFrame) -> DataFrame:
    """The action for every distinct proposed row, by precedence.

    'refused_null_key', 'skipped_identical', 'refused_conflict' (its key is in
    the dimension only with other values, or another distinct addition shares
    the key), else 'inserted'.
    """
    adds = additions.select(*MERCHANT_COLUMNS).distinct()
    existing = small_side(dim.select(*MERCHANT_COLUMNS).distinct().withColumn("_identical", F.lit(True)))
    cond = reduce(lambda a, b: a & b, [adds[c].eqNullSafe(existing[c]) for c in MERCHANT_COLUMNS])
    flagged = adds.join(existing, cond, "left").select(*[adds[c] for c in MERCHANT_COLUMNS], "_identical")
    dim_keys = small_side(dim.where(F.col("match_key").isNotNull()).select("match_key").distinct().withColumn("_key_in_dim", F.lit(True)))
    add_keys = adds.where(F.col("match_key").isNotNull()).groupBy("match_key").agg(F.count(F.lit(1)).alias("_same_key"))
    flagged = flagged.join(dim_keys, "match_key", "left").join(add_keys, "match_key", "left")
    action = (
        F.when(F.col("match_key").isNull(), F.lit("refused_null_key"))
        .when(F.col("_identical").isNotNull(), F.lit("skipped_identical"))
        .when(F.col("_key_in_dim").isNotNull() | (F.col("_same_key") > 1), F.lit("refused_conflict"))
        .otherwise(F.lit("inserted"))
    )
    return flagged.select(*MERCHANT_COLUMNS, action.alias("action"))


DESCRIPTION_VARIANTS_PER_KEY_SQL = """
SELECT merchant_key, count(*) AS transactions, count(DISTINCT description) AS distinct_descriptions,
       coalesce(list_sort(list(DISTINCT description) FILTER (WHERE description IS NOT NULL)), []) AS descriptions
FROM card_transactions WHERE merchant_key IS NOT NULL GROUP BY merchant_key
"""


MERCHANT_DIM_AUDIT_SQL = """
WITH r AS (SELECT match_key, merchant_name, category, address, phone, count(*) AS copies FROM merchant_dim GROUP BY ALL),
k AS (SELECT DISTINCT match_key FROM merchant_dim WHERE match_key IS NOT NULL),
v AS (SELECT lower(match_key) AS lk FROM k GROUP BY 1 HAVING count(*) > 1),
used AS (SELECT DISTINCT merchant_key FROM card_transactions WHERE merchant_key IS NOT NULL)
SELECT *, 'null_key' AS issue FROM r WHERE match_key IS NULL
UNION ALL SELECT *, 'untrimmed_key' FROM r
  WHERE regexp_matches(match_key, '^[ \\t' || chr(160) || ']') OR regexp_matches(match_key, '[ \\t' || chr(160) || ']$')
UNION ALL SELECT *, 'case_variant' FROM r WHERE lower(match_key) IN (SELECT lk FROM v)
UNION ALL SELECT *, 'off_list_category' FROM r
  WHERE category IS NULL OR category NOT IN ('Dining Out', 'Transportation', 'Grocery', 'Online Shopping', 'Personal Care',
                                             'subscription', 'Entertainment', 'Rent', 'Travel', 'Other')
UNION ALL SELECT *, 'repeated_row' FROM r WHERE copies > 1
UNION ALL SELECT *, 'unused_key' FROM r WHERE match_key IS NOT NULL AND match_key NOT IN (SELECT merchant_key FROM used)
"""


ADD_MERCHANT_MAPPINGS_SQL = """
WITH a AS (SELECT DISTINCT match_key, merchant_name, category, address, phone FROM merchant_additions)
SELECT a.*,
  CASE
    WHEN a.match_key IS NULL THEN 'refused_null_key'
    WHEN EXISTS (SELECT 1 FROM merchant_dim d
                 WHERE d.match_key IS NOT DISTINCT FROM a.match_key AND d.merchant_name IS NOT DISTINCT FROM a.merchant_name
                   AND d.category IS NOT DISTINCT FROM a.category AND d.address IS NOT DISTINCT FROM a.address
                   AND d.phone IS NOT DISTINCT FROM a.phone) THEN 'skipped_identical'
    WHEN a.match_key IN (SELECT match_key FROM merchant_dim WHERE match_key IS NOT NULL)
      OR (SELECT count(*) FROM a a2 WHERE a2.match_key = a.match_key) > 1 THEN 'refused_conflict'
    ELSE 'inserted'
  END AS action
FROM a
"""


def merchant_category_drift(transactions: DataFrame, earlier: DataFrame, dim: DataFrame) -> DataFrame:
    """Keys whose set of categories differs between two dimension snapshots, with the spend that moved.

    One row per drifted key and category in either snapshot.  Transactions are summed per key
    before any join, so a hot key meets the dimension as one row.  A mapping that is
    repeated counts its key's spend each time, as enriched rows do.
    """
    spent = transactions.where(F.col("merchant_key").isNotNull()).groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")
    )

    def categories(snapshot: DataFrame, name: str) -> DataFrame:
        mapped = snapshot.groupBy(F.col("match_key").alias("merchant_key"), "category").agg(F.count(F.lit(1)).alias("times"))
        enriched = spent.join(mapped, "merchant_key", "left")
        return enriched.select("merchant_key", "category", "transactions", (F.col("amount") * F.coalesce("times", F.lit(1))).alias("amount"), F.lit(name).alias("side"))

    both = categories(earlier, "before").unionByName(categories(dim, "after"))
    side = lambda name: F.coalesce(F.sum(F.when(F.col("side") == name, F.col("amount"))), F.lit(0)).cast("decimal(20,2)")
    per_category = both.groupBy("merchant_key", "category").agg(
        F.first("transactions").alias("transactions"), side("before").alias("amount_before"), side("after").alias("amount_after"), F.count_distinct("side").alias("sides")
    )
    drifted = per_category.where(F.col("sides") < 2).select("merchant_key").distinct()
    return per_category.join(drifted, "merchant_key", "left_semi").select(
        "merchant_key", "category", "transactions", "amount_before", "amount_after", (F.col("amount_after") - F.col("amount_before")).cast("decimal(21,2)").alias("moved")
    )


MERCHANT_CATEGORY_DRIFT_SQL = """
WITH b AS (SELECT t.merchant_key k, d.category c, coalesce(sum(amount), 0) a FROM card_transactions t
           LEFT JOIN merchant_dim_earlier d ON t.merchant_key = d.match_key WHERE t.merchant_key IS NOT NULL GROUP BY ALL),
     n AS (SELECT t.merchant_key k, d.category c, coalesce(sum(amount), 0) a FROM card_transactions t
           LEFT JOIN merchant_dim d ON t.merchant_key = d.match_key WHERE t.merchant_key IS NOT NULL GROUP BY ALL),
     j AS (SELECT coalesce(b.k, n.k) k, coalesce(b.c, n.c) c, b.a ba, n.a na, b.k IS NULL OR n.k IS NULL AS differs
           FROM b FULL JOIN n ON b.k = n.k AND b.c IS NOT DISTINCT FROM n.c),
     r AS (SELECT merchant_key, count(*) AS rows FROM card_transactions GROUP BY merchant_key)
SELECT k AS merchant_key, c AS category, rows AS transactions, coalesce(ba, 0)::DECIMAL(20,2) AS amount_before,
       coalesce(na, 0)::DECIMAL(20,2) AS amount_after, (coalesce(na, 0) - coalesce(ba, 0))::DECIMAL(21,2) AS moved
FROM j JOIN r ON r.merchant_key = k WHERE k IN (SELECT k FROM j WHERE differs)
"""
