"""Variant clusters against brute force; sketches within their stated bounds; classifier accuracy."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardflow.operators import clusters as CL
from cardflow.operators import models as MO
from cardflow.operators import sketches as K
from cardflow.operators.merchants import enrich
from cardflow.schemas import MERCHANTS, TRANSACTIONS
from cardflow.sources.tables import Tables


def edit_distance_le1(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1:] == s for i in range(len(t)))


def brute_clusters(keys):
    def norm(k):
        return re.sub("[^a-z0-9]", "", k.lower())

    parent = {k: k for k in keys}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ks = sorted(keys)
    for i, a in enumerate(ks):
        for b in ks[i + 1:]:
            na, nb = norm(a), norm(b)
            if na == nb or (len(na) >= 8 and len(nb) >= 8 and edit_distance_le1(na, nb)):
                parent[find(a)] = find(b)
    comps = {}
    for k in ks:
        comps.setdefault(find(k), []).append(k)
    return {k: (min(c), len(c)) for c in comps.values() for k in c}


KEYS = [
    "Zappo Market", "ZAPPO MARKET", "Zappo Markets", "Zapo Market", "Zappo Marked",
    "Blue Harbor Cafe", "Blue Harbour Cafe", "Blue Harbor Cafes", "Short", "Shorts", "Sh.ort",
    "Chain Aaaaaaaa", "Chain Aaaaaaab", "Chain Aaaaaabb", "Chain Aaaaabbb", "Lone Merchant", "",
]


def test_clusters_match_brute_force(spark):
    t = spark.createDataFrame([(None, None, k, None, None, None, None, None, None, None) for k in KEYS + [None]], TRANSACTIONS)
    d = spark.createDataFrame([("Zappo Market", "Zappo", "Grocery", "", ""), ("Dim Only Key", "x", "Other", "", "")], MERCHANTS)
    got = {r["merchant_key"]: (r["cluster_key"], r["cluster_size"]) for r in CL.merchant_key_clusters(t, d).collect()}
    assert got == brute_clusters([k for k in KEYS if k] + ["Dim Only Key"])


def test_clusters_on_stored_keys_match_brute_force(spark, small_dir):
    tables = Tables(spark, small_dir)
    got = {r["merchant_key"]: (r["cluster_key"], r["cluster_size"]) for r in CL.merchant_key_clusters(tables.card_transactions, tables.merchant_dim).collect()}
    keys = set(pq.read_table(f"{small_dir}/card_transactions.parquet", columns=["merchant_key"]).column(0).to_pylist())
    keys |= set(pq.read_table(f"{small_dir}/merchant_dim.parquet", columns=["match_key"]).column(0).to_pylist())
    assert got == brute_clusters([k for k in keys if k])


def test_suggestions_vote_by_rows(spark):
    t = spark.createDataFrame([(None, None, k, None, None, None, None, None, None, None) for k in ["Zappo Market", "Zappo Markets", "Zapo Market", "Other Thing"]], TRANSACTIONS)
    d = spark.createDataFrame([
        ("Zappo Market", "Z", "Grocery", "", ""), ("Zappo Market", "Z2", "Grocery", "", ""),
        ("Zapo Market", "Z", "Dining Out", "", ""), ("Zapo Market", "Z", None, "", ""),
    ], MERCHANTS)
    got = {r["merchant_key"]: (r["suggested_category"], r["supporting_rows"], r["mapped_keys"]) for r in CL.cluster_category_suggestions(t, d).collect()}
    assert got == {"Zappo Markets": ("Grocery", 2, 2)}


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def test_approx_distinct_within_five_percent(spark, tables):
    est = {r["month"]: (r["distinct_keys_estimate"], r["transactions"]) for r in K.approx_distinct_merchants_by_month(tables.card_transactions).collect()}
    t = tables.card_transactions.where(F.col("posted_at").isNotNull() & F.col("merchant_key").isNotNull())
    exact = {r["month"]: (r["n"], r["rows"]) for r in t.groupBy(F.trunc(F.to_date("posted_at"), "month").alias("month")).agg(
        F.count_distinct("merchant_key").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert est.keys() == exact.keys()
    for m, (e, rows) in est.items():
        assert abs(e - exact[m][0]) <= 0.05 * exact[m][0]
        assert rows == exact[m][1]


def test_quantiles_within_rank_error(spark, tables):
    e = enrich(tables.card_transactions, tables.merchant_dim).where(F.col("amount").isNotNull())
    amounts = {}
    for r in e.select("category", "amount").collect():
        amounts.setdefault(r["category"], []).append(r["amount"])
    for r in K.approx_amount_quantiles_by_category(e).collect():
        vals = amounts[r["category"]]
        n = len(vals)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(x < v for x in vals)
            at_or_below = sum(x <= v for x in vals)
            assert v in vals
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_top_merchants_bounds(spark, tables):
    got = {r["merchant_key"]: r["estimated_rows"] for r in K.approx_top_merchants(tables.card_transactions).collect()}
    keys = [r[0] for r in tables.card_transactions.select("merchant_key").collect() if r[0] is not None]
    counts, n = Counter(keys), len(keys)
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.005 * n and abs(est - counts[k]) <= 0.001 * n


def test_classifier_holdout_accuracy(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    acc = MO.holdout_accuracy(t.card_transactions, t.merchant_dim, fraction=0.1, seed=11)
    assert acc >= 0.6


def test_classifier_output(spark, tables):
    out = MO.merchant_category_classifier(tables.card_transactions, tables.merchant_dim)
    rows = out.collect()
    assert rows and all(r["predicted_category"] in MO.CATEGORIES and 0.0 <= r["confidence"] <= 1.0 for r in rows)
    dim_keys = {r[0] for r in tables.merchant_dim.select("match_key").collect()}
    assert not any(r["merchant_key"] in dim_keys for r in rows)
    assert len({r["merchant_key"] for r in rows}) == len(rows)


def test_forecast_and_anomalies_cover_inputs(spark, tables):
    e = enrich(tables.card_transactions, tables.merchant_dim)
    fc = MO.monthly_spend_forecast(e).collect()
    cats = {r[0] for r in e.where(F.col("posted_at").isNotNull() & F.col("amount").isNotNull()).select("category").distinct().collect()}
    assert {r["category"] for r in fc} == cats
    assert all(r["forecast_amount"] is not None and not math.isnan(float(r["forecast_amount"])) for r in fc)
    scores = MO.transaction_anomaly_scores(tables.card_transactions, tables.merchant_dim)
    assert scores.count() == tables.card_transactions.count()
    assert scores.where(F.col("score") < 0).count() == 0


def test_forecast_backtest_beats_naive_zero(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    e = enrich(t.card_transactions, t.merchant_dim)
    bt = MO.forecast_backtest(e).collect()
    assert bt
    months = {r["month"] for r in bt}
    assert len(months) == 6
    # Held-out accuracy: the trend forecast is far closer than forecasting nothing (error 100%).
    errs = [r["abs_pct_error"] for r in bt if r["abs_pct_error"] is not None and r["history_months"] >= 6]
    assert errs and sorted(errs)[len(errs) // 2] < 0.5
    for r in bt:
        assert r["error"] == r["forecast_amount"] - r["actual_amount"]


def test_classifier_covers_keys_without_tokens(spark, small_dir):
    t = Tables(spark, small_dir)
    extra = spark.createDataFrame(
        [(None, "B2B SUPPLY 7", "B", None, None, None, None, None, None, None), (None, "X Y 1", "X Y", None, None, None, None, None, None, None)],
        TRANSACTIONS,
    )
    out = {r["merchant_key"]: r["predicted_category"] for r in MO.merchant_category_classifier(t.card_transactions.unionByName(extra), t.merchant_dim).collect()}
    assert "B" in out and "X Y" in out and out["B"] in MO.CATEGORIES


def test_anomaly_scores_rank_a_planted_outlier_first(spark):
    import datetime as dt
    from decimal import Decimal as D

    rows = []
    for i in range(30):
        amount = D("10.00") + D(i % 5)
        rows.append((dt.datetime(2024, 1 + i % 12, 1 + i % 27), f"SHOP {i}", "Corner Shop", D("0.020000"),
                     (amount * D("0.02")).quantize(D("0.01")), amount, "p", 0, i, 1))
    # A made-up suspicious purchase: a hundred times the usual amount, with a cashback that does not add up.
    rows.append((dt.datetime(2024, 6, 3), "SHOP 99", "Corner Shop", D("0.020000"), D("5.00"), D("1200.00"), "p", 0, 99, 1))
    t = spark.createDataFrame(rows, TRANSACTIONS)
    d = spark.createDataFrame([("Corner Shop", "Corner Shop", "Grocery", "", "")], MERCHANTS)
    top = MO.transaction_anomaly_scores(t, d).orderBy(F.col("score").desc()).first()
    assert top["amount"] == D("1200.00")
    assert "amount" in top["reasons"] and "cashback" in top["reasons"]
