"""Merchant dimension semantics: NOT IN logic, duplicate keys, search and additions."""

import pytest

from cardflow.operators import merchants as M
from cardflow.schemas import MERCHANTS, TRANSACTIONS


def tx(spark, keys):
    rows = [(None, f"desc {k}", k, None, None, None, None, None, None, None) for k in keys]
    return spark.createDataFrame(rows, TRANSACTIONS)


def dim(spark, rows):
    return spark.createDataFrame(rows, MERCHANTS)


BASE = [("Corner Bakery", "Corner Bakery", "Dining Out", "", ""), ("", "", "Other", "", "")]
KEYS = ["Corner Bakery", "Shoe Hut", "Shoe Hut", ""]


@pytest.mark.parametrize(
    "dim_rows,unmapped,enriched",
    [
        (BASE, ["Shoe Hut"], 4),
        (BASE + [(None, "x", "Other", "", "")], [], 4),
        (BASE + [BASE[0]], ["Shoe Hut"], 5),
        ([], ["", "Corner Bakery", "Shoe Hut"], 4),
    ],
)
def test_unmapped_and_enriched(spark, dim_rows, unmapped, enriched):
    t, d = tx(spark, KEYS), dim(spark, dim_rows)
    assert [r[0] for r in M.unmapped_merchant_keys(t, d).collect()] == unmapped
    e = M.enrich(t, d)
    assert e.count() == enriched
    cats = sorted((r["merchant_key"], r["category"]) for r in e.collect() if r["category"] is not None)
    if dim_rows:
        assert ("", "Other") in cats and ("Corner Bakery", "Dining Out") in cats
    else:
        assert cats == []


def test_null_transaction_key_only_survives_empty_dimension(spark):
    t = tx(spark, [None, "A"])
    assert [r[0] for r in M.unmapped_merchant_keys(t, dim(spark, [])).collect()] == [None, "A"]
    assert [r[0] for r in M.unmapped_merchant_keys(t, dim(spark, BASE)).collect()] == ["A"]


def test_search_is_case_sensitive(spark):
    d = dim(spark, BASE + [(None, None, None, None, None)])
    assert M.search_merchants(d, "%Bak%").count() == 1
    assert M.search_merchants(d, "%bak%").count() == 0


def test_additions_plan(spark):
    d = dim(spark, BASE)
    adds = dim(spark, [
        BASE[0],                                            # identical to a stored row
        ("Corner Bakery", "Corner Bakery", "Grocery", "", ""),  # conflicts with a stored key
        (None, "n", "Other", "", ""),                       # NULL key
        ("New Key", "New", "Travel", "", ""),
        ("New Key", "New", "Travel", "", ""),               # repeated within the batch
        ("Twice", "a", "Rent", "", ""),
        ("Twice", "b", "Rent", "", ""),                     # another distinct addition shares the key
        (" Lead", "l", "Rent", "", ""),
    ])
    plan = {(r["match_key"], r["merchant_name"], r["category"]): r["action"] for r in M.merchant_additions_plan(d, adds).collect()}
    assert plan == {
        ("Corner Bakery", "Corner Bakery", "Dining Out"): "skipped_identical",
        ("Corner Bakery", "Corner Bakery", "Grocery"): "refused_conflict",
        (None, "n", "Other"): "refused_null_key",
        ("New Key", "New", "Travel"): "inserted",
        ("Twice", "a", "Rent"): "refused_conflict",
        ("Twice", "b", "Rent"): "refused_conflict",
        (" Lead", "l", "Rent"): "inserted",
    }


def test_conflicts_and_audit(spark):
    d = dim(spark, BASE + [
        BASE[0], ("corner bakery", "cb", "dining out", "", ""), ("Dup", "d", "Rent", "", ""),
        ("Dup", "d", "Travel", "", ""), ("Trail ", "t", "Rent", "", ""), (None, "n", None, "", ""),
    ])
    conflicts = {r["match_key"]: (r["rows"], r["distinct_rows"], r["categories"], r["conflicting"]) for r in M.merchant_dim_conflicts(d).collect()}
    assert conflicts == {"Corner Bakery": (2, 1, ["Dining Out"], False), "Dup": (2, 2, ["Rent", "Travel"], True)}
    t = tx(spark, ["Corner Bakery", "Dup"])
    issues = {(r["match_key"], r["category"], r["issue"]): r["copies"] for r in M.merchant_dim_audit(d, t).collect()}
    assert issues[("Corner Bakery", "Dining Out", "repeated_row")] == 2
    assert ("Corner Bakery", "Dining Out", "case_variant") in issues
    assert ("corner bakery", "dining out", "off_list_category") in issues
    assert ("Trail ", "Rent", "untrimmed_key") in issues and ("Trail ", "Rent", "unused_key") in issues
    assert (None, None, "null_key") in issues and (None, None, "off_list_category") in issues
    assert ("", "Other", "unused_key") in issues
    assert ("Dup", "Rent", "unused_key") not in issues


def test_salted_join_equals_broadcast_join(spark, odd_dir):
    from collections import Counter

    from cardflow.schemas import LINEAGE_COLUMNS, TRANSACTION_COLUMNS
    from cardflow.sources.tables import Tables

    t = Tables(spark, odd_dir)
    keep = TRANSACTION_COLUMNS + LINEAGE_COLUMNS
    broadcast = M.enrich(t.card_transactions, t.merchant_dim, keep=keep)
    salted = M.enrich(t.card_transactions, t.merchant_dim, keep=keep, max_broadcast_rows=0)
    assert Counter(tuple(r) for r in salted.collect()) == Counter(tuple(r) for r in broadcast.collect())
