"""Store names, mappings over time, and charges that fail to come.  Merchants are made up for the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardflow.functions import columns as C
from cardflow.operators import history as H
from cardflow.operators import models, store_names
from cardflow.plans import curation
from cardflow.plans.warehouse import Warehouse
from cardflow.schemas import MERCHANTS, TRANSACTIONS
from cardflow.sources.tables import read_table
from cardflow.streaming import jobs as SJ


def test_planted_stores_are_recovered(spark):
    kinds, places = ["GRILL", "FARM STAND", "NEWS", "SALON"], ["SPRINGFIELD", "RIVERTON", "LAKEVILLE", "HILLDALE"]
    rows = [f"NAME{chr(65 + i)} {kinds[i % 4]} {100 + i} {places[i % 4]} NY" for i in range(24)]
    planted = {f"{n} {k} {p} NY": f"{n} {k}".title() for n, k in (("ALPHA", "GRILL"), ("BETA", "FARM STAND"), ("GAMMA", "NEWS")) for p in places}
    # A kind of store that no description with a number has: only its many places tell where the name ends.
    planted |= {f"OMEGA WORKSHOP {p}": "Omega Workshop" for p in places}
    odd = {"77 ALPHA\tGRILL  RIVERTON": "Alpha Grill", "12 34": "", "": "", "ALONE": "Alone", "O'NEIL'S SALON RIVERTON": "Oneils Salon"}
    tx = spark.createDataFrame([(d,) for d in [*rows, *planted, *odd, *odd, None]], "description string")
    found = {r["description"]: (r["learned_key"], r["transactions"]) for r in store_names.learned_merchant_keys(tx).collect()}
    assert found == {d: (k, 1) for d, k in planted.items()} | {d: (k, 2) for d, k in odd.items()}


def test_descriptions_are_looked_at_once_however_many_transactions_have_them(spark, small_dir):
    tx = read_table(spark, small_dir, "card_transactions")
    plan = store_names.learned_merchant_keys(tx)._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" in tx._jdf.queryExecution().optimizedPlan().toString() and "Relation" not in plan


def test_held_out_stores_get_the_key_of_the_rule(spark, odd_dir):
    descriptions = read_table(spark, odd_dir, "card_transactions").where("description is not null").select("description").distinct()
    keyed = descriptions.withColumn("key", F.lower(F.translate(C.merchant_key("description"), "\t", " "))).where("key <> ''")
    held_out = F.pmod(F.xxhash64("key"), F.lit(10)) == 0
    test = keyed.where(held_out)
    names = store_names.store_names(test, store_names.known_names(keyed.where(~held_out)))
    right = test.join(names, "description").agg(F.avg((F.lower(C.merchant_key(F.concat("name", F.lit("0")))) == F.col("key")).cast("double"))).first()[0]
    assert right >= 0.95


def merchant(key, category):
    return key, key, category, None, ""


def test_a_changed_mapping_affects_later_transactions_only(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, n)
    wh, dims = Warehouse(spark, str(tmp_path)), [
        [merchant("a", "Rent"), merchant("b", "Other"), merchant("b", "Other")], [merchant("a", "Travel"), merchant("b", "Other")], [merchant("a", "Rent"), merchant("c", "Other")],
    ]
    for dim, since in zip(dims, (None, day(10), day(20))):
        history = curation.record_dimension(wh, spark.createDataFrame(dim, MERCHANTS), since)
    tx = spark.createDataFrame([(d, "x", k, None, None, Decimal(1), None, None, None, 1) for k in ("a", "b", "c", "", None) for d in (day(9), day(10), day(19), day(20), None)], TRANSACTIONS)

    def category(key, posted):
        held = dims[2 if posted is None or posted >= day(20) else int(posted >= day(10))]
        return next((m[2] for m in held if m[0] == key), None)

    found = H.enrich_as_of_date(tx, history).collect()
    assert Counter((r["merchant_key"], r["posted_at"], r["category"]) for r in found) == Counter((r["merchant_key"], r["posted_at"], category(r["merchant_key"], r["posted_at"])) for r in tx.collect())


def test_large_history_gives_the_same_rows(spark, odd_dir, monkeypatch):
    history = H.change_history(H.start_history(read_table(spark, odd_dir, "merchant_dim_earlier")), read_table(spark, odd_dir, "merchant_dim"), dt.datetime(2024, 7, 1))
    tx = read_table(spark, odd_dir, "card_transactions")
    digest = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    small = digest(H.enrich_as_of_date(tx, history))
    monkeypatch.setattr(H, "fits_broadcast", lambda df: False)
    assert digest(H.enrich_as_of_date(tx, history)) == small


def test_missed_charge_is_sent_once_and_withdrawn_when_it_arrives(spark, tmp_path):
    statements = spark.createDataFrame([(1, "p"), (2, "p"), (3, None)], "account_no long, path string")
    wh, drops = Warehouse(spark, str(tmp_path / "wh")), tmp_path / "drops"

    def arrive(*charges):
        rows = [(dt.datetime(2024, m, 3), "x", k, None, None, Decimal(n), "p", 0, 0, 1) for k, m, n in charges]
        spark.createDataFrame(rows, TRANSACTIONS).coalesce(1).write.mode("append").parquet(str(drops))
        found = SJ.stream_missed_charges(spark, str(drops), statements, wh, str(tmp_path / "checkpoint"))
        log = wh.spark.read.schema(SJ.MISSED_CHARGE_SCHEMA).parquet(wh.path("missed_charge_alerts"))
        return [(r["account_no"], r["merchant_key"], r["missed_month"].month, int(r["last_amount"])) for r in found.collect()], Counter((r["merchant_key"], r["withdrawn"]) for r in log.collect())

    assert arrive(("gym", 1, 9), ("gym", 2, 9), ("gym", 3, 9), ("gym", 3, 8), ("news", 1, 5), ("news", 2, 5), ("news", 3, 5)) == ([], {})
    found, log = arrive(("other", 5, 1), ("news", 4, 5))
    assert found == [(1, "gym", 4, 9)] and log == {("gym", False): 1}
    assert arrive(("other", 5, 1))[1] == log  # nothing is sent again
    found, log = arrive(("gym", 4, 9))
    assert found == [] and log == {("gym", False): 1, ("gym", True): 1}


def test_stray_future_date_leaves_the_forecast(spark):
    rows = [(dt.datetime(2024, m, 1), "Rent", Decimal(100)) for m in range(1, 13)]
    forecast = lambda r: models.monthly_spend_forecast(spark.createDataFrame(r, "posted_at timestamp, category string, amount decimal(10,2)")).collect()
    assert forecast(rows) == forecast([*rows, (dt.datetime(2204, 1, 1), "Rent", Decimal(1))])
    assert forecast(rows)[0]["forecast_month"] == dt.date(2025, 1, 1)


@pytest.mark.parametrize("category", [None, "Off the list"])
def test_classifier_without_labels(spark, category):
    tx = spark.createDataFrame([(dt.datetime(2024, 1, 1), "A SHOP 1", "A Shop", None, None, Decimal(1), None, None, None, 1)], TRANSACTIONS)
    dim = spark.createDataFrame([merchant("B", category)], MERCHANTS)
    assert [tuple(r) for r in models.merchant_category_classifier(tx, dim).collect()] == [("A Shop", None, None)]
