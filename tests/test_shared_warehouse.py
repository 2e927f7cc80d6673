"""Batch loads, streams and curation on one warehouse, and models over whole histories."""

import datetime as dt
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardflow.operators import merchants as M
from cardflow.operators import models as MO
from cardflow.plans import curation, enriched
from cardflow.plans import ingest as I
from cardflow.plans.warehouse import Warehouse
from cardflow.schemas import INGEST_LEDGER, MERCHANTS, TRANSACTIONS
from cardflow.streaming import jobs as SJ

from .statements import files_frame

PAGE = "Statement\n03/02/2024\nCORNER BAKERY 12 OAK\n2%\n$0.25\n$12.50\nEnd"


def drop(spark, folder, name):
    files_frame(spark, [(name, PAGE)]).write.mode("append").parquet(str(folder))


def test_batch_and_stream_loads_share_a_warehouse(spark, tmp_path):
    wh, inbox, checkpoint = Warehouse(spark, str(tmp_path / "wh")), tmp_path / "inbox", str(tmp_path / "checkpoint")
    everything = files_frame(spark, [(n, PAGE) for n in ("a.pdf", "b.pdf", "c.pdf", "d.pdf")])
    I.ingest_new_statements(files_frame(spark, [("a.pdf", PAGE)]), wh)
    drop(spark, inbox, "b.pdf")
    SJ.ingest_statements_stream(spark, str(inbox), wh, checkpoint)
    I.ingest_new_statements(files_frame(spark, [("a.pdf", PAGE), ("b.pdf", PAGE), ("c.pdf", PAGE)]), wh)
    drop(spark, inbox, "d.pdf")
    SJ.ingest_statements_stream(spark, str(inbox), wh, checkpoint)
    # The same drops again, as after a lost checkpoint commit: a stream of that name replays its micro-batches.
    assert wh.batch_of_epoch(checkpoint, 0) == 1 and wh.batch_of_epoch(checkpoint, 1) == 3
    assert I.ingest_new_statements(everything, wh).isEmpty()
    rows = wh.read("card_transactions").select(F.element_at(F.split("path", "/"), -1), "batch_id").collect()
    assert sorted(map(tuple, rows)) == [("a.pdf", 0), ("b.pdf", 1), ("c.pdf", 2), ("d.pdf", 3)]


def test_stream_during_a_batch_load_that_crashes_once(spark, tmp_path):
    wh, inbox, drops = Warehouse(spark, str(tmp_path / "wh")), tmp_path / "in", tmp_path / "drops"
    inbox.mkdir()
    (inbox / "a.pdf").write_text(PAGE)
    runs = []

    def stream_meanwhile(files):
        """Runs once the load has its batch id: a stream loads a file of its own, and one that this load has too."""
        runs.append(1)
        if len(runs) == 1:
            I.load_batch(files, wh, 0)  # facts are written, then the load dies
            raise ConnectionError
        drop(spark, drops, f"b{len(runs)}.pdf")
        spark.read.format("binaryFile").load(str(inbox / "both.pdf")).selectExpr("path", "modificationTime modification_time", "length", "content").write.mode("append").parquet(str(drops))
        SJ.ingest_statements_stream(spark, str(drops), wh, str(tmp_path / "checkpoint"))
        return files

    (inbox / "both.pdf").write_text(PAGE)
    with pytest.raises(ConnectionError):
        I.ingest_landing_folder(spark, str(inbox), wh, decoder=stream_meanwhile)
    for _ in range(2):
        I.ingest_landing_folder(spark, str(inbox), wh, decoder=stream_meanwhile)
    for name in ("card_transactions", "ingest_ledger", "file_loads"):
        rows = wh.read(name).select(F.element_at(F.split("path", "/"), -1)).collect()
        assert sorted(r[0] for r in rows) == ["a.pdf", "b2.pdf", "both.pdf"], name


def test_claims_never_share_a_batch(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with ThreadPoolExecutor(4) as pool:
        got = list(pool.map(wh.reserve_batch, ["one", "two", "three", "four"]))
    assert len(set(got)) == 4
    assert [wh.reserve_batch(k) for k in ("one", "two", "three", "four")] == got  # none of them has finished


def test_files_that_a_decoder_leaves_out_are_recorded(spark, tmp_path):
    inbox = tmp_path / "in"
    inbox.mkdir()
    for name in ("a.pdf", "lost.pdf"):
        (inbox / name).write_text(PAGE)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load = lambda: I.ingest_landing_folder(spark, str(inbox), wh, decoder=lambda files: files.where(~F.col("path").contains("lost")))
    assert {r["path"][-8:]: (r["status"], r["transactions"], r["rejects"]) for r in load().collect()} == {
        "in/a.pdf": ("loaded", 1, 0), "lost.pdf": ("decode_error", 0, 1)}
    assert load().isEmpty()


def test_large_loads_are_divided_by_bytes(spark, tmp_path):
    files = files_frame(spark, [(f"{i}.pdf", PAGE) for i in range(40)])
    whole, parts = Warehouse(spark, str(tmp_path / "whole")), Warehouse(spark, str(tmp_path / "parts"))
    dealt, n = I.divide(files, 10 * len(PAGE))
    assert n >= 4 and max(r["count"] for r in dealt.groupBy("part").count().collect()) <= 12 and dealt.count() == 40
    I.ingest_new_statements(files, whole)
    assert I.ingest_new_statements(files, parts, bytes_at_once=15 * len(PAGE)).count() == 40
    for name in ("card_transactions", "ingest_ledger", "file_loads"):
        assert Counter(parts.read(name).collect()) == Counter(whole.read(name).collect())


def test_folder_with_glob_characters_loads_in_batches(spark, tmp_path):
    inbox = tmp_path / "in"
    inbox.mkdir()
    for name in ("s [1].pdf", "s 1.pdf", "{x}.pdf", "plain.pdf"):
        (inbox / name).write_text(PAGE)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert I.ingest_landing_folder(spark, str(inbox), wh, files_per_batch=3).count() == 4
    assert wh.read("card_transactions").select("path").distinct().count() == 4 and wh.last_batch() == 1
    assert I.ingest_landing_folder(spark, str(inbox), wh).isEmpty()


def test_not_in_keeps_three_valued_logic(spark):
    tx = spark.createDataFrame([("a",), ("b",), (None,)], "merchant_key string")
    keys = lambda *dim: [r[0] for r in M.unmapped_merchant_keys(tx, spark.createDataFrame([(k,) for k in dim], "match_key string")).collect()]
    assert keys("a") == ["b"] and keys("a", None) == [] and keys() == [None, "a", "b"]


def test_empty_transactions_give_an_empty_enriched_table(spark, tmp_path):
    out = enriched.rebuild_enriched(spark.createDataFrame([], TRANSACTIONS), spark.createDataFrame([], MERCHANTS), Warehouse(spark, str(tmp_path)))
    assert out.count() == 0 and out.columns == enriched.ENRICHED_COLUMNS


def test_mappings_and_ledger_of_a_given_warehouse(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    merchant = lambda key, category: (key, key, category, "", "")
    wh.replace("merchant_dim", spark.createDataFrame([merchant("a", "Rent")], MERCHANTS))
    stored = lambda: Counter((r["match_key"], r["category"]) for r in wh.read("merchant_dim").collect())
    new = spark.createDataFrame([merchant("b", "Travel"), merchant("a", "Rent")], MERCHANTS)
    for _ in range(2):  # a rerun adds nothing
        curation.add_mappings(wh, new)
        assert stored() == {("a", "Rent"): 1, ("b", "Travel"): 1}
    curation.add_mappings(wh, spark.createDataFrame([merchant("c", "Rent"), merchant("a", "Travel")], MERCHANTS))
    assert stored() == {("a", "Rent"): 1, ("b", "Travel"): 1}
    wh.replace("ingest_ledger", spark.createDataFrame([("x", 1), ("x", 2), ("y", None)], INGEST_LEDGER))
    curation.compact_ledger(wh)
    assert wh.read("ingest_ledger").count() == 2


def transaction(day, key, amount):
    return (day, key + " 1", key, Decimal("0.01"), Decimal(amount) / 100, Decimal(amount), None, None, None, 1)


def test_old_categories_are_forecast(spark):
    rows = [(dt.datetime(2020, m, 1), "Old", Decimal(100)) for m in (1, 2)] + [(dt.datetime(2023, m, 1), "New", Decimal(50)) for m in (1, 2, 3)]
    e = spark.createDataFrame(rows, "posted_at timestamp, category string, amount decimal(10,2)")
    found = {r["category"]: r for r in MO.monthly_spend_forecast(e).collect()}
    assert found["New"]["forecast_amount"] == 50 and found["Old"]["forecast_amount"] < 20
    assert found["Old"]["history_months"] == 39 and found["Old"]["last_month_amount"] == 0


def test_huge_purchase_at_a_rarely_seen_key_scores_high(spark):
    rows = [transaction(dt.datetime(2024, 1, 1 + i % 28), f"shop{i % 5}", 10 + i % 7) for i in range(200)]
    rows += [transaction(dt.datetime(2024, 1, 5), "rare", n) for n in (10, 10, 10, 90000)]
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    scores = {(r["merchant_key"], int(r["amount"])): r for r in MO.transaction_anomaly_scores(tx, spark.createDataFrame([("rare",) + ("",) * 4], MERCHANTS)).collect()}
    assert "amount" in scores["rare", 90000]["reasons"] and "amount" not in scores["rare", 10]["reasons"]
