"""Rollback, month end, recategorisation and the incremental refresh on stored tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from cardflow.operators.merchants import enrich
from cardflow.plans import curation, jobs
from cardflow.plans import enriched as E
from cardflow.plans import ingest as I
from cardflow.plans.warehouse import Warehouse
from cardflow.schemas import MERCHANTS, TRANSACTIONS

from .statements import files_frame

PAGE = "Statement\n03/02/2024\nCORNER BAKERY 12 OAK\n2%\n$0.25\n$12.50\nEnd"


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def merchant(key, category, name="x"):
    return (key, name, category, "", "")


def transactions(spark, rows):
    return spark.createDataFrame([(dt.datetime(2024, 1, 1), d, k, None, None, Decimal(1), None, None, None, b) for d, k, b in rows], TRANSACTIONS)


def data_files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_refresh_writes_only_what_changed(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    old = [("d", f"k{i % 50}", i % 4) for i in range(1000)] + [("d", "k1", None), ("d", None, None), ("d", None, 1)]
    dim = [merchant(f"k{i}", "Rent") for i in range(40)]
    E.rebuild_enriched(transactions(spark, old), spark.createDataFrame(dim, MERCHANTS), wh)
    before, current = data_files(tmp_path / "wh" / E.ENRICHED), old
    for step, (key, batch) in enumerate([("k1", 4), ("k45", 5), ("k1", 4)]):  # the last step loads batch 4 again
        current = [r for r in current if r[2] != batch] + [("d", f"k{i}", batch) for i in range(step, 6)]
        dim = [r for r in dim if r[0] != key] + [merchant(key, f"Travel {step}")] * 2
        now, new_dim = transactions(spark, current), spark.createDataFrame(dim, MERCHANTS)
        refreshed = E.refresh_enriched_incremental(now, new_dim, wh, [batch])
        assert rows_of(refreshed) == rows_of(enrich(now, new_dim))
        written = spark.read.parquet(f"{wh.path(E.ENRICHED)}/run={step + 1}")
        assert written.where((F.col("merchant_key") != key) & ~F.col("batch_id").eqNullSafe(F.lit(batch))).isEmpty()
    after = data_files(tmp_path / "wh" / E.ENRICHED)
    assert before.items() <= after.items()
    assert rows_of(E.rebuild_enriched(now, new_dim, wh)) == rows_of(enrich(now, new_dim))


def test_stopped_refresh_changes_nothing_for_readers(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    tx, dim = transactions(spark, [("d", "a", 0)]), spark.createDataFrame([merchant("a", "Rent")], MERCHANTS)
    expected = rows_of(E.rebuild_enriched(tx, dim, wh))
    E._store_run(tx, dim, wh, 1)  # and no note that the run is complete
    assert rows_of(E.read_enriched(wh)) == expected
    assert rows_of(E.refresh_enriched_incremental(tx, dim, wh, [])) == expected


def test_rolled_back_files_load_again(spark, tmp_path):
    wh, files = Warehouse(spark, str(tmp_path)), lambda *names: files_frame(spark, [(n, PAGE) for n in names])
    I.ingest_new_statements(files("a.pdf"), wh)
    I.ingest_new_statements(files("a.pdf", "b.pdf", "c.pdf"), wh)
    removed = {r["path"].rsplit("/", 1)[-1]: r for r in I.roll_back_batch(files("a.pdf", "b.pdf"), wh).collect()}
    assert {k: (r["ledger_rows"], r["transactions"], r["amount_removed"], r["loads_again"]) for k, r in removed.items()} == {
        "b.pdf": (1, 1, Decimal("12.50"), True), "c.pdf": (1, 1, Decimal("12.50"), False)}
    assert wh.read("card_transactions").count() == wh.read("ingest_ledger").count() == 1
    assert I.roll_back_batch(files("a.pdf"), wh, 1).isEmpty()
    assert I.ingest_new_statements(files("a.pdf", "b.pdf"), wh).count() == 1
    assert I.roll_back_batch(files("a.pdf"), Warehouse(spark, str(tmp_path / "empty"))).isEmpty()


def test_history_is_categorised_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace("card_transactions", transactions(spark, [
        ("Corner BAKERY 12", "CORNER BAKERY", 1), ("Taxi 1", "old", None), ("Taxi 1", "old", None), (None, "Kept", 2), (None, None, 2), ("no digit", "x", 2), ("Inn 5", None, 3)]))
    dim = [merchant(" corner bakery ", "Rent"), merchant("Corner Bakery", "Rent"), merchant("taxi", "Travel"), merchant("TAXI", "Rent"), merchant("", "Other"),
           merchant(None, "Rent"), merchant("inn", None), merchant("inn", "Travel")]
    wh.replace("merchant_dim", spark.createDataFrame(dim, MERCHANTS))
    for _ in range(2):
        found = curation.recategorise_history(wh)
        assert rows_of(found.select("merchant_key", "merchant_name", "category", "mapping", "batch_id")) == Counter({
            ("Corner Bakery", "x", "Rent", "mapped", 1): 1, ("Taxi", "x", None, "conflict", None): 2, ("Kept", None, None, "unmapped", 2): 1,
            (None, None, None, "unmapped", 2): 1, ("", "x", "Other", "mapped", 2): 1, ("Inn", "x", None, "conflict", 3): 1})
        assert wh.read("merchant_dim_review").count() == 4
    assert rows_of(wh.read("card_transactions").select("merchant_key"))[("Taxi",)] == 2


def test_month_end_runs_twice_with_one_result(spark, tmp_path):
    wh, files = Warehouse(spark, str(tmp_path)), files_frame(spark, [("a.pdf", PAGE), ("b.pdf", PAGE), ("c.pdf", b"\xff")])
    wh.replace("card_transactions", transactions(spark, [("Taxi 1", "Taxi", None)]))
    additions = spark.createDataFrame([merchant("Corner Bakery", "Grocery")], MERCHANTS)
    for _ in range(2):
        result = curation.month_end_run(wh, files, additions)
        assert rows_of(result.select("merchant_key", "category")) == Counter({("Corner Bakery", "Grocery"): 2, ("Taxi", None): 1})
        assert wh.read("unmapped_merchant_keys").first()[0] == "Taxi"


def test_month_end_keeps_all_earlier_transactions(spark, odd_dir):
    earlier = rows_of(spark.read.parquet(f"{odd_dir}/card_transactions.parquet").select("posted_at", "description", "merchant_key", "amount"))
    found = rows_of(jobs.month_end_run(spark, odd_dir).select("posted_at", "description", "merchant_key", "amount"))
    assert not earlier - found
