"""Batch and stream ingest: reruns, crashes, bad files, copies and late files."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from cardflow.plans import ingest as I
from cardflow.plans.warehouse import FACT_TABLES, Warehouse
from cardflow.streaming import jobs as SJ

from .statements import files_frame

PAGE_A = "Statement\n03/01/2024\nACH Deposit\n-$10.00\n03/02/2024\nCORNER BAKERY 12 OAK\n2%\n$0.25\n$12.50\nEnd"
PAGE_B = "\n03/03/2024\nDevice Store\n$99.00 \nTRANSACTION #12ab\n02/30/2024\nX\n-$1.00"


def table_state(wh):
    state = {}
    for name in (*FACT_TABLES, "statement_rejects", "file_loads", "ingest_ledger"):
        state[name] = Counter(tuple(r) for r in wh.read(name).collect())
    return state


def landing(spark):
    return files_frame(spark, [
        ("a.pdf", PAGE_A + "\f" + PAGE_B),
        ("B.PDF", PAGE_A),
        ("pdf_notes.txt", PAGE_A),
        ("bad.pdf", b"\xc3\x28 not utf-8"),  # made-up invalid bytes
        ("words.pdf", "Statement with text but no records"),
    ])


def test_first_run_then_rerun(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    out = {r["path"].rsplit("/", 1)[1]: r.asDict() for r in I.ingest_new_statements(landing(spark), wh).collect()}
    assert set(out) == {"a.pdf", "B.PDF", "bad.pdf", "words.pdf"}
    assert (out["a.pdf"]["payments"], out["a.pdf"]["transactions"], out["a.pdf"]["installments"], out["a.pdf"]["rejects"]) == (1, 1, 1, 1)
    assert out["bad.pdf"]["status"] == "decode_error" and out["bad.pdf"]["rejects"] == 1
    assert out["words.pdf"]["status"] == "loaded" and out["words.pdf"]["rejects"] == 0
    assert {r["batch_id"] for r in out.values()} == {0}
    before = table_state(wh)
    assert I.ingest_new_statements(landing(spark), wh).count() == 0
    assert table_state(wh) == before


def test_crash_before_ledger_then_rerun_equals_clean_run(spark, tmp_path):
    clean = Warehouse(spark, str(tmp_path / "clean"))
    I.ingest_new_statements(landing(spark), clean)
    crashed = Warehouse(spark, str(tmp_path / "crashed"))
    # A first attempt wrote facts for a subset of the files, then died before the ledger.
    I.load_batch(files_frame(spark, [("a.pdf", PAGE_A + "\f" + PAGE_B), ("stale.pdf", PAGE_A)]), crashed, 0)
    I.ingest_new_statements(landing(spark), crashed)
    assert table_state(crashed) == table_state(clean)


def test_new_names_and_edits(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    I.ingest_new_statements(landing(spark), wh)
    later = files_frame(spark, [
        ("a.pdf", PAGE_B),  # edited in place: same path, skipped
        ("a (1).pdf", PAGE_A + "\f" + PAGE_B),  # a copy under a new name loads again
        ("old.pdf", PAGE_B, dt.datetime(2020, 1, 1)),  # very old modification time still loads
    ])
    out = {r["path"].rsplit("/", 1)[1]: r["batch_id"] for r in I.ingest_new_statements(later, wh).collect()}
    assert out == {"a (1).pdf": 1, "old.pdf": 1}


def test_reprocess_replaces_only_its_batch(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    I.ingest_new_statements(files_frame(spark, [("a.pdf", PAGE_A)]), wh)
    I.ingest_new_statements(files_frame(spark, [("a.pdf", PAGE_A), ("b.pdf", PAGE_B)]), wh)
    before = table_state(wh)
    out = I.reprocess_batch(files_frame(spark, [("a.pdf", PAGE_A), ("b.pdf", PAGE_B)]), wh, 1)
    assert [r["path"].rsplit("/", 1)[1] for r in out.collect()] == ["b.pdf"]
    assert table_state(wh) == before
    # The file changed on disk: batch 1 now holds what the new text gives; batch 0 is untouched.
    I.reprocess_batch(files_frame(spark, [("b.pdf", PAGE_A)]), wh, 1)
    tx = wh.read("card_transactions")
    assert tx.where(F.col("batch_id") == 1).count() == 1
    assert tx.where(F.col("batch_id") == 0).count() == 1
    assert wh.read("card_installments").where(F.col("batch_id") == 1).count() == 0


def write_drop(spark, folder, name, files):
    files_frame(spark, files).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_stream_restart_neither_skips_nor_repeats(spark, tmp_path):
    land, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    write_drop(spark, land, "drop1", [("a.pdf", PAGE_A), ("n.txt", PAGE_A)])
    first = SJ.ingest_statements_stream(spark, land + "/*", wh, ckpt)
    assert sorted(r["path"].rsplit("/", 1)[1] for r in first.collect()) == ["a.pdf"]
    write_drop(spark, land, "drop2", [("b.pdf", PAGE_B, dt.datetime(2019, 1, 1)), ("bad.pdf", b"\xff")])
    second = SJ.ingest_statements_stream(spark, land + "/*", wh, ckpt)
    got = {r["path"].rsplit("/", 1)[1]: (r["status"], r["batch_id"]) for r in second.collect()}
    assert set(got) == {"a.pdf", "b.pdf", "bad.pdf"}
    assert got["bad.pdf"][0] == "decode_error"
    assert got["a.pdf"][1] != got["b.pdf"][1]
    assert wh.read("card_transactions").count() == 1
    assert wh.read("card_installments").count() == 1


def test_stream_matches_batch(spark, tmp_path):
    land = str(tmp_path / "landing")
    write_drop(spark, land, "drop1", [("a.pdf", PAGE_A + "\f" + PAGE_B), ("B.PDF", PAGE_A), ("bad.pdf", b"\xff")])
    wh_s, wh_b = Warehouse(spark, str(tmp_path / "s")), Warehouse(spark, str(tmp_path / "b"))
    SJ.ingest_statements_stream(spark, land + "/*", wh_s, str(tmp_path / "ckpt"))
    I.ingest_new_statements(spark.read.parquet(land + "/*"), wh_b)

    def facts(wh):
        return {n: Counter(tuple(r) for r in wh.read(n).drop("batch_id").collect()) for n in (*FACT_TABLES, "statement_rejects")}

    assert facts(wh_s) == facts(wh_b)


def test_create_reset_and_sql_views(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_tables()
    wh.register_temp_views()
    assert spark.sql("SELECT count(*) FROM card_transactions").first()[0] == 0
    I.ingest_new_statements(landing(spark), wh)
    wh.create_tables()  # existing tables are left as they are
    wh.register_temp_views()
    assert spark.sql("SELECT count(*) FROM card_transactions").first()[0] == 2
    wh.reset()
    assert wh.read("card_transactions").count() == 0 and wh.read("ingest_ledger").count() == 0
    again = I.ingest_new_statements(landing(spark), wh)
    assert again.count() == 4 and {r["batch_id"] for r in again.collect()} == {0}


def test_landing_folder_reads_only_new_files(spark, tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "a.pdf").write_text(PAGE_A + "\f" + PAGE_B)
    (folder / "notes.txt").write_text(PAGE_A)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = {r["path"].rsplit("/", 1)[1]: r["transactions"] for r in I.ingest_landing_folder(spark, str(folder), wh).collect()}
    assert first == {"a.pdf": 1}
    (folder / "b.PDF").write_text(PAGE_A)
    (folder / "a.pdf").write_text("edited later; the recorded path is not read again")
    second = {r["path"].rsplit("/", 1)[1]: (r["batch_id"], r["transactions"]) for r in I.ingest_landing_folder(spark, str(folder), wh).collect()}
    assert second == {"b.PDF": (1, 1)}
    assert I.ingest_landing_folder(spark, str(folder), wh).count() == 0
    assert wh.read("card_transactions").count() == 2


def test_landing_folder_with_a_decoder(spark, tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    # Made-up "encoded" statements for the test: the page text reversed byte for byte.
    (folder / "a.pdf").write_bytes((PAGE_A + "\f" + PAGE_B).encode("utf-8")[::-1])
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def unreverse(files):
        return files.withColumn("content", F.reverse(F.col("content")))

    out = {r["path"].rsplit("/", 1)[1]: (r["payments"], r["transactions"], r["installments"]) for r in
           I.ingest_landing_folder(spark, str(folder), wh, decoder=unreverse).collect()}
    assert out == {"a.pdf": (1, 1, 1)}


def test_refresh_clears_batches_that_lost_their_rows(spark, tmp_path):
    from cardflow.plans.enriched import rebuild_enriched, refresh_enriched_incremental
    from cardflow.schemas import MERCHANTS, TRANSACTIONS

    def tx(rows):
        return spark.createDataFrame([(None, "d", k, None, None, None, None, None, None, b) for k, b in rows], TRANSACTIONS)

    dim = spark.createDataFrame([("A", "a", "Rent", "", ""), ("B", "b", "Travel", "", "")], MERCHANTS)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rebuild_enriched(tx([("A", 0), ("B", 1), ("A", None)]), dim, wh)
    new_dim = spark.createDataFrame([("A", "a", "Grocery", "", ""), ("B", "b", "Travel", "", "")], MERCHANTS)
    current = tx([("A", 0), ("A", None), ("B", 2)])  # batch 1 was emptied, batch 2 is new
    refreshed = refresh_enriched_incremental(current, new_dim, wh, [1, 2])
    expected = rebuild_enriched(current, new_dim, Warehouse(spark, str(tmp_path / "full")))
    assert Counter(tuple(r) for r in refreshed.collect()) == Counter(tuple(r) for r in expected.collect())


def test_pdf_decoder_needs_its_library(spark):
    import importlib.util

    import pytest

    from cardflow.sources.statements import pdf_text_pages

    files = files_frame(spark, [("a.pdf", PAGE_A)])
    if importlib.util.find_spec("pypdf") is None:
        with pytest.raises(RuntimeError, match="pypdf"):
            pdf_text_pages(files)
    else:
        assert pdf_text_pages(files).columns == ["path", "modification_time", "length", "content"]
