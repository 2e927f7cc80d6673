"""File validation, key backfill, remainders and the stream monitors against plain Python or batch results."""

import collections
import datetime as dt
import hashlib
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardflow.operators import merchants as M
from cardflow.operators.merchants import enrich
from cardflow.operators.reports import monthly_spend_by_category, reject_summary_by_reason
from cardflow.operators.statements import StatementExtraction
from cardflow.operators.validate import validate_statement_files
from cardflow.plans import jobs
from cardflow.plans.enriched import write_enriched_by_month
from cardflow.plans.warehouse import Warehouse
from cardflow.schemas import LINEAGE_COLUMNS, TRANSACTION_COLUMNS
from cardflow.sources.tables import Tables
from cardflow.streaming import jobs as SJ

from . import bruteforce as B
from .statements import files_frame

NAME = re.compile(r"(?s)^.*\.[pP][dD][fF]\Z")


def stored_files(folder):
    return pq.read_table(os.path.join(folder, "statement_files.parquet")).to_pylist()


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_validate_matches_plain_python(request, spark, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    files = stored_files(folder)
    digests = collections.Counter(hashlib.sha256(f["content"]).hexdigest() for f in files)
    expected = {}
    for f in files:
        name_ok = bool(NAME.match(f["path"].rsplit("/", 1)[-1]))
        out = B.extract_file(f["path"], f["content"])
        text = B.decode(f["content"])
        if not f["content"]:
            status = "empty"
        elif text is None:
            status = "not_utf8"
        elif not out["records"]:
            status = "no_records"
        else:
            status = "ok"
        pages = len(out["pages"]) if text is not None else None
        records = len(out["records"]) if text is not None else None
        rejects = len(out["rejects"]) if name_ok else 0
        expected[f["path"]] = (name_ok, f["length"] == len(f["content"]), status, pages, records, rejects,
                               digests[hashlib.sha256(f["content"]).hexdigest()] - 1)
    got = {r["path"]: tuple(r)[1:] for r in validate_statement_files(Tables(spark, folder).statement_files).collect()}
    assert got == expected


def test_backfill_matches_plain_python(spark, odd_dir):
    t = Tables(spark, odd_dir)
    got = {(r["description"], r["stored_key"]): (r["derived_key"], r["rows"]) for r in M.merchant_key_backfill(t.card_transactions).collect()}
    pairs = collections.Counter(
        (r["description"], r["merchant_key"])
        for r in pq.read_table(os.path.join(odd_dir, "card_transactions.parquet"), columns=["description", "merchant_key"]).to_pylist()
    )
    expected = {}
    for (desc, key), n in pairs.items():
        derived = None if desc is None else B.merchant_key(desc)
        if derived != key:
            expected[(desc, key)] = (derived, n)
    assert got == expected


def test_remainder_dates_and_reject_summary(spark, small_dir):
    ex = StatementExtraction(Tables(spark, small_dir).statement_files)
    counts = {(r["path"], r["page_no"]): r["leftover_dates"] for r in ex.remainders().collect()}
    expected = {}
    for f in stored_files(small_dir):
        if NAME.match(f["path"].rsplit("/", 1)[-1]):
            for path, page_no, _, rest in B.extract_file(f["path"], f["content"])["pages"]:
                expected[(path, page_no)] = sum(bool(B.BARE_DATE.fullmatch(line)) for line in rest.split("\n"))
    assert counts == expected
    summary = {(r["path"], r["reason"]): (r["rejects"], r["pages"]) for r in reject_summary_by_reason(ex.rejects()).collect()}
    rej = collections.defaultdict(list)
    for f in stored_files(small_dir):
        if NAME.match(f["path"].rsplit("/", 1)[-1]):
            for path, page_no, reason, _ in B.extract_file(f["path"], f["content"])["rejects"]:
                rej[(path, reason)].append(page_no)
    assert summary == {k: (len(v), len({p for p in v if p is not None})) for k, v in rej.items()}


def test_export_by_month_round_trip(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    e = enrich(t.card_transactions, t.merchant_dim)
    target = str(tmp_path / "export")
    counts = {r["month"]: r["rows"] for r in write_enriched_by_month(e, target).collect()}
    counts_again = {r["month"]: r["rows"] for r in write_enriched_by_month(e, target).collect()}
    assert counts == counts_again
    expected = collections.Counter(r[0] for r in e.select(F.trunc(F.to_date("posted_at"), "month")).collect())
    assert counts == dict(expected)
    back = spark.read.parquet(target).drop("month")
    assert collections.Counter(tuple(r) for r in back.collect()) == collections.Counter(tuple(r) for r in e.collect())


def test_compaction_keeps_new_file_detection(spark, odd_dir):
    before = {r["path"] for r in jobs.find_new_statement_files(spark, odd_dir).collect()}
    compacted = jobs.compact_ingest_ledger(spark, odd_dir)
    t = Tables(spark, odd_dir)
    from cardflow.operators.ledger import find_new_statement_files

    after = {r["path"] for r in find_new_statement_files(t.statement_files, compacted.select("path", "batch_id")).collect()}
    assert before == after


PAGE = "\n03/02/2024\nCORNER BAKERY 12 OAK\n2%\n$0.25\n$12.50\n04/01/2024\nNEW PLACE 7\n1%\n$0.10\n$10.00\n02/30/2024\nX\n-$1.00"


def test_stream_monitors_match_batch(spark, tmp_path):
    land = str(tmp_path / "landing")
    drops = [
        [("a.pdf", PAGE, dt.datetime(2024, 5, 1)), ("bad.pdf", b"\xff")],  # made-up undecodable bytes
        [("b.pdf", PAGE + "\f\n05/02/2024\nCORNER BAKERY 3\n2%\n$0.20\n$10.00", dt.datetime(2024, 4, 1))],
    ]
    for i, files in enumerate(drops):
        files_frame(spark, files).coalesce(1).write.mode("overwrite").parquet(os.path.join(land, f"drop{i}"))
    dim = spark.createDataFrame([("Corner Bakery", "Corner Bakery", "Dining Out", "", "")], "match_key string, merchant_name string, category string, address string, phone string")
    everything = files_frame(spark, drops[0] + drops[1])
    ex = StatementExtraction(everything)

    wh = Warehouse(spark, str(tmp_path / "wh"))
    enriched = SJ.stream_enriched_transactions(spark, land + "/*", dim, wh, str(tmp_path / "c1"), max_files_per_trigger=1)
    batch_enriched = enrich(ex.transactions(), dim, keep=TRANSACTION_COLUMNS + LINEAGE_COLUMNS)
    assert collections.Counter(tuple(r) for r in enriched.collect()) == collections.Counter(tuple(r) for r in batch_enriched.collect())

    totals = SJ.stream_monthly_category_totals(spark, land + "/*", dim, wh, str(tmp_path / "c2"), max_files_per_trigger=1)
    batch_totals = monthly_spend_by_category(enrich(ex.transactions(), dim)).select("month", "category", "transactions", "amount_total")
    assert collections.Counter(tuple(r) for r in totals.collect()) == collections.Counter(tuple(r) for r in batch_totals.collect())

    alerts = {r["merchant_key"]: (r["first_path"].rsplit("/", 1)[1], r["transactions"]) for r in
              SJ.stream_new_merchant_alerts(spark, land + "/*", dim, wh, str(tmp_path / "c3"), max_files_per_trigger=1).collect()}
    assert alerts == {"New Place": ("b.pdf", 2)}
    log = spark.read.parquet(wh.path("merchant_alert_log")).select("merchant_key").collect()
    assert [r[0] for r in log] == ["New Place"]

    reasons = {r["reason"]: (r["rejects"], r["files"]) for r in
               SJ.stream_rejects_by_reason(spark, land + "/*", wh, str(tmp_path / "c4"), max_files_per_trigger=1).collect()}
    assert reasons == {"decode_error": (1, 1), "bad_date": (2, 2)}


def test_stream_batch_totals_match_sql_style_totals(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    src = str(tmp_path / "tx")
    t.card_transactions.repartition(3).write.parquet(src)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = {r["batch_id"]: tuple(r)[1:] for r in SJ.stream_batch_totals(spark, src, wh, str(tmp_path / "ck"), max_files_per_trigger=1).collect()}
    exp = {r["batch_id"]: tuple(r)[1:] for r in t.card_transactions.groupBy("batch_id").agg(
        F.count(F.lit(1)), F.count_distinct("path"), F.sum("amount"), F.sum("cashback")).collect()}
    assert got == exp


def test_stream_monitors_survive_restart(spark, tmp_path):
    land = str(tmp_path / "landing")
    dim = spark.createDataFrame([("Corner Bakery", "Corner Bakery", "Dining Out", "", "")], "match_key string, merchant_name string, category string, address string, phone string")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    drops = [
        [("a.pdf", PAGE, dt.datetime(2024, 5, 1))],
        [("b.pdf", "\n04/03/2024\nNEW PLACE 9\n1%\n$0.20\n$20.00\n01/05/2023\nOLD SHOP 4\n1%\n$0.05\n$5.00", dt.datetime(2023, 2, 1))],
    ]
    seen = []
    for i, files in enumerate(drops):
        files_frame(spark, files).coalesce(1).write.mode("overwrite").parquet(os.path.join(land, f"drop{i}"))
        totals = SJ.stream_monthly_category_totals(spark, land + "/*", dim, wh, str(tmp_path / "totals"))
        alerts = SJ.stream_new_merchant_alerts(spark, land + "/*", dim, wh, str(tmp_path / "alerts"))
        seen.append(({(r["month"], r["category"]): (r["transactions"], r["amount_total"]) for r in totals.collect()},
                     {r["merchant_key"]: r["transactions"] for r in alerts.collect()}))
    everything = StatementExtraction(files_frame(spark, drops[0] + drops[1]))
    batch = monthly_spend_by_category(enrich(everything.transactions(), dim))
    assert seen[1][0] == {(r["month"], r["category"]): (r["transactions"], r["amount_total"]) for r in batch.collect()}
    assert dt.date(2023, 1, 1) in {m for m, _ in seen[1][0]}
    assert seen[0][1] == {"New Place": 1}
    assert seen[1][1] == {"New Place": 2, "Old Shop": 1}
    log = [r[0] for r in spark.read.parquet(wh.path("merchant_alert_log")).select("merchant_key").collect()]
    assert sorted(log) == ["New Place", "Old Shop"]
