"""Record layouts, typing and rejects on hand-built pages and on the stored statement files."""

import collections
import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cardflow.functions.columns import glob_to_regex
from cardflow.operators.statements import StatementExtraction
from cardflow.sources.statements import list_statement_files
from cardflow.sources.tables import read_table

from . import bruteforce as B
from .statements import files_frame

D = Decimal

ALL_KINDS_PAGE = (
    "Statement"
    "\n03/01/2024\n ACH Deposit \n-$1,250.00"
    "\n03/02/2024\nCORNER BAKERY 12 OAK ST, DOVER\n2%\n$0.25\n$12.50"
    "\n03/03/2024\nDevice Store\n$1,099.00 \nTRANSACTION #00a7f3c9"
    "\nEnd of page"
)


def extract(spark, pages):
    content = "\f".join(pages)
    return StatementExtraction(files_frame(spark, [("s.pdf", content)]))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_one_record_of_each_kind(spark):
    ex = extract(spark, [ALL_KINDS_PAGE])
    assert rows(ex.payments(), "posted_at", "description", "amount") == [(dt.datetime(2024, 3, 1), "ACH Deposit", D("1250.00"))]
    assert rows(ex.transactions(), "description", "merchant_key", "cashback_rate", "cashback", "amount") == [
        ("CORNER BAKERY 12 OAK ST DOVER", "Corner Bakery", D("0.020000"), D("0.25"), D("12.50"))
    ]
    assert rows(ex.installments(), "location", "installment_id", "amount") == [("Device Store", "7f3c9", D("1099.00"))]
    assert ex.rejects().count() == 0


@pytest.mark.parametrize(
    "page,kind,expected",
    [
        # A deletion joins text into a new payment match.
        ("\n03/06/2024\nORPHAN\n03/07/2024\nSHOP 1\n1%\n$0.10\n$10.00\n$77.00", "payment", [("ORPHAN", D("77.00"))]),
        # A refund printed without a rate line is a payment.
        ("\n03/04/2024\nSHOE HUT 9\n-$40.00", "payment", [("SHOE HUT 9", D("40.00"))]),
        # No whitespace after the amount: not an installment, so a payment.
        ("\n03/03/2024\nDevice Store\n$99.00\nTRANSACTION #12", "payment", [("Device Store", D("99.00"))]),
        # Identical records all stay.
        ("\n03/05/2024\nACH\n-$5.00\n03/05/2024\nACH\n-$5.00", "payment", [("ACH", D("5.00")), ("ACH", D("5.00"))]),
        # Carriage return inside a description.
        ("\n03/05/2024\nA\rB\n-$5.00", "payment", [("A\rB", D("5.00"))]),
    ],
)
def test_payment_layout_cases(spark, page, kind, expected):
    ex = extract(spark, [page])
    assert sorted(rows(ex.payments(), "description", "amount")) == sorted(expected)


def test_refund_with_rate_keeps_sign(spark):
    ex = extract(spark, ["\n03/04/2024\nSHOE HUT 9\n1%\n-$0.40\n-$40.00"])
    assert rows(ex.transactions(), "cashback", "amount") == [(D("-0.40"), D("-40.00"))]


@pytest.mark.parametrize(
    "line,expected",
    [("$99.00 \nTRANSACTION #007", ""), ("$99.00\xa0\nTRANSACTION\xa0#12", "12")],
)
def test_installment_ids(spark, line, expected):
    ex = extract(spark, ["\n03/03/2024\nDevice Store\n" + line])
    assert rows(ex.installments(), "installment_id", "amount") == [(expected, D("99.00"))]


@pytest.mark.parametrize(
    "pages,reason",
    [
        (["\n03/05/2024\nSHOP 1\n10%\n$1.00\n$10.00"], "unmatched"),
        (["03/05/2024\nACH\n-$5.00"], "unmatched"),
        (["\n03/05/2024\nSHOP\nUNIT 2\n1%\n$0.10\n$10.00"], "unmatched"),
        (["\n03/05/2024\nACH", "\n-$5.00"], "unmatched"),
        (["\n03/05/2024\nACH\n+$5.00"], "unmatched"),
        (["\n02/30/2024\nACH\n-$5.00"], "bad_date"),
        (["\n03/05/2024\nACH\n-$100,000,000.00"], "bad_amount"),
        (["\n03/03/2024\nDevice Store\n$99.00\n\nTRANSACTION #12"], "bad_field_count"),
    ],
)
def test_rejects(spark, pages, reason):
    ex = extract(spark, pages)
    got = [r["reason"] for r in ex.rejects().collect()]
    assert got == [reason]
    assert ex.payments().count() + ex.transactions().count() + ex.installments().count() == 0


def test_empty_pages_give_typed_empty_frames(spark):
    ex = extract(spark, ["", ""])
    assert ex.pages.count() == 2
    for df in (ex.payments(), ex.transactions(), ex.installments()):
        assert df.count() == 0
    assert dict(ex.transactions().dtypes)["cashback_rate"] == "decimal(14,6)"


def test_undecodable_and_empty_files_are_decode_errors(spark):
    # Deliberately invalid UTF-8 bytes, made up for the test.
    files = files_frame(spark, [("bad.pdf", b"\xff\xfe\x00"), ("empty.pdf", b""), ("ok.pdf", ALL_KINDS_PAGE)])
    ex = StatementExtraction(files)
    got = sorted((r["path"].rsplit("/", 1)[1], r["reason"], r["page_no"]) for r in ex.rejects().collect())
    assert got == [("bad.pdf", "decode_error", None), ("empty.pdf", "decode_error", None)]
    outcomes = {r["path"].rsplit("/", 1)[1]: (r["status"], r["transactions"]) for r in ex.file_outcomes().collect()}
    assert outcomes == {"bad.pdf": ("decode_error", 0), "empty.pdf": ("decode_error", 0), "ok.pdf": ("loaded", 1)}


def test_pages_split_at_form_feeds(spark):
    ex = extract(spark, ["a", "", "b\n", ""])
    assert rows(ex.pages.orderBy("page_no"), "page_no", "text") == [(0, "a"), (1, ""), (2, "b\n"), (3, "")]


@pytest.mark.parametrize(
    "description,key",
    [
        ("TST* NOODLE BAR #44", "Tst Noodle Bar"),
        ("SALT & PINE 8 ELM", "Salt  Pine"),
        ("SHOP.EXAMPLE/BILL 800", "Shop.example/bill"),
        ("JO'S WASH-N-GO 5", "Jos Washngo"),
        ("CAFÉ UNO 3", "Caf Uno"),
        ("B2B SUPPLY 7", "B"),
        ("24 HOUR GYM", ""),
        ("NO DIGITS HERE", ""),
        ("OLD\rNEW SHOP 5", "New Shop"),
        ("TAB\tNAME 1", "Tab\tname"),
    ],
)
def test_merchant_keys(spark, description, key):
    ex = extract(spark, [f"\n03/02/2024\n{description}\n2%\n$0.25\n$12.50"])
    assert rows(ex.transactions(), "merchant_key") == [(key,)]
    assert B.merchant_key(description) == key


def test_glob_matches_names_only(spark):
    names = ["a.pdf", "B.PDF", "x (1).Pdf", "notes_pdf_x.txt", "a.pdf.txt", "dir.pdf/inner.txt"]
    files = files_frame(spark, [(n, "x") for n in names])
    listed = sorted(r["path"].rsplit("/", 1)[1] for r in list_statement_files(files).collect())
    assert listed == ["B.PDF", "a.pdf", "x (1).Pdf"]
    assert glob_to_regex("*.txt").endswith("\\z")


def _brute_force(folder):
    rows_ = pq.read_table(os.path.join(folder, "statement_files.parquet")).to_pylist()
    pat = __import__("re").compile(r"(?s)^.*\.[pP][dD][fF]\Z")
    out = collections.defaultdict(list)
    for r in rows_:
        if pat.match(r["path"].rsplit("/", 1)[-1]):
            for k, v in B.extract_file(r["path"], r["content"]).items():
                out[k] += v
    return out


def _canon(rows_):
    return collections.Counter(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows_)


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_stored_statements_match_plain_python(request, spark, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    expected = _brute_force(folder)
    ex = StatementExtraction(read_table(spark, folder, "statement_files"))
    got = {
        "payment": ex.payments(), "transaction": ex.transactions(), "installment": ex.installments(),
        "rejects": ex.rejects(), "records": ex.records,
    }
    for kind, df in got.items():
        assert _canon([tuple(r) for r in df.collect()]) == _canon(expected[kind]), kind
    remainders = {(r["path"], r["page_no"]): r["remainder"] for r in ex.remainders().collect()}
    assert remainders == {(p, n): rest for p, n, _, rest in expected["pages"]}
