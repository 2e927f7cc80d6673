"""Render random records into statement pages, extract them with Spark, and get the same values back."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardflow.operators.statements import StatementExtraction

from . import bruteforce as B
from .statements import files_frame

CENTS = st.integers(min_value=0, max_value=9_999_999_999).map(lambda c: Decimal(c).scaleb(-2))
DATES = st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31))
# Merchant-like text: letters first, then letters, digits, spaces, commas and a few symbols.
TEXT = st.builds(
    lambda head, tail: head + tail,
    st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijkl", min_size=1, max_size=8),
    st.text(alphabet="ABCXYZ xyz0123456789,&#*'./-", max_size=25),
)


def money(amount: Decimal) -> str:
    return "${:,.2f}".format(amount)


RECORD = st.one_of(
    st.tuples(st.just("payment"), DATES, TEXT, CENTS, st.booleans()),
    st.tuples(st.just("transaction"), DATES, TEXT, CENTS, st.booleans(), st.integers(1, 9)),
    st.tuples(st.just("installment"), DATES, TEXT, CENTS, st.booleans(), st.text(alphabet="0123456789abc", min_size=1, max_size=8)),
)


def render(rec) -> str:
    kind, day, text = rec[0], rec[1].strftime("%m/%d/%Y"), rec[2]
    if kind == "payment":
        return f"\n{day}\n{text}\n{'-' if rec[4] else ''}{money(rec[3])}"
    if kind == "transaction":
        sign = "-" if rec[4] else ""
        cashback = (rec[3] * rec[5] / 100).quantize(Decimal("0.01"))
        return f"\n{day}\n{text}\n{rec[5]}%\n{sign}{money(cashback)}\n{sign}{money(rec[3])}"
    return f"\n{day}\n{text}\n{'-' if rec[4] else ''}{money(rec[3])} \nTRANSACTION #{rec[5]}"


def expected(rec):
    kind, posted, text = rec[0], dt.datetime.combine(rec[1], dt.time()), rec[2].replace(",", "")
    if kind == "payment":
        return kind, (posted, text.strip(" "), rec[3])
    sign = -1 if rec[4] else 1
    if kind == "transaction":
        cashback = (rec[3] * rec[5] / 100).quantize(Decimal("0.01"))
        rate = (Decimal(rec[5]) / 100).quantize(Decimal("0.000001"))
        return kind, (posted, text, B.merchant_key(text), rate, sign * cashback, sign * rec[3])
    return kind, (posted, text, B.installment_id("TRANSACTION #" + rec[5]), sign * rec[3])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(pages=st.lists(st.lists(RECORD, max_size=12), min_size=1, max_size=40))
def test_rendered_records_come_back(spark, pages):
    text = "\f".join("Statement header" + "".join(render(r) for r in page) + "\nPage footer" for page in pages)
    ex = StatementExtraction(files_frame(spark, [("round.pdf", text)]))
    want = {"payment": Counter(), "transaction": Counter(), "installment": Counter()}
    for page in pages:
        for rec in page:
            kind, row = expected(rec)
            want[kind][row] += 1
    got = {
        "payment": Counter(tuple(r) for r in ex.payments().select("posted_at", "description", "amount").collect()),
        "transaction": Counter(tuple(r) for r in ex.transactions().select(
            "posted_at", "description", "merchant_key", "cashback_rate", "cashback", "amount").collect()),
        "installment": Counter(tuple(r) for r in ex.installments().select("posted_at", "location", "installment_id", "amount").collect()),
    }
    assert got == want
    assert ex.rejects().count() == 0
