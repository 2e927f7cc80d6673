"""Charges settled with credits, on accounts that are split into many blocks."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from cardflow.operators import allocation
from cardflow.schemas import INSTALLMENTS, TRANSACTIONS
from cardflow.sources.tables import read_table

from .oracle import assert_same_rows, spark_rows, sql_rows


@pytest.mark.parametrize("block_cents", [1, 5_000, 10**6])
def test_blocks_do_not_change_the_result(spark, odd_dir, block_cents):
    tables = (read_table(spark, odd_dir, t) for t in ("card_transactions", "card_installments", "card_payments", "account_statements"))
    found = allocation.payment_allocation(*tables, block_cents=block_cents)
    assert_same_rows(spark_rows(found), sql_rows(odd_dir, allocation.PAYMENT_ALLOCATION_SQL, found.columns))


def test_one_large_account_settles_first_in_first_out(spark):
    rng = random.Random(8)
    day = lambda: dt.datetime(2024, 1, rng.randrange(1, 9))
    charges = sorted((day(), "p", 0, i, Decimal(rng.randrange(1, 900)) / 100) for i in range(400))
    paid = sorted((day(), Decimal(rng.randrange(1, 2_000)) / 100) for _ in range(150))
    tx = spark.createDataFrame([(d, "x", "k", None, None, n, p, page, i, 1) for d, p, page, i, n in charges], TRANSACTIONS)
    pay = spark.createDataFrame([(d, "x", n) for d, n in paid], "posted_at timestamp, description string, amount decimal(10,2)").selectExpr("*", "'p' as path", "0 as page_no", "0 as record_no")
    statements = spark.createDataFrame([(1, "p")], "account_no long, path string")
    found = allocation.payment_allocation(tx, spark.createDataFrame([], INSTALLMENTS), pay, statements, block_cents=3_000)

    expected, owed, left = Counter(), [c[-1] for c in charges], [p[-1] for p in paid]
    c = p = 0
    while c < len(charges) and p < len(paid):
        share = min(owed[c], left[p])
        expected[(1, *charges[c], *paid[p], share)] += 1
        owed[c], left[p] = owed[c] - share, left[p] - share
        c, p = c + (not owed[c]), p + (not left[p])
    expected.update((1, *charges[i], None, None, owed[i]) for i in range(c, len(charges)))
    expected.update((1, None, None, None, None, None, *paid[i], left[i]) for i in range(p, len(paid)))
    assert Counter(map(tuple, found.collect())) == expected
