"""Sketches stored per batch and day, and what periods merge from them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardflow.operators import sketches as K
from cardflow.plans import jobs
from cardflow.plans import period_sketches as PS
from cardflow.plans.warehouse import Warehouse
from cardflow.schemas import TRANSACTIONS
from cardflow.sources.tables import read_table

from .oracle import sql_rows

EXACT = """
WITH t AS (SELECT merchant_key, timezone('UTC', posted_at)::DATE AS day FROM card_transactions WHERE posted_at IS NOT NULL AND merchant_key IS NOT NULL),
p AS (SELECT u AS period, CASE WHEN u = 'all' THEN (SELECT min(day) FROM t) ELSE date_trunc(u, day)::DATE END AS period_start, merchant_key
      FROM t, (VALUES ('month'), ('quarter'), ('year'), ('all')) AS v(u) WHERE u <> 'all'
      UNION ALL SELECT 'all', (SELECT min(day) FROM t), merchant_key FROM t)
SELECT period, period_start, count(DISTINCT merchant_key) AS keys, count(*) AS transactions FROM p GROUP BY ALL
"""


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_periods_are_within_five_percent(request, spark, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact = {(p, s): (k, n) for p, s, k, n in sql_rows(folder, EXACT, ["period", "period_start", "keys", "transactions"])}
    found = {(r["period"], r["period_start"]): r for r in jobs.stored_period_sketches(spark, folder).collect()}
    assert found.keys() == exact.keys() and len(found) > 12
    for period, (keys, rows) in exact.items():
        assert abs(found[period]["distinct_keys_estimate"] - keys) <= 0.05 * keys and found[period]["transactions"] == rows


def transactions(spark, *rows):
    return spark.createDataFrame([(d and dt.datetime(2024, 1, d), "x", k, None, None, None, None, None, None, b) for d, k, b in rows], TRANSACTIONS)


def test_only_changed_batches_are_sketched_again(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    periods = spark.createDataFrame([("days", dt.date(2024, 1, 2), dt.date(2024, 1, 3)), ("ever", dt.date(1, 1, 1), dt.date(9999, 12, 31)),
                                     ("before", dt.date(2023, 1, 1), dt.date(2023, 2, 1)), ("turned", dt.date(2024, 1, 3), dt.date(2024, 1, 1))],
                                    "name string, period_start date, period_end date")

    def refreshed():
        again = {r[0] for r in PS.refresh_merchant_sketches(wh).collect()}
        found = K.merchants_in_periods(PS.merchant_sketches(wh), periods).collect()
        counts = {r["name"]: (r["distinct_keys_estimate"], r["transactions"]) for r in found}
        assert counts.pop("before") == counts.pop("turned") == (0, 0)
        return again, counts

    assert refreshed() == (set(), {"days": (0, 0), "ever": (0, 0)})
    wh.replace("card_transactions", transactions(spark, (1, "a", 1), (2, "a", 1), (2, "b", 2), (3, "b", 2), (3, "", None), (None, "z", None), (4, None, 3)))
    assert refreshed() == ({1, 2, 3, None}, {"days": (3, 4), "ever": (3, 5)})
    assert refreshed() == (set(), {"days": (3, 4), "ever": (3, 5)})
    wh.write_batch("card_transactions", transactions(spark, (2, "c", 2), (9, "d", 2)), 2)  # the batch is loaded again
    assert refreshed() == ({2}, {"days": (3, 3), "ever": (4, 5)})
    wh.write_batch("card_transactions", transactions(spark), 1)  # the batch is removed
    assert refreshed() == ({1}, {"days": (2, 2), "ever": (3, 3)})
    assert refreshed()[0] == set()


def test_periods_are_answered_without_transactions(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace("card_transactions", read_table(spark, small_dir, "card_transactions").select(*TRANSACTIONS.fieldNames()))
    PS.refresh_merchant_sketches(wh)
    sketches = PS.merchant_sketches(wh)
    read = K.merchants_in_periods(sketches, K.calendar_periods(sketches)).inputFiles()
    assert read and all("/merchant_sketches/" in f for f in read)
    assert sketches.select(F.max(F.length("merchants"))).first()[0] <= (1 << K.STORED_SKETCH_BITS) + 64
