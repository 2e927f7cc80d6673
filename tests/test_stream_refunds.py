"""Refunds and purchases that arrive in either order, over restarts.  The transactions are made up for the test."""

import datetime as dt
from decimal import Decimal

from cardflow.plans.warehouse import Warehouse
from cardflow.schemas import TRANSACTIONS
from cardflow.streaming.refunds import stream_refund_matching


def test_refunds_match_in_either_order_of_arrival(spark, tmp_path):
    wh, drops, start = Warehouse(spark, str(tmp_path / "wh")), tmp_path / "drops", dt.datetime(2024, 1, 1)

    def arrive(*rows):
        """The transactions arrive and the stream runs again from its checkpoint, as after a restart."""
        made = [(None if d is None else start + dt.timedelta(d), "x", k, None, None, Decimal(n), "p", 0, 0, 1) for k, d, n in rows]
        spark.createDataFrame(made, TRANSACTIONS).coalesce(1).write.mode("append").parquet(str(drops))
        found = stream_refund_matching(spark, str(drops), wh, str(tmp_path / "checkpoint"))
        return {(r["merchant_key"], (r["posted_at"] - start).days): r["days_since_purchase"] for r in found.collect()}

    # One key's purchase comes first, the other's refund; a stray date far ahead must not end the wait.
    assert arrive(("first", 1, 9), ("first", 1, 9), ("later", 20, -5), ("never", 20, -7), ("never", 19, 8), (None, 1, -9), ("first", None, -9), ("first", 65_000, 3)) == {}
    both = {("first", 10): 9, ("later", 20): 12}
    assert arrive(("first", 10, -9), ("first", 10, -9), ("later", 8, 5)) == both
    both["later", 20] = 2  # a closer purchase arrives even later
    assert arrive(("later", 18, 5), ("later", 21, 5)) == both
    # Once the stream is 60 days past a refund it is given up; purchases over 90 days old don't count.
    assert arrive(("other", 85, 1), ("first", 95, -9)) == both | {("never", 20): None}
    assert arrive(("other", 170, 1)) == both | {("never", 20): None, ("first", 95): None}


def test_a_backlog_leaves_only_what_can_still_match_waiting(spark, tmp_path):
    wh, drops, start = Warehouse(spark, str(tmp_path / "wh")), tmp_path / "drops", dt.datetime(2020, 1, 1)
    made = [(start + dt.timedelta(d), "x", "shop", None, None, Decimal(n), "p", 0, 0, 1) for d in range(1000) for n in ((5, -5) if d % 100 == 0 else (5,))]
    spark.createDataFrame(made, TRANSACTIONS).write.parquet(str(drops))
    found = stream_refund_matching(spark, str(drops), wh, str(tmp_path / "checkpoint")).collect()
    assert sorted((r["posted_at"] - start).days for r in found) == [*range(0, 1000, 100)] and {r["days_since_purchase"] for r in found} == {0}
    # Refunds may come for 60 days more, for purchases of the 90 days before them.
    waiting = spark.read.parquet(wh.path("refund_stream_waiting")).collect()
    assert sorted((r["posted_at"] - start).days for r in waiting) == sorted([*range(849, 1000), 900])
    assert not (tmp_path / "checkpoint" / "state").exists()
