"""Refunds matched with their purchases while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.warehouse import Warehouse
from ..schemas import TRANSACTIONS
from .jobs import _run, read_epochs, write_epoch
from .sources import table_stream

CHARGE = ["merchant_key", "posted_at", "amount"]
CHARGE_SCHEMA = "merchant_key string, posted_at timestamp, amount decimal(10,2), epoch long"
LATEST_SCHEMA = "latest long, epoch long"
REFUND_MATCH_SCHEMA = "merchant_key string, posted_at timestamp, amount decimal(10,2), matched_purchase_at timestamp, epoch long"

# In microseconds, as the ends of the waits are.
_DAY = 24 * 60 * 60 * 1_000_000
_YEAR_ONE = -719_162 * _DAY


def refund_matches(waiting: DataFrame, arrived: DataFrame, days_to_refund: int, open_since: F.Column, open_until: F.Column) -> DataFrame:
    """``merchant_key, posted_at, amount, matched_purchase_at`` that the transactions ``arrived`` add to those ``waiting``.

    A refund has one row for each day on which its amount was charged at its key in the ``days_to_refund``
    days before it, or one without a purchase once none can come any more: refunds from ``open_since`` on were
    open so far, and those before ``open_until`` no longer are.  Equal refunds of one day count as one, and so do
    equal purchases: a busy key adds at most one row a day and amount.
    """
    both = waiting.select(*CHARGE, F.lit(False).alias("new")).unionByName(arrived.select(*CHARGE, F.lit(True).alias("new")))
    distinct = lambda side: side.groupBy(*CHARGE).agg(F.min("new").alias("new"))
    refunds = distinct(both.where("amount < 0").where(F.col("posted_at") >= open_since)).alias("r")
    purchases = distinct(both.where("amount > 0")).alias("p")
    same = F.expr(f"""r.merchant_key = p.merchant_key AND r.amount = -p.amount
        AND p.posted_at <= r.posted_at AND p.posted_at >= r.posted_at - INTERVAL {days_to_refund} DAYS""")
    told = F.when(F.col("p.posted_at").isNull(), F.col("r.posted_at") < open_until).otherwise(F.col("r.new") | F.col("p.new"))
    return refunds.join(purchases, same, "left_outer").where(told).select(*(f"r.{c}" for c in CHARGE), F.col("p.posted_at").alias("matched_purchase_at"))


def stream_refund_matching(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str, days_to_refund: int = 90,
                           late_days: int = 60, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct refund with the latest purchase that it can belong to, whichever of the two arrives first.

    A refund appears when its purchase is known, or without one when the stream is ``late_days`` past it;
    until then it is still open.  Transactions that arrive more than ``late_days`` after later ones were read
    take no part.  Each micro-batch stores those of its transactions that later ones can still match, so a
    backlog of years leaves a few months waiting.  They survive a restart, and a micro-batch that is
    replayed replaces its own rows.
    """
    def process(batch: DataFrame, epoch: int) -> None:
        # A date still to come is a misread one.  It would end the wait of every real transaction.
        rows = batch.where("merchant_key is not null and amount <> 0 and posted_at <= current_timestamp()").select(*CHARGE)
        write_epoch(wh, "refund_stream_latest", rows.agg(F.max(F.unix_micros("posted_at")).alias("latest")), epoch)
        latest = read_epochs(wh, "refund_stream_latest", LATEST_SCHEMA).where(F.col("epoch") <= epoch)
        before, now = latest.agg(F.max(F.when(F.col("epoch") < epoch, F.col("latest"))), F.max("latest")).first()
        days_before = lambda last, days: F.timestamp_micros(F.lit((_YEAR_ONE if last is None else last) - days * _DAY))
        closed, closes = days_before(before, late_days), days_before(now, late_days)
        arrived = rows.where(F.col("posted_at") > closed)
        waiting = read_epochs(wh, "refund_stream_waiting", CHARGE_SCHEMA).where(F.col("epoch") < epoch).where(F.col("posted_at") >= days_before(before, late_days + days_to_refund))
        write_epoch(wh, "refund_matches", refund_matches(waiting, arrived, days_to_refund, closed, closes), epoch)
        write_epoch(wh, "refund_stream_waiting", arrived.where(F.col("posted_at") >= days_before(now, late_days + days_to_refund)).distinct(), epoch)

    _run(table_stream(spark, source, TRANSACTIONS, max_files_per_trigger).writeStream.foreachBatch(process), checkpoint)
    found = read_epochs(wh, "refund_matches", REFUND_MATCH_SCHEMA).groupBy("merchant_key", "posted_at", "amount").agg(F.max("matched_purchase_at").alias("matched_purchase_at"))
    return found.withColumn("days_since_purchase", F.timestamp_diff("DAY", "matched_purchase_at", "posted_at").cast("int"))


STREAM_REFUND_MATCHING_SQL = """
WITH t AS (SELECT DISTINCT merchant_key, posted_at, amount FROM card_transactions WHERE merchant_key IS NOT NULL AND posted_at <= now()),
m AS (
  SELECT r.*, max(p.posted_at) AS matched_purchase_at
  FROM t r LEFT JOIN t p ON p.merchant_key = r.merchant_key AND p.amount = -r.amount
    AND p.posted_at BETWEEN r.posted_at - INTERVAL 90 DAYS AND r.posted_at
  WHERE r.amount < 0 GROUP BY ALL)
SELECT *, date_sub('day', matched_purchase_at, posted_at)::INTEGER AS days_since_purchase
FROM m WHERE matched_purchase_at IS NOT NULL OR posted_at < (SELECT max(posted_at) FROM t WHERE amount <> 0) - INTERVAL 60 DAYS
"""
