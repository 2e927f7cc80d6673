"""Settle charges with payments, first in line against first in line.

Charges and credits of an account are both laid end to end along one line of money.  Wherever a
charge or a credit ends, a stretch ends; each stretch is the money that one charge and one
credit share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .joins import small_side

CHARGE = ["charged_at", "path", "page_no", "record_no", "charge"]
CREDIT = ["paid_at", "credit"]


def account_of_path(statements: DataFrame) -> DataFrame:
    """``path, account_no``: the smallest account that each path was issued for."""
    return statements.where("path is not null").groupBy("path").agg(F.min("account_no").alias("account_no"))


def _in_line(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``account_no, end`` and the row itself: where each amount ends, in cents, when all of an account are laid end to end.

    The account's days are laid in line first and then the rows of each day, so no task gets a whole account.
    """
    rows = rows.select("account_no", F.to_date(columns[0]).alias("day"), (F.col(columns[-1]) * 100).cast("long").alias("cents"), F.struct(*columns).alias(name))
    earlier = Window.partitionBy("account_no").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("account_no", "day").agg(F.sum("cents").alias("total"))
    days = days.select("account_no", "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    in_day = Window.partitionBy("account_no", "day").orderBy(name).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(days, ["account_no", "day"]).select("account_no", (F.col("before") + F.sum("cents").over(in_day)).alias("end"), name)


def _stretches(ends: DataFrame, block_cents: int) -> DataFrame:
    """``account_no, _charge, _credit, cents``: each stretch of an account's line with the charge and the credit that cover it.

    From the far end back, the charge and the credit seen last are those that cover the stretch before an end.  The line is
    cut into blocks of ``block_cents``; each block first learns what covers its far end and where the block before it stops.
    """
    ends = checkpointed(ends.withColumn("block", F.floor(F.col("end") / block_cents)))
    first = lambda name: F.min_by(name, F.when(F.col(name).isNotNull(), F.col("end")))
    blocks = ends.groupBy("account_no", "block").agg(first("_charge").alias("charge"), first("_credit").alias("credit"), F.max("end").alias("stop"))
    back = Window.partitionBy("account_no").orderBy(F.desc("block"))
    beyond = back.rowsBetween(Window.unboundedPreceding, -1)
    edges = blocks.select(
        "account_no", "block", F.last("charge", ignorenulls=True).over(beyond).alias("next_charge"), F.last("credit", ignorenulls=True).over(beyond).alias("next_credit"),
        F.lead("stop", 1, 0).over(back).alias("start"),
    )
    back = Window.partitionBy("account_no", "block").orderBy(F.desc("end"))
    seen = lambda name: F.last(name, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))
    return ends.join(edges, ["account_no", "block"]).select(
        "account_no", F.coalesce(seen("_charge"), "next_charge").alias("_charge"), F.coalesce(seen("_credit"), "next_credit").alias("_credit"),
        (F.col("end") - F.coalesce(F.lead("end").over(back), "start")).alias("cents"),
    ).where("cents > 0")


def payment_allocation(transactions: DataFrame, installments: DataFrame, payments: DataFrame, statements: DataFrame, block_cents: int = 10**8) -> DataFrame:
    """Which credit paid how much of which charge: ``account_no``, ``CHARGE``, ``CREDIT`` and ``allocated``.

    Charges are positive transaction and installment amounts, credits are payments and negative amounts
    of the other two.  Unpaid charges and unused credits stand alone.  An account of any size is spread over many tasks, by
    its days and by blocks of ``block_cents`` along its line of money; the result does not depend on them.
    """
    rows = reduce(DataFrame.unionByName, (
        df.select("posted_at", "path", "page_no", "record_no", F.col("amount").alias("amount"), F.lit(name).alias("kind"))
        for df, name in ((transactions, "charge"), (installments, "charge"), (payments, "payment"))
    )).where("posted_at is not null and amount <> 0 and (kind = 'charge' or amount > 0)")
    rows = rows.join(small_side(account_of_path(statements), computed=True), "path").where("account_no is not null")
    charged = F.col("kind") == "charge"
    charges = rows.where(charged & (F.col("amount") > 0)).withColumnsRenamed({"posted_at": "charged_at", "amount": "charge"})
    credits = rows.where(~charged | (F.col("amount") < 0)).select("account_no", F.col("posted_at").alias("paid_at"), F.abs("amount").cast("decimal(10,2)").alias("credit"))
    ends = _in_line(charges, CHARGE, "_charge").unionByName(_in_line(credits, CREDIT, "_credit"), allowMissingColumns=True)
    return _stretches(ends, block_cents).select("account_no", "_charge.*", "_credit.*", (F.col("cents") / F.lit(100)).cast("decimal(10,2)").alias("allocated"))


PAYMENT_ALLOCATION_SQL = """
WITH accounts AS (SELECT path, min(account_no) AS account_no FROM account_statements WHERE path IS NOT NULL GROUP BY path),
r AS (
  SELECT account_no, posted_at, path, page_no, record_no, amount, paid FROM (
    SELECT posted_at, path, page_no, record_no, amount, false AS paid FROM card_transactions
    UNION ALL SELECT posted_at, path, page_no, record_no, amount, false FROM card_installments
    UNION ALL SELECT posted_at, path, page_no, record_no, amount, true FROM card_payments WHERE amount > 0)
  JOIN accounts USING (path) WHERE posted_at IS NOT NULL),
charges AS (
  SELECT *, sum(amount) OVER (PARTITION BY account_no ORDER BY posted_at NULLS FIRST, path NULLS FIRST, page_no NULLS FIRST, record_no NULLS FIRST, amount ROWS UNBOUNDED PRECEDING) AS e
  FROM r WHERE NOT paid AND amount > 0),
credits AS (
  SELECT account_no, posted_at, abs(amount) AS credit,
         sum(abs(amount)) OVER (PARTITION BY account_no ORDER BY posted_at, abs(amount) ROWS UNBOUNDED PRECEDING) AS e
  FROM r WHERE paid OR amount < 0),
totals AS (SELECT account_no, coalesce(c.t, 0) AS charged, coalesce(d.t, 0) AS settled
  FROM (SELECT account_no, max(e) AS t FROM charges GROUP BY 1) c FULL JOIN (SELECT account_no, max(e) AS t FROM credits GROUP BY 1) d USING (account_no))
SELECT c.account_no, c.posted_at AS charged_at, path, page_no, record_no, amount AS charge, d.posted_at AS paid_at, credit,
       (least(c.e, d.e) - greatest(c.e - amount, d.e - credit))::DECIMAL(10,2) AS allocated
FROM charges c JOIN credits d ON c.account_no = d.account_no AND c.e - amount < d.e AND d.e - credit < c.e
UNION ALL
SELECT account_no, posted_at, path, page_no, record_no, amount, NULL, NULL, least(amount, e - settled)::DECIMAL(10,2)
FROM charges JOIN totals USING (account_no) WHERE e > settled
UNION ALL
SELECT account_no, NULL, NULL, NULL, NULL, NULL, posted_at, credit, least(credit, e - charged)::DECIMAL(10,2)
FROM credits JOIN totals USING (account_no) WHERE e > charged
"""
