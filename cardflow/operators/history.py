"""The merchant dimension over time, and transactions enriched as of their date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import MERCHANT_COLUMNS, TRANSACTION_COLUMNS
from .joins import fits_broadcast

HISTORY_COLUMNS = [*MERCHANT_COLUMNS, "valid_from", "valid_to"]
_SALTS = 16


def start_history(dim: DataFrame) -> DataFrame:
    """The history of a dimension that has not changed yet: every distinct row holds at any time."""
    open_ended = F.lit(None).cast("timestamp")
    return dim.select(*MERCHANT_COLUMNS).distinct().withColumns({"valid_from": open_ended, "valid_to": open_ended})


def change_history(history: DataFrame, dim: DataFrame, changed_at: dt.datetime) -> DataFrame:
    """The history after the dimension became ``dim`` at ``changed_at``.

    Rows that ``dim`` no longer has end then, its new rows begin, and all others stay as they are.  A
    row that comes back later begins a period of its own.
    """
    now = F.lit(changed_at).cast("timestamp")
    current = history.where("valid_to is null").select(*MERCHANT_COLUMNS, "valid_from", F.lit(True).alias("had"), F.lit(False).alias("has"))
    given = dim.select(*MERCHANT_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(False).alias("had"), F.lit(True).alias("has"))
    rows = current.unionByName(given).groupBy(*MERCHANT_COLUMNS).agg(F.max("valid_from").alias("valid_from"), F.max("had").alias("had"), F.max("has").alias("has"))
    changed = rows.select(*MERCHANT_COLUMNS, F.when(F.col("had"), F.col("valid_from")).otherwise(now).alias("valid_from"), F.when(~F.col("has"), now).alias("valid_to"))
    return history.where("valid_to is not null").select(*HISTORY_COLUMNS).unionByName(changed)


def enrich_as_of_date(transactions: DataFrame, history: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Left outer join of each transaction to the mappings of its key that held when it was posted.

    A transaction without a date counts as later than all changes.  If the history is too large to
    broadcast, transactions are dealt out over copies of it, so that a key with very many of them is no task of its own.
    """
    t, h = transactions.select(*(keep or TRANSACTION_COLUMNS)), history.select(*HISTORY_COLUMNS)
    columns = t.columns
    if fits_broadcast(h):
        h, same = F.broadcast(h), F.lit(True)
    else:
        t = t.withColumn("_copy", F.pmod(F.xxhash64(*columns), F.lit(_SALTS)).cast("int"))
        h = h.withColumn("_of", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        same = t["_copy"] == h["_of"]
    begun = h["valid_from"].isNull() | t["posted_at"].isNull() | (t["posted_at"] >= h["valid_from"])
    goes_on = h["valid_to"].isNull() | (t["posted_at"] < h["valid_to"])
    return t.join(h, (t["merchant_key"] == h["match_key"]) & same & begun & goes_on, "left").select(*(t[c] for c in columns), *(h[c] for c in HISTORY_COLUMNS))


ENRICH_AS_OF_DATE_SQL = """
WITH old AS (SELECT DISTINCT * FROM merchant_dim_earlier), new AS (SELECT DISTINCT * FROM merchant_dim),
history AS (
  SELECT *, NULL::TIMESTAMPTZ AS valid_from, NULL::TIMESTAMPTZ AS valid_to FROM (SELECT * FROM old INTERSECT SELECT * FROM new)
  UNION ALL SELECT *, TIMESTAMPTZ '2024-07-01 00:00:00+00', NULL FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
  UNION ALL SELECT *, NULL, TIMESTAMPTZ '2024-07-01 00:00:00+00' FROM (SELECT * FROM old EXCEPT SELECT * FROM new))
SELECT t.posted_at, t.description, t.merchant_key, t.cashback_rate, t.cashback, t.amount, h.*
FROM card_transactions t LEFT JOIN history h ON t.merchant_key = h.match_key
  AND coalesce(t.posted_at, 'infinity') >= coalesce(h.valid_from, '-infinity')
  AND (h.valid_to IS NULL OR coalesce(t.posted_at, 'infinity') < h.valid_to)
"""
