"""Merchant sketches of a warehouse, kept beside its transactions.

How many distinct merchants a period has cannot be added up from shorter periods, but sketches can
be merged.  One is stored for each batch and day, so any period is answered without
reading transactions, and a new, repeated or removed load costs only its own batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import small_side
from ..operators.sketches import daily_merchant_sketches
from .warehouse import Warehouse, materialize


def refresh_merchant_sketches(wh: Warehouse) -> DataFrame:
    """Bring ``merchant_sketches`` up to date with ``card_transactions``; returns ``batch_id`` of what was out of date.

    A rewritten batch has new files, so the names of its files tell whether its sketches still hold; reading
    them reads no column of the transactions.  A removed batch keeps one row without a day.
    """
    wh.create_tables(["card_transactions"])
    transactions = wh.read("card_transactions")
    names = transactions.select("batch_id", F.col("_metadata.file_name").alias("file")).distinct()
    now = names.groupBy("batch_id").agg(F.sum(F.xxhash64("file") % (1 << 40)).alias("files"))
    known = wh.read("merchant_sketches").groupBy("batch_id").agg(F.max("files").alias("known"))
    now, known = now.alias("n"), known.alias("k")
    both = now.join(known, F.col("n.batch_id").eqNullSafe(F.col("k.batch_id")), "full_outer")
    stale = materialize(both.where("not n.files <=> k.known").select(F.when(F.col("files").isNull(), F.col("k.batch_id")).otherwise(F.col("n.batch_id")).alias("batch_id"), "files"))
    if stale.isEmpty():
        return stale.select("batch_id")
    rows = transactions.alias("t").join(small_side(stale.select("batch_id")).alias("s"), F.col("t.batch_id").eqNullSafe(F.col("s.batch_id")), "left_semi")
    made = daily_merchant_sketches(rows).alias("m")
    # Every stale batch gets a row, also one that has no sketch left: a partition is replaced by what is written to it.
    marks = stale.select(F.lit(None).cast("date").alias("day"), F.lit(None).cast("binary").alias("merchants"), F.lit(0).cast("long").alias("transactions"), "files", "batch_id")
    new = made.withColumn("files", F.lit(None).cast("long")).select(*marks.columns).unionByName(marks)
    wh.rewrite_batches("merchant_sketches", new)
    return stale.select("batch_id")


def merchant_sketches(wh: Warehouse) -> DataFrame:
    """The stored sketches, for :func:`cardflow.operators.sketches.merchants_in_periods`."""
    return wh.read("merchant_sketches").where(F.col("day").isNotNull()).drop("files")
