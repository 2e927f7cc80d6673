"""Approximate answers with stated error bounds, from Spark's mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are combined map-side like any partial
aggregate, so a hot group costs one small sketch, not its rows.  Sketches of
single days can also be stored and merged later, for any period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from .joins import small_side

# Relative standard deviation of the distinct-count sketch.  At 1% the 5%
# error bound is five standard deviations.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error is at most 1/accuracy of the group
# (0.01% here, against a stated bound of 1%).
QUANTILE_ACCURACY = 10_000
# A stored sketch has 2^14 registers of a byte at most (a day with few merchants takes far
# less); its relative standard deviation is 0.8%, also after merging.
STORED_SKETCH_BITS = 14


def approx_distinct_merchants_by_month(transactions: DataFrame) -> DataFrame:
    t = transactions.where(F.col("posted_at").isNotNull() & F.col("merchant_key").isNotNull())
    return t.groupBy(C.month_start("posted_at").alias("month")).agg(
        F.approx_count_distinct("merchant_key", DISTINCT_RSD).cast("double").alias("distinct_keys_estimate"),
        F.count(F.lit(1)).alias("transactions"),
    )


def approx_amount_quantiles_by_category(enriched: DataFrame) -> DataFrame:
    e = enriched.where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = e.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "category", "rows",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
    )


def approx_top_merchants(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the rows with a key.

    Counts come from a partial (map-side) aggregation, so they are exact and
    the hot keys cost one counter per task; the threshold is a scalar subquery.
    """
    t = transactions.where(F.col("merchant_key").isNotNull())
    total = t.select(F.count(F.lit(1))).scalar()
    counts = t.groupBy("merchant_key").agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counts.where(F.col("estimated_rows") >= total * F.lit(share))


APPROX_TOP_MERCHANTS_SQL = """
SELECT merchant_key, count(*) AS estimated_rows FROM card_transactions
WHERE merchant_key IS NOT NULL GROUP BY merchant_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM card_transactions WHERE merchant_key IS NOT NULL)
"""


def daily_merchant_sketches(transactions: DataFrame) -> DataFrame:
    """``batch_id, day, merchants, transactions``: a sketch of the merchant keys of each batch and day.

    Rows without a date or key are left out.  Keys count by their hash, since sketches skip empty text.
    """
    t = transactions.where(F.col("posted_at").isNotNull() & F.col("merchant_key").isNotNull())
    return t.groupBy("batch_id", F.to_date("posted_at").alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("merchant_key"), STORED_SKETCH_BITS).alias("merchants"), F.count(F.lit(1)).alias("transactions")
    )


def merchants_in_periods(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct merchant keys and exact rows of each period, from daily sketches alone.

    ``periods`` has ``period_start`` and ``period_end`` (dates, both included) and may overlap; other columns are kept.
    A period without transactions, or one that ends before it starts, has zeros.
    """
    first, last = (sketches.select(edge("day")).scalar() for edge in (F.min, F.max))
    bounds = periods.select("period_start", "period_end").distinct().select("*", F.greatest("period_start", first).alias("from"), F.least("period_end", last).alias("to"))
    days = bounds.where("period_start <= period_end and from <= to").select("period_start", "period_end", F.explode(F.sequence("from", "to")).alias("day"))
    merged = sketches.join(small_side(days), "day").groupBy("period_start", "period_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("estimate"), F.sum("transactions").alias("rows")
    )
    found = periods.join(merged, ["period_start", "period_end"], "left")
    return found.select(*periods.columns, F.coalesce("estimate", F.lit(0)).cast("double").alias("distinct_keys_estimate"), F.coalesce("rows", F.lit(0)).alias("transactions"))


def calendar_periods(sketches: DataFrame) -> DataFrame:
    """``period, period_start, period_end``: every month, quarter and year that has transactions, and the whole time."""
    days = sketches.where(F.col("day").isNotNull()).select("day").distinct()
    units = {"month": 1, "quarter": 3, "year": 12}
    starts = F.explode(F.array(*(F.struct(F.lit(u).alias("period"), F.trunc("day", u).alias("period_start"), F.lit(n).alias("months")) for u, n in units.items())))
    calendar = days.select(starts.alias("p")).select("p.*").distinct()
    whole = days.agg(F.lit("all").alias("period"), F.min("day").alias("period_start"), F.max("day").alias("period_end")).where("period_start is not null")
    return calendar.select("period", "period_start", F.date_sub(F.add_months("period_start", F.col("months")), 1).alias("period_end")).unionByName(whole)
