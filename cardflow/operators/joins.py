"""Join and ranking helpers that keep plans distributed at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

# Largest side, in rows, that is ever broadcast.  The merchant dimension is
# hand-curated (thousands of rows); anything past this bound is shuffle-joined
# and AQE's skew handling splits hot keys.
BROADCAST_ROW_LIMIT = 2_000_000
# Largest side in bytes, as text: a limit for long paths and wide rows.
BROADCAST_BYTE_LIMIT = 128 << 20


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, computed: bool = False) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The bound is proven by a bounded count (it stops reading after
    ``max_rows + 1`` rows), not assumed from file sizes.  With ``computed``
    the frame (an aggregate over a large table) is first checkpointed to the
    shared checkpoint folder, so the count and the join read one stored
    result instead of computing the aggregate twice.
    """
    if computed:
        df = checkpointed(df)
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``BROADCAST_BYTE_LIMIT`` bytes (one bounded pass)."""
    size = F.octet_length(F.to_json(F.struct(*df.columns))) if df.columns else F.lit(0)
    found = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    return found["rows"] <= max_rows and found["bytes"] <= BROADCAST_BYTE_LIMIT


def global_row_number(df: DataFrame, order: list, name: str = "row_number") -> DataFrame:
    """Add a 1-based global row number in ``order`` without a single-task window.

    The frame is range-partitioned and sorted by Spark, checkpointed to the
    shared checkpoint folder so every use sees the same partitions, then each
    row gets its partition's offset (from a per-partition count, one row per
    partition) plus its position within the partition.
    """
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sorted_df = checkpointed(sorted_df)
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset", "_first")
    numbered = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    )
    return numbered.drop("_pid", "_mid", "_offset", "_first")
