"""The enriched transaction table: full rebuild, incremental refresh and export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..operators.joins import small_side
from ..operators.merchants import enrich
from ..schemas import MERCHANT_COLUMNS, MERCHANTS, TRANSACTION_COLUMNS, TRANSACTIONS
from .warehouse import Warehouse, materialize

ENRICHED_COLUMNS = TRANSACTION_COLUMNS + MERCHANT_COLUMNS
ENRICHED = "transactions_enriched"
REPLACED = "transactions_enriched_replaced"
DIM_SNAPSHOT = "transactions_enriched_dim"

# What each run replaced: the rows that earlier runs stored for a merchant key or for a batch.
REPLACED_SCHEMA = "merchant_key string, batch_id long, run int"


def _store_run(transactions: DataFrame, dim: DataFrame, wh: Warehouse, run: int) -> None:
    out = enrich(transactions, dim, keep=TRANSACTION_COLUMNS + ["batch_id"])
    out.write.mode("overwrite").parquet(f"{wh.path(ENRICHED)}/run={run}")
    dim.write.mode("overwrite").parquet(f"{wh.path(DIM_SNAPSHOT)}/run={run}")


def _store_replaced(replaced: DataFrame, wh: Warehouse, run: int) -> None:
    """Note what ``run`` replaced, which makes its rows visible.  An empty row says that the run is complete."""
    mark = wh.spark.range(1).selectExpr("cast(null as string) as merchant_key", "cast(null as long) as batch_id")
    replaced.unionByName(mark).coalesce(1).write.mode("overwrite").parquet(f"{wh.path(REPLACED)}/run={run}")


def rebuild_enriched(transactions: DataFrame, dim: DataFrame, wh: Warehouse) -> DataFrame:
    """Replace the enriched table of ``wh`` in full from the transactions and dimension.

    The dimension used is kept as a snapshot for the next incremental refresh.
    A rebuild that stops part-way leaves no readable table and is run again.
    """
    dim = materialize(dim.select(*MERCHANT_COLUMNS))
    for name, schema in ((REPLACED, REPLACED_SCHEMA), (ENRICHED, _stored_schema())):
        empty = wh.spark.createDataFrame([], schema)
        empty.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("run").parquet(wh.path(name))
    _store_run(transactions, dim, wh, 0)
    _store_replaced(wh.spark.createDataFrame([], "merchant_key string, batch_id long"), wh, 0)
    return read_enriched(wh)


def _stored_schema() -> T.StructType:
    types = {f.name: f for f in (*TRANSACTIONS.fields, *MERCHANTS.fields)}
    return T.StructType([*(types[c] for c in [*ENRICHED_COLUMNS, "batch_id"]), T.StructField("run", T.IntegerType())])


def _replaced(wh: Warehouse) -> tuple[DataFrame, int]:
    """What the complete runs replaced, and the last of them."""
    replaced = wh.spark.read.schema(REPLACED_SCHEMA).parquet(wh.path(REPLACED))
    last = replaced.agg(F.max("run")).first()[0]
    if last is None:
        raise ValueError(f"{wh.path(ENRICHED)} has no complete run: rebuild it")
    return replaced, last


def read_enriched(wh: Warehouse) -> DataFrame:
    """The enriched table: the rows of all complete runs but those that a later run replaced."""
    replaced, last = _replaced(wh)
    rows = wh.spark.read.schema(_stored_schema()).parquet(wh.path(ENRICHED)).where(F.col("run") <= last)
    if last:
        for column in ("merchant_key", "batch_id"):
            newest = replaced.where(F.col(column).isNotNull()).groupBy(column).agg(F.max("run").alias("_since"))
            rows = rows.join(small_side(newest), column, "left").where("_since is null or run >= _since").drop("_since")
    return rows.select(*ENRICHED_COLUMNS)


def register_enriched(wh: Warehouse, name: str = "enriched_transactions", database: str = "default") -> None:
    """Give the enriched table a name in the session catalog; it always shows what :func:`read_enriched` gives."""
    since = "SELECT {0}, max(run) AS since FROM {1} WHERE {0} IS NOT NULL GROUP BY {0}"
    types = {f.name: f.dataType.simpleString() for f in _stored_schema().fields}
    wh.register(name, f"""
        SELECT {", ".join(f"CAST(t.{c} AS {types[c]}) AS {c}" for c in ENRICHED_COLUMNS)}
        FROM {wh.folder_sql(ENRICHED)} t
        LEFT JOIN ({since.format("merchant_key", wh.folder_sql(REPLACED))}) k ON t.merchant_key = k.merchant_key
        LEFT JOIN ({since.format("batch_id", wh.folder_sql(REPLACED))}) b ON t.batch_id = b.batch_id
        WHERE t.run <= (SELECT max(run) FROM {wh.folder_sql(REPLACED)})
          AND (k.since IS NULL OR t.run >= k.since) AND (b.since IS NULL OR t.run >= b.since)""", database)


def changed_keys(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """Keys whose set of dimension rows (with multiplicity) differs between snapshots."""
    def counted(d, name):
        return d.groupBy(*MERCHANT_COLUMNS).agg(F.count(F.lit(1)).alias(name))

    o, n = counted(old_dim, "_old"), counted(new_dim, "_new")
    cond = None
    for c in MERCHANT_COLUMNS:
        part = o[c].eqNullSafe(n[c])
        cond = part if cond is None else cond & part
    diff = o.join(n, cond, "full_outer").where(~F.coalesce(o["_old"], F.lit(0)).eqNullSafe(F.coalesce(n["_new"], F.lit(0))))
    return diff.select(F.coalesce(o["match_key"], n["match_key"]).alias("merchant_key")).where(F.col("merchant_key").isNotNull()).distinct()


def refresh_enriched_incremental(transactions: DataFrame, dim: DataFrame, wh: Warehouse, new_batch_ids: list[int]) -> DataFrame:
    """Merge new batches and re-enrich keys whose mappings changed since the last run.

    Only transactions of the new batches and of changed keys are joined and
    written, as a run of their own; stored files are left as they are, and
    readers skip the rows that a later run replaced.  The result equals a full
    rebuild, which is also the way to fold many runs into one.  A refresh
    that stops part-way changes nothing for readers, and the next one overwrites it.
    """
    spark = wh.spark
    new_dim = materialize(dim.select(*MERCHANT_COLUMNS))
    last = _replaced(wh)[1]
    keys = materialize(changed_keys(spark.read.schema(MERCHANTS).parquet(f"{wh.path(DIM_SNAPSHOT)}/run={last}"), new_dim))
    batches = spark.createDataFrame([(int(b),) for b in new_batch_ids], "batch_id long").distinct()
    rows = (
        transactions.join(small_side(keys.withColumn("_changed", F.lit(True))), "merchant_key", "left")
        .join(small_side(batches.withColumn("_new", F.lit(True))), "batch_id", "left")
        .where("_changed or _new")
    )
    _store_run(rows, new_dim, wh, last + 1)
    _store_replaced(keys.unionByName(batches, allowMissingColumns=True), wh, last + 1)
    return read_enriched(wh)


def write_enriched_by_month(enriched: DataFrame, target: str) -> DataFrame:
    """Write the enriched rows partitioned by posting month, replacing the folder.

    Returns one row per written partition with its row count, read back from
    the folder.
    """
    spark = enriched.sparkSession
    out = enriched.withColumn("month", C.month_start("posted_at"))
    # Rebalance by month: AQE sizes the write tasks (splitting a large month,
    # merging small ones) so each month gets a few well-sized files.
    out.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(target)
    back = spark.read.schema(out.schema).parquet(target)
    return back.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
