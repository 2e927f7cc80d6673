"""Streaming jobs: ingest, enrichment and monitors over arriving statement files.

Each job runs a file stream to completion with ``availableNow`` (the schedule
of a production trigger is the caller's choice) and returns its final table.
Sinks are written per micro-batch into a partition named after the batch
(``batch_id`` for facts, ``epoch`` for monitor tables), overwriting that
partition, so a micro-batch replayed after a failure replaces its own rows and
the restartable checkpoint decides which files are new.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..functions.columns import DEFAULT_STATEMENT_GLOB, name_matches
from ..operators.allocation import account_of_path
from ..operators.joins import small_side
from ..operators.ledger import recorded_paths
from ..operators.merchants import enrich
from ..operators.statements import StatementExtraction
from ..plans.ingest import OUTCOME_COLUMNS, load_batch, record_batch
from ..plans.warehouse import Warehouse, is_missing_path, materialize
from ..schemas import LINEAGE_COLUMNS, MERCHANT_COLUMNS, MERCHANTS, TRANSACTION_COLUMNS, TRANSACTIONS
from ..sources.statements import spread_files
from .sources import statement_stream, table_stream


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def write_epoch(wh: Warehouse, name: str, df: DataFrame, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{wh.path(name)}/epoch={int(epoch)}")


def read_epochs(wh: Warehouse, name: str, schema) -> DataFrame:
    try:
        return wh.spark.read.schema(schema).parquet(wh.path(name))
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return wh.spark.createDataFrame([], schema)


def _statements(spark: SparkSession, source: str, fmt: str, glob: str, max_files: int | None) -> DataFrame:
    """Arriving statement files whose names match ``glob``, as partitioned by the source."""
    return statement_stream(spark, source, fmt, max_files).where(name_matches("path", glob))


def ingest_statements_stream(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str, glob: str = DEFAULT_STATEMENT_GLOB,
                             fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Batch ingest per micro-batch, safe beside other loads of the same warehouse.

    Each micro-batch reserves a ``batch_id`` that no other load uses, and a replay gets the same one.
    Paths that another batch recorded are skipped, and the files loaded are recorded last.
    """
    def process(batch: DataFrame, epoch: int) -> None:
        batch_id = wh.batch_of_epoch(checkpoint, epoch)
        others = wh.read("ingest_ledger").where(~F.col("batch_id").eqNullSafe(F.lit(batch_id)))
        files = spread_files(batch).join(small_side(recorded_paths(others), computed=True), "path", "left_anti")
        record_batch(load_batch(files, wh, batch_id), wh, batch_id)

    _run(_statements(spark, source, fmt, glob, max_files_per_trigger).writeStream.foreachBatch(process), checkpoint)
    return wh.read("file_loads").select(*OUTCOME_COLUMNS)


def stream_enriched_transactions(spark: SparkSession, source: str, dim: DataFrame, wh: Warehouse, checkpoint: str,
                                 glob: str = DEFAULT_STATEMENT_GLOB, fmt: str = "parquet",
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed transactions of arriving files joined to the dimension as it was at start."""
    snapshot = materialize(dim)
    cols = TRANSACTION_COLUMNS + LINEAGE_COLUMNS

    def process(batch: DataFrame, epoch: int) -> None:
        tx = StatementExtraction(spread_files(batch), glob=None, spread=False).transactions()
        write_epoch(wh, "stream_enriched", enrich(tx, snapshot, keep=cols), epoch)

    _run(_statements(spark, source, fmt, glob, max_files_per_trigger).writeStream.foreachBatch(process), checkpoint)
    types = {f.name: f for f in (*TRANSACTIONS.fields, *MERCHANTS.fields)}
    return read_epochs(wh, "stream_enriched", T.StructType([types[c] for c in cols + MERCHANT_COLUMNS])).drop("epoch")


TOTALS_STATE_PARTITIONS = 8


def stream_monthly_category_totals(spark: SparkSession, source: str, dim: DataFrame, wh: Warehouse, checkpoint: str,
                                   glob: str = DEFAULT_STATEMENT_GLOB, fmt: str = "parquet",
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals per (month, category) held in streaming state.

    There is no watermark on purpose: a late statement of an old month still
    updates that month.  The group count is months x categories, so the state
    stays small; each micro-batch rewrites the totals table in full.
    """
    snapshot = materialize(dim)
    stream = _statements(spark, source, fmt, glob, max_files_per_trigger)
    if fmt == "parquet":  # one drop bundles many statements and is one split
        stream = stream.repartition(spark.sparkContext.defaultParallelism)
    tx = StatementExtraction(stream, glob=None, spread=False).transactions()
    totals = enrich(tx, snapshot).groupBy(C.month_start("posted_at").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(20,2)").alias("amount_total")
    )
    target = wh.path("stream_category_totals")

    def process(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    # The state holds one row per (month, category), so a few state partitions
    # suffice at any input size; the number is fixed into the checkpoint when
    # the query first starts.  Input is still combined on every input partition.
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(TOTALS_STATE_PARTITIONS))
    try:
        _run(totals.writeStream.outputMode("complete").foreachBatch(process), checkpoint)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    return read_epochs(wh, "stream_category_totals", "month date, category string, transactions long, amount_total decimal(20,2)")


ALERT_SCHEMA = "merchant_key string, first_mtime timestamp, first_path string, first_posted_at timestamp, transactions long, epoch long"


def stream_new_merchant_alerts(spark: SparkSession, source: str, dim: DataFrame, wh: Warehouse, checkpoint: str,
                               glob: str = DEFAULT_STATEMENT_GLOB, fmt: str = "parquet",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Unmapped keys of arriving statements; each key enters the alert log once.

    Per micro-batch the unmapped keys are aggregated (first file by
    modification time, first date, rows) into that batch's partition; keys not
    seen in any earlier batch are appended to ``merchant_alert_log``.  The
    returned table combines all batches per key.
    """
    snapshot = materialize(dim.where(F.col("match_key").isNotNull()).select(F.col("match_key").alias("merchant_key")).distinct())

    def process(batch: DataFrame, epoch: int) -> None:
        tx = StatementExtraction(spread_files(batch), glob=None, spread=False).transactions()
        tx = tx.where(F.col("merchant_key").isNotNull() & (F.col("merchant_key") != "")).join(small_side(snapshot), "merchant_key", "left_anti")
        per_file = tx.groupBy("merchant_key", "path").agg(F.min("posted_at").alias("first_posted_at"), F.count(F.lit(1)).alias("transactions"))
        times = batch.groupBy("path").agg(F.min("modification_time").alias("modification_time"))
        per_key = per_file.join(times, "path").groupBy("merchant_key").agg(
            F.min(F.struct("modification_time", "path")).alias("_first"),
            F.min("first_posted_at").alias("first_posted_at"),
            F.sum("transactions").alias("transactions"),
        ).select(
            "merchant_key", F.col("_first.modification_time").alias("first_mtime"), F.col("_first.path").alias("first_path"),
            "first_posted_at", "transactions",
        )
        per_key = materialize(per_key)
        write_epoch(wh, "merchant_alert_batches", per_key, epoch)
        earlier = read_epochs(wh, "merchant_alert_log", ALERT_SCHEMA).where(F.col("epoch") < epoch).select("merchant_key")
        write_epoch(wh, "merchant_alert_log", per_key.join(earlier, "merchant_key", "left_anti"), epoch)

    _run(_statements(spark, source, fmt, glob, max_files_per_trigger).writeStream.foreachBatch(process), checkpoint)
    parts = read_epochs(wh, "merchant_alert_batches", ALERT_SCHEMA)
    return parts.groupBy("merchant_key").agg(
        F.min(F.struct("first_mtime", "first_path")).alias("_first"),
        F.min("first_posted_at").alias("first_posted_at"),
        F.sum("transactions").alias("transactions"),
    ).select("merchant_key", F.col("_first.first_path").alias("first_path"), "first_posted_at", "transactions")


REJECT_COUNT_SCHEMA = "reason string, path string, rejects long, epoch long"


def stream_rejects_by_reason(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                             glob: str = DEFAULT_STATEMENT_GLOB, fmt: str = "parquet",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Reject counts per (reason, file) per micro-batch; the result sums them per reason."""
    def process(batch: DataFrame, epoch: int) -> None:
        rej = StatementExtraction(spread_files(batch), glob=None, spread=False).rejects()
        write_epoch(wh, "reject_counts", rej.groupBy("reason", "path").agg(F.count(F.lit(1)).alias("rejects")), epoch)

    _run(_statements(spark, source, fmt, glob, max_files_per_trigger).writeStream.foreachBatch(process), checkpoint)
    counts = read_epochs(wh, "reject_counts", REJECT_COUNT_SCHEMA)
    return counts.groupBy("reason").agg(F.sum("rejects").alias("rejects"), F.count_distinct("path").alias("files"))


BATCH_PART_SCHEMA = "batch_id long, path string, transactions long, amount_total decimal(20,2), cashback_total decimal(20,2), epoch long"


def stream_batch_totals(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows and spend per load batch while the transaction table grows.

    Each micro-batch of appended rows is reduced to (batch_id, path) partial
    sums in its own partition; the result combines them per batch_id.
    """
    def process(batch: DataFrame, epoch: int) -> None:
        part = batch.groupBy("batch_id", "path").agg(
            F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount_total"), F.sum("cashback").alias("cashback_total")
        )
        write_epoch(wh, "batch_total_parts", part, epoch)

    _run(table_stream(spark, source, TRANSACTIONS, max_files_per_trigger).writeStream.foreachBatch(process), checkpoint)
    parts = read_epochs(wh, "batch_total_parts", BATCH_PART_SCHEMA)
    return parts.groupBy("batch_id").agg(
        F.sum("transactions").alias("transactions"),
        F.count_distinct("path").alias("files"),
        F.sum("amount_total").cast("decimal(20,2)").alias("amount_total"),
        F.sum("cashback_total").cast("decimal(20,2)").alias("cashback_total"),
    )


STREAM_BATCH_TOTALS_SQL = """
SELECT batch_id, count(*) AS transactions, count(DISTINCT path) AS files,
       sum(amount)::DECIMAL(20,2) AS amount_total, sum(cashback)::DECIMAL(20,2) AS cashback_total
FROM card_transactions GROUP BY batch_id
"""


CHARGE_MONTH_SCHEMA = "account_no long, merchant_key string, month date, charge struct<last_charged_at: timestamp, last_amount: decimal(10,2)>, epoch long"
MISSED_CHARGE_SCHEMA = "account_no long, merchant_key string, missed_month date, last_charged_at timestamp, last_amount decimal(10,2), withdrawn boolean, epoch long"
MISSED_CHARGE = ["account_no", "merchant_key", "missed_month"]


def missed_charges(months: DataFrame) -> DataFrame:
    """Charges that came in three months running and then failed to, once the account has moved past that month.

    ``months`` has the last ``charge`` of each account, merchant key and month; parts of a month may be apart.
    """
    whole = months.groupBy("account_no", "merchant_key", "month").agg(F.max("charge").alias("charge"))
    in_order = Window.partitionBy("account_no", "merchant_key").orderBy("month")
    missed = F.add_months("month", 1)
    three = (F.lag("month", 1).over(in_order) == F.add_months("month", -1)) & (F.lag("month", 2).over(in_order) == F.add_months("month", -2))
    gone = whole.select("*", missed.alias("missed_month"), three.alias("three"), F.lead("month").over(in_order).alias("next")).where("three and (next is null or next > missed_month)")
    latest = months.groupBy("account_no").agg(F.max("month").alias("latest"))
    return gone.join(latest, "account_no").where("latest > missed_month").select(*MISSED_CHARGE, "charge.*")


def stream_missed_charges(spark: SparkSession, source: str, statements: DataFrame, wh: Warehouse, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert when a merchant that charged an account every month fails to; returns what is missed at the end.

    Each micro-batch is reduced to the last charge per account, key and month.  The accounts it touches are
    looked at again over all months so far, and what is newly missed enters the log ``missed_charge_alerts``, once.  A
    charge that arrives late withdraws its alert with a second row.  All of it is stored per micro-batch,
    so a replay after a restart replaces its own rows and sends nothing twice.
    """
    accounts = materialize(account_of_path(statements).where(F.col("account_no").isNotNull()))

    def process(batch: DataFrame, epoch: int) -> None:
        rows = batch.where("posted_at is not null and merchant_key <> '' and amount > 0").join(small_side(accounts), "path")
        charge = F.max(F.struct(F.col("posted_at").alias("last_charged_at"), F.col("amount").alias("last_amount"))).alias("charge")
        write_epoch(wh, "charge_months", rows.groupBy("account_no", "merchant_key", C.month_start("posted_at").alias("month")).agg(charge), epoch)
        months = read_epochs(wh, "charge_months", CHARGE_MONTH_SCHEMA).where(F.col("epoch") <= epoch)
        touched = small_side(months.where(F.col("epoch") == epoch).select("account_no").distinct())
        missed = materialize(missed_charges(months.join(touched, "account_no", "left_semi")))
        log = read_epochs(wh, "missed_charge_alerts", MISSED_CHARGE_SCHEMA).where(F.col("epoch") < epoch).join(touched, "account_no", "left_semi")
        sent = materialize(log.groupBy(*MISSED_CHARGE).agg(F.max("withdrawn").alias("withdrawn"), F.max("last_charged_at").alias("last_charged_at"), F.max("last_amount").alias("last_amount")))
        new = missed.join(sent, MISSED_CHARGE, "left_anti").withColumn("withdrawn", F.lit(False))
        late = sent.where("not withdrawn").join(missed, MISSED_CHARGE, "left_anti").withColumn("withdrawn", F.lit(True))
        write_epoch(wh, "missed_charge_alerts", new.unionByName(late), epoch)

    _run(table_stream(spark, source, TRANSACTIONS, max_files_per_trigger).writeStream.foreachBatch(process), checkpoint)
    return missed_charges(read_epochs(wh, "charge_months", CHARGE_MONTH_SCHEMA))


STREAM_MISSED_CHARGES_SQL = """
WITH accounts AS (SELECT path, min(account_no) AS account_no FROM account_statements WHERE path IS NOT NULL GROUP BY path),
t AS (
  SELECT account_no, merchant_key, posted_at, amount, date_trunc('month', timezone('UTC', posted_at))::DATE AS m
  FROM card_transactions JOIN accounts USING (path) WHERE posted_at IS NOT NULL AND merchant_key <> '' AND amount > 0),
k AS (SELECT DISTINCT account_no, merchant_key, m FROM t),
missed AS (
  SELECT a.account_no, a.merchant_key, (a.m + INTERVAL 1 MONTH)::DATE AS missed_month
  FROM k a JOIN k b ON b.account_no = a.account_no AND b.merchant_key = a.merchant_key AND b.m = a.m - INTERVAL 1 MONTH
  JOIN k c ON c.account_no = a.account_no AND c.merchant_key = a.merchant_key AND c.m = a.m - INTERVAL 2 MONTH
  WHERE NOT EXISTS (SELECT 1 FROM k d WHERE d.account_no = a.account_no AND d.merchant_key = a.merchant_key AND d.m = a.m + INTERVAL 1 MONTH)
    AND EXISTS (SELECT 1 FROM k d WHERE d.account_no = a.account_no AND d.m > a.m + INTERVAL 1 MONTH))
SELECT missed.*, max(posted_at) AS last_charged_at, arg_max(amount, (posted_at, amount)) AS last_amount
FROM missed JOIN t ON t.account_no = missed.account_no AND t.merchant_key = missed.merchant_key AND t.m < missed_month
GROUP BY ALL
"""
