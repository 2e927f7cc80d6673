"""Batch ingest: load new statement files into the warehouse, safely rerunnable.

A load reserves its batch id before it writes, and the ledger is appended last, so
a run that crashes before the ledger write is retried with the same id and overwrites
its own partial output.  Large loads are divided by bytes, so that what a load keeps on the
executors' disks is bounded.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_STATEMENT_GLOB
from ..operators.ledger import find_new_statement_files
from ..operators.joins import small_side
from ..operators.statements import StatementExtraction
from ..sources.statements import binary_file_folder, spread_files
from .warehouse import BATCHED_TABLES, Warehouse, materialize

# The most that is loaded at once: what a load keeps on the executors' disks is about as large.
BYTES_AT_ONCE = 1 << 40
FILES_PER_BATCH = 10_000
OUTCOME_COLUMNS = ["path", "batch_id", "status", "payments", "transactions", "installments", "rejects"]


def load_batch(files: DataFrame, wh: Warehouse, batch_id: int, sent: DataFrame | None = None, add: bool = False) -> DataFrame:
    """Extract ``files`` and replace batch ``batch_id`` of the facts, rejects and outcomes, or ``add`` to it.

    ``files`` is used as partitioned; callers spread a single-split scan first.
    ``sent`` lists the paths that ``files`` should have: one that is missing, because a decoder
    left it out, counts as a file that cannot be decoded.

    The page scan, the typed records and the per-file status are persisted
    once and feed every write, so each file is decoded, scanned and typed a
    single time.  Persisted blocks lost with an executor are recomputed from
    the files.
    """
    ex = StatementExtraction(files, glob=None, spread=False)
    if sent is not None:
        ex.file_status = sent.select("path").join(ex.file_status, "path", "left").select("path", F.coalesce("decodable", F.lit(False)).alias("decodable"))
    ex.file_status = ex.file_status.persist(StorageLevel.MEMORY_AND_DISK)
    ex.scan = ex.scan.persist(StorageLevel.MEMORY_AND_DISK)
    ex.typed = ex.typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Fill the caches once, then write the five outputs as concurrent Spark
        # jobs: they only read the cached frames and go to separate folders.
        ex.file_status.count()
        ex.typed.count()
        bid = F.lit(batch_id).cast("long").alias("batch_id")
        rejects = ex.rejects(from_cached_typed=True)
        outputs = {
            "card_payments": ex.payments(),
            "card_transactions": ex.transactions(),
            "card_installments": ex.installments(),
            "statement_rejects": rejects,
            "file_loads": ex.file_outcomes(rejects),
        }
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            pending = [pool.submit(wh.write_batch, name, df.select("*", bid), batch_id, add) for name, df in outputs.items()]
            for job in pending:
                job.result()
    finally:
        ex.typed.unpersist()
        ex.scan.unpersist()
        ex.file_status.unpersist()
    return wh.read("file_loads").where(F.col("batch_id") == batch_id).select(*OUTCOME_COLUMNS)


def with_paths(files: DataFrame, paths: DataFrame) -> DataFrame:
    """The files whose path is in ``paths``, spread over the cores.

    A list of paths of proven size is broadcast, so that file bytes are only shuffled
    when the list is too long for that or the scan has fewer splits than the cluster has cores.
    """
    chosen = files.join(small_side(paths), "path", "left_semi")
    cores = files.sparkSession.sparkContext.defaultParallelism
    return chosen.repartition(cores) if files.rdd.getNumPartitions() < cores else chosen


def divide(files: DataFrame, max_bytes: int, max_files: int | None = None) -> tuple[DataFrame, int]:
    """``path, part`` and the number of parts: files dealt out so that a part has about ``max_bytes`` bytes and ``max_files`` files.

    ``files`` has ``path`` and ``length`` and should be stored.  Paths are hashed into small buckets, and
    neighbouring buckets fill a part, so only the buckets' totals are added up in order.
    """
    share = F.col("length") / F.lit(float(max_bytes)) + (F.lit(1 / max_files) if max_files else F.lit(0.0))
    total = files.agg(F.sum(share)).first()[0]
    if total is None or total <= 1:
        return files.select("path", F.lit(0).alias("part")), int(total is not None)
    dealt = files.select("path", share.alias("share"), F.pmod(F.xxhash64("path"), F.lit(64 * int(total + 1))).alias("bucket"))
    before = F.sum("share").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    parts = materialize(dealt.groupBy("bucket").agg(F.sum("share").alias("share")).select("bucket", F.floor(F.coalesce(before, F.lit(0.0)) + 1e-9).cast("int").alias("part")))
    return dealt.join(F.broadcast(parts), "bucket").select("path", "part"), parts.agg(F.max("part")).first()[0] + 1


def record_batch(paths: DataFrame, wh: Warehouse, batch_id: int) -> DataFrame:
    """Record the files of a finished batch in the ledger; returns their outcomes.

    If another load recorded one of them in the meantime, its rows are taken out of this batch again.
    """
    wh.write_batch("ingest_ledger", paths.select("path"), batch_id)
    others = wh.read("ingest_ledger").where(~F.col("batch_id").eqNullSafe(F.lit(batch_id)))
    twice = materialize(others.join(small_side(paths.select("path")), "path", "left_semi").select("path").distinct())
    if not twice.isEmpty():
        for name in BATCHED_TABLES:
            own = wh.read(name).where(F.col("batch_id") == batch_id)
            wh.write_batch(name, materialize(own.join(small_side(twice), "path", "left_anti")), batch_id)
    return wh.read("file_loads").where(F.col("batch_id") == batch_id).select(*OUTCOME_COLUMNS)


def ingest_new_statements(files: DataFrame, wh: Warehouse, glob: str = DEFAULT_STATEMENT_GLOB, load: str = "statements",
                          bytes_at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """Load every file not yet in the ledger as one new batch; returns per-file outcomes.

    With no new file nothing is written and no row is returned.  Loads that run at the same time need
    different names in ``load``.  More than ``bytes_at_once`` bytes are loaded part by part,
    each of which reads ``files`` again; for a folder of real files use :func:`ingest_landing_folder`.
    """
    new = find_new_statement_files(files, wh.read("ingest_ledger"), glob).select("path", "length").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths, parts = divide(new, bytes_at_once)
        if not parts:
            return wh.spark.createDataFrame([], wh.read("file_loads").select(*OUTCOME_COLUMNS).schema)
        batch_id = wh.reserve_batch(load)
        for part in range(parts):
            outcomes = load_batch(with_paths(files, paths.where(F.col("part") == part).select("path")), wh, batch_id, add=part > 0)
    finally:
        new.unpersist()
    # The ledger is written last: until then the files count as not loaded.
    return record_batch(outcomes, wh, batch_id)


def exact_path(path: str) -> str:
    """``path`` as a load path that matches this file only: glob characters are escaped."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def ingest_landing_folder(spark, folder: str, wh: Warehouse, glob: str = DEFAULT_STATEMENT_GLOB, recursive: bool = False,
                          decoder=None, files_per_batch: int = FILES_PER_BATCH, bytes_per_batch: int = BYTES_AT_ONCE) -> DataFrame:
    """Ingest a folder of statement files, reading the bytes of new files only.

    The folder is listed once, with Spark's ``binaryFile`` source without its
    ``content`` column, so listing reads no file bytes; the listing is
    anti-joined with the ledger.  New files are divided into batches of about
    ``files_per_batch`` files and ``bytes_per_batch`` bytes at most: the driver names the files of one
    batch at a time, and a stopped load goes on with the files that are not in the ledger.
    ``decoder`` turns file bytes into UTF-8 text with form feeds
    between pages before extraction, for example
    :func:`cardflow.sources.statements.pdf_text_pages` for PDF files; by
    default the bytes are taken to be that text already.  Every file sent is recorded, also one
    that the decoder leaves out.  Returns the outcomes of all files loaded.
    """
    listing = binary_file_folder(spark, folder, glob, recursive)
    new = materialize(find_new_statement_files(listing, wh.read("ingest_ledger"), glob).select("path", "length"))
    dealt, parts = divide(new, bytes_per_batch, files_per_batch)
    loaded: list[int] = []
    for part in range(parts):
        sent = dealt.where(F.col("part") == part).select("path")
        files = spread_files(spark.read.format("binaryFile").load([exact_path(r["path"]) for r in sent.collect()]).select(
            "path", F.col("modificationTime").alias("modification_time"), "length", "content"
        ))
        batch_id = wh.reserve_batch(f"folder {folder}")
        record_batch(load_batch(files if decoder is None else decoder(files), wh, batch_id, sent), wh, batch_id)
        loaded.append(batch_id)
    return wh.read("file_loads").where(F.col("batch_id").isin(loaded)).select(*OUTCOME_COLUMNS)


def reprocess_batch(files: DataFrame, wh: Warehouse, batch_id: int | None = None) -> DataFrame:
    """Re-extract the files of one recorded batch and replace that batch's rows.

    Files are the ledger paths of the batch still present in the folder (no name
    filter).  Other batches, NULL-batch rows and the ledger are left untouched.
    """
    if batch_id is None:
        batch_id = wh.last_batch()
        if batch_id is None:
            raise ValueError("the ledger has no batch to reprocess")
    paths = wh.read("ingest_ledger").where(F.col("batch_id") == batch_id).select("path").distinct()
    return load_batch(with_paths(files, paths), wh, batch_id)


def roll_back_batch(files: DataFrame, wh: Warehouse, batch_id: int | None = None, glob: str = DEFAULT_STATEMENT_GLOB) -> DataFrame:
    """Remove one load (by default the newest with transactions) so that its files can load again.

    Gives one row per path with what was removed and whether the next ingest
    loads the file again.  The ledger is cleared last: a rollback that stops
    part-way is run again with the same ``batch_id``.
    """
    if batch_id is None:
        batch_id = wh.read("card_transactions").agg(F.max("batch_id")).first()[0]
    counted = {"ingest_ledger": "ledger_rows", "card_payments": "payments", "card_transactions": "transactions", "card_installments": "installments"}
    parts = []
    for name, column in counted.items():
        amount = F.col("amount") if name == "card_transactions" else F.lit(None)
        rows = wh.read(name).where(F.col("batch_id") == F.lit(batch_id).cast("long"))
        parts.append(rows.select("path", F.lit(column).alias("item"), amount.cast("decimal(10,2)").alias("amount")))
    removed = materialize(reduce(DataFrame.unionByName, parts).groupBy("path").agg(
        *(F.count_if(F.col("item") == c).alias(c) for c in counted.values()),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("amount_removed"),
    ))
    if batch_id is not None:
        for name in BATCHED_TABLES:
            wh.write_batch(name, wh.spark.createDataFrame([], wh.schema(name)), batch_id)
    listed = find_new_statement_files(files, wh.read("ingest_ledger"), glob).select("path").distinct()
    return removed.join(listed.withColumn("listed", F.lit(True)), "path", "left").select(
        *removed.columns, F.coalesce("listed", F.lit(False)).alias("loads_again")
    )


ROLL_BACK_BATCH_SQL = """
WITH newest AS (SELECT max(batch_id) AS batch FROM card_transactions),
removed AS (
  SELECT path, batch_id, 'ledger' AS item, NULL AS amount FROM ingest_ledger
  UNION ALL SELECT path, batch_id, 'payment', NULL FROM card_payments
  UNION ALL SELECT path, batch_id, 'transaction', amount FROM card_transactions
  UNION ALL SELECT path, batch_id, 'installment', NULL FROM card_installments
),
again AS (
  SELECT path FROM statement_files
  WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^.*\\.[pP][dD][fF]$')
    AND path NOT IN (SELECT path FROM ingest_ledger, newest WHERE path <> '' AND batch_id IS DISTINCT FROM batch)
)
SELECT path, count(*) FILTER (WHERE item = 'ledger') AS ledger_rows, count(*) FILTER (WHERE item = 'payment') AS payments,
       count(*) FILTER (WHERE item = 'transaction') AS transactions, count(*) FILTER (WHERE item = 'installment') AS installments,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS amount_removed,
       coalesce(path IN (SELECT path FROM again), false) AS loads_again
FROM removed, newest WHERE batch_id = batch GROUP BY path
"""
