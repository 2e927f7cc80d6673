"""The ingest ledger against the landing folder: new, late, duplicate and vanished files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_STATEMENT_GLOB, name_matches
from ..sources.statements import list_statement_files
from .joins import small_side


def recorded_paths(ledger: DataFrame) -> DataFrame:
    """Distinct ledger paths that can identify a file (neither NULL nor '')."""
    return ledger.where(F.col("path").isNotNull() & (F.col("path") != "")).select("path").distinct()


def find_new_statement_files(files: DataFrame, ledger: DataFrame, glob: str = DEFAULT_STATEMENT_GLOB) -> DataFrame:
    """Listed statement files whose exact path is not in the ledger."""
    return list_statement_files(files, glob).join(small_side(recorded_paths(ledger), computed=True), "path", "left_anti")


FIND_NEW_STATEMENT_FILES_SQL = """
SELECT path, modification_time, length FROM statement_files
WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^.*\\.[pP][dD][fF]$')
  AND path NOT IN (SELECT path FROM ingest_ledger WHERE path IS NOT NULL AND path <> '')
"""


def ledger_folder_reconciliation(ledger: DataFrame, files: DataFrame, payments: DataFrame,
                                 transactions: DataFrame, installments: DataFrame) -> DataFrame:
    """One row per path in the folder or the ledger, with its ledger and fact status.

    All inputs are unioned into one narrow frame and aggregated once by path
    (a single shuffle); the fact tables' rows collapse to their distinct paths
    in the map-side partial aggregation.
    """
    def rows(df, in_folder, entry, fact):
        return df.select(
            "path",
            F.lit(in_folder).alias("_in_folder"),
            (F.lit(1) if entry else F.lit(0)).alias("_entry"),
            (F.col("batch_id") if entry else F.lit(None).cast("long")).alias("_batch"),
            F.lit(fact).alias("_fact"),
        )

    folder = rows(files.select("path"), True, False, False)
    recorded = rows(ledger.where(F.col("path").isNotNull() & (F.col("path") != "")), False, True, False)
    facts = [rows(t.select("path").where(F.col("path").isNotNull()), False, False, True) for t in (payments, transactions, installments)]
    allrows = folder.unionByName(recorded)
    for f in facts:
        allrows = allrows.unionByName(f)
    agg = allrows.groupBy("path").agg(
        F.max("_in_folder").alias("in_folder"),
        F.sum("_entry").cast("long").alias("ledger_entries"),
        F.min("_batch").alias("first_batch"),
        F.max("_batch").alias("last_batch"),
        F.max("_fact").alias("has_facts"),
    )
    return agg.where(F.col("in_folder") | (F.col("ledger_entries") > 0)).select(
        "path", "in_folder", name_matches("path", DEFAULT_STATEMENT_GLOB).alias("name_ok"),
        "ledger_entries", "first_batch", "last_batch", "has_facts",
    )


def late_arriving_files(files: DataFrame, ledger: DataFrame, glob: str = DEFAULT_STATEMENT_GLOB) -> DataFrame:
    """New files older than the newest already-processed file in the folder."""
    recorded = small_side(recorded_paths(ledger), computed=True)
    newest = files.select("path", "modification_time").join(recorded, "path", "left_semi").agg(F.max("modification_time").alias("newest_processed"))
    new_files = find_new_statement_files(files, ledger, glob)
    # ``newest`` is a global aggregate: exactly one row, so broadcasting it is free.
    late = new_files.join(F.broadcast(newest), F.col("modification_time") < F.col("newest_processed"), "inner")
    lag = F.floor((F.unix_micros("newest_processed") - F.unix_micros("modification_time")) / F.lit(86_400_000_000)).cast("int")
    return late.select("path", "modification_time", "newest_processed", lag.alias("lag_days"))


def content_digest():
    """A fixed-size fingerprint of the file bytes, so groups shuffle 40 bytes, not files."""
    return F.concat_ws(":", F.sha2(F.col("content"), 256), F.length("content").cast("string"))


def duplicate_statement_files(files: DataFrame) -> DataFrame:
    """Groups of two or more files with byte-identical content."""
    keyed = files.select("path", F.length("content").cast("long").alias("length"), content_digest().alias("_digest"))
    return (
        keyed.groupBy("_digest")
        .agg(
            F.min("path").alias("first_path"),
            F.sort_array(F.collect_list("path")).alias("paths"),
            F.count(F.lit(1)).alias("copies"),
            F.first("length").alias("length"),
        )
        .where(F.col("copies") >= 2)
        .drop("_digest")
    )


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """One row per usable path: its smallest batch_id and how many entries it had."""
    return ledger.where(F.col("path").isNotNull() & (F.col("path") != "")).groupBy("path").agg(
        F.min("batch_id").alias("batch_id"),
        F.count(F.lit(1)).alias("entries"),
    )


COMPACT_INGEST_LEDGER_SQL = """
SELECT path, min(batch_id) AS batch_id, count(*) AS entries
FROM ingest_ledger WHERE path IS NOT NULL AND path <> '' GROUP BY path
"""


LIST_STATEMENT_FILES_SQL = """
SELECT path, modification_time, length FROM statement_files
WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^.*\\.[pP][dD][fF]$')
"""


LATE_ARRIVING_FILES_SQL = """
WITH recorded AS (SELECT DISTINCT path FROM ingest_ledger WHERE path IS NOT NULL AND path <> ''),
newest AS (SELECT max(modification_time) AS newest_processed FROM statement_files WHERE path IN (SELECT path FROM recorded)),
fresh AS (
  SELECT path, modification_time FROM statement_files
  WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^.*\\.[pP][dD][fF]$')
    AND path NOT IN (SELECT path FROM recorded))
SELECT f.path, f.modification_time, n.newest_processed,
       floor((epoch_us(n.newest_processed) - epoch_us(f.modification_time)) / 86400000000)::INTEGER AS lag_days
FROM fresh f, newest n WHERE f.modification_time < n.newest_processed
"""


LEDGER_FOLDER_RECONCILIATION_SQL = """
WITH paths AS (
  SELECT path FROM statement_files
  UNION SELECT path FROM ingest_ledger WHERE path IS NOT NULL AND path <> ''),
l AS (SELECT path, count(*) AS n, min(batch_id) AS first_batch, max(batch_id) AS last_batch FROM ingest_ledger GROUP BY path),
f AS (SELECT path FROM card_payments UNION SELECT path FROM card_transactions UNION SELECT path FROM card_installments)
SELECT p.path, p.path IN (SELECT path FROM statement_files) AS in_folder,
       regexp_matches(regexp_extract(p.path, '([^/]*)$', 1), '^.*\\.[pP][dD][fF]$') AS name_ok,
       coalesce(l.n, 0) AS ledger_entries, l.first_batch, l.last_batch,
       p.path IN (SELECT path FROM f WHERE path IS NOT NULL) AS has_facts
FROM paths p LEFT JOIN l USING (path)
"""


DUPLICATE_STATEMENT_FILES_SQL = """
SELECT min(path) AS first_path, list_sort(list(path)) AS paths, count(*) AS copies, octet_length(content) AS length
FROM statement_files GROUP BY content HAVING count(*) >= 2
"""


def statement_gaps_by_account(statements: DataFrame) -> DataFrame:
    """Months of each account's span for which no statement file was received.

    The span runs from the account's first to its last month.  ``listed`` tells whether a statement
    was issued that month.  Rows are combined per account and month before anything else.
    """
    month = F.trunc("period_end", "month")
    months = statements.where(F.col("period_end").isNotNull()).groupBy("account_no", month.alias("month")).agg(
        F.max(F.coalesce(F.col("path") != "", F.lit(False))).alias("received")
    )
    spans = months.groupBy("account_no").agg(F.min("month").alias("first"), F.max("month").alias("last"), F.collect_list(F.struct("month", "received")).alias("seen"))
    every = spans.select("account_no", "seen", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("missing_month"))
    here = F.filter("seen", lambda m: m["month"] == F.col("missing_month"))
    return every.withColumn("here", here).where((F.size("here") == 0) | ~F.col("here")[0]["received"]).select(
        "account_no", "missing_month", (F.size("here") > 0).alias("listed")
    )


STATEMENT_GAPS_BY_ACCOUNT_SQL = """
WITH m AS (SELECT account_no, date_trunc('month', period_end)::DATE AS mo, bool_or(coalesce(path, '') <> '') AS received
           FROM account_statements WHERE period_end IS NOT NULL GROUP BY ALL),
     s AS (SELECT account_no, unnest(generate_series(min(mo), max(mo), INTERVAL 1 MONTH))::DATE AS missing_month FROM m GROUP BY account_no)
SELECT s.account_no, missing_month, m.mo IS NOT NULL AS listed
FROM s LEFT JOIN m ON m.account_no IS NOT DISTINCT FROM s.account_no AND m.mo = missing_month
WHERE NOT coalesce(m.received, false)
"""
