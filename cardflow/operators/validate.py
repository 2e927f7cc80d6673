"""Classify every landing-folder file before ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_STATEMENT_GLOB, name_matches
from ..sources.statements import decodable
from .extract import leftover_date_lines, records, split_fields
from .facts import typed_records
from .ledger import content_digest
from .statements import StatementExtraction


def validate_statement_files(files: DataFrame, glob: str = DEFAULT_STATEMENT_GLOB) -> DataFrame:
    """Name, length, encoding and content checks, page/record/reject counts and copies.

    Extraction runs over all files (the name check is a column, not a filter)
    and is folded into one aggregation by path; rejects count only for files
    whose name matches, as ingest would see them.
    """
    ex = StatementExtraction(files, glob=None)
    # One pass over the page scan: every page yields at least one row (records
    # exploded outer), carrying its count of unmatched date lines.
    pages = ex.scan.select("*", F.size(leftover_date_lines()).alias("_unmatched"))
    typed = typed_records(split_fields(records(pages, keep=("_unmatched",), outer=True)))
    per_page = typed.groupBy("path", "page_no").agg(
        F.count("raw").alias("_records"),
        (F.first("_unmatched") + F.count("reason")).alias("_rejects"),
    )
    counts = per_page.groupBy("path").agg(
        F.count(F.lit(1)).cast("int").alias("_p"), F.sum("_records").cast("int").alias("_r"), F.sum("_rejects").cast("int").alias("_x")
    )
    base = files.select(
        "path",
        name_matches("path", glob).alias("name_ok"),
        (F.col("length") == F.octet_length("content")).alias("length_ok"),
        (F.octet_length("content") == 0).alias("_empty"),
        decodable().alias("_decodable"),
        content_digest().alias("_digest"),
    )
    copies = base.groupBy("_digest").agg((F.count(F.lit(1)) - 1).cast("int").alias("copies"))
    out = base.join(counts, "path", "left").join(copies, "_digest", "left")
    dec = F.col("_decodable")
    status = (
        F.when(F.col("_empty"), F.lit("empty"))
        .when(~dec, F.lit("not_utf8"))
        .when(F.coalesce("_r", F.lit(0)) == 0, F.lit("no_records"))
        .otherwise(F.lit("ok"))
    )
    rejects = F.when(~F.col("name_ok"), F.lit(0)).when(~dec, F.lit(1)).otherwise(F.coalesce("_x", F.lit(0)))
    return out.select(
        "path", "name_ok", "length_ok", status.alias("status"),
        F.when(dec, F.coalesce("_p", F.lit(0))).alias("pages"),
        F.when(dec, F.coalesce("_r", F.lit(0))).alias("records"),
        rejects.cast("int").alias("rejects"),
        "copies",
    )
