"""Type extracted records into payment, transaction and installment facts.

Every record is typed once into a wide frame with a ``reason`` column; a record
with a reason becomes a reject, the rest become facts of their kind.  Nothing is
silently dropped and nothing raises on bad input (``try_`` casts throughout).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions.layouts import FIELD_COUNTS
from ..schemas import INSTALLMENT_COLUMNS, LINEAGE_COLUMNS, PAYMENT_COLUMNS, TRANSACTION_COLUMNS
from .extract import leftover_date_lines, records, split_fields


def _field(i: int):
    return F.get(F.col("fields"), i)


def typed_records(fields: DataFrame) -> DataFrame:
    """Type every record of :func:`split_fields` output and give failures a reason."""
    kind = F.col("kind")
    expected = (
        F.when(kind == "payment", F.lit(FIELD_COUNTS["payment"]))
        .when(kind == "transaction", F.lit(FIELD_COUNTS["transaction"]))
        .otherwise(F.lit(FIELD_COUNTS["installment"]))
    )
    is_pay, is_tx, is_inst = kind == "payment", kind == "transaction", kind == "installment"
    typed_struct = F.struct(
        (F.col("n_fields") == expected).alias("_count_ok"),
        C.parse_date(_field(0)).alias("posted_at"),
        F.when(is_pay, F.trim(_field(1))).otherwise(_field(1)).alias("description"),
        F.when(is_tx, C.merchant_key(_field(1))).alias("merchant_key"),
        F.when(is_tx, C.cashback_rate(_field(2))).alias("cashback_rate"),
        F.when(is_tx, C.signed_money(_field(3))).alias("cashback"),
        F.when(is_pay, C.unsigned_money(_field(2)))
        .when(is_tx, C.signed_money(_field(4)))
        .otherwise(C.signed_money(_field(2))).alias("amount"),
        F.when(is_inst, C.installment_id(_field(3))).alias("installment_id"),
    )
    # The typed values come out of a one-row generator: filters on them (such
    # as "no reject reason") then stay above it instead of being pushed below
    # and evaluating every typing expression a second time.
    typed = fields.select("*", F.inline(F.array(typed_struct))).drop("fields")
    money_ok = F.col("amount").isNotNull() & (~is_tx | F.col("cashback").isNotNull())
    reason = (
        F.when(F.col("raw").isNull(), F.lit(None))
        .when(~F.col("_count_ok"), F.lit("bad_field_count"))
        .when(F.col("posted_at").isNull(), F.lit("bad_date"))
        .when(~money_ok, F.lit("bad_amount"))
    )
    return typed.withColumn("reason", reason).drop("_count_ok")


def payments(typed: DataFrame) -> DataFrame:
    return typed.where((F.col("kind") == "payment") & F.col("reason").isNull()).select(*PAYMENT_COLUMNS, *LINEAGE_COLUMNS)


def transactions(typed: DataFrame) -> DataFrame:
    return typed.where((F.col("kind") == "transaction") & F.col("reason").isNull()).select(*TRANSACTION_COLUMNS, *LINEAGE_COLUMNS)


def installments(typed: DataFrame) -> DataFrame:
    rows = typed.where((F.col("kind") == "installment") & F.col("reason").isNull())
    return rows.withColumnRenamed("description", "location").select(*INSTALLMENT_COLUMNS, *LINEAGE_COLUMNS)


def rejects(decode_errors: DataFrame, scan: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """``path, page_no, reason, raw`` for everything that did not become a fact.

    Without ``typed``: one pass over the page scan; every page yields at least
    one typed row, its first row carries the page's unmatched date lines and
    every record with a reason carries itself, so a single generator emits all
    page-level rejects.  With ``typed`` (typed records already cached next to a
    cached scan) the rejects are read from the two caches instead.
    """
    undecodable = decode_errors.select(
        "path", F.lit(None).cast("int").alias("page_no"), F.lit("decode_error").alias("reason"), F.lit(None).cast("string").alias("raw")
    )
    if typed is not None:
        unmatched = scan.select("path", "page_no", F.lit("unmatched").alias("reason"), F.explode(leftover_date_lines()).alias("raw"))
        bad = typed.where(F.col("reason").isNotNull()).select("path", "page_no", "reason", "raw")
        return undecodable.unionByName(unmatched).unionByName(bad)
    pages = scan.select("*", leftover_date_lines().alias("_lines"))
    typed = typed_records(split_fields(records(pages, keep=("_lines",), outer=True)))
    none = F.array().cast("array<struct<reason:string,raw:string>>")
    first_row = F.coalesce(F.col("_pos") == 0, F.lit(True))
    unmatched = F.when(first_row, F.transform("_lines", lambda line: F.struct(F.lit("unmatched").alias("reason"), line.alias("raw"))))
    bad = F.when(F.col("reason").isNotNull(), F.array(F.struct(F.col("reason").alias("reason"), F.col("raw").alias("raw"))))
    page_rejects = typed.select("path", "page_no", F.inline(F.concat(F.coalesce(unmatched, none), F.coalesce(bad, none))))
    return undecodable.unionByName(page_rejects)
