"""The whole statement extraction as one lazily composed set of frames.

Given the landing folder's files, :class:`StatementExtraction` exposes pages,
records, typed facts, rejects and per-file outcomes.  They share one plan, so a
caller that needs several outputs persists :attr:`typed` (or the scan) once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_STATEMENT_GLOB, name_matches
from ..sources import statements as S
from . import extract as X
from . import facts as FX


class StatementExtraction:
    def __init__(self, files: DataFrame, glob: str | None = DEFAULT_STATEMENT_GLOB, spread: bool = True):
        """``files``: statement-file rows.  ``spread`` deals a scan with fewer
        splits than cores over all cores (see :func:`spread_files`); pass False
        when ``files`` was already spread or is a streaming micro-batch."""
        cols = ["path", "modification_time", "length", "content"]
        chosen = files.select(*cols) if glob is None else files.where(name_matches("path", glob)).select(*cols)
        self.files = S.spread_files(chosen) if spread else chosen

    @cached_property
    def pages(self) -> DataFrame:
        return S.decode_pages(self.files)

    @cached_property
    def file_status(self) -> DataFrame:
        """``path, decodable`` per file: small, and worth persisting in batch jobs."""
        return self.files.select("path", S.decodable().alias("decodable"))

    @cached_property
    def decode_errors(self) -> DataFrame:
        return self.file_status.where(~F.col("decodable")).select("path")

    @cached_property
    def scan(self) -> DataFrame:
        return X.scan_pages(self.pages)

    @cached_property
    def records(self) -> DataFrame:
        return X.records(self.scan)

    @cached_property
    def fields(self) -> DataFrame:
        return X.split_fields(self.records)

    @cached_property
    def typed(self) -> DataFrame:
        return FX.typed_records(self.fields)

    def payments(self) -> DataFrame:
        return FX.payments(self.typed)

    def transactions(self) -> DataFrame:
        return FX.transactions(self.typed)

    def installments(self) -> DataFrame:
        return FX.installments(self.typed)

    def rejects(self, from_cached_typed: bool = False) -> DataFrame:
        """All rejects; ``from_cached_typed`` reads them from :attr:`typed`
        and :attr:`scan` when both are persisted, instead of re-typing."""
        return FX.rejects(self.decode_errors, self.scan, self.typed if from_cached_typed else None)

    def remainders(self) -> DataFrame:
        return X.page_remainders(self.scan)

    def file_outcomes(self, rejects: DataFrame | None = None) -> DataFrame:
        """Per file: ``path, status, payments, transactions, installments, rejects``.

        One aggregation over a union of per-file markers, facts and rejects, so
        files with no records still appear (status 'loaded', zero counts).
        """
        marker = self.file_status.select(
            "path",
            F.when(F.col("decodable"), F.lit("loaded")).otherwise(F.lit("decode_error")).alias("status"),
            F.lit(None).cast("string").alias("item"),
        )
        facts = self.typed.where(F.col("reason").isNull()).select("path", F.lit(None).cast("string").alias("status"), F.col("kind").alias("item"))
        rejects = rejects if rejects is not None else self.rejects()
        rej = rejects.select("path", F.lit(None).cast("string").alias("status"), F.lit("reject").alias("item"))
        items = marker.unionByName(facts).unionByName(rej)
        item = F.col("item")
        return items.groupBy("path").agg(
            F.max("status").alias("status"),
            F.count_if(item == "payment").cast("int").alias("payments"),
            F.count_if(item == "transaction").cast("int").alias("transactions"),
            F.count_if(item == "installment").cast("int").alias("installments"),
            F.count_if(item == "reject").cast("int").alias("rejects"),
        )
