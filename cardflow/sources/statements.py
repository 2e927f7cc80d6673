"""The landing folder: list statement files and decode them into pages.

A statement file is a row ``(path, modification_time, length, content)``, as
Spark's ``binaryFile`` source produces it.  Decoding is a column expression:
the bytes are checked to be strict UTF-8 and split into pages at form feeds,
so no page text passes through Python.
"""

from __future__ import annotations

import importlib.util

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_STATEMENT_GLOB, name_matches

PAGE_BREAK = "\f"


def list_statement_files(files: DataFrame, glob: str = DEFAULT_STATEMENT_GLOB) -> DataFrame:
    """Files whose name matches ``glob``; the content column is never read."""
    return files.where(name_matches("path", glob)).select("path", "modification_time", "length")


def decodable(content: str = "content"):
    """True when the bytes are non-empty, strict UTF-8."""
    c = F.col(content)
    return (F.length(c) > 0) & F.is_valid_utf8(c.cast("string"))


def spread_files(files: DataFrame) -> DataFrame:
    """Give the decode and regex stage at least one task per core.

    A landing folder normally arrives as many splits and is left alone.  When
    the scan yields fewer partitions than the cluster has cores (a few large
    Parquet drops, or one), the files are dealt round-robin to that many
    partitions first, so the expensive per-page work runs in parallel.  The
    check is made at planning time and never triggers a job.
    """
    if files.isStreaming:
        return files
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores)
    return files


def decode_pages(files: DataFrame) -> DataFrame:
    """One row per page of every decodable file: ``path, page_no, text``.

    ``n`` form feeds give ``n + 1`` pages, empty pages included, numbered from 0.
    Empty or invalid UTF-8 files give no rows (they are decode errors).
    """
    return (
        files.where(decodable())
        .select("path", F.posexplode(F.split(F.col("content").cast("string"), PAGE_BREAK, -1)).alias("page_no", "text"))
        .withColumn("page_no", F.col("page_no").cast("int"))
    )


def decode_errors(files: DataFrame) -> DataFrame:
    """Paths of files that are empty or not valid UTF-8."""
    return files.where(~decodable()).select("path")


def binary_file_folder(spark: SparkSession, folder: str, glob: str = DEFAULT_STATEMENT_GLOB, recursive: bool = False) -> DataFrame:
    """Read a real landing folder with Spark's ``binaryFile`` source."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(folder)
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def pdf_text_pages(files: DataFrame) -> DataFrame:
    """Decode real PDF files into pages on the executors (Arrow batches).

    Needs the ``pypdf`` package on the executors; the job fails up front with a
    clear message when it is missing.  The text of each page is joined with
    form feeds so the result can go through :func:`decode_pages`.
    """
    if importlib.util.find_spec("pypdf") is None:
        raise RuntimeError("decoding PDF statements needs the 'pypdf' package on driver and executors")

    schema = "path string, modification_time timestamp, length long, content binary"

    def to_text(batches):
        import io

        import pypdf

        for pdf in batches:
            out = []
            for blob in pdf["content"]:
                try:
                    reader = pypdf.PdfReader(io.BytesIO(blob))
                    out.append(PAGE_BREAK.join(p.extract_text() or "" for p in reader.pages).encode("utf-8"))
                except Exception:
                    out.append(b"")
            yield pdf.assign(content=out)

    return files.select("path", "modification_time", "length", "content").mapInPandas(to_text, schema)
