"""Statement files as a file stream.

Two landing formats are read: real files (Spark's ``binaryFile`` source) and
Parquet drops whose rows are already ``(path, modification_time, length,
content)``.  The file source's maximum file age is lifted so an old statement
that lands late is still read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import STATEMENT_FILES

# File age beyond which the file source would ignore a new file (about 27,000 years).
NO_MAX_FILE_AGE = "10000000d"

# Statement files per micro-batch when reading a real landing folder, so a
# backlog is taken in bounded batches rather than one batch of everything.
DEFAULT_FILES_PER_TRIGGER = 10_000


def statement_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.option("maxFileAge", NO_MAX_FILE_AGE)
    if max_files_per_trigger is None and fmt == "binaryFile":
        max_files_per_trigger = DEFAULT_FILES_PER_TRIGGER
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "binaryFile":
        df = reader.format("binaryFile").load(source)
        return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    return reader.schema(STATEMENT_FILES).parquet(source)


def table_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to a Parquet table folder, as a stream."""
    reader = spark.readStream.option("maxFileAge", NO_MAX_FILE_AGE).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)
