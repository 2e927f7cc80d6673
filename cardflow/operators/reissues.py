"""Statement files that hold largely the same records under different names.

Files become sets of record hashes, and pairs of sets are found by prefix filtering: if
two sets share at least a given part of their union, then among the rarest few records of each, in
one common order, there is a shared one.  Only sets that meet there are compared, so no
similar pair is missed and records that stand in many files bring few files together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .joins import small_side
from .ledger import content_digest

# Records in more files than this are ordered by their count, all others count as equally rare.
_COMMON = 20


def record_sets(records: DataFrame) -> DataFrame:
    """``path, records``: the distinct (kind, raw) pairs of each file, as sorted hashes."""
    return records.select("path", F.xxhash64("kind", "raw").alias("record")).distinct().groupBy("path").agg(F.sort_array(F.collect_list("record")).alias("records"))


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """``a, b, shared``: pairs of different ``key`` (``a < b``) whose ``records`` share at least ``least`` of their union."""
    each = sets.select("key", F.size("records").alias("n"), F.explode("records").alias("record"))
    common = each.groupBy("record").count().where(F.col("count") > _COMMON)
    rarest_first = F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "record")))
    # Sets that share ``least`` of their union share ceil(least * n) records of either, so one is in the first n - ceil(least * n) + 1.
    first = F.slice("ordered", F.lit(1), (F.col("n") - F.ceil(F.col("n") * F.lit(least) - 1e-9) + 1).cast("int"))
    ordered = each.join(small_side(common, computed=True), "record", "left").groupBy("key", "n").agg(rarest_first.alias("ordered"))
    prefix = ordered.select("key", "n", F.explode(F.transform(first, lambda r: r["record"])).alias("record"))
    a, b = (prefix.select(F.col("key").alias(k), F.col("n").alias(f"n_{k}"), "record") for k in "ab")
    sizes_fit = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * F.lit(least) - 1e-9
    met = a.join(b, "record").where((F.col("a") < F.col("b")) & sizes_fit).select("a", "b").distinct()
    of = lambda k: sets.select(F.col("key").alias(k), F.col("records").alias(f"records_{k}"))
    shared = met.join(of("a"), "a").join(of("b"), "b").withColumn("shared", F.size(F.array_intersect("records_a", "records_b")).cast("long"))
    union = F.size("records_a") + F.size("records_b") - F.col("shared")
    return shared.where(F.col("shared") >= union * F.lit(least) - 1e-9).select("a", "b", "shared")


def reissued_statements(files: DataFrame, records: DataFrame, least: float = 0.8) -> DataFrame:
    """``first_path, second_path, shared, only_first, only_second, same_bytes`` of files that share ``least`` of their records.

    ``records`` are those extracted from ``files``.  Files with the same records are first put into one class, and
    only classes are compared with each other; every pair of files is then listed.
    """
    sets = checkpointed(record_sets(records).withColumn("key", F.sha2(F.concat_ws(",", F.col("records").cast("array<string>")), 256)))
    classes = sets.groupBy("key").agg(F.first("records").alias("records"), F.count(F.lit(1)).alias("files"))
    pairs = similar_sets(classes.select("key", "records"), least).unionByName(
        classes.where("files > 1").select(F.col("key").alias("a"), F.col("key").alias("b"), F.size("records").cast("long").alias("shared"))
    )
    digests = files.select("path", content_digest().alias("digest"))
    members = checkpointed(sets.select("path", "key", F.size("records").cast("long").alias("n")).join(digests, "path"))
    of = lambda k: members.select(F.col("key").alias(k), F.struct("path", "n", "digest").alias(f"file_{k}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").where("a <> b or file_a.path < file_b.path")
    first, second = F.least("file_a", "file_b"), F.greatest("file_a", "file_b")  # by path, which comes first
    return both.select("shared", first.alias("f"), second.alias("s")).select(
        F.col("f.path").alias("first_path"), F.col("s.path").alias("second_path"), "shared",
        (F.col("f.n") - F.col("shared")).alias("only_first"), (F.col("s.n") - F.col("shared")).alias("only_second"),
        (F.col("f.digest") == F.col("s.digest")).alias("same_bytes"),
    )
