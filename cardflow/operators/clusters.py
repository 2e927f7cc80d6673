"""Merchant-key variant clusters: equal normal forms or one edit apart.

Pairs within edit distance one are found without comparing all pairs, with
the deletion-neighbourhood idea: two strings of length >= 8 are one
substitution apart when deleting the same position from both gives the same
string, and one insertion apart when deleting one character of the longer gives
the shorter.  Each group of strings that share a (position, deletion) is linked
as a star to its smallest member, so edges grow linearly with the keys.
Components are then found by iterated min-label propagation with pointer
jumping; every round is checkpointed to the shared folder to cut lineage, and
the loop runs until no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .joins import small_side

MIN_FUZZY_LENGTH = 8


def norm(c) -> F.Column:
    """Lower-case with everything but a-z and 0-9 removed."""
    return F.regexp_replace(F.lower(c), "[^a-z0-9]", "")


def key_nodes(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    keys = transactions.select(F.col("merchant_key").alias("k")).unionByName(dim.select(F.col("match_key").alias("k")))
    return keys.where(F.col("k").isNotNull() & (F.col("k") != "")).distinct().withColumnRenamed("k", "merchant_key")


def _deletions(norms: DataFrame, min_len: int) -> DataFrame:
    """``norm, pos, variant`` for every single-character deletion of norms of length >= ``min_len``."""
    n = F.col("norm")
    ln = F.length(n)
    variants = F.transform(
        F.sequence(F.lit(0), ln - 1),
        lambda i: F.struct(i.alias("pos"), F.concat(F.substring(n, F.lit(1), i), F.substring(n, i + 2, ln)).alias("variant")),
    )
    return norms.where(ln >= min_len).select("norm", F.inline(variants))


def norm_edges(norms: DataFrame) -> DataFrame:
    """Undirected edges ``src, dst`` between norms one edit apart (both length >= 8)."""
    dels = _deletions(norms, MIN_FUZZY_LENGTH)
    # Substitutions: members of a (pos, variant) group are pairwise one substitution apart.
    centres = dels.groupBy("pos", "variant").agg(F.min("norm").alias("centre"))
    subst = dels.join(centres, ["pos", "variant"]).where(F.col("norm") != F.col("centre")).select(F.col("norm").alias("src"), F.col("centre").alias("dst"))
    # Insertions/deletions: a deletion of a longer norm that is itself a norm.
    targets = norms.where(F.length("norm") >= MIN_FUZZY_LENGTH).select(F.col("norm").alias("variant"))
    indel = dels.where(F.length("norm") > MIN_FUZZY_LENGTH).join(targets, "variant", "left_semi").select(F.col("norm").alias("src"), F.col("variant").alias("dst"))
    edges = subst.unionByName(indel)
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, label`` where label is the smallest node of the component.

    Min-label propagation over the edges, followed each round by one pointer
    jump (label of the label).  Runs until a round changes nothing.
    """
    labels = checkpointed(nodes.select(F.col("node"), F.col("node").alias("label")))
    edges = checkpointed(edges)
    while True:
        proposals = edges.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label", F.lit(None).cast("string").alias("old")
        )
        spread = labels.select("node", "label", F.col("label").alias("old")).unionByName(proposals).groupBy("node").agg(
            F.min("label").alias("label"), F.max("old").alias("old")
        )
        jumped = spread.alias("a").join(spread.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
            F.col("a.old").alias("old"),
        )
        # The round's labels are stored with the labels they replace, so the
        # convergence test reads only this checkpoint.
        rounded = checkpointed(jumped)
        labels = rounded.select("node", "label")
        if rounded.where(F.col("label") != F.col("old")).limit(1).count() == 0:
            return labels


def merchant_key_clusters(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """``merchant_key, cluster_key, cluster_size`` for every non-blank key."""
    keys = checkpointed(key_nodes(transactions, dim).withColumn("norm", norm("merchant_key")))
    norms = keys.select("norm").distinct()
    comps = connected_components(norms.select(F.col("norm").alias("node")), norm_edges(norms))
    keyed = keys.join(comps.withColumnRenamed("node", "norm"), "norm")
    clusters = keyed.groupBy("label").agg(F.min("merchant_key").alias("cluster_key"), F.count(F.lit(1)).alias("cluster_size"))
    return keyed.join(clusters, "label").select("merchant_key", "cluster_key", "cluster_size")


def cluster_category_suggestions(transactions: DataFrame, dim: DataFrame, clusters: DataFrame | None = None) -> DataFrame:
    """A category for each unmapped transaction key, voted by the mapped keys of its cluster."""
    clusters = clusters if clusters is not None else merchant_key_clusters(transactions, dim)
    dim_rows = dim.where(F.col("match_key").isNotNull()).select(F.col("match_key").alias("merchant_key"), "category")
    mapped = small_side(dim_rows.select("merchant_key").distinct().withColumn("_mapped", F.lit(True)))
    c = clusters.join(mapped, "merchant_key", "left")
    mapped_counts = c.where(F.col("_mapped").isNotNull()).groupBy("cluster_key").agg(F.count(F.lit(1)).alias("mapped_keys"))
    votes = (
        c.where(F.col("_mapped").isNotNull())
        .join(small_side(dim_rows.where(F.col("category").isNotNull())), "merchant_key")
        .groupBy("cluster_key", "category").agg(F.count(F.lit(1)).alias("supporting_rows"))
    )
    best = votes.groupBy("cluster_key").agg(
        F.min_by(F.struct("category", "supporting_rows"), F.struct(-F.col("supporting_rows"), F.col("category"))).alias("_best")
    )
    tx_keys = transactions.where(F.col("merchant_key").isNotNull() & (F.col("merchant_key") != "")).select("merchant_key").distinct()
    unmapped = c.where(F.col("_mapped").isNull()).join(tx_keys, "merchant_key", "left_semi")
    out = unmapped.join(mapped_counts, "cluster_key").join(best, "cluster_key", "left")
    return out.select(
        "merchant_key",
        F.col("_best.category").alias("suggested_category"),
        F.coalesce(F.col("_best.supporting_rows"), F.lit(0)).cast("long").alias("supporting_rows"),
        F.col("mapped_keys").cast("long"),
    )
