"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (its larger ones, or its smaller ones and itself) to its least neighbour.

    The least neighbour is a partial aggregate joined back, so a node with very
    many links is never gathered in one group.
    """
    both = links.select("u", "v")
    if large:
        both = both.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    near = both.join(least, "u")
    if large:
        out = near.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected links ``(u, v)``; root is the least node of its component.

    Repeats until the links are stars around their least nodes.  Each round is
    stored in the shared checkpoint folder.  Links with a NULL end and links
    from a node to itself are ignored; an empty table gives an empty result.
    """
    ordered = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    current = stored(ordered.where((F.col("u") != F.col("v")) & links["u"].isNotNull() & links["v"].isNotNull()).distinct(), "links")
    print_of = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == print_of or not seen[0]:
            break
        print_of = seen
        current = stored(_star(_star(current, True), False), "links")
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
