"""Mapped merchants with a spelling like that of an unmapped key, by an inverted index of character triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .clusters import norm
from .joins import small_side


def triples(key: str) -> F.Column:
    """The distinct runs of three successive characters in the normal form of a key."""
    n = norm(F.col(key))
    runs = F.transform(F.sequence(F.lit(1), F.length(n) - 2), lambda i: F.substring(n, i, F.lit(3)))
    return F.when(F.length(n) >= 3, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def most_similar(keys: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """``merchant_key, rank, match_key, similarity``: the ``k`` keys of ``known`` that share most triples with each of ``keys``.

    The index lists the known keys under each of their triples, so only keys with a triple in common ever meet.
    """
    indexed = known.select("match_key", triples("match_key").alias("t")).select("match_key", F.size("t").alias("known_triples"), F.explode("t").alias("triple"))
    asked = keys.select("merchant_key", triples("merchant_key").alias("t")).select("merchant_key", F.size("t").alias("triples"), F.explode("t").alias("triple"))
    shared = asked.join(small_side(indexed), "triple").groupBy("merchant_key", "triples", "match_key", "known_triples").agg(F.count(F.lit(1)).alias("shared"))
    scored = shared.select("merchant_key", "match_key", (F.col("shared") / (F.col("triples") + F.col("known_triples") - F.col("shared"))).alias("similarity"))
    best = Window.partitionBy("merchant_key").orderBy(F.desc("similarity"), "match_key")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("merchant_key", "rank", "match_key", "similarity")


def similar_merchants(transactions: DataFrame, dim: DataFrame, k: int = 3) -> DataFrame:
    """For each unmapped merchant key the ``k`` most similar mapped ones, with their categories."""
    mapped = dim.where("match_key is not null").groupBy("match_key").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    keys = transactions.where("merchant_key <> ''").select("merchant_key").distinct()
    unmapped = keys.join(small_side(mapped.select(F.col("match_key").alias("merchant_key"))), "merchant_key", "left_anti")
    return most_similar(unmapped, mapped, k).join(small_side(mapped), "match_key").select("merchant_key", "rank", "match_key", "similarity", "categories")


SIMILAR_MERCHANTS_SQL = """
WITH dim AS (
  SELECT match_key, coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), []) AS categories
  FROM merchant_dim WHERE match_key IS NOT NULL GROUP BY match_key),
k AS (
  SELECT DISTINCT merchant_key AS k FROM card_transactions WHERE merchant_key <> '' AND merchant_key NOT IN (SELECT match_key FROM dim)
  UNION SELECT match_key FROM dim),
n AS (SELECT k, regexp_replace(lower(k), '[^a-z0-9]', '', 'g') AS n FROM k),
t AS (SELECT DISTINCT k, n[i:i + 2] AS t FROM (SELECT k, n, unnest(range(1, greatest(length(n) - 1, 1))) AS i FROM n)),
size AS (SELECT k, count(*) AS c FROM t GROUP BY k),
pairs AS (SELECT a.k AS merchant_key, b.k AS match_key, count(*) AS shared
          FROM t a JOIN t b USING (t) WHERE a.k NOT IN (SELECT match_key FROM dim) AND b.k IN (SELECT match_key FROM dim) GROUP BY 1, 2),
scored AS (SELECT merchant_key, match_key, shared / (a.c + b.c - shared) AS similarity
           FROM pairs JOIN size a ON a.k = merchant_key JOIN size b ON b.k = match_key)
SELECT merchant_key, rank, match_key, similarity, categories
FROM (SELECT *, row_number() OVER (PARTITION BY merchant_key ORDER BY similarity DESC, match_key)::INT AS rank FROM scored) JOIN dim USING (match_key)
WHERE rank <= 3
"""
