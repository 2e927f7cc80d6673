"""Store names for descriptions that the merchant key rule leaves blank.

The rule takes the text before the first digit, so a description without one, or that
starts with one, has no key.  Where the rule does work, the digit shows
where the store name ends and the place begins.  From those descriptions three things are
learned: which words end a name, which words stand in names and which after them, and a prefix
tree of all descriptions.  Where the tree branches widely, the same words go on in many ways,
as a store name does with its places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..session import checkpointed
from .joins import small_side

# Words looked at from the start of a description: names are shorter.
MAX_WORDS = 10
# Stores in which a word must be seen before its own numbers outweigh those of all words.
_DOUBT = 2.0


def plain_words(text: str) -> F.Column:
    """The words of a description, without those that hold a digit."""
    return F.filter(F.split(text, r"[ \t]+"), lambda w: (w != "") & ~w.rlike("[0-9]"))


def known_names(descriptions: DataFrame) -> DataFrame:
    """``merchant_key, words, name_words`` of the descriptions that have a key: the first ``name_words`` words are the name."""
    before = F.regexp_extract("description", r"^([^0-9]*[ \t])?[^ \t0-9]*[0-9]", 1)
    named = descriptions.select(F.initcap(C.merchant_key("description")).alias("merchant_key"), plain_words("description").alias("words"), F.size(plain_words(before)).alias("name_words"))
    return named.where("merchant_key <> '' and name_words > 0").withColumn("words", F.slice("words", 1, MAX_WORDS)).where("name_words <= size(words)").distinct()


def _word_evidence(known: DataFrame) -> DataFrame:
    """``word, ends, inside``: the log-odds that a name ends after it, and that it stands in a name rather than after one.

    Stores count once each, however often they are used.
    """
    each = known.select("merchant_key", "name_words", F.posexplode("words").alias("at", "word")).select(
        "merchant_key", "word", (F.col("at") < F.col("name_words")).alias("named"), (F.col("at") + 1 == F.col("name_words")).alias("last")
    ).distinct()
    words = each.groupBy("word").agg(F.count_if("last").alias("last"), F.count_if("named").alias("named"), F.count_if(~F.col("named")).alias("after"))
    # Rare words only say what rare words are like, which is true of unseen ones too.
    seen = words.where(F.col("named") + F.col("after") > _DOUBT)
    share = (F.col("last") + _DOUBT / 10) / (F.col("named") + _DOUBT)
    return seen.select("word", F.log(share / (1 - share)).alias("ends"), F.log((F.col("named") + 0.5) / (F.col("after") + 0.5)).alias("inside"))


def _breadth(words: DataFrame) -> DataFrame:
    """``prefix, breadth``: how many different words follow each beginning of a description (the prefix tree's branches)."""
    prefixes = words.select(F.posexplode("words").alias("at", "next"), "words").where("at > 0").select(F.concat_ws(" ", F.slice("words", F.lit(1), F.col("at"))).alias("prefix"), "next")
    return prefixes.distinct().groupBy("prefix").agg(F.count(F.lit(1)).alias("breadth"))


def store_names(blank: DataFrame, known: DataFrame) -> DataFrame:
    """``description, name`` for the descriptions ``blank``, learned from ``known`` (see :func:`known_names`).

    The name ends after the word with the best sum of evidence: that names end with this word, that the words so far belong
    to names, and the number of ways in which descriptions go on from here.  Without any
    evidence it is the first word; a description without plain words gives ''.
    """
    words = blank.select("description", F.slice(plain_words("description"), 1, MAX_WORDS).alias("words"))
    branches = _breadth(words.select("words").unionByName(known.select("words")))
    unseen = F.lit(-2.0)  # few words of their own kind end a name
    so_far = Window.partitionBy("description").orderBy("at")
    each = words.select("description", "words", F.posexplode("words").alias("at", "word")).withColumn("prefix", F.concat_ws(" ", F.slice("words", F.lit(1), F.col("at") + 1)))
    scored = each.join(small_side(_word_evidence(known), computed=True), "word", "left").join(branches, "prefix", "left").withColumn(
        "score", F.coalesce("ends", unseen) + F.sum(F.coalesce("inside", F.lit(0.0))).over(so_far) + F.log(F.coalesce("breadth", F.lit(1)))
    )
    best = scored.groupBy("description").agg(F.max_by("prefix", F.struct("score", -F.col("at"))).alias("name"))
    return words.select("description").join(best, "description", "left").select("description", F.coalesce("name", F.lit("")).alias("name"))


def learned_merchant_keys(transactions: DataFrame) -> DataFrame:
    """``description, learned_key, transactions`` for every description that the merchant key rule leaves blank."""
    # Stored: Spark would else read all transactions for each use and move the filters below the count, to every row.
    counted = checkpointed(transactions.where("description is not null").groupBy("description").agg(F.count(F.lit(1)).alias("transactions")))
    blank = counted.where(C.merchant_key("description") == "")
    names = store_names(blank, known_names(counted))
    # The rule itself cleans the name: it takes the text before a digit.
    key = C.merchant_key(F.concat("name", F.lit("0")))
    return blank.join(names, "description").select("description", key.alias("learned_key"), "transactions")
