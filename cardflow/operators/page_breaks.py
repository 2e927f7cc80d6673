"""Records that extraction misses because a page break splits them or a page starts with them.

Extraction works page by page.  Here the text that it left of a file's pages is joined and
searched once more with the same layouts, while the ends of the pages within the text are kept up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.layouts import PASSES
from .extract import split_fields
from .facts import typed_records

_PAGE_NUMBER = r"(?:\A|\n)Page [0-9]+ of [0-9]+\z"


def joined_leftovers(remainders: DataFrame) -> DataFrame:
    """``path, rest, pages, ends``: a file's leftover text without page numbers, the pages it is from, and where each of them ends."""
    text = F.regexp_replace("remainder", _PAGE_NUMBER, "")
    lines = F.when(text.startswith("\n"), text).otherwise(F.concat(F.lit("\n"), text))
    left = remainders.select("path", "page_no", text.alias("_text"), lines.alias("text")).where("_text <> ''")
    pages = left.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("page_no", "text"))).alias("p"))
    ends = F.aggregate(F.col("p"), F.array(F.lit(0)), lambda seen, page: F.concat(seen, F.array(F.element_at(seen, -1) + F.length(page["text"]))))
    return pages.select("path", F.array_join("p.text", "").alias("rest"), F.col("p.page_no").alias("pages"), F.slice(ends, F.lit(2), F.size("p")).alias("ends"))


def _places(found: str, pieces: str) -> F.Column:
    """``raw, start`` of each match: the matches stand between the pieces that they split the text into."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<raw:string,start:int>>").alias("out"))

    def step(done: F.Column, part: F.Column) -> F.Column:
        at = done["at"] + F.length(part["piece"])
        return F.struct((at + F.length(part["raw"])).alias("at"), F.concat(done["out"], F.array(F.struct(part["raw"].alias("raw"), at.alias("start")))).alias("out"))

    before = F.slice(F.col(pieces), F.lit(1), F.size(found))
    return F.aggregate(F.arrays_zip(before.alias("piece"), F.col(found).alias("raw")), start, step, lambda done: done["out"])


def records_across_pages(remainders: DataFrame) -> DataFrame:
    """``path, page_no, kind, raw, split, posted_at, amount`` of the records found in the joined leftovers of each file.

    ``page_no`` is the page of the date line; ``split`` is true if the record ends on a later
    one.  A record that could not be typed has neither date nor amount.
    """
    df, kinds = joined_leftovers(remainders), []
    for kind, pattern in PASSES:
        df = df.select("*", F.regexp_extract_all("rest", F.lit(pattern), 0).alias("found"), F.split("rest", pattern, -1).alias("pieces"))
        df = df.withColumn("places", _places("found", "pieces"))
        # The page of a character is the first one that ends behind it.
        page = lambda at: F.get(F.col("pages"), F.size(F.filter("ends", lambda end: end <= at)))
        df = df.withColumn(kind, F.transform("places", lambda m: F.struct(
            F.lit(kind).alias("kind"), m["raw"].alias("raw"), page(m["start"] + 1).alias("page_no"),
            (page(m["start"] + F.length(m["raw"]) - 1) > page(m["start"] + 1)).alias("split"),
        )))
        removed = lambda end: F.aggregate("places", F.lit(0), lambda n, m: n + F.greatest(F.lit(0), F.least(F.length(m["raw"]), end - m["start"])))
        df = df.select("path", F.array_join("pieces", "").alias("rest"), "pages", F.transform("ends", lambda end: end - removed(end)).alias("ends"), *kinds, kind)
        kinds.append(kind)
    typed = typed_records(split_fields(df.select("path", F.inline(F.concat(*kinds)))))
    usable = F.col("reason").isNull()
    return typed.select("path", "page_no", "kind", "raw", "split", F.when(usable, F.col("posted_at")).alias("posted_at"), F.when(usable, F.col("amount")).alias("amount"))
