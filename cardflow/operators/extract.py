"""Find records in page text with the three record layouts.

All passes run as native regular-expression expressions inside one projection
over the pages, so extraction is a narrow, codegen'd stage: no shuffle and no
Python between the page scan and the typed facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.layouts import BARE_DATE_LINE, PASS_LITERALS, PASSES


def scan_pages(pages: DataFrame) -> DataFrame:
    """Run the three passes on every page.

    Output: ``path, page_no`` plus one array of matches per kind (named after
    the kind) and ``remainder``, the page after all deletions.  Commas are
    removed from the page first.
    """
    df = pages.select("path", "page_no", F.translate("text", ",", "").alias("_rest"))
    none = F.array().cast("array<string>")
    for kind, pattern in PASSES:
        # A page without the pass's literal cannot match; skip both regexes.
        hit = F.col("_rest").contains(PASS_LITERALS[kind])
        df = df.select(
            "*",
            F.when(hit, F.regexp_extract_all("_rest", F.lit(pattern), 0)).otherwise(none).alias(kind),
        ).withColumn("_rest", F.when(hit, F.regexp_replace("_rest", F.lit(pattern), "")).otherwise(F.col("_rest")))
    return df.withColumnRenamed("_rest", "remainder")


def records(scan: DataFrame, keep: tuple = (), outer: bool = False) -> DataFrame:
    """One row per match: ``path, page_no, kind, record_no, raw``.

    ``record_no`` is the 0-based match order within page and kind; identical
    records all stay.  ``keep`` carries further page columns along; with
    ``outer`` a page without records still gives one row, with NULL record
    columns.
    """
    tagged = F.concat(*[F.transform(kind, _tagger(kind)) for kind, _ in PASSES])
    if not outer:
        return scan.select("path", "page_no", *keep, F.inline(tagged))
    # Outer: also number the rows of a page, so its first row can be told apart.
    rows = scan.select("path", "page_no", *keep, F.posexplode_outer(tagged).alias("_pos", "_rec"))
    return rows.select("path", "page_no", *keep, "_pos", "_rec.kind", "_rec.record_no", "_rec.raw")


def _tagger(kind: str):
    def tag(raw, i):
        return F.struct(F.lit(kind).alias("kind"), i.alias("record_no"), raw.alias("raw"))

    return tag


def split_fields(recs: DataFrame) -> DataFrame:
    """Add ``fields`` (lines after the leading newline, untrimmed) and ``n_fields``."""
    parts = F.split("raw", "\n", -1)
    return recs.withColumn("fields", F.slice(parts, 2, F.size(parts) - 1)).withColumn("n_fields", F.size("fields"))


def leftover_date_lines(remainder: str = "remainder"):
    """Lines of the remainder that are a bare ``NN/NN/NNNN`` date."""
    return F.filter(F.split(F.col(remainder), "\n", -1), lambda line: line.rlike(BARE_DATE_LINE))


def page_remainders(scan: DataFrame) -> DataFrame:
    """``path, page_no, remainder, leftover_dates`` for every page."""
    return scan.select("path", "page_no", "remainder", F.size(leftover_date_lines()).alias("leftover_dates"))
