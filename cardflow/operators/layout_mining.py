"""Propose record layouts from the text that extraction leaves behind.

A record starts with a date line and holds money, so each stretch from a date line to the last money
line before the next date is a candidate.  Its lines are reduced to classes, and
candidates with the same classes are counted as one layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DATE = r"[0-9]{2}/[0-9]{2}/[0-9]{4}"
_SPACES = r"[ \xA0]*"
_MONEY = _SPACES + r"[-+]?\$[0-9]+\.[0-9]+" + _SPACES
_BEFORE_DATE = rf"\n(?={_DATE}(?:\n|\z))"
# From the date line that the text starts with to its last money line.
_CANDIDATE = rf"(?s)\A({_DATE}\n(?:.*\n)?{_MONEY})(?:\n.*)?\z"


def line_class(line: F.Column) -> F.Column:
    """``date``, a rate with its digits as 9, the sign and ``$`` of money, ``blank`` or ``text``."""
    fits = lambda pattern: line.rlike(rf"\A(?:{pattern})\z")
    return (
        F.when(fits(_DATE), F.lit("date"))
        .when(fits(r"[0-9]+(?:\.[0-9]+)?%"), F.regexp_replace(line, "[0-9]", "9"))
        .when(fits(_MONEY), F.regexp_extract(line, r"[-+]?\$", 0))
        .when(fits(r"(?U)[\s\x1C-\x1F]*"), F.lit("blank"))
        .otherwise(F.lit("text"))
    )


def candidates(remainders: DataFrame) -> DataFrame:
    """``path, page_no, candidate, layout`` of every stretch of leftover text that looks like a record."""
    parts = remainders.select("path", "page_no", F.explode(F.split("remainder", _BEFORE_DATE, -1)).alias("part"))
    found = parts.select("path", "page_no", F.regexp_extract("part", _CANDIDATE, 1).alias("candidate")).where("candidate <> ''")
    return found.withColumn("layout", F.concat_ws(" ", F.transform(F.split("candidate", "\n", -1), line_class)))


def layout_candidates(remainders: DataFrame) -> DataFrame:
    """``layout, candidates, files, example``: how often each layout occurs, in how many files, and its first candidate in binary order."""
    per_file = candidates(remainders).groupBy("layout", "path").agg(F.count(F.lit(1)).alias("candidates"), F.min("candidate").alias("example"))
    return per_file.groupBy("layout").agg(F.sum("candidates").alias("candidates"), F.count("path").alias("files"), F.min("example").alias("example"))
