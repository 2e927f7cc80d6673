"""Scalar column functions used to type statement records and to report on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .layouts import DATE_FORMAT

MONEY_TYPE = "decimal(10,2)"
RATE_TYPE = "decimal(14,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Month-first date text to a midnight timestamp; NULL when not a real date."""
    return F.try_to_timestamp(col(c), F.lit(DATE_FORMAT))


def unsigned_money(c: str | Column) -> Column:
    """Payment amount: drop every '-', '|' and '$', then decimal(10,2) rounding half up."""
    return F.translate(col(c), "-|$", "").try_cast(MONEY_TYPE)


def signed_money(c: str | Column) -> Column:
    """Signed amount: drop '$' and surrounding Unicode whitespace, keep the sign."""
    stripped = F.regexp_replace(F.translate(col(c), "$", ""), r"(?U)^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+$", "")
    return stripped.try_cast(MONEY_TYPE)


def cashback_rate(c: str | Column) -> Column:
    """A one-digit percentage such as '2%' as a fraction, decimal(14,6)."""
    return (F.substring(col(c), 1, 1).try_cast("decimal(10,2)") / F.lit(100)).cast(RATE_TYPE)


def merchant_key(c: str | Column) -> Column:
    """Merchant match key derived from a transaction description.

    Takes the text before the first ASCII digit (starting after the last line
    terminator other than newline, since '.' stops there), keeps ASCII letters,
    digits, whitespace, '/' and '.', strips spaces and title-cases on spaces.
    A description without a digit gives ''.
    """
    prefix = F.regexp_extract(col(c), r"(.*?)[0-9]", 1)
    kept = F.regexp_replace(prefix, r"[^A-Za-z0-9 \t\n\x0B\f\r/.]", "")
    return F.initcap(F.trim(kept))


def installment_id(c: str | Column) -> Column:
    """Plan id: from the first digit 1-9 followed by word characters; '' if none."""
    return F.regexp_extract(col(c), r"[1-9][A-Za-z0-9_]+", 0)


def month_start(c: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def file_name(path: str | Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(col(path), r"([^/]*)$", 1)


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob (``*``, ``?``, ``[...]``) to an anchored Java regex."""
    out = []
    i = 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = glob.find("]", i + 2)
            if j == -1:
                out.append(r"\[")
            else:
                body = glob[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(r"\Q" + ch + r"\E")
        i += 1
    return "(?s)^" + "".join(out) + r"\z"


DEFAULT_STATEMENT_GLOB = "*.[pP][dD][fF]"


def name_matches(path: str | Column, glob: str = DEFAULT_STATEMENT_GLOB) -> Column:
    """True when the file name (after the last '/') matches ``glob``."""
    return file_name(path).rlike(glob_to_regex(glob))
