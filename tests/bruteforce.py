"""Plain-Python statement extraction, written straight from the record-layout rules.

Used only as an independent check of the Spark plans: it works file by file
with Python's ``re`` module and ``decimal``, sharing no code with the library.
"""

from __future__ import annotations

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

M = r"\$\d{1,1000}\.\d{1,1000}"
INSTALLMENT = re.compile(r"\n\d{2}/\d{2}/\d{4}\n.+\n[-+]?" + M + r"\s\nTRANSACTION\s.*")
TRANSACTION = re.compile(r"\n\d{2}/\d{2}/\d{4}\n.+\n\d%\n[-+]?" + M + r"\n[-+]?" + M)
PAYMENT = re.compile(r"\n\d{2}/\d{2}/\d{4}\n.+\n-?" + M)
BARE_DATE = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4}")
EXPECTED = {"payment": 3, "transaction": 5, "installment": 4}


def decode(content: bytes):
    if not content:
        return None
    try:
        return content.decode("utf-8", errors="strict")
    except UnicodeDecodeError:
        return None


def scan_page(text: str):
    rest = text.replace(",", "")
    found = {}
    for kind, pat in (("installment", INSTALLMENT), ("transaction", TRANSACTION), ("payment", PAYMENT)):
        found[kind] = pat.findall(rest)
        rest = pat.sub("", rest)
    return found, rest


def parse_date(s: str):
    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", s):
        return None
    try:
        return datetime.strptime(s, "%m/%d/%Y")
    except ValueError:
        return None


def money(s: str):
    try:
        d = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None
    if abs(d) >= Decimal("100000000"):
        return None
    return d


def merchant_key(desc: str) -> str:
    m = re.search(r"[0-9]", desc)
    if not m:
        return ""
    prefix = desc[: m.start()]
    cut = max(prefix.rfind(t) for t in ("\r", "\x85", "\u2028", "\u2029"))
    prefix = prefix[cut + 1:]
    kept = "".join(ch for ch in prefix if ch.isascii() and (ch.isalnum() or ch in " \t\n\x0b\f\r/."))
    kept = kept.strip(" ").lower()
    out = []
    prev = " "
    for ch in kept:
        out.append(ch.upper() if prev == " " else ch)
        prev = ch
    return "".join(out)


def installment_id(line: str) -> str:
    m = re.search(r"[1-9][A-Za-z0-9_]+", line)
    return m.group(0) if m else ""


def strip_ws(s: str) -> str:
    return s.strip(" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def extract_file(path: str, content: bytes):
    """All outputs of one file: facts by kind, rejects, pages and remainders."""
    out = {"payment": [], "transaction": [], "installment": [], "rejects": [], "pages": [], "records": []}
    text = decode(content)
    if text is None:
        out["rejects"].append((path, None, "decode_error", None))
        return out
    for page_no, page in enumerate(text.split("\f")):
        found, rest = scan_page(page)
        out["pages"].append((path, page_no, page, rest))
        for line in rest.split("\n"):
            if BARE_DATE.fullmatch(line):
                out["rejects"].append((path, page_no, "unmatched", line))
        for kind in ("installment", "transaction", "payment"):
            for record_no, raw in enumerate(found[kind]):
                out["records"].append((path, page_no, kind, record_no, raw))
                f = raw.split("\n")[1:]
                if len(f) != EXPECTED[kind]:
                    out["rejects"].append((path, page_no, "bad_field_count", raw))
                    continue
                posted = parse_date(f[0])
                if posted is None:
                    out["rejects"].append((path, page_no, "bad_date", raw))
                    continue
                if kind == "payment":
                    amt = money(re.sub(r"[-|$]", "", f[2]))
                    if amt is None:
                        out["rejects"].append((path, page_no, "bad_amount", raw))
                        continue
                    out[kind].append((posted, f[1].strip(" "), amt, path, page_no, record_no))
                elif kind == "transaction":
                    cb, amt = money(f[3].replace("$", "")), money(f[4].replace("$", ""))
                    if cb is None or amt is None:
                        out["rejects"].append((path, page_no, "bad_amount", raw))
                        continue
                    rate = (Decimal(f[2][0]) / 100).quantize(Decimal("0.000001")) if f[2][0] in "0123456789" else None
                    out[kind].append((posted, f[1], merchant_key(f[1]), rate, cb, amt, path, page_no, record_no))
                else:
                    amt = money(strip_ws(f[2].replace("$", "")))
                    if amt is None:
                        out["rejects"].append((path, page_no, "bad_amount", raw))
                        continue
                    out[kind].append((posted, f[1], installment_id(f[3]), amt, path, page_no, record_no))
    return out
