"""What extraction leaves behind: records at page breaks, unknown layouts and reissued files, against plain Python."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cardflow.operators.layout_mining import layout_candidates
from cardflow.operators.page_breaks import records_across_pages
from cardflow.operators.reissues import reissued_statements
from cardflow.operators.statements import StatementExtraction

from . import bruteforce as B
from .statements import files_frame

DATE = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4}")
MONEY = re.compile(r"[ \xa0]*([-+]?\$)[0-9]+\.[0-9]+[ \xa0]*")


def statement(rng, records):
    """Made-up statement text whose page breaks fall anywhere, also inside records."""
    lines = ["Statement"]
    for _ in range(records):
        day = f"{rng.randrange(1, 14):02}/{rng.randrange(1, 29):02}/2024"
        lines += rng.choice([
            [day, f"SHOP {rng.randrange(9)} OAK", "2%", "$0.25", "$12.50"], [day, "ACH Deposit", "-$10.00"], [day, "Device", "$99.00 ", "TRANSACTION #12ab"],
            [day, "Points", "1.5%", "+$3.00", "note"], [day, "", "$4.00"], ["x", "", "$7.00"], [day],
        ])
    text = "\n".join(lines)
    for _ in range(rng.randrange(9)):
        cut = rng.randrange(len(text))
        cut = text.find("\n", cut) if rng.random() < 0.7 else cut
        text = text[:cut] + rng.choice(["\f", "\nPage 1 of 9\f", "\f\n", "\f\f", "\f\nPage 2 of 9\f"]) + text[cut:]
    return text


@pytest.fixture(scope="module")
def files():
    rng = random.Random(8)
    made = [(f"{i}.pdf", statement(rng, rng.randrange(30))) for i in range(90)]
    base = made[7][1]
    return [*made, ("copy.pdf", made[3][1]), ("copy (1).pdf", made[3][1]), ("longer.pdf", base + "\n01/02/2024\nSHOP 5 ELM\n2%\n$0.10\n$1.00"),
            ("other order.pdf", base + "\f" + base), ("no.txt", base), ("empty.pdf", ""), ("bad.pdf", b"\xff")]


@pytest.fixture(scope="module")
def extraction(spark, files):
    return StatementExtraction(files_frame(spark, files))


def pages(files):
    """``name, page_no, found, rest`` of every page of the statement files."""
    for name, content in files:
        text = B.decode(content if isinstance(content, bytes) else content.encode())
        if name.endswith(".pdf") and text is not None:
            yield from ((name, n, *B.scan_page(page)) for n, page in enumerate(text.split("\f")))


def test_records_across_pages(files, extraction):
    joined = defaultdict(list)  # per file the characters with their pages
    for name, n, _, rest in pages(files):
        lines = rest.split("\n")
        rest = "\n".join(lines[:-1]) if re.fullmatch("Page [0-9]+ of [0-9]+", lines[-1]) else rest
        if rest:
            joined[name] += [(c, n) for c in (rest if rest[0] == "\n" else "\n" + rest)]
    expected = Counter()
    for name, chars in joined.items():
        for kind, pattern in (("installment", B.INSTALLMENT), ("transaction", B.TRANSACTION), ("payment", B.PAYMENT)):
            kept, at = [], 0
            for m in pattern.finditer("".join(c for c, _ in chars)):
                kept += chars[at:m.start()]
                at = m.end()
                expected[name, chars[m.start() + 1][1], kind, m[0], chars[at - 1][1] > chars[m.start() + 1][1], B.parse_date(m[0][1:11]) is not None] += 1
            chars = kept + chars[at:]
    found = records_across_pages(extraction.remainders()).collect()
    assert len(expected) > 30 and any(k[4] for k in expected)
    assert Counter((r["path"][14:], r["page_no"], r["kind"], r["raw"], r["split"], r["posted_at"] is not None) for r in found) == expected
    assert all((r["posted_at"] is None) == (r["amount"] is None) for r in found)


def line_class(line):
    if DATE.fullmatch(line):
        return "date"
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?%", line):
        return re.sub("[0-9]", "9", line)
    return m[1] if (m := MONEY.fullmatch(line)) else "text" if line.strip() else "blank"


def test_layout_candidates(files, extraction):
    found = defaultdict(list)
    for name, _, _, rest in pages(files):
        lines = rest.split("\n")
        starts = [i for i, line in enumerate(lines) if DATE.fullmatch(line)]
        for first, end in zip(starts, [*starts[1:], len(lines)]):
            money = [i for i in range(first, end) if MONEY.fullmatch(lines[i])]
            if money:
                part = lines[first:money[-1] + 1]
                found[" ".join(map(line_class, part))].append((name, "\n".join(part)))
    expected = {(k, len(v), len({n for n, _ in v}), min(c for _, c in v)) for k, v in found.items()}
    assert "date text 9.9% +$" in found
    assert set(map(tuple, layout_candidates(extraction.remainders()).collect())) == expected


@pytest.mark.parametrize("least", [0.8, 0.5])
def test_reissued_statements(spark, files, extraction, least):
    sets, content = defaultdict(set), dict(files)
    for name, _, found, _ in pages(files):
        sets[name] |= {(kind, raw) for kind, raws in found.items() for raw in raws}
    expected = set()
    for a, b in combinations(sorted(k for k, v in sets.items() if v), 2):
        shared = len(sets[a] & sets[b])
        if shared >= least * len(sets[a] | sets[b]):
            expected.add((a, b, shared, len(sets[a]) - shared, len(sets[b]) - shared, content[a] == content[b]))
    found = reissued_statements(files_frame(spark, files), extraction.records, least).collect()
    assert {("copy.pdf", "longer.pdf"), ("copy (1).pdf", "copy.pdf")} & {r[:2] for r in expected}
    assert sorted((r[0][14:], r[1][14:], *r[2:]) for r in found) == sorted(expected)
