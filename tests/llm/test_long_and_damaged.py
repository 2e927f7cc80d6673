"""Very long texts and damaged archives.  All of them are made up for the tests."""

import gzip
import os
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from cardflow.llm import chat, cross_entropy, language, leaks, packing, quality, queries, repeats, simhash, warc

from .test_operators import arc


@pytest.mark.parametrize("piece", ["plain words ", "<\\\n"])
def test_a_long_turn_is_read_back_in_little_memory(piece):
    text = piece * (20_000_000 // len(piece))
    formatted = chat.compile_template(chat.TURN_TEMPLATE)([{"role": "assistant", "text": text}])[0]
    tracemalloc.start()
    back = chat.read_back(formatted)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert back == [("assistant", text)] and peak < 10 * len(formatted)


def test_a_very_long_text_is_used_to_its_end(spark):
    rng = random.Random(1)
    passage, item = " ".join(f"p{i}" for i in range(50)), "the last sentence of this very long text"
    long = " ".join(f"w{rng.randrange(10**6)}" for _ in range(300_000)) + f" {passage} {item}"
    docs = spark.createDataFrame([(1, long), (2, f"short {passage}"), (3, long + " more"), (4, None)], "doc_id long, text string")
    cut = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in repeats.remove_repeats(docs.where("doc_id <> 3")).collect()}
    assert cut == {1: (300_058, 50), 2: (51, 50), 4: (0, 0)}
    assert {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}[3] == 1
    assert {r["doc_id"] for r in leaks.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()} == {1, 3}
    assert {r["doc_id"]: r["n_words"] for r in cross_entropy.score(docs, docs.where("doc_id = 2")).collect()} == {1: 300_058, 2: 51, 3: 300_059, 4: 0}
    ids = packing.CachedTokenizer(queries.vocabulary(), packing.SPECIAL_TOKENS)(long)
    packed = packing.pack(docs.where("doc_id = 1"), queries.vocabulary()).agg(F.sum("length")).first()[0]
    assert packed == len(ids) // 4 + 1
    assert language.build({"en": ["w1 w2"], "de": ["ü ä"]}).predict(long)[0] == "en"
    assert len(quality.Indicators()(long)) > 200_000


def test_damaged_archives_give_what_can_be_read(spark):
    whole = arc(1, [("http://a", b"x"), ("http://b", b"y" * 5000)])
    members = gzip.compress(whole[:-5001 - 60]) + gzip.compress(os.urandom(3000))[:-400]
    files = [whole, whole + b"no record line\n", members, b"\x1f\x8bnot gzip data", b"filedesc://x 0.0.0.0 2001 text/plain 3\n9 x"]
    records = warc.read_arc(spark.createDataFrame([(f,) for f in files], "content binary")).collect()
    assert sorted(r["url"] for r in records if not r["damage"])[-2:] == ["http://b"] * 2 and sum(r["damage"] is not None for r in records) == 4
    found = warc.read_arc(spark.createDataFrame([(files[1],)], "content binary"))
    written = warc.write_warc(warc.choose_responses(found, F.col("url"))).collect()[0]["content"]
    cut = spark.createDataFrame([(bytes(written[:-9]),), (bytes(written),), (None,)], "content binary")
    back = [(r["url"], r["damage"] is not None) for r in warc.read_warc(cut).collect()]
    assert sorted(back, key=str) == [("http://a", False)] * 2 + [("http://b", False), (None, True)]


def test_many_copied_payloads_give_the_same_choice(spark, monkeypatch):
    pages = [(f"http://{i:03}", bytes([97 + i % 5]) * 2000) for i in range(60)]
    records = warc.read_arc(spark.createDataFrame([(arc(1, pages[i::3]),) for i in range(3)], "content binary"))
    choice = lambda: {r["url"]: r["original"] and r["original"]["url"] for r in warc.choose_responses(records, F.col("url")).collect()}
    few = choice()
    monkeypatch.setattr(warc, "fits_broadcast", lambda df: False)
    assert choice() == few == {u: None if i >= 55 else f"http://{55 + i % 5:03}" for i, (u, _) in enumerate(pages)}
