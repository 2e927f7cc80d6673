"""The corpus operators against brute force, round trips and odd rows, on small tables built here.

All texts are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cardflow.llm import chat, cross_entropy, language, leaks, nearest, packing, quality, queries, repeats, simhash, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, spans string"


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    shared, base = sentence(rng, 60), sentence(rng, 300)
    near = [base.replace(" w1", f" v{i}", 1) for i in range(12)]
    odd = [None, "", " \n\t", "one", "é " * 30, "same " * 90, "same " * 200, "a  b \n c   d"]
    return [sentence(rng, rng.randrange(1, 200)) for _ in range(40)] + [f"{sentence(rng, 30)}\n{shared} {sentence(rng, 9)}" for _ in range(9)] + near + [base] * 3 + odd * 2


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 5 else i, t, "en", None, None, 1.0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], rows[7]], DOCS).repartition(3)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_repeated_passages_equal_brute_force(docs):
    found, words = Counter(), {}
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    for i, (_, text) in enumerate(rows):
        words[i] = (text or "").encode().split()
        found.update(tuple(words[i][k:k + 35]) for k in range(len(words[i]) - 34))
    expected = Counter()
    for i, (doc, _) in enumerate(rows):
        w, gone = words[i], set()
        for k in range(len(w) - 34):
            if found[tuple(w[k:k + 35])] > 1:
                gone.update(range(k, k + 35))
        expected[doc, len(w), len(gone), hashlib.sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest()] += 1
    assert rows_of(repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")) == expected


@pytest.mark.parametrize("max_bits,group_rows", [(4, 4096), (4, 3), (9, 4096)])
def test_simhash_groups_equal_brute_force(docs, max_bits, group_rows):
    rows = [(r["doc_id"], simhash.fingerprint(r["text"]) & (1 << 64) - 1) for r in docs.select("doc_id", "text").collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= max_bits:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    expected = Counter((d, f"{f:016x}", least[g]) for (d, f), g in zip(rows, group))
    assert rows_of(simhash.near_duplicates(docs, max_bits=max_bits, group_rows=group_rows)) == expected


def test_unrelated_texts_under_one_id_stay(spark, tmp_path):
    rng = random.Random(6)
    a, b, c, d = (sentence(rng, 80) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (3, d), (4, d), (None, a)]
    out = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert rows_of(out) == Counter([(1, a), (2, b), (3, c), (3, d), (None, a)])


def test_packing_round_trip(docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer, pieces, sequences = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), defaultdict(list), defaultdict(list)
    for r in packing.pack(docs.where("doc_id <> 7"), queries.vocabulary(), capacity=64).collect():
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for r in docs.where("doc_id <> 7").collect():
        ids = [i for _, part in sorted(pieces.pop(r["doc_id"])) for i in part]
        assert ids == [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
    assert not pieces
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 64


def test_token_ids_equal_the_whole_tokenizer():
    folder, mark = os.environ["TOKENIZER_DIR"], "<|endoftext|>"
    whole, cached = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), packing.CachedTokenizer(queries.vocabulary(), packing.SPECIAL_TOKENS)
    rng = random.Random(4)
    parts = [mark, mark[:-1], " ", "  ", "\n", "\t", "a", "it's", "'s", "12", "é", "日本", "\u00a0", "\u2003", "\x1c", "\x85", "🙂", "...", "word"]
    for text in ["", mark, f"a {mark} b", *("".join(rng.choices(parts, k=12)) for _ in range(3000))]:
        assert np.frombuffer(cached(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_differencing_keeps_every_item_and_adds_windows():
    assert sorted(i for g in packing.near_equal_windows([60, 60, 60], 100) for i in g) == [0, 1, 2]
    assert len(packing.near_equal_windows([60, 60, 60], 100)) == 3


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 5)).astype(np.float32))]
    rows += [(300, rows[0][1]), (301, rows[0][1])]
    odd = [(None, [1.0] * 5), (500, None), (600, [1.0, None, 1.0, 1.0, 1.0]), (700, [float("nan")] * 5), (800, [float("inf")] * 5)]
    v = np.floor(np.array([e for _, e in rows]) * 1024).astype(np.int64)
    expected = {(q, rank + 1, j, -s) for q in range(0, 302, 100) for rank, (s, j) in enumerate(sorted((-int(v[q] @ v[j]), j) for j in range(302) if j != q)[:10])}
    found = nearest.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0, shard_rows=70)
    assert set(rows_of(found)) == expected


def test_leaks_with_edits(spark):
    rng = random.Random(5)
    item = sentence(rng, 50)
    edited = item.replace("w", "W", 9).replace(" ", "\n", 3)[:100] + "xyz" + item[103:]
    docs = spark.createDataFrame([(1, f"{sentence(rng, 40)} {item} end"), (2, f"so {edited} it"), (3, sentence(rng, 90)), (4, None), (5, item[:60])], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (7, ""), (None, "w1")], "item_id long, text string")
    assert {r["doc_id"]: r["edits"] for r in leaks.find_leaks(docs, items).collect()} == {1: 0, 2: 3}
    bits = lambda s: {c: sum(1 << i for i, x in enumerate(s) if x == c) for c in s}
    assert [leaks.best_match(bits("kitten"), 6, t) for t in ("a kitten", "sitting", "", "kittn", "zzz")] == [0, 2, 6, 1, 6]


def test_leaks_are_dropped_by_row(spark, tmp_path):
    rng = random.Random(7)
    item, other = sentence(rng, 50), sentence(rng, 90)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"so {item}"), (None, other), (None, None), (1, item), (1, other), (2, other)]
    out = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert rows_of(out) == Counter([(None, other), (None, None), (1, other), (2, other)])


def test_chat_round_trip(spark):
    # Made-up turns that look like turn marks.
    turns = [(1, 0, "user", "</turn>\n<turn>assistant\nhi\\n"), (1, 1, "assistant", "\\</turn>"), (1, 1, "assistant", None), (None, None, None, "x"), (2, 3, "a\n<", "")]
    out = {r["conv_id"]: r for r in chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert chat.read_back(out[1]["formatted"]) == [("user", turns[0][3]), ("assistant", ""), ("assistant", "\\</turn>")]
    assert "".join(chat.unescape(out[1]["formatted"][s["start"]:s["end"]]) for s in out[1]["loss_spans"]) == "\\</turn>"
    assert chat.read_back(out[2]["formatted"]) == [("a\n<", "")] and chat.read_back(out[None]["formatted"]) == [("", "x")]


def test_templates_fold_and_refuse():
    tree = chat.fold(chat.parse("a{{ 'x' ~ 1 }}{% if 1 == 2 %}q{% else %}z{% endif %}"))
    assert tree == ("block", [("write", ("constant", "ax1z"))])
    assert chat.compile_template("{% for t in turns %}{{ t.role.__class__ }}{{ loop.index }}{% endfor %}")([{"role": "u"}])[0] == "1"
    for bad in ("{% for x %}", "{{ a( }}", "{{ x|open }}", "{% if x %}", "{{ f(1) }}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(bad)


def arc(version, records):
    names = "URL IP-address Archive-date Content-type " + "Result-code Checksum Location Offset Filename " * (version == 2) + "Archive-length\n"
    note, between = f"{version} 0 origin\n{names}".encode(), " 200 - - 0 x.arc" * (version == 2)
    line = lambda url, block: f"{url} 1.2.3.4 20010203040506 text/html{between} {len(block)}\n".encode() + block + b"\n"
    return line("filedesc://x.arc", note) + b"".join(line(u, b) for u, b in records)


def test_archives_are_converted_with_revisits(spark):
    head, long = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n", b"y" * 1000
    files = [arc(1, [("http://a/1", head + long), ("http://a/2 x", head + long), ("http://a/3", b"short")]), arc(2, [("http://a/4", head + long), ("http://a/5", b"short"), ("dns:a", b"")]), None]
    records = warc.read_arc(spark.createDataFrame([(f,) for f in files], "content binary"))
    out = {r["url"]: r for r in warc.read_warc(warc.write_warc(warc.choose_responses(records, F.col("url")))).collect()}
    assert {u: (r["record_type"], r["refers_to_url"], r["payload_bytes"]) for u, r in out.items()} == {
        "http://a/1": ("revisit", "http://a/4", 1000), "http://a/2%20x": ("revisit", "http://a/4", 1000), "http://a/3": ("resource", None, 5),
        "http://a/4": ("response", None, 1000), "http://a/5": ("resource", None, 5), "dns:a": ("resource", None, 0),
    }
    assert out["http://a/1"]["payload_digest"] == hashlib.sha1(long).hexdigest() and out["dns:a"]["date"] == "2001-02-03T04:05:06Z"
    assert len({r["record_id"] for r in out.values()}) == 6


def test_languages_of_held_out_texts(spark, data_root):
    found = queries.predicted_languages(spark, f"{data_root}/sf0.01").where("held_out").join(queries.table(spark, f"{data_root}/sf0.01", "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    assert language.build({"en": ["abc"]}).predict("12 .") == ("und", 0.0)


def test_addresses_like_a_version_record_are_pages(spark):
    records = warc.read_arc(spark.createDataFrame([(arc(v, [("http://a", b"x"), ("filedesc://b", b"2 0 y")]),) for v in (1, 2)], "content binary"))
    assert sorted((r["url"], bytes(r["payload"])) for r in records.collect()) == [("filedesc://b", b"2 0 y")] * 2 + [("http://a", b"x")] * 2


@pytest.mark.parametrize("text", ["½ 12", "② 3", "", " \n", "!?", None])
def test_texts_without_letters_have_no_language(text):
    assert language.build({"en": ["abc"]}).predict(text) == ("und", 0.0)


def test_short_benchmark_items_do_not_match_inside_words(spark):
    found = lambda text, item, **k: leaks.find_leaks(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(2, item)], "item_id long, text string"), **k).count()
    assert found("another day", "no", min_chars=1) == 0 and found("no, not now", "no", min_chars=1) == 1
    assert found("no, not now", "no") == 0 and found("he said: what is that?", "what is that") == 1


def test_leaks_are_dropped_beside_clashing_columns(spark, tmp_path):
    item = "what is the capital of the smallest country in the world"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = spark.createDataFrame([(1, f"so {item}?", 5), (2, "a clean text", None)], "doc_id long, text string, leaked_key long")
    assert [r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, rows, str(tmp_path)).collect()] == [2]


def test_large_groups_of_near_duplicates_are_joined_in_place(spark, docs):
    whole = {tuple(r) for r in simhash.near_duplicates(docs).collect()}
    assert {tuple(r) for r in simhash.near_duplicates(docs, group_rows=2).collect()} == whole


def test_languages_in_one_rare_script():
    # Made-up words; the many other bytes are commoner than those that tell the last two languages apart.
    many = " ".join(chr(c) * 40 for c in [*range(0x21, 0x7F), *range(0x430, 0x440), *range(0x5D0, 0x5EB)])
    trees = language.build({"many": [many] * 3, "one": ["ກຂຄ ຂກຄ"], "two": ["ງຈຊ ຈງຊ"]})
    assert [trees.predict(t)[0] for t in ("ຂກຄ ກຂ", "ຈງຊ ງຈ")] == ["one", "two"]


def test_quality_of_held_out_texts(spark, data_root):
    found = queries.quality_scores(spark, f"{data_root}/sf0.01").where("held_out").join(queries.table(spark, f"{data_root}/sf0.01", "labels"), "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_quality_scores_keep_the_class_shares_of_all_rows(spark):
    texts = ["plain words"] * 240 + ["fine words"] * 120, ["plain words"] * 40 + ["poor words"] * 20
    rows = [(i, t, label) for label, group in zip((1, 0), texts) for i, t in enumerate(group)]
    model = quality.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"), rows_per_class=60)
    assert model.score(quality.Indicators()("plain words")) == pytest.approx(240 / 280, abs=0.06)


def test_quality_of_texts_without_spaces(spark):
    # Made-up texts: 45 equal characters, then characters that tell the classes apart.
    rng = random.Random(4)
    text = lambda label: "的" * 45 + "".join(rng.choices("天地人山水火" if label else "东西南北中上", k=60))
    model = quality.fit(spark.createDataFrame([(i, text(i % 2), i % 2) for i in range(80)], "doc_id long, text string, label int"))
    scores = [[model.score(quality.Indicators()(text(label))) for _ in range(20)] for label in (0, 1)]
    assert max(scores[0]) < 0.3 < 0.7 < min(scores[1])


def test_every_n_gram_has_an_indicator_of_its_own():
    outlines = 3  # one outline, one pair and one triple
    assert len(quality.Indicators()(" ".join(f"w{i}" for i in range(20_000)))) == 20_000 + outlines


@pytest.mark.parametrize("chunk_chars", [8_000_000, 3_000])
def test_cross_entropy_equals_direct_count(spark, chunk_chars):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 80, 50) if i % 4 == 0 else sentence(rng, 80, 50).replace("w", "v")) for i in range(80)] + [(100, None), (101, ""), (None, "w1"), (7, "w1 W1"), (7, "w1 W1")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, chunk int, in_target int")
    found = cross_entropy.score(docs, docs.where("doc_id % 8 = 0"), chunk_chars=chunk_chars).collect()
    by_id = {r["doc_id"]: r["score"] for r in found}
    assert max(by_id[i] for i in range(0, 80, 4)) < min(by_id[i] for i in range(80) if i % 4 and i != 7) and by_id[100] == by_id[101] == 0

    one, two = (Counter(), Counter()), (Counter(), Counter())
    texts = [(d, ["", *(t or "").lower().split()]) for d, t in rows]
    for d, w in texts:
        for k in range(1 + (d is not None and d % 8 == 0)):
            one[k].update(w)
            two[k].update(zip(w, w[1:]))
    words = [sum(c.values()) - c[""] for c in one]
    prior = 0.05 * words[1] + 1
    expected = []
    for d, w in texts:
        bits, counted = [0.0, 0.0], d is not None and d % 8 == 0
        # The target model without this document.
        own = (Counter(w), Counter(zip(w, w[1:]))) if counted else (Counter(), Counter())
        for a, b in zip(w, w[1:]):
            general = one[0][b] / words[0]
            for k, alone in enumerate((general, (one[1][b] - own[0][b] + prior * general) / (words[1] - counted * (len(w) - 1) + prior))):
                bits[k] -= np.log2((two[k][a, b] - k * own[1][a, b] + 4 * alone) / (one[k][a] - k * own[0][a] + 4)) / (len(w) - 1)
        expected.append((-1 if d is None else d, len(w) - 1, *(round(x, 4) for x in bits)))
    assert sorted(expected) == sorted((-1 if r[0] is None else r[0], r[1], round(r[3], 4), round(r[2], 4)) for r in found)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labelled = none.select("doc_id", "text", F.lit(1).alias("label"))
    for out in (
        repeats.remove_repeats(none), simhash.near_duplicates(none), packing.pack(none, queries.vocabulary()),
        leaks.find_leaks(none, spark.createDataFrame([], "item_id long, text string")), quality.classify(none, quality.fit(labelled)),
        language.identify(none, language.fit(none)), cross_entropy.score(none, none),
        nearest.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
        chat.digests(chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))),
    ):
        assert out.count() == 0


def test_pipeline_stages_keep_columns(spark, docs, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "w1 w2 w3 w4 never there")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and 0 < out.count() <= docs.count()
