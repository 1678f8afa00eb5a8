"""Operators on documents against brute force. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rhymebook.llm import boilerplate, language, mixing, passages, pieces, quality, queries, similar

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Random texts over few words, with copies, near copies, shared passages, a long one and odd ones."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["Über", "漢字", "😀"]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=45))
    out += [f"{a} {passage}\n{b}" for a, b in zip(out[:20], out[20:40])]
    out += [out[3]] * 5 + [re.sub(r"\bw7\d\b", "other", t) for t in out[60:75]]
    out += [None, "", " \t\n", "one", "two words", "x " * 200, " ".join(rng.choices(words, k=30000)), " " + out[5] + " "]
    return list(enumerate(out))


def frame(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns).repartition(5)


def test_remove_repeats(spark, texts):
    seen, expected, cut = set(), {}, {}
    for doc_id, text in texts:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            run = tuple(words[i : i + 20])
            if run in seen:
                gone.update(range(i, i + 20))
            seen.add(run)
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
        parts = re.split(f"({WORD.pattern})", text or "")  # word i is part 2 * i + 1, with white space on both sides
        cut[doc_id] = "".join(x for i, x in enumerate(parts) if not (i // 2 in gone if i % 2 else {i // 2 - 1, i // 2} <= gone))
    docs = frame(spark, texts).withColumn("n_words", F.lit("clash"))
    found = passages.remove_repeats(docs, one_space=True).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == expected
    assert {r["doc_id"]: r["kept_text"] for r in passages.remove_repeats(docs).collect()} == cut
    assert passages.remove_repeats(frame(spark, [])).count() == 0
    assert [r["n_removed"] for r in passages.remove_repeats(frame(spark, [(None, "a " * 9)] * 2)).collect()] == [0, 0]


def test_passages_are_shuffled_once(spark, texts):
    docs = frame(spark, texts).withColumn("version", F.hash("text"))
    for found in (passages.remove_repeats(docs), passages._places(docs)):
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(anchor") == 1


def test_common_phrases_open_no_stretches(spark):
    rng = random.Random(9)
    phrase, *others = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n)) for n in (12, *[40] * 60))
    docs = frame(spark, [(i, f"{a} {phrase} {b}") for i, (a, b) in enumerate(zip(others[:30], others[30:]))]).withColumn("version", F.hash("text"))
    assert passages._places(docs).count() == 0


def test_cut_passages_leave_white_space(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(1, passage, 0), (2, f"def f():\n\treturn  1\n\n{passage}\n\n    last  line\n", 0), (3, "a\n b", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    left = "def f():\n\treturn  1\n\n\n\n    last  line\n"
    assert found == {1: (passage, 0), 2: (left, len(left)), 3: ("a\n b", 4)}


def test_stages_keep_odd_rows_apart(spark):
    rng = random.Random(8)
    a, b, c, d, e, passage = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(6))
    texts = [(1, a), (None, b), (None, b), (None, c), (7, d), (7, d), (7, e), (2**63 - 1, a), (None, f"{passage}\n{a[::-1]}"), (None, f"{passage}\n{b[::-1]}")]
    rows = [(i, t, "xx", "web", len(t), "v", "s", 5, 0.25, "r") for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, version string, spans string, copies int, score double, row string")
    assert sorted(corpus_pipeline.keep_known_languages(spark, docs, "").collect(), key=str) == sorted(docs.collect(), key=str)
    one = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    kept = [rows[i] for i in (0, 1, 3, 4, 6, 8, 9)]
    assert one.columns == docs.columns and sorted(map(tuple, one.collect()), key=str) == sorted(kept, key=str)
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(kept, docs.schema), "")
    assert cut.columns == docs.columns and sum(passage in r["text"] for r in cut.collect()) == 1 and cut.count() == len(kept)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)


@pytest.mark.parametrize(("words_each", "percent"), [(3, 90), (5, 80)])
def test_similar_groups(spark, texts, words_each, percent):
    sets = {}
    for doc_id, text in texts:
        words = WORD.findall((text or "").lower() if (text or "").isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + words_each]) for i in range(len(words) - words_each + 1)}
        sets[doc_id] = runs or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = similar.similar_groups(frame(spark, texts), words_each, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(found) == len(texts)


def test_shingles_are_shuffled_once(spark):
    rows = [(i, i, 10, [10 * i, 10 * i + 1, 7], [0] * similar.BITMAP_LONGS) for i in range(1, 40)]
    sets = spark.createDataFrame(rows, "row long, set_id long, shingles long, rarest array<long>, bitmap array<long>")
    members = similar._members(sets, 80)
    assert members._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(shingle") == 1
    assert {(r["set_id"], r["shingle"]) for r in members.collect()} == {(i, 7) for i in range(1, 40)}


def test_mix_is_near_its_targets(spark):
    rows = [(i, s, 1 + i % 50) for i, s in enumerate(["a"] * 3000 + ["b"] * 900 + ["c"] * 600 + [None] * 500)] + [(-1, "d", 0), (-2, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix(docs, "size", (3, 1, 2)).toPandas()
    assert len(found) == len(rows) and found["copies"].max() <= 2
    by_source = found.assign(taken=found["copies"] * found["size"].fillna(0)).groupby("source", dropna=False)
    sizes, targets, taken = by_source["source_size"].first(), by_source["target"].first(), by_source["taken"].sum()
    assert abs(targets.sum() - 1.5 * sizes.sum()) < 1e-6 * sizes.sum() and (targets <= 2 * sizes).all()
    assert (abs(taken - targets) <= 0.02 * targets + 50).all()
    again = mixing.mix(docs.repartition(7), "size", (3, 1, 2)).toPandas()
    assert found.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()
    assert mixing.take(mixing.mix(docs, "size", (3, 1, 2))).count() == found["copies"].sum()


def test_pieces_match_the_library(spark, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    library, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(3)
    more = ["".join(rng.choices("etaoinsh  \n\t▁é漢😀ß<|>0", k=rng.randint(1, 40))) for _ in range(2000)]
    rows = texts + list(enumerate([*more, " " * 300, "a" * 5000, "thing" * 900], 1000))
    found = {r["doc_id"]: r for r in pieces.encode(frame(spark, rows), model).collect()}
    for doc_id, text in rows:
        ids = library.encode(text or "")
        assert found[doc_id]["token_ids"] == ids, repr(text)[:80]
        assert found[doc_id]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_new_words_are_merged_together(monkeypatch):
    import sentencepiece

    model, alone = queries.tokenizer_model(), []
    one_by_one = pieces.PieceCodec.encode_cut
    monkeypatch.setattr(pieces.PieceCodec, "encode_cut", lambda self, cut: alone.append(cut) or one_by_one(self, cut))
    rng = random.Random(8)
    words = ["".join(rng.choices("aaabeehinnorstt'É", k=rng.randint(1, 15))) for _ in range(5000)]
    texts = [" ".join(words), "", "aaaaaaaaaaa  two \x00 \x00a a\x00\n▁b 中文 🙂 x▁▁y\n\n" + words[0], " ", "\x00", words[1] + "\x00"]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [library.encode(t) for t in texts]
    assert pieces.PieceCodec(model).encode(texts) == [(len(i), ",".join(map(str, i)), library.decode(i)) for i in ids]
    assert len(alone) < 20


def test_pipeline_leaves_no_tokens_in_workers(spark, texts):
    docs = frame(spark, texts).repartition(4)
    corpus_pipeline.encode_texts(spark, docs, "").collect()
    left = spark.sparkContext.parallelize(range(16), 16).map(lambda _: sum(len(c) + len(c.pairs) for c in pieces._codecs.values()))
    assert left.sum() == 0


def test_language(spark):
    rng = random.Random(5)
    sounds = {"aa": ["ba", "lo", "mi"], "bb": ["sch", "üng", "keit"], "cc": ["ción", "rr", "os"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[s], k=3)) for _ in range(20)), s) for i, s in enumerate(list(sounds) * 150)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", None)], "doc_id long, text string, lang string")
    model = language.train(docs, docs.where("doc_id % 5 != 0").select("doc_id", F.col("lang").alias("label")))
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    held_out = [r for r in rows if r[0] % 5 == 0]
    assert sum(found[i]["lang_pred"] == s and not found[i]["rejected"] for i, _, s in held_out) >= 0.98 * len(held_out)
    assert all(found[i]["lang_pred"] == "und" and found[i]["rejected"] for i in (900, 901))
    unknown = language.train(docs, docs.select("doc_id", F.lit(None).cast("string").alias("label")))
    assert {r["lang_pred"] for r in language.identify(docs, unknown).collect()} == {"und"}


def test_language_of_a_very_long_text_needs_little_memory():
    import tracemalloc

    import pyarrow as pa

    line = "Ein längerer Satz, 中文 и так далее. "
    names = [f"l{i}" for i in range(50)]
    scores = np.random.default_rng(3).normal(0, 1, (language.BUCKETS, len(names))).astype(np.float32)
    model = language.LanguageModel(names, scores, np.zeros(len(names)), 0.0)
    texts = pa.array([line * (20_000_000 // len(line.encode()))])
    tracemalloc.start()
    found, known = model.probabilities(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert known[0] and peak < 200e6
    assert np.allclose(found[0], model.probabilities(pa.array([line * 100]))[0], atol=1e-3)


def test_language_training_needs_little_memory(spark):
    import tracemalloc

    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)), "aabb"[i % 4 :][:1]) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    tracemalloc.start()
    language.train(docs, docs.select("doc_id", "label"), epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25e6  # 80 texts with about 11,000 different subwords each


def test_letters_of_all_scripts(spark):
    import unicodedata

    import pyarrow as pa

    points = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    counts = sum(np.diff(starts) for _, starts in language.subwords(pa.array(points)))
    assert [c for c, n in zip(points, counts) if (n > 0) != (unicodedata.category(c)[0] == "L")] == []
    scripts = {"tifinagh": "ⵜⴰⵎⴰⵣⵉⵖⵜ", "coptic": "ⲙⲛⲧⲣⲙⲛⲕⲏⲙⲉ", "glagolitic": "ⰳⰾⰰⰳⱁⰾⰻⱌⰰ"}
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices(scripts[s], k=6)) for _ in range(20)), s) for i, s in enumerate(list(scripts) * 60)]
    signs = [(1000 + i, text, None) for i, text in enumerate(["😀 🎉🎉", "。、「」", "3 × 4 ÷ 2", "“…” — €"])]
    docs = spark.createDataFrame(rows + signs, "doc_id long, text string, lang string")
    model = language.train(docs, docs.select("doc_id", F.col("lang").alias("label")))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model).collect()}
    assert found == {i: s or "und" for i, _, s in rows + signs}


def test_quality_and_lines(spark):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("the", "on", "er") for b in ("and", "ing", "ed", "ly")]
    good = ["\n".join(" ".join(rng.choices(words, k=12)) + "." for _ in range(4)) for _ in range(200)]
    bad = ["\n".join(" | ".join(rng.choices(words, k=9)) + " ###" for _ in range(4)) for _ in range(100)]
    rows = [(i, t, len(t), int(i < 200)) for i, t in enumerate(good + bad)] + [(500, None, None, None), (501, "", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, label int")
    labels = docs.where("doc_id % 4 != 0").select("doc_id", "label")
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i < 200) for i in range(0, 300, 4)) and all(0 <= s <= 1 for s in scores.values())
    judged = {r["doc_id"]: r for r in boilerplate.judge(docs, boilerplate.train(docs, labels)).collect()}
    right = [judged[i]["base_failed"] or judged[i]["kept"] == (i < 200) for i in range(0, 300, 4)]
    assert sum(right) >= 0.97 * len(right)
    assert judged[500]["n_words"] == 0 and judged[500]["base_failed"] and not judged[500]["kept"]


def test_line_decoding_finds_the_best_labels():
    import itertools

    rng = np.random.default_rng(2)
    field = boilerplate.LineField(rng.normal(size=boilerplate.LINE_FEATURES), 0.3, rng.normal(size=(2, 2)))
    x, starts = rng.normal(size=(14, boilerplate.LINE_FEATURES)), np.array([0, 6, 6, 7, 14])
    found = field.decode(x, starts)
    for a, b in zip(starts[:-1], starts[1:]):
        def worth(labels, a=a):
            total = field.first * labels[0] + sum(x[a + i] @ field.emit for i, y in enumerate(labels) if y)
            return total + sum(field.steps[p, q] for p, q in zip(labels, labels[1:]))
        if b > a:
            assert tuple(found[a:b]) == max(itertools.product((0, 1), repeat=b - a), key=worth)


def test_pipeline_runs_all_stages(spark, data_dir):
    import sentencepiece

    found = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    known = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert found and {r["doc_id"] for r in found} <= set(known)
    whole = [r for r in found if r["token_ids"] == library.encode(known[r["doc_id"]])]
    assert len(whole) > len(found) / 2  # the others lost passages that other documents have


def test_line_features_do_not_depend_on_other_texts():
    import pyarrow as pa

    texts = ["some words end", "end of it\nit is\n\nit is", "", "is that so\nend", "end"]
    together = boilerplate.read_lines(pa.array(texts)).features
    assert (together == np.concatenate([boilerplate.read_lines(pa.array([t])).features for t in texts])).all()
