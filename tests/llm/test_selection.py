"""Fill-in-the-middle examples, common lines and resampling against brute force. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from rhymebook.llm import common_lines, infill, resampling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = [f"word{i}" for i in range(60)] + ["Über", "漢字", "😀", "A1-b2", "$1\\2"]
    shared = ["  " + " ".join(rng.choices(words, k=9)) + "\t" for _ in range(12)]
    out = []
    for _ in range(150):
        lines = [rng.choice(shared) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(rng.randint(1, 9))]
        out.append("\n".join(x.upper() if rng.random() < 0.1 else x for x in lines))
    out += [None, "", " ", "\n\n", "one", "a <S> b", "<P", " \t x \n", out[0], out[0], " ".join(rng.choices(words, k=40_000)), (shared[0] + "\n") * 3000]
    return list(enumerate(out))


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


def test_infill(spark, texts):
    docs = frame(spark, texts).withColumn("form", F.lit("clash"))
    made = infill.make_infill(docs).withColumn("parts", infill.read_parts("output", "form"))
    found = {r["doc_id"]: r for r in made.withColumn("again", infill.restored("output", "parts")).collect()}
    forms = Counter()
    for doc_id, text in texts:
        text, row = text or "", found[doc_id]
        units = UNIT.findall(text)
        h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (row["n_units"], row["form"], row["output"], row["again"]) == (len(units), form, output, text)
        assert row["parts"] == (None if form == "plain" else (prefix, middle, suffix))
        forms[form] += 1
    assert min(forms.values()) > 5
    other = infill.make_infill(frame(spark, [(None, "a b c"), (1, "a $ b")]), percent=100, marks=infill.Marks("$1", "\\", "[m]"))
    assert {r["output"].count("[m]") for r in other.collect()} == {1}
    assert infill.make_infill(frame(spark, [])).count() == 0


def test_perfect_hash_has_a_place_for_each_key():
    random_keys = np.random.default_rng(1).integers(0, 2**64, (5000, 2), np.uint64)
    random_keys[1:40, 0] = random_keys[0, 0]  # keys may share one half
    high, low = random_keys[:4000].T.copy()
    documents, last = np.arange(4000), np.arange(4000) * 7
    shard = common_lines.Shard(common_lines.Shard.build(high, low, documents, last))
    places = shard.places(high, low)
    assert sorted(places) == list(range(4000)) and (shard.documents[places] == documents).all() and (shard.last[places] == last).all()
    strange_high, strange_low = random_keys[4000:].T.copy()
    assert not shard.common_elsewhere(strange_high, strange_low, np.full(1000, -1), 0).any()


@pytest.mark.parametrize("shard_lines", [1 << 16, 2])
def test_common_lines(spark, texts, shard_lines, monkeypatch):
    monkeypatch.setattr(common_lines, "SHARD_LINES", shard_lines)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = {}
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    found = {r["doc_id"]: r for r in common_lines.drop_common_lines(frame(spark, texts).withColumn("gone", F.lit(1))).collect()}
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc_id]
        assert (found[doc_id]["n_lines"], found[doc_id]["n_dropped"], found[doc_id]["kept_text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert sum(r["n_dropped"] for r in found.values()) > 100


def test_common_lines_of_odd_tables(spark):
    assert common_lines.drop_common_lines(frame(spark, [])).count() == 0
    line = "x" * 40
    rows = [(None, line), (None, line), (1, line), (1, line), (2, line), (3, line), (4, f"{line}\n{line}")]
    found = sorted(common_lines.drop_common_lines(frame(spark, rows)).select(F.coalesce("doc_id", F.lit(0)), "n_dropped").collect())
    assert [tuple(r) for r in found] == [(0, 0), (0, 0), (1, 1), (1, 1), (2, 1), (3, 1), (4, 0)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(spark, texts, longest):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [crc32(" ".join(words[i : i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    targets = [(0, "word1 word2 word3\nword4 Word1 漢字"), (1, None)]
    docs = frame(spark, texts)
    counts = [resampling.count_features(x, longest, 500) for x in (docs, frame(spark, targets))]
    expected = [Counter(f for _, t in rows for f in features(t)) for rows in (texts, targets)]
    assert [[c[b] for b in range(500)] for c in expected] == [c.tolist() for c in counts]
    s, t = (sum(c.values()) + 500 for c in expected)
    gains = [math.floor(1000 * math.log((expected[1][b] + 1) * s / ((expected[0][b] + 1) * t))) for b in range(500)]
    found = {r["doc_id"]: r for r in resampling.draw(resampling.weigh(docs, resampling.bucket_gains(*counts), longest), percent=10).collect()}
    scores = {}
    for doc_id, text in texts:
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        own = features(text)
        weight = sum(gains[f] for f in own)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (found[doc_id]["n_features"], found[doc_id]["weight"], found[doc_id]["score"]) == (len(own), weight, score)
        if len(WORD.findall(text or "")) >= 20:
            scores[doc_id] = score
    drawn = sorted(scores, key=lambda i: (-scores[i], i))[: len(scores) // 10]
    assert {i: r["rank"] for i, r in found.items() if r["rank"]} == {i: k for k, i in enumerate(drawn, 1)}


def test_resampling_of_odd_tables(spark):
    none = np.zeros(500, np.int64)
    assert resampling.draw(resampling.weigh(frame(spark, []), none)).count() == 0
    same = [(None, "a " * 20)] * 10 + [(3, "a " * 20)] * 10
    found = resampling.draw(resampling.weigh(frame(spark, same), none), percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 11))
