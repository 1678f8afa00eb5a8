"""Rhyming lines and tone patterns against plain Python. The texts are made up for the tests."""

import random
import re
from collections import defaultdict

from rhymebook.operators import verse

CUT = re.compile("[，。、；\"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def tables(spark):
    rng = random.Random(3)
    characters = "東紅江陽𠮷天地玄黃宇宙洪荒平仄中？"
    rhymes = [(i, rng.choice("東江陽"), rng.choice(["平", "上", "去", "入", "", "平聲"])) for i in range(1, 25)]
    entries = []
    for i in range(400):
        gloss = "".join(rng.choice(characters + "，。、；\" \u2003\u3000\x85x" * (i % 3 > 0)) for _ in range(rng.randint(0, 40)))
        entries.append((i, rng.randint(1, 26), rng.choice([*characters[:12], "東紅", "", "東 "]), gloss))
    entries += [(900, 1, "東", "天東天，地東地"), (901, 1, "東", "天東天，地東地"), (902, 99, "宙", None)]
    return (entries, rhymes, spark.createDataFrame(entries, "headword_id bigint, small_rhyme_id bigint, headword string, gloss string").repartition(3),
            spark.createDataFrame(rhymes, "small_rhyme_id bigint, rhyme string, tone string"))


def test_verse(spark):
    entries, rhymes, headword, small_rhyme = tables(spark)
    known, readings = {i: (r, t) for i, r, t in rhymes}, defaultdict(set)
    for _, rhyme_id, character, _ in entries:
        if rhyme_id in known:
            readings[character].add(known[rhyme_id])
    tones = {c: {t for _, t in r if t and t in "平上去入"} for c, r in readings.items()}

    def mark(character):
        found = tones.get(character, set())
        return "？" if not found else "平" if found == {"平"} else "中" if "平" in found else "仄"

    pairs, scanned = set(), {}
    for i, _, _, gloss in entries:
        lines = [x for x in CUT.split(gloss or "") if x]
        patterns = ["".join(map(mark, x)) for x in lines]
        for n, line in enumerate(lines, 1):
            opposed = None
            if n < len(lines):
                a, b = patterns[n - 1 : n + 1]
                opposed = len(a) == len(b) >= 2 and all({x, y} in ({"平", "仄"}, {"平", "中"}, {"仄", "中"}, {"中"}) for x, y in zip(a[1::2], b[1::2]))
                shared = len(readings[line[-1]] & readings[lines[n][-1]])
                if shared:
                    pairs.add((i, n, line[-1], lines[n][-1], shared))
            scanned[i, n] = (line, patterns[n - 1], opposed)
    found = [tuple(r) for r in verse.rhyming_lines(headword, small_rhyme).collect()]
    assert set(found) == pairs and len(found) == len(pairs) > 50
    rows = verse.scan_verse(headword, small_rhyme).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == scanned and len(rows) == len(scanned)
    assert {x[2] for x in scanned.values()} == {None, True, False}


def test_verse_of_empty_tables(spark):
    _, _, headword, small_rhyme = tables(spark)
    assert verse.rhyming_lines(headword.limit(0), small_rhyme).count() == verse.scan_verse(headword.limit(0), small_rhyme).count() == 0
    assert {r["pattern"].strip("？") for r in verse.scan_verse(headword, small_rhyme.limit(0)).collect()} == {""}


def test_rhyme_tables(spark):
    from rhymebook.functions.vocabulary import INITIALS
    from rhymebook.operators.entries import rhyme_tables

    rhymes = [(1, "見", "開", 1, None, "東", "平"), (2, "見", "開", 1, None, "東", "平"), (3, "幫", "開", 1, None, "東", "平"),
              (4, "見", None, 3, "A", "真", "平聲"), (5, "群", None, 3, "A", "真", "上"), (6, "以", "開", 1, None, "東", "平")]
    small_rhyme = spark.createDataFrame(rhymes, "small_rhyme_id bigint, initial string, openness string, division int, chongniu string, rhyme string, tone string")
    entries = [(9, 1, "公"), (5, 2, "工 "), (4, 2, ""), (7, 3, "琫"), (8, 4, "甄"), (3, 5, "群"), (1, 77, "無")]
    headword = spark.createDataFrame(entries, "headword_id bigint, small_rhyme_id bigint, headword string")
    found = {tuple(r)[:6]: {INITIALS[i]: c for i, c in enumerate(r["cells"]) if c is not None} for r in rhyme_tables(headword, small_rhyme).collect()}
    assert found == {("通", "東", 1, "開", None, "平"): {"見": "工 ", "幫": "琫"}, (None, "真", 3, None, "A", "平聲"): {"見": "甄"}}
    assert {len(r["cells"]) for r in rhyme_tables(headword, small_rhyme).collect()} == {38}
