"""Late-file report against a brute-force count; paths and arrivals are made up for the test."""

import random
from datetime import datetime, timedelta

import numpy as np

from linetables import lines_df
from rhymebook.operators.lateness import earlier_greater, late_file_report, later_smaller


def test_merge_counts_match_brute_force():
    rng = random.Random(11)
    for n in (0, 1, 2, 10, 300):
        values = np.array([rng.randrange(40) for _ in range(n)], dtype=np.int64)
        assert list(later_smaller(values)) == [sum(v < values[i] for v in values[i + 1:]) for i in range(n)]
        assert list(earlier_greater(values)) == [sum(v > values[i] for v in values[:i]) for i in range(n)]


def brute_force(received):
    out = {}
    for f, a in received.items():
        later = [b for g, b in received.items() if g > f and b < a]
        if later:
            out[f] = (len(later), min(later))
    return out


def test_late_file_report_small(spark):
    t0 = datetime(2026, 1, 1)
    received = {"b1": t0, "b2": t0 + timedelta(days=5), "b3": t0 + timedelta(days=1), "b4": t0 + timedelta(days=2)}
    files = {name: ["h", "1,東,x"] for name in received}
    got = late_file_report(lines_df(spark, files, {k: str(v) for k, v in received.items()}),
                           lines_df(spark, {"x": ["h"]})).collect()
    assert [(r["source_file"], r["overtaken_by"], r["first_overtaker_at"]) for r in got] == \
        [("b2", 2, t0 + timedelta(days=1))]


def test_late_file_report_across_many_blocks_and_chunks(spark):
    # Tiny groups force every file into a grid of blocks and chunks; arrivals repeat to test ties.
    rng = random.Random(5)
    t0 = datetime(2026, 1, 1)
    received = {f"f{i:03d}": t0 + timedelta(hours=rng.randrange(60)) for i in range(150)}
    files = {name: ["h"] for name in received}
    lines = lines_df(spark, files, {k: str(v) for k, v in received.items()})
    got = late_file_report(lines, lines_df(spark, {"x": ["h"]}), group_rows=7, max_groups=64).collect()
    assert {r["source_file"]: (r["overtaken_by"], r["first_overtaker_at"]) for r in got} == brute_force(received)
