"""Analyses without reference SQL, against brute-force pandas versions."""

from rhymebook.operators.entries import approx_top_characters, find_exceptions
from rhymebook.operators.views import small_rhymes_full


def test_find_exceptions_matches_brute_force(spark, data_dir):
    sr = spark.read.parquet(f"{data_dir}/sf0.01/small_rhyme.parquet")
    full = small_rhymes_full(sr).toPandas()
    keys = full[["韻", "等"]].fillna("<null>")
    pair = keys.groupby(["韻", "等"])["韻"].transform("size")
    context = keys.groupby("韻")["韻"].transform("size")
    expected = set(full.loc[pair * 20 <= context, "小韻號"])
    got = find_exceptions(sr).toPandas()
    assert set(got["小韻號"]) == expected
    assert (got["pair_rows"] * 20 <= got["context_rows"]).all()


def test_approx_top_characters_bounds(spark, data_dir):
    hw = spark.read.parquet(f"{data_dir}/sf0.01/headword.parquet")
    pdf = hw.toPandas()
    n = len(pdf)
    exact = pdf[pdf["headword"] != ""]["headword"].value_counts()
    k = 100
    kth = exact.sort_values(ascending=False).iloc[k - 1]
    got = approx_top_characters(hw, k).toPandas()
    assert len(got) <= k
    for char, est in zip(got["headword"], got["entries"]):
        assert abs(est - exact[char]) <= 0.001 * n
    must = set(exact[exact > kth + 0.002 * n].index)
    assert must <= set(got["headword"])
