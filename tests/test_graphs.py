"""Connected-component jobs against a plain union-find."""

import random

import pandas as pd

from rhymebook.operators.components import connected_components
from rhymebook.operators.homophones import approx_homophone_counts, homophone_components
from rhymebook.operators.spellers import lower_speller_classes, speller_class_initial_agreement, \
    upper_speller_classes


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    smallest = {}
    for n, c in comp.items():
        smallest[c] = min(smallest.get(c, n), n)
    return {n: smallest[c] for n, c in comp.items()}


def test_components_on_random_graphs(spark):
    rng = random.Random(3)
    for size in (1, 5, 60):
        nodes = [f"n{i:03d}" for i in range(size)]
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(size)]
        # A long chain checks convergence on a large diameter.
        edges += [(nodes[i], nodes[i + 1]) for i in range(0, size - 1, 2)]
        edges += [("n999", nodes[0])]  # an edge to a node outside the node set is ignored
        got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                                   spark.createDataFrame(edges, "src string, dst string")).collect()
        assert {r["node"]: r["component"] for r in got} == union_find(nodes, edges)


def test_components_on_a_long_chain_with_shuffled_labels(spark):
    rng = random.Random(9)
    nodes = [f"c{i:04d}" for i in range(400)]
    order = nodes[:]
    rng.shuffle(order)
    edges = list(zip(order, order[1:]))
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r["component"] for r in got} == {"c0000"} and len(got) == 400


def _tables(spark, data_dir):
    return (spark.read.parquet(f"{data_dir}/sf0.01/headword.parquet"),
            spark.read.parquet(f"{data_dir}/sf0.01/small_rhyme.parquet"))


def _expected_classes(headword, small_rhyme, role):
    sr = small_rhyme.toPandas()
    hw = headword.toPandas()
    nodes = set(sr[role].dropna())
    joined = hw.merge(sr[["small_rhyme_id", role]].dropna(), on="small_rhyme_id")
    return union_find(nodes, zip(joined["headword"], joined[role]))


def test_speller_classes_match_union_find(spark, data_dir):
    headword, small_rhyme = _tables(spark, data_dir)
    for role, job in (("upper_speller", upper_speller_classes), ("lower_speller", lower_speller_classes)):
        expected = _expected_classes(headword, small_rhyme, role)
        got = job(headword, small_rhyme).toPandas()
        assert dict(zip(got["speller"], got["class"])) == expected
        sizes = pd.Series(expected).value_counts()
        assert all(sizes[c] == s for c, s in zip(got["class"], got["class_size"]))


def test_class_agreement_counts(spark, data_dir):
    headword, small_rhyme = _tables(spark, data_dir)
    classes = _expected_classes(headword, small_rhyme, "upper_speller")
    sr = small_rhyme.toPandas().dropna(subset=["upper_speller"])
    sr["class"] = sr["upper_speller"].map(classes)
    got = speller_class_initial_agreement(headword, small_rhyme).toPandas().set_index("class")
    for cls, group in sr.groupby("class"):
        counts = group["initial"].value_counts()
        best = min(counts[counts == counts.max()].index)
        row = got.loc[cls]
        assert (row["small_rhymes"], row["initials"], row["main_initial"], row["main_count"]) == \
            (len(group), counts.size, best, counts.max())


def _memberships(headword, small_rhyme):
    hw = headword.toPandas()
    ids = set(small_rhyme.toPandas()["small_rhyme_id"])
    hw = hw[hw["small_rhyme_id"].isin(ids) & (hw["headword"] != "")]
    return hw[["small_rhyme_id", "headword"]].drop_duplicates()


def test_homophone_components_match_union_find(spark, data_dir):
    headword, small_rhyme = _tables(spark, data_dir)
    m = _memberships(headword, small_rhyme)
    edges = []
    for _, group in m.groupby("small_rhyme_id"):
        chars = sorted(group["headword"])
        edges += [(chars[0], c) for c in chars[1:]]
    expected = union_find(set(m["headword"]), edges)
    got = homophone_components(headword, small_rhyme).toPandas()
    assert dict(zip(got["headword"], got["component"])) == expected


def test_approx_homophone_counts_within_five_percent(spark, data_dir):
    headword, small_rhyme = _tables(spark, data_dir)
    m = _memberships(headword, small_rhyme)
    by_rhyme = m.groupby("small_rhyme_id")["headword"].apply(set).to_dict()
    exact = {}
    for char, group in m.groupby("headword"):
        union = set().union(*(by_rhyme[r] for r in group["small_rhyme_id"]))
        exact[char] = len(union) - 1
    got = approx_homophone_counts(headword, small_rhyme).toPandas()
    assert set(got["headword"]) == set(exact)
    for char, est in zip(got["headword"], got["homophones"]):
        if exact[char] == 0:
            assert est == 0
        else:
            assert abs(est - exact[char]) <= 0.05 * exact[char], (char, est, exact[char])
