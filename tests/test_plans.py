"""Physical plans have the shape the jobs are designed for."""

from rhymebook.operators import checks
from rhymebook.operators.entries import dictionary_order
from rhymebook.operators.views import headwords_full, small_rhymes_full


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    return {name: spark.read.parquet(f"{root}/{name}.parquet")
            for name in ("small_rhyme", "headword", "rhyme_lines", "headword_lines")}


def test_small_rhyme_view_is_one_stage_without_python(spark, data_dir):
    text = plan(small_rhymes_full(tables(spark, data_dir)["small_rhyme"]))
    assert "Exchange" not in text
    assert "EvalPython" not in text
    assert "WholeStageCodegen" in text or "*(" in text


def test_views_and_checks_stay_in_the_jvm(spark, data_dir):
    t = tables(spark, data_dir)
    for df in (headwords_full(t["headword"], t["small_rhyme"]),
               checks.validation_report(t["rhyme_lines"], t["headword_lines"])):
        text = plan(df)
        assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_pruned_scan_for_a_narrow_projection(spark, data_dir):
    t = tables(spark, data_dir)
    text = plan(headwords_full(t["headword"], t["small_rhyme"]).select("字頭", "攝"))
    assert "ReadSchema" in text
    assert "gloss" not in text and "upper_speller" not in text


def test_global_numbering_is_range_partitioned(spark, data_dir):
    t = tables(spark, data_dir)
    # The numbered rows keep one partition per key range instead of collapsing into one task.
    assert dictionary_order(t["headword"], t["small_rhyme"]).rdd.getNumPartitions() > 1
