"""Streaming ingestion survives a restart; all lines are made up for the test."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from linetables import lines_df
from rhymebook.streaming import ingest, rollup


def land(lines, folder):
    """Write each file's lines as one landed Parquet file stamped with its arrival time."""
    pdf = lines.toPandas()
    for name, group in pdf.groupby("source_file"):
        path = os.path.join(folder, f"{name}.parquet")
        group.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        ns = int(group["received_at"].iloc[0].value)
        os.utime(path, ns=(ns, ns))


FILES = {
    "f1": ["h", "1,端,,一,,東,平,德紅", "2,見,開,三,B,支,平,居宜", "x,端,,一,,東,平,德紅"],
    "f2": ["h", "1,透,,一,,東,平,他紅", "3,來,合,一,,戈,平,落戈", "3,來,合,一,,戈,平,落戈", "4,,,一,,東,平,德紅"],
    "f3": ["h", "2,見,開,三,B,支,平,居宜", "5,日,,二,,江,,而江"],
}
ARRIVALS = {"f1": "2026-01-01 00:00:00", "f2": "2026-01-02 00:00:00", "f3": "2026-01-03 00:00:00"}


def test_small_rhyme_stream_with_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out = os.path.join(scratch, "out")
    for wave in (["f1"], ["f2", "f3"]):
        land(lines_df(spark, {k: FILES[k] for k in wave}, ARRIVALS), landing)
        q = ingest.ingest_small_rhymes(ingest.read_landed_lines(spark, landing, 1), f"{out}/table",
                                       f"{out}/quarantine", f"{out}/checkpoint")
        q.awaitTermination()
    table = ingest.read_batches(spark, f"{out}/table", ingest.SMALL_RHYME_TABLE_SCHEMA)
    got = sorted((r["small_rhyme_id"], r["source_file"], r["line_no"]) for r in table.collect())
    assert got == [(1, "f1", 2), (2, "f1", 3), (3, "f2", 3), (5, "f3", 3)]
    q = ingest.read_batches(spark, f"{out}/quarantine", "source_file string, line_no bigint, status string")
    assert sorted((r[0], r[1], r[2]) for r in q.collect()) == [
        ("f1", 4, "invalid"), ("f2", 2, "duplicate"), ("f2", 4, "duplicate"), ("f2", 5, "invalid"),
        ("f3", 2, "duplicate")]


def test_small_rhyme_stream_stopped_between_its_two_writes(spark, scratch, monkeypatch):
    out = {x: os.path.join(scratch, x) for x in ("landing", "table", "bad", "checkpoint")}
    os.makedirs(out["landing"])
    land(lines_df(spark, FILES, ARRIVALS), out["landing"])
    write = ingest._write_batch

    def run():
        ingest.ingest_small_rhymes(ingest.read_landed_lines(spark, out["landing"], 1), out["table"], out["bad"],
                                   out["checkpoint"]).awaitTermination()

    def stop_before_second_quarantine(df, root, batch_id):
        if root == out["bad"] and batch_id == 1:
            raise OSError("stopped")
        write(df, root, batch_id)

    monkeypatch.setattr(ingest, "_write_batch", stop_before_second_quarantine)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(ingest, "_write_batch", write)
    run()
    table = ingest.read_batches(spark, out["table"], ingest.SMALL_RHYME_TABLE_SCHEMA)
    assert sorted((r["small_rhyme_id"], r["source_file"], r["line_no"]) for r in table.collect()) == [
        (1, "f1", 2), (2, "f1", 3), (3, "f2", 3), (5, "f3", 3)]
    assert ingest.read_batches(spark, out["bad"], "line string").count() == 5


def test_headword_stream_and_validation_counts(spark, scratch):
    landing_h = os.path.join(scratch, "landing_h")
    landing_r = os.path.join(scratch, "landing_r")
    os.makedirs(landing_h)
    os.makedirs(landing_r)
    headwords = {"g1": ["h", "1,東,x", "1,東,x", "9,孤,", "a,b"], "g2": ["h", "2,支,", " 3 ,戈,y,z"]}
    land(lines_df(spark, headwords, {"g1": "2026-01-01", "g2": "2026-01-02"}), landing_h)
    land(lines_df(spark, FILES, ARRIVALS), landing_r)
    out = os.path.join(scratch, "out")
    ingest.ingest_headwords(ingest.read_landed_lines(spark, landing_h, 1), f"{out}/hw", f"{out}/hwq",
                            f"{out}/hwc").awaitTermination()
    hw = ingest.read_batches(spark, f"{out}/hw", ingest.HEADWORD_TABLE_SCHEMA)
    assert sorted((r["source_file"], r["line_no"]) for r in hw.collect()) == [("g1", 2), ("g1", 3), ("g1", 4),
                                                                              ("g2", 2)]
    ingest.validation_counts(ingest.read_landed_lines(spark, landing_r, 1),
                             ingest.read_landed_lines(spark, landing_h, 1), f"{out}/counts",
                             f"{out}/countsc").awaitTermination()
    counts = ingest.current_validation_counts(spark, f"{out}/counts")
    got = {(r[0], r[1], r[2]): r[4] for r in counts.collect()}
    assert got[("small_rhymes", "f1", "unique")] == 2
    assert got[("small_rhymes", "f2", "unique")] == 3
    assert got[("small_rhymes", "f3", "unique")] == 1
    assert got[("headwords", "g1", "reference")] == 1
    assert got[("headwords", "g1", "field_count")] == 1
    assert got[("small_rhymes", "f1", "not_null")] == 1
    assert ("headwords", "g2", "reference") not in got


def test_alert_before_any_small_rhyme_and_its_end(spark, scratch):
    folders = {x: os.path.join(scratch, x) for x in ("rhymes", "entries", "table", "bad", "alerts", "c1", "c2")}
    os.makedirs(folders["rhymes"])
    os.makedirs(folders["entries"])
    land(lines_df(spark, {"h1": ["h", "1,東,方"]}), folders["entries"])
    ingest.orphan_alerts(ingest.read_landed_lines(spark, folders["entries"], 1), folders["table"], folders["alerts"],
                         folders["c1"]).awaitTermination()
    assert ingest.open_orphan_alerts(spark, folders["alerts"], folders["table"]).count() == 1
    land(lines_df(spark, {"f1": FILES["f1"]}, ARRIVALS), folders["rhymes"])
    ingest.ingest_small_rhymes(ingest.read_landed_lines(spark, folders["rhymes"], 1), folders["table"], folders["bad"],
                               folders["c2"]).awaitTermination()
    assert ingest.open_orphan_alerts(spark, folders["alerts"], folders["table"]).count() == 0


def test_few_folders_hold_all_batches():
    held = {}
    for batch in range(200):
        earlier = rollup.taken_in(batch)
        held[batch] = sorted([batch, *(b for e in earlier for b in held[e])])
        now = rollup.folders(batch + 1)
        assert sorted(b for f in now for b in held[f]) == list(range(batch + 1))  # each once
        assert len(now) <= (batch + 1).bit_length()
    assert rollup.folders(0) == []


def test_many_batches_find_earlier_ids_and_read_few_counts(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    far = [1, -70000, 2**40]  # ids of three blocks; each file brings one new id and the one of the file before
    files = {f"f{i}": ["h", *(f"{far[j % 3] + j},端,,一,,東,平,德紅" for j in (i, i - 1) if j >= 0)] for i in range(6)}
    land(lines_df(spark, files), landing)
    lines = ingest.read_landed_lines(spark, landing, 1)
    ingest.ingest_small_rhymes(lines, f"{out}/t", f"{out}/q", f"{out}/c").awaitTermination()
    table = ingest.read_batches(spark, f"{out}/t", ingest.SMALL_RHYME_TABLE_SCHEMA)
    assert sorted((r["small_rhyme_id"], r["source_file"]) for r in table.collect()) == sorted(
        (far[i % 3] + i, f"f{i}") for i in range(6))
    ids = ingest.read_batches(spark, f"{out}/t/ids", "small_rhyme_id bigint", rollup.folders(6))
    assert sorted(r[0] for r in ids.collect()) == sorted(far[i % 3] + i for i in range(6))

    ingest.validation_counts(lines, ingest.read_landed_lines(spark, landing, 1).where("false"), f"{out}/n",
                             f"{out}/nc").awaitTermination()
    counts = ingest.current_validation_counts(spark, f"{out}/n")
    got = {r["source_file"]: r["findings"] for r in counts.where("rule = 'unique'").collect()}
    assert got == {"f0": 1, "f1": 2, "f2": 2, "f3": 2, "f4": 2, "f5": 1}


def test_many_small_files_make_one_batch_of_counts(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    land(lines_df(spark, {f"f{i:02d}": ["h", f"{i // 2},端,,一,,東,平,德紅"] for i in range(20)}), landing)
    lines = ingest.read_landed_lines(spark, landing)
    ingest.validation_counts(lines, ingest.read_landed_lines(spark, landing).where("false"), f"{out}/n",
                             f"{out}/nc").awaitTermination()
    assert os.listdir(f"{out}/n") == ["batch=000000000000"]
    assert sorted((r["source_file"], r["rule"], r["findings"]) for r in ingest.current_validation_counts(
        spark, f"{out}/n").collect()) == [(f"f{i:02d}", "unique", 1) for i in range(20)]


def test_many_small_files_with_scattered_ids_make_one_batch_and_few_files(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    land(lines_df(spark, {f"f{i:02d}": ["h", f"{i << 20},端,,一,,東,平,德紅"] for i in range(20)}), landing)
    ingest.ingest_small_rhymes(ingest.read_landed_lines(spark, landing), f"{out}/t", f"{out}/q",
                               f"{out}/c").awaitTermination()
    assert ingest.read_batches(spark, f"{out}/t", "small_rhyme_id bigint").count() == 20
    assert os.listdir(f"{out}/t/ids") == ["batch=000000000000"]
    files = [n for _, _, names in os.walk(f"{out}/t/ids") for n in names if n.endswith(".parquet")]
    assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_many_small_files_make_one_batch_of_alerts(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    land(lines_df(spark, {f"h{i:02d}": ["h", f"{i},東,方", "x,東,方", "1,東"] for i in range(20)}), landing)
    ingest.orphan_alerts(ingest.read_landed_lines(spark, landing), f"{out}/t", f"{out}/a", f"{out}/c").awaitTermination()
    assert os.listdir(f"{out}/a") == ["batch=000000000000"]
    alerts = ingest.open_orphan_alerts(spark, f"{out}/a", f"{out}/t")
    assert sorted(r["small_rhyme_id"] for r in alerts.collect()) == list(range(20))
