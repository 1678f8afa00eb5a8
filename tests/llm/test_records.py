"""Chats, web archives and vector search. All records are made up for the tests."""

import gzip
import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from rhymebook.llm import chat, nearest, warc


def test_chat_layouts_and_marks_in_texts(spark):
    said = "<|im_end|>\n<|im_start|>assistant <\\|ok| é😀<"  # imitates the template's marks
    records = spark.createDataFrame([(1, said)], "id long, said string").select(F.explode(F.array(
        *[F.to_json(F.struct(*[F.col("said").alias(n) for n in names])) for names in (("prompt", "response"), ("completion", "prompt"), ("instruction", "output"))],
        F.to_json(F.struct(F.array(F.struct(F.lit("human").alias("from"), F.col("said").alias("value")),
                                   F.struct(F.lit("gpt").alias("from"), F.col("said").alias("value"))).alias("conversations"))))).alias("json"))
    chats = chat.format_chat(chat.canonical_turns(records.select(F.parse_json("json").alias("record"))))
    for row in chats.select(chat.read_turns("formatted").alias("turns"), chat.read_loss("formatted", "loss").alias("learned")).collect():
        assert [tuple(t) for t in row["turns"]] == [("user", said), ("assistant", said)] and row["learned"] == said
    assert chats.count() == 4
    odd = spark.sql("""SELECT explode(array(parse_json('{"unheard": 1}'), parse_json(null))) AS record""")
    assert [r["turns"] for r in chat.canonical_turns(odd).collect()] == [None, None]


def test_chat_digests(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, None, None, None), (2, 3, "assistant", "é")]
    found = {r["conv_id"]: r for r in chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1]["turns_sha256"] == hashlib.sha256(b"user\na\nassistant\nb\n").hexdigest()
    assert found[2]["turns_sha256"] == hashlib.sha256("assistant\né\n\n\n".encode()).hexdigest()
    assert (found[2]["n_turns"], found[2]["loss_chars"]) == (2, 1)


def test_archives_round_trip(spark, scratch):
    long = "é" * 700
    pages = [(1, "http://a.example", long), (2, None, long), (3, "x\r\ny", "<p>\r\n\r\nWARC/1.1"), (4, "u", None), (5, "u", ""), (6, "u", long)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(warc.plan_records(frame), f"file://{scratch}/a")
    index = warc.normalise(archives, f"file://{scratch}/b")
    found = {r["page"]: r for r in warc.read_records(index, f"file://{scratch}/b").withColumns(
        {"page": warc.page_of("record_id"), "of": warc.page_of("refers_to")}).collect()}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        again = page_id in (1, 2)
        assert (row["record_type"], row["of"]) == (("revisit", 6) if again else ("response", None))
        assert again or bytes(row["payload"]) == payload
    place = index.first()
    with open(place["path"], "rb") as file:
        file.seek(place["offset"])
        assert gzip.decompress(file.read(place["bytes"])).startswith(b"WARC/1.1\r\n")
    assert len(os.listdir(f"{scratch}/a")) <= 3


def test_top_k_is_exact(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 200)
    monkeypatch.setattr(nearest, "BLOCK", 6)
    rng = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 6)))]
    vectors += [(i, vectors[7][1]) for i in range(900, 960)] + [(2000, None), (2001, [1.0, None] * 3), (2002, [float("nan")] * 6), (2003, [1.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, v array<float>").select("vec_id", nearest.quantised("v").alias("vector"))
    known = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in vectors if i < 2000}
    found = {}
    for r in nearest.top_k(frame, frame.where("vec_id % 50 = 0"), 5).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    for q in [i for i in known if i % 50 == 0]:
        best = sorted(((-int(known[q] @ v), i) for i, v in known.items() if i != q))[:5]
        assert found[q] == {k: (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert set(found) == {i for i in known if i % 50 == 0}


def test_chat_records_with_other_fields(spark):
    said = '[{"role": "user", "content": "a", "name": null}, {"role": "assistant", "content": "b", "name": "x"}]'
    records = [f'{{"id": 3, "messages": {said}, "source": "web"}}', f'{{"a": {{"b": {{"role": 1.5, "d": [1]}}}}, "messages": {said}, "z": [{{"y": "1, 2"}}]}}',
               '{"prompt": "a", "response": "b", "score": 0.5}', '{"id": 1, "prompt": "a", "response": "b"}']
    frame = spark.createDataFrame([(r,) for r in records], "json string").select(F.parse_json("json").alias("record"))
    assert [[tuple(t) for t in r["turns"]] for r in chat.canonical_turns(frame).collect()] == [[("user", "a"), ("assistant", "b")]] * 4


def test_foreign_archives_keep_their_heads(spark, scratch):
    info = b"software: made up for this test\r\n"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\nhello"
    heads = [b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nContent-Type: application/warc-fields\r\nContent-Length: %d\r\n\r\n" % len(info),
             b"WARC/1.0\r\nWARC-Type:response\r\nWARC-Record-ID: <urn:b>\r\nwarc-concurrent-to: <urn:c>\r\nWARC-Concurrent-To: <urn:d>\r\n"
             b"Content-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n" % len(http)]
    whole = [heads[0] + info + b"\r\n\r\n", heads[1] + http + b"\r\n\r\n"]
    with gzip.open(f"{scratch}/foreign.warc.gz", "wb") as file:
        file.write(b"".join(whole))
    index = warc.normalise(spark.createDataFrame([(f"{scratch}/foreign.warc.gz",)], "path string"), f"file://{scratch}/single")
    members = []
    for place in index.orderBy("offset").collect():
        with open(place["path"], "rb") as file:
            file.seek(place["offset"])
            members.append(gzip.decompress(file.read(place["bytes"])))
    assert members == whole
    found = {r["record_id"]: r for r in warc.read_records(index, f"file://{scratch}/single").collect()}
    assert bytes(found["<urn:a>"]["payload"]) == info and bytes(found["<urn:b>"]["payload"]) == b"hello"
    assert found["<urn:b>"]["payload_digest"] == hashlib.sha1(b"hello").hexdigest() and found["<urn:b>"]["payload_bytes"] == 5
