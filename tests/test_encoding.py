"""Lines that are not valid UTF-8 are reported; the bytes are made up for the test."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from linetables import lines_df
from rhymebook.operators.checks import check_encoding


def test_invalid_utf8_lines_are_reported(spark, scratch):
    path = os.path.join(scratch, "lines.parquet")
    table = pa.table({
        "source_file": ["a", "a", "a"],
        "line_no": pa.array([1, 2, 3], pa.int64()),
        "line": pa.array(["小韻號,字頭,釋義".encode(), b"1,\xe6\x9d,x", "1,東,方".encode()], pa.binary()),
    })
    pq.write_table(table, path)
    spark.conf.set("spark.sql.parquet.binaryAsString", "true")
    try:
        lines = spark.read.parquet(path)
        found = check_encoding(lines, lines_df(spark, {"h": ["h"]})).collect()
    finally:
        spark.conf.unset("spark.sql.parquet.binaryAsString")
    assert [(r["table_name"], r["line_no"], r["rule"], r["severity"]) for r in found] == \
        [("small_rhymes", 2, "encoding", "error")]
