"""Reports over the landed line tables: repeated lines, conflicting versions, file manifests.

Incoming loads are delivered as files; each physical line is one row of
``rhyme_lines`` or ``headword_lines``. These reports are aggregations keyed by
line text, id or file, each with map-side partial aggregation, so a file or
line that holds a large share of all rows adds one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhymebook.functions.columns import strip_one_cr
from rhymebook.operators.checks import HEADWORDS, SMALL_RHYMES
from rhymebook.sources.parse import (HEADWORD_FIELDS, PARSED_LINES_SQL_CTES, SMALL_RHYME_FIELDS, data_lines,
                                     parse_small_rhyme_lines)


def exact_duplicate_lines(rhyme_lines: DataFrame, headword_lines: DataFrame) -> DataFrame:
    """Non-blank data lines sent more than once, within or across files, per input.

    One row per (table_name, line) with the number of copies and the earliest
    copy by (source_file, line_no).
    """
    tagged = (data_lines(rhyme_lines).withColumn("table_name", F.lit(SMALL_RHYMES))
              .unionByName(data_lines(headword_lines).withColumn("table_name", F.lit(HEADWORDS))))
    first = F.min(F.struct("source_file", "line_no"))
    return (tagged.where(F.col("line") != "").groupBy("table_name", "line")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("first"))
            .where(F.col("copies") >= 2)
            .select("table_name", "line", "copies", F.col("first.source_file").alias("first_source_file"),
                    F.col("first.line_no").alias("first_line_no")))


EXACT_DUPLICATE_LINES_SQL = """
WITH d AS (
  SELECT 'small_rhymes' AS table_name, source_file, line_no, regexp_replace(line, '\\r$', '') AS line
  FROM rhyme_lines WHERE line_no >= 2
  UNION ALL
  SELECT 'headwords', source_file, line_no, regexp_replace(line, '\\r$', '') FROM headword_lines WHERE line_no >= 2)
SELECT table_name, line, count(*) AS copies,
       min({'f': source_file, 'n': line_no}).f AS first_source_file,
       min({'f': source_file, 'n': line_no}).n AS first_line_no
FROM d WHERE line <> '' GROUP BY table_name, line HAVING count(*) >= 2
"""


def conflicting_rhyme_versions(rhyme_lines: DataFrame) -> DataFrame:
    """Small-rhyme ids given on several lines with differing text.

    Over parsed lines with an id: lines, the lines with that id, and versions,
    the distinct line texts; only ids with two or more versions.
    """
    parsed = parse_small_rhyme_lines(rhyme_lines).where(
        F.col("parse_error").isNull() & F.col("small_rhyme_id").isNotNull())
    per_text = parsed.groupBy("small_rhyme_id", "line").agg(F.count(F.lit(1)).alias("n"))
    return (per_text.groupBy("small_rhyme_id")
            .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2))


CONFLICTING_RHYME_VERSIONS_SQL = "WITH " + PARSED_LINES_SQL_CTES + """
SELECT small_rhyme_id, count(*) AS lines, count(DISTINCT line) AS versions
FROM sr WHERE parse_error IS NULL AND small_rhyme_id IS NOT NULL
GROUP BY small_rhyme_id HAVING count(DISTINCT line) >= 2
"""


def file_manifest(rhyme_lines: DataFrame, headword_lines: DataFrame) -> DataFrame:
    """One row per landed file: arrival, line counts, line endings, header and malformed lines.

    ``crlf`` is true when every line of the file ends with CR; ``header`` is line
    1 without its CR and without a leading byte-order mark; ``bad_lines`` counts
    data lines with the wrong number of fields.
    """
    def manifest(lines: DataFrame, table_name: str, fields: int) -> DataFrame:
        text = strip_one_cr(F.col("line"))
        is_data = F.col("line_no") >= 2
        bad = is_data & (F.size(F.split(text, ",", -1)) != fields)
        header = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", ""))
        return lines.groupBy("source_file").agg(
            F.min("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & (text == "")).alias("blank_lines"),
            F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
            F.max(header).alias("header"),
            F.count_if(bad).alias("bad_lines"),
        ).select(F.lit(table_name).alias("table_name"), "*")

    return (manifest(rhyme_lines, SMALL_RHYMES, SMALL_RHYME_FIELDS)
            .unionByName(manifest(headword_lines, HEADWORDS, HEADWORD_FIELDS)))


FILE_MANIFEST_SQL = """
WITH l AS (
  SELECT 'small_rhymes' AS table_name, source_file, line_no, line, received_at, 8 AS fields FROM rhyme_lines
  UNION ALL
  SELECT 'headwords', source_file, line_no, line, received_at, 3 FROM headword_lines)
SELECT table_name, source_file, min(received_at) AS received_at, count(*) AS lines,
  count(*) FILTER (WHERE line_no >= 2) AS data_lines,
  count(*) FILTER (WHERE line_no >= 2 AND regexp_replace(line, '\\r$', '') = '') AS blank_lines,
  bool_and(suffix(line, chr(13))) AS crlf,
  max(CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '') END) AS header,
  count(*) FILTER (WHERE line_no >= 2 AND len(string_split(regexp_replace(line, '\\r$', ''), ',')) <> fields)
    AS bad_lines
FROM l GROUP BY table_name, source_file
"""
