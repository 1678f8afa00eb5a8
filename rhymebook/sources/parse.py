"""Parsing landed lines into typed small-rhyme and headword rows.

Input files are not real CSV: each line is split on every ASCII comma, with
no quoting and no trimming; quotes and full-width commas are ordinary
characters. Line 1 of every file is a header and is skipped; one trailing CR
(CRLF files) is removed. A line with the wrong number of fields is kept with
``parse_error = 'field_count'`` and NULL typed columns, so that validation can
report it instead of failing the whole load.

Everything is a single projection over the line table: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rhymebook.functions.columns import (division_number, empty_to_null, parse_id, split_fanqie,
                                         strip_one_cr)
from rhymebook.operators.ordering import running_totals

SMALL_RHYME_FIELDS = 8
HEADWORD_FIELDS = 3

# Typed columns of a small rhyme, as the stored table holds them.
SMALL_RHYME_COLUMNS = ["small_rhyme_id", "initial", "openness", "division", "chongniu", "rhyme", "tone",
                       "upper_speller", "lower_speller"]
HEADWORD_COLUMNS = ["headword_id", "small_rhyme_id", "headword", "gloss"]

FIELD_COUNT = "field_count"


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line 2 onwards) with one trailing CR removed."""
    return (lines.where(F.col("line_no") >= 2)
            .select("source_file", "line_no", "received_at", strip_one_cr(F.col("line")).alias("line")))


def parse_small_rhyme_lines(lines: DataFrame) -> DataFrame:
    """Working form of parsed small-rhyme lines.

    Columns: source_file, line_no, received_at, line, the typed small-rhyme
    columns, parse_error, and the raw id and division fields (``id_text``,
    ``division_text``) that validation reports.
    """
    fields = F.split(F.col("line"), ",", -1)
    ok = F.size(fields) == SMALL_RHYME_FIELDS

    def field(i: int):
        return F.when(ok, F.get(fields, i))

    upper, lower = split_fanqie(field(7))
    return data_lines(lines).select(
        "source_file", "line_no", "received_at", "line",
        parse_id(field(0)).alias("small_rhyme_id"),
        field(1).alias("initial"),
        empty_to_null(field(2)).alias("openness"),
        division_number(field(3)).alias("division"),
        empty_to_null(field(4)).alias("chongniu"),
        field(5).alias("rhyme"),
        field(6).alias("tone"),
        upper.alias("upper_speller"),
        lower.alias("lower_speller"),
        F.when(~ok, F.lit(FIELD_COUNT)).alias("parse_error"),
        field(0).alias("id_text"),
        field(3).alias("division_text"),
    )


def read_small_rhymes(lines: DataFrame) -> DataFrame:
    """Every small-rhyme data line as typed columns, bad lines kept with a parse error."""
    return parse_small_rhyme_lines(lines).select("source_file", "line_no", *SMALL_RHYME_COLUMNS, "parse_error")


def parse_headword_lines(lines: DataFrame) -> DataFrame:
    """Working form of parsed headword lines (no entry number).

    Columns: source_file, line_no, received_at, line, small_rhyme_id,
    headword, gloss, parse_error, id_text.
    """
    fields = F.split(F.col("line"), ",", -1)
    ok = F.size(fields) == HEADWORD_FIELDS

    def field(i: int):
        return F.when(ok, F.get(fields, i))

    return data_lines(lines).select(
        "source_file", "line_no", "received_at", "line",
        parse_id(field(0)).alias("small_rhyme_id"),
        field(1).alias("headword"),
        field(2).alias("gloss"),
        F.when(~ok, F.lit(FIELD_COUNT)).alias("parse_error"),
        field(0).alias("id_text"),
    )


def number_entries(df: DataFrame) -> DataFrame:
    """Add headword_id: the gapless 1-based rank of each line by (source_file, line_no).

    Blank and malformed lines are numbered like any other, so the numbers do
    not depend on parsing, nor on how the input is split or partitioned.

    Lines are not sorted. They are counted in blocks of one file, with a bitmap of the line numbers met; a line's rank is
    the running total of all blocks before its own, plus its place in the block. Where a block's line numbers neither
    repeat nor leave gaps, the place follows from the number; only the lines of other blocks are ranked one by one.
    """
    block = ["source_file", "_block"]
    lines = df.withColumn("_block", F.bitmap_bucket_number("line_no"))
    blocks = lines.groupBy(*block).agg(
        F.count(F.lit(1)).alias("_lines"), F.min("line_no").alias("_first"), F.max("line_no").alias("_last"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no"))).alias("_different"))
    blocks = running_totals(blocks, block, "_lines", "_before")
    dense = (F.col("_different") == F.col("_lines")) & (F.col("_last") - F.col("_first") + 1 == F.col("_lines"))
    placed = lines.join(blocks.select(*block, "_first", "_before", dense.alias("_dense")), block)
    by_number = placed.where("_dense").withColumn("headword_id", F.col("_before") + F.col("line_no") - F.col("_first") + 1)
    rank = F.row_number().over(Window.partitionBy(*block).orderBy("line_no"))
    by_rank = placed.where("NOT _dense").withColumn("headword_id", F.col("_before") + rank)
    return by_number.unionByName(by_rank).drop("_block", "_first", "_before", "_dense")


def number_headword_lines(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, headword_id) for every headword data line."""
    keys = lines.where(F.col("line_no") >= 2).select("source_file", "line_no")
    return number_entries(keys).select("source_file", "line_no", "headword_id")


def read_headwords(lines: DataFrame) -> DataFrame:
    """Every headword data line as entry id, small-rhyme id, headword and gloss."""
    parsed = number_entries(parse_headword_lines(lines))
    return parsed.select("source_file", "line_no", "headword_id", "small_rhyme_id", "headword", "gloss",
                         "parse_error")


# Reference SQL (DuckDB dialect) over tables named rhyme_lines and headword_lines,
# used to test the parsers. The CTEs give parsed small-rhyme and headword lines.
PARSED_LINES_SQL_CTES = r"""
sr_lines AS (
  SELECT source_file, line_no, received_at, regexp_replace(line, '\r$', '') AS line
  FROM rhyme_lines WHERE line_no >= 2),
sr_split AS (SELECT *, string_split(line, ',') AS f FROM sr_lines),
sr AS (
  SELECT source_file, line_no, received_at, line,
    CASE WHEN len(f) = 8 AND regexp_matches(f[1], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END
      AS small_rhyme_id,
    CASE WHEN len(f) = 8 THEN f[2] END AS initial,
    CASE WHEN len(f) = 8 THEN nullif(f[3], '') END AS openness,
    CASE WHEN len(f) = 8 THEN CAST(instr('〇一二三四', f[4]) - 1 AS INTEGER) END AS division,
    CASE WHEN len(f) = 8 THEN nullif(f[5], '') END AS chongniu,
    CASE WHEN len(f) = 8 THEN f[6] END AS rhyme,
    CASE WHEN len(f) = 8 THEN f[7] END AS tone,
    CASE WHEN len(f) = 8 AND f[8] <> '' THEN substr(f[8], 1, 1) END AS upper_speller,
    CASE WHEN len(f) = 8 AND f[8] <> '' THEN substr(f[8], 2, 1) END AS lower_speller,
    CASE WHEN len(f) <> 8 THEN 'field_count' END AS parse_error,
    CASE WHEN len(f) = 8 THEN f[1] END AS id_text,
    CASE WHEN len(f) = 8 THEN f[4] END AS division_text
  FROM sr_split),
hw_lines AS (
  SELECT source_file, line_no, received_at, regexp_replace(line, '\r$', '') AS line
  FROM headword_lines WHERE line_no >= 2),
hw_split AS (SELECT *, string_split(line, ',') AS f FROM hw_lines),
hw AS (
  SELECT source_file, line_no, received_at, line,
    row_number() OVER (ORDER BY source_file, line_no) AS headword_id,
    CASE WHEN len(f) = 3 AND regexp_matches(f[1], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END
      AS small_rhyme_id,
    CASE WHEN len(f) = 3 THEN f[2] END AS headword,
    CASE WHEN len(f) = 3 THEN f[3] END AS gloss,
    CASE WHEN len(f) <> 3 THEN 'field_count' END AS parse_error,
    CASE WHEN len(f) = 3 THEN f[1] END AS id_text
  FROM hw_split)
"""

READ_SMALL_RHYMES_SQL = "WITH " + PARSED_LINES_SQL_CTES + """
SELECT source_file, line_no, small_rhyme_id, initial, openness, division, chongniu, rhyme, tone, upper_speller,
       lower_speller, parse_error FROM sr
"""

READ_HEADWORDS_SQL = "WITH " + PARSED_LINES_SQL_CTES + """
SELECT source_file, line_no, headword_id, small_rhyme_id, headword, gloss, parse_error FROM hw
"""

NUMBER_HEADWORD_LINES_SQL = """
SELECT source_file, line_no, row_number() OVER (ORDER BY source_file, line_no) AS headword_id
FROM headword_lines WHERE line_no >= 2
"""
