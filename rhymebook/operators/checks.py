"""Data-quality checks over parsed input lines.

Spark does not enforce primary keys, NOT NULL or CHECK constraints on Parquet
tables, so the table rules run here as explicit jobs. Each check returns a
findings DataFrame with the columns of ``FINDING_COLUMNS``: the table and line a
finding belongs to, the rule, the column, the offending text and a severity.
``error`` findings block a build, ``warning`` findings do not.

Row-level rules (field count, required id, lengths, allowed values, division
range) are evaluated together in one projection over the parsed lines and
exploded, so a full report scans each input once for them. The two rules that
compare lines with each other use aggregation and joins:

* ``unique`` counts lines per id with map-side partial aggregation and
  semi-joins the repeated ids back; a hot id costs one row per task in the
  exchange, and adaptive execution splits its join partition if skewed.
* ``reference`` anti-joins entries against the distinct small-rhyme ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rhymebook.functions import vocabulary as V
from rhymebook.sources.parse import (FIELD_COUNT, PARSED_LINES_SQL_CTES, parse_headword_lines,
                                     parse_small_rhyme_lines)

FINDING_COLUMNS = ["table_name", "source_file", "line_no", "rule", "column_name", "value", "severity"]

SMALL_RHYMES = "small_rhymes"
HEADWORDS = "headwords"
ERROR = "error"
WARNING = "warning"

NOT_NULL = "not_null"
UNIQUE = "unique"
LENGTH = "length"
ALLOWED = "allowed"
RANGE = "range"
REFERENCE = "reference"

ROW_RULES = (FIELD_COUNT, NOT_NULL, LENGTH, ALLOWED, RANGE)


def _finding(cond: Column, rule: str, column_name: str | None, value: Column, severity: str) -> Column:
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column_name).cast("string").alias("column_name"),
                                 value.cast("string").alias("value"), F.lit(severity).alias("severity")))


def small_rhyme_finding_columns(rules: Iterable[str]) -> list[Column]:
    """One struct column per row-level check of a parsed small-rhyme line; NULL where the line passes."""
    rules = set(rules)
    parsed = F.col("parse_error").isNull()
    out: list[Column] = []
    if FIELD_COUNT in rules:
        out.append(_finding(~parsed, FIELD_COUNT, None, F.col("line"), ERROR))
    if NOT_NULL in rules:
        out.append(_finding(parsed & F.col("small_rhyme_id").isNull(), NOT_NULL, "small_rhyme_id",
                            F.col("id_text"), ERROR))
    if LENGTH in rules:
        for name in ("initial", "rhyme", "upper_speller", "lower_speller"):
            c = F.col(name)
            out.append(_finding(parsed & c.isNotNull() & (F.length(c) != 1), LENGTH, name, c, ERROR))
        tone = F.col("tone")
        out.append(_finding(parsed & tone.isNotNull() & (F.length(tone) != 1), LENGTH, "tone", tone, WARNING))
    if ALLOWED in rules:
        for name, allowed in (("openness", V.OPENNESS_VALUES), ("chongniu", V.CHONGNIU_VALUES)):
            c = F.col(name)
            out.append(_finding(parsed & c.isNotNull() & ~c.isin(list(allowed)), ALLOWED, name, c, ERROR))
    if RANGE in rules:
        d = F.col("division")
        out.append(_finding(parsed & ~d.between(1, 4), RANGE, "division", F.col("division_text"), ERROR))
    return out


def headword_finding_columns(rules: Iterable[str]) -> list[Column]:
    """One struct column per row-level check of a parsed headword line; NULL where the line passes."""
    rules = set(rules)
    parsed = F.col("parse_error").isNull()
    out: list[Column] = []
    if FIELD_COUNT in rules:
        out.append(_finding(~parsed, FIELD_COUNT, None, F.col("line"), ERROR))
    if NOT_NULL in rules:
        out.append(_finding(parsed & F.col("small_rhyme_id").isNull(), NOT_NULL, "small_rhyme_id",
                            F.col("id_text"), ERROR))
    return out


def _explode_findings(parsed: DataFrame, table_name: str, findings: list[Column]) -> DataFrame:
    if not findings:
        return _empty_findings(parsed)
    # Explode first and drop the empty slots after: a generator keeps the stage
    # code-generated, where a lambda filter on the array would not.
    return (parsed.select("source_file", "line_no", F.explode(F.array(*findings)).alias("f"))
            .where(F.col("f").isNotNull())
            .select(F.lit(table_name).alias("table_name"), "source_file", "line_no",
                    "f.rule", "f.column_name", "f.value", "f.severity"))


def _empty_findings(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [], "table_name string, source_file string, line_no bigint, rule string, column_name string, "
            "value string, severity string")


def small_rhyme_row_findings(parsed_rhymes: DataFrame, rules: Iterable[str] = ROW_RULES) -> DataFrame:
    """Row-level findings of parsed small-rhyme lines, for the given rules."""
    return _explode_findings(parsed_rhymes, SMALL_RHYMES, small_rhyme_finding_columns(rules))


def headword_row_findings(parsed_headwords: DataFrame, rules: Iterable[str] = ROW_RULES) -> DataFrame:
    """Row-level findings of parsed headword lines, for the given rules."""
    return _explode_findings(parsed_headwords, HEADWORDS, headword_finding_columns(rules))


def small_rhyme_id_counts(parsed_rhymes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """(small_rhyme_id, count): lines per non-null parsed id, partially aggregated before the shuffle.

    ``scope`` names columns that tell independent inputs apart: ids are then counted, and looked up, within each.
    """
    ids = parsed_rhymes.where(F.col("parse_error").isNull() & F.col("small_rhyme_id").isNotNull())
    return ids.groupBy(*scope, "small_rhyme_id").count()


def unique_findings(parsed_rhymes: DataFrame, id_counts: DataFrame | None = None, scope: Sequence[str] = ()) -> DataFrame:
    """Every small-rhyme line whose parsed id occurs on two or more lines, each copy reported."""
    ids = parsed_rhymes.where(F.col("parse_error").isNull() & F.col("small_rhyme_id").isNotNull())
    key = [*scope, "small_rhyme_id"]
    counts = small_rhyme_id_counts(parsed_rhymes, scope) if id_counts is None else id_counts
    repeated = counts.where(F.col("count") > 1).select(*key)
    return (ids.join(repeated, key, "left_semi")
            .select(F.lit(SMALL_RHYMES).alias("table_name"), "source_file", "line_no", F.lit(UNIQUE).alias("rule"),
                    F.lit("small_rhyme_id").alias("column_name"),
                    F.col("small_rhyme_id").cast("string").alias("value"), F.lit(ERROR).alias("severity")))


def known_small_rhyme_ids(parsed_rhymes: DataFrame) -> DataFrame:
    """Distinct non-null ids of parsed small-rhyme lines."""
    return (parsed_rhymes.where(F.col("parse_error").isNull() & F.col("small_rhyme_id").isNotNull())
            .select("small_rhyme_id").distinct())


def reference_findings(parsed_headwords: DataFrame, parsed_rhymes: DataFrame,
                       id_counts: DataFrame | None = None, scope: Sequence[str] = ()) -> DataFrame:
    """Headword lines whose small-rhyme id names no parsed small-rhyme line (warnings)."""
    entries = parsed_headwords.where(F.col("parse_error").isNull() & F.col("small_rhyme_id").isNotNull())
    # Filtering on the count keeps this aggregate identical to the unique rule's, so one exchange serves both.
    key = [*scope, "small_rhyme_id"]
    known = (known_small_rhyme_ids(parsed_rhymes) if id_counts is None
             else id_counts.where(F.col("count") > 0).select(*key))
    return (entries.join(known, key, "left_anti")
            .select(F.lit(HEADWORDS).alias("table_name"), "source_file", "line_no", F.lit(REFERENCE).alias("rule"),
                    F.lit("small_rhyme_id").alias("column_name"),
                    F.col("small_rhyme_id").cast("string").alias("value"), F.lit(WARNING).alias("severity")))


def validation_report(rhyme_lines: DataFrame, headword_lines: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """All findings of every rule over both inputs, one row per finding.

    With ``scope=["source_file"]``, lines are only compared with those of files of the same name.
    """
    rhymes = parse_small_rhyme_lines(rhyme_lines)
    headwords = parse_headword_lines(headword_lines)
    # One per-id count serves both cross-line rules, so its exchange is planned once and reused.
    id_counts = small_rhyme_id_counts(rhymes, scope)
    return (small_rhyme_row_findings(rhymes)
            .unionByName(unique_findings(rhymes, id_counts, scope))
            .unionByName(headword_row_findings(headwords))
            .unionByName(reference_findings(headwords, rhymes, id_counts, scope)))


def check_unique_ids(rhyme_lines: DataFrame) -> DataFrame:
    """Every small-rhyme line whose id also appears on another line."""
    return unique_findings(parse_small_rhyme_lines(rhyme_lines))


def check_required_fields(rhyme_lines: DataFrame, headword_lines: DataFrame) -> DataFrame:
    """Lines of either input whose small-rhyme id is missing or not an integer."""
    return (small_rhyme_row_findings(parse_small_rhyme_lines(rhyme_lines), [NOT_NULL])
            .unionByName(headword_row_findings(parse_headword_lines(headword_lines), [NOT_NULL])))


def check_field_lengths(rhyme_lines: DataFrame) -> DataFrame:
    """Single-character fields that are not exactly one code point (tone: warning)."""
    return small_rhyme_row_findings(parse_small_rhyme_lines(rhyme_lines), [LENGTH])


def check_allowed_values(rhyme_lines: DataFrame) -> DataFrame:
    """Openness outside 開/合 and chongniu outside A/B; NULL passes."""
    return small_rhyme_row_findings(parse_small_rhyme_lines(rhyme_lines), [ALLOWED])


def check_division_range(rhyme_lines: DataFrame) -> DataFrame:
    """Small-rhyme lines whose division is not 1 to 4, with the raw division field."""
    return small_rhyme_row_findings(parse_small_rhyme_lines(rhyme_lines), [RANGE])


def check_orphan_headwords(rhyme_lines: DataFrame, headword_lines: DataFrame) -> DataFrame:
    """Headword lines that point to no small rhyme (warnings; the entries are kept)."""
    return reference_findings(parse_headword_lines(headword_lines), parse_small_rhyme_lines(rhyme_lines))


def check_encoding(rhyme_lines: DataFrame, headword_lines: DataFrame) -> DataFrame:
    """Lines that are not valid UTF-8, reported before any other check.

    Parquet strings are raw bytes, so a line can hold an invalid sequence. The
    finding has rule 'encoding', severity 'error', and the line's bytes with
    invalid sequences replaced as value. Header lines are checked too (line 1).
    """
    def findings(lines: DataFrame, table_name: str) -> DataFrame:
        line = F.col("line")
        return (lines.where(~F.is_valid_utf8(line))
                .select(F.lit(table_name).alias("table_name"), "source_file", "line_no",
                        F.lit("encoding").alias("rule"), F.lit(None).cast("string").alias("column_name"),
                        F.make_valid_utf8(line).alias("value"), F.lit(ERROR).alias("severity")))

    return findings(rhyme_lines, SMALL_RHYMES).unionByName(findings(headword_lines, HEADWORDS))


def error_lines(report: DataFrame) -> DataFrame:
    """(table_name, source_file, line_no, rules) for every line with an error finding.

    ``rules`` holds the distinct error rules of the line in ascending order.
    """
    return (report.where(F.col("severity") == ERROR)
            .groupBy("table_name", "source_file", "line_no")
            .agg(F.sort_array(F.collect_set("rule")).alias("rules")))


# Reference SQL (DuckDB dialect) for the findings report, used to test the checks.
FINDINGS_SQL_CTES = PARSED_LINES_SQL_CTES + r""",
findings AS (
  SELECT 'small_rhymes' AS table_name, source_file, line_no, 'field_count' AS rule, NULL AS column_name,
         line AS value, 'error' AS severity FROM sr WHERE parse_error IS NOT NULL
  UNION ALL
  SELECT 'small_rhymes', source_file, line_no, 'not_null', 'small_rhyme_id', id_text, 'error'
  FROM sr WHERE parse_error IS NULL AND small_rhyme_id IS NULL
  UNION ALL
  SELECT 'small_rhymes', source_file, line_no, 'unique', 'small_rhyme_id', CAST(small_rhyme_id AS VARCHAR), 'error'
  FROM sr WHERE parse_error IS NULL AND small_rhyme_id IN (
    SELECT small_rhyme_id FROM sr WHERE parse_error IS NULL AND small_rhyme_id IS NOT NULL
    GROUP BY small_rhyme_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'small_rhymes', source_file, line_no, 'length', c.name, c.value, c.severity
  FROM sr, (VALUES ('initial', 'error'), ('rhyme', 'error'), ('upper_speller', 'error'),
                   ('lower_speller', 'error'), ('tone', 'warning')) AS cols(name, severity),
       LATERAL (SELECT cols.name AS name, cols.severity AS severity,
                  CASE cols.name WHEN 'initial' THEN initial WHEN 'rhyme' THEN rhyme
                    WHEN 'upper_speller' THEN upper_speller WHEN 'lower_speller' THEN lower_speller
                    ELSE tone END AS value) AS c
  WHERE parse_error IS NULL AND c.value IS NOT NULL AND length(c.value) <> 1
  UNION ALL
  SELECT 'small_rhymes', source_file, line_no, 'allowed', 'openness', openness, 'error'
  FROM sr WHERE parse_error IS NULL AND openness NOT IN ('開', '合')
  UNION ALL
  SELECT 'small_rhymes', source_file, line_no, 'allowed', 'chongniu', chongniu, 'error'
  FROM sr WHERE parse_error IS NULL AND chongniu NOT IN ('A', 'B')
  UNION ALL
  SELECT 'small_rhymes', source_file, line_no, 'range', 'division', division_text, 'error'
  FROM sr WHERE parse_error IS NULL AND NOT (division BETWEEN 1 AND 4)
  UNION ALL
  SELECT 'headwords', source_file, line_no, 'field_count', NULL, line, 'error' FROM hw WHERE parse_error IS NOT NULL
  UNION ALL
  SELECT 'headwords', source_file, line_no, 'not_null', 'small_rhyme_id', id_text, 'error'
  FROM hw WHERE parse_error IS NULL AND small_rhyme_id IS NULL
  UNION ALL
  SELECT 'headwords', source_file, line_no, 'reference', 'small_rhyme_id', CAST(small_rhyme_id AS VARCHAR), 'warning'
  FROM hw WHERE parse_error IS NULL AND small_rhyme_id IS NOT NULL AND small_rhyme_id NOT IN (
    SELECT small_rhyme_id FROM sr WHERE parse_error IS NULL AND small_rhyme_id IS NOT NULL))
"""

_FINDING_COLUMNS_SQL = "table_name, source_file, line_no, rule, column_name, value, severity"

VALIDATION_REPORT_SQL = f"WITH {FINDINGS_SQL_CTES} SELECT {_FINDING_COLUMNS_SQL} FROM findings"
CHECK_UNIQUE_IDS_SQL = f"WITH {FINDINGS_SQL_CTES} SELECT {_FINDING_COLUMNS_SQL} FROM findings WHERE rule = 'unique'"
CHECK_REQUIRED_FIELDS_SQL = (f"WITH {FINDINGS_SQL_CTES} SELECT {_FINDING_COLUMNS_SQL} FROM findings "
                             "WHERE rule = 'not_null'")
CHECK_FIELD_LENGTHS_SQL = f"WITH {FINDINGS_SQL_CTES} SELECT {_FINDING_COLUMNS_SQL} FROM findings WHERE rule = 'length'"
CHECK_ALLOWED_VALUES_SQL = (f"WITH {FINDINGS_SQL_CTES} SELECT {_FINDING_COLUMNS_SQL} FROM findings "
                            "WHERE rule = 'allowed'")
CHECK_DIVISION_RANGE_SQL = f"WITH {FINDINGS_SQL_CTES} SELECT {_FINDING_COLUMNS_SQL} FROM findings WHERE rule = 'range'"
CHECK_ORPHAN_HEADWORDS_SQL = (f"WITH {FINDINGS_SQL_CTES} SELECT {_FINDING_COLUMNS_SQL} FROM findings "
                              "WHERE rule = 'reference'")


# ---------------------------------------------------------------------------
# General constraint checks over any table with source_file and line_no
# columns; each returns findings in the report schema.

def _report(df: DataFrame, table_name: str, rule: str, column_name: str | None, value, severity: str) -> DataFrame:
    return df.select(F.lit(table_name).alias("table_name"), "source_file", "line_no", F.lit(rule).alias("rule"),
                     F.lit(column_name).cast("string").alias("column_name"), value.cast("string").alias("value"),
                     F.lit(severity).alias("severity"))


def check_unique(df: DataFrame, key: str, table_name: str, severity: str = ERROR) -> DataFrame:
    """Every row whose non-null ``key`` occurs on two or more rows (primary key)."""
    keyed = df.where(F.col(key).isNotNull())
    repeated = keyed.groupBy(key).count().where(F.col("count") > 1).select(key)
    return _report(keyed.join(repeated, key, "left_semi"), table_name, UNIQUE, key, F.col(key), severity)


def check_not_null(df: DataFrame, columns: list[str], table_name: str, severity: str = ERROR) -> DataFrame:
    """One finding per (row, column) where a required column is NULL."""
    out = None
    for c in columns:
        part = _report(df.where(F.col(c).isNull()), table_name, NOT_NULL, c, F.lit(None), severity)
        out = part if out is None else out.unionByName(part)
    return out


def check_length(df: DataFrame, columns: list[str], n: int, table_name: str, severity: str = ERROR) -> DataFrame:
    """One finding per (row, column) whose non-null text is not ``n`` code points long."""
    out = None
    for c in columns:
        part = _report(df.where(F.col(c).isNotNull() & (F.length(c) != n)), table_name, LENGTH, c, F.col(c), severity)
        out = part if out is None else out.unionByName(part)
    return out


def check_allowed(df: DataFrame, column: str, values: list[str], table_name: str,
                  severity: str = ERROR) -> DataFrame:
    """Rows whose non-null value is outside the allowed set (exact, case-sensitive)."""
    c = F.col(column)
    return _report(df.where(c.isNotNull() & ~c.isin(list(values))), table_name, ALLOWED, column, c, severity)


def check_range(df: DataFrame, column: str, lo: int, hi: int, table_name: str, severity: str = ERROR) -> DataFrame:
    """Rows whose value is outside lo..hi inclusive."""
    c = F.col(column)
    return _report(df.where(~c.between(lo, hi)), table_name, RANGE, column, c, severity)


def check_references(child: DataFrame, parent: DataFrame, key: str, table_name: str,
                     severity: str = WARNING) -> DataFrame:
    """Child rows whose non-null ``key`` matches no parent row (foreign key)."""
    parents = parent.where(F.col(key).isNotNull()).select(key).distinct()
    orphans = child.where(F.col(key).isNotNull()).join(parents, key, "left_anti")
    return _report(orphans, table_name, REFERENCE, key, F.col(key), severity)
