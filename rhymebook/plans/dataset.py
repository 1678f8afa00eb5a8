"""Building, publishing and merging the stored dataset.

A dataset folder holds Parquet tables ``small_rhyme`` and ``headword`` and a
completion marker written last. Readers trust a folder only when its marker
exists, so two table writes behave as one publication: a build that fails
half-way leaves a folder without a marker. Targets that already exist are
refused and left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rhymebook.operators import checks
from rhymebook.operators.views import headwords_full, small_rhymes_full
from rhymebook.plans.workspace import reliable_checkpoint
from rhymebook.sources.files import read_line_files
from rhymebook.sources.parse import (SMALL_RHYME_COLUMNS, data_lines, number_entries,
                                     parse_headword_lines, parse_small_rhyme_lines)

COMPLETE_MARKER = "_COMPLETE"
SMALL_RHYME_TABLE = "small_rhyme"
HEADWORD_TABLE = "headword"

# Stored table schemas; column order is part of the interface.
SMALL_RHYME_SCHEMA = ("small_rhyme_id bigint, initial string, openness string, division int, chongniu string, "
                      "rhyme string, tone string, upper_speller string, lower_speller string")
HEADWORD_SCHEMA = "headword_id bigint, small_rhyme_id bigint, headword string, gloss string"


class TargetExistsError(FileExistsError):
    """The output folder already exists; nothing was written."""


class IncompleteDatasetError(FileNotFoundError):
    """The folder has no completion marker."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a glob pattern."""
    fs, p = _fs_path(spark, pattern)
    return len(fs.globStatus(p) or []) > 0


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def refuse_existing(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise TargetExistsError(path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in a folder; none if it does not exist."""
    fs, p = _fs_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def write_marker(spark: SparkSession, folder: str) -> None:
    """Write the completion marker of a publication; call after every table is written."""
    fs, p = _fs_path(spark, f"{folder.rstrip('/')}/{COMPLETE_MARKER}")
    fs.create(p, False).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/{COMPLETE_MARKER}")


def write_table(df: DataFrame, schema: str, path: str) -> None:
    """Store rows under a fixed schema: columns selected and cast in schema order.

    Rows are sorted by the first (key) column within each file so that Parquet
    row-group statistics let key lookups skip most of the file.
    """
    spark = df.sparkSession
    fields = spark.createDataFrame([], schema).schema.fields
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    out.sortWithinPartitions(fields[0].name).write.mode("errorifexists").parquet(path)


def _stored_small_rhymes(parsed: DataFrame) -> DataFrame:
    return parsed.select(*SMALL_RHYME_COLUMNS)


def build_dataset(spark: SparkSession, rhyme_lines: DataFrame, headword_lines: DataFrame, target: str) -> DataFrame:
    """The whole build: parse, validate every rule, and publish only if no error is found.

    Returns the full findings report. A line that is not valid UTF-8 has that
    finding only, as its text would give misleading ones. With any error finding
    nothing is written and no view is registered. Otherwise both tables are stored under
    ``target`` (orphan entries included), the completion marker is written last
    and the four relations are registered by name.
    """
    refuse_existing(spark, target)
    line = ["table_name", "source_file", "line_no"]
    broken = reliable_checkpoint(checks.check_encoding(rhyme_lines, headword_lines))
    # All lines are validated: an entry whose small rhyme is on a broken line is no orphan.
    others = checks.validation_report(rhyme_lines, headword_lines).join(broken.select(line), line, "left_anti")
    report = reliable_checkpoint(broken.unionByName(others))
    if report.where(F.col("severity") == checks.ERROR).limit(1).count() > 0:
        return report
    root = target.rstrip("/")
    write_table(_stored_small_rhymes(parse_small_rhyme_lines(rhyme_lines)), SMALL_RHYME_SCHEMA,
                f"{root}/{SMALL_RHYME_TABLE}")
    write_table(number_entries(parse_headword_lines(headword_lines)), HEADWORD_SCHEMA, f"{root}/{HEADWORD_TABLE}")
    write_marker(spark, root)
    register_views(spark, root)
    return report


def build_dataset_from_files(spark: SparkSession, rhyme_path: str, headword_path: str, target: str) -> DataFrame:
    """The whole build from raw comma-separated files: see :func:`build_dataset`."""
    return build_dataset(spark, read_line_files(spark, rhyme_path), read_line_files(spark, headword_path), target)


def build_dataset_quarantine(spark: SparkSession, rhyme_lines: DataFrame, headword_lines: DataFrame,
                             target: str) -> DataFrame:
    """Build from the valid lines and set every line with an error aside with its reasons.

    Writes under ``target``: the two tables of good lines (entries keep the
    number they have among all lines), ``quarantine`` with one row per bad line
    (table_name, source_file, line_no, line, rules) and ``warnings``, the
    warning findings; the completion marker comes last. Returns the
    quarantine as stored.
    """
    refuse_existing(spark, target)
    root = target.rstrip("/")
    report = reliable_checkpoint(checks.validation_report(rhyme_lines, headword_lines))
    bad = checks.error_lines(report)

    def bad_of(table_name: str) -> DataFrame:
        return bad.where(F.col("table_name") == table_name).select("source_file", "line_no")

    rhymes = parse_small_rhyme_lines(rhyme_lines)
    good_rhymes = rhymes.join(bad_of(checks.SMALL_RHYMES), ["source_file", "line_no"], "left_anti")
    entries = number_entries(parse_headword_lines(headword_lines))
    good_entries = entries.join(bad_of(checks.HEADWORDS), ["source_file", "line_no"], "left_anti")

    raw = (data_lines(rhyme_lines).withColumn("table_name", F.lit(checks.SMALL_RHYMES))
           .unionByName(data_lines(headword_lines).withColumn("table_name", F.lit(checks.HEADWORDS)))
           .select("table_name", "source_file", "line_no", "line"))
    quarantine = bad.join(raw, ["table_name", "source_file", "line_no"]).select(
        "table_name", "source_file", "line_no", "line", "rules")

    write_table(_stored_small_rhymes(good_rhymes), SMALL_RHYME_SCHEMA, f"{root}/{SMALL_RHYME_TABLE}")
    write_table(good_entries, HEADWORD_SCHEMA, f"{root}/{HEADWORD_TABLE}")
    quarantine.write.mode("errorifexists").parquet(f"{root}/quarantine")
    report.where(F.col("severity") == checks.WARNING).write.mode("errorifexists").parquet(f"{root}/warnings")
    write_marker(spark, root)
    return spark.read.parquet(f"{root}/quarantine")


# Registered names: ASCII and original names of each relation.
VIEW_NAMES = {
    "small_rhymes": "small_rhyme",
    "小韻": "small_rhyme",
    "headwords": "headword",
    "字頭": "headword",
    "small_rhymes_full": "small_rhymes_full",
    "小韻全": "small_rhymes_full",
    "headwords_full": "headwords_full",
    "字頭全": "headwords_full",
}


def register_relations(spark: SparkSession, small_rhyme: DataFrame, headword: DataFrame) -> list[str]:
    """Make the two tables and the two derived views queryable in SQL by name.

    Chinese names need backticks in SQL, e.g. ``SELECT * FROM `小韻全```.
    """
    relations = {"small_rhyme": small_rhyme, "headword": headword,
                 "small_rhymes_full": small_rhymes_full(small_rhyme),
                 "headwords_full": headwords_full(headword, small_rhyme)}
    for name, relation in VIEW_NAMES.items():
        relations[relation].createOrReplaceTempView(f"`{name}`")
    return list(VIEW_NAMES)


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the stored tables under ``root`` and their views; return (name, rows) per name.

    A folder without its completion marker is refused.
    """
    root = root.rstrip("/")
    if not is_complete(spark, root):
        raise IncompleteDatasetError(f"{root} has no completion marker: its build has not ended or has failed")
    tables = (spark.read.parquet(f"{root}/{name}") for name in (SMALL_RHYME_TABLE, HEADWORD_TABLE))
    return registered_row_counts(spark, register_relations(spark, *tables))


def registered_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """The row count a SQL SELECT over each registered name returns."""
    counts = [spark.sql(f"SELECT '{n}' AS name, count(*) AS rows FROM `{n}`") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_views(spark: SparkSession, small_rhyme: DataFrame, headword: DataFrame, target: str) -> DataFrame:
    """Publish 小韻全 and 字頭全 as two new folders under ``target`` and report their row counts.

    The folders hold exactly the views' columns in order; the completion
    marker is written last. Row counts are read back from what was written.
    """
    refuse_existing(spark, target)
    root = target.rstrip("/")
    outputs = {"小韻全": small_rhymes_full(small_rhyme), "字頭全": headwords_full(headword, small_rhyme)}
    for name, view in outputs.items():
        view.write.mode("errorifexists").parquet(f"{root}/{name}")
    write_marker(spark, root)
    parts =[spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("view"), "rows") for name in outputs]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Merging successive small-rhyme loads into one current table.
#
# A table folder holds one folder per load, v1, v2 and so on, with that load's rows only, and snapshots, s5 for
# instance, with the current rows after all folders of smaller numbers. A number is never used twice, so what a failed
# write has left is never touched again; without its marker nobody reads it. One merge or compaction runs at a time.

_ARRIVAL_ORDER = ["received_at", "source_file", "line_no"]
UPSERT_COLUMNS = ["source_file", "line_no", *SMALL_RHYME_COLUMNS]
_LOAD, _SNAPSHOT = "v", "s"


def loadable_small_rhymes(rhyme_lines: DataFrame) -> DataFrame:
    """Parsed small-rhyme lines with no error finding other than 'unique'.

    The unique rule is left out because the merge resolves repeated ids.
    """
    parsed = parse_small_rhyme_lines(rhyme_lines)
    row_errors = (checks.small_rhyme_row_findings(parsed).where(F.col("severity") == checks.ERROR)
                  .select("source_file", "line_no").distinct())
    return parsed.join(row_errors, ["source_file", "line_no"], "left_anti")


def latest_per_id(rows: DataFrame) -> DataFrame:
    """For each small_rhyme_id, the row latest by (received_at, source_file, line_no).

    One aggregation with map-side partial ``max_by``, so a hot id is reduced
    before the shuffle.
    """
    cols = ["received_at", *UPSERT_COLUMNS]
    latest = rows.groupBy("small_rhyme_id").agg(
        F.max_by(F.struct(*cols), F.struct(*_ARRIVAL_ORDER)).alias("r"))
    return latest.select("r.*").select(*cols)


def _numbers(names: list[str], kinds: str) -> list[int]:
    return sorted(int(n[1:]) for n in names if n[:1] in kinds and n[1:].isdigit())


def _folder(table_dir: str, kind: str, number: int) -> str:
    return f"{table_dir.rstrip('/')}/{kind}{number:08d}"


def _publish(rows: DataFrame, table_dir: str, kind: str) -> None:
    """Write rows as the next load or snapshot of a table, its marker last."""
    spark = rows.sparkSession
    used = _numbers(child_names(spark, table_dir), _LOAD + _SNAPSHOT)
    folder = _folder(table_dir, kind, used[-1] + 1 if used else 1)
    rows.sortWithinPartitions("small_rhyme_id").write.mode("errorifexists").parquet(folder)
    write_marker(spark, folder)


def current_small_rhymes(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current row of each id, from the newest snapshot and the loads since; None before the first load.

    Rows of the snapshot that no later load mentions are passed on as they are, without a shuffle while the later ids
    are few enough for a broadcast.
    """
    names = child_names(spark, table_dir)

    def newest_first(kind: str) -> list[int]:
        return _numbers(names, kind)[::-1]

    snapshot = next((n for n in newest_first(_SNAPSHOT) if is_complete(spark, _folder(table_dir, _SNAPSHOT, n))), 0)
    since = [_folder(table_dir, _LOAD, n) for n in newest_first(_LOAD) if n > snapshot]
    since = [folder for folder in since if is_complete(spark, folder)]
    stored = spark.read.parquet(_folder(table_dir, _SNAPSHOT, snapshot)) if snapshot else None
    if not since:
        return stored
    loads = spark.read.parquet(*since)
    if stored is None:
        return latest_per_id(loads)
    ids = loads.select("small_rhyme_id").distinct()
    again = stored.join(ids, "small_rhyme_id", "left_semi")
    return latest_per_id(loads.unionByName(again)).unionByName(stored.join(ids, "small_rhyme_id", "left_anti"))


def upsert_small_rhymes(spark: SparkSession, rhyme_lines: DataFrame, table_dir: str) -> DataFrame:
    """Merge a load into the stored small-rhyme table by id and return the current rows.

    Only the load's own rows are written, one per id, whatever the size of the table. Readers see a load once its
    marker exists, so a failed merge changes nothing. Merging the same load again yields identical rows.
    """
    _publish(latest_per_id(loadable_small_rhymes(rhyme_lines)), table_dir, _LOAD)
    return current_small_rhymes(spark, table_dir)


def compact_small_rhymes(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Write the current rows as a snapshot, so that readers need no earlier load, and return them.

    Earlier folders stay, for readers that have started on them.
    """
    current = current_small_rhymes(spark, table_dir)
    if current is not None:
        _publish(current, table_dir, _SNAPSHOT)
    return current_small_rhymes(spark, table_dir)


REGISTER_VIEWS_SQL = """
SELECT 'small_rhymes' AS name, count(*) AS rows FROM small_rhyme
UNION ALL SELECT '小韻', count(*) FROM small_rhyme
UNION ALL SELECT 'headwords', count(*) FROM headword
UNION ALL SELECT '字頭', count(*) FROM headword
UNION ALL SELECT 'small_rhymes_full', count(*) FROM small_rhyme
UNION ALL SELECT '小韻全', count(*) FROM small_rhyme
UNION ALL SELECT 'headwords_full', count(*) FROM headword h JOIN small_rhyme s ON h.small_rhyme_id = s.small_rhyme_id
UNION ALL SELECT '字頭全', count(*) FROM headword h JOIN small_rhyme s ON h.small_rhyme_id = s.small_rhyme_id
"""

EXPORT_VIEWS_SQL = """
SELECT '小韻全' AS view, count(*) AS rows FROM small_rhyme
UNION ALL SELECT '字頭全', count(*) FROM headword h JOIN small_rhyme s ON h.small_rhyme_id = s.small_rhyme_id
"""

BUILD_DATASET_QUARANTINE_SQL = "WITH " + checks.FINDINGS_SQL_CTES + """,
bad AS (
  SELECT table_name, source_file, line_no, list_sort(list(DISTINCT rule)) AS rules
  FROM findings WHERE severity = 'error' GROUP BY table_name, source_file, line_no),
raw AS (
  SELECT 'small_rhymes' AS table_name, source_file, line_no, line FROM sr
  UNION ALL SELECT 'headwords', source_file, line_no, line FROM hw)
SELECT b.table_name, b.source_file, b.line_no, r.line, b.rules
FROM bad b JOIN raw r ON b.table_name = r.table_name AND b.source_file = r.source_file AND b.line_no = r.line_no
"""

# Valid small-rhyme lines: no error finding other than 'unique'.
LOADABLE_SMALL_RHYMES_SQL_CTES = checks.FINDINGS_SQL_CTES + """,
row_errors AS (
  SELECT DISTINCT source_file, line_no FROM findings
  WHERE table_name = 'small_rhymes' AND severity = 'error' AND rule <> 'unique'),
loadable AS (SELECT sr.* FROM sr ANTI JOIN row_errors USING (source_file, line_no))
"""

UPSERT_SMALL_RHYMES_SQL = "WITH " + LOADABLE_SMALL_RHYMES_SQL_CTES + """
SELECT source_file, line_no, small_rhyme_id, initial, openness, division, chongniu, rhyme, tone, upper_speller,
       lower_speller
FROM (SELECT *, row_number() OVER (PARTITION BY small_rhyme_id
                                   ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM loadable)
WHERE rn = 1
"""
