"""Building every release of the dictionary from its two raw files, and comparing releases.

One job builds all releases: each row of work names its release, and each
release passes or fails its own validation. A releases folder holds

* ``small_rhyme/release_id=N`` and ``headword/release_id=N``, the tables of each
  published release;
* ``complete/release_id=N``, the release's completion marker and row counts,
  written after both tables;
* the folder's own completion marker, written last.

Nothing of a refused release is stored there. In line tables, a release's files
carry its id as file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rhymebook.operators import checks
from rhymebook.plans.dataset import (HEADWORD_SCHEMA, HEADWORD_TABLE, SMALL_RHYME_SCHEMA, SMALL_RHYME_TABLE,
                                     IncompleteDatasetError, is_complete, refuse_existing, write_marker)
from rhymebook.plans.workspace import new_output_dir, reliable_checkpoint
from rhymebook.sources.files import RANGE_BYTES, split_files
from rhymebook.sources.parse import (HEADWORD_COLUMNS, SMALL_RHYME_COLUMNS, parse_headword_lines,
                                     parse_small_rhyme_lines)

PUBLISHED, REFUSED = "published", "refused"
ENCODING = "encoding"
COMPLETE = "complete"
COMPLETE_SCHEMA = "small_rhymes bigint, headwords bigint, joined_rows bigint, warnings bigint, release_id bigint"
FILES = {checks.SMALL_RHYMES: "small_rhyme_file", checks.HEADWORDS: "headword_file"}


def release_lines(raw: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every line of both files of each release: release_id, table_name, line_no and line."""
    one, other = (raw.select("release_id", F.lit(name).alias("table_name"), F.col(column).alias("content"))
                  for name, column in FILES.items())
    return split_files(one.unionByName(other), "content", range_bytes)


def _line_table(lines: DataFrame, table_name: str, line: Column | None = None) -> DataFrame:
    return lines.where(F.col("table_name") == table_name).select(
        F.col("release_id").cast("string").alias("source_file"), "line_no", F.lit(None).cast("timestamp").alias("received_at"),
        (F.col("line") if line is None else line).alias("line"))


def _parsed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed small-rhyme and headword lines with their release_id.

    A line that is not valid UTF-8 has the parse error 'encoding' and no other value.
    """
    valid = F.when(F.is_valid_utf8("line"), F.col("line"))
    release = F.col("source_file").cast("long").alias("release_id")
    error = F.when(F.col("line").isNull(), ENCODING).otherwise(F.col("parse_error")).alias("parse_error")
    rhymes = parse_small_rhyme_lines(_line_table(lines, checks.SMALL_RHYMES, valid))
    headwords = parse_headword_lines(_line_table(lines, checks.HEADWORDS, valid))
    return (rhymes.select(release, "line_no", *SMALL_RHYME_COLUMNS, error),
            headwords.withColumn("headword_id", F.col("line_no") - 1)  # one file, so entries are numbered by its lines
            .select(release, "line_no", *HEADWORD_COLUMNS, error))


def read_release_files(raw: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every data line of both files of each release as typed columns, bad lines kept with a parse error.

    ``raw`` has release_id, small_rhyme_file and headword_file, the files as bytes.
    """
    rhymes, headwords = _parsed(release_lines(raw, range_bytes))
    both = (rhymes.withColumn("table_name", F.lit(checks.SMALL_RHYMES))
            .unionByName(headwords.withColumn("table_name", F.lit(checks.HEADWORDS)), allowMissingColumns=True))
    return both.select("release_id", "table_name", "line_no", "headword_id", *SMALL_RHYME_COLUMNS, "headword", "gloss", "parse_error")


def _severities(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """(release_id, severity) of every finding, each release judged by its own lines alone."""
    def errors(df: DataFrame) -> DataFrame:
        return df.select("release_id", F.lit(checks.ERROR).alias("severity"))

    readable = lines.where(F.is_valid_utf8("line"))
    report = checks.validation_report(*(_line_table(readable, name) for name in FILES), scope=["source_file"])
    out = report.select(F.col("source_file").cast("long").alias("release_id"), "severity")
    out = out.unionByName(errors(lines.where(~F.is_valid_utf8("line"))))
    for column in FILES.values():
        out = out.unionByName(errors(raw.where(F.octet_length(column) == 0)))
    return out


def _write(table: DataFrame, schema: str, path: str) -> None:
    """Store a table with a folder for each release, in files of even size."""
    names = [c.split(" ")[0] for c in schema.split(", ")]
    (table.select("release_id", *names).hint("rebalance", "release_id").sortWithinPartitions("release_id", names[0])
     .write.mode("errorifexists").partitionBy("release_id").parquet(path))


def build_releases(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Build every release by itself: publish it under ``target`` if it has no error, or refuse it.

    Findings are those of ``validation_report`` over the release's own lines. In
    addition, a line that is not valid UTF-8 (which has no other finding) and a file without bytes are errors.
    Returns for each release: status, the data lines of both files, joined_rows
    (stored entries whose small rhyme is stored; null if refused), errors and warnings.
    """
    refuse_existing(spark, target)
    root, staged = target.rstrip("/"), new_output_dir(spark, "release-lines")
    release_lines(raw).write.parquet(staged)  # the files are cut once; all that follows reads lines
    lines = spark.read.parquet(staged)

    found = _severities(raw, lines).groupBy("release_id").agg(
        F.count_if(F.col("severity") == checks.ERROR).alias("errors"), F.count_if(F.col("severity") == checks.WARNING).alias("warnings"))
    counted = lines.where("line_no >= 2").groupBy("release_id").agg(
        *(F.count_if(F.col("table_name") == name).alias(name) for name in FILES))
    report = raw.select("release_id").join(counted, "release_id", "left").join(found, "release_id", "left").na.fill(0)
    status = F.when(F.col("errors") == 0, PUBLISHED).otherwise(REFUSED)
    report = reliable_checkpoint(report.withColumn("status", status))

    accepted = report.where(F.col("status") == PUBLISHED).select("release_id")
    rhymes, headwords = (t.join(accepted, "release_id", "left_semi") for t in _parsed(lines))
    _write(rhymes, SMALL_RHYME_SCHEMA, f"{root}/{SMALL_RHYME_TABLE}")
    _write(headwords, HEADWORD_SCHEMA, f"{root}/{HEADWORD_TABLE}")

    rhymes, headwords = _tables(spark, root)
    joined = (headwords.join(rhymes.select("release_id", "small_rhyme_id"), ["release_id", "small_rhyme_id"], "left_semi")
              .groupBy("release_id").agg(F.count(F.lit(1)).alias("joined")))
    rows = F.when(F.col("status") == PUBLISHED, F.coalesce("joined", F.lit(0))).alias("joined_rows")
    report = reliable_checkpoint(report.join(joined, "release_id", "left")
                                 .select("release_id", "status", *FILES, rows, "errors", "warnings"))
    (report.where(F.col("status") == PUBLISHED).select(*FILES, "joined_rows", "warnings", "release_id")
     .write.mode("errorifexists").partitionBy("release_id").parquet(f"{root}/{COMPLETE}"))
    write_marker(spark, root)
    return report


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    rhymes = spark.read.schema(f"{SMALL_RHYME_SCHEMA}, release_id bigint").parquet(f"{root}/{SMALL_RHYME_TABLE}")
    return rhymes, spark.read.schema(f"{HEADWORD_SCHEMA}, release_id bigint").parquet(f"{root}/{HEADWORD_TABLE}")


def published_releases(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The published releases of a folder, and their small rhymes and headwords with release_id.

    The releases come with next_release_id, the published one after, or null.
    """
    root = root.rstrip("/")
    if not is_complete(spark, root):
        raise IncompleteDatasetError(f"{root} has no completion marker: its build has not ended or has failed")
    done = spark.read.schema(COMPLETE_SCHEMA).parquet(f"{root}/{COMPLETE}")
    following = F.lead("release_id").over(Window.orderBy("release_id"))  # one row for each release
    return done.withColumn("next_release_id", following), *_tables(spark, root)


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each published release adds, removes and changes against the published release before it.

    Small rhymes are matched by id. Entries are matched by (small_rhyme_id, headword) and changed if
    their glosses, repeats counted, differ. Both are one aggregation over the rows of a release and of the one before, so
    nothing is joined row by row.
    """
    done, rhymes, headwords = published_releases(spark, root)
    steps = done.where("next_release_id IS NOT NULL").select(F.col("release_id").alias("before"), F.col("next_release_id").alias("after"))

    def both(table: DataFrame) -> DataFrame:
        """The rows that each step compares, with `new`, 1 for the later release and 0 for the earlier."""
        later = table.join(steps, F.col("release_id") == F.col("after")).withColumn("new", F.lit(1))
        return later.unionByName(table.join(steps, F.col("release_id") == F.col("before")).withColumn("new", F.lit(0))).drop("release_id")

    change = (F.when(F.col("old") == 0, "added").when(F.col("now") == 0, "removed").when(F.col("differs"), "changed"))
    count = [F.sum("new").alias("now"), F.sum(1 - F.col("new")).alias("old")]
    values = [c for c in SMALL_RHYME_COLUMNS if c != "small_rhyme_id"]
    content = F.struct(*values)
    of_rhymes = (both(rhymes).groupBy("after", "before", "small_rhyme_id")
                 .agg(*count, (~F.min(content).eqNullSafe(F.max(content))).alias("differs"))
                 .withColumn("table_name", F.lit(checks.SMALL_RHYMES)).withColumn("headword", F.lit(None).cast("string")))
    by_gloss = both(headwords).groupBy("after", "before", "small_rhyme_id", "headword", "gloss").agg(*count)
    of_headwords = (by_gloss.groupBy("after", "before", "small_rhyme_id", "headword")
                    .agg(F.bool_or(F.col("now") != F.col("old")).alias("differs"), F.sum("now").alias("now"), F.sum("old").alias("old"))
                    .withColumn("table_name", F.lit(checks.HEADWORDS)))
    return (of_rhymes.unionByName(of_headwords).withColumn("change", change).where(F.col("change").isNotNull())
            .select(F.col("after").alias("release_id"), F.col("before").alias("previous_release_id"), "table_name", "small_rhyme_id",
                    "headword", "change"))


def entry_id_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """The id that each entry of a published release has in the next one, or null.

    The n-th entry with a small rhyme and headword is the n-th one with them there, in the order of ids.
    """
    done, _, headwords = published_releases(spark, root)
    key = ["small_rhyme_id", "headword"]
    nth = F.row_number().over(Window.partitionBy("release_id", *key).orderBy("headword_id"))
    entries = headwords.select("release_id", *key, "headword_id").withColumn("nth", nth)
    following = entries.select(F.col("release_id").alias("next_release_id"), *key, "nth", F.col("headword_id").alias("next_headword_id"))
    return (entries.join(done.where("next_release_id IS NOT NULL").select("release_id", "next_release_id"), "release_id")
            .join(following, ["next_release_id", *key, "nth"], "left")
            .select("release_id", "headword_id", "next_release_id", "next_headword_id"))
