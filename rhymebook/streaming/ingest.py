"""Continuous ingestion of landed files with Structured Streaming.

Landed files hold line rows (source_file, line_no, line, received_at). The
file source takes new files oldest first by modification time, so landing
processes must give each file its arrival time. A micro-batch takes files up to
a number of bytes: every micro-batch has a fixed cost of some seconds, so many
small files must not become many small micro-batches.

Every sink is idempotent per micro-batch: batch ``n`` overwrites its own
folder ``batch=n`` under each output, so a batch replayed after a crash
replaces its earlier partial output instead of adding to it. Together with
the query checkpoint (source offsets and operator state) a stop and restart
at any point gives the same final rows, none lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rhymebook.operators import checks
from rhymebook.plans.dataset import any_path, child_names, is_complete, write_marker
from rhymebook.sources.parse import SMALL_RHYME_COLUMNS, parse_headword_lines, parse_small_rhyme_lines
from rhymebook.streaming import rollup

LINES_SCHEMA = "source_file string, line_no bigint, line string, received_at timestamp"

LOADED = "loaded"
DUPLICATE = "duplicate"
INVALID = "invalid"

SMALL_RHYME_STREAM_COLUMNS = ["source_file", "line_no", *SMALL_RHYME_COLUMNS]
HEADWORD_STREAM_COLUMNS = ["source_file", "line_no", "small_rhyme_id", "headword", "gloss"]


def read_landed_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int = 256 * 1024 * 1024) -> DataFrame:
    """A stream of line rows from the Parquet files landing under ``path`` (globs allowed).

    A micro-batch takes ``max_files_per_trigger`` files if given, else files of ``max_bytes_per_trigger`` in all.
    """
    limit = (("maxBytesPerTrigger", max_bytes_per_trigger) if max_files_per_trigger is None
             else ("maxFilesPerTrigger", max_files_per_trigger))
    return (spark.readStream.schema(LINES_SCHEMA)
            .option(*limit)
            .option("maxFileAge", "36500d")  # late files are still new files
            .parquet(path))


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_folder(root, batch_id))


def _finished_batches(spark: SparkSession, root: str) -> int:
    """The number of micro-batches in a folder whose batches carry markers, up to the last one with its marker."""
    names = sorted((n for n in child_names(spark, root) if n.startswith("batch=")), reverse=True)
    return next((int(n[6:]) + 1 for n in names if is_complete(spark, f"{root.rstrip('/')}/{n}")), 0)


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _error_rules(parsed: DataFrame, row_findings) -> DataFrame:
    """Add ``errors``: the row-level error rules of each parsed line, ascending."""
    findings = F.filter(F.array(*row_findings), lambda x: x.isNotNull() & (x["severity"] == checks.ERROR))
    return parsed.withColumn("errors", F.array_sort(F.array_distinct(F.transform(findings, lambda x: x["rule"]))))


def _ids_folder(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/ids"


def _loaded_among(wanted: DataFrame, table_dir: str, batches: int) -> DataFrame:
    """Those of the ids in `wanted` that the first `batches` micro-batches have loaded.

    The loaded ids are stored in order, so that only the files and row groups between the least and the greatest wanted
    id are read.
    """
    least, greatest = wanted.agg(F.min("small_rhyme_id"), F.max("small_rhyme_id")).first()
    known = read_batches(wanted.sparkSession, _ids_folder(table_dir), "small_rhyme_id bigint", rollup.folders(batches))
    return known.where(F.col("small_rhyme_id").between(least, greatest)).join(wanted, "small_rhyme_id", "left_semi")


def _write_ids(ids: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write the ids that a micro-batch has loaded, with those of the folders that it takes in."""
    folder = _batch_folder(_ids_folder(table_dir), batch_id)
    known = read_batches(ids.sparkSession, _ids_folder(table_dir), "small_rhyme_id bigint", rollup.taken_in(batch_id))
    ids.unionByName(known).sort("small_rhyme_id").write.mode("overwrite").parquet(folder)
    write_marker(ids.sparkSession, folder)


def _route_small_rhymes(flagged: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Add status and reason to each line of a micro-batch, given the table that earlier ones loaded."""
    valid = flagged.where(F.size("errors") == 0)
    place = F.struct("received_at", "source_file", "line_no", "line")
    firsts = valid.groupBy("small_rhyme_id").agg(F.min(place).alias("first"))
    loaded = _loaded_among(firsts.select("small_rhyme_id"), table_dir, batch_id)
    new = firsts.join(loaded, "small_rhyme_id", "left_anti")
    judged = valid.join(new, "small_rhyme_id", "left").withColumn(
        "status", F.when(F.col("first") == place, F.lit(LOADED)).otherwise(F.lit(DUPLICATE))).drop("first")
    judged = judged.withColumn("reason", F.when(F.col("status") == DUPLICATE, F.lit(DUPLICATE)))
    invalid = flagged.where(F.size("errors") > 0).withColumns({"status": F.lit(INVALID), "reason": F.concat_ws(",", "errors")})
    return judged.unionByName(invalid)


def ingest_small_rhymes(lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Load each new small-rhyme id once, from its earliest valid line; set other lines aside.

    A line is valid when it has no row-level error (field count, id, lengths,
    allowed values, division range). Within a micro-batch the earliest line by
    (received_at, source_file, line_no) wins; ids that an earlier batch wrote
    to the table are not loaded again. Later valid lines of a loaded id are
    quarantined as ``duplicate``, invalid lines with their error rules. A line
    delivered twice in one batch counts once. A replayed batch looks only at
    the batches before it, never at its own unfinished output. The loaded ids
    are also kept in order under ``table_dir/ids``, so that a micro-batch
    looks up its ids without reading the table.
    """
    flagged = _error_rules(parse_small_rhyme_lines(lines), checks.small_rhyme_finding_columns(checks.ROW_RULES))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        routed = _route_small_rhymes(batch, table_dir, batch_id).persist()
        loaded = routed.where(F.col("status") == LOADED)
        try:
            _write_batch(loaded.select(*SMALL_RHYME_STREAM_COLUMNS, "received_at")
                         .dropDuplicates(["small_rhyme_id"]), table_dir, batch_id)
            _write_batch(routed.where(F.col("status") != LOADED)
                         .select("source_file", "line_no", "line", "received_at", "status", "reason"),
                         quarantine_dir, batch_id)
            _write_ids(loaded.select("small_rhyme_id").distinct(), table_dir, batch_id)
        finally:
            routed.unpersist()
            batch.unpersist()

    return _start(flagged, sink, checkpoint, available_now)


def ingest_headwords(lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append every parsable headword line with an id to the entry table; quarantine the rest.

    Repeated lines stay separate rows and orphans are kept; a line set aside
    carries its reason ('field_count' or 'not_null').
    """
    parsed = parse_headword_lines(lines)
    reason = (F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
              .when(F.col("small_rhyme_id").isNull(), F.lit(checks.NOT_NULL)))
    routed = parsed.withColumn("reason", reason)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(batch.where(F.col("reason").isNull()).select(*HEADWORD_STREAM_COLUMNS, "received_at"),
                         table_dir, batch_id)
            _write_batch(batch.where(F.col("reason").isNotNull())
                         .select("source_file", "line_no", "line", "received_at", "reason"),
                         quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    return _start(routed, sink, checkpoint, available_now)


def read_batches(spark: SparkSession, root: str, schema: str, batches: list[int] | None = None) -> DataFrame:
    """All rows written by a streaming sink, across its batch folders; none before the first batch.

    With `batches`, the rows in the folders of these batches, which must exist.
    """
    if batches is None:
        paths = [f"{root.rstrip('/')}/batch=*"] if any_path(spark, f"{root.rstrip('/')}/batch=*") else []
    else:
        paths = [_batch_folder(root, b) for b in batches]
    if not paths:
        return spark.createDataFrame([], schema)
    fields = StructType.fromDDL(schema).names
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*fields)


SMALL_RHYME_TABLE_SCHEMA = ("source_file string, line_no bigint, small_rhyme_id bigint, initial string, "
                            "openness string, division int, chongniu string, rhyme string, tone string, "
                            "upper_speller string, lower_speller string, received_at timestamp")
HEADWORD_TABLE_SCHEMA = ("source_file string, line_no bigint, small_rhyme_id bigint, headword string, "
                         "gloss string, received_at timestamp")


# ---------------------------------------------------------------------------
# Running validation counts over both inputs.

_EVENT_FINDING = "finding"
_EVENT_RHYME_ID = "rhyme_id"
_EVENT_HEADWORD_ID = "headword_id"


def _validation_events(rhyme_lines: DataFrame, headword_lines: DataFrame) -> DataFrame:
    """Per-line events: row-level findings, and each parsed id with the file it came from.

    All events of a line come from one pass over it.
    """
    def event(kind: str, rule, severity, small_rhyme_id):
        return F.struct(F.lit(kind).alias("kind"), rule.cast("string").alias("rule"),
                        severity.cast("string").alias("severity"), small_rhyme_id.cast("bigint").alias("small_rhyme_id"))

    def events(parsed: DataFrame, table_name: str, findings: list, id_kind: str) -> DataFrame:
        none, own = F.lit(None), F.col("small_rhyme_id")
        found = [F.when(f.isNotNull(), event(_EVENT_FINDING, f["rule"], f["severity"], none)) for f in findings]
        ids = F.when(F.col("parse_error").isNull() & own.isNotNull(), event(id_kind, none, none, own))
        return (parsed.select("source_file", F.explode(F.array(*found, ids)).alias("event"))
                .where(F.col("event").isNotNull())
                .select("event.kind", F.lit(table_name).alias("table_name"), "source_file", "event.rule",
                        "event.severity", "event.small_rhyme_id"))

    return events(parse_small_rhyme_lines(rhyme_lines), checks.SMALL_RHYMES,
                  checks.small_rhyme_finding_columns(checks.ROW_RULES), _EVENT_RHYME_ID).unionByName(
        events(parse_headword_lines(headword_lines), checks.HEADWORDS,
               checks.headword_finding_columns(checks.ROW_RULES), _EVENT_HEADWORD_ID))


def _sum_events(counts: DataFrame) -> DataFrame:
    return counts.groupBy("kind", "table_name", "source_file", "rule", "severity", "small_rhyme_id").agg(
        F.sum("n").alias("n"))


def counts_from_state(state: DataFrame) -> DataFrame:
    """Findings per (table_name, source_file, rule, severity) from the aggregated event counts.

    Row-level findings are counted directly. 'unique' counts, per file, the
    small-rhyme lines whose id is on two or more lines anywhere; 'reference'
    counts, per file, the headword lines whose id is on no small-rhyme line.
    """
    rows = (state.where(F.col("kind") == _EVENT_FINDING)
            .select("table_name", "source_file", "rule", "severity", F.col("n").alias("findings")))
    rhyme_ids = state.where(F.col("kind") == _EVENT_RHYME_ID)
    totals = rhyme_ids.groupBy("small_rhyme_id").agg(F.sum("n").alias("total"))
    unique = (rhyme_ids.join(totals.where(F.col("total") >= 2), "small_rhyme_id")
              .groupBy("table_name", "source_file").agg(F.sum("n").alias("findings"))
              .select("table_name", "source_file", F.lit(checks.UNIQUE).alias("rule"),
                      F.lit(checks.ERROR).alias("severity"), "findings"))
    reference = (state.where(F.col("kind") == _EVENT_HEADWORD_ID).join(totals, "small_rhyme_id", "left_anti")
                 .groupBy("table_name", "source_file").agg(F.sum("n").alias("findings"))
                 .select("table_name", "source_file", F.lit(checks.REFERENCE).alias("rule"),
                         F.lit(checks.WARNING).alias("severity"), "findings"))
    return (rows.unionByName(unique).unionByName(reference)
            .groupBy("table_name", "source_file", "rule", "severity").agg(F.sum("findings").alias("findings")))


def validation_counts(rhyme_lines: DataFrame, headword_lines: DataFrame, output_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep running finding counts per (table_name, source_file, rule, severity).

    Each micro-batch counts, per file, its own row-level findings and the lines
    that carry each id, and writes these counts to ``output_dir/batch=n``,
    added to those of the earlier folders that it takes in (see
    :mod:`rhymebook.streaming.rollup`). Counts add up, so no micro-batch needs
    the counts of all earlier ones.
    :func:`current_validation_counts` adds up the few folders that hold all
    others and derives the cross-file rules ('unique', 'reference') from the
    sums, whatever the arrival order of files.
    """
    spark = rhyme_lines.sparkSession
    events = _validation_events(rhyme_lines, headword_lines).withColumn("n", F.lit(1).cast("bigint"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, output_dir, _EVENT_COUNTS_SCHEMA, rollup.taken_in(batch_id))
        _write_batch(_sum_events(batch.unionByName(earlier)), output_dir, batch_id)
        write_marker(spark, _batch_folder(output_dir, batch_id))

    return _start(events, sink, checkpoint, available_now)


_EVENT_COUNTS_SCHEMA = ("kind string, table_name string, source_file string, rule string, severity string, "
                        "small_rhyme_id bigint, n bigint")


def current_validation_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Findings per (table_name, source_file, rule, severity) after the batches written so far."""
    newest = rollup.folders(_finished_batches(spark, output_dir))
    return counts_from_state(_sum_events(read_batches(spark, output_dir, _EVENT_COUNTS_SCHEMA, newest)))


VALIDATION_COUNTS_SCHEMA = "table_name string, source_file string, rule string, severity string, findings bigint"


# ---------------------------------------------------------------------------
# Orphan alerts.

def orphan_alerts(headword_lines: DataFrame, small_rhyme_table_dir: str, alerts_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Raise an alert for each incoming entry whose small rhyme has not been loaded yet.

    Each micro-batch of parsed entries is anti-joined with those of its ids
    that the small-rhyme ingestion has loaded so far; alerts are written per batch. An alert is
    cleared when its small rhyme arrives later (see :func:`open_orphan_alerts`).
    """
    spark = headword_lines.sparkSession
    columns = ["source_file", "line_no", "small_rhyme_id", "headword", "received_at"]
    parsed = parse_headword_lines(headword_lines).select(*columns)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            entries = batch.where(F.col("small_rhyme_id").isNotNull())  # a line that cannot be parsed has no id
            loaded = _loaded_among(entries.select("small_rhyme_id").distinct(), small_rhyme_table_dir,
                                   _finished_batches(spark, _ids_folder(small_rhyme_table_dir)))
            _write_batch(entries.join(loaded, "small_rhyme_id", "left_anti").select(*columns), alerts_dir, batch_id)
        finally:
            batch.unpersist()

    return _start(parsed, sink, checkpoint, available_now)


ALERTS_SCHEMA = "source_file string, line_no bigint, small_rhyme_id bigint, headword string, received_at timestamp"


def open_orphan_alerts(spark: SparkSession, alerts_dir: str, small_rhyme_table_dir: str) -> DataFrame:
    """Alerts whose small rhyme never arrived: raised alerts minus those cleared by later loads."""
    loaded = read_batches(spark, small_rhyme_table_dir, SMALL_RHYME_TABLE_SCHEMA).select("small_rhyme_id")
    alerts = read_batches(spark, alerts_dir, ALERTS_SCHEMA)
    return alerts.join(loaded, "small_rhyme_id", "left_anti").select("source_file", "line_no", "small_rhyme_id",
                                                                    "headword")
