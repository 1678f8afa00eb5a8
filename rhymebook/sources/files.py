"""Reading landed text files into the line-table form.

``read_line_files`` turns comma-separated files into rows of (source_file,
line_no, line, received_at), the form every parser and report in this
package takes; ``split_files`` does the same for files that a table holds as
bytes. LF, CRLF and CR end a line. ``read_line_files`` leaves the CR of a CRLF
in the line, where reports tell by it how a file was written (the parsers
remove one). ``received_at`` is the file's modification time.

Line numbers are computed without a global window: a file may be split
across many tasks, so each row is first numbered within its split (the scan
emits a split's rows contiguously and in file order), then offset by the
lines of the earlier splits of the same file. The per-split table has one row
per file split, far smaller than the lines, and only its per-file running sum
uses a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rhymebook.sources.parse import number_entries, read_headwords, read_small_rhymes


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the text files under ``path`` with its 1-based line number."""
    scan = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.explode(F.split("value", r"\r(?!\z)", -1)).alias("line"))  # a CR at the end belongs to the LF
    scan = scan.withColumn("_row", F.monotonically_increasing_id())
    splits = scan.groupBy("source_file", "split_start").agg(F.min("_row").alias("_first"),
                                                            F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = scan.join(splits, ["source_file", "split_start"])
    return numbered.select("source_file", (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
                           "line", "received_at")


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of the files under ``path`` with their gapless entry number in file order.

    Returns (source_file, line_no, line, received_at, headword_id): the rank of
    each data line when all data lines are ordered by file path, then line.
    """
    return number_entries(read_line_files(spark, path).where(F.col("line_no") >= 2))


def read_small_rhyme_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse every small-rhyme data line of the files under ``path``."""
    return read_small_rhymes(read_line_files(spark, path))


def read_headword_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse every headword data line of the files under ``path``, numbering entries in file order."""
    return read_headwords(read_line_files(spark, path))


#: Bytes of a file that one row of work covers.
RANGE_BYTES = 1 << 20
_LINE_END = r"\r\n|\r|\n"
_BYTES = "ISO-8859-1"  # one character for each byte, so that text functions can work on bytes


def split_files(files: DataFrame, content: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The lines of whole files held as bytes in the column ``content``: the other columns, line_no from 1, and line.

    The other columns identify a file. Text after the last line end is a line, too; a file without bytes has none. A
    line keeps its bytes, so it may be invalid UTF-8.

    Each file is cut into ranges of about ``range_bytes``, never between the CR and the LF of one line end, which are then
    dealt to all tasks. A line's number is the number of line ends before it: those in earlier ranges, from a table of one row
    per range, and those before it in its own. Only lines that reach over a cut are put together from their parts.
    """
    keys = [c for c in files.columns if c != content]
    place = [*keys, "range"]

    def moved(start: Column) -> Column:
        return start + F.when((start > 0) & (F.substring(F.col(content), start, F.lit(2)) == F.lit(b"\r\n")), 1).otherwise(0)

    size = F.octet_length(content)
    cut = (files.where(size > 0)
           .select("*", F.posexplode(F.sequence(F.lit(0), size - 1, F.lit(range_bytes))).alias("range", "start"))
           .withColumn("end", F.least(F.col("start") + range_bytes, size)))
    pieces = (cut.select(*place, (F.col("end") == size).alias("last"), F.decode(F.substring(
        F.col(content), moved(F.col("start")) + 1, moved(F.col("end")) - moved(F.col("start"))), _BYTES).alias("piece"))
              .repartition(*place))

    ends = pieces.select(*place, F.regexp_count("piece", F.lit(_LINE_END)).cast("long").alias("ends"))
    before = F.sum("ends").over(Window.partitionBy(*keys).orderBy("range")) - F.col("ends")
    first = (F.col("nth") == 0) & (F.col("range") > 0)
    parts = (pieces.join(ends.select(*place, "ends", before.alias("before")), place)
             .select(*place, "last", "ends", "before", F.posexplode(F.split("piece", _LINE_END, -1)).alias("nth", "part"))
             .select(*place, (F.col("before") + F.col("nth") + 1).alias("line_no"), "part",
                     (F.col("last") & (F.col("nth") == F.col("ends"))).alias("at_end"),
                     (first | (~F.col("last") & (F.col("nth") == F.col("ends")))).alias("at_cut")))
    joined = (parts.where("at_cut").groupBy(*keys, "line_no")
              .agg(F.array_sort(F.collect_list(F.struct("range", "part"))).alias("parts"), F.bool_or("at_end").alias("at_end"))
              .withColumn("part", F.array_join("parts.part", "")))
    columns = [*keys, "line_no", "part", "at_end"]
    return (parts.where("NOT at_cut").select(columns).unionByName(joined.select(columns))
            .where("NOT (at_end AND part = '')")  # nothing follows the last line end
            .select(*keys, "line_no", F.encode("part", _BYTES).cast("string").alias("line")))
