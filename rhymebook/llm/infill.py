"""Turn texts into examples for filling in a missing middle.

A text is cut at two random places between units, a unit being a word with the white space before it. The three parts
are put in another order, with a mark before each, so that a model sees what comes before and after the middle when it
writes it. Random numbers come from a digest of the document's id, so a rerun makes the same examples.

`regexp_count` gives the number of units. The two places then become the repeat counts of a pattern made for the row,
`(unit{a})(unit{b-a})(rest)`, which finds all three parts in one match, and one replacement writes them in their new order.
Units and counts are possessive: they never give anything back, so a match takes time in proportion to the text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE, WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
UNIT = f"(?:{SPACE}*+{WORD}++|{SPACE}++)"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class Marks(NamedTuple):
    """What stands before each part."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _replacement(text: str) -> str:
    """Text that stands for itself in the replacement of a match."""
    return re.sub(r"([\\$])", r"\\\1", text)


def make_infill(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42, marks: Marks = Marks()) -> DataFrame:
    """Add n_units, form and output to documents with doc_id and text; columns of these names are replaced.

    About `percent` of all texts are transformed, and `suffix_first` percent of these start with the suffix (`spm`), the
    others with the prefix (`psm`). A text that is null, empty or holds a mark stays `plain`: its output is the text, or
    empty for null. Any part may be empty. Repeated ids are cut by the same numbers; a null id counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    one, two, three, four = (F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    units = F.regexp_count(text, F.lit(UNIT)).cast("long")
    counted = docs.withColumn("text", text).withColumn("n_units", units)
    places = one % (F.col("n_units") + 1), two % (F.col("n_units") + 1)
    first, length = F.least(*places), F.abs(places[0] - places[1])
    pattern = F.concat(F.lit(rf"\A({UNIT}{{"), first.cast("string"), F.lit(rf"}}+)({UNIT}{{"), length.cast("string"), F.lit(r"}+)((?s:.*+))\z"))
    prefix, suffix, middle = (_replacement(m) for m in marks)
    order = F.when(F.col("form") == SUFFIX_FIRST, F.lit(f"{suffix}$3{prefix}$1{middle}$2")).otherwise(F.lit(f"{prefix}$1{suffix}$3{middle}$2"))
    marked = F.col("text").contains(marks[0]) | F.col("text").contains(marks[1]) | F.col("text").contains(marks[2])
    form = (F.when((F.col("text") == "") | marked | (three % 100 >= percent), PLAIN)
            .when(four % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    formed = counted.withColumn("form", form)
    return formed.withColumn("output", F.when(F.col("form") == PLAIN, F.col("text")).otherwise(F.regexp_replace("text", pattern, order)))


def read_parts(output: str, form: str, marks: Marks = Marks()) -> Column:
    """The prefix, middle and suffix of a transformed text, read from its output alone; null for a plain one."""
    parts = F.split(F.col(output), "|".join(re.escape(m) for m in marks))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    turned = F.col(form) == SUFFIX_FIRST
    return F.when(F.col(form) != PLAIN, F.struct(F.when(turned, second).otherwise(first).alias("prefix"), middle.alias("middle"),
                                                 F.when(turned, first).otherwise(second).alias("suffix")))


def restored(output: str, parts: str) -> Column:
    """The text that an output was made from, given what `read_parts` found in it."""
    return F.coalesce(F.concat(F.col(parts)["prefix"], F.col(parts)["middle"], F.col(parts)["suffix"]), F.col(output))
