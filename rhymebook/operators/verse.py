"""Looking for verse in Chinese texts: which lines rhyme, and how their tones run.

The texts are the glosses of all entries. Punctuation and white space cut them
into lines, and the dictionary's own readings tell rhymes and tones. A
character is one code point, so tables with a row for each character have at
most as many rows as Unicode has code points, whatever the size of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE = r'[^，。、；"\p{IsWhite_Space}]+'
CODE_POINTS = 0x110000
LEVEL, OBLIQUE = 1, 2
#: The mark of a character by its tones: none, level only, oblique only, both.
MARKS = "？平仄中"


def _lines(headword: DataFrame) -> DataFrame:
    """The lines of each entry's gloss, in order."""
    return headword.select("headword_id", F.regexp_extract_all("gloss", F.lit(LINE), 0).alias("lines"))


def _character_readings(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """(headword, rhyme, tone) of each entry that is one character and has a small rhyme."""
    single = headword.where(F.length("headword") == 1).select("headword", "small_rhyme_id").distinct()
    return single.join(small_rhyme.select("small_rhyme_id", "rhyme", "tone"), "small_rhyme_id")


def rhyming_lines(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """Pairs of neighbouring lines whose last characters share a reading, that is, rhyme and tone.

    Readings are compared once for each different pair of characters, not for each pair of lines. So no task gets more
    than the partners of one character, and what a frequent pair leaves to be joined can be split.
    """
    ends = _lines(headword).select("headword_id", F.transform("lines", lambda line: F.substring(line, -1, 1)).alias("ends"))
    pairs = F.greatest(F.size("ends") - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice("ends", 1, pairs).alias("first_end"), F.slice("ends", 2, pairs).alias("second_end"))
    lines = (ends.select("headword_id", F.posexplode(neighbours).alias("place", "pair"))
             .select("headword_id", (F.col("place") + 1).alias("line_no"), "pair.first_end", "pair.second_end"))
    reading = F.concat(F.length("rhyme").cast("string"), F.lit(" "), "rhyme", "tone")  # texts are intersected by hash, structs are not
    readings = _character_readings(headword, small_rhyme).groupBy("headword").agg(F.collect_set(reading).alias("readings"))
    met = lines.select("first_end", "second_end").distinct()
    shared = (met.join(readings.select(F.col("headword").alias("first_end"), F.col("readings").alias("one")), "first_end")
              .join(readings.select(F.col("headword").alias("second_end"), F.col("readings").alias("other")), "second_end")
              .select("first_end", "second_end", F.size(F.array_intersect("one", "other")).cast("long").alias("shared_readings"))
              .where("shared_readings > 0"))
    return (lines.join(shared, ["first_end", "second_end"])
            .select("headword_id", "line_no", "first_end", "second_end", "shared_readings"))


def character_tones(headword: DataFrame, small_rhyme: DataFrame) -> np.ndarray:
    """For each code point, LEVEL if it can have the tone 平, plus OBLIQUE if it can have 上, 去 or 入."""
    tones = (_character_readings(headword, small_rhyme).where(F.col("tone").isin("平", "上", "去", "入"))
             .groupBy("headword").agg(F.bool_or(F.col("tone") == "平").alias("level"), F.bool_or(F.col("tone") != "平").alias("oblique")))
    table = np.zeros(CODE_POINTS, np.uint8)
    for character, level, oblique in tones.collect():
        table[ord(character)] = LEVEL * level + OBLIQUE * oblique
    return table


def scan_verse(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """Every line with a mark for each character's tones, and whether it is tonally opposed to the next line.

    Marks: 平 level, 仄 oblique, 中 either, ？ unknown. Two lines are opposed if they are equally long, of two characters at
    least, and at every second character one can be level and the other oblique. A text's last line has null there.
    """
    table = headword.sparkSession.sparkContext.broadcast(character_tones(headword, small_rhyme))
    marks = np.array([ord(m) for m in MARKS], "<u4")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, per_text = batch["lines"].flatten(), pc.fill_null(pc.list_value_length(batch["lines"]), 0).to_numpy()
            sizes = pc.utf8_length(lines).to_numpy().astype(np.int64)
            starts = np.concatenate(([0], np.cumsum(sizes)))
            tones = table.value[np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le"), "<u4")]
            pattern = marks[tones].tobytes().decode("utf-32-le")
            # All lines stand in a row, so a character's partner in a next line of equal length is `sizes` further on.
            of_line = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(tones))
            partner = tones[np.minimum(place + sizes[of_line], len(tones) - 1)]
            clash = ~(((tones & LEVEL) > 0) & ((partner & OBLIQUE) > 0) | ((tones & OBLIQUE) > 0) & ((partner & LEVEL) > 0))
            clashes = np.bincount(of_line[clash & ((place - starts[of_line]) % 2 == 1)], minlength=len(sizes))
            opposed = (sizes == np.append(sizes[1:], 0)) & (sizes >= 2) & (clashes == 0)
            last, before = np.zeros(len(sizes), bool), np.cumsum(per_text)
            last[before[per_text > 0] - 1] = True
            number = np.arange(len(sizes)) - np.repeat(before - per_text, per_text) + 1
            yield pa.RecordBatch.from_arrays(
                [batch["headword_id"].take(pa.array(np.repeat(np.arange(len(per_text)), per_text))), pa.array(number.astype(np.int32)), lines,
                 pa.array([pattern[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)], pa.string()),
                 pa.array(opposed, mask=last)], ["headword_id", "line_no", "line", "pattern", "opposed"])

    return _lines(headword).mapInArrow(scan, "headword_id bigint, line_no int, line string, pattern string, opposed boolean")
