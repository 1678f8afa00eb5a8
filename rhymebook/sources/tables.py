"""Loading the stored tables and landed-line tables by name.

A dataset folder holds one Parquet table per relation:

* ``small_rhyme`` - one row per small rhyme (homophone group);
* ``headword`` - one row per dictionary entry;
* ``rhyme_lines`` / ``headword_lines`` - one row per physical line of each
  landed small-rhyme or headword file, with its file, line number and arrival;
* ``raw_release`` - one row per release of the dictionary, with its two files
  as bytes.

Reads go through ``spark.read.parquet`` so that column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SMALL_RHYME = "small_rhyme"
HEADWORD = "headword"
RHYME_LINES = "rhyme_lines"
HEADWORD_LINES = "headword_lines"
RAW_RELEASE = "raw_release"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the dataset folder ``root``."""
    return spark.read.parquet(table_path(root, name))
