"""Runnable jobs: each takes a SparkSession and a dataset folder and returns a DataFrame.

The dataset folder holds the tables ``small_rhyme``, ``headword``,
``rhyme_lines`` and ``headword_lines`` as Parquet (see
:mod:`rhymebook.sources.tables`). Jobs that publish output write it to a new
folder under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rhymebook.operators import checks, entries, homophones, landing, lateness, matching, spellers, verse, views
from rhymebook.plans import dataset, releases
from rhymebook.plans.workspace import new_output_dir
from rhymebook.sources import parse
from rhymebook.sources.tables import HEADWORD, HEADWORD_LINES, RAW_RELEASE, RHYME_LINES, SMALL_RHYME, load


def _stored(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, root, HEADWORD), load(spark, root, SMALL_RHYME)


def _landed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, root, RHYME_LINES), load(spark, root, HEADWORD_LINES)


# --- views and the headline count -------------------------------------------------

def small_rhymes_full(spark: SparkSession, root: str) -> DataFrame:
    return views.small_rhymes_full(load(spark, root, SMALL_RHYME))


def headwords_full(spark: SparkSession, root: str) -> DataFrame:
    return views.headwords_full(*_stored(spark, root))


def entries_by_rhyme_group_and_voicing(spark: SparkSession, root: str) -> DataFrame:
    return views.entries_by_rhyme_group_and_voicing(*_stored(spark, root))


# --- parsing landed lines ---------------------------------------------------------

def read_small_rhymes(spark: SparkSession, root: str) -> DataFrame:
    return parse.read_small_rhymes(load(spark, root, RHYME_LINES))


def read_headwords(spark: SparkSession, root: str) -> DataFrame:
    return parse.read_headwords(load(spark, root, HEADWORD_LINES))


def number_headword_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse.number_headword_lines(load(spark, root, HEADWORD_LINES))


# --- validation -------------------------------------------------------------------

def validation_report(spark: SparkSession, root: str) -> DataFrame:
    return checks.validation_report(*_landed(spark, root))


def check_unique_ids(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_unique_ids(load(spark, root, RHYME_LINES))


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_required_fields(*_landed(spark, root))


def check_field_lengths(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_field_lengths(load(spark, root, RHYME_LINES))


def check_allowed_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_allowed_values(load(spark, root, RHYME_LINES))


def check_division_range(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_division_range(load(spark, root, RHYME_LINES))


def check_orphan_headwords(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_orphan_headwords(*_landed(spark, root))


def check_encoding(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_encoding(*_landed(spark, root))


# --- building and publishing ------------------------------------------------------

def build_dataset(spark: SparkSession, root: str) -> DataFrame:
    return dataset.build_dataset(spark, *_landed(spark, root), new_output_dir(spark, "dataset"))


def build_dataset_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return dataset.build_dataset_quarantine(spark, *_landed(spark, root), new_output_dir(spark, "dataset"))


def register_views(spark: SparkSession, root: str) -> DataFrame:
    headword, small_rhyme = _stored(spark, root)
    return dataset.registered_row_counts(spark, dataset.register_relations(spark, small_rhyme, headword))


def export_views(spark: SparkSession, root: str) -> DataFrame:
    headword, small_rhyme = _stored(spark, root)
    return dataset.export_views(spark, small_rhyme, headword, new_output_dir(spark, "release"))


def upsert_small_rhymes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landed small-rhyme lines into a new current table: first the files that came by the middle of the time
    in which files arrived, then, after a compaction, the others. These are merged once more, as after a restart, which
    changes no row."""
    table_dir = new_output_dir(spark, "small_rhyme_current")
    lines = load(spark, root, RHYME_LINES)
    middle = lines.agg(F.expr("timestamp_micros((unix_micros(min(received_at)) + unix_micros(max(received_at))) div 2)")).first()[0]
    early = F.col("received_at") <= F.lit(middle)
    dataset.upsert_small_rhymes(spark, lines.where(early), table_dir)
    dataset.compact_small_rhymes(spark, table_dir)
    for _ in range(2):
        current = dataset.upsert_small_rhymes(spark, lines.where(~early), table_dir)
    return current.select(*dataset.UPSERT_COLUMNS)


# --- releases as raw files --------------------------------------------------------

def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    return releases.read_release_files(load(spark, root, RAW_RELEASE))


def build_releases(spark: SparkSession, root: str) -> DataFrame:
    return releases.build_releases(spark, load(spark, root, RAW_RELEASE), new_output_dir(spark, "releases"))


def _published(spark: SparkSession, root: str) -> str:
    """Build all releases and return the folder that holds those published."""
    target = new_output_dir(spark, "releases")
    releases.build_releases(spark, load(spark, root, RAW_RELEASE), target)
    return target


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    return releases.release_changes(spark, _published(spark, root))


def entry_id_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return releases.entry_id_crosswalk(spark, _published(spark, root))


# --- stored-dictionary analyses ---------------------------------------------------

def duplicate_headword_entries(spark: SparkSession, root: str) -> DataFrame:
    return entries.duplicate_headword_entries(load(spark, root, HEADWORD))


def dictionary_order(spark: SparkSession, root: str) -> DataFrame:
    return entries.dictionary_order(*_stored(spark, root))


def top_polyphonic_characters(spark: SparkSession, root: str) -> DataFrame:
    return entries.top_polyphonic_characters(*_stored(spark, root))


def polyphonic_headwords(spark: SparkSession, root: str) -> DataFrame:
    return entries.polyphonic_headwords(*_stored(spark, root))


def unknown_vocabulary_values(spark: SparkSession, root: str) -> DataFrame:
    return entries.unknown_vocabulary_values(load(spark, root, SMALL_RHYME))


def headword_text_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return entries.headword_text_anomalies(load(spark, root, HEADWORD))


def approx_top_characters(spark: SparkSession, root: str) -> DataFrame:
    return entries.approx_top_characters(load(spark, root, HEADWORD))


def initial_division_table(spark: SparkSession, root: str) -> DataFrame:
    return entries.initial_division_table(load(spark, root, SMALL_RHYME))


def rhyme_openness_table(spark: SparkSession, root: str) -> DataFrame:
    return entries.rhyme_openness_table(load(spark, root, SMALL_RHYME))


def rhyme_tables(spark: SparkSession, root: str) -> DataFrame:
    return entries.rhyme_tables(*_stored(spark, root))


def find_exceptions(spark: SparkSession, root: str) -> DataFrame:
    return entries.find_exceptions(load(spark, root, SMALL_RHYME))


def speller_usage_counts(spark: SparkSession, root: str) -> DataFrame:
    return spellers.speller_usage_counts(load(spark, root, SMALL_RHYME))


def unattested_spellers(spark: SparkSession, root: str) -> DataFrame:
    return spellers.unattested_spellers(*_stored(spark, root))


def upper_speller_classes(spark: SparkSession, root: str) -> DataFrame:
    return spellers.upper_speller_classes(*_stored(spark, root))


def lower_speller_classes(spark: SparkSession, root: str) -> DataFrame:
    return spellers.lower_speller_classes(*_stored(spark, root))


def speller_class_initial_agreement(spark: SparkSession, root: str) -> DataFrame:
    return spellers.speller_class_initial_agreement(*_stored(spark, root))


def fanqie_consistency(spark: SparkSession, root: str) -> DataFrame:
    return spellers.fanqie_consistency(*_stored(spark, root))


def learn_initial_from_upper_speller(spark: SparkSession, root: str) -> DataFrame:
    return spellers.learn_initial_from_upper_speller(load(spark, root, SMALL_RHYME))


def learn_rhyme_from_lower_speller(spark: SparkSession, root: str) -> DataFrame:
    return spellers.learn_rhyme_from_lower_speller(load(spark, root, SMALL_RHYME))


def homophone_components(spark: SparkSession, root: str) -> DataFrame:
    return homophones.homophone_components(*_stored(spark, root))


def homophone_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return homophones.homophone_pair_counts(*_stored(spark, root))


def approx_homophone_counts(spark: SparkSession, root: str) -> DataFrame:
    return homophones.approx_homophone_counts(*_stored(spark, root))


# --- other sources ------------------------------------------------------------------

def match_sources(spark: SparkSession, root: str) -> DataFrame:
    """Match the stored small rhymes with the current ones of the landed lines."""
    headword, small_rhyme = _stored(spark, root)
    rhyme_lines, headword_lines = _landed(spark, root)
    current = dataset.latest_per_id(dataset.loadable_small_rhymes(rhyme_lines))
    entered = parse.parse_headword_lines(headword_lines).where("parse_error IS NULL AND small_rhyme_id IS NOT NULL")
    return matching.match_sources(small_rhyme, headword, current, entered)


# --- verse in the glosses -----------------------------------------------------------

def rhyming_lines(spark: SparkSession, root: str) -> DataFrame:
    return verse.rhyming_lines(*_stored(spark, root))


def scan_verse(spark: SparkSession, root: str) -> DataFrame:
    return verse.scan_verse(*_stored(spark, root))


# --- landed-file reports ----------------------------------------------------------

def exact_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return landing.exact_duplicate_lines(*_landed(spark, root))


def conflicting_rhyme_versions(spark: SparkSession, root: str) -> DataFrame:
    return landing.conflicting_rhyme_versions(load(spark, root, RHYME_LINES))


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return landing.file_manifest(*_landed(spark, root))


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    return lateness.late_file_report(*_landed(spark, root))
