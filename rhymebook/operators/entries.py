"""Analyses of the stored dictionary: entries, readings, vocabulary and order.

All of these are aggregations or joins over the stored tables. Counting uses
map-side partial aggregation, so a small rhyme or character that holds a large
share of all entries adds only one partial row per task to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rhymebook.functions import columns as C
from rhymebook.functions import vocabulary as V
from rhymebook.operators.ordering import number_rows
from rhymebook.operators.views import headwords_full, small_rhymes_full


def attested_readings(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """Distinct (small_rhyme_id, headword) of 字頭全: each character's readings.

    Repeated entries are dropped before the join (map-side partial
    aggregation), so the join sees one row per reading; joining the distinct
    ids keeps the reduction in front of the join.
    """
    pairs = headword.select("small_rhyme_id", "headword").distinct()
    return pairs.join(small_rhyme.select("small_rhyme_id").distinct(), "small_rhyme_id")


def duplicate_headword_entries(headword: DataFrame) -> DataFrame:
    """Characters entered more than once under the same small rhyme (orphans included).

    One row per (small_rhyme_id, headword) with two or more entries: entries,
    the number of distinct glosses ('' counted) and the smallest entry id.
    """
    return (headword.groupBy("small_rhyme_id", "headword")
            .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("gloss").alias("glosses"),
                 F.min("headword_id").alias("first_id"))
            .where(F.col("entries") >= 2))


DUPLICATE_HEADWORD_ENTRIES_SQL = """
SELECT small_rhyme_id, headword, count(*) AS entries, count(DISTINCT gloss) AS glosses, min(headword_id) AS first_id
FROM headword GROUP BY small_rhyme_id, headword HAVING count(*) >= 2
"""


def dictionary_order(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """Number all joined entries in traditional dictionary order.

    The order is rhyme group, rhyme, tone (平 上 去 入, then others), division,
    openness (開, 合, neutral), initial, small rhyme, entry; nulls last. The
    global numbering is range-partitioned, never a one-task window.
    """
    full = headwords_full(headword, small_rhyme)
    keyed = full.select(
        F.col("字頭號").alias("headword_id"),
        F.col("攝號").alias("k_group"), F.col("韻號").alias("k_rhyme"), C.tone_order(F.col("聲")).alias("k_tone"),
        F.col("等數字").alias("k_division"), C.openness_order(F.col("呼")).alias("k_openness"),
        F.col("母號").alias("k_initial"), F.col("小韻號").alias("k_small_rhyme"))
    keys = ["k_group", "k_rhyme", "k_tone", "k_division", "k_openness", "k_initial", "k_small_rhyme", "headword_id"]
    ordered = number_rows(keyed, [F.col(k).asc_nulls_last() for k in keys], "position")
    return ordered.select("headword_id", "position")


DICTIONARY_ORDER_SQL = """
WITH full_rows AS (
  SELECT h.headword_id, s.small_rhyme_id, s.tone, s.division, s.openness,
    CASE WHEN s.rhyme IN ('東','冬','鍾') THEN 1 WHEN s.rhyme = '江' THEN 2 WHEN s.rhyme IN ('支','脂','之','微') THEN 3
         WHEN s.rhyme IN ('魚','虞','模') THEN 4 WHEN s.rhyme IN ('齊','佳','皆','灰','咍','祭','泰','夬','廢') THEN 5
         WHEN s.rhyme IN ('眞','諄','臻','文','欣','元','魂','痕') THEN 6 WHEN s.rhyme IN ('寒','桓','刪','山','先','仙') THEN 7
         WHEN s.rhyme IN ('蕭','宵','肴','豪') THEN 8 WHEN s.rhyme IN ('歌','戈') THEN 9 WHEN s.rhyme = '麻' THEN 10
         WHEN s.rhyme IN ('唐','陽') THEN 11 WHEN s.rhyme IN ('庚','耕','清','青') THEN 12 WHEN s.rhyme IN ('登','蒸') THEN 13
         WHEN s.rhyme IN ('侯','尤','幽') THEN 14 WHEN s.rhyme = '侵' THEN 15
         WHEN s.rhyme IN ('覃','談','鹽','添','咸','銜','嚴','凡') THEN 16 END AS group_no,
    nullif(list_position(['東','冬','鍾','江','支','脂','之','微','魚','虞','模','齊','祭','泰','佳','皆','夬','灰','咍','廢',
      '眞','臻','文','欣','元','魂','痕','寒','刪','山','仙','先','蕭','宵','肴','豪','歌','麻','陽','唐','庚','耕','清','青',
      '蒸','登','尤','侯','幽','侵','覃','談','鹽','添','咸','銜','嚴','凡'], s.rhyme), 0) AS rhyme_no,
    nullif(list_position(['幫','滂','並','明','端','透','定','泥','來','知','徹','澄','孃','精','清','從','心','邪','莊','初',
      '崇','生','俟','章','昌','常','書','船','日','見','溪','羣','疑','影','曉','匣','云','以'], s.initial), 0) AS initial_no
  FROM headword h JOIN small_rhyme s ON h.small_rhyme_id = s.small_rhyme_id)
SELECT headword_id, CAST(row_number() OVER (ORDER BY group_no NULLS LAST, rhyme_no NULLS LAST,
    CASE tone WHEN '平' THEN 1 WHEN '上' THEN 2 WHEN '去' THEN 3 WHEN '入' THEN 4 ELSE 5 END,
    division NULLS LAST, CASE openness WHEN '開' THEN 1 WHEN '合' THEN 2 ELSE 3 END,
    initial_no NULLS LAST, small_rhyme_id NULLS LAST, headword_id NULLS LAST) AS BIGINT) AS position
FROM full_rows
"""


def top_polyphonic_characters(headword: DataFrame, small_rhyme: DataFrame, k: int = 100) -> DataFrame:
    """The k characters with the most distinct readings (small rhymes), ranked.

    Ties are broken by the character in code-point order. The top-k is taken
    per partition and merged, so only k rows per task reach one place.
    """
    readings = (attested_readings(headword.where(F.col("headword") != ""), small_rhyme)
                .groupBy("headword").agg(F.count(F.lit(1)).alias("readings")))
    top = readings.orderBy(F.col("readings").desc(), F.col("headword").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("headword").asc()))
    return top.select(rank.cast("int").alias("rank"), "headword", "readings")


TOP_POLYPHONIC_CHARACTERS_SQL = """
WITH r AS (
  SELECT h.headword, count(DISTINCT h.small_rhyme_id) AS readings
  FROM headword h JOIN small_rhyme s ON h.small_rhyme_id = s.small_rhyme_id
  WHERE h.headword <> '' GROUP BY h.headword)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, headword) AS INTEGER) AS rank, headword, readings
FROM r ORDER BY readings DESC, headword LIMIT 100
"""


def polyphonic_headwords(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """Characters read in more than one small rhyme, with all their position descriptions."""
    pairs = headword.where(F.col("headword") != "").select("small_rhyme_id", "headword").distinct()
    described = small_rhymes_full(small_rhyme).select(F.col("小韻號").alias("small_rhyme_id"), "音韻描述").distinct()
    readings = pairs.join(described, "small_rhyme_id")
    return (readings.groupBy("headword")
            .agg(F.count(F.lit(1)).alias("readings"), F.sort_array(F.collect_set("音韻描述")).alias("descriptions"))
            .where(F.col("readings") >= 2))


def unknown_vocabulary_values(small_rhyme: DataFrame) -> DataFrame:
    """Initials, rhymes and tones outside the known vocabularies, with how many small rhymes hold them."""
    known = {"initial": V.known_initials(), "rhyme": V.known_rhymes(), "tone": list(V.TONES)}
    stacked = small_rhyme.select(F.explode(F.array(*[
        F.when(~F.col(name).isin(values), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")))
        for name, values in known.items()])).alias("u")).where(F.col("u").isNotNull())
    return stacked.groupBy("u.column_name", "u.value").agg(F.count(F.lit(1)).alias("rows"))


UNKNOWN_VOCABULARY_VALUES_SQL = """
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'initial' AS column_name, initial AS value FROM small_rhyme
  WHERE initial NOT IN ('幫','滂','並','明','端','透','定','泥','來','知','徹','澄','孃','精','清','從','心','邪','莊','初',
    '崇','生','俟','章','昌','常','書','船','日','見','溪','羣','疑','影','曉','匣','云','以')
  UNION ALL
  SELECT 'rhyme', rhyme FROM small_rhyme
  WHERE rhyme NOT IN ('東','冬','鍾','江','支','脂','之','微','魚','虞','模','齊','佳','皆','灰','咍','祭','泰','夬','廢',
    '眞','諄','臻','文','欣','元','魂','痕','寒','桓','刪','山','先','仙','蕭','宵','肴','豪','歌','戈','麻','唐','陽',
    '庚','耕','清','青','登','蒸','侯','尤','幽','侵','覃','談','鹽','添','咸','銜','嚴','凡')
  UNION ALL
  SELECT 'tone', tone FROM small_rhyme WHERE tone NOT IN ('平','上','去','入'))
GROUP BY column_name, value
"""


def headword_text_anomalies(headword: DataFrame) -> DataFrame:
    """Entries whose headword is not a single clean character or whose gloss has edge white space.

    Issues: empty_headword, multi_character_headword (two or more code points
    after trimming Unicode white space), padded_headword, padded_gloss.
    """
    h, g = F.col("headword"), F.col("gloss")
    issues = F.array(
        F.when(h == "", F.lit("empty_headword")),
        F.when(F.length(C.strip_white_space(h)) >= 2, F.lit("multi_character_headword")),
        F.when(C.has_edge_white_space(h), F.lit("padded_headword")),
        F.when(C.has_edge_white_space(g), F.lit("padded_gloss")),
    )
    return (headword.select("headword_id", F.explode(issues).alias("issue"), "small_rhyme_id", "headword", "gloss")
            .where(F.col("issue").isNotNull()))


def approx_top_characters(headword: DataFrame, k: int = 100) -> DataFrame:
    """The characters with the most entries, at most k rows (character, entries).

    Counts are exact: they come from one aggregation with map-side partial
    counting, which is as cheap as a frequency sketch here because the number
    of distinct characters is small next to the number of entries, and it
    meets any error bound. The top-k is merged from per-partition top-k lists.
    """
    counts = (headword.where(F.col("headword") != "").groupBy("headword")
              .agg(F.count(F.lit(1)).alias("entries")))
    return counts.orderBy(F.col("entries").desc(), F.col("headword").asc()).limit(k)


def initial_division_table(small_rhyme: DataFrame, by: str = "母") -> DataFrame:
    """Cross-table of initials (or another 小韻全 column) by division.

    One row per observed value of ``by`` with counts of small rhymes in
    divisions 一 二 三 四; empty cells are 0. This is our reading of the
    classic "initial classes by division" table.
    """
    full = small_rhymes_full(small_rhyme)
    return full.groupBy(by).agg(*[F.count_if(F.col("等") == d).alias(d) for d in V.DIVISION_NUMERALS])


def rhyme_openness_table(small_rhyme: DataFrame) -> DataFrame:
    """Cross-table of (rhyme, division) by openness: counts of 開, 合 and neutral (中立)."""
    full = small_rhymes_full(small_rhyme)
    o = F.col("呼")
    return full.groupBy("韻", "等").agg(F.count_if(o == "開").alias("開"), F.count_if(o == "合").alias("合"),
                                       F.count_if(o.isNull()).alias("中立"))


def find_exceptions(small_rhyme: DataFrame, context: str = "韻", attribute: str = "等",
                    one_in: int = 20) -> DataFrame:
    """Small rhymes whose attribute value is rare within its context.

    A row is an exception when the rows sharing its (context, attribute) times
    ``one_in`` is at most the rows sharing its context. Adds both counts as
    ``pair_rows`` and ``context_rows``. The window runs over the aggregated
    (context, attribute) counts, not over the rows.
    """
    full = small_rhymes_full(small_rhyme)
    pairs = full.groupBy(context, attribute).agg(F.count(F.lit(1)).alias("pair_rows"))
    pairs = pairs.withColumn("context_rows", F.sum("pair_rows").over(Window.partitionBy(context)))
    rare = pairs.where(F.col("pair_rows") * one_in <= F.col("context_rows"))
    cond = full[context].eqNullSafe(rare[context]) & full[attribute].eqNullSafe(rare[attribute])
    return full.join(rare, cond, "inner").select(full["*"], rare["pair_rows"], rare["context_rows"])


POLYPHONIC_HEADWORDS_SQL = """
WITH f AS (
  SELECT h.headword, s.small_rhyme_id,
    s.initial || coalesce(s.openness, '')
      || CASE s.division WHEN 1 THEN '一' WHEN 2 THEN '二' WHEN 3 THEN '三' WHEN 4 THEN '四' END
      || coalesce(s.chongniu, '') || s.rhyme || s.tone AS description
  FROM headword h JOIN small_rhyme s ON h.small_rhyme_id = s.small_rhyme_id
  WHERE h.headword <> '')
SELECT headword, count(DISTINCT small_rhyme_id) AS readings,
  coalesce(list_sort(list(DISTINCT description) FILTER (WHERE description IS NOT NULL)), []) AS descriptions
FROM f GROUP BY headword HAVING count(DISTINCT small_rhyme_id) >= 2
"""

# Unicode White_Space characters, listed as code point ranges.
_WHITE_SPACE_CLASS = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

HEADWORD_TEXT_ANOMALIES_SQL = f"""
SELECT headword_id, issue, small_rhyme_id, headword, gloss FROM (
  SELECT *, 'empty_headword' AS issue FROM headword WHERE headword = ''
  UNION ALL
  SELECT *, 'multi_character_headword' FROM headword
  WHERE length(regexp_replace(headword, '^{_WHITE_SPACE_CLASS}+|{_WHITE_SPACE_CLASS}+$', '', 'g')) >= 2
  UNION ALL
  SELECT *, 'padded_headword' FROM headword WHERE regexp_matches(headword, '^{_WHITE_SPACE_CLASS}|{_WHITE_SPACE_CLASS}$')
  UNION ALL
  SELECT *, 'padded_gloss' FROM headword WHERE regexp_matches(gloss, '^{_WHITE_SPACE_CLASS}|{_WHITE_SPACE_CLASS}$'))
"""

INITIAL_DIVISION_TABLE_SQL = """
SELECT initial AS "母", count(*) FILTER (WHERE division = 1) AS "一", count(*) FILTER (WHERE division = 2) AS "二",
  count(*) FILTER (WHERE division = 3) AS "三", count(*) FILTER (WHERE division = 4) AS "四"
FROM small_rhyme GROUP BY initial
"""

RHYME_OPENNESS_TABLE_SQL = """
SELECT rhyme AS "韻", CASE division WHEN 1 THEN '一' WHEN 2 THEN '二' WHEN 3 THEN '三' WHEN 4 THEN '四' END AS "等",
  count(*) FILTER (WHERE openness = '開') AS "開", count(*) FILTER (WHERE openness = '合') AS "合",
  count(*) FILTER (WHERE openness IS NULL) AS "中立"
FROM small_rhyme GROUP BY 1, 2
"""


def rhyme_tables(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """The dictionary as traditional rhyme tables (韻圖): a row for each final and tone, a cell for each known initial.

    A cell holds the headword of the first entry, by id, with that position, or null where the sound system has a gap. Empty
    headwords are left out. The first entry of each small rhyme is found before the join, so a busy one costs no more.
    """
    line = ["rhyme", "division", "openness", "chongniu", "tone"]
    entry = F.min(F.struct("headword_id", "headword"))
    firsts = headword.where(F.col("headword") != "").groupBy("small_rhyme_id").agg(entry.alias("entry"))
    cells = (small_rhyme.withColumn("column", C.initial_ordinal(F.col("initial"))).where(F.col("column").isNotNull())
             .join(firsts, "small_rhyme_id").groupBy(*line, "column").agg(F.min("entry").alias("entry"))
             .groupBy(*line).agg(F.map_from_entries(F.collect_list(F.struct("column", "entry.headword"))).alias("found")))
    columns = F.sequence(F.lit(1), F.lit(len(V.INITIALS)))
    return cells.select(C.rhyme_group(F.col("rhyme")).alias("rhyme_group"), *line,
                        F.transform(columns, lambda i: F.try_element_at("found", i)).alias("cells"))

