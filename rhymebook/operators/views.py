"""The two derived views: every small rhyme with its derived classes, and every
entry joined to its small rhyme.

Column names of the views are the traditional Chinese ones, in a fixed order
that is part of the interface:

* 小韻全 (``small_rhymes_full``), 18 columns;
* 字頭全 (``headwords_full``), 21 columns.

The small-rhyme view is one projection with no shuffle. The entry view is the
only join: inner, equi, many-to-one on the small-rhyme id. Entries whose
small rhyme does not exist (orphans) drop out, as do small rhymes with no
entry. The join is left to the planner: adaptive execution broadcasts the
small-rhyme side only when its measured size is under the broadcast
threshold, and splits the hot small rhyme's partition when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhymebook.functions import columns as C

SMALL_RHYMES_FULL_COLUMNS = ["小韻號", "音韻描述", "母", "呼", "等", "重紐", "韻", "聲", "清濁", "音", "組", "攝",
                             "母號", "攝號", "等數字", "韻號", "上字", "下字"]
HEADWORDS_FULL_COLUMNS = ["字頭號", "字頭", "音韻描述", "母", "呼", "等", "重紐", "韻", "聲", "清濁", "音", "組", "攝",
                          "小韻號", "母號", "攝號", "等數字", "韻號", "上字", "下字", "解釋"]

# Stored small-rhyme column -> view column.
SMALL_RHYME_NAMES = {
    "small_rhyme_id": "小韻號",
    "initial": "母",
    "openness": "呼",
    "division": "等數字",
    "chongniu": "重紐",
    "rhyme": "韻",
    "tone": "聲",
    "upper_speller": "上字",
    "lower_speller": "下字",
}
HEADWORD_NAMES = {"headword_id": "字頭號", "small_rhyme_id": "小韻號", "headword": "字頭", "gloss": "解釋"}


def small_rhymes_full(small_rhyme: DataFrame) -> DataFrame:
    """小韻全: one row per small rhyme with the nine derived columns."""
    ini, rhyme, div = F.col("initial"), F.col("rhyme"), F.col("division")
    return small_rhyme.select(
        F.col("small_rhyme_id").alias("小韻號"),
        C.position_description(ini, F.col("openness"), div, F.col("chongniu"), rhyme, F.col("tone")).alias("音韻描述"),
        ini.alias("母"),
        F.col("openness").alias("呼"),
        C.division_label(div).alias("等"),
        F.col("chongniu").alias("重紐"),
        rhyme.alias("韻"),
        F.col("tone").alias("聲"),
        C.voicing(ini).alias("清濁"),
        C.articulation(ini).alias("音"),
        C.initial_group(ini).alias("組"),
        C.rhyme_group(rhyme).alias("攝"),
        C.initial_ordinal(ini).alias("母號"),
        C.rhyme_group_ordinal(rhyme).alias("攝號"),
        div.alias("等數字"),
        C.rhyme_ordinal(rhyme).alias("韻號"),
        F.col("upper_speller").alias("上字"),
        F.col("lower_speller").alias("下字"),
    )


def headwords_full(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """字頭全: every entry whose small rhyme exists, with that small rhyme's columns."""
    entries = headword.select(*[F.col(k).alias(v) for k, v in HEADWORD_NAMES.items()])
    return entries.join(small_rhymes_full(small_rhyme), "小韻號", "inner").select(*HEADWORDS_FULL_COLUMNS)


def entries_by_rhyme_group_and_voicing(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """How many dictionary entries there are for each rhyme group and voicing class.

    NULL groups (unknown rhymes or initials) are kept as their own rows.
    Entries are counted per small rhyme before the join, so the join sees one
    row per small rhyme however many entries the busiest one holds.
    """
    per_rhyme = headword.groupBy(F.col("small_rhyme_id").alias("小韻號")).agg(F.count(F.lit(1)).alias("n"))
    classes = small_rhymes_full(small_rhyme).select("小韻號", "攝", "清濁")
    return (per_rhyme.join(classes, "小韻號")
            .groupBy("攝", "清濁").agg(F.sum("n").alias("entries")))


ENTRIES_BY_RHYME_GROUP_AND_VOICING_SQL = """
WITH sr AS (
  SELECT small_rhyme_id,
    CASE WHEN rhyme IN ('東','冬','鍾') THEN '通' WHEN rhyme = '江' THEN '江'
         WHEN rhyme IN ('支','脂','之','微') THEN '止' WHEN rhyme IN ('魚','虞','模') THEN '遇'
         WHEN rhyme IN ('齊','佳','皆','灰','咍','祭','泰','夬','廢') THEN '蟹'
         WHEN rhyme IN ('眞','諄','臻','文','欣','元','魂','痕') THEN '臻'
         WHEN rhyme IN ('寒','桓','刪','山','先','仙') THEN '山' WHEN rhyme IN ('蕭','宵','肴','豪') THEN '效'
         WHEN rhyme IN ('歌','戈') THEN '果' WHEN rhyme = '麻' THEN '假' WHEN rhyme IN ('唐','陽') THEN '宕'
         WHEN rhyme IN ('庚','耕','清','青') THEN '梗' WHEN rhyme IN ('登','蒸') THEN '曾'
         WHEN rhyme IN ('侯','尤','幽') THEN '流' WHEN rhyme = '侵' THEN '深'
         WHEN rhyme IN ('覃','談','鹽','添','咸','銜','嚴','凡') THEN '咸' END AS "攝",
    CASE WHEN initial IN ('幫','端','知','精','心','莊','生','章','書','見','影','曉') THEN '全清'
         WHEN initial IN ('滂','透','徹','清','初','昌','溪') THEN '次清'
         WHEN initial IN ('並','定','澄','從','邪','崇','俟','常','船','羣','匣') THEN '全濁'
         WHEN initial IN ('明','泥','孃','來','日','疑','云','以') THEN '次濁' END AS "清濁"
  FROM small_rhyme)
SELECT sr."攝", sr."清濁", CAST(count(*) AS BIGINT) AS entries
FROM headword h JOIN sr ON h.small_rhyme_id = sr.small_rhyme_id
GROUP BY sr."攝", sr."清濁"
"""


# Reference SQL (DuckDB) for the two views; the vocabularies are written out
# here again rather than taken from the engine, so one typo cannot pass on both sides.
_SMALL_RHYMES_FULL_CTE = """
v AS (
  SELECT small_rhyme_id AS "小韻號",
    initial || coalesce(openness, '')
      || CASE division WHEN 1 THEN '一' WHEN 2 THEN '二' WHEN 3 THEN '三' WHEN 4 THEN '四' END
      || coalesce(chongniu, '') || rhyme || tone AS "音韻描述",
    initial AS "母", openness AS "呼",
    CASE division WHEN 1 THEN '一' WHEN 2 THEN '二' WHEN 3 THEN '三' WHEN 4 THEN '四' END AS "等",
    chongniu AS "重紐", rhyme AS "韻", tone AS "聲",
    CASE WHEN initial IN ('幫','端','知','精','心','莊','生','章','書','見','影','曉') THEN '全清'
         WHEN initial IN ('滂','透','徹','清','初','昌','溪') THEN '次清'
         WHEN initial IN ('並','定','澄','從','邪','崇','俟','常','船','羣','匣') THEN '全濁'
         WHEN initial IN ('明','泥','孃','來','日','疑','云','以') THEN '次濁' END AS "清濁",
    CASE WHEN initial IN ('幫','滂','並','明') THEN '脣'
         WHEN initial IN ('端','透','定','泥','知','徹','澄','孃','來') THEN '舌'
         WHEN initial IN ('精','清','從','心','邪','莊','初','崇','生','俟','章','昌','常','書','船','日') THEN '齒'
         WHEN initial IN ('見','溪','羣','疑') THEN '牙'
         WHEN initial IN ('影','曉','匣','云','以') THEN '喉' END AS "音",
    CASE WHEN initial IN ('幫','滂','並','明') THEN '幫' WHEN initial IN ('端','透','定','泥') THEN '端'
         WHEN initial IN ('知','徹','澄','孃') THEN '知' WHEN initial IN ('精','清','從','心','邪') THEN '精'
         WHEN initial IN ('莊','初','崇','生','俟') THEN '莊' WHEN initial IN ('章','昌','常','書','船') THEN '章'
         WHEN initial IN ('見','溪','羣','疑') THEN '見' WHEN initial IN ('影','曉','匣','云') THEN '影' END AS "組",
    CASE WHEN rhyme IN ('東','冬','鍾') THEN '通' WHEN rhyme = '江' THEN '江'
         WHEN rhyme IN ('支','脂','之','微') THEN '止' WHEN rhyme IN ('魚','虞','模') THEN '遇'
         WHEN rhyme IN ('齊','佳','皆','灰','咍','祭','泰','夬','廢') THEN '蟹'
         WHEN rhyme IN ('眞','諄','臻','文','欣','元','魂','痕') THEN '臻'
         WHEN rhyme IN ('寒','桓','刪','山','先','仙') THEN '山' WHEN rhyme IN ('蕭','宵','肴','豪') THEN '效'
         WHEN rhyme IN ('歌','戈') THEN '果' WHEN rhyme = '麻' THEN '假' WHEN rhyme IN ('唐','陽') THEN '宕'
         WHEN rhyme IN ('庚','耕','清','青') THEN '梗' WHEN rhyme IN ('登','蒸') THEN '曾'
         WHEN rhyme IN ('侯','尤','幽') THEN '流' WHEN rhyme = '侵' THEN '深'
         WHEN rhyme IN ('覃','談','鹽','添','咸','銜','嚴','凡') THEN '咸' END AS "攝",
    CAST(nullif(list_position(['幫','滂','並','明','端','透','定','泥','來','知','徹','澄','孃','精','清','從','心','邪',
      '莊','初','崇','生','俟','章','昌','常','書','船','日','見','溪','羣','疑','影','曉','匣','云','以'], initial), 0)
      AS INTEGER) AS "母號",
    CAST(CASE WHEN rhyme IN ('東','冬','鍾') THEN 1 WHEN rhyme = '江' THEN 2 WHEN rhyme IN ('支','脂','之','微') THEN 3
         WHEN rhyme IN ('魚','虞','模') THEN 4 WHEN rhyme IN ('齊','佳','皆','灰','咍','祭','泰','夬','廢') THEN 5
         WHEN rhyme IN ('眞','諄','臻','文','欣','元','魂','痕') THEN 6 WHEN rhyme IN ('寒','桓','刪','山','先','仙') THEN 7
         WHEN rhyme IN ('蕭','宵','肴','豪') THEN 8 WHEN rhyme IN ('歌','戈') THEN 9 WHEN rhyme = '麻' THEN 10
         WHEN rhyme IN ('唐','陽') THEN 11 WHEN rhyme IN ('庚','耕','清','青') THEN 12 WHEN rhyme IN ('登','蒸') THEN 13
         WHEN rhyme IN ('侯','尤','幽') THEN 14 WHEN rhyme = '侵' THEN 15
         WHEN rhyme IN ('覃','談','鹽','添','咸','銜','嚴','凡') THEN 16 END AS INTEGER) AS "攝號",
    division AS "等數字",
    CAST(nullif(list_position(['東','冬','鍾','江','支','脂','之','微','魚','虞','模','齊','祭','泰','佳','皆','夬','灰',
      '咍','廢','眞','臻','文','欣','元','魂','痕','寒','刪','山','仙','先','蕭','宵','肴','豪','歌','麻','陽','唐','庚','耕',
      '清','青','蒸','登','尤','侯','幽','侵','覃','談','鹽','添','咸','銜','嚴','凡'], rhyme), 0) AS INTEGER) AS "韻號",
    upper_speller AS "上字", lower_speller AS "下字"
  FROM small_rhyme)
"""

SMALL_RHYMES_FULL_SQL = "WITH " + _SMALL_RHYMES_FULL_CTE + "SELECT * FROM v"

HEADWORDS_FULL_SQL = "WITH " + _SMALL_RHYMES_FULL_CTE + """
SELECT h.headword_id AS "字頭號", h.headword AS "字頭", v."音韻描述", v."母", v."呼", v."等", v."重紐", v."韻", v."聲",
  v."清濁", v."音", v."組", v."攝", v."小韻號", v."母號", v."攝號", v."等數字", v."韻號", v."上字", v."下字",
  h.gloss AS "解釋"
FROM headword h JOIN v ON h.small_rhyme_id = v."小韻號"
"""
