"""Vocabularies of the Middle Chinese rhyme-dictionary phonology.

These are the fixed alphabets and partitions that every derived column is
computed from. They are domain constants and must match the traditional
tables exactly, character for character: matching is by exact code point, so
眞 (U+771E) is a known rhyme while 真 (U+771F) is not, and 羣 (U+7FA3) is a
known initial while 群 is not.
"""

from __future__ import annotations

# The 38 initials (母) in their traditional order; the 1-based position is 母號.
INITIALS = "幫滂並明端透定泥來知徹澄孃精清從心邪莊初崇生俟章昌常書船日見溪羣疑影曉匣云以"

# The 58 rhymes (韻) that carry a rhyme ordinal, in traditional order; the
# 1-based position is 韻號. 諄, 桓 and 戈 are rhymes without an ordinal.
ORDERED_RHYMES = "東冬鍾江支脂之微魚虞模齊祭泰佳皆夬灰咍廢眞臻文欣元魂痕寒刪山仙先蕭宵肴豪歌麻陽唐庚耕清青蒸登尤侯幽侵覃談鹽添咸銜嚴凡"

# The 16 rhyme groups (攝) in order, each with its member rhymes; the 1-based
# position of the group is 攝號. Member order here is not the 韻號 order.
RHYME_GROUPS = [
    ("通", "東冬鍾"),
    ("江", "江"),
    ("止", "支脂之微"),
    ("遇", "魚虞模"),
    ("蟹", "齊佳皆灰咍祭泰夬廢"),
    ("臻", "眞諄臻文欣元魂痕"),
    ("山", "寒桓刪山先仙"),
    ("效", "蕭宵肴豪"),
    ("果", "歌戈"),
    ("假", "麻"),
    ("宕", "唐陽"),
    ("梗", "庚耕清青"),
    ("曾", "登蒸"),
    ("流", "侯尤幽"),
    ("深", "侵"),
    ("咸", "覃談鹽添咸銜嚴凡"),
]

# Voicing classes (清濁) of the initials.
VOICING_CLASSES = [
    ("全清", "幫端知精心莊生章書見影曉"),
    ("次清", "滂透徹清初昌溪"),
    ("全濁", "並定澄從邪崇俟常船羣匣"),
    ("次濁", "明泥孃來日疑云以"),
]

# Places of articulation (音) of the initials.
ARTICULATION_PLACES = [
    ("脣", "幫滂並明"),
    ("舌", "端透定泥知徹澄孃來"),
    ("齒", "精清從心邪莊初崇生俟章昌常書船日"),
    ("牙", "見溪羣疑"),
    ("喉", "影曉匣云以"),
]

# Initial groups (組); 來, 日 and 以 belong to none.
INITIAL_GROUPS = [
    ("幫", "幫滂並明"),
    ("端", "端透定泥"),
    ("知", "知徹澄孃"),
    ("精", "精清從心邪"),
    ("莊", "莊初崇生俟"),
    ("章", "章昌常書船"),
    ("見", "見溪羣疑"),
    ("影", "影曉匣云"),
]

# Division numerals (等) for divisions 1 to 4.
DIVISION_NUMERALS = "一二三四"

# The text a division field is looked up in: its position minus one is the
# division number, so 〇 and the empty field give 0.
DIVISION_LOOKUP = "〇一二三四"

# The four tones (聲) in traditional order.
TONES = "平上去入"

# Openness (呼) values: unrounded and rounded; null means neutral.
OPENNESS_VALUES = ("開", "合")

# Chongniu (重紐) classes.
CHONGNIU_VALUES = ("A", "B")


def known_rhymes() -> list[str]:
    """All 61 rhymes that belong to a rhyme group, in group order."""
    return [r for _, members in RHYME_GROUPS for r in members]


def known_initials() -> list[str]:
    """The 38 initials in order."""
    return list(INITIALS)
