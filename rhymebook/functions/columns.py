"""Column expressions for parsing input fields and deriving phonological classes.

Every function here returns a plain Spark ``Column`` built from built-in
functions, so the derivations run inside whole-stage code generation with no
Python on the executors. Unknown inputs give NULL, never an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rhymebook.functions import vocabulary as V

# A base-10 integer with optional surrounding spaces and one sign.
_INTEGER_TEXT = r"^ *([+-]?[0-9]+) *\z"


def strip_one_cr(col: Column) -> Column:
    """Remove a single trailing carriage return (CRLF files)."""
    return F.regexp_replace(col, r"\r\z", "")


def parse_id(col: Column) -> Column:
    """Text to a 64-bit id, or NULL when it is not a plain base-10 integer.

    Surrounding spaces and one sign are accepted; '1.5', '1_0', 'x12' and
    full-width digits are not, nor values outside the 64-bit range.
    """
    return F.regexp_extract(col, _INTEGER_TEXT, 1).try_cast("long")  # no match gives '', which is no number


def empty_to_null(col: Column) -> Column:
    """An empty field means 'not given'."""
    return F.nullif(col, F.lit(""))


def division_number(col: Column) -> Column:
    """Division numeral to its number: position in 〇一二三四 minus one.

    〇 and the empty field give 0, 一二 gives 1 and an unknown text gives -1,
    so that the range check can report them.
    """
    return (F.position(col, F.lit(V.DIVISION_LOOKUP)) - 1).cast("int")


def split_fanqie(col: Column) -> tuple[Column, Column]:
    """Fanqie spelling to its upper and lower speller (code points 1 and 2).

    An empty spelling gives two NULLs; a one-character spelling gives an empty
    lower speller; characters past the second are dropped.
    """
    text = empty_to_null(col)
    return F.substring(text, 1, 1), F.substring(text, 2, 1)


def ordinal_encode(col: Column, alphabet: Sequence[str]) -> Column:
    """1-based position of the value in an ordered alphabet, exact match, else NULL."""
    members = F.array(*[F.lit(c) for c in alphabet])
    return F.nullif(F.array_position(members, col), F.lit(0)).cast("int")


def classify(col: Column, groups: Iterable[tuple[object, str]]) -> Column:
    """Label of the group whose members contain the value, else NULL."""
    expr = None
    for label, members in groups:
        cond = col.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def division_label(col: Column) -> Column:
    """等: division 1-4 to its numeral 一二三四, else NULL."""
    return classify(col, [(c, [i]) for i, c in enumerate(V.DIVISION_NUMERALS, 1)])


def voicing(initial: Column) -> Column:
    """清濁 of an initial."""
    return classify(initial, V.VOICING_CLASSES)


def articulation(initial: Column) -> Column:
    """音 (place of articulation) of an initial."""
    return classify(initial, V.ARTICULATION_PLACES)


def initial_group(initial: Column) -> Column:
    """組 of an initial; 來, 日 and 以 have none."""
    return classify(initial, V.INITIAL_GROUPS)


def rhyme_group(rhyme: Column) -> Column:
    """攝 of a rhyme."""
    return classify(rhyme, V.RHYME_GROUPS)


def initial_ordinal(initial: Column) -> Column:
    """母號: 1-38."""
    return ordinal_encode(initial, V.INITIALS)


def rhyme_group_ordinal(rhyme: Column) -> Column:
    """攝號: 1-16, from the rhyme."""
    return classify(rhyme, [(i, members) for i, (_, members) in enumerate(V.RHYME_GROUPS, 1)]).cast("int")


def rhyme_ordinal(rhyme: Column) -> Column:
    """韻號: 1-58; 諄, 桓 and 戈 have none."""
    return ordinal_encode(rhyme, V.ORDERED_RHYMES)


def position_description(initial: Column, openness: Column, division: Column,
                         chongniu: Column, rhyme: Column, tone: Column) -> Column:
    """音韻描述, e.g. 見開三B支平: the six position fields with no separator.

    A NULL openness or chongniu counts as empty; any other NULL part (such as a
    division outside 1-4) makes the whole description NULL.
    """
    return F.concat(initial, F.coalesce(openness, F.lit("")), division_label(division),
                    F.coalesce(chongniu, F.lit("")), rhyme, tone)


def tone_order(tone: Column) -> Column:
    """Sort key of a tone: 平 上 去 入 first, in that order, then any other tone."""
    return F.coalesce(ordinal_encode(tone, V.TONES), F.lit(len(V.TONES) + 1))


def openness_order(openness: Column) -> Column:
    """Sort key of openness: 開, then 合, then neutral (NULL) and anything else."""
    return F.coalesce(ordinal_encode(openness, V.OPENNESS_VALUES), F.lit(len(V.OPENNESS_VALUES) + 1))


_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def has_edge_white_space(col: Column) -> Column:
    """True when the text starts or ends with a Unicode White_Space character."""
    return col.rlike(r"^\p{IsWhite_Space}|\p{IsWhite_Space}\z")


def strip_white_space(col: Column) -> Column:
    """Remove Unicode White_Space (U+3000 included) from both ends."""
    return F.regexp_replace(col, _EDGE_WHITE_SPACE, "")
