"""Format chat records of any known layout with one template.

Data sets store conversations as prompts with answers, as instructions with inputs, or as lists of messages, under
various names. The layout of each record, its nested field names, is hashed; the hash selects a declarative mapping
that turns the record into canonical turns. All of it is built-in functions on variant values, so one table may mix
layouts row by row.

The template marks a turn as `<|im_start|>role`, line feed, text, `<|im_end|>`, line feed. Inside texts a backslash is
put into each `<|` (and one more into each `<\\|`, `<\\\\|`, ...), so that no text can imitate a mark and every text can
be read back exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

#: Layout of a record -> SQL for its turns, as array<struct<role, text>>, given the record as variant `record`.
#: A layout is what schema_of_variant reports, without the types of plain values and without fields that no layout names;
#: fields are in alphabetical order.
MAPPINGS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": """
        transform(variant_get(record, '$.messages', 'array<struct<role string, content string>>'),
                  m -> named_struct('role', m.role, 'text', m.content))""",
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": """
        transform(variant_get(record, '$.conversations', 'array<struct<`from` string, value string>>'),
                  m -> named_struct('role', CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant'
                                            ELSE m.`from` END, 'text', m.value))""",
    "OBJECT<completion, prompt>": """
        array(named_struct('role', 'user', 'text', variant_get(record, '$.prompt', 'string')),
              named_struct('role', 'assistant', 'text', variant_get(record, '$.completion', 'string')))""",
    "OBJECT<prompt, response>": """
        array(named_struct('role', 'user', 'text', variant_get(record, '$.prompt', 'string')),
              named_struct('role', 'assistant', 'text', variant_get(record, '$.response', 'string')))""",
    "OBJECT<instruction, output>": """
        array(named_struct('role', 'user', 'text', variant_get(record, '$.instruction', 'string')),
              named_struct('role', 'assistant', 'text', variant_get(record, '$.output', 'string')))""",
    "OBJECT<input, instruction, output>": """
        array(named_struct('role', 'user', 'text', concat_ws('\\n', variant_get(record, '$.instruction', 'string'),
                                                             nullif(variant_get(record, '$.input', 'string'), ''))),
              named_struct('role', 'assistant', 'text', variant_get(record, '$.output', 'string')))""",
}


_NAMES = "|".join(sorted({n for known in MAPPINGS for n in re.findall("[a-z]+", known)}))
#: A field of another name, with what it holds if that holds nothing further, and the comma after it.
_OTHER_FIELD = rf"(?<=<|, )(?!(?:{_NAMES})(?:[,>]|: ))[^,<>:]+(?:: (?:ARRAY|OBJECT)<[^<>]*>)?(?:, |(?=>))"
#: Levels of fields inside other fields that are left out.
_DEPTH = 4


def layout(record: str | Column) -> Column:
    """The nested field names of a variant, without those that no known layout has, such as ids and sources."""
    names = F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY<|OBJECT<)[^,<>(]+(?:\([^)]*\))?", "")
    for _ in range(_DEPTH):
        names = F.regexp_replace(F.regexp_replace(names, _OTHER_FIELD, ""), ", (?=>)|(?<=ARRAY<)(?:ARRAY|OBJECT)<>", "")
    return names


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add `turns`, an array of (role, text), to records of any known layout.

    The variant column `record` holds the record; make it with parse_json from JSON text or with to_variant_object from
    a struct. Other fields of a record don't matter. A record that is null, has no messages or has an unknown layout
    gets null turns; a null role or text becomes empty. A column `turns` of the input is replaced.
    """
    fingerprint = F.xxhash64(layout("record"))
    turns = F.lit(None).cast("array<struct<role string, text string>>")
    for known, mapping in MAPPINGS.items():
        turns = F.when(fingerprint == F.xxhash64(F.lit(known)), F.expr(mapping)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t.role, F.lit("")).alias("role"),
                                                   F.coalesce(t.text, F.lit("")).alias("text")))
    return records.withColumn("turns", filled)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chat(chats: DataFrame) -> DataFrame:
    """Add `formatted`, the text of the whole chat, and `loss`, the stretches of it that a model learns to write.

    `loss` is an array of (start, length) in characters from 0, one for each assistant turn: its text, without marks.
    Roles are URL-encoded, which leaves ordinary names as they are. Null turns give null, no turns an empty text.
    """
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), F.url_encode(t.role), F.lit("\n")).alias("head"), escape(t.text).alias("text"),
        (t.role == "assistant").alias("learned")))
    chats = chats.withColumn("_parts", parts)
    formatted = F.array_join(F.transform("_parts", lambda p: F.concat(p.head, p.text, F.lit(END))), "")
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, length int>>").alias("loss"))

    def add(so_far: Column, part: Column) -> Column:
        start = so_far.at + F.length(part["head"])
        span = F.struct(start.alias("start"), F.length(part["text"]).alias("length"))
        return F.struct((start + F.length(part["text"]) + len(END)).alias("at"),
                        F.when(part["learned"], F.array_append(so_far["loss"], span)).otherwise(so_far["loss"]).alias("loss"))

    return (chats.withColumn("formatted", formatted)
            .withColumn("loss", F.aggregate("_parts", nothing, add)["loss"]).drop("_parts"))


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted chat, as canonical_turns gave them."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 2**30)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def read_loss(formatted: str, loss: str) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(F.col(formatted), s.start + 1, s.length))), "")


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format conversations stored one row per turn, and describe each from what reads back.

    `messages` has conv_id, turn, role and text. Turns are ordered by `turn`, null last, then by role and text.
    Returns per conversation: n_turns, turns_sha256 (role, line feed, text, line feed of each turn), loss_chars and
    loss_sha256 (text under the loss mask) and formatted_chars.
    """
    ordered = F.array_sort(F.collect_list(F.struct(
        F.isnull("turn").alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("content"))))
    records = (messages.groupBy("conv_id").agg(ordered.alias("rows"))
               .select("conv_id", F.to_variant_object(F.struct(
                   F.transform("rows", lambda m: F.struct(m.role.alias("role"), m.content.alias("content"))).alias("messages"))).alias("record")))
    chats = format_chat(canonical_turns(records)).select("conv_id", "formatted", "loss")
    read = chats.select("conv_id", F.length("formatted").alias("formatted_chars"), read_turns("formatted").alias("turns"),
                        read_loss("formatted", "loss").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
