"""Conversations as single texts for fine-tuning, and back.

Turns are put in order, neighbouring turns of one role become one block, and
blocks are joined with control strings around them::

    <s>[SYS]Be brief.[/SYS][INST]Hello![NEXT]Anyone there?[/INST]Yes.</s>

Control strings inside texts get a backslash after their first character, or
one more if they have some, so the original turns can be read back. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, NEXT, NAMED, TEXT = "<s>", "[NEXT]", "[ROLE]", "[TEXT]"
# What opens and closes a block of each role. Others are named: [ROLE]tool[TEXT]...[/ROLE].
BLOCKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
NAMED_END = "[/ROLE]"
# The role whose texts a model learns to write.
LEARNT = "assistant"

CONTROL = r"/?s>|/?(?:SYS|INST|ROLE)\]|(?:NEXT|TEXT)\]"
ONE_BLOCK = r"(?s)(?:\[SYS\]|\[INST\]|\[ROLE\])?.*?(?:\[/SYS\]|\[/INST\]|\[/ROLE\]|</s>)"


def escaped(text: str | Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescaped(text: str | Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def blocks(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``blocks`` of each conversation: runs of turns of one role,
    each with its ``role`` and ``texts`` in order."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    # Places where the role changes, and the end.
    role = F.col("turns.role")
    changes = ordered.withColumn("starts", F.filter(
        F.transform(F.arrays_zip(role.alias("now"), F.concat(F.array(F.lit(None).cast("string")), role).alias("before")),
                    lambda r, i: F.when(~r["now"].eqNullSafe(r["before"]), i)), lambda i: i.isNotNull()))
    return changes.select("conv_id", F.transform(F.slice("starts", 1, F.size("starts") - 1), lambda start, k: F.struct(
        F.get("turns", start)["role"].alias("role"),
        F.slice("turns", start + 1, F.get("starts", k + 1) - start)["text"].alias("texts"))).alias("blocks"))


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, the whole ``formatted`` text, and its
    ``segments`` in order, each with ``text`` and ``learnt``, the loss mask.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A null text or role is an empty one. Rows with equal ``turn`` are
    ordered by role, then text, and repeated rows are repeated turns; a null
    ``turn`` comes first. Rows without ``conv_id`` form one conversation. An empty
    table gives no rows. A conversation of any length is one row and one value.
    """
    def marks(role: Column) -> tuple[Column, Column]:
        opening, closing = F.concat(F.lit(NAMED), escaped(role), F.lit(TEXT)), F.lit(NAMED_END)
        for name, (start, end) in BLOCKS.items():
            opening, closing = F.when(role == name, start).otherwise(opening), F.when(role == name, end).otherwise(closing)
        return opening, closing

    segment = lambda text, learnt: F.struct(text.alias("text"), F.lit(learnt).alias("learnt"))

    def segments(block: Column) -> Column:
        opening, closing = marks(block["role"])
        texts = F.transform(block["texts"], escaped)
        whole = F.array(segment(F.concat(opening, F.array_join(texts, NEXT), closing), False))
        each = F.transform(texts, lambda text, i: F.array(
            segment(F.when(i > 0, NEXT).otherwise(""), False), segment(text, True)))
        return F.when(block["role"] == LEARNT, F.concat(F.flatten(each), F.array(segment(closing, False)))).otherwise(whole)

    joined = blocks(turns).select("conv_id", F.concat(
        F.array(segment(F.lit(BEGIN), False)), F.flatten(F.transform("blocks", segments))).alias("segments"))
    return joined.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def turns_of(text: str | Column) -> Column:
    """The turns of a formatted text in order, each with its ``role`` and ``text``."""
    def turns(block: Column) -> Column:
        role, opening, closing = F.lit(LEARNT), F.lit(""), F.lit(BLOCKS[LEARNT][1])
        for name, (start, end) in BLOCKS.items():
            if start:
                found = block.startswith(start)
                role, opening = F.when(found, name).otherwise(role), F.when(found, start).otherwise(opening)
                closing = F.when(found, end).otherwise(closing)
        named = block.startswith(NAMED)
        head = F.substring_index(block, TEXT, 1)
        role = F.when(named, unescaped(F.substr(head, F.lit(len(NAMED) + 1)))).otherwise(role)
        opening = F.when(named, F.concat(head, F.lit(TEXT))).otherwise(opening)
        closing = F.when(named, NAMED_END).otherwise(closing)
        body = F.substr(block, F.length(opening) + 1, F.length(block) - F.length(opening) - F.length(closing))
        return F.transform(F.split(body, r"\[NEXT\]"), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    inner = F.substr(text, F.lit(len(BEGIN) + 1))
    return F.flatten(F.transform(F.regexp_extract_all(inner, F.lit(ONE_BLOCK), F.lit(0)), turns))


def format_report(formatted_rows: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from their texts and masks."""
    learnt = F.transform(F.filter("segments", lambda s: s["learnt"]), lambda s: unescaped(s["text"]))
    read = formatted_rows.select("conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"),
                                 F.array_join(learnt, "").alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
