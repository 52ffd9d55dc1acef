"""Conversations as training text, with a mask for the loss, and back again.

A user's turn reads `[INST] text [/INST]`, an assistant's `text</s>`, and that of any other role
`[ROLE] role[TEXT] text [/ROLE]`. Every turn is rendered, parsed again and compared with its source;
one that doesn't come back as it was gets its control strings escaped: `[INST]` in a text then reads
`[\\INST]`, `[\\INST]` reads `[\\\\INST]`, and so on, which the parser undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NAMED = r"(?=(?:/?INST|/?ROLE|TEXT)\]|/s>)"
_CONTROL = r"[\[<]" + _NAMED
_TURN_END = r"(?<=\[/INST\]|\[/ROLE\]|</s>)"


def escaped(text: Column) -> Column:
    """One more backslash in every control string, escaped ones included."""
    return F.regexp_replace(text, r"([\[<]\\*+)" + _NAMED, r"$1\\")


def unescaped(text: Column) -> Column:
    """One backslash less in every escaped control string."""
    return F.regexp_replace(text, r"([\[<]\\*)\\" + _NAMED, "$1")


def rendered(role: Column, text: Column) -> Column:
    return (F.when(role == "user", F.concat(F.lit("[INST] "), text, F.lit(" [/INST]")))
            .when(role == "assistant", F.concat(text, F.lit("</s>")))
            .otherwise(F.concat(F.lit("[ROLE] "), role, F.lit("[TEXT] "), text, F.lit(" [/ROLE]"))))


def parsed(turn: Column) -> Column:
    """(role, text) of one rendered turn; null where it breaks the grammar."""
    def between(before: str, after: str) -> Column:
        return F.substr(turn, F.lit(len(before) + 1), F.length(turn) - len(before) - len(after))

    def source(role: Column, text: Column) -> Column:
        whole = ~role.rlike(_CONTROL) & ~text.rlike(_CONTROL)
        return F.when(whole, F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))

    other = between("[ROLE] ", " [/ROLE]")
    cut = F.instr(other, "[TEXT] ")
    return (F.when(turn.startswith("[INST] ") & turn.endswith(" [/INST]"), source(F.lit("user"), between("[INST] ", " [/INST]")))
            .when(turn.startswith("[ROLE] ") & turn.endswith(" [/ROLE]") & (cut > 0),
                  source(F.substr(other, F.lit(1), cut - 1), F.substr(other, cut + len("[TEXT] "))))
            .when(turn.endswith("</s>"), source(F.lit("assistant"), between("", "</s>"))))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order, as an array of (role, text)."""
    return F.transform(F.filter(F.split(formatted, _TURN_END, -1), lambda turn: turn != ""), parsed)


def masked_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order, without escapes."""
    data = formatted.cast("binary")
    return F.transform(loss, lambda span: unescaped(F.substr(data, span["start"] + 1, span["length"]).cast("string")))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """(conversation, formatted, loss): one row for each conversation, whose turns must fit in one row.

    `loss` lists the stretches of `formatted` that a model should learn to write, the assistant's texts,
    as (start, length) in UTF-8 bytes. Turns stand in order of `turn_col`, a null one first, ties by role
    and text; repeated rows are turns of their own. Null roles and texts are empty, and turns without a
    conversation make one conversation of their own. Texts of any length stay whole. An empty table gives
    no rows, and other columns are ignored.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    source = F.struct("role", "text")
    tries = F.array(rendered(F.col("role"), F.col("text")), rendered(escaped(F.col("role")), escaped(F.col("text"))))
    whole = F.filter(tries, lambda turn: parsed(turn).eqNullSafe(source))
    rows = rows.withColumn("part", F.element_at(whole, 1))
    size = F.octet_length("part").cast("long")
    before = Window.partitionBy("conv").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.select("conv", "part", F.coalesce(F.sum(size).over(before), F.lit(0)).alias("start"),
                         F.when(F.col("role") == "assistant", size - len("</s>")).alias("length"))
    parts = placed.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("start", "length", "part"))).alias("parts"))
    spans = F.filter("parts", lambda part: part["length"].isNotNull())
    return parts.select(F.col("conv").alias(conv_col), F.array_join("parts.part", "").alias("formatted"),
                        F.transform(spans, lambda part: F.struct(part["start"].alias("start"), part["length"].alias("length"))).alias("loss"))
