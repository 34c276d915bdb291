"""Chat conversations as training strings, with a loss mask and an exact way back.

A conversation becomes blocks of one speaker each::

    <|im_start|>role
    text<|im_next|>text of the same speaker's next turn<|im_end|>

Control strings inside a text get a backslash between ``<`` and ``|`` (one more where some stand
already), so a text can neither open nor close a block and ``unescape`` restores it exactly. The
string comes in segments marked with whether the model is trained on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.native import let

START, NEXT, END, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>", "<|im_line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_chats(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: (conv, formatted, segments).

    ``segments`` is an array of (text, loss) that join to ``formatted``; loss covers the texts of
    ``trained_role`` only, not the marks around them. Turns are sorted by number (null first), then
    role and text, so ties give the same string every time; repeated rows are turns of their own.
    A null text or role counts as empty. Rows without a conversation id form one conversation with
    a null id. A conversation must fit in one row, as its string does.
    """
    rows = turns.select(turns[conv].alias(conv), F.struct(
        turns[turn].alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"),
        F.coalesce(turns[text], F.lit("")).alias("text")).alias("row"))
    grouped = rows.groupBy(conv).agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def blocks(r: Column) -> Column:
        is_first = lambda x, i: F.coalesce(F.get(r, i - 1)["role"] != x["role"], F.lit(True))
        starts = F.filter(F.transform(r, lambda x, i: F.when(is_first(x, i), i)), lambda i: i.isNotNull())
        return let(starts, lambda s: F.transform(s, lambda begin, k: F.slice(
            r, begin + 1, F.coalesce(F.get(s, k + 1), F.size(r)) - begin)))

    def segments(block: Column) -> Column:
        speaker = F.get(block, F.lit(0))["role"]
        opening = F.concat(F.lit(START), F.replace(escape(speaker), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        said = F.flatten(F.transform(block, lambda x, i: F.array(
            _segment(F.when(i == 0, opening).otherwise(F.lit(NEXT)), F.lit(False)),
            _segment(escape(x["text"]), speaker == trained_role))))
        return F.concat(said, F.array(_segment(F.lit(END + "\n"), F.lit(False))))

    formed = grouped.select(conv, let(F.col("rows"), lambda r: F.flatten(F.transform(blocks(r), segments))).alias("segments"))
    return formed.select(conv, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string as an array of (role, text), in order."""
    pieces = F.split(formatted, r"<\|im_start\|>")

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.length(head) + 2, F.length(block) - F.length(head) - 2 - len(END))
        role = unescape(F.replace(head, F.lit(LINE), F.lit("\n")))
        return let(role, lambda r: F.transform(F.split(body, r"<\|im_next\|>"), lambda t: F.struct(
            r.alias("role"), unescape(t).alias("text"))))

    return F.flatten(F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turns))


def loss_text(segments: Column) -> Column:
    """All text that the loss covers, unescaped and joined without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
