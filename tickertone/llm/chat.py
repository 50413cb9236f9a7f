"""Turn conversations into training examples, one for each assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"

# Strings that chat templates use for control; a text never shows them unescaped.
_CONTROL = r"(<|\[)(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|line>|/?INST\])"
_ESCAPED = r"(<|\[)\\(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|line>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string, one more where some are."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _header(role: Column) -> Column:
    # A role stands on one line: its line breaks become <line>.
    return F.concat(F.lit(TURN_START), F.replace(escape(role), F.lit("\n"), F.lit("<line>")), F.lit("\n"))


def reply_examples(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One example per assistant turn: all turns before it as context, and only that reply trainable.

    Returns the conversation id, ``example`` (position of its last turn, from
    1), ``formatted`` (the whole example), and ``loss_start`` and
    ``loss_length``, the characters of it that count in training.  Turns after
    the last reply close an example with nothing to train, so every
    conversation can be read back whole from its last example (``is_last``).

    Turns are ordered by turn number (null first); equal numbers by role, then
    text.  Null texts and roles are empty; repeated rows stay repeated; an empty
    table gives no examples.  Other columns are ignored.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    pieces = rows.select(
        "conv_id", "turn", "role", "text", _header(F.col("role")).alias("header"), escape(F.col("text")).alias("body")
    )
    piece = F.concat("header", "body", F.lit(TURN_END))
    examples = pieces.select(
        "conv_id", "role", "header", "body",
        F.row_number().over(order).alias("example"),
        F.lead(F.lit(1)).over(order).isNull().alias("is_last"),
        F.array_join(F.collect_list(piece).over(order.rowsBetween(Window.unboundedPreceding, -1)), "").alias("context"),
    ).where((F.col("role") == "assistant") | F.col("is_last"))
    trained = F.when(F.col("role") == "assistant", F.length("body")).otherwise(0)
    return examples.select(
        "conv_id", "example", "is_last",
        F.concat("context", "header", "body", F.lit(TURN_END)).alias("formatted"),
        (F.length("context") + F.length("header")).alias("loss_start"), trained.alias("loss_length"),
    )


def trained_text(formatted: Column, loss_start: Column, loss_length: Column) -> Column:
    """The text under an example's loss mask, as it was before formatting."""
    return unescape(F.substring(formatted, loss_start + 1, loss_length))


def read_turns(formatted: Column) -> Column:
    """The turns of an example as an array of ``role`` and ``text``."""
    marked = F.split(formatted, r"<\|im_end\|>\n", -1)
    turns = F.filter(marked, lambda part: part != "")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.replace(F.substring(head, len(TURN_START) + 1, F.length(head)), F.lit("<line>"), F.lit("\n"))
        text = F.substring(part, F.length(head) + 2, F.length(part))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read every conversation back from its examples and digest it.

    Per conversation: ``n_turns``; the SHA-256 of its turns (role, line break,
    text, line break each); characters and SHA-256 of all text under the loss
    masks in order; and ``formatted_chars`` over all its examples.
    """
    examples = reply_examples(turns)
    reply = trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length"))
    per_example = examples.select(
        "conv_id", "example", reply.alias("reply"), F.length("formatted").alias("chars"),
        F.when(F.col("is_last"), F.col("formatted")).alias("whole"),
    )
    read = per_example.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    ).select(
        "conv_id", "formatted_chars", read_turns(F.col("whole")).alias("turns"),
        F.array_join(F.transform("replies", lambda r: r["reply"]), "").alias("trained"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
