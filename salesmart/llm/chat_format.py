r"""Render conversations as training text whose turns can always be read back.

A turn is written as ``### role: text``, a line break, ``</turn>`` and another
line break.  The grammar is deterministic: ``### `` and ``</turn>`` are control
strings unless a backslash stands before them.

Every turn goes through a round trip: it is rendered as it is, parsed again and
compared with its source.  Where the two differ (the text holds a control
string, or an escaped one), its control strings get one more backslash, which
parsing takes off again, so the second rendering always reads back identical.

All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "\n</turn>\n"
# A run of backslashes is read once, from its start.
_CONTROL = r"(?<!\\)(\\*+(?:### |</turn>))"
_ESCAPED = r"(?<!\\)\\(\\*+(?:### |</turn>))"


def escape(text: Column) -> Column:
    """Put one more backslash before every control string."""
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    """Take one backslash off every escaped control string."""
    return F.regexp_replace(text, _ESCAPED, "$1")


def render_turn(role: Column, text: Column) -> Column:
    """One turn as formatted text; ``role`` and ``text`` must already be safe."""
    return F.concat(F.lit("### "), role, F.lit(": "), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as array<struct<role, text>>.

    Splits at every end mark on a line of its own, then reads each piece's role
    up to the first ``: ``.  A piece that holds further control strings is NULL.
    """
    pieces = F.filter(F.split(formatted, END), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ": ", 1)
        text = F.substr(piece, F.length(role) + 3)
        clean = ~text.rlike(r"(?<!\\)(?:### |</turn>)") & piece.startswith("### ")
        return F.when(
            clean,
            F.struct(
                F.try_url_decode(F.substr(role, F.lit(5))).alias("role"),
                unescape(text).alias("text"),
            ),
        )

    return F.transform(pieces, turn)


def format_conversations(
    rows: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learned_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """One row per conversation: its formatted text, recovered turns and loss mask.

    - ``formatted``: all turns in ``turn`` order, ties by role, then text;
    - ``turns``: what parsing ``formatted`` gives back, array<struct<role, text>>;
    - ``segments``: ``formatted`` cut into array<struct<text, loss>>; ``loss`` is
      true on the texts of ``learned_roles`` and nowhere else.

    NULL texts and roles count as empty, NULL turns come first, and rows with a
    NULL conversation form one conversation of their own.  Repeated rows stay.
    A conversation is one row of output, so it has to fit in a task.
    """
    source_role = F.coalesce(F.col(role), F.lit(""))
    source_text = F.coalesce(F.col(text), F.lit(""))
    # Encoding leaves plain words as they are and keeps marks out of odd roles.
    safe_role = F.url_encode(source_role)
    read_back = parse_turns(render_turn(safe_role, source_text))
    same = (F.size(read_back) == 1) & F.coalesce(
        read_back[0] == F.struct(source_role.alias("role"), source_text.alias("text")),
        F.lit(False),
    )
    body = F.when(same, source_text).otherwise(escape(source_text))
    turns = rows.select(
        F.col(conversation).alias("_conversation"),
        F.struct(
            F.col(turn).alias("turn"), source_role.alias("source"),
            safe_role.alias("role"), body.alias("text"),
        ).alias("_turn"),
    )
    learned = F.array(*[F.lit(r) for r in learned_roles])

    def segments(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit("### "), t["role"], F.lit(": ")).alias("text"),
                     F.lit(False).alias("loss")),
            F.struct(t["text"].alias("text"), F.array_contains(learned, t["source"]).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    return (
        turns.groupBy("_conversation")
        .agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
        .select(
            F.col("_conversation").alias(conversation),
            F.flatten(F.transform("_turns", segments)).alias("segments"),
        )
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
        .withColumn("turns", parse_turns(F.col("formatted")))
    )
