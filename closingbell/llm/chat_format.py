"""Chat formatting from event logs, with SQL functions only.

A log holds one row per event of a conversation: ``open`` starts a message,
``delta`` appends streamed text to it, ``edit`` replaces its text and
``regenerate`` discards it, to be streamed anew. Events are folded into final
messages per turn, then the messages of a conversation are rendered.

What the model reads is marked ``[INST]role<line break>text[/INST]``, what it
writes ``<s>role<line break>text</s>``. Marks inside a text get a ``~`` after
their first character (one more if they have some), which reading back undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READ_MARKS, WRITE_MARKS = ("[INST]", "[/INST]"), ("<s>", "</s>")
WRITER = "assistant"
_MARK = r"(/?(?:s>|INST\]))"
_END_OF_TURN = r"\[/INST\]|</s>"


def escape(text: Column) -> Column:
    """Make every mark inside a text harmless."""
    return F.regexp_replace(text, rf"([<\[])(~*){_MARK}", "$1~$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])~(~*){_MARK}", "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Fold the events of each turn into its final messages.

    ``events`` has ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and
    ``text``. Returns ``conv_id``, ``turn`` and ``messages``, an array of
    ``role`` and ``text``: one message per ``open`` event, in the order of
    ``seq``. Events before a turn's first ``open`` belong to no message and
    are dropped with it. A null text is empty.

    A turn's events meet in one task, not a conversation's.
    """
    entry = F.struct("seq", (F.col("kind") != "open").alias("later"), "role", "kind", F.coalesce("text", F.lit("")).alias("text"))
    turns = events.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list(entry)).alias("log"))
    numbered = turns.withColumn(
        "opens", F.array_compact(F.transform("log", lambda e, i: F.when(e["kind"] == "open", i + 1)))
    )

    def message(opened: Column, k: Column) -> Column:
        after = F.coalesce(F.get(F.col("opens"), k + 1), F.size("log") + 1)
        own = F.slice("log", opened, after - opened)
        # The text is what the last event that sets it says, and every delta after that.
        settings = F.transform(own, lambda e, i: F.when(e["kind"] != "delta", i + 1))
        lasting = F.slice(own, F.array_max(settings), F.size(own))
        text = F.transform(lasting, lambda e: e["text"])
        return F.struct(F.get(own, F.lit(0))["role"].alias("role"), F.array_join(text, "").alias("text"))

    return numbered.select("conv_id", "turn", F.transform("opens", message).alias("messages"))


def _render(message: Column) -> Column:
    """A message as segments, each with a flag: whether the model learns to write it."""
    role = F.replace(F.coalesce(message["role"], F.lit("")), F.lit("\n"), F.lit(" "))
    written = role == WRITER

    def mark(i: int) -> Column:
        return F.when(written, WRITE_MARKS[i]).otherwise(READ_MARKS[i])

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return F.array(
        segment(F.concat(mark(0), escape(role), F.lit("\n")), F.lit(False)),
        segment(escape(message["text"]), written),
        segment(mark(1), F.lit(False)),
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """Render every conversation of an event log.

    Returns one row per ``conv_id``: ``formatted``, the text, and ``segments``,
    its pieces in order with ``loss``, true for what the model learns to
    write. Turns come in order, null last; a null role is an empty one; a line
    break in a role becomes a space. Null ids form one conversation. Equal
    rows are separate messages. Other columns are not read; an empty log gives
    no rows.
    """
    place = F.struct(F.col("turn").isNull().alias("last"), "turn", "messages")
    conversations = fold_events(events).groupBy("conv_id").agg(F.sort_array(F.collect_list(place)).alias("turns"))
    messages = F.flatten(F.transform("turns", lambda t: t["messages"]))
    rendered = conversations.select("conv_id", F.flatten(F.transform(messages, _render)).alias("segments"))
    return rendered.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """Read a formatted conversation back: an array with role, line break and text of each turn."""
    ended = F.split(formatted, _END_OF_TURN)
    turns = F.slice(ended, 1, F.size(ended) - 1)
    return F.transform(turns, lambda turn: unescape(F.regexp_replace(turn, r"^(\[INST\]|<s>)", "")))


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
