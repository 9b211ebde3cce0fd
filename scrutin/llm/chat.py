"""Chat formatting of conversations with Spark expressions only.

A conversation becomes one string. Adjacent turns of one role share a message:

    <|im_start|>role
    text<|im_next|>text<|im_end|>

Control strings inside texts are escaped by a backslash after their ``<``, so
the turns can be read back exactly. The string is also given as segments, each
marked with whether a model is trained on it: the assistant's texts are,
headers and separators are not.

Turns are ordered by number; a null number comes first, and equal numbers are
ordered by role and text. A null text or role counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"
NOT_CONTROL = r"<(\\*)\|"


def escape(text: Column) -> Column:
    """Break every ``<|`` by a backslash; text that looks escaped already gets one more."""
    return F.regexp_replace(text, NOT_CONTROL, r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def format_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``<conversation>, formatted, segments``.

    ``segments`` is an array of (text, trained) whose texts joined give ``formatted``.
    """
    empty = F.lit("")
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), empty).alias("role"), F.coalesce(F.col(text), empty).alias("text"))
    grouped = df.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(one)).alias("_turns"))

    turns = F.col("_turns")
    opens = F.transform(turns, lambda t, i: F.when((i == 0) | (t["role"] != F.get(turns, i - 1)["role"]), i))
    grouped = grouped.withColumn("_first", F.filter(opens, lambda i: i.isNotNull()))

    first = F.col("_first")
    message = lambda i, k: F.struct(
        F.get(turns, i)["role"].alias("role"),
        F.transform(F.slice(turns, i + 1, F.coalesce(F.get(first, k + 1), F.size(turns)) - i), lambda t: t["text"]).alias("texts"),
    )
    grouped = grouped.withColumn("_messages", F.transform(first, message))

    no = F.lit(False)

    def segments(m: Column) -> Column:
        head = F.array(_segment(F.concat(F.lit(START), _escape_role(m["role"]), F.lit("\n")), no))
        trained = m["role"] == trained_role
        texts = F.flatten(
            F.transform(m["texts"], lambda t, i: F.array(_segment(F.when(i == 0, empty).otherwise(F.lit(NEXT)), no), _segment(escape(t), trained)))
        )
        return F.concat(head, texts, F.array(_segment(F.lit(END + "\n"), no)))

    parts = F.flatten(F.transform("_messages", segments))
    grouped = grouped.withColumn("segments", F.filter(parts, lambda s: s["text"] != ""))
    return grouped.select(conversation, F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments")


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    messages = F.split(formatted, r"<\|im_start\|>")
    messages = F.slice(messages, F.lit(2), F.size(messages) - 1)

    def turns(m: Column) -> Column:
        role = F.substring_index(m, "\n", 1)
        body = F.substring(m, F.length(role) + 2, F.length(m) - F.length(role) - 1 - len(END + "\n"))
        return F.transform(F.split(body, r"<\|im_next\|>"), lambda t: F.struct(_unescape_role(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def trained_text(segments: Column | str) -> Column:
    """All text a model is trained on, unescaped, in order."""
    segments = F.col(segments) if isinstance(segments, str) else segments
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
