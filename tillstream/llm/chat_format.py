"""Format conversations as training text with Spark expressions only.

The template, with markers that no escaped text can contain:

    <|turn|>user<|text|>first message<|end|>
    <|turn|>assistant<|text|>one answer<|next|>another answer<|end|>

Adjacent turns of one role are merged into one block, with ``<|next|>`` between
their texts. Only assistant texts are under the loss mask, which is a list of
spans in code points. In roles and texts ``<|`` becomes ``<\\|``, and any
backslashes that stood between the two characters already gain one more, so
reading the text back restores them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Text in which no marker can be found."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    learned: str = "assistant",
) -> DataFrame:
    """Return (conversation, formatted, loss_spans), one row per conversation.

    Turns are sorted by number, null first, and equal numbers by role and text.
    A null role or text counts as empty, and repeated rows are repeated turns.
    Rows with a null conversation form one. ``loss_spans`` has the start, from 0,
    and the length of each ``learned`` text in ``formatted``. A conversation
    becomes one string, so it has to fit into one row.
    """
    empty = F.lit("")
    one = F.struct(
        F.col(turn).alias("turn"), escape(F.coalesce(F.col(role).cast("string"), empty)).alias("role"),
        escape(F.coalesce(F.col(text).cast("string"), empty)).alias("text"),
    )
    grouped = turns.groupBy(F.col(conversation).alias("conversation")).agg(F.sort_array(F.collect_list(one)).alias("turns"))

    def piece(item: Column, at: Column) -> Column:
        """A turn's text with the marker before it and the one after it, if its block ends."""
        before, after = F.get("turns", at - 1)["role"], F.get("turns", at + 1)["role"]
        opening = F.when((at > 0) & (before == item["role"]), NEXT).otherwise(F.concat(F.lit(TURN), item["role"], F.lit(TEXT)))
        closing = F.when(after.eqNullSafe(item["role"]), "").otherwise(END)
        return F.struct(opening.alias("opening"), item["text"].alias("text"), closing.alias("closing"), item["role"].alias("role"))

    pieces = grouped.select("conversation", F.transform("turns", piece).alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def walk(done: Column, item: Column) -> Column:
        """Move on by one turn, and note where its text is if the model learns it."""
        begin = done["at"] + F.length(item["opening"])
        span = F.struct(begin.alias("start"), F.length(item["text"]).alias("length"))
        spans = F.when(item["role"] == learned, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct((begin + F.length(item["text"]) + F.length(item["closing"])).alias("at"), spans.alias("spans"))

    return pieces.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.transform("pieces", lambda x: F.concat(x["opening"], x["text"], x["closing"])), "").alias("formatted"),
        F.aggregate("pieces", start, walk, lambda x: x["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text), merged turns apart again."""

    def block(item: Column) -> Column:
        role = F.substring_index(item, TEXT, 1)
        body = F.substr(item, F.length(role) + len(TEXT) + 1, F.length(item) - F.length(role) - len(TEXT) - len(END))
        texts = F.split(body, r"<\|next\|>")
        return F.transform(texts, lambda x: F.struct(unescape(role).alias("role"), unescape(x).alias("text")))

    return F.flatten(F.transform(F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30), block))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, one span after the other."""
    return F.array_join(F.transform(spans, lambda x: unescape(F.substr(formatted, x["start"] + 1, x["length"]))), "")


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return their lengths and checksums.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_sha256`` and ``loss_chars`` the text that the model learns.
    """
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("back"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    lines = F.array_join(F.transform("back", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
