"""Format chats of text, image, audio and document parts into one training text each.

A message holds typed content parts.  A visitor turns each part into a piece
of the text: text parts are written out, all others become a placeholder, in
the order of the parts, and their reference and the tokens that a model spends
on them are recorded.  Everything runs in SQL functions.

A message reads ``<|role|>`` role ``<|text|>`` content ``<|end|>``.  Control
strings in texts and roles are made harmless by a backslash after their ``<``,
which ``unescape`` takes out again, so every text can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
PART_TYPE = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"


@dataclass(frozen=True)
class TokenCosts:
    """What attachments cost: a token for each image patch and each stretch of audio, a sum for each page."""

    patch: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024


def escape(text: Column) -> Column:
    r"""Put one more backslash between ``<`` and ``|``, whether or not some stand there."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A content of one text part, for messages that are plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text")))


def _expanded_tokens(part: Column, costs: TokenCosts) -> Column:
    def patches(side: Column) -> Column:
        return F.ceil(F.greatest(side, F.lit(0)) / costs.patch)

    tokens = {
        "image": patches(part.width) * patches(part.height),
        "audio": F.ceil(F.greatest(part.seconds, F.lit(0.0)) * costs.audio_tokens_per_second),
        "document": F.greatest(part.pages, F.lit(0)) * costs.tokens_per_page,
    }
    cost = F.lit(None).cast("long")
    for kind, count in tokens.items():
        cost = F.when(part.kind == kind, count.cast("long")).otherwise(cost)
    return F.when(part.kind.isin(*PLACEHOLDERS), F.coalesce(cost, F.lit(0)))


def _visit(part: Column, learned: Column, costs: TokenCosts) -> Column:
    """A part's piece of the text; for attachments with ``kind``, ``ref`` and ``tokens``."""
    written = escape(F.coalesce(part.text, F.lit("")))
    for kind, placeholder in PLACEHOLDERS.items():
        written = F.when(part.kind == kind, F.lit(placeholder)).otherwise(written)
    attached = F.coalesce(part.kind.isin(*PLACEHOLDERS), F.lit(False))
    return F.struct(
        written.alias("text"),
        (learned & ~attached).alias("loss"),
        F.when(attached, part.kind).alias("kind"),
        F.when(attached, part.ref).alias("ref"),
        _expanded_tokens(part, costs).alias("tokens"),
    )


def format_chats(
    messages: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    content_col: str = "content",
    learned_role: str = "assistant",
    costs: TokenCosts = TokenCosts(),
) -> DataFrame:
    """One row per conversation: the id, ``n_turns``, ``pieces``, ``attachments`` and ``expanded_tokens``.

    ``content_col`` is an array of parts: structs with any of the fields of
    ``PART_TYPE``.  ``pieces`` are ``text, loss`` in order; put together they are
    the conversation's text, and ``loss`` marks what is learned: the texts of
    ``learned_role``.  ``attachments`` are ``place`` (among all placeholders,
    from 0), ``kind``, ``ref`` and ``tokens``; ``expanded_tokens`` is their sum.

    Messages are ordered by turn, those of one turn by role and content; null
    turns come first.  Repeated messages are all kept.  A null role, text or
    content is empty, an unknown kind of part is taken as text, and missing
    sizes cost nothing.  Messages without an id form one conversation.  A
    conversation is one row, so it has to fit into one.
    """
    fields = [f.split(":")[0] for f in PART_TYPE[len("struct<") : -1].split(", ")]
    types = dict(f.split(": ") for f in PART_TYPE[len("struct<") : -1].split(", "))
    given = {f.name for f in messages.schema[content_col].dataType.elementType.fields}

    def whole(part: Column) -> Column:
        return F.struct(*[(part[f] if f in given else F.lit(None)).cast(types[f]).alias(f) for f in fields])

    rows = messages.select(
        F.col(id_col).alias("id"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.coalesce(F.col(role_col), F.lit("")).alias("role"),
            F.coalesce(F.transform(content_col, whole), F.array().cast(f"array<{PART_TYPE}>")).alias("content"),
        ).alias("message"),
    )
    chats = rows.groupBy("id").agg(F.array_sort(F.collect_list("message")).alias("messages"))

    def control(text: Column) -> Column:
        nothing = F.lit(None).cast("string")
        return F.struct(
            text.alias("text"), F.lit(False).alias("loss"), nothing.alias("kind"), nothing.alias("ref"),
            F.lit(None).cast("long").alias("tokens"),
        )

    def message_pieces(message: Column) -> Column:
        header = control(F.concat(F.lit(ROLE), escape(message.role), F.lit(TEXT)))
        parts = F.transform(message.content, lambda part: _visit(part, message.role == learned_role, costs))
        return F.concat(F.array(header), parts, F.array(control(F.lit(END))))

    pieces = chats.select(
        F.col("id").alias(id_col),
        F.size("messages").cast("long").alias("n_turns"),
        F.flatten(F.transform("messages", message_pieces)).alias("all"),
    )
    attached = F.filter("all", lambda p: p.kind.isNotNull())
    return pieces.select(
        id_col,
        "n_turns",
        F.transform("all", lambda p: F.struct(p.text.alias("text"), p.loss.alias("loss"))).alias("pieces"),
        F.transform(
            attached,
            lambda p, i: F.struct(i.alias("place"), p.kind.alias("kind"), p.ref.alias("ref"), p.tokens.alias("tokens")),
        ).alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda total, p: total + p.tokens).alias("expanded_tokens"),
    )


def formatted_text(pieces: Column) -> Column:
    """The text of a conversation."""
    return F.array_join(F.transform(pieces, lambda p: p.text), "")


def read_messages(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each message of a conversation's text; placeholders stay in the text."""

    def message(text: Column) -> Column:
        halves = F.split(text, r"<\|text\|>", 2)
        role = F.substring(halves[0], len(ROLE) + 1, 1 << 30)
        return F.struct(unescape(role).alias("role"), unescape(halves[1]).alias("text"))

    messages = F.split(formatted, r"<\|end\|>")  # nothing follows the last one
    return F.transform(F.slice(messages, 1, F.size(messages) - 1), message)


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p.loss), lambda p: unescape(p.text)), "")
