"""Chat formatting of conversations whose messages have typed content parts.

A message is a list of parts: text, or an image, audio clip or document that is only referred
to. The parts are flattened in order: text is escaped, an attachment becomes a placeholder, and
its reference and the tokens it will expand to are recorded. The template marks turns:

    <|im_start|>role
    content<|im_end|>

In texts every ``<|`` gets a backslash in between, so no text can hold a control string, and
reading takes it out again. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART_TYPE = "array<struct<kind: string, text: string, reference: string, tokens: int>>"
#: Tokens that an attachment expands to where its part doesn't say.
ATTACHMENT_TOKENS = {"image": 256, "audio": 128, "document": 512}


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|``, ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on one line, so its line feeds are written as %0A."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def text_parts(text: Column) -> Column:
    """A message that is one text, as parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"),
                            F.lit(None).cast("int").alias("tokens"))).cast(PART_TYPE)


def flatten_parts(parts: Column, tokens: Mapping[str, int] = ATTACHMENT_TOKENS) -> tuple[Column, Column]:
    """The content of a message and its attachments (kind, reference, tokens), both in part order.

    Null parts and texts are empty. A part of another kind is an error.
    """
    def visit(part: Column) -> Column:
        shown = F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
        for kind in tokens:
            shown = shown.when(part["kind"] == kind, f"<|{kind}|>")
        return F.when(part.isNull(), "").otherwise(
            shown.otherwise(F.raise_error(F.concat(F.lit("unknown part kind "), F.coalesce(part["kind"], F.lit("null"))))))

    def record(part: Column) -> Column:
        expanded = F.coalesce(part["tokens"], *[F.when(part["kind"] == k, F.lit(n)) for k, n in tokens.items()])
        return F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"), expanded.alias("tokens"))

    parts = F.coalesce(parts, F.array().cast(PART_TYPE))
    return (F.array_join(F.transform(parts, visit), ""),
            F.transform(F.filter(parts, lambda part: part["kind"].isin(list(tokens))), record))


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation from ``messages`` (conv_id, turn, role, parts).

    Returns conv_id, ``formatted``, ``loss_spans`` (start from 0 and length in code points of each
    content of role ``learn_from``) and ``attachments`` in order. Messages are ordered by turn, nulls
    first, then by role and content; repeated rows are messages of their own. A null role is
    empty; rows with a null conv_id are one conversation. A formatted conversation is one value, up to Spark's 2 GB; an empty
    table gives an empty one. Other columns are ignored.
    """
    content, attachments = flatten_parts(F.col("parts"))
    head = F.concat(F.lit(START), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = messages.select("conv_id", "turn", "role", content.alias("content"), attachments.alias("attachments"), head.alias("head"))
    turns = turns.withColumn("size", F.char_length("head") + F.char_length("content") + len(END))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    earlier = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.when(F.col("role") == learn_from, F.struct(
        (earlier + F.char_length("head")).alias("start"), F.char_length("content").cast("long").alias("length")))
    turns = turns.select("conv_id", F.struct(
        F.row_number().over(order).alias("at"), F.concat("head", "content", F.lit(END)).alias("shown"),
        span.alias("span"), "attachments").alias("turn"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select(
        "conv_id", F.array_join("turns.shown", "").alias("formatted"),
        F.filter("turns.span", lambda x: x.isNotNull()).alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped; attachments show as placeholders."""
    def turn(shown: Column) -> Column:
        role = F.substring_index(shown, "\n", 1)
        text = F.substring(shown, F.char_length(role) + 2, F.char_length(shown) - F.char_length(role) - 1 - len(END))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def read_spans(formatted: Column, spans: Column) -> Column:
    """The unescaped texts under ``spans``, joined."""
    return F.array_join(F.transform(spans, lambda x: unescape(
        F.substring(formatted, (x["start"] + 1).cast("int"), x["length"].cast("int")))), "")
