"""Chat formatting with Spark expressions only.

A conversation's turns are collected as structs, sorted, adjacent turns of one role are merged into one
message, and the messages are joined into a single training text::

    <|user|>first part<|and|>second part<|end|>
    <|assistant|>answer<|end|>

``<|and|>`` marks where a message was merged from two turns. Inside roles and texts ``~`` is written ``~0``
and ``<|`` is written ``~1`` (in roles ``|>`` is written ``~2``), so a text never contains a control string and everything can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AND, END = "<|and|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("~"), F.lit("~0")), F.lit("<|"), F.lit("~1"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("~1"), F.lit("<|")), F.lit("~0"), F.lit("~"))


def format_conversations(turns: DataFrame, *, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``turns`` has a row per turn: ``conv_id, turn, role, text``. ``loss_spans`` holds the start (from 0) and
    length, in code points of ``formatted``, of every text of ``learned_role``: the parts a model learns from.
    Null roles and texts count as empty and null turn numbers come first; turns with the same number are ordered
    by role and text, and repeated rows stay as turns of their own. Rows with a null ``conv_id`` form one
    conversation. An empty table gives an empty result; further columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def part(index: Column, one: Column) -> Column:
        """A turn as the texts before, of and after its words; a turn that goes on with the same role opens with AND."""
        merged, goes_on = (F.coalesce(F.get("turns", index + step)["role"] == one["role"], F.lit(False)) & (index + step >= 0)
                           for step in (-1, 1))
        return F.struct(
            F.when(merged, F.lit(AND)).otherwise(F.concat(F.lit("<|"), F.replace(escape(one["role"]), F.lit("|>"), F.lit("~2")), F.lit("|>"))).alias("opening"),
            escape(one["text"]).alias("body"),
            F.when(goes_on, F.lit("")).otherwise(F.lit(END)).alias("closing"),
            (one["role"] == learned_role).alias("learned"))

    parts = sorted_turns.select("conv_id", F.transform("turns", lambda one, i: part(i, one)).alias("parts"))
    none = F.array().cast("array<struct<start:bigint,length:bigint,learned:boolean>>")
    spans = F.aggregate(
        "parts", F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["opening"]) + F.length(p["body"]) + F.length(p["closing"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(p["opening"])).alias("start"), F.length(p["body"]).cast("long").alias("length"),
                p["learned"].alias("learned")))).alias("spans")),
        lambda done: done["spans"])
    return parts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["opening"], p["body"], p["closing"])), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"], s["length"])).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``, in their order and before any merging."""
    messages = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda m: m != "")
    return F.flatten(F.transform(messages, lambda m: F.transform(
        F.split(_body(m), r"<\|and\|>"),
        lambda text: F.struct(unescape(F.replace(_role(m), F.lit("~2"), F.lit("|>"))).alias("role"), unescape(text).alias("text")))))


def _role(message: Column) -> Column:
    return F.regexp_extract(message, r"(?s)\A<\|(.*?)\|>", 1)


def _body(message: Column) -> Column:
    return F.regexp_extract(message, r"(?s)\A<\|.*?\|>(.*)\z", 1)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped, with nothing between the parts."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
