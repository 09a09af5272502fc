"""Chat formatting: conversations as one training string each, with a mask for the loss.

Turns are collected per conversation, sorted, merged where the same role speaks twice in
a row, and joined with control strings, all in Spark expressions::

    <|turn|>user<|text|>How are you?<|end|><|turn|>assistant<|text|>Fine.<|part|>And you?<|end|>

``<|part|>`` parts the texts of merged turns. Within roles and texts, each ``<|`` gets a
backslash after its ``<``, and one more where there are some already, so no text can
forge a control string and every text can be read back exactly.

A conversation is one training example, so its turns do come together in one row; how
many conversations there are, or how alike, makes no difference to any task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _starts(lengths: Column) -> Column:
    """For an array of lengths, where each element begins once they are laid end to end."""
    summed = F.aggregate(
        lengths, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda done, n: F.struct((done["at"] + n).alias("at"), F.concat(done["starts"], F.array(done["at"])).alias("starts")))
    return summed["starts"]


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """(conv_id, formatted, loss) from rows (conv_id, turn, role, text).

    ``loss`` lists (start, length), in code points of ``formatted``, of the texts that
    ``learned_role`` says: the places on which a model is trained. A missing role or text
    counts as empty. Turns with equal or missing numbers are ordered by role and text,
    missing numbers first; repeated rows are turns of their own; rows without a
    conversation id form one conversation. Other columns are left out.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    held = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    # A merged turn begins wherever the role differs from that of the turn before.
    begins = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.element_at("turns", i)["role"] != F.element_at("turns", F.greatest(i - 1, F.lit(1)))["role"]))
    held = held.select("conv_id", "turns", begins.alias("begins"))
    ends = F.concat(F.slice("begins", F.lit(2), F.size("begins")), F.array(F.size("turns") + 1))
    merged = F.transform(
        F.arrays_zip(F.col("begins").alias("begin"), ends.alias("end")),
        lambda r: F.struct(
            F.element_at("turns", r["begin"])["role"].alias("role"),
            F.transform(F.slice("turns", r["begin"], r["end"] - r["begin"]), lambda t: escape(t["text"])).alias("texts")))
    held = held.select("conv_id", merged.alias("merged"))
    # Each text becomes a piece: what stands before it, the text, what stands after it.
    pieces = F.flatten(F.transform("merged", lambda m: F.transform(m["texts"], lambda text, i: F.struct(
        F.when(i == 0, F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT))).otherwise(F.lit(PART)).alias("head"),
        text.alias("text"),
        F.when(i == F.size(m["texts"]) - 1, F.lit(END)).otherwise(F.lit("")).alias("tail"),
        (m["role"] == learned_role).alias("learned")))))
    held = held.select("conv_id", pieces.alias("pieces"))
    held = held.select("conv_id", "pieces", _starts(F.transform(
        "pieces", lambda p: F.length(p["head"]) + F.length(p["text"]) + F.length(p["tail"]))).alias("starts"))
    placed = F.transform("pieces", lambda p, i: F.struct(
        (F.get("starts", i) + F.length(p["head"])).alias("start"), F.length(p["text"]).alias("length"),
        p["learned"].alias("learned")))
    return held.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], p["tail"])), "").alias("formatted"),
        F.transform(F.filter(placed, lambda p: p["learned"]), lambda p: F.struct(p["start"], p["length"])).alias("loss"))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns (role, text) of a formatted conversation, merged ones apart again."""
    bodies = F.filter(F.split(formatted, r"<\|turn\|>"), lambda part: part != "")
    return F.flatten(F.transform(bodies, lambda body: _read_merged(body)))


def _read_merged(body: Column) -> Column:
    role = F.substring_index(body, TEXT, 1)
    texts = F.substr(body, F.length(role) + len(TEXT) + 1, F.length(body) - F.length(role) - len(TEXT) - len(END))
    return F.transform(F.split(texts, r"<\|part\|>"),
                       lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))


def read_learned(formatted: str = "formatted", loss: str = "loss") -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(F.col(loss), lambda span: unescape(F.substr(F.col(formatted), span["start"] + 1, span["length"])))
