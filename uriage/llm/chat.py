"""Format conversations as marked-up training text, and read them back.

Each turn is opened by a control string for its role and closed by another.
A text is a list of typed parts: plain text stays, and an image, audio clip or
document becomes a placeholder as long as the tokens it takes up, while its
reference is recorded in order. Control strings inside texts are escaped, so a
text can never open or close a turn, and every text can be read back unchanged.

All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Control characters that mark turns and escapes; in a text they are written as ESCAPE and a letter.
OPEN, CLOSE, ESCAPE = "\x02", "\x03", "\x1b"
_ESCAPED = {ESCAPE: "e", OPEN: "o", CLOSE: "c"}  # ESCAPE comes first
#: Strings of common chat templates that must not appear as such inside a text; cut by ESCAPE and "." after their first character.
CONTROL_STRINGS = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "</s>", "<s>", "<|")
#: Tokens that one attachment takes up, by the kind of part.
PART_TOKENS = {"image": 16, "audio": 8, "document": 32}


def escape(text: Column) -> Column:
    for mark, letter in _ESCAPED.items():
        text = F.replace(text, F.lit(mark), F.lit(ESCAPE + letter))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + ESCAPE + "." + control[1:]))
    return text


def unescape(text: Column) -> Column:
    text = F.replace(text, F.lit(ESCAPE + "."), F.lit(""))
    for mark, letter in reversed(_ESCAPED.items()):
        text = F.replace(text, F.lit(ESCAPE + letter), F.lit(mark))
    return text


def flatten_parts(parts: Column) -> Column:
    """``text, attachments, n_tokens`` of an array of parts ``(type, text, ref)``, in order.

    Text parts give their escaped text. Any other part gives ``[type n]`` between escape
    marks, where n counts attachments, and its reference; its tokens come from
    ``PART_TOKENS`` (0 for an unknown type). A null part or text counts as empty.
    """
    tokens = F.create_map(*[F.lit(x) for pair in PART_TOKENS.items() for x in pair])
    empty = F.struct(F.lit("").alias("text"), F.array().cast("array<string>").alias("attachments"), F.lit(0).cast("long").alias("n_tokens"))

    def visit(done: Column, part: Column) -> Column:
        plain = part["type"].isNull() | (part["type"] == "text")
        number = (F.size(done["attachments"]) + 1).cast("string")
        holder = F.concat(F.lit(ESCAPE + "<"), escape(part["type"]), F.lit(" "), number, F.lit(ESCAPE + ">"))
        return F.struct(
            F.concat(done["text"], F.when(plain, escape(F.coalesce(part["text"], F.lit("")))).otherwise(holder)).alias("text"),
            F.when(plain, done["attachments"]).otherwise(F.concat(done["attachments"], F.array(F.coalesce(part["ref"], F.lit(""))))).alias("attachments"),
            (done["n_tokens"] + F.when(plain, 0).otherwise(F.coalesce(F.try_element_at(tokens, part["type"]), F.lit(0)))).alias("n_tokens"),
        )

    return F.aggregate(F.coalesce(parts, F.array().cast("array<struct<type:string,text:string,ref:string>>")), empty, visit)


def format_turns(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` with ``formatted``, ``attachments``, ``n_tokens``, ``loss_start`` and ``loss_chars``.

    A row has ``conv_id, turn, role`` and either ``parts`` or a plain ``text``. The loss mask
    covers the escaped text of assistant turns: ``loss_chars`` characters of ``formatted``
    from ``loss_start`` (0-based); in other turns it is empty. A null role is written as an
    empty one. Turns are formatted row by row, so a conversation of any length needs no
    task of its own.
    """
    part = F.struct(F.lit("text").alias("type"), F.col("text").alias("text"), F.lit(None).cast("string").alias("ref"))
    parts = F.col("parts") if "parts" in turns.columns else F.array(part)
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ESCAPE + "n"))  # a line break ends the role
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    flat = turns.withColumn("_flat", flatten_parts(parts)).withColumn("_head", head)
    spoken = F.coalesce(F.col("role") == "assistant", F.lit(False))
    return flat.select(
        "conv_id", "turn",
        F.concat("_head", "_flat.text", F.lit(CLOSE)).alias("formatted"),
        "_flat.attachments", "_flat.n_tokens",
        F.length("_head").alias("loss_start"),
        F.when(spoken, F.length("_flat.text")).otherwise(0).alias("loss_chars"),
    )


def conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, formatted, spans``: each conversation's turns joined in order, with its loss mask.

    ``spans`` lists ``(start, length)`` in characters of ``formatted``. Turns of one
    number follow by their text. Conversations without an id are one conversation.
    """
    before = Window.partitionBy("conv_id").orderBy("turn", "formatted", "loss_start", "loss_chars").rowsBetween(Window.unboundedPreceding, -1)
    placed = formatted.withColumn("_at", F.coalesce(F.sum(F.length("formatted")).over(before), F.lit(0)))
    span = F.when(F.col("loss_chars") > 0, F.struct((F.col("_at") + F.col("loss_start")).alias("start"), F.col("loss_chars").alias("length")))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_at", "formatted"))), lambda t: t["formatted"]), "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("spans"),
    )


def read_back(text: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation; placeholders stay in their text."""
    turns = F.filter(F.split(text, CLOSE), lambda t: t != "")
    cut = lambda t: F.instr(t, "\n")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(F.substring(t, F.lit(2), cut(t) - 2), F.lit(ESCAPE + "n"), F.lit("\n"))).alias("role"),
        unescape(F.substring(t, cut(t) + 1, F.length(t))).alias("text"),
    ))


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")
