"""Conversations as training text, checked by reading the text back.

Each turn stands between two control strings that show its role:

    [INST] a user's text [/INST]
    <s>an assistant's text</s>
    <<SYS>>a system text<</SYS>>
    <<ROLE name>>any other role's text<</ROLE>>

A text may hold control strings itself. A backslash after the first character disarms each
of them, one more where backslashes stand there already, so the text can be had back. Which
texts need it shows when they are rendered, parsed again and compared with the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.llm.tables import column

_MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
_OTHER = ("<<ROLE ", ">>", "<</ROLE>>")
_TURN = r"(?s)\[INST\] .*? \[/INST\]|<s>.*?</s>|<<SYS>>.*?<</SYS>>|<<ROLE [^>]*>>.*?<</ROLE>>"
_REST = r"(/?INST\]|/?s>|</?SYS>>|<ROLE |</ROLE>>)"


def escaped(text: Column) -> Column:
    """``text`` with all control strings disarmed."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _REST, "$1$2$3")


def _opening(role: Column) -> Column:
    named = F.concat(F.lit(_OTHER[0]), F.url_encode(role), F.lit(_OTHER[1]))
    for name, (opening, _) in _MARKS.items():
        named = F.when(role == name, F.lit(opening)).otherwise(named)
    return named


def _closing(role: Column) -> Column:
    end = F.lit(_OTHER[2])
    for name, (_, closing) in _MARKS.items():
        end = F.when(role == name, F.lit(closing)).otherwise(end)
    return end


def parsed(text: Column) -> Column:
    """The turns of a rendered text, as ``array<struct<role, text>>``."""

    def turn(raw: Column) -> Column:
        name = F.regexp_extract(raw, r"^<<ROLE ([^>]*)>>", 1)
        role, opening, closing = F.url_decode(name), F.length(name) + len(_OTHER[0] + _OTHER[1]), F.lit(len(_OTHER[2]))
        for known, (start, end) in _MARKS.items():
            is_known = F.startswith(raw, F.lit(start))
            role = F.when(is_known, F.lit(known)).otherwise(role)
            opening = F.when(is_known, F.lit(len(start))).otherwise(opening)
            closing = F.when(is_known, F.lit(len(end))).otherwise(closing)
        inner = F.substr(raw, opening + 1, F.length(raw) - opening - closing)
        return F.struct(role.alias("role"), unescaped(inner).alias("text"))

    return F.transform(F.regexp_extract_all(text, F.lit(_TURN), F.lit(0)), turn)


def formatted(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``text`` and ``loss``.

    ``loss`` lists the ``start`` (from 0) and ``length``, in characters, of what a model learns
    to say: the assistant's texts without their control strings. Turns are in the order of
    ``turn``, those that share a number by role and text, null first; repeated rows are
    repeated turns. A null text or role counts as empty. Rows with a null id are one conversation.

    Turns are rendered and checked one by one before they are put together. A conversation
    whose text doesn't read back as its turns would stop the job.
    """
    turns = conversations.select(
        column(conv_id).alias("conv_id"),
        column(turn).alias("turn"),
        F.coalesce(column(role), F.lit("")).alias("role"),
        F.coalesce(column(text), F.lit("")).alias("said"),
    )
    turns = turns.withColumns({"opening": _opening(F.col("role")), "closing": _closing(F.col("role"))})
    plain = F.concat("opening", "said", "closing")
    read = parsed(plain)
    same = (F.size(read) == 1) & (F.element_at(read, 1) == F.struct(F.col("role"), F.col("said").alias("text")))
    # A control string is disarmed even where the turn reads back with it.
    conflict = F.col("said").rlike(r"[\[<]" + _REST) | ~same
    turns = turns.withColumn("body", F.when(conflict, escaped(F.col("said"))).otherwise(F.col("said")))
    whole = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "said", "opening", "body", "closing"))).alias("turns")
    )
    whole = whole.withColumn(
        "text", F.array_join(F.transform("turns", lambda t: F.concat(t["opening"], t["body"], t["closing"])), "")
    )
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["said"].alias("text")))
    message = F.concat(F.lit("conversation does not read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null")))
    checked = F.when(parsed(F.col("text")) == source, F.col("text")).otherwise(F.raise_error(message))

    size = lambda t: F.length(t["opening"]) + F.length(t["body"]) + F.length(t["closing"])
    none = F.array().cast("array<struct<start:int,length:int>>")
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + size(t)).alias("at"),
            F.when(
                t["role"] == "assistant",
                F.concat(done["spans"], F.array(F.struct((done["at"] + F.length(t["opening"])).alias("start"), F.length(t["body"]).alias("length")))),
            ).otherwise(done["spans"]).alias("spans"),
        ),
    )
    return whole.select("conv_id", checked.alias("checked"), spans["spans"].alias("loss")).withColumnRenamed("checked", "text")


def read_back(texts: DataFrame) -> DataFrame:
    """What the rows of ``formatted`` say: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role,
    line break, text and line break for every turn), ``loss_chars`` and ``loss_sha256`` of the
    unescaped text under the loss mask, and ``formatted_chars``."""
    learnt = F.array_join(F.transform("loss", lambda s: unescaped(F.substr(F.col("text"), s["start"] + 1, s["length"]))), "")
    found = texts.select("conv_id", F.length("text").cast("long").alias("formatted_chars"), parsed(F.col("text")).alias("turns"), learnt.alias("learnt"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
