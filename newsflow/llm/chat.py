"""Chat transcripts as training text, checked by reading every rendered turn back.

Grammar of a formatted conversation (names in capitals stand for text):

    conversation = turn*
    turn         = "### " ROLE ": " TEXT "</turn>" line feed

Role and text may hold anything. Where a plain turn would read back differently, its control
strings are broken up with backslashes, which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>\n"


def _escaped(part: Column) -> Column:
    part = F.replace(part, F.lit("\\"), F.lit("\\\\"))
    for control, broken in ((OPEN, "#\\## "), (AFTER_ROLE, ":\\ "), (CLOSE.strip(), "<\\/turn>")):
        part = F.replace(part, F.lit(control), F.lit(broken))
    return part


def unescape(part: Column) -> Column:
    """Take out the backslashes that escaping put in."""
    return F.regexp_replace(part, r"\\([\\/# ])", "$1")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(AFTER_ROLE), text, F.lit(CLOSE))


def parse_turns(formatted: Column) -> Column:
    """Read a formatted conversation back: array of ``role, text`` in order."""
    def turn(piece: Column) -> Column:
        role_end = F.locate(AFTER_ROLE, piece)
        return F.struct(
            unescape(F.substr(piece, F.lit(len(OPEN) + 1), role_end - len(OPEN) - 1)).alias("role"),
            unescape(F.substr(piece, role_end + len(AFTER_ROLE))).alias("text"))

    # What follows the last closing mark is not a turn.
    pieces = F.split(formatted, CLOSE)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_turns(turns: DataFrame) -> DataFrame:
    """Render each turn plainly if it reads back as it was, and with escapes otherwise.

    Adds ``formatted``. Null roles and texts are taken as empty. The job fails if a turn cannot be
    read back even when escaped, rather than write a wrong transcript.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    plain, escaped = _render(role, text), _render(_escaped(role), _escaped(text))
    return turns.withColumn("formatted", F.when(parse_turns(plain) == source, plain).otherwise(
        F.when(parse_turns(escaped) == source, escaped)
        .otherwise(F.raise_error(F.lit("a turn does not read back as it was written")))))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One training text per conversation: ``conv_id, formatted, loss_mask``.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn`` (nulls first), ties by
    role and text, and repeated rows stay. Rows without ``conv_id`` are one conversation.
    ``loss_mask`` has ``start, length`` in code points of ``formatted`` for the texts of the role to
    learn from, in order, without the marks around them. Other columns are ignored, and an empty
    table gives no rows.
    """
    pieces = (format_turns(turns.select("conv_id", "turn", "role", "text"))
              .withColumn("length", F.char_length("formatted").cast("long")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    head = F.locate(AFTER_ROLE, F.col("formatted")) + len(AFTER_ROLE) - 1
    row = F.struct(
        F.row_number().over(order).alias("n"), "formatted",
        F.when(F.col("role") == learn_from, F.struct(
            (before + head).alias("start"), (F.col("length") - head - len(CLOSE)).alias("length"))).alias("loss"))
    grouped = (pieces.select("conv_id", row.alias("row")).groupBy("conv_id")
               .agg(F.sort_array(F.collect_list("row")).alias("rows")))
    return grouped.select(
        "conv_id", F.array_join("rows.formatted", "").alias("formatted"),
        F.filter("rows.loss", lambda x: x.isNotNull()).alias("loss_mask"))


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the parts."""
    return F.array_join(F.transform(
        loss_mask, lambda m: unescape(F.substr(formatted, m.start + 1, m.length))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read all formatted conversations back and sum them up, one row per conversation.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn read back, and
    ``loss_sha256`` the text under the loss mask, so both can be compared with the source.
    """
    spoken = masked_text(F.col("formatted"), F.col("loss_mask"))
    return (format_conversations(turns)
            .withColumn("turns", parse_turns(F.col("formatted"))).withColumn("spoken", spoken)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256)
                    .alias("turns_sha256"),
                    F.char_length("spoken").cast("long").alias("loss_chars"),
                    F.sha2("spoken", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
