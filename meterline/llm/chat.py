r"""Conversations as training text with marked turns, and a parser that reads them back.

A turn is written as `<turn ROLE>TEXT</turn>`. Texts stay as they are where the
parser recovers them; a turn that it would read otherwise, or that holds a
marker, is escaped: `\` becomes `\b`, `<` becomes `\l` and `>` becomes `\g`.
Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE = "<turn ", ">", "</turn>"
TRAINED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\g"), F.lit(">")), F.lit("\\b"), F.lit("\\"))


def parse_turns(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation, in order.

    A part between two closing markers that does not begin with an opening
    marker, or holds a second one, gives a turn of nulls.
    """
    def turn(part: Column) -> Column:
        role = F.substring_index(part, ROLE_END, 1)
        text = F.substring(part, F.length(role) + len(ROLE_END) + 1, F.length(part))
        sound = part.startswith(OPEN) & part.contains(ROLE_END) & ~text.contains(OPEN)
        return F.struct(F.when(sound, _unescape(F.substring(role, len(OPEN) + 1, F.length(role)))).alias("role"), F.when(sound, _unescape(text)).alias("text"))

    parts = F.split(formatted, CLOSE)
    return F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Write each conversation as one text, and mark the parts that count for the loss.

    Reads conv_id, turn, role and text; other columns are ignored. Returns one
    row per conversation: conv_id, formatted, and segments, an array of (text,
    loss) whose texts joined are `formatted`. Loss holds for assistants' texts,
    not for the markers around them. Rows go by turn, nulls first, then by role
    and text; repeated rows stay. Null roles and texts count as empty.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                                F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    plain = F.concat(F.lit(OPEN), "role", F.lit(ROLE_END), "text", F.lit(CLOSE))
    kept = parse_turns(plain) == F.array(F.struct("role", "text"))
    rows = rows.withColumn("as_is", F.coalesce(kept, F.lit(False)))
    written = F.struct("turn", "role", "text", *(F.when(F.col("as_is"), F.col(c)).otherwise(_escape(F.col(c))).alias(f"{c}_written") for c in ("role", "text")))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(written)).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        _segment(F.concat(F.lit(OPEN), t["role_written"], F.lit(ROLE_END)), F.lit(False)),
        _segment(t["text_written"], t["role"] == TRAINED_ROLE),
        _segment(F.lit(CLOSE), F.lit(False)))))
    return turns.select("conv_id", segments.alias("segments")).select("conv_id", _join("segments").alias("formatted"), "segments")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _join(segments: str | Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Turns and trained text of each conversation, read back from its formatted text, as counts and digests."""
    read = (format_conversations(conversations)
            .select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
                    F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"])), "").alias("trained")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
