"""Chat formatting with DataFrame functions alone: a state machine checks the order of roles, and a
declarative template turns each conversation into text segments that carry a loss flag.

Control strings inside texts are escaped by a rule that can be undone: between ``<`` and ``|``,
where any number of backslashes may stand, one more backslash is written. No escaped text holds
``<|``, so only the template's own control strings can end a turn.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the roles that may follow each role, and the roles that are learned.

    ``turn_start`` and ``turn_end`` have to begin with ``<|``. ``follows`` maps a state, which is
    the last role or ``start``, to the roles allowed next; a conversation may end after ``final``.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def last_state(turns: Column, template: ChatTemplate) -> Column:
    """The machine's state after all turns, or null once a role came out of order."""
    moves = [F.lit(x) for state, roles in template.follows.items() for r in roles for x in (f"{state}>{r}", r)]
    allowed = F.create_map(*moves)
    return F.aggregate(turns, F.lit(START), lambda state, t: F.try_element_at(allowed, F.concat(state, F.lit(">"), t["role"])))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: id, ``in_order``, ``segments`` and ``formatted``.

    ``segments`` is an array of (text, loss) whose texts, joined, are ``formatted``. Null roles and
    texts read as empty. Turns are sorted by number, a null number first; turns that share a number
    follow each other by role and text, and repeated rows stay repeated turns. Conversations whose
    roles break the order are formatted too, with ``in_order`` false. Rows without a conversation id
    form one conversation of their own.
    """
    template = template or ChatTemplate()
    one = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    grouped = turns.select(F.col(id_col).alias("id"), one.alias("one")).groupBy("id").agg(F.sort_array(F.collect_list("one")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments_of(t: Column) -> Column:
        # a role is a single line without control strings once it is URL-encoded
        head = F.concat(F.lit(template.turn_start), F.url_encode(t["role"]), F.lit("\n"))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(f"{template.turn_end}\n"), F.lit(False)),
        )

    formatted = grouped.select(
        "id",
        F.coalesce(last_state(F.col("turns"), template).isin(*template.final), F.lit(False)).alias("in_order"),
        F.flatten(F.transform("turns", segments_of)).alias("segments"),
    )
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return formatted.withColumn("formatted", text).withColumnRenamed("id", id_col)


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The (role, text) turns of a formatted conversation, read back from its text."""
    template = template or ChatTemplate()
    pieces = F.split(formatted, rf"\Q{template.turn_end}\E\n")
    bodies = F.filter(pieces, lambda p: p.startswith(template.turn_start))

    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(template.turn_start) + 1), F.length(piece))
        line = F.instr(body, "\n")
        return F.struct(
            F.url_decode(F.substring(body, F.lit(1), line - 1)).alias("role"),
            unescape(F.substring(body, line + 1, F.length(body))).alias("text"),
        )

    return F.transform(bodies, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What a reader finds in the formatted conversations: turns, learned text and their digests."""
    done = format_conversations(turns, template)
    read = done.select(
        "conv_id",
        "in_order",
        read_turns(F.col("formatted"), template).alias("turns"),
        learned_text(F.col("segments")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "in_order",
    )
