"""Apply chat templates to training conversations, using only built-in Spark functions.

A template defines the turn delimiters, the roles included in the loss, and a finite-state machine
whose state is either the start state or the previous role. Each turn is one transition, which is
validated and emits three segments: the header, the escaped text and the end delimiter.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.documents import text_or_empty
from tickerloom.operators.ordering import Running, scan_groups


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format, role transitions and loss mask for a conversation.

    A turn consists of ``turn_start``, the role, a newline, the text, ``turn_end`` and
    ``separator``. A conversation starts with one of ``first_roles``, follows ``next_roles`` and
    ends with one of ``last_roles``. The loss covers the text of ``loss_roles`` turns, plus their
    end delimiters if ``loss_on_end`` is set.
    """

    turn_start: str
    turn_end: str
    first_roles: Sequence[str]
    next_roles: Mapping[str, Sequence[str]]
    last_roles: Sequence[str]
    loss_roles: Sequence[str]
    separator: str = "\n"
    loss_on_end: bool = False

    def __post_init__(self):
        if any(
            len(delim) < 2 or "\\" in delim
            for delim in (self.turn_start, self.turn_end)
        ):
            raise ValueError(
                "to be escaped, a mark needs two characters and no backslash"
            )

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each delimiter."""
        delims = (self.turn_start, self.turn_end)
        prefixes = "|".join(
            f"{re.escape(delim[0])}(?={re.escape(delim[1:])})" for delim in delims
        )
        return F.regexp_replace(text, rf"\\|{prefixes}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether ``state`` can transition to ``role``. The start state is null."""
        allowed = F.when(state.isNull(), role.isin(*self.first_roles))
        for from_role, to_roles in self.next_roles.items():
            allowed = allowed.when(state == from_role, role.isin(*to_roles))
        return allowed.otherwise(False)

    def segments(self, role: Column, text: Column) -> Column:
        """Return one turn's segments as an array of ``(text, loss)`` structs."""
        is_loss_role = role.isin(*self.loss_roles)
        escaped_role = F.replace(self.escape(role), F.lit("\n"), F.lit("\\\n"))
        parts = [
            (F.concat(F.lit(self.turn_start), escaped_role, F.lit("\n")), F.lit(False)),
            (self.escape(text), is_loss_role),
            (
                F.lit(self.turn_end + self.separator),
                is_loss_role & F.lit(self.loss_on_end),
            ),
        ]
        return F.array(
            *[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts]
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs."""
        start = re.escape(self.turn_start)
        end = re.escape(self.turn_end + self.separator)
        turn_pattern = F.lit(
            rf"(?s){start}((?:[^\\\n]++|\\.)*+)\n(.*?){end}(?={start}|\z)"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    last_roles=("assistant",),
    loss_roles=("assistant",),
)


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format each turn as ``conv_id``, 0-based ``place``, ``role``, ``allowed`` and ``segments``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are distributed
    across tasks, so they can be any size. Every row is formatted, including duplicate and
    out-of-order turns. Null roles and texts become empty strings, null turn numbers sort last, and
    ties are broken by role, then text. Rows with a null ``conv_id`` form one conversation.
    """
    normalized = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    sort_keys = ["unnumbered", "turn", "role"]
    running_aggs = {
        "n_earlier": Running.count(),
        "previous": Running.max(F.struct(*sort_keys)),
    }
    return scan_groups(
        normalized, ["conv_id"], [*sort_keys, "text"], before=running_aggs
    ).select(
        "conv_id",
        F.zeroifnull("n_earlier").alias("place"),
        "role",
        template.allows(F.col("previous.role"), F.col("role")).alias("allowed"),
        template.segments(F.col("role"), F.col("text")).alias("segments"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Format each conversation as ``conv_id``, ``text``, ``segments`` and validation results.

    ``first_bad_turn`` is the position of the first invalid transition. A conversation is ``valid``
    if it has none and ends in an accepting state. Each conversation is aggregated into a single
    row; use :func:`format_turns` instead if one could be too large for that.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "segments")))
    by_conversation = format_turns(turns, template).groupBy("conv_id")
    conversations = by_conversation.agg(
        F.flatten(sorted_turns["segments"]).alias("segments"),
        F.min(F.when(~F.col("allowed"), F.col("place"))).alias("first_bad_turn"),
        F.max_by("role", "place").isin(*template.last_roles).alias("accepted"),
    )
    return conversations.select(
        "conv_id",
        F.concat_ws("", "segments.text").alias("text"),
        "segments",
        (F.col("first_bad_turn").isNull() & F.col("accepted")).alias("valid"),
        "first_bad_turn",
    )


def audit_formatting(
    formatted: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse the formatted output and compute checksums of its turns and its loss text."""
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = formatted.withColumns(
        {
            "turns": template.parse(F.col("text")),
            "learnt": template.unescape(F.concat_ws("", loss_texts)),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
        "first_bad_turn",
    )
