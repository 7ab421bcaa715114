"""Chat transcripts as training text, with a loss flag on every segment.

A template is data: the strings that mark a turn, the roles whose text is
trained on, and the transitions of a finite-state machine over roles that say
which turn orders are allowed. Formatting runs the machine over each
conversation and emits segments (text, loss). Joined, the segments are the
training text; `read_turns` gets the turns back from that text alone.

Everything is SQL functions over one row per conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as open + role + after_role + text + close.

    `moves` maps (state, role) to the next state; a pair that is not listed
    breaks the order. `start` is the first state and `ends` the allowed last ones.
    No mark may hold its own or another mark's first character further on.
    """

    open: str = "[INST]"
    after_role: str = "[/INST]"
    close: str = "</s>"
    trained_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    ends: tuple[str, ...] = ("answered",)
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "briefed",
        ("start", "user"): "asked",
        ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.open, self.after_role, self.close


BROKEN = "broken"


def _broken_marks(template: ChatTemplate, backslash: str) -> str:
    """Pattern of a mark's first character, if the rest of a mark follows it
    after `backslash` and any number of further backslashes."""
    heads = "".join(rf"\{head}" for head in sorted({mark[0] for mark in template.marks}))
    tails = "|".join(rf"\Q{mark[1:]}\E" for mark in template.marks)
    return rf"([{heads}]){backslash}(?=\\*(?:{tails}))"


def escape(text: Column, template: ChatTemplate) -> Column:
    """Break every mark inside a text by a backslash after its first character.

    A mark that is already broken by n backslashes gets n + 1, so `unescape` is
    exact. Texts without marks stay as they are.
    """
    return F.regexp_replace(text, _broken_marks(template, ""), r"$1\\")


def unescape(text: Column, template: ChatTemplate) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, _broken_marks(template, r"\\"), "$1")


def _next_state(state: Column, role: Column, template: ChatTemplate) -> Column:
    step = F.when(F.lit(False), F.lit(BROKEN))
    for (at, said), to in template.moves.items():
        step = step.when((state == at) & (role == said), F.lit(to))
    return step.otherwise(F.lit(BROKEN))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, n_turns, well_ordered, segments, formatted.

    Turns are taken in the order of `turn`; ties, repeated rows and null turn
    numbers (first) are ordered by role and text, so the result is the same on
    every run. A null text or role counts as empty. A conversation that breaks the
    turn order is formatted too and has well_ordered = false: the caller decides.
    A null conv_id is a conversation like any other. A conversation must fit in
    one row, as its training text does; other columns are ignored.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    last = F.aggregate("_turns", F.lit(template.start), lambda state, t: _next_state(state, t["role"], template))

    def emit(t: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.open), escape(t["role"], template), F.lit(template.after_role))
        return F.array(
            piece(head, F.lit(False)),
            piece(escape(t["text"], template), t["role"].isin(*template.trained_roles)),
            piece(F.lit(template.close), F.lit(False)),
        )

    return talks.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        last.isin(*template.ends).alias("well_ordered"),
        F.flatten(F.transform("_turns", emit)).alias("segments"),
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """array<struct<role, text>> read back from a formatted conversation."""
    after_open = F.split(formatted, rf"\Q{template.open}\E")
    parts = F.transform(
        F.slice(after_open, 2, F.greatest(F.size(after_open) - 1, F.lit(0))),
        lambda turn: F.split(turn, rf"\Q{template.after_role}\E|\Q{template.close}\E"),
    )
    return F.transform(parts, lambda p: F.struct(
        unescape(p[0], template).alias("role"), unescape(p[1], template).alias("text")
    ))


def trained_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The plain text under the loss flags, in order."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"], template)), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of the formatted conversations, taken from the output itself.

    turns_sha256 is over role, newline, text, newline of each turn read back from
    the training text; loss_chars and loss_sha256 are over the unescaped text under
    the loss flags; formatted_chars is the length of the training text.
    """
    said = F.array_join(F.transform(
        read_turns(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    ), "")
    trained = trained_text(F.col("segments"), template)
    return format_conversations(turns, template).select(
        "conv_id",
        F.size(read_turns(F.col("formatted"), template)).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "well_ordered",
    )
