"""Conversations as training text with a loss mask. Only built-in functions are used.

A finite-state machine checks the order of the turns. Its state is the role that spoke last, so a
conversation of any length can be checked in slices, each entered in the state that the one before left.
Every turn emits the segments of a declarative template, each with its own loss flag. Whether the
result has a row per turn or per conversation, the texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bindledger.llm.frames import text_or_empty

ESCAPE = "\\"
# Turn numbers per slice of a conversation.
SLICE_TURNS = 1024


@dataclass(frozen=True)
class TurnOrder:
    """The machine: who may speak first, who may follow whom, and who may speak last."""

    opening: tuple[str, ...] = ("system", "user")
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("tool", "assistant"),
        }
    )
    closing: tuple[str, ...] = ("assistant",)

    def allows(self, state: Column, role: Column) -> Column:
        """Whether ``role`` may speak in ``state``, which is null before the first turn."""
        legal = F.when(state.isNull(), role.isin(*self.opening))
        for last, roles in self.transitions.items():
            legal = legal.when(state == last, role.isin(*roles))
        return legal.otherwise(False)

    def run(self, roles: Column) -> Column:
        """Feed the machine an array of roles. Returns its last ``state`` and the first ``fault``.

        The fault is the place, from 1, of the first role that may not speak; null if there is none.
        """

        def step(run: Column, role: Column) -> Column:
            steps = run["steps"] + 1
            fault = F.coalesce(
                run["fault"], F.when(~self.allows(run["state"], role), steps)
            )
            return F.struct(
                role.alias("state"), steps.alias("steps"), fault.alias("fault")
            )

        start = F.expr("struct(string(NULL) AS state, 0 AS steps, int(NULL) AS fault)")
        return F.aggregate(roles, start, step)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, the role, ``text_start``, the text, ``turn_end`` and ``separator``.

    The loss covers the texts of ``trained_roles``, and with ``train_on_turn_end`` their end marker.
    Within roles and texts a backslash is written ``\\0`` and the three markers ``\\1`` to ``\\3``, so
    no text can forge a turn, and all can be restored.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(
            not marker or ESCAPE in marker or marker[0].isdigit()
            for marker in self.markers
        ):
            raise ValueError(
                "a marker must not be empty, hold a backslash or start with a digit"
            )
        for (i, one), (j, other) in product(enumerate(self.markers), repeat=2):
            overlap = any(other.startswith(one[cut:]) for cut in range(1, len(one)))
            if overlap or (i != j and one in other) or one in self.separator:
                raise ValueError(
                    f"the marker {one!r} overlaps {other!r} or the separator"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The control strings."""
        return self.turn_start, self.text_start, self.turn_end

    def _escapes(self) -> list[tuple[Column, Column]]:
        return [
            (F.lit(plain), F.lit(f"{ESCAPE}{i}"))
            for i, plain in enumerate((ESCAPE, *self.markers))
        ]

    def escape(self, text: Column) -> Column:
        """Rewrite a text so that it holds no marker."""
        for plain, code in self._escapes():
            text = F.replace(text, plain, code)
        return text

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        for plain, code in reversed(self._escapes()):
            text = F.replace(text, code, plain)
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """One turn as an array of (text, loss)."""
        trained = role.isin(*self.trained_roles)
        untrained = F.lit(False)
        parts = [
            (
                F.concat(
                    F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
                ),
                untrained,
            ),
            (self.escape(text), trained),
            (F.lit(self.turn_end), trained if self.train_on_turn_end else untrained),
            (F.lit(self.separator), untrained),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Read a formatted conversation back as an array of (role, text)."""
        turn_start, text_start, turn_end = (rf"\Q{marker}\E" for marker in self.markers)
        turn = F.lit(f"(?s){turn_start}(.*?){text_start}(.*?){turn_end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn, 1),
            F.regexp_extract_all(formatted, turn, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def trained_text(self, segments: Column) -> Column:
        """All text under the loss mask, unescaped and joined in order."""
        trained = F.filter(segments, lambda segment: segment["loss"])
        return F.array_join(
            F.transform(trained, lambda segment: self.unescape(segment["text"])), ""
        )


def _turn_sort_key() -> Column:
    """What the turns of a conversation are sorted by."""
    return F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role")


def _fill_nulls(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id",
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )


def _with_states(turns: DataFrame) -> DataFrame:
    """Add the ``state`` in which each turn finds the machine."""
    turns = turns.withColumn("slice", F.floor(F.col("turn") / SLICE_TURNS))
    exits = turns.groupBy("conv_id", "slice").agg(
        F.max(F.struct("turn", "role"))["role"].alias("exit")
    )
    slices = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("slice"))
    # A row without a text stands in, at the head of each slice, for the last turn before it.
    entries = exits.select(
        "conv_id", "slice", F.lag("exit").over(slices).alias("role")
    ).dropna(subset="role")
    within = Window.partitionBy("conv_id", "slice").orderBy(
        F.isnotnull("text"), _turn_sort_key(), "text"
    )
    both = turns.unionByName(entries, allowMissingColumns=True)
    return both.withColumn("state", F.lag("role").over(within)).where(
        "text IS NOT NULL"
    )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    order: TurnOrder = TurnOrder(),
) -> DataFrame:
    """Check and format rows of (conv_id, turn, role, text), without gathering any conversation.

    Returns (conv_id, place, legal, segments) for every row, where ``place`` sorts the turns and holds
    their ``turn`` and ``role``. Turns that are not ``legal`` are formatted all the same.

    A null role or text is empty, and texts of any length are kept whole. Null turn numbers come last,
    and ties go by role and then by text. A repeated row is one more turn. Rows with a null
    id are one conversation. Other columns are ignored, and no rows give no rows.
    """
    role, text = F.col("role"), F.col("text")
    return _with_states(_fill_nulls(turns)).select(
        "conv_id",
        _turn_sort_key().alias("place"),
        order.allows(F.col("state"), role).alias("legal"),
        template.segments(role, text).alias("segments"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    order: TurnOrder = TurnOrder(),
) -> DataFrame:
    """Check and format turns as :func:`format_turns` does, odd cases included, into whole examples.

    Returns (conv_id, n_turns, valid, complete, first_illegal_turn, segments, formatted). It is
    ``valid`` if every turn is legal, and ``complete`` if it also ends with a closing role. An example
    is one row; for a conversation too long for that, store the turns instead.
    """
    in_order = F.sort_array(
        F.collect_list(_turn_sort_key().withField("text", F.col("text")))
    )
    run = F.col("run")
    valid = run["fault"].isNull()
    segments = F.transform(
        "turns", lambda turn: template.segments(turn["role"], turn["text"])
    )
    return (
        _fill_nulls(turns)
        .groupBy("conv_id")
        .agg(in_order.alias("turns"))
        .withColumn("run", order.run(F.col("turns.role")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            valid.alias("valid"),
            (valid & run["state"].isin(*order.closing)).alias("complete"),
            F.element_at("turns.turn", run["fault"]).alias("first_illegal_turn"),
            F.flatten(segments).alias("segments"),
        )
        .withColumn("formatted", F.array_join("segments.text", ""))
    )
