"""Render conversations as training text with a loss mask, using only built-in column expressions.

A template defines the delimiters and a finite-state machine with a start state and one state per
role. Each turn moves the machine to that role's state, and disallowed transitions are reported as
violations. The machine therefore recovers immediately from an invalid turn, and a conversation of
any length can be validated in chunks.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are
ignored. Nothing is dropped or truncated: an invalid turn is still rendered and is flagged with its
``violation``. A null text or role is treated as empty. Rows with a null ``conv_id`` form a single
conversation. Null turn numbers sort last, and ties are broken by role and text. Empty input
produces empty output.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.expressions import any_of, explode_rows, first_matching_name
from homefeed.llm.spans import make_span
from homefeed.llm.tables import text_or_empty
from homefeed.operators.skew import HotGroups
from homefeed.operators.windows import GroupWindow

# An escape sequence is a backslash plus a digit: 0 for a backslash, 1 to 9 for a control string.
_ESCAPE_CHAR = "\\"
# Label prefix for roles not defined in the template; the hex-encoded role name follows it.
_UNKNOWN_ROLE = "?"


@dataclass(frozen=True)
class Role:
    """A conversation role, which is also the state machine's state after that role's turn.

    Attributes:
        label: the name shown in the turn header.
        followed_by: the roles allowed in the next turn.
        trained: whether this role's text is included in the loss mask.
        may_end: whether a conversation may end after this role's turn.
    """

    label: str
    followed_by: Sequence[str]
    trained: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, label, ``label_end``, escaped text and ``turn_end``.

    Attributes:
        roles: role definitions, keyed by the value of the ``role`` column.
        opened_by: the roles allowed in the first turn.
        controls: control strings that must be escaped in turn text. ``turn_end`` starts with one.
        train_on_turn_end: whether the loss mask also covers ``turn_end`` for trained roles.
    """

    roles: Mapping[str, Role]
    opened_by: Sequence[str]
    turn_start: str = "### "
    label_end: str = ": "
    turn_end: str = "</turn>\n"
    controls: Sequence[str] = ("</turn>", "###")
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        labels = [role.label for role in self.roles.values()]
        target_roles = {
            *self.opened_by,
            *(n for role in self.roles.values() for n in role.followed_by),
        }
        if not self.roles or not target_roles <= set(self.roles):
            raise ValueError(
                "every transition must lead to one of the template's roles"
            )
        if len(set(labels)) < len(labels) or not all(map(str.isalnum, labels)):
            raise ValueError("labels must be distinct, and made of letters and digits")
        if not re.fullmatch(r"[^\w?].*", self.label_end, re.DOTALL):
            raise ValueError(
                "label_end must start with something that no label can hold"
            )
        if len(self.controls) > 9 or not all(
            re.fullmatch(r"[^\\\d]+", c) for c in self.controls
        ):
            raise ValueError(
                "there can be nine control strings, without backslashes or digits"
            )
        header = self.turn_start + self.label_end
        end_markers = [
            c for c in self.controls if self.turn_end.startswith(c) and c not in header
        ]
        if not any(marker[0] not in marker[1:] for marker in end_markers):
            raise ValueError(
                "turn_end must start with a control string that marks nothing else"
            )

    def _escapes(self) -> list[tuple[Column, Column]]:
        reserved = (_ESCAPE_CHAR, *self.controls)
        return [
            (F.lit(text), F.lit(f"{_ESCAPE_CHAR}{code}"))
            for code, text in enumerate(reserved)
        ]

    def escape(self, text: Column) -> Column:
        """Escape control strings so that the text cannot inject a turn of its own."""
        for raw, escaped in self._escapes():
            text = F.replace(text, raw, escaped)
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        for raw, escaped in reversed(self._escapes()):
            text = F.replace(text, escaped, raw)
        return text

    def validate(self, turns_df: DataFrame) -> DataFrame:
        """Run the state machine, adding each turn's 1-based ``position`` and first ``violation``."""
        normalized_df = turns_df.select(
            "conv_id", "turn", text_or_empty("role"), text_or_empty()
        )
        windowed_df = GroupWindow(
            ["conv_id"],
            order=[F.isnull("turn"), "turn", "role", "text"],
            running={"position": F.lit(1)},
            previous={"state": "role", "previous_turn": "turn"},
            following={"next_role": "role"},
        ).apply(normalized_df, HotGroups.find(normalized_df, ["conv_id"]))

        state, role = F.col("state"), F.col("role")
        transitions = {None: self.opened_by} | {
            n: r.followed_by for n, r in self.roles.items()
        }
        is_allowed = any_of(
            state.eqNullSafe(src) & role.isin(*targets)
            for src, targets in transitions.items()
        )
        accepting_states = [name for name, spec in self.roles.items() if spec.may_end]
        violation = first_matching_name(
            {
                "unknown role": ~role.isin(*self.roles),
                "no turn number": F.isnull("turn"),
                "repeated turn number": F.col("turn") == F.col("previous_turn"),
                "role out of order": ~is_allowed,
                "ends too early": F.isnull("next_role") & ~role.isin(*accepting_states),
            }
        )
        return windowed_df.select(
            *normalized_df.columns, "position", violation.alias("violation")
        )

    def segments(self, turns_df: DataFrame) -> DataFrame:
        """Explode each turn into header, body and end rows (``part`` 0 to 2) with ``loss`` flags."""
        role = F.col("role")
        known_label = first_matching_name(
            {spec.label: role == name for name, spec in self.roles.items()}
        )
        label = F.coalesce(known_label, F.concat(F.lit(_UNKNOWN_ROLE), F.hex(role)))
        is_trained = any_of(
            role == name for name, spec in self.roles.items() if spec.trained
        )
        parts = (
            (
                F.concat(F.lit(self.turn_start), label, F.lit(self.label_end)),
                F.lit(False),
            ),
            (self.escape(F.col("text")), is_trained),
            (F.lit(self.turn_end), is_trained & F.lit(self.train_on_turn_end)),
        )
        rows = [
            {"part": F.lit(n), "text": t, "loss": loss}
            for n, (t, loss) in enumerate(parts)
        ]
        return self.validate(turns_df).select(
            "conv_id", "position", "violation", explode_rows(rows)
        )

    def render(self, turns_df: DataFrame, turns_per_piece: int = 256) -> DataFrame:
        """Render rows of ``conv_id``, ``piece``, ``text``, ``loss_spans`` and ``violations``.

        Conversations longer than ``turns_per_piece`` continue in pieces 1, 2 and so on to bound
        the row size. Spans are 0-based code point offsets into the piece's text.
        """
        piece = F.expr(f"(position - 1) div {turns_per_piece}")
        window = Window.partitionBy("conv_id", "piece").orderBy("position", "part")
        end_offset = F.sum(F.length("text")).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        segments_df = (
            self.segments(turns_df)
            .withColumn("piece", piece)
            .withColumn("end", end_offset)
        )
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("position", "part", "text"))
        )
        loss_span = F.when(
            F.col("loss"), make_span(F.col("end") - F.length("text"), F.col("end"))
        )
        return segments_df.groupBy("conv_id", "piece").agg(
            F.array_join(sorted_segments["text"], "").alias("text"),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
            F.sort_array(F.collect_set("violation")).alias("violations"),
        )

    def parse(self, text: Column) -> Column:
        """Parse rendered text back into an array of ``role`` and ``text`` structs."""

        def parse_turn(chunk: Column) -> Column:
            rest = F.substr(chunk, F.lit(len(self.turn_start) + 1))
            label = F.substring_index(rest, self.label_end, 1)
            known_role = first_matching_name(
                {name: label == spec.label for name, spec in self.roles.items()}
            )
            unknown_role = F.unhex(F.substr(label, F.lit(len(_UNKNOWN_ROLE) + 1))).cast(
                "string"
            )
            body = self.unescape(
                F.substr(rest, F.length(label) + len(self.label_end) + 1)
            )
            return F.struct(
                F.coalesce(known_role, unknown_role).alias("role"), body.alias("text")
            )

        return F.transform(
            F.array_remove(F.split(text, re.escape(self.turn_end)), ""), parse_turn
        )

    def masked_text(self, text: Column, loss_spans: Column) -> Column:
        """Unescape and concatenate the spans of rendered text that the loss mask covers."""

        def extract_span(span: Column) -> Column:
            start = (span["start"] + 1).cast("int")
            length = (span["end"] - span["start"]).cast("int")
            return self.unescape(F.substr(text, start, length))

        return F.array_join(F.transform(loss_spans, extract_span), "")


# An optional system prompt, then alternating user and assistant turns. Only assistant text is
# included in the loss mask.
ASSISTANT_CHAT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("System", followed_by=["user"]),
        "user": Role("User", followed_by=["assistant"]),
        "assistant": Role(
            "Assistant", followed_by=["user"], trained=True, may_end=True
        ),
    },
    opened_by=["system", "user"],
)
