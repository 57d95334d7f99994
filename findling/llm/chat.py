"""Chat template formatting for training data, using only Spark's built-in functions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findling.llm.frames import scan_array

# Sink state entered on an out-of-order turn. It has no outgoing transitions.
INVALID_STATE = "broken"

_ESCAPE = "\\"
_TURNS_PER_BLOCK = 256


def _default_role_transitions() -> dict[str, dict[str, str]]:
    return {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the valid role order, and which segments contribute to the loss.

    A turn is ``role_open``, its role, ``text_open``, its text, ``text_close`` and ``separator``.
    ``transitions`` maps each state to its allowed roles and the next state for each role.
    In roles and texts, backslashes and control tokens are escaped as a backslash and a digit.
    """

    role_open: str = "### "
    text_open: str = ":\n"
    text_close: str = "</turn>"
    separator: str = "\n"
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_role_transitions
    )
    start: str = "start"
    accepting: tuple[str, ...] = ("answered",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_close: bool = False

    def __post_init__(self):
        markers = self._role_controls[1:]
        if not all(markers) or set("".join(markers)) & set(_ESCAPE + "0123"):
            raise ValueError(
                "Markers must not be empty or hold a backslash or the digits 0 to 3."
            )
        for marker in markers:
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} ends as it begins, so a text could run into it."
                )

    @property
    def _text_controls(self) -> tuple[str, ...]:
        return _ESCAPE, self.role_open, self.text_close

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return *self._text_controls, self.text_open

    @property
    def states(self) -> list[str]:
        target_states = {
            state for edges in self.transitions.values() for state in edges.values()
        }
        return sorted({self.start, INVALID_STATE, *target_states})

    def next_state(self, state: Column, role: Column) -> Column:
        result = F.lit(INVALID_STATE)
        for source, edges in self.transitions.items():
            for allowed_role, target in edges.items():
                result = F.when(
                    (state == source) & (role == allowed_role), target
                ).otherwise(result)
        return result

    def segments(self, role: Column, text: Column) -> Column:
        """Build the header, text and closing segments of a turn, each with its loss flag."""
        is_trained_role = role.isin(*self.trained_roles)
        escaped_role = _escape_control_tokens(role, self._role_controls)
        parts = [
            (
                F.concat(F.lit(self.role_open), escaped_role, F.lit(self.text_open)),
                F.lit(False),
            ),
            (_escape_control_tokens(text, self._text_controls), is_trained_role),
            (
                F.lit(self.text_close + self.separator),
                is_trained_role & F.lit(self.train_on_close),
            ),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def unescape(self, text: Column) -> Column:
        """Restore a turn's original text from its escaped form."""
        return _unescape_control_tokens(text, self._text_controls)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(raw_turn: Column) -> Column:
            role = F.substring_index(raw_turn, self.text_open, 1)
            body = F.substr(raw_turn, F.length(role) + len(self.text_open) + 1)
            return F.struct(
                _unescape_control_tokens(role, self._role_controls).alias("role"),
                self.unescape(F.substring_index(body, self.text_close, 1)).alias(
                    "text"
                ),
            )

        raw_turns = F.split(formatted, rf"\Q{self.role_open}\E")
        return F.transform(F.filter(raw_turns, lambda _, index: index > 0), parse_turn)


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each ``(conv_id, turn, role, text)`` row into segments and compute its state.

    Returns ``conv_id``, ``position`` (zero-based), ``role``, ``state`` (after the turn) and
    ``segments``, an array of ``(text, loss)``. From the first out-of-order turn onwards the state
    is ``broken``; these turns are still formatted, and filtering is left to the caller.

    The state machine runs over blocks of turns. Each block's end state is first computed for every
    possible start state; chaining these gives each block's actual start state. This avoids
    collecting all the text of a very large conversation in one task.

    A null role or text is treated as empty, and an empty or unknown role is out of order. Turns are
    ordered by ``turn`` (nulls first), then role, then text, and are not deduplicated. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored; empty input returns no rows.
    """
    by_block = turns.selectExpr(
        "conv_id",
        f"turn DIV {_TURNS_PER_BLOCK} AS block",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).groupBy("conv_id", "block")

    def collect_sorted_turns(*columns: str) -> DataFrame:
        return by_block.agg(
            F.sort_array(F.collect_list(F.struct(*columns))).alias("turns")
        )

    start_states = _compute_block_start_states(
        collect_sorted_turns("turn", "role"), template
    )
    blocks = collect_sorted_turns("turn", "role", "text").join(
        start_states.hint("merge"),
        F.expr("conv_id <=> entry_conv_id AND block <=> entry_block"),
    )
    states = scan_array(F.col("turns.role"), F.col("entry.state"), template.next_state)
    post_turn_states = F.slice(states, 2, F.size("turns")).alias("states")
    return (
        blocks.select("conv_id", "entry.position", "turns", post_turn_states)
        .selectExpr(
            "conv_id",
            "position",
            "posexplode(arrays_zip(turns, states)) AS (place, step)",
        )
        .select(
            "conv_id",
            F.expr("position + place AS position"),
            F.col("step.turns.role").alias("role"),
            F.col("step.states").alias("state"),
            template.segments(F.col("step.turns.role"), F.col("step.turns.text")).alias(
                "segments"
            ),
        )
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate ``format_turns`` to one training example per conversation, which must fit in a row.

    Returns ``conv_id``, ``segments``, their concatenated ``text``, ``valid`` (all turns in order),
    ``complete`` (ends in an accepting state) and ``first_fault`` (first invalid position, or null).
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    conversations = (
        format_turns(turns, template)
        .groupBy("conv_id")
        .agg(
            F.flatten(sorted_turns["segments"]).alias("segments"),
            F.max_by("state", "position").isin(*template.accepting).alias("complete"),
            F.min(F.when(F.col("state") == INVALID_STATE, F.col("position"))).alias(
                "first_fault"
            ),
        )
    )
    return conversations.selectExpr(
        "conv_id",
        "segments",
        "array_join(segments.text, '') AS text",
        "first_fault IS NULL AS valid",
        "complete",
        "first_fault",
    )


def _compute_block_start_states(blocks: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute the state and turn position at the start of each block."""
    states = F.lit(template.states)
    end_states = F.transform(
        states, lambda state: F.aggregate("turns.role", state, template.next_state)
    )
    summary = F.struct(
        "block", F.size("turns").alias("turns"), end_states.alias("exits")
    )
    summaries = blocks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(summary)).alias("chain")
    )

    def make_accumulator(state: Column, position: Column) -> Column:
        return F.struct(state.alias("state"), position.cast("long").alias("position"))

    def apply_block(acc: Column, block: Column) -> Column:
        state = F.map_from_arrays(states, block["exits"])[acc["state"]]
        return make_accumulator(state, acc["position"] + block["turns"])

    start_states = scan_array(
        F.col("chain"), make_accumulator(F.lit(template.start), F.lit(0)), apply_block
    )
    return summaries.select(
        F.col("conv_id").alias("entry_conv_id"),
        F.col("chain.block").alias("entry_block"),
        F.slice(start_states, 1, F.size("chain")).alias("entry"),
    ).selectExpr("entry_conv_id", "inline(arrays_zip(entry_block, entry))")


def _escape_control_tokens(text: Column, control_tokens: tuple[str, ...]) -> Column:
    for code, token in enumerate(control_tokens):
        text = F.replace(text, F.lit(token), F.lit(f"{_ESCAPE}{code}"))
    return text


def _unescape_control_tokens(text: Column, control_tokens: tuple[str, ...]) -> Column:
    for code, token in reversed(list(enumerate(control_tokens))):
        text = F.replace(text, F.lit(f"{_ESCAPE}{code}"), F.lit(token))
    return text
