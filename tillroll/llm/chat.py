"""Chat formatting: render conversation turns as text segments with a loss mask.

A template declares a finite-state machine over roles, and the segments that it emits at each step.
Each conversation is split into parts of 1,024 turn numbers. Each part is evaluated from every
possible start state and the results are then composed in order, so even a very long conversation
is distributed across tasks. Only built-in Spark functions are used.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. They are
ordered by turn number (nulls last), then by role and text. A null role or text is treated as empty,
rows with a null ``conv_id`` form one conversation, and duplicate rows count as separate turns.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import let, text_or_empty

ROLE_PLACEHOLDER = "{role}"
TEXT_PLACEHOLDER = "{text}"
# The n-th reserved string is escaped as this character, n and ";". Index 0 is the character itself.
_ESCAPE_CHAR = "\N{SYMBOL FOR ESCAPE}"
_PART_BITS = 10
_VALIDATION_COLUMNS = ("first_bad_turn", "is_valid", "is_complete")


@dataclass(frozen=True)
class Segment:
    """Literal text or a placeholder, with the roles for which it is included in the loss."""

    content: str
    loss_for: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """The allowed role transitions and the output format of each turn.

    ``transitions`` maps a state and a role to the next state; its first key is the initial state.
    ``control_strings`` are escaped wherever a role or text contains them. ``ROLE_PLACEHOLDER`` and
    ``TEXT_PLACEHOLDER`` must each be followed by a literal delimiter, which is also escaped in
    that placeholder's values.
    """

    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    segments: tuple[Segment, ...]
    control_strings: tuple[str, ...]

    def __post_init__(self) -> None:
        contents = [segment.content for segment in self.segments]
        if any(
            contents[:-1].count(field) != 1 or contents[-1] == field
            for field in (ROLE_PLACEHOLDER, TEXT_PLACEHOLDER)
        ):
            raise ValueError(
                "a turn needs ROLE and TEXT once each, followed by fixed text"
            )
        target_states = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        if undeclared := target_states.union(self.final_states) - set(self.transitions):
            raise ValueError(f"undeclared states: {sorted(undeclared)}")
        delimiters = {
            *self.escaped_in(ROLE_PLACEHOLDER)[1:],
            *self.escaped_in(TEXT_PLACEHOLDER)[1:],
        }
        for delimiter, other in product(delimiters, repeat=2):
            overlaps = any(
                other.startswith(delimiter[offset:])
                for offset in range(1, len(delimiter))
            )
            if (
                overlaps
                or delimiter in ("", ROLE_PLACEHOLDER, TEXT_PLACEHOLDER)
                or re.search(f"^[0-9;]|{_ESCAPE_CHAR}", delimiter)
            ):
                raise ValueError(
                    f"{delimiter!r} cannot be told apart from the text around it"
                )

    def escaped_in(self, field: str) -> list[str]:
        """Return the reserved strings for the role or text placeholder, ordered by escape index."""
        contents = [segment.content for segment in self.segments]
        closing_delimiter = contents[contents.index(field) + 1]
        return [
            _ESCAPE_CHAR,
            *dict.fromkeys([*self.control_strings, closing_delimiter]),
        ]


CHATML = ChatTemplate(
    transitions={
        "opening": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    final_states=("answered",),
    segments=(
        Segment("<|im_start|>"),
        Segment(ROLE_PLACEHOLDER),
        Segment("\n"),
        Segment(TEXT_PLACEHOLDER, loss_for=("assistant",)),
        Segment("<|im_end|>"),
        Segment("\n"),
    ),
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


def validate_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Validate each conversation's role sequence against the template.

    Returns ``n_turns``, ``first_bad_turn``, ``is_valid`` and ``is_complete`` per ``conv_id``.
    ``first_bad_turn`` is the zero-based index of the first turn without a transition. A
    conversation is valid if there is none, and complete if it also ends in a final state.
    """
    return _run_state_machine(turns_df, template).drop("keys")


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Apply the chat template, returning one row per ``conv_id`` and ``part``.

    Each row has ``n_parts`` and ``segments``, an array of ``text`` and ``loss`` structs.
    Concatenating the texts in part order (nulls last) gives the formatted conversation. Turns that
    are out of order or have an unknown role are still rendered; the ``validate_conversations``
    columns are appended so that the caller can filter out such conversations.
    """

    def render_turn(turn: Column) -> Column:
        fields = {
            ROLE_PLACEHOLDER: escape(
                turn["role"], template.escaped_in(ROLE_PLACEHOLDER)
            ),
            TEXT_PLACEHOLDER: escape(
                turn["text"], template.escaped_in(TEXT_PLACEHOLDER)
            ),
        }
        return F.array(
            *(
                F.struct(
                    fields.get(segment.content, F.lit(segment.content)).alias("text"),
                    turn["role"].isin(*segment.loss_for).alias("loss"),
                )
                for segment in template.segments
            )
        )

    segments = F.flatten(F.transform("turns", render_turn)).alias("segments")
    # Explode the validation results and join on the part key to avoid reshuffling the text.
    validation_df = _run_state_machine(turns_df, template).withColumn(
        "n_parts", F.size("keys")
    )
    return (
        _group_turns_by_part(turns_df, "role", "text")
        .join(validation_df.withColumn("key", F.explode("keys")), "key")
        .select(
            "conv_id", "key.part", "n_parts", segments, "n_turns", *_VALIDATION_COLUMNS
        )
    )


def parse_turns(formatted_text: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""
    contents = [segment.content for segment in template.segments]
    fields = [
        content
        for content in contents
        if content in (ROLE_PLACEHOLDER, TEXT_PLACEHOLDER)
    ]
    pattern = "".join(
        "(.*?)" if content in fields else re.escape(content) for content in contents
    )
    roles, texts = (
        F.regexp_extract_all(
            formatted_text, F.lit(f"(?s){pattern}"), fields.index(field) + 1
        )
        for field in (ROLE_PLACEHOLDER, TEXT_PLACEHOLDER)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            unescape(role, template.escaped_in(ROLE_PLACEHOLDER)).alias("role"),
            unescape(text, template.escaped_in(TEXT_PLACEHOLDER)).alias("text"),
        ),
    )


def compute_round_trip_digests(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Compute per-conversation digests to check ``format_conversations`` output against its input.

    ``n_turns`` and ``turns_sha256`` (role and text, each newline-terminated) come from parsing the
    formatted text. ``loss_chars`` and ``loss_sha256`` cover the unescaped text included in the
    loss. SHA-256 digests cannot be merged across parts, so this is the only step that requires a
    whole conversation to fit in one row.
    """
    part_text = F.concat_ws("", "segments.text")
    part_loss_text = F.concat_ws(
        "", F.filter("segments", lambda segment: segment["loss"])["text"]
    )
    part = F.struct(
        F.isnull("part"),
        "part",
        let(part_text, lambda text: parse_turns(text, template)).alias("turns"),
        unescape(part_loss_text, template.escaped_in(TEXT_PLACEHOLDER)).alias("loss"),
        F.length(part_text).cast("bigint").alias("chars"),
    )
    group_columns = ["conv_id", *_VALIDATION_COLUMNS]
    single_part_df = formatted_df.filter("n_parts = 1").select(
        *group_columns, F.array(part).alias("parts")
    )
    multi_part_df = (
        formatted_df.filter("n_parts > 1")
        .groupBy(*group_columns)
        .agg(F.sort_array(F.collect_list(part)))
    )
    turns = F.flatten("parts.turns")
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.concat_ws("", "parts.loss")
    return single_part_df.union(multi_part_df).select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.expr(
            "aggregate(parts.chars, 0L, (total, more) -> total + more) AS formatted_chars"
        ),
        *_VALIDATION_COLUMNS,
    )


def escape(text: Column, reserved_strings: Sequence[str]) -> Column:
    """Replace each string from ``ChatTemplate.escaped_in`` with its indexed escape sequence."""
    for index, string in enumerate(reserved_strings):
        text = F.replace(text, F.lit(string), F.lit(f"{_ESCAPE_CHAR}{index};"))
    return text


def unescape(text: Column, reserved_strings: Sequence[str]) -> Column:
    """Restore the reserved strings replaced by ``escape``."""
    for index, string in reversed(list(enumerate(reserved_strings))):
        text = F.replace(text, F.lit(f"{_ESCAPE_CHAR}{index};"), F.lit(string))
    return text


def _run_state_machine(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each conversation's validation result and the ``keys`` of its parts."""
    states = _string_array(template.transitions)
    role_maps = (
        F.map_from_arrays(
            _string_array(next_states), _string_array(next_states.values())
        )
        for next_states in template.transitions.values()
    )
    transitions = F.map_from_arrays(states, F.array(*role_maps))

    def make_accumulator(state: Column, steps: Column) -> Column:
        """Build a struct of state and step count. The state is null after an invalid transition."""
        return F.struct(state.alias("state"), steps.cast("bigint").alias("steps"))

    def apply_turn(acc: Column, role: Column) -> Column:
        state = transitions[acc["state"]][role]
        return make_accumulator(state, acc["steps"] + state.isNotNull().cast("int"))

    def apply_part(acc: Column, outcomes: Column) -> Column:
        outcome = F.get(
            outcomes, F.array_position(states, acc["state"]).cast("int") - 1
        )
        return make_accumulator(
            outcome["state"], acc["steps"] + F.zeroifnull(outcome["steps"])
        )

    outcomes = F.transform(
        states,
        lambda state: F.aggregate(
            "turns.role", make_accumulator(state, F.lit(0)), apply_turn
        ),
    )
    part = F.struct(F.isnull("key.part"), "key.part", outcomes.alias("outcomes"))
    sorted_outcomes = F.sort_array(F.collect_list(part))["outcomes"]
    final_outcome = F.aggregate(
        sorted_outcomes, make_accumulator(states[0], F.lit(0)), apply_part
    )
    return (
        _group_turns_by_part(turns_df, "role")
        .groupBy("key.conv_id")
        .agg(
            F.collect_list("key").alias("keys"),
            F.sum(F.size("turns")).alias("n_turns"),
            final_outcome.alias("end"),
        )
        .select(
            "keys",
            "conv_id",
            "n_turns",
            F.when(F.isnull("end.state"), F.col("end.steps")).alias("first_bad_turn"),
            F.isnotnull("end.state").alias("is_valid"),
            F.col("end.state")
            .isin(*template.final_states)
            .eqNullSafe(True)
            .alias("is_complete"),
        )
    )


def _group_turns_by_part(turns_df: DataFrame, *fields: str) -> DataFrame:
    """Group by ``key`` (conversation, part) and collect sorted ``turns`` with the given fields."""
    turn = F.struct("turn", *(text_or_empty(field).alias(field) for field in fields))
    key = F.struct("conv_id", F.shiftright("turn", _PART_BITS).alias("part")).alias(
        "key"
    )
    return turns_df.groupBy(key).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _string_array(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")
