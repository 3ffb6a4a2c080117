"""Format conversations as training text: validate turn order, add turn markers and set a loss mask per segment.

A :class:`ChatTemplate` declares the markers, the roles to train on, and a finite-state machine whose state is the role
of the previous turn. Conversations are rows of ``conv_id``, an integer ``turn``, ``role`` and ``text``.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.workers import sanitize_utf8, ship_package
from strata.operators.joins import lookup_join

# The state machine runs over blocks of this many turn numbers, so no task has to hold an entire conversation.
BLOCK_TURNS = 1024

_ESCAPE = "\\"
_DIGESTS_PER_BATCH = 4096
_DIGEST_SCHEMA = pa.schema(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as ``turn_start``, role, newline, text, ``turn_end`` and newline.

    Roles and text are escaped by doubling backslashes and inserting a backslash after the first character of any
    marker. This prevents content from opening or closing a turn, and removing the escapes restores the original.

    Attributes:
        first_roles: Roles allowed to start a conversation.
        next_roles: Mapping from each role to the roles allowed to follow it.
        last_roles: Roles allowed to end a conversation.
        trained_roles: Roles whose text is included in the loss.
        train_turn_end: Whether the loss also includes their ``turn_end``, which teaches the model to stop.
        reserved: Additional control strings to escape.
    """

    turn_start: str
    turn_end: str
    first_roles: Collection[str]
    next_roles: Mapping[str, Collection[str]]
    last_roles: Collection[str]
    trained_roles: Collection[str]
    train_turn_end: bool = False
    reserved: Collection[str] = ()

    def __post_init__(self) -> None:
        suffix_chars = set("".join(marker[1:] for marker in self.markers))
        if any(
            len(marker) < 2
            or marker[0] in suffix_chars
            or {_ESCAPE, "\n"} & set(marker)
            for marker in self.markers
        ):
            raise ValueError(
                "A marker needs two characters or more, no backslash or line feed, and a first character "
                "that stands nowhere else in any marker"
            )

    @property
    def markers(self) -> list[str]:
        """All control strings."""
        return [self.turn_start, self.turn_end, *self.reserved]

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of segments, each with its ``text`` and a ``loss`` flag."""
        is_trained = role.isin(*self.trained_roles)
        escaped_role = F.replace(self._escape(role), F.lit("\n"), F.lit(f"{_ESCAPE}\n"))
        parts = [
            (F.concat(F.lit(self.turn_start), escaped_role, F.lit("\n")), F.lit(False)),
            (self._escape(text), is_trained),
            (F.lit(self.turn_end), is_trained & F.lit(self.train_turn_end)),
            (F.lit("\n"), F.lit(False)),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` (null before the first turn) to ``role`` is valid."""
        transitions = (
            F.when(state == prev_role, role.isin(*allowed))
            for prev_role, allowed in self.next_roles.items()
        )
        return F.coalesce(
            F.when(state.isNull(), role.isin(*self.first_roles)),
            *transitions,
            F.lit(False),
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into one ``(role, text)`` pair per turn."""
        *turns, remainder = formatted.split(f"{self.turn_end}\n")
        matches = [
            re.fullmatch(
                rf"(?s){re.escape(self.turn_start)}((?:[^\\\n]|\\.)*+)\n(.*)", turn
            )
            for turn in turns
        ]
        if remainder or not all(matches):
            raise ValueError("The text was not formatted with this template")
        return [(self.unescape(match[1]), self.unescape(match[2])) for match in matches]

    @staticmethod
    def unescape(text: str) -> str:
        """Remove escape characters to restore the original role or text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def _escape(self, text: Column) -> Column:
        marker_pattern = "|".join(rf"\Q{marker}\E" for marker in self.markers)
        return F.regexp_replace(text, rf"(?s)(?=\\|{marker_pattern}).", r"$0\\")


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
    trained_roles=("assistant",),
    reserved=("<|endoftext|>",),
)


def validate_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Return the first ``error`` in turn order and its ``error_turn`` for each ``conv_id``, or nulls if it is valid.

    Possible errors are ``repeated turn``, ``unnumbered turn`` (a null turn number, sorted last), ``unexpected role``
    (including any null or unknown role) and ``unfinished``. Gaps in turn numbers are allowed. Rows with a null
    ``conv_id`` are treated as one conversation.
    """
    steps = turns.groupBy("conv_id", F.col("turn").cast("bigint").alias("turn")).agg(
        F.max(F.coalesce("role", F.lit(""))).alias("role"), F.count("*").alias("rows")
    )
    blocks = steps.groupBy("conv_id", F.expr(f"turn DIV {block_turns} AS block")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "rows"))).alias("steps")
    )

    def build_state(state: Column, error: Column, turn: Column) -> Column:
        return F.struct(
            state.alias("state"),
            error.cast("string").alias("error"),
            turn.cast("bigint").alias("turn"),
        )

    def advance_state(acc: Column, step: Column) -> Column:
        error = (
            F.when(step.turn.isNull(), "unnumbered turn")
            .when(step.rows > 1, "repeated turn")
            .when(~template.allows(acc.state, step.role), "unexpected role")
        )
        return F.when(
            acc.error.isNull(), build_state(step.role, error, step.turn)
        ).otherwise(acc)

    # Up to the first error, a block's initial state is the last role of the previous block.
    block_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("block"))
    blocks = blocks.select(
        "*",
        F.lag(F.element_at("steps", -1).role).over(block_window).alias("entry"),
        F.lead(F.lit(False), default=True).over(block_window).alias("is_last"),
        F.row_number().over(block_window).alias("number"),
    )
    end_states = blocks.withColumn(
        "end",
        F.aggregate(
            "steps",
            build_state(F.col("entry"), F.lit(None), F.lit(None)),
            advance_state,
        ),
    )
    is_unfinished = F.col("is_last") & ~F.col("end.state").isin(*template.last_roles)
    return (
        end_states.withColumn(
            "error", F.coalesce("end.error", F.when(is_unfinished, "unfinished"))
        )
        .groupBy("conv_id")
        .agg(
            F.expr(
                "min(struct(number, error, end.turn)) FILTER (WHERE error IS NOT NULL) AS first"
            )
        )
        .selectExpr("conv_id", "first.error", "first.turn AS error_turn")
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role``, the ``segments`` and the conversation's ``error`` for each input row.

    A conversation's text is its segments concatenated in order of ``turn`` (nulls last), then ``segments``. Invalid
    conversations (see :func:`validate_conversations`) are also formatted, including duplicate rows; filter on ``error``
    to exclude them. A null role or text is treated as empty, and text is never truncated. Other columns are ignored,
    and empty input produces an empty result.
    """
    segments = template.segments(sanitize_utf8("role"), sanitize_utf8("text")).alias(
        "segments"
    )
    validated = lookup_join(
        turns.select("conv_id", "turn", "role", "text"),
        validate_conversations(turns, template),
        "conv_id",
    )
    return validated.select("conv_id", "turn", "role", segments, "error", "error_turn")


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse the output of :func:`format_conversations` and compute audit counts and checksums per conversation.

    Returns ``conv_id``; ``n_turns``; ``turns_sha256``, over the role, newline, text and newline of each parsed turn;
    ``loss_chars`` and ``loss_sha256``, over the unescaped text included in the loss; ``formatted_chars``; and
    ``error``. SHA-256 is sequential, so each conversation streams through a single task, one batch of turns at a time.
    """
    ship_package(formatted.sparkSession)
    turns = formatted.select("conv_id", "turn", "segments", "error").repartition(
        "conv_id"
    )
    turns = turns.sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "segments")
    output_types = {"conv_id": dict(turns.dtypes)["conv_id"]}
    output_types |= {
        field.name: "string" if field.type == pa.string() else "bigint"
        for field in _DIGEST_SCHEMA
    }
    return turns.mapInArrow(
        functools.partial(_digest_partition, template),
        ", ".join(map(" ".join, output_types.items())),
    )


def _digest_partition(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    rows = (
        row
        for batch in itertools.chain([first_batch], batches)
        for row in batch.to_pylist()
    )
    conversations = itertools.groupby(rows, lambda row: (row["conv_id"], row["error"]))
    digests = (
        {"conv_id": conv_id, "error": error, **_digest_conversation(template, turns)}
        for (conv_id, error), turns in conversations
    )
    for digest_batch in itertools.batched(digests, _DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            digest_batch, _DIGEST_SCHEMA.insert(0, first_batch.schema.field("conv_id"))
        )


def _digest_conversation(template: ChatTemplate, rows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for row in rows:
        formatted = "".join(segment["text"] for segment in row["segments"])
        loss_text = "".join(
            template.unescape(segment["text"])
            for segment in row["segments"]
            if segment["loss"]
        )
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        loss_hash.update(loss_text.encode())
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(formatted)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
