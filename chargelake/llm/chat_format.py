"""Conversion of chat event logs into training text with a loss mask.

Each event has ``conv_id``, ``turn`` (message position), ``message_id``, ``seq`` (event sequence number), ``kind``,
``role`` and ``text``. A ``delta`` appends its text to the message. A ``message``, ``edit`` or ``regenerate`` resets
the message to the event's text, and a ``delete`` removes the message until the next reset.

The log is shuffled once, by conversation and turn range, so very long conversations are distributed as multiple
parts. Concatenating the parts in order gives the full conversation. Nearly all conversations have a single part,
flagged by ``is_whole``.

Duplicate events are applied once. Ties on ``seq`` are broken by kind (deltas last), then by text, and a null ``seq``
sorts first. Events with a null or unknown kind are ignored. Null texts and roles become empty strings. A null
``conv_id`` is a valid grouping key. Messages with the same ``turn`` are all retained, ordered by role and text, and
a null turn sorts last. Text is never truncated, an empty log produces no rows, and extra columns are ignored.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chargelake.llm.expressions import null_to_empty
from chargelake.operators.joins import broadcast_if_small, join_null_safe

TURNS_PER_PART = 256
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

_PART_KEYS = ("conv_id", "part", "is_whole")
_MAX_PART_ID = 2**63 - 1
_AUDITS_PER_BATCH = 4_096
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``separator``, text, ``end``.

    Control tokens (the three delimiters and the ``reserved`` strings) inside a role or text are escaped by inserting
    a backslash after their first character. If backslashes are already there, one more is added, so escaping is
    reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        start_chars = {token[0] for token in self.controls} | {"\\"}
        if any(
            len(token) < 2 or token[0] == "\\" or start_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "A control string needs an opening character that occurs inside none, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _after_opener(self, pattern: str) -> str:
        return "|".join(
            rf"(?<={re.escape(c[0])}){pattern}(?=\\*+{re.escape(c[1:])})"
            for c in self.controls
        )

    def escape(self, text: Column) -> Column:
        start_chars = re.escape("".join(sorted({token[0] for token in self.controls})))
        return regexp_replace(
            text, f"[{start_chars}](?:{self._after_opener('')})", r"$0\\"
        )

    def unescape(self, text: str) -> str:
        return re.sub(self._after_opener(r"\\"), "", text) if "\\" in text else text

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted part into unescaped (role, text) pairs."""
        turns = (
            turn.removeprefix(self.start).split(self.separator)
            for turn in formatted.split(self.end)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


DEFAULT_TEMPLATE = ChatTemplate()


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each event's ``part`` ID and an ``is_whole`` flag that is true for single-part conversations."""
    df = df.withColumn(
        "part", coalesce(expr(f"turn DIV {turns_per_part}"), lit(_MAX_PART_ID))
    )
    multipart_df = (
        df.groupBy("conv_id")
        .agg((F.min("part") == F.max("part")).alias("is_whole"))
        .where("NOT is_whole")
    )
    return join_null_safe(
        df, broadcast_if_small(multipart_df), ["conv_id"], "left"
    ).fillna({"is_whole": True})


def resolve_final_messages(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Reduce an event log to the final state of each undeleted message: its part, ``turn``, ``role`` and ``text``."""
    event = struct(
        "seq",
        (col("kind") == "delta").alias("appends"),
        "kind",
        null_to_empty("text").alias("text"),
    )
    valid_df = events_df.where(col("kind").isin(*EVENT_KINDS))
    message_keys = [*_PART_KEYS, "turn", "message_id"]
    window = Window.partitionBy(*message_keys)
    return (
        _assign_parts(
            valid_df.select(
                "conv_id", "turn", "message_id", "role", event.alias("event")
            ),
            turns_per_part,
        )
        .repartition("conv_id", "part")
        .withColumn(
            "role",
            F.max(when(isnotnull("role"), struct("event.seq", "role"))).over(window)[
                "role"
            ],
        )
        .withColumn(
            "last_start", F.max(when(~col("event.appends"), col("event"))).over(window)
        )
        .where(
            "last_start IS NULL OR (event >= last_start AND last_start.kind != 'delete')"
        )
        .groupBy(*message_keys)
        .agg(
            null_to_empty(F.max("role")).alias("role"),
            sort_array(collect_set("event")).alias("events"),
        )
        .select(*_PART_KEYS, "turn", "role", concat_ws("", "events.text").alias("text"))
    )


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render an event log as one row per ``conv_id`` and ``part``, with ``formatted`` text and ``loss_spans``.

    Each span is the zero-based ``start`` and ``length``, in code points, of one message body from the trained role.
    """
    header = concat(
        lit(template.start), template.escape(col("role")), lit(template.separator)
    )
    window = Window.partitionBy(*_PART_KEYS).orderBy("turn", "role", "text")
    end_offset = F.sum(F.length("written")).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    length = F.length("body").cast("long")
    span = struct(
        (col("n_written") - len(template.end) - length).alias("start"),
        length.alias("length"),
    )
    turns = sort_array(collect_list(struct("n_written", "written")))
    return (
        resolve_final_messages(events_df, turns_per_part)
        .withColumn("body", template.escape(col("text")))
        .withColumn("written", concat(header, "body", lit(template.end)))
        .withColumn("n_written", end_offset)
        .groupBy(*_PART_KEYS)
        .agg(
            concat_ws("", turns["written"]).alias("formatted"),
            sort_array(
                collect_list(when(col("role") == template.trained_role, span))
            ).alias("loss_spans"),
        )
    )


def audit_chats(
    parts_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted parts and compute per-conversation checksums for verifying the text and loss mask.

    ``turns_sha256`` covers the role and text of all ``n_turns`` turns, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Only multipart conversations are shuffled, and they
    are hashed incrementally, one part at a time.
    """

    def audit_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["formatted"])
            for role, text in template.parse(part["formatted"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                span_text = template.unescape(
                    part["formatted"][span["start"] : span["start"] + span["length"]]
                )
                loss_hash.update(span_text.encode())
                loss_chars += len(span_text)
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(_AUDIT_SCHEMA.names, values, strict=True))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            audit_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        for audit_batch in batched(audits, _AUDITS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(audit_batch), _AUDIT_SCHEMA)

    parts_df = parts_df.select(*_PART_KEYS, "formatted", "loss_spans")
    multipart_df = (
        parts_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part_audit_df, multipart_audit_df = (
        df.mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))
        for df in (parts_df.where("is_whole"), multipart_df)
    )
    return single_part_audit_df.union(multipart_audit_df)
