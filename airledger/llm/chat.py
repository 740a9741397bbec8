"""Reconstruct conversations from an event log and format them for training with a loss mask.

An event has ``conv_id, seq, turn, message_id, kind, role, text``. ``seq`` orders a conversation's
events chronologically. Messages are keyed and ordered by ``turn`` and then ``message_id``,
which may be null if every turn has one message. The event kinds are:

``message``
    sets the message text. A null kind is treated as ``message``.
``delta``
    appends to the text.
``edit``, ``regenerate``
    replace the text and rewind the conversation, discarding later-turn messages that had already started.

Other kinds are ignored. The log is partitioned by conversation, and long conversations by blocks
of turns, so texts are shuffled once and no task holds more than one block. A block that is still
skewed, e.g. when the log has no turn numbers, is split further by turn and message bucket (``lane``).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    dense_rank,
    expr,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm.hot_groups import SKEW_THRESHOLD_ROWS, with_row_number
from airledger.llm.tables import MAX_LONG
from airledger.llm.tasks import Batches, slice_by_bytes, materialize

_REWIND_KINDS = ("edit", "regenerate")
_EVENT_KINDS = ("message", "delta", *_REWIND_KINDS)

_DIGEST_SCHEMA = pa.schema(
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
    """Template that formats a turn as ``start``, the role, a newline, the text, ``end`` and a newline.

    Texts and roles are escaped so they cannot be parsed as markers: a backslash is inserted between
    ``<`` and ``|``, in addition to any already there. Newlines and ``%`` in a role are percent-encoded.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if self.start == self.end or not all(
            re.fullmatch(r"<\|\w+\|>", marker) for marker in (self.start, self.end)
        ):
            raise ValueError("the markers must differ, and have the form <|name|>")

    def header(self, role: Column) -> Column:
        """Return the turn prefix: the start marker, the encoded role and a newline."""
        encoded_role = regexp_replace(regexp_replace(role, "%", "%25"), "\n", "%0A")
        return concat(lit(self.start), escape(encoded_role), lit("\n"))

    @property
    def footer(self) -> str:
        """The turn suffix: the end marker and a newline."""
        return f"{self.end}\n"

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array with the original ``role`` and ``text`` of each turn."""

        def parse_turn(content: Column) -> Column:
            lines = split(unescape(content), "\n", 2)
            role = regexp_replace(regexp_replace(lines[0], "%0A", "\n"), "%25", "%")
            return struct(role.alias("role"), lines[1].alias("text"))

        pattern = rf"(?s)\Q{self.start}\E(.*?)\Q{self.footer}\E"
        return transform(regexp_extract_all(formatted, lit(pattern), 1), parse_turn)


def escape(text: Column) -> Column:
    """Escape any sequence that could be parsed as a template marker."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def reconstruct_messages(
    events: DataFrame, turns_per_block: int = 256, busy_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message, with its ``conv_id``, ``turn`` and ``message_id``.

    Null text is treated as empty. A message takes its latest non-null role, or an empty string if none.
    A null ``conv_id`` is a valid conversation key, a null turn sorts last, and a null ``seq`` sorts
    first. Events are deduplicated. Among distinct events with the same ``seq``, deltas are applied
    last and remaining ties are broken by text. Extra columns are ignored.

    A block of turns with more than ``busy_rows`` events is split across tasks without changing the result.
    """
    return _reconstruct_message_blocks(events, turns_per_block, busy_rows).select(
        "block.conv_id", "turn", "message_id", "role", "text"
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_block: int = 256,
    busy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Render the output of :func:`reconstruct_messages` as ``conv_id, part, is_whole, n_turns, text, loss_spans``.

    ``loss_spans`` are the code point ranges of ``text`` covering the message bodies of the trained roles.
    A conversation that fits in one block of turns produces one row with ``is_whole`` set. A longer or
    skewed one is split into rows of at most ``turns_per_block`` messages, to be concatenated in
    ``part`` order. An empty log produces no rows.
    """
    block_window = Window.partitionBy("block").orderBy("slot", "message_id")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    turns = _reconstruct_message_blocks(events, turns_per_block, busy_rows).select(
        "block",
        row_number().over(block_window).alias("place"),
        (
            (col("blocks") == 1)
            & (count("*").over(full_block_window) <= turns_per_block)
        ).alias("is_whole"),
        col("role").isin(*template.trained_roles).alias("trained"),
        template.header(col("role")).alias("header"),
        escape(col("text")).alias("body"),
    )
    turns = turns.withColumn("section", expr(f"(place - 1) div {turns_per_block}"))
    rendered = concat("header", "body", lit(template.footer))
    cumulative_length = F.sum(length(rendered)).over(
        Window.partitionBy("block", "section").orderBy("place")
    )
    turns = turns.withColumn("stop", cumulative_length - len(template.footer))

    span = struct((col("stop") - length("body")).alias("start"), "stop")
    parts = turns.groupBy("block", "section", "is_whole").agg(
        count("*").alias("n_turns"),
        array_join(
            sort_array(collect_list(struct("place", rendered.alias("text"))))["text"],
            "",
        ).alias("text"),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
    )
    part_key = struct(
        col("block.number").alias("block"), "block.slot", "block.lane", "section"
    ).alias("part")
    return parts.select(
        "block.conv_id", part_key, "is_whole", "n_turns", "text", "loss_spans"
    )


def compute_transcript_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of :func:`format_conversations` output, for validation against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text within the loss spans. Only multi-part conversations
    are shuffled, so that their parts can be hashed incrementally.
    """
    text = col("text")
    turns = transform(
        template.parse(text),
        lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n")),
    )
    loss_texts = transform(
        "loss_spans",
        lambda span: unescape(text.substr(span.start + 1, span.stop - span.start)),
    )
    parts = formatted.withColumn("turns", turns).select(
        col("conv_id").cast("bigint").alias("conv_id"),
        "part",
        "is_whole",
        size("turns").alias("n_turns"),
        array_join("turns", "").alias("turns"),
        array_join(loss_texts, "").alias("masked"),
        length(text).alias("chars"),
    )
    sorted_parts = (
        parts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        parts.where("is_whole")
        .unionByName(sorted_parts)
        .mapInArrow(_digest_conversations, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _reconstruct_message_blocks(
    events: DataFrame, turns_per_block: int, busy_rows: int
) -> DataFrame:
    """Return final messages partitioned by ``block``, with their turn offset (``slot``) and block count (``blocks``)."""
    turn_sql = f"coalesce(bigint(turn), {MAX_LONG})"
    block_key = expr(
        f"struct(conv_id, {turn_sql} div {turns_per_block} AS number, 0L AS slot, 0L AS lane)"
    )
    event_log = events.select(
        # Materialized blocks are read back with nullable fields. Match that type so the join does not reshuffle the texts.
        block_key.cast(events.select(block_key).schema[0].dataType.toNullable()).alias(
            "block"
        ),
        expr(f"{turn_sql} % {turns_per_block}").alias("slot"),
        "turn",
        "message_id",
        coalesce(col("seq").cast("bigint"), lit(-MAX_LONG)).alias("seq"),
        coalesce("kind", lit("message")).alias("kind"),
        "role",
        coalesce("text", lit("")).alias("text"),
    ).where(col("kind").isin(*_EVENT_KINDS))
    event_log, block_stats = _split_skewed_blocks(event_log, busy_rows)

    is_delta = col("kind") == "delta"
    message_key = ["block", "slot", "turn", "message_id"]
    last_overwrite_seq = F.max(when(~is_delta, col("seq"))).over(
        Window.partitionBy(*message_key)
    )
    flagged_events = event_log.repartition("block").withColumn(
        "live", coalesce(col("seq") >= last_overwrite_seq, lit(True))
    )
    deltas = sort_array(
        collect_set(when(col("live") & is_delta, struct("seq", "text")))
    )
    messages = flagged_events.groupBy(*message_key).agg(
        coalesce(
            F.max(when(col("role").isNotNull(), struct("seq", "role")))["role"], lit("")
        ).alias("role"),
        concat_ws(
            "", F.max(when(col("live") & ~is_delta, col("text"))), deltas["text"]
        ).alias("text"),
        F.min(when(col("live"), col("seq"))).alias("begun"),
        _last_rewind_seq(),
    )

    # Each block only needs the latest rewind from the blocks of earlier turns.
    conversation_window = Window.partitionBy("conv_id")
    block_rank = (
        dense_rank()
        .over(conversation_window.orderBy("block.number", "block.slot"))
        .alias("stretch")
    )
    prior_blocks_window = conversation_window.orderBy("stretch").rangeBetween(
        Window.unboundedPreceding, -1
    )
    block_context = (
        block_stats.select("*", "block.conv_id")
        .select("*", block_rank)
        .select(
            "block",
            F.max("rewound").over(prior_blocks_window).alias("rewound_before"),
            count("*").over(conversation_window).alias("blocks"),
        )
    )
    prior_turns_window = (
        Window.partitionBy("block")
        .orderBy("slot")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    cutoff_seq = greatest("rewound_before", F.max("rewound").over(prior_turns_window))
    messages_with_cutoff = messages.join(block_context, "block").withColumn(
        "horizon", cutoff_seq
    )
    return messages_with_cutoff.where("horizon IS NULL OR begun >= horizon")


def _split_skewed_blocks(
    event_log: DataFrame, busy_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split skewed blocks and return the updated log and each block's latest rewind ``seq`` (``rewound``).

    Each turn of a skewed block gets its own blocks, one per ``busy_rows`` messages.
    """

    def summarize_blocks(df: DataFrame) -> DataFrame:
        return df.groupBy("block").agg(
            (count("*") > busy_rows).alias("is_crowded"), _last_rewind_seq()
        )

    block_stats = materialize(summarize_blocks(event_log), "chat-blocks")
    if block_stats.where("is_crowded").isEmpty():
        return event_log, block_stats
    skewed_blocks = materialize(
        block_stats.where("is_crowded").select("block"), "crowded-blocks"
    )
    unskewed_events, skewed_events = (
        event_log.join(skewed_blocks, "block", how)
        for how in ("left_anti", "left_semi")
    )

    # Struct keys make the join null-safe: structs compare equal even when their fields are null.
    join_keys = {"in_turn": struct("block", "slot"), "message": struct("message_id")}
    skewed_events = materialize(skewed_events.distinct(), "crowded-events").withColumns(
        join_keys
    )
    messages = materialize(
        skewed_events.select(*join_keys).distinct(), "crowded-messages"
    )
    numbered_events = skewed_events.join(
        with_row_number(messages, "in_turn", ["message"], "place", busy_rows),
        list(join_keys),
    )
    sub_block_key = (
        col("block")
        .withField("slot", col("slot"))
        .withField("lane", expr(f"(place - 1) div {busy_rows}"))
    )
    split_events = materialize(
        numbered_events.withColumn("block", sub_block_key).select(*event_log.columns),
        "split-events",
    )
    return unskewed_events.unionByName(split_events), block_stats.where(
        "NOT is_crowded"
    ).unionByName(summarize_blocks(split_events))


def _last_rewind_seq() -> Column:
    return F.max(when(col("kind").isin(*_REWIND_KINDS), col("seq"))).alias("rewound")


def _digest_conversations(batches: Batches) -> Batches:
    parts = (
        row
        for batch in batches
        for chunk in slice_by_bytes(batch["turns"])
        for row in batch[chunk].to_pylist()
    )
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 4096):
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_DIGEST_SCHEMA))
        )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["masked"].encode())
        n_turns = n_turns + part["n_turns"]
        loss_chars = loss_chars + len(part["masked"])
        formatted_chars = formatted_chars + part["chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
