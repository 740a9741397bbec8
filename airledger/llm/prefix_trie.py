"""Build a prefix trie over conversation turns and measure the tokens saved by prefix sharing.

The trie is built from complete sequences, without iterating over depths:

1. Deduplicate identical conversations into one *sequence*, with a weight and a list of conversation ids.
2. Find the leaves with an anti-join: sequences that are not a proper prefix of any other.
3. Aggregate the prefixes into nodes, giving each prefix the weight of its sequence.

Each prefix has a 128-bit id: the XOR of its turns' SHA-256 digests, each salted with its depth. Unlike
a hash chain, this can be aggregated block by block, so a conversation does not have to fit in one task.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    lpad,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from airledger.llm.hot_groups import (
    SKEW_THRESHOLD_ROWS,
    with_group_minimum,
    with_row_number,
)
from airledger.llm.tasks import Batches, materialize

# Each row of ``ends`` covers a range of 2**_IDS_PER_CHUNK_BITS conversation ids.
_IDS_PER_CHUNK_BITS = 12


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as ``nodes`` and ``ends``, which maps terminal nodes to the conversations ending there.

    Each node has a 16-byte id ``node``, a ``parent`` id and a ``depth`` in turns. Its members are the
    conversations with that prefix. ``n_convs`` counts all members and ``n_ends`` those ending at the node.
    ``conv_id`` is the minimum member id, and ``parent_conv_id`` is the parent's. ``tokens`` is the token count
    of the last turn. ``n_children`` counts children and ``n_leaves`` the leaves in the subtree, including
    the node itself. ``saved_tokens`` is the members' total token count within that subtree minus the
    subtree's deduplicated token count.

    ``ends`` has one row per ``node`` and ``chunk``, with ``conv_ids`` ascending within and across chunks.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the comma-joined ids ending there (of '' if none).

        SHA-256 is sequential, so the chunks of a long id list are streamed through a single task.
        """
        ids = array_join(col("conv_ids").cast("array<string>"), ",").alias("ids")
        sorted_df = (
            self.ends.select("node", "chunk", ids)
            .repartition("node")
            .sortWithinPartitions("node", "chunk")
        )
        digests = sorted_df.mapInArrow(_digest_lists, "node binary, ends_sha256 string")
        non_terminals = self.nodes.filter("n_ends = 0").withColumn(
            "ends_sha256", lit(hashlib.sha256().hexdigest())
        )
        return non_terminals.unionByName(
            self.nodes.filter("n_ends > 0").join(digests, "node")
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    block_turns: int = 4096,
    busy_rows: int = SKEW_THRESHOLD_ROWS,
) -> PrefixTrie:
    """Build a prefix trie from ``turns``, which has columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are equal if role and text match, treating null as empty. They are sorted by ``turn``, nulls first,
    with ties broken by digest; duplicate rows count as separate turns. ``tokens`` computes a turn's size
    from its role and text, and defaults to the text's UTF-8 byte length. Texts of any length are hashed in
    full on the map side and never shuffled. Rows with a null ``conv_id`` and extra columns are ignored.

    If ``conversations`` is given, only its ``conv_id`` values are included; those without turns end at the
    root. With no conversations the trie has no nodes, not even a root. ``block_turns`` and ``busy_rows``
    limit how much of a long conversation a single task processes, and do not affect the result.
    """
    has_conv_id = col("conv_id").isNotNull()
    members = (
        (turns if conversations is None else conversations)
        .filter(has_conv_id)
        .select("conv_id")
        .distinct()
    )
    numbered_turns = with_row_number(
        _hash_turns(turns.filter(has_conv_id), tokens),
        "conv_id",
        ["turn", "digest"],
        "depth",
        busy_rows,
    )
    roots = members.selectExpr("conv_id", "0L AS depth", "0L AS tokens")
    member_turns = numbered_turns.join(members, "conv_id", "left_semi")
    paths = _build_prefix_paths(
        member_turns.unionByName(roots, allowMissingColumns=True), block_turns
    )

    last_node = F.max(
        struct(
            col("depth").alias("length"), col("tokens_so_far").alias("total"), "node"
        )
    )
    terminals = (
        paths.groupBy("conv_id")
        .agg(last_node.alias("whole"))
        .select("conv_id", "whole.*")
    )
    chunk = shiftright("conv_id", _IDS_PER_CHUNK_BITS).alias("chunk")
    conv_ids = sort_array(collect_list("conv_id")).alias("conv_ids")
    ends = materialize(
        terminals.groupBy("node", "length", "total", chunk).agg(conv_ids), "trie-ends"
    )
    sequences = ends.groupBy("node", "length", "total").agg(
        F.min(col("conv_ids")[0]).alias("conv_id"),
        F.sum(F.size("conv_ids")).alias("weight"),
    )
    prefixes = materialize(
        _join_conversation_attributes(paths, sequences.drop("node"), block_turns),
        "trie-prefixes",
    )
    proper_prefixes = prefixes.select(col("parent").alias("node")).distinct()
    leaves = sequences.join(proper_prefixes, "node", "left_anti")
    return PrefixTrie(
        _aggregate_nodes(prefixes, leaves, block_turns),
        ends.select("node", "chunk", "conv_ids"),
    )


def _hash_turns(turns: DataFrame, tokens: Column | None) -> DataFrame:
    filled_df = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    digest = unhex(sha2(concat_ws(" ", octet_length("role"), "role", "text"), 256))
    size = coalesce(octet_length("text") if tokens is None else tokens, lit(0)).cast(
        "bigint"
    )
    return materialize(
        filled_df.select(
            "conv_id", "turn", digest.alias("digest"), size.alias("tokens")
        ),
        "turn-digests",
    )


def _build_prefix_paths(turns: DataFrame, block_turns: int) -> DataFrame:
    """Compute the ``node`` id, ``parent`` id and running total ``tokens_so_far`` for each turn and root."""
    salted_hash = sha2(
        concat("digest", col("depth").cast("string").cast("binary")), 256
    )
    hash_halves = {
        half: coalesce(
            conv(substring("salted", start, 16), 16, -10).cast("bigint"), lit(0)
        )
        for half, start in (("high", 1), ("low", 17))
    }
    block = expr(f"depth DIV {block_turns}").alias("block")
    terms = (
        turns.withColumn("salted", salted_hash)
        .withColumns(hash_halves)
        .select("conv_id", block, "depth", "tokens", *hash_halves)
    )
    terms = materialize(terms, "trie-terms")

    # Carry the cumulative XOR and token count of each full block forward as the next block's offset.
    agg_funcs = {"high": bit_xor, "low": bit_xor, "tokens": F.sum}
    totals = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    blocks = terms.groupBy("conv_id", "block").agg(count("*").alias("turns"), *totals)
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    block_offsets = blocks.filter(col("turns") == block_turns).select(
        "conv_id",
        (col("block") + 1).alias("block"),
        *(
            agg_func(name).over(conv_window).alias(f"carried_{name}")
            for name, agg_func in agg_funcs.items()
        ),
    )
    joined_df = terms.join(block_offsets, ["conv_id", "block"], "left").fillna(0)
    block_window = (
        Window.partitionBy("conv_id", "block")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_xor = {
        half: bit_xor(half).over(block_window).bitwiseXOR(col(f"carried_{half}"))
        for half in hash_halves
    }
    parent_xor = (running_xor[half].bitwiseXOR(col(half)) for half in hash_halves)
    paths = joined_df.select(
        "conv_id",
        "block",
        "depth",
        "tokens",
        (F.sum("tokens").over(block_window) + col("carried_tokens")).alias(
            "tokens_so_far"
        ),
        _node_id(*running_xor.values()).alias("node"),
        when(col("depth") > 0, _node_id(*parent_xor)).alias("parent"),
    )
    return materialize(paths, "trie-steps")


def _node_id(*hash_halves: Column) -> Column:
    return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in hash_halves)))


def _join_conversation_attributes(
    paths: DataFrame, attributes: DataFrame, block_turns: int
) -> DataFrame:
    """Inner join ``paths`` to per-conversation ``attributes``, using conversation and block as the join key."""
    block_attributes = attributes.withColumn(
        "block", explode(expr(f"sequence(0L, length DIV {block_turns})"))
    )
    return paths.drop("length").join(block_attributes, ["conv_id", "block"])


def _aggregate_nodes(
    prefixes: DataFrame, leaves: DataFrame, block_turns: int
) -> DataFrame:
    """Aggregate the weighted sequence prefixes into trie nodes.

    A node is *owned* by the sequence with its minimum ``conv_id``, and a sequence owns all its nodes from
    its ``fork`` depth onward. A subtree total is therefore a sum over the sequences passing through the
    subtree's root, each contributing the nodes it owns. A node and its parent have different owners only
    at a fork, so the parent's owner is looked up once per sequence, among the shared nodes.
    """
    owners = prefixes.groupBy("node", "depth", "tokens").agg(
        F.min("conv_id").alias("conv_id")
    )
    attributes = prefixes.filter("depth = 0").select("conv_id", "length")
    for df in (owners.drop("node"), leaves.select("conv_id", lit(1).alias("leaf"))):
        attributes = attributes.unionByName(df, allowMissingColumns=True)
    attributes = attributes.groupBy("conv_id").agg(
        F.max("length").alias("length"),
        F.min("depth").alias("fork"),
        coalesce(F.sum("tokens"), lit(0)).alias("owned_tokens"),
        count("leaf").alias("leaf"),
    )

    depth = col("depth")
    suffix_tokens = col("total") - col("tokens_so_far") + col("tokens")
    nodes = _join_conversation_attributes(prefixes, attributes, block_turns).groupBy(
        "node", "parent", "depth", "tokens"
    )
    nodes = nodes.agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.sum(when(depth == col("length"), col("weight")).otherwise(0)).alias("n_ends"),
        count_if((depth < col("length")) & (col("fork") <= depth + 1)).alias(
            "n_children"
        ),
        F.sum("leaf").alias("n_leaves"),
        F.sum(
            col("weight") * suffix_tokens - least(suffix_tokens, "owned_tokens")
        ).alias("saved_tokens"),
        (F.min("fork") == depth).alias("is_fork"),
        (count("*") > 1).alias("is_shared"),
    )
    return _with_parent_owners(materialize(nodes, "trie-nodes")).drop(
        "is_fork", "is_shared"
    )


def _with_parent_owners(nodes: DataFrame) -> DataFrame:
    forks = nodes.filter("is_fork")
    candidate_owners = forks.select("parent", "conv_id").union(
        nodes.filter("is_shared").select("node", "conv_id")
    )
    forks = with_group_minimum(
        forks, candidate_owners.dropna(), "parent", "conv_id", "parent_conv_id"
    )
    return forks.unionByName(
        nodes.filter("NOT is_fork").withColumn("parent_conv_id", col("conv_id"))
    )


def _digest_lists(batches: Batches) -> Batches:
    def iter_digests():
        chunks = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"])
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256(next(node_chunks)[1].as_buffer())
            for _, ids in node_chunks:
                digest.update(b",")
                digest.update(ids.as_buffer())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(iter_digests(), 10_000)
    )
