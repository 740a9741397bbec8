"""Tests for the prefix trie against a turn-by-turn reference implementation. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, split

from airledger.llm.hot_groups import with_row_number
from airledger.llm.prefix_trie import build_prefix_trie
from airledger.llm.queries import shared_prefixes
from airledger.llm.tables import CONVERSATIONS
from tests.llm.corpus import sort_rows, with_conflicting_columns
from tests.probes import work_of

COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        saved_tokens = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1].encode())
            for prefix in subtree
            if prefix
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        counts = (
            len(ids),
            parents.count(node),
            sum(prefix not in parents for prefix in subtree),
            saved_tokens,
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sort_rows(rows)


def make_turns_df(spark, conversations: dict[int, list[tuple[str, str]]]):
    rows = [
        (conv_id, 3 * i - 4, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return spark.createDataFrame(rows[::-1], CONVERSATIONS.schema)


def test_trie_matches_reference_when_long_conversations_are_split(spark):
    rng = random.Random(1)
    sample_turns = [("user", "hi"), ("assistant", "hi"), ("user", "漢🙂")]
    conversations = {
        3000 * i: rng.choices(sample_turns, k=rng.randrange(7)) for i in range(-60, 90)
    }
    long_conv = rng.choices(sample_turns, k=41)
    conversations |= {
        1: long_conv,
        2: long_conv,
        4: long_conv[:24],
        5: [*long_conv[:31], ("user", "elsewhere"), *long_conv[32:]],
    }
    ids = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    turns = make_turns_df(spark, {**conversations, 7: [("user", "not asked for")]})
    trie = build_prefix_trie(turns, ids, block_turns=4, busy_rows=5)
    assert sort_rows(
        trie.with_end_digests().select(*COLUMNS).collect()
    ) == reference_trie(conversations)
    assert sorted(
        conv_id for row in trie.ends.collect() for conv_id in row.conv_ids
    ) == sorted(conversations)


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "a", "b c"),
        (2, 0, "a b", "c"),
        (None, 0, "a", "b c"),
        (3, 0, "a", long_text),
        (4, 0, "a", long_text + "y"),
    ]
    rows += [
        (5, -9, "a", "b c"),
        (5, None, None, None),
        (6, 0, "", ""),
        (6, 1, "a", "b c"),
        (6, 1, "a", "b c"),
    ]
    rows += [(7, 0, "t", "1"), (7, 0, "t", "2"), (8, 0, "t", "2"), (8, 0, "t", "1")]
    empty_turn = ("", "")
    shared_turn = ("a", "b c")
    tied_turns = [("t", "1"), ("t", "2")]
    expected = {
        1: [shared_turn],
        2: [("a b", "c")],
        3: [("a", long_text)],
        4: [("a", long_text + "y")],
        7: tied_turns,
        8: tied_turns,
    }
    expected |= {
        5: [empty_turn, shared_turn],
        6: [empty_turn, shared_turn, shared_turn],
    }
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, CONVERSATIONS.schema)
    ).withColumn("depth", lit("x"))
    assert sort_rows(shared_prefixes(turns).collect()) == reference_trie(expected)


def test_heavily_duplicated_conversation_with_custom_token_count(spark):
    turns = spark.range(30_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'two words' AS text"
    )
    trie = build_prefix_trie(turns, tokens=size(split("text", " ")))
    root, leaf = trie.with_end_digests().orderBy("depth").collect()
    assert (root.saved_tokens, leaf.parent, root.parent) == (
        2 * 29_999,
        root.node,
        None,
    )
    assert (root.n_ends, leaf.n_ends) == (0, 30_000)
    assert (
        leaf.ends_sha256
        == hashlib.sha256(",".join(map(str, range(30_000))).encode()).hexdigest()
    )
    assert trie.ends.agg(F.max(size("conv_ids"))).first()[0] == 4096


def test_parent_and_end_lookups_shuffle_per_sequence_not_per_node(
    spark, no_automatic_broadcasts
):
    turn_exprs = (
        "id % 10 AS conv_id",
        "id DIV 10 AS turn",
        "'user' AS role",
        "if(id < 20, 'hello', string(id)) AS text",
    )
    trie = build_prefix_trie(spark.range(5000).selectExpr(*turn_exprs))
    with work_of(spark) as metrics:
        nodes = trie.with_end_digests().collect()
    assert len(nodes) == 3 + 10 * 498 and metrics.shuffled_rows < 250
    assert all(
        node.parent_conv_id == (node.conv_id if node.depth > 3 else 0)
        for node in nodes
        if node.depth
    )


def test_empty_input_returns_no_nodes(spark):
    assert shared_prefixes(CONVERSATIONS.empty(spark)).collect() == []


def test_duplicate_rows_in_skewed_group_get_consecutive_row_numbers(spark):
    df = spark.range(900).selectExpr("least(id, 2) AS group", "int(NULL) AS place")
    numbered_df = with_row_number(
        df, "group", ["place"], "number", busy_rows=10
    ).select("group", "number")
    assert sorted(map(tuple, numbered_df.collect())) == [
        (0, 1),
        (1, 1),
        *((2, row_number) for row_number in range(1, 899)),
    ]
