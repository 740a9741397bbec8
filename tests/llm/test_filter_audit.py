"""Test the filter audit against its reference SQL and a brute-force run of every filter permutation."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from airledger.llm import queries, queries_sql
from airledger.llm.filter_audit import DUPLICATE_FILTER, audit_filters
from airledger.llm.tables import LABELS
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def get_failed_filters(doc_id: int | None, text: str, rows: list[tuple]) -> set[str]:
    words = text.encode().split()
    failed_by_filter = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= letter <= "Z" for letter in text) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in rows
        ),
    }
    return {name for name, failed in failed_by_filter.items() if failed}


def reference_audit(
    rows: list[tuple], good_ids: set[int], toxic_ids: set[int]
) -> list[tuple]:
    filter_results = [
        (source or "", doc_id, get_failed_filters(doc_id, text or "", rows))
        for doc_id, text, source in rows
    ]
    steps, shapley = [], Counter()
    for group in {group for group, _, _ in filter_results}:
        docs = [
            (doc_id, failed_filters)
            for source, doc_id, failed_filters in filter_results
            if source == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining_docs = docs
            for step, name in enumerate(order, 1):
                removed_ids = [
                    doc_id
                    for doc_id, failed_filters in remaining_docs
                    if name in failed_filters
                ]
                remaining_docs = [
                    (doc_id, failed_filters)
                    for doc_id, failed_filters in remaining_docs
                    if name not in failed_filters
                ]
                failure_sets = [
                    failed_filters
                    for _, failed_filters in docs
                    if name in failed_filters
                ]
                removed_label_counts = sum(
                    doc_id in good_ids for doc_id in removed_ids
                ), sum(doc_id in toxic_ids for doc_id in removed_ids)
                counts = (
                    len(remaining_docs),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({name}),
                )
                steps.append((group, order, step, *counts, *removed_label_counts))
                shapley[group, name] += len(removed_ids)
    return sort_rows((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.filter_interactions(spark, sample_dir),
        queries_sql.FILTER_INTERACTIONS,
        sample_dir,
    )


def test_edge_case_rows_match_brute_force(spark):
    boundary_texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        " ".join("abcdefghijklm" + "a" * 7),
        "A" + "🙂" * 19,
        "A" + "🙂" * 18,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "NO NO # NO",
        generate_text(2, 80) + " |",
        generate_text(3, 200_000),
        generate_text(4, 90).upper(),
    ]
    rows = [
        (doc_id, text, (None, "", "web")[doc_id % 3])
        for doc_id, text in enumerate(texts * 2)
    ]
    rows += [rows[8], (None, texts[8], "forum"), (-1, texts[9], "forum")]
    labels = [(doc_id, doc_id % 2, doc_id % 5 // 4) for doc_id in range(30)] + [
        (0, 1, None),
        (1, 1, 0),
        (None, 1, 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumns(
        {"part": lit(1), "mask": lit("x")}
    )
    audit_df = audit_filters(
        docs, queries.cleaning_filters(), spark.createDataFrame(labels, LABELS.schema)
    )
    assert sort_rows(audit_df.collect()) == reference_audit(
        rows, {0, *range(1, 30, 2)}, set(range(4, 30, 5))
    )


def test_handles_more_groups_than_cte_recursion_row_limit(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "string(id % 2) AS text", "id % 300 AS site"
    )
    spark.conf.set("spark.sql.cteRecursionRowLimit", "100")
    try:
        audit_df = audit_filters(
            docs, {"x": col("text") == "1", "y": DUPLICATE_FILTER}, part="site"
        )
    finally:
        spark.conf.unset("spark.sql.cteRecursionRowLimit")
    totals_df = audit_df.groupBy("filter_order", "step").agg(
        count("*"), F.sum("removed"), F.sum("good_lost")
    )
    assert sort_rows(totals_df.collect()) == [
        ("xy", 1, 300, 3000, 0),
        ("xy", 2, 300, 2999, 0),
        ("yx", 1, 300, 5998, 0),
        ("yx", 2, 300, 1, 0),
    ]


def test_empty_input_returns_no_rows_and_filter_names_must_be_one_letter(spark):
    assert (
        audit_filters(documents(spark, []), queries.cleaning_filters()).collect() == []
    )
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(documents(spark, []), {"short": lit(True)})
