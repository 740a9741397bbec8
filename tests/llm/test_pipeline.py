"""Tests for each corpus pipeline stage, using synthetic documents with injected test cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from airledger.llm.tables import DOCUMENTS, LABELS
from airledger.llm.tasks import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 80 + doc_id) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 80).upper().replace(" ", "$$$ ")
    for doc_id in range(100, 120)
}
PASSAGE = generate_text(500, 60)
LONG = generate_text(501, 100_000)
INJECTED_DOCS = [
    (200, CLEAN_DOCS[1]),
    (201, LONG),
    (202, f"{LONG} tane"),
    (203, f"{generate_text(502, 90)} {PASSAGE}"),
    (204, f"{PASSAGE} {generate_text(503, 90)}"),
    (205, f"{CLEAN_DOCS[2]} {CLEAN_DOCS[3]}"),
    (4, CLEAN_DOCS[4]),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the output rows of each stage, keyed by stage name."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0)
        for doc_id in (*CLEAN_DOCS, *LOW_QUALITY_DOCS)
        if doc_id % 2
    ]
    spark.createDataFrame(labels, LABELS.schema).write.parquet(LABELS.path_in(data_dir))
    rows = [
        *CLEAN_DOCS.items(),
        *LOW_QUALITY_DOCS.items(),
        *INJECTED_DOCS,
        *((None, text, None) for text in EDGE_CASE_TEXTS),
    ]
    docs = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text")}
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_conflicting_columns(docs), data_dir), name)
        results[name] = docs.collect()
    return results


def ids(rows):
    return sorted(row.doc_id for row in rows if row.doc_id is not None)


def test_intermediate_stages_return_document_columns(stages):
    assert [list(rows[0].asDict()) for rows in stages.values()][:-1] == [
        list(DOCUMENTS.types)
    ] * 4


def test_classifier_drops_only_low_quality_documents(stages):
    assert ids(stages["quality_classifier"]) == sorted(
        [*CLEAN_DOCS, *dict(INJECTED_DOCS)]
    )


def test_near_dedup_keeps_one_row_per_duplicate_group(stages):
    assert ids(stages["simhash_near_dedup"]) == [*CLEAN_DOCS, 201, 203, 204, 205]


def test_passage_dedup_keeps_only_first_occurrence(stages):
    rows = [row for row in stages["suffix_array_dedup"] if row.doc_id is not None]
    assert {row.doc_id: row.text for row in rows} == {
        **CLEAN_DOCS,
        201: LONG,
        203: INJECTED_DOCS[3][1],
        204: generate_text(503, 90),
    }
    assert all(row.n_chars == len(row.text) for row in rows)


def test_packs_every_sampled_copy(stages):
    copies = Counter(ids(stages["source_mixing"]))
    assert set(stages["source_mixing"]) <= set(stages["suffix_array_dedup"]) and set(
        copies.values()
    ) == {1, 2}
    packed_copies = Counter()
    for piece in stages["packing"]:
        packed_copies[piece.doc_id] += piece.length / piece.doc_tokens
    assert {doc_id: packed_copies[doc_id] for doc_id in copies} == pytest.approx(copies)


def test_stages_handle_null_empty_and_duplicate_texts(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, CLEAN_DOCS[0]),
        (3, CLEAN_DOCS[0]),
        (4, CLEAN_DOCS[0]),
        (5, LOW_QUALITY_DOCS[100]),
    ]
    docs = DOCUMENTS.conform(documents(spark, rows))

    def write_labels(name, quality_by_id):
        labels = spark.createDataFrame(
            [(*label, 0) for label in quality_by_id.items()], LABELS.schema
        )
        labels.write.parquet(LABELS.path_in(tmp_path / name))
        return str(tmp_path / name)

    keep_empty_dir = write_labels("liked", {2: 1, 3: 1, 5: 0})
    drop_empty_dir = write_labels("disliked", {2: 0, 3: 1, 5: 0})
    assert ids(
        corpus_pipeline.keep_good_documents(spark, docs, keep_empty_dir).collect()
    ) == [1, 2, 3, 3, 4]
    assert ids(
        corpus_pipeline.keep_one_of_each(spark, docs, keep_empty_dir).collect()
    ) == [1, 3, 5]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, docs, keep_empty_dir
    ).select("doc_id", "text")
    assert sort_rows(deduped_df.collect()) == sort_rows(
        row for row in rows if row[0] != 4
    )
    copies = Counter(
        ids(corpus_pipeline.mix_sources(spark, docs, keep_empty_dir).collect())
    )
    assert copies[3] in (2, 4) and {copies[doc_id] for doc_id in (1, 2, 4, 5)} <= {1, 2}
    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, docs, keep_empty_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    token_counts = dict(token_counts_df.collect())
    assert (token_counts[1], token_counts[2], token_counts[3]) == (
        1,
        1,
        2 * token_counts[4],
    )

    docs.write.parquet(DOCUMENTS.path_in(drop_empty_dir))
    assert set(ids(corpus_pipeline.run(spark, drop_empty_dir).collect())) == {3}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        table.empty(spark).write.parquet(table.path_in(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
