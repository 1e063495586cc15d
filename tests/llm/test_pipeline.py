"""Stage-by-stage pipeline tests on a corpus with injected defects. The toxic text and credentials are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from isotherm.scratch import checkpoint_as_parquet
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    make_prose,
    table,
    with_clashing_columns,
)
from tests.llm.test_packing import assert_gapless

CLEAN_DOCS = [
    (i, make_prose(i, 60 + 20 * i), "en", f"source {i % 4}") for i in range(60)
]
TOXIC_DOCS = [(100, make_prose(100, 80) + " You stupid idiot.", "en", "source 0")]
DUPLICATE_DOCS = [
    (101, *CLEAN_DOCS[5][1:]),
    (102, CLEAN_DOCS[59][1].upper() + " more", "en", None),
]
DOCS_WITH_SECRETS = [
    (
        103,
        "use password = hunter2hunter2 or Zx9QpL2vTk8RwN4bYh7JcM3s today",
        "en",
        "source 0",
        61,
    )
]


def write_corpus(spark, corpus_dir, rows) -> str:
    make_documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    labels = [(row[0], 1, int(row in TOXIC_DOCS)) for row in rows]
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + DOCS_WITH_SECRETS
        + make_edge_case_rows(),
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint_as_parquet(
            stage(spark, with_clashing_columns(docs_df), corpus_dir), name
        )
        results[name] = docs_df.collect()
    return results


def removed(results: dict, before: str, after: str) -> list[int]:
    assert not Counter(results[after]) - Counter(results[before])
    return sorted(
        row.doc_id
        for row in (Counter(results[before]) - Counter(results[after])).elements()
    )


def test_all_stages_except_last_preserve_document_columns(results):
    assert all(
        rows[0].__fields__ == results["input"][0].__fields__
        for rows in list(results.values())[:-1]
    )


def test_toxicity_stage_removes_only_toxic_document(results):
    assert removed(results, "input", "toxicity") == [100]


def test_deduplicates_copies_repeated_rows_and_blank_texts(results):
    assert removed(results, "toxicity", "near_duplicates") == [
        101,
        102,
        8_999,
        9_001,
        9_002,
    ]


def test_redacts_secrets_without_other_changes(results):
    changed = Counter(results["secrets"]) - Counter(results["near_duplicates"])
    assert list(changed) == [
        (103, "use password = [SECRET] or [SECRET] today", "en", "source 0", 41)
    ]
    assert len(results["secrets"]) == len(results["near_duplicates"])


def test_mixing_upsamples_documents_and_every_sample_is_packed(results):
    sample_counts = Counter(row.doc_id for row in results["mixing"])
    assert (
        set(results["mixing"]) <= set(results["secrets"])
        and max(sample_counts.values()) == 2
    )
    assert (
        Counter(piece.doc_id for piece in results["packing"] if piece.piece == 0)
        == sample_counts
    )
    assert_gapless(results["packing"], 1024)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (
        packed_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset sequence_position".split()
    )
    assert packed_df.isEmpty()
