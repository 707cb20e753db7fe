"""Tests for the five pipeline stages, using a synthetic corpus that exercises each one."""

import random
from collections import Counter

import corpus_pipeline
from brackish.llm.batches import BATCH_BYTES_SETTING
from brackish.scratch import materialize
from brackish.session import session_settings
from brackish.sources.tables import table_path
from tests.llm.support import CONFLICTING_COLUMN_NAMES, document, table

NOTICE = "kato mira kato mira"


def generate_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "to", "mi", "ra", "su"], k=3)) for _ in range(100)
    )


def test_each_stage_processes_previous_stage_output(spark):
    sources = ["a"] * 40 + [*"bcde", None] * 4
    rows = [
        document(doc_id, f"{generate_text(doc_id)}\n{NOTICE}", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [document(100, None), document(101, "12 34"), document(102, NOTICE, "a")]
    rows += [
        document(103, generate_text(1), "a"),
        document(104, f"{generate_text(2)} kakaka", "a"),
        rows[3],
    ]
    rows += [
        document(doc_id, rows[5][1], source)
        for doc_id, source in enumerate("bcde", 105)
    ]
    docs = table(spark, rows, "documents")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"), name)
        results.append(docs.collect())

    identified, stripped, deduplicated, mixed, packed = (
        Counter(row.doc_id for row in result) for result in results
    )
    assert identified == Counter([*range(60), 3, *range(102, 109)])
    assert stripped == identified - Counter([102]) and deduplicated == Counter(
        range(60)
    )
    assert all(
        row.text == generate_text(row.doc_id) and row.n_chars == len(row.text)
        for row in results[3]
    )
    assert Counter(row.source for row in results[3]) == {
        "a": 6,
        "b": 12,
        "c": 12,
        "d": 6,
        "e": 12,
        None: 12,
    }
    assert packed == mixed
    assert {row[5:] for result in results[:-1] for row in result} == {
        CONFLICTING_COLUMN_NAMES
    }


def test_pipeline_handles_empty_corpus_and_preserves_session_batch_size(
    spark, tmp_path
):
    table(spark, [], "documents").write.parquet(table_path(str(tmp_path), "documents"))
    with session_settings(spark, {BATCH_BYTES_SETTING: "32m"}):
        assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
        assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"
