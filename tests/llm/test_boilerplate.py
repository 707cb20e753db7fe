"""Tests for removing boilerplate lines based on their distinct site count. All text is synthetic."""

import pytest

from brackish.llm import queries
from brackish.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from brackish.session import session_settings
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    NO_BROADCAST_CONF,
    document,
    run_reference_sql,
    table,
)
from tests.support import assert_same_rows, column


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_removes_only_lines_meeting_distinct_site_threshold(spark, settings):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    cases = [
        (1, "a", "Home\nown\n\nrefrain\nHome", "own\n\nrefrain", 2),
        (
            2,
            "a",
            "refrain\nrefrain\n\ntwo sites\n",
            "refrain\nrefrain\n\ntwo sites\n",
            0,
        ),
        (2, "a", "refrain\nHome", "refrain", 1),
        (3, "", " Home\t\r\ntwo sites\n\nhome", "two sites\n\nhome", 1),
        (4, None, "Home", "", 1),
        (4, None, "Home", "", 1),
        (None, None, "x\n\nHome", "x\n", 1),
        (5, "b", None, None, 0),
        (6, "b", "", "", 0),
        (7, "a", long_text.replace("\n", "\nHome\n"), long_text, 19_999),
    ]
    rows = [document(doc_id, text, source) for doc_id, source, text, _, _ in cases]
    expected = [
        (row[0], case[3], *row[2:], *CONFLICTING_COLUMN_NAMES, case[4])
        for row, case in zip(rows, cases)
    ]
    with session_settings(spark, settings):
        assert_same_rows(
            remove_boilerplate(table(spark, rows, "documents"), min_sites=3), expected
        )


@pytest.mark.parametrize(
    "spare_mirrors, left, n_removed", [(False, "", 3), (True, "headline\nstory", 1)]
)
def test_optionally_preserves_mirrored_articles_while_removing_boilerplate(
    spark, spare_mirrors, left, n_removed
):
    sites = ["a", "b", None]
    rows = [
        document(doc_id, "headline\nHome\nstory", site)
        for doc_id, site in zip([1, 1, None], sites)
    ]
    rows += [
        document(doc_id, f"Home\nown {doc_id}", site)
        for doc_id, site in enumerate(sites, 2)
    ]
    rows += [document(5, None), document(6, "")]
    cleaned_df = remove_boilerplate(
        table(spark, rows, "documents"), min_sites=3, spare_mirrors=spare_mirrors
    )
    expected = [(doc_id, left, n_removed) for doc_id in (1, 1, None)]
    expected += [
        (2, "own 2", 1),
        (3, "own 3", 1),
        (4, "own 4", 1),
        (5, None, 0),
        (6, "", 0),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "lines_removed"), expected)


def test_site_threshold_is_exact_with_low_precision_sketch(spark):
    occurrences_df = spark.range(1, 700).selectExpr(
        "id AS line", "explode(sequence(id * 1000 + 1, id * 1001)) AS site"
    )
    boilerplate_df = find_boilerplate_lines(
        occurrences_df.union(occurrences_df), min_sites=300, sketch_bits=6
    )
    assert column(boilerplate_df, "line") == list(range(300, 700))


def test_empty_corpus_returns_no_rows(spark):
    assert remove_boilerplate(table(spark, [], "documents")).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "documents_without_boilerplate")
    assert any(n_removed for _, _, n_removed in expected)
    assert_same_rows(queries.documents_without_boilerplate(spark, sample_dir), expected)
