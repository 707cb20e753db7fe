"""Compare the Jaccard similarity join with brute force. All texts are synthetic."""

import random

import numpy as np
import pytest

from brackish.llm import queries
from brackish.llm.arrays import lengths_to_offsets
from brackish.llm.jaccard import drop_near_duplicates, jaccard_components
from brackish.llm.shingles import SparseRows
from brackish.session import session_settings
from tests.llm.support import (
    NO_BROADCAST_CONF,
    SMALL_BATCH_CONF,
    brute_force_components,
    document,
    run_reference_sql,
    table,
    tokenize_words,
)
from tests.support import assert_same_rows


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus of near-duplicate clusters and chains, shared passages, pairs at the threshold and edge cases."""
    rng = random.Random(1)

    def generate_words(n_words: int) -> list[str]:
        return [f"w{rng.randrange(10**9)}" for _ in range(n_words)]

    def perturb(words: list[str], n_edits: int) -> list[str]:
        edit_indices = rng.sample(range(len(words)), n_edits)
        return [
            rng.choice("xy") if i in edit_indices else word
            for i, word in enumerate(words)
        ]

    cluster_base = generate_words(160)
    chain_base = generate_words(400)
    passage = generate_words(60)
    boundary = generate_words(55)
    long = generate_words(30_000)
    texts = [
        perturb(cluster_base, rng.randrange(6))[rng.randrange(3) :] for _ in range(130)
    ]
    texts += [
        chain_base[start : start + rng.randrange(70, 90)] for start in range(0, 300, 5)
    ]
    texts += [passage + generate_words(rng.randrange(20)) for _ in range(60)]
    texts += [
        boundary[:44],
        boundary[:54],
        boundary[:43],
        boundary[:55],
        long,
        perturb(long, 300),
        perturb(long, 2000),
    ]
    texts = [" ".join(words) for words in texts + rng.sample(texts[:250], 30)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "Two words",
        " two\r\nWORDS\x0b",
        "words two",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    texts += ["la " * 9, "la " * 5, "la " * 4]
    rng.shuffle(texts)
    rows = [document(i - 20, text) for i, text in enumerate(texts)]
    return [
        *rows,
        document(900, "one repeated row"),
        document(900, "one repeated row"),
        document(None, "a b"),
    ]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    rows = [row for row in rows if row[0] is not None]
    texts = [tokenize_words(row[1]) for row in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in texts
    ]

    def is_near_duplicate(i: int, j: int) -> bool:
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    links = brute_force_components([row[0] for row in rows], is_near_duplicate)
    return [
        (row[0], len(shingles), component, n)
        for row, shingles, (n, component) in zip(rows, shingle_sets, links)
    ]


@pytest.mark.parametrize(
    ("options", "settings"),
    [
        ({}, {}),
        ({"slice_rows": 8, "hot_sets": 20}, NO_BROADCAST_CONF | SMALL_BATCH_CONF),
    ],
    ids=["ordinary", "hot shingles and many tiles"],
)
def test_links_and_components_match_brute_force(spark, options, settings):
    rows = make_near_duplicate_corpus()
    with session_settings(spark, settings):
        assert_same_rows(
            jaccard_components(table(spark, rows, "documents"), **options),
            brute_force_clusters(rows),
        )


def test_components_are_exact_with_link_counting_disabled(spark):
    rows = make_near_duplicate_corpus()
    actual = jaccard_components(
        table(spark, rows, "documents"), count_links=False, slice_rows=8
    )
    assert_same_rows(actual, [row[:3] for row in brute_force_clusters(rows)])


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    texts = {3: "A b", 4: "a B", 5: None, 6: None, 7: "alone", None: "a b"}
    rows = [document(*row) for row in texts.items()]
    deduplicated = drop_near_duplicates(table(spark, rows + rows[:2], "documents"))
    assert_same_rows(deduplicated, table(spark, rows[:1] + rows[2:], "documents"))


def test_empty_corpus_has_no_components(spark):
    assert jaccard_components(table(spark, [], "documents")).isEmpty()


def test_sample_near_duplicates_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "near_duplicate_documents")
    assert any(doc_id != component for doc_id, _, component, _ in expected)
    assert_same_rows(queries.near_duplicate_documents(spark, sample_dir), expected)


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(2)
    incidence = rng.random((300, 3000)) < rng.choice([0.01, 0.5], 3000)
    weights = rng.integers(1, 9, 3000)
    columns = np.nonzero(incidence)[1]
    rows = SparseRows(
        columns * 7, weights[columns], lengths_to_offsets(incidence.sum(axis=1))
    )
    left = np.arange(0, 300, 2)
    right = np.arange(100, 300)
    assert np.array_equal(
        rows.overlaps(left, right),
        (incidence[left] * 1.0 * weights) @ incidence[right].T,
    )
