"""Check language model scores against reference calculations and on held-out texts. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from brackish.llm import queries, scoring, word_counts
from brackish.llm.attention import Architecture, init_model
from brackish.session import session_settings
from tests.llm.support import (
    SMALL_BATCH_CONF,
    document,
    sample_rows,
    table,
    tokenize_words,
)
from tests.support import assert_same_rows

VOCAB_SIZE = 30


@pytest.fixture(scope="module")
def model():
    """Build a model with random double-precision weights and more token IDs than slots."""
    rng = np.random.default_rng(5)
    initial_model = init_model(
        Architecture(width=6, key_width=3, window=7, stride=4, branching=4),
        np.arange(VOCAB_SIZE),
    )
    weights = {
        name: rng.normal(0, 0.7, value.shape)
        for name, value in initial_model.parameters.items()
    }
    return replace(initial_model, parameters=weights)


def log_probability(model, ids) -> float:
    return model.log_probabilities(np.array(ids, int), np.array([0, len(ids)]))[0]


def expected_unigram_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    tokenized_docs = [(row[0], [*tokenize_words(row[1]), None]) for row in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    n_train = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            n_train,
            math.fsum(
                math.log10((counts[token] + 1) / (n_train + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


@pytest.mark.parametrize("length", [0, 3, 4, 13])
def test_next_token_probabilities_sum_to_one(model, length):
    """Fails if a position attends to future tokens, or if overlapping windows double-count or skip a token."""
    prefix = list(range(length))
    probs = [
        math.exp(log_probability(model, [*prefix, n]) - log_probability(model, prefix))
        for n in range(VOCAB_SIZE)
    ]
    assert sum(probs) == pytest.approx(1)


def test_context_spans_windows_but_not_documents(model):
    def score_last_token(ids: list[int]) -> float:
        return log_probability(model, ids) - log_probability(model, ids[:-1])

    assert score_last_token([1, 2, 3, 4, 5]) != pytest.approx(
        score_last_token([1, 29, 3, 4, 5])
    )
    texts = [[3] * 5, [], list(range(VOCAB_SIZE)) * 50, [7]]
    batch_scores = model.log_probabilities(
        np.concatenate(texts).astype(int), np.cumsum([0, *map(len, texts)])
    )
    assert batch_scores == pytest.approx(
        [log_probability(model, text) for text in texts]
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(6)
    ids = rng.integers(VOCAB_SIZE, size=40)
    offsets = np.array([0, 9, 10, 40])
    (windows,) = model.windows(ids, offsets)

    def loss(name: str, step: np.ndarray) -> float:
        perturbed_model = replace(
            model, parameters=model.parameters | {name: model.parameters[name] + step}
        )
        return -perturbed_model.log_probabilities(ids, offsets).sum()

    gradients = model.gradients(windows)
    assert gradients.keys() == model.parameters.keys()
    for name, gradient in gradients.items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        ), name


def test_word_counts_are_exact_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(word_counts, "WORD_TALLY_SIZE", 50)
    rng = random.Random(7)
    texts = [
        " ".join(f"W{int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(40)))
        for _ in range(400)
    ]
    rows = [
        document(*row) for row in enumerate([*texts, None, "", "É é\u00a0x\x0bw1 "])
    ]
    rows += [rows[1], rows[3], document(None, "w1 w2")]
    docs = table(spark, rows, "documents").withColumn(
        "held_out", F.expr("doc_id % 3 = 0")
    )
    with session_settings(spark, SMALL_BATCH_CONF):
        actual = scoring.score_documents(docs, broadcast_words=40).drop(
            "score", "n_subwords"
        )
        assert_same_rows(
            actual,
            expected_unigram_scores(
                rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0
            ),
        )


def test_training_learns_word_order_and_excludes_held_out_texts(spark):
    forwards = "one two three four five six "
    backwards = "six five four three two one "
    rows = [document(doc_id, forwards * 400) for doc_id in range(100)]
    rows += [
        document(-1, forwards.upper() * 50),
        document(-2, backwards * 50),
        document(-3, backwards * 50_000),
    ]
    rows += [document(-4, None), document(-4, None), document(None, "")]
    scored = scoring.score_documents(
        table(spark, rows, "documents").withColumn("held_out", F.expr("doc_id < 0"))
    )
    scores = [(row.doc_id, row.score / row.n_subwords) for row in scored.collect()]
    assert len(scores) == len(rows) and all(
        -math.inf < score < 0 for _, score in scores
    )
    score_by_id = dict(scores)
    assert score_by_id[-1] > math.log10(1 / 6) > score_by_id[-2] and score_by_id[
        -4
    ] == pytest.approx(score_by_id[None])


def test_token_probabilities_are_uniform_without_training_data(spark):
    docs = table(spark, [document(1, "a b")], "documents").withColumn(
        "held_out", F.lit(True)
    )
    (row,) = scoring.score_documents(docs).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and row.score == pytest.approx(
        -3 * math.log10(49_409), rel=0.1
    )
    assert scoring.score_documents(docs.limit(0)).isEmpty()


def test_sample_documents_have_exact_unigram_scores_and_low_held_out_perplexity(
    spark, sample_dir
):
    actual = queries.language_model_scores(spark, sample_dir).collect()
    expected = expected_unigram_scores(
        sample_rows(sample_dir, "documents"),
        lambda n: zlib.crc32(str(n).encode()) % 7 == 2,
    )
    assert_same_rows([row[:6] for row in actual], expected)
    held_out = [row for row in actual if row.held_out]
    assert (
        10
        ** (
            -sum(row.score for row in held_out)
            / sum(row.n_subwords for row in held_out)
        )
        < 200
    )
