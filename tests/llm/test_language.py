"""Tests for language identification: finite-difference gradient checks and accuracy on held-out texts."""

import random
import zlib

import numpy as np
import pytest

from brackish.llm import byte_network, queries
from brackish.llm.language import train_identifier
from tests.llm.support import document, sample_rows, table
from tests.support import assert_same_rows, get_executed_plan

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "up": ["abc", "cde", "efg"],
    "down": ["cba", "edc", "gfe"],
    "ru": ["жи", "ша", "дю"],
}


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(n_words))


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        document(seed, generate_text(lang, 30, seed), lang=lang)
        for seed in range(40)
        for lang in SYLLABLES
    ]
    rows += [
        document(None, None, lang="null"),
        document(1, "12 !", lang="digits"),
        document(2, "abc", lang=None),
    ]
    return train_identifier(table(spark, rows, "documents"), sample_rows=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    parameters = {
        name: value.astype(float)
        for name, value in byte_network.init_parameters(3, rng).items()
    }
    windows = rng.integers(257, size=(byte_network.WINDOW_BYTES, 5))
    classes = np.array([0, 1, 2, 1, 0])

    def loss(name: str, step: np.ndarray) -> float:
        probs = byte_network.window_probabilities(
            parameters | {name: parameters[name] + step}, windows
        )
        return -np.log(probs[range(5), classes]).mean()

    for name, gradient in byte_network.gradients(parameters, windows, classes).items():
        step = rng.normal(0, 1e-7, gradient.shape) * (
            parameters[name] != 0 if name == "filters" else 1
        )
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(
    spark, identifier
):
    cases = [(generate_text(lang, 6, 99), lang) for lang in SYLLABLES] * 2
    cases += [
        (f"{generate_text('up', 3000)} {generate_text('down', 30_000)}", "down"),
        (None, "und"),
        ("", "und"),
        ("1 ² 🌊", "und"),
    ]
    docs = table(
        spark, [document(None, text, lang="wrong") for text, _ in cases], "documents"
    )
    predictions = identifier.predict(docs)
    assert identifier.languages == ("down", "ru", "up")
    assert_same_rows(predictions.select("text", "lang_pred"), cases)
    assert_same_rows(predictions.drop("lang_pred", "score"), docs)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.8 < row.score <= 1
        for row in predictions.collect()
    )


def test_keeps_only_texts_with_a_dominant_language(spark, identifier):
    texts = [
        generate_text("ru", 20),
        " ".join(generate_text(lang, 99) for lang in SYLLABLES),
        "123",
        None,
    ]
    docs = table(spark, [document(*row) for row in enumerate(texts)], "documents")
    assert_same_rows(identifier.keep_recognised(docs), docs.filter("doc_id = 0"))
    assert (
        get_executed_plan(identifier.keep_recognised(docs)).count("ArrowEvalPython")
        == 1
    )


def test_predicts_undetermined_without_training_data(spark, identifier):
    empty_df = table(spark, [], "documents")
    predictions = train_identifier(empty_df).predict(
        table(spark, [document(1, "abc")], "documents")
    )
    assert_same_rows(predictions.select("lang_pred", "score"), [("und", 0.0)])
    assert identifier.predict(empty_df).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    languages = {row[0]: row[2] for row in sample_rows(sample_dir, "documents")}
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [(n, zlib.crc32(str(n).encode()) % 3 == 1) for n in languages],
    )
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
