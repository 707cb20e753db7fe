"""Test that each model beats its baseline on held-out data, avoids leakage, and handles edge cases and missing input."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD

from brackish.learning import (
    classifier,
    forecast,
    language_model,
    queries,
    regimes,
    saturation,
    tagger,
    topics,
)
from brackish.learning.evaluation import evaluation_table_name
from brackish.learning.queries import CUTOFF
from brackish.learning.tagged_terms import top_terms_by_source
from brackish.operators import joins
from brackish.scratch import new_scratch_path
from brackish.session import session_settings
from brackish.social.wordlists import WordLists
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    get_executed_plan,
    make_df,
    oxygen,
    make_reading,
    collect_rows,
)

DAYS = [datetime(2021, 1, 1) + timedelta(days=offset) for offset in range(550)]
EDGE_CASE_READINGS = [
    oxygen(None),
    oxygen(1, timestamp=None),
    oxygen(1, station=None),
    oxygen(1, units="PSU"),
]

# Synthetic corpus in which 'fish' is both a noun and a verb, and suffixes determine the tags of unseen words.
SENTENCES = [
    *((["the", f"{stem}ful", "fish"], ["DET", "ADJ", "NOUN"]) for stem in "abcdefgh"),
    *(
        (["we", "fish", "the", f"{stem}ment"], ["PRON", "VERB", "DET", "NOUN"])
        for stem in "abcde"
    ),
    (["the", None], ["DET", "NOUN"]),
    (["we"], []),
    (None, None),
]


def read_evaluation(store, module):
    return store.read(evaluation_table_name(module.MODEL)).first()


def test_forecast_beats_base_rate_without_leaking_future_readings(spark, store):
    rows = [
        oxygen(round(60 + 50 * math.sin(n / 5)), timestamp=day)
        for n, day in enumerate(DAYS)
        if n % 50
    ]
    forecasts = collect_rows(
        forecast.backtest(
            store, make_df(spark, rows + EDGE_CASE_READINGS, "readings"), CUTOFF
        )
    )
    hypoxic = {row[6].date(): row[10] <= 27 for row in rows}
    next_day_outcomes = {
        day: hypoxic.get(day + timedelta(days=1)) for day in hypoxic if day >= CUTOFF
    }
    known_outcomes = {
        day: alert for day, alert in next_day_outcomes.items() if alert is not None
    }
    assert {row[2]: row[3] for row in forecasts} == known_outcomes
    metrics = read_evaluation(store, forecast)
    assert metrics.error == pytest.approx(
        np.mean([(row[4] - row[3]) ** 2 for row in forecasts])
    )
    assert metrics.error < 0.7 * metrics.baseline_error

    altered_rows = [
        row if row[6].date() <= CUTOFF else oxygen(5, timestamp=row[6]) for row in rows
    ]
    altered_forecasts = collect_rows(
        forecast.backtest(store, make_df(spark, altered_rows, "readings"), CUTOFF)
    )
    assert min(altered_forecasts)[2] == CUTOFF and min(altered_forecasts)[
        4
    ] == pytest.approx(min(forecasts)[4])


def test_oxygen_is_estimated_from_temperature_without_target_leakage(spark, store):
    rng = random.Random(10)
    temp_by_day = {day: rng.randint(0, 20) for day in DAYS}
    temperatures = [
        make_reading(value=degrees, timestamp=day)
        for day, degrees in temp_by_day.items()
    ]
    temperatures.append(
        make_reading(value="-99.999", depth="9999999", timestamp=DAYS[-1])
    )
    saturations = [
        oxygen(110 - 2 * degrees + rng.randint(-3, 3), timestamp=day)
        for day, degrees in temp_by_day.items()
    ]

    estimates = saturation.backtest(
        store,
        make_df(spark, temperatures + saturations + EDGE_CASE_READINGS, "readings"),
        CUTOFF,
    )
    metrics = read_evaluation(store, saturation)
    assert metrics.n_held_out == 185 and metrics.error < 0.1 * metrics.baseline_error
    assert [math.isfinite(row.estimate) for row in estimates.collect()] == [True] * 186

    unlabelled_estimates = saturation.backtest(
        store, make_df(spark, temperatures + saturations[:365], "readings"), CUTOFF
    )
    assert_same_rows(unlabelled_estimates.drop("observed"), estimates.drop("observed"))


@pytest.mark.parametrize("first_day", [363, 365], ids=["uniform history", "no history"])
def test_models_predict_with_little_or_no_training_data(
    spark, store, awkward_dir, first_day
):
    days = DAYS[first_day:368]
    rows = [
        row
        for day in days
        for row in (make_reading(timestamp=day), oxygen(90, timestamp=day))
    ]
    readings = make_df(spark, rows, "readings")
    assert [
        0 <= row.probability <= 0.5
        for row in forecast.backtest(store, readings, CUTOFF).collect()
    ] == [True] * 2
    assert [
        89 < row.estimate <= 100
        for row in saturation.backtest(store, readings, CUTOFF).collect()
    ] == [True] * 3
    comments = make_df(
        spark,
        [(n, str(n), None, day, "bad", "negative") for n, day in enumerate(days)],
        "forum_comments",
    )
    predictions = classifier.backtest(
        store, comments, WordLists(spark, awkward_dir).lexicon, CUTOFF
    )
    assert [row.predicted for row in predictions.collect()] == ["negative"] * 3


def test_well_separated_stations_cluster_into_different_regimes(spark):
    rows = [make_reading(station="no oxygen"), *EDGE_CASE_READINGS]
    for degrees, percent, index in itertools.product((4, 16), (40, 100), range(6)):
        station = f"{degrees} {percent}/{index}"
        rows += [
            make_reading(station=station, value=degrees + index / 8 + deviation)
            for deviation in (-1, 1)
        ]
        rows.append(oxygen(percent + index, station=station))
    result = regimes.assign_regimes(
        regimes.build_station_features(make_df(spark, rows, "readings"))
    ).collect()
    assert [row.sd_temp for row in result] == pytest.approx([1] * 24)
    assert sorted(
        regime
        for _, regime in {(row.station.split("/")[0], row.regime) for row in result}
    ) == [1, 2, 3, 4]


def test_sample_stations_are_assigned_to_nearest_centroid(spark, sample_dir):
    result = queries.station_regimes(spark, sample_dir).toPandas()
    features = result[list(regimes.FEATURE_COLUMNS)]
    points = (features - features.mean()) / features.std(ddof=0)
    distances = (
        (points.to_numpy()[:, None] - points.groupby(result.regime).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert list(distances.argmin(axis=1) + 1) == list(result.regime)
    assert distances.min(axis=1).sum() <= 0.6 * (points.to_numpy() ** 2).sum()


def test_classifier_learns_words_missing_from_lexicon(spark, store, awkward_dir):
    # Synthetic comments; 'murky' is not in the lexicon.
    label_by_body = {
        "good water": "positive",
        "murky water": "negative",
        "just water": "neutral",
        "": "Unsure",
    }
    examples = itertools.cycle(label_by_body.items())
    rows = [(n, str(n), None, day, *next(examples)) for n, day in enumerate(DAYS)]
    rows += [
        (600, "549", None, DAYS[-1], None, None),
        (601, None, None, DAYS[-1], "good", None),
    ]
    lexicon = WordLists(spark, awkward_dir).lexicon
    predictions = classifier.backtest(
        store, make_df(spark, rows, "forum_comments"), lexicon, CUTOFF
    )
    metrics = read_evaluation(store, classifier)
    assert predictions.count() == 184
    assert metrics.accuracy == 1 and metrics.baseline_accuracy == pytest.approx(1 / 3)
    assert ("neutral", "negative", 46, 0, 46) in collect_rows(
        classifier.summarise_label_agreement(predictions).drop("n_comments")
    )


def test_language_model_learns_negation_from_pre_cutoff_labels_only(
    spark, store, awkward_dir
):
    # Synthetic comments in which no single word determines the label. Labels from the cutoff on are deliberately wrong.
    label_by_body = {
        "So clear": "positive",
        "so murky": "negative",
        "not clear": "negative",
        "not murky": "positive",
    }
    label_by_body |= {"": "neutral"}
    rows = [
        (n, None, None, day, body, label if day.date() < CUTOFF else "neutral")
        for n, (day, (body, label)) in enumerate(
            zip(DAYS, itertools.cycle(label_by_body.items()))
        )
    ]
    rows += [
        (600, "a", None, None, "so clear " + "so murky " * 20_000, None),
        (601, "b", None, DAYS[0], None, None),
    ]
    comments = make_df(spark, rows, "forum_comments")
    word_lists = WordLists(spark, awkward_dir)
    *predictions, long_text_row = sorted(
        language_model.compare_with_rules(store, comments, word_lists, CUTOFF).collect()
    )
    assert [row.predicted for row in predictions] == [
        label_by_body[row[4]] for row in rows[:-2]
    ]
    assert [row.tuned_on for row in predictions] == [
        day.date() < CUTOFF for day in DAYS
    ]
    assert all(
        1 / 3 < row.confidence <= 1 and row.agrees == (row.predicted == "neutral")
        for row in predictions
    )
    assert (long_text_row.row_no, long_text_row.predicted, long_text_row.tuned_on) == (
        600,
        "negative",
        False,
    )


def test_tagger_handles_unseen_and_ambiguous_words(spark, store):
    held_out = [
        (
            ["we", "fish", "the", "zestful", "fish"],
            ["PRON", "VERB", "DET", "ADJ", "NOUN"],
        ),
        (["a"], None),
    ]
    rows = [("train", *sentence) for sentence in SENTENCES] + [
        ("test", *sentence) for sentence in held_out
    ]
    tagged = tagger.backtest(
        store,
        make_df(spark, [(n, *row) for n, row in enumerate(rows)], "tagged_sentences"),
    )
    assert [row.predicted for row in sorted(tagged.collect())] == held_out[0][1]
    assert tuple(read_evaluation(store, tagger)) == (5, 1.0, 0.6)


def test_tagging_shuffles_only_rare_words_and_only_once(spark, store, monkeypatch):
    with store.draft() as draft:
        sentences = tagger.filter_valid_sentences(
            make_df(spark, SENTENCES, "words array<string>, tags array<string>")
        )
        rare_words = spark.range(9000).selectExpr(
            "array(md5(string(id)) || 'ful') AS words", "array('ADJ') AS tags"
        )
        model = tagger.Tagger.train(draft, sentences.union(rare_words))
    expected = collect_rows(model.tag(sentences))
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", 100_000)
    monkeypatch.setattr(joins, "MAX_FREQUENT_ENTRIES", 1000)
    with session_settings(spark, LARGE_INPUT_CONF):
        assert (
            get_executed_plan(tagged := model.tag(sentences)).count("SortMergeJoin")
            == 1
        )
    assert_same_rows(tagged, expected)


def test_ambiguous_word_counts_as_term_only_when_tagged_as_noun(
    spark, store, awkward_dir
):
    with store.draft() as draft:
        sentences = make_df(spark, SENTENCES, "words array<string>, tags array<string>")
        tagger.Tagger.train(draft, tagger.filter_valid_sentences(sentences))
    comments = make_df(
        spark, [("The zestful fish. We fish the pavement!",), (None,)], "body string"
    )
    posts = make_df(
        spark, [("We fish the pavements 🌊 #fish",), ("",)], "description string"
    )
    result = top_terms_by_source(
        tagger.Tagger.load(store), comments, posts, WordLists(spark, awkward_dir)
    )
    assert_same_rows(
        result.select("source", "term", "n"),
        [
            ("forum", "fish", 1),
            ("forum", "zestful", 1),
            ("forum", "pavement", 1),
            ("microblog", "pavement", 1),
        ],
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(11)
    docs = [
        (n, ["everywhere", *(f"{'ab'[n % 2]}{rng.randrange(150)}" for _ in range(20))])
        for n in range(400)
    ]
    distributions = defaultdict(list)
    posts = make_df(spark, [*docs, (-1, [])], "row_no int, words array<string>")
    for row in topics.fit_theme_distributions(posts, themes=2).collect():
        distributions[row.row_no].append(
            (row.share, "".join({word[0] for word in row.leading_words}))
        )
    assert sorted(distributions.pop(-1)) == [(0.5, "a"), (0.5, "b")]
    assert [
        sum(share for share, _ in dist) for dist in distributions.values()
    ] == pytest.approx([1] * 400)
    assert Counter((n % 2, max(dist)[1]) for n, dist in distributions.items()) == {
        (0, "a"): 200,
        (1, "b"): 200,
    }


def test_rare_word_posts_get_correct_topic_with_large_vocabulary(spark):
    def make_words(topic: str, word_ids) -> list[str]:
        return [f"{topic}{word_id}" for word_id in word_ids]

    # Each post has its topic's 30 common words, plus 12 rare words that can recur only in the last two posts.
    docs = [
        (n, make_words("ab"[n % 2], [*range(30), *range(30 + 12 * n, 42 + 12 * n)]))
        for n in range(5600)
    ]
    docs += [
        (
            -2 + topic_idx,
            make_words("ab"[topic_idx], range(60_030 + 12 * topic_idx, 67_000, 240)),
        )
        for topic_idx in (0, 1)
    ]
    assert len({word for _, words in docs for word in words}) > 2**16
    distributions = topics.fit_theme_distributions(
        make_df(spark, docs, "row_no int, words array<string>"), themes=2
    )
    result = distributions.where("row_no < 0 AND share > 0.9").selectExpr(
        "row_no", "left(leading_words[0], 1)"
    )
    assert_same_rows(result, [(-2, "a"), (-1, "b")])


def generate_bags_of_words(spark, n_posts: int):
    rng = random.Random(5)
    docs = [(n, [f"w{rng.randrange(40)}" for _ in range(12)]) for n in range(n_posts)]
    return make_df(spark, docs, "row_no int, words array<string>")


def test_topic_model_iterations_write_no_scratch_tables(spark, monkeypatch):
    scratch_dir = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent

    def count_tables_written(n_iterations: int) -> int:
        monkeypatch.setattr(topics, "MAX_ITERATIONS", n_iterations)
        existing_paths = set(scratch_dir.iterdir())
        topics.fit_theme_distributions(
            generate_bags_of_words(spark, 50), tolerance=0
        ).collect()
        return len(set(scratch_dir.iterdir()) - existing_paths)

    assert count_tables_written(4) == count_tables_written(1) > 0


@pytest.mark.parametrize(
    ("n_posts", "block_words"), [(60, 240), pytest.param(2, 6, id="empty blocks")]
)
def test_blockwise_topic_fit_matches_full_batch_reference(
    spark, monkeypatch, n_posts, block_words
):
    for name, value in {
        "MAX_BLOCK_WORDS": block_words,
        "MAX_ITERATIONS": 3,
        "CHECKPOINT_ITERATIONS": 2,
    }.items():
        monkeypatch.setattr(topics, name, value)
    docs = generate_bags_of_words(spark, n_posts)
    tokens = docs.selectExpr("row_no", "explode(words) AS word").selectExpr(
        "*", "pmod(xxhash64(row_no, word, 1), 3)"
    )
    post_ids, words, initial_topics = map(np.array, zip(*collect_rows(tokens)))
    topic_probs = np.eye(3)[initial_topics]
    for _ in range(3):
        post_topic_counts, word_topic_counts = (
            (keys[:, None] == keys) @ topic_probs - topic_probs
            for keys in (post_ids, words)
        )
        weights = (
            (post_topic_counts + 0.1)
            * (word_topic_counts + 0.01)
            / (topic_probs.sum(axis=0) - topic_probs + 0.01 * len(set(words)))
        )
        topic_probs = weights / weights.sum(axis=1, keepdims=True)
    expected = [
        (n, topic + 1, (topic_probs[post_ids == n, topic].sum() + 0.1) / 12.3)
        for n in range(n_posts)
        for topic in range(3)
    ]
    assert_same_rows(
        topics.fit_theme_distributions(docs, themes=3).drop("leading_words"), expected
    )


def test_topic_distributions_are_independent_of_partition_count(spark, monkeypatch):
    monkeypatch.setattr(topics, "MAX_ITERATIONS", 2)
    docs = generate_bags_of_words(spark, 30)
    expected = collect_rows(topics.fit_theme_distributions(docs))
    repartition = type(docs).repartition
    partition_by = RDD.partitionBy
    monkeypatch.setattr(
        type(docs), "repartition", lambda df, _, *cols: repartition(df, 5, *cols)
    )
    monkeypatch.setattr(RDD, "partitionBy", lambda rdd, _: partition_by(rdd, 3))
    assert_same_rows(topics.fit_theme_distributions(docs), expected)
