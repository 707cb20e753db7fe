"""Check sentiment scores and term counts against hand-computed or brute-force results. All posts are synthetic."""

import itertools
import math
import random
from collections import Counter

import pytest
from brackish.social import exports, mood, queries, terms, words
from brackish.social.sentiment import extract_opinion_words, score_sentiment
from brackish.social.wordlists import WordLists
from tests.support import assert_same_rows, column, make_df, collect_rows


@pytest.fixture
def lists(spark, awkward_dir):
    return WordLists(spark, awkward_dir)


def make_posts_df(spark, texts):
    return make_df(spark, enumerate(texts), "row_no int, clean_text string")


def test_valence_adjustments_match_published_rules(spark, lists):
    cases = {
        "(good).": 1.9,
        "GOOD": 1.9,
        "a GOOD": 1.9,
        "so GOOD": 1.9 + 0.733,
        "very very very bad": -1.9 - 0.293 * 2.85,
        "barely ever meh": -0.2 + 0.293 * 0.95,
        "not a bit of it good": 1.9,
        "isn't not good": 1.9 * 0.74**2,
        "good but but": 0.95,
        "BUT it's not very GOOD": (1.9 + 0.733 + 0.293) * -0.74 * 1.5,
    }
    actual = extract_opinion_words(
        make_posts_df(spark, cases), lists.lexicon, "row_no", "clean_text"
    )
    assert [row.adjusted for row in sorted(actual.collect())] == pytest.approx(
        list(cases.values())
    )


def test_scores_emphatic_balanced_empty_and_null_texts(spark, lists):
    raw_score = 1.9 + 4 * 0.292 + 2 * 0.18
    cases = {
        "good day!!!!! ??": (
            0.0,
            0.184,
            0.816,
            round(raw_score / math.sqrt(raw_score**2 + 15), 4),
        ),
        "good bad!!": (0.5, 0.0, 0.5, 0.0),
        "plain words": (0.0, 1.0, 0.0, 0.0),
        "! a": (0.0, 0.0, 0.0, 0.0),
        None: (None, None, None, None),
    }
    scored = score_sentiment(
        make_posts_df(spark, cases), lists.lexicon, "row_no", "clean_text"
    )
    assert {row[1]: row[2:] for row in collect_rows(scored)} == cases


def test_lexicon_candidate_polarity_follows_comment_sentiment(spark, lists):
    bodies = [
        "good clear clear sea",
        "good clear and",
        "bad murky sea",
        "bad murky",
        "neutral murky",
    ]
    comments = make_df(
        spark,
        [(n, str(n), None, None, body, None) for n, body in enumerate(bodies)],
        "forum_comments",
    )
    # Half of all occurrences are positive, so two positive occurrences out of two give a z-score of 1 / sqrt(2 / 4).
    expected = [
        ("clear", 0, 2, math.sqrt(2)),
        ("sea", 1, 1, 0.0),
        ("murky", 2, 0, -math.sqrt(2)),
    ]
    assert_same_rows(mood.find_lexicon_candidates(comments, lists), expected)


def test_plural_is_merged_only_when_its_singular_is_counted(spark, lists):
    tokens = words.extract_content_tokens(
        make_posts_df(spark, ["nets nets gas ga 12 glass", "net nets glas swim s"]),
        lists.tags,
    )
    expected = [
        ("net", 4, 2),
        ("gas", 1, 1),
        ("glass", 1, 1),
        ("glas", 1, 1),
        ("s", 1, 1),
    ]
    assert_same_rows(terms.count_terms(tokens, lists.stop_words), expected)


def test_collocation_count_is_subtracted_from_unigram_counts(spark, lists):
    texts = ["food the chains", "food chain"] * 10 + [
        "food and chain",
        "food",
        *(f"word{n}" for n in range(200)),
    ]
    cloud = terms.build_word_cloud(
        words.extract_content_tokens(make_posts_df(spark, texts), lists.tags),
        lists.stop_words,
        size=3,
    )
    assert collect_rows(cloud) == [
        ("food chain", 1, 20, 1.0),
        ("food", 2, 2, 0.1),
        ("chain", 3, 1, 0.05),
    ]


def test_frequent_word_estimates_stay_within_error_bounds_when_sketch_overflows(
    spark, lists
):
    rng = random.Random(8)
    vocabulary = ["".join(letters) for letters in itertools.product("bcdéf", repeat=6)]
    tokens = rng.choices(
        vocabulary, [1 / rank for rank in range(1, len(vocabulary) + 1)], k=40_000
    )
    texts = [" And 7".join(tokens[start::50]).upper() for start in range(50)] + [
        None,
        "",
    ]
    posts = make_posts_df(spark, texts).repartition(5)
    estimates = words.estimate_frequent_words(
        posts, "clean_text", lists.stop_words, 0.01, 0.002
    ).collect()
    exact_counts, total = Counter(tokens), len(tokens)
    assert {row.n_total for row in estimates} == {total}
    assert {word for word, n in exact_counts.items() if n >= 0.01 * total} <= {
        row.word for row in estimates
    }
    assert all(exact_counts[row.word] >= 0.006 * total for row in estimates)
    assert all(
        abs(row.n_estimate - exact_counts[row.word]) <= 0.002 * total
        for row in estimates
    )


def test_malformed_export_records_are_quarantined_with_reason(spark, store):
    content = 'header\na,NA,1,"two\r\nlines",\nb,sea,1,text\nc,sea,1.5,text,1\nd,sea,1,"open\ne,sea,1,text,1\n'
    with store.draft() as draft:
        loaded = exports.load_exports(
            draft,
            exports.parse_export_records(
                make_df(spark, [(7, content)], "comment_exports")
            ),
        )
    assert collect_rows(loaded) == [(7, 2, "a", None, 1, "two\r\nlines", None)]
    assert column(store.read(exports.REJECTED_RECORDS), "fault") == [
        "field_count",
        "quoting",
        "value",
    ]
