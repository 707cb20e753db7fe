"""Named ML queries over a data directory. Time-based backtests train on pre-2022 data and evaluate on later data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brackish.learning import (
    classifier,
    forecast,
    language_model,
    regimes,
    saturation,
    tagger,
    topics,
)
from brackish.learning.annotation import ANNOTATED_POSTS, annotate
from brackish.learning.tagged_terms import top_terms_by_source
from brackish.operators.sizes import repartition_by_key, repartition_if_small
from brackish.parallel import run_in_parallel
from brackish.social.clouds import tokenize_comments
from brackish.social.keywords import filter_by_keywords
from brackish.social.wordlists import WordLists
from brackish.sources.store import TableStore
from brackish.sources.tables import read_table

CUTOFF = date(2022, 1, 1)


def bloom_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-day bloom alert probability and the actual outcome for each station and day."""
    return forecast.backtest(
        TableStore.fresh(spark), read_table(spark, data_dir, "readings"), CUTOFF
    )


def oxygen_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily oxygen saturation wherever temperature was logged, alongside the observed value if any."""
    return saturation.backtest(
        TableStore.fresh(spark), read_table(spark, data_dir, "readings"), CUTOFF
    )


def station_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four water regimes by temperature and oxygen."""
    return regimes.assign_regimes(
        regimes.build_station_features(read_table(spark, data_dir, "readings"))
    )


def _classify_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    comments = read_table(spark, data_dir, "forum_comments")
    return classifier.backtest(
        TableStore.fresh(spark), comments, WordLists(spark, data_dir).lexicon, CUTOFF
    )


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of newer comments with a classifier trained on earlier hand-labelled ones."""
    return _classify_comments(spark, data_dir).select("id", "hand_label", "predicted")


def sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted and rule-based labels of newer comments with each other and with the hand labels."""
    return classifier.summarise_label_agreement(_classify_comments(spark, data_dir))


def pretrained_model_sentiment(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Label each comment with the language model saved in `models_dir`, alongside its rule-based label.

    The library ships no weights, so if `models_dir` is omitted, a model is first trained on pre-2022 comments.
    """
    comments = repartition_if_small(
        read_table(spark, data_dir, "forum_comments"), "row_no"
    )
    word_lists = WordLists(spark, data_dir)
    if not models_dir:
        language_model.train(
            store := TableStore.fresh(spark), comments, word_lists, CUTOFF
        )
        models_dir = store.root
    return language_model.label_comments(
        TableStore(spark, models_dir), comments, word_lists
    )


def _read_tagged_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "tagged_sentences"), "sentence_id"
    )


def word_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold and predicted part-of-speech tags for each word in the held-out sentences."""
    return tagger.backtest(
        TableStore.fresh(spark), _read_tagged_sentences(spark, data_dir)
    )


def context_tagged_word_cloud(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the top terms for both platforms, selected with the tagger saved in `models_dir`.

    The library ships no weights, so if `models_dir` is omitted, a tagger is first trained on the hand-tagged sentences.
    """
    if not models_dir:
        with TableStore.fresh(spark).draft() as draft:
            tagger.Tagger.train(
                draft,
                tagger.filter_valid_sentences(_read_tagged_sentences(spark, data_dir)),
            )
        models_dir = draft.root
    trained_tagger = tagger.Tagger.load(TableStore(spark, models_dir))
    comments = repartition_if_small(
        filter_by_keywords(read_table(spark, data_dir, "forum_comments")), "row_no"
    )
    posts = repartition_if_small(
        read_table(spark, data_dir, "microblog_posts"), "row_no"
    )
    return top_terms_by_source(
        trained_tagger, comments, posts, WordLists(spark, data_dir)
    )


def annotate_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tagger and a sentiment model, then use them to annotate and store the microblog posts."""
    word_lists = WordLists(spark, data_dir)
    comments = read_table(spark, data_dir, "forum_comments")
    sentences = tagger.filter_valid_sentences(
        _read_tagged_sentences(spark, data_dir)
    ).filter("fold = 'train'")
    with TableStore.fresh(spark).draft() as draft:
        train_classifier = partial(
            classifier.train_and_save, draft, comments, word_lists.lexicon, CUTOFF
        )
        run_in_parallel(
            spark, [partial(tagger.Tagger.train, draft, sentences), train_classifier]
        )
    posts = repartition_if_small(
        read_table(spark, data_dir, "microblog_posts"), "row_no"
    )
    return TableStore.fresh(spark).save(
        ANNOTATED_POSTS, annotate(TableStore(spark, draft.root), posts, word_lists)
    )


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The themes of the comments on microplastics in water, and each comment's mix of them."""
    word_lists = WordLists(spark, data_dir)
    comments = repartition_by_key(
        filter_by_keywords(read_table(spark, data_dir, "forum_comments")), "row_no"
    )
    return topics.fit_theme_distributions(
        topics.word_bags(
            comments, tokenize_comments(comments, word_lists), word_lists.stop_words
        )
    )
