"""Jobs for model training and for batch inference with saved models."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brackish.learning import (
    classifier,
    forecast,
    language_model,
    queries,
    saturation,
    tagger,
)
from brackish.learning.annotation import ANNOTATED_POSTS, annotate
from brackish.learning.evaluation import evaluation_table_name
from brackish.social.wordlists import WordLists
from brackish.sources.store import TableStore
from brackish.sources.tables import read_table

MODELS = (
    forecast.MODEL,
    saturation.MODEL,
    classifier.MODEL,
    language_model.MODEL,
    tagger.MODEL,
)
OUTLOOK_REPORT = "reports/bloom_outlook"
TAGGED_TERMS = "reports/tagged_terms"


def train(
    spark: SparkSession, name: str, data_dir: str, output_dir: str, cutoff: date
) -> DataFrame:
    """Train the named model, save it to the store at `output_dir`, and return its evaluation on the holdout set.

    The tagger holds out the 'test' fold; the other models hold out all rows from `cutoff` onwards.
    """
    store = TableStore(spark, output_dir)
    word_lists = WordLists(spark, data_dir)
    load_table = partial(read_table, spark, data_dir)
    match name:
        case forecast.MODEL:
            forecast.backtest(store, load_table("readings"), cutoff)
        case saturation.MODEL:
            saturation.backtest(store, load_table("readings"), cutoff)
        case classifier.MODEL:
            classifier.backtest(
                store, load_table("forum_comments"), word_lists.lexicon, cutoff
            )
        case language_model.MODEL:
            language_model.compare_with_rules(
                store, load_table("forum_comments"), word_lists, cutoff
            )
        case tagger.MODEL:
            tagger.backtest(store, load_table("tagged_sentences"))
        case _:
            raise ValueError(f"There is no model {name!r}; choose one of {MODELS}.")
    return store.read(evaluation_table_name(name))


def bloom_outlook(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write each station's bloom alert probability for the day after its latest reading, using the saved model."""
    store = TableStore(spark, output_dir)
    outlook = store.save(
        OUTLOOK_REPORT, forecast.outlook(store, read_table(spark, data_dir, "readings"))
    )
    return outlook.orderBy("probability", ascending=False)


def annotate_posts(
    spark: SparkSession,
    models_dir: str,
    posts_path: str,
    word_lists_dir: str,
    output_dir: str,
) -> DataFrame:
    """Annotate a Parquet table of `(row_no, description)` with the saved models' POS tags and label, and write it."""
    posts = spark.read.parquet(posts_path)
    word_lists = WordLists(spark, word_lists_dir)
    return TableStore(spark, output_dir).save(
        ANNOTATED_POSTS, annotate(TableStore(spark, models_dir), posts, word_lists)
    )


def label_comments(
    spark: SparkSession, models_dir: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Write the comments in `data_dir` with both the saved language model's labels and the rule-based labels."""
    labelled = queries.pretrained_model_sentiment(spark, data_dir, models_dir)
    return TableStore(spark, output_dir).save(language_model.MODEL_LABELS, labelled)


def tagged_terms(
    spark: SparkSession, models_dir: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Write the top nouns and adjectives of the comments and posts in `data_dir`, using the saved tagger."""
    terms = queries.context_tagged_word_cloud(spark, data_dir, models_dir)
    return TableStore(spark, output_dir).save(TAGGED_TERMS, terms)
