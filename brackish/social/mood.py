"""Score forum and microblog sentiment and aggregate it by label, community, month and hashtag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.numbers import rounded_ratio
from brackish.functions.text import distinct_hashtags, extract_letter_runs
from brackish.functions.times import date_of
from brackish.operators.keys import keep_latest_per_key
from brackish.scratch import materialize
from brackish.social.cleaning import clean_scoring_text
from brackish.social.keywords import MICROPLASTICS_IN_WATER, Topic, on_topic
from brackish.social.sentiment import (
    SCORE_COLUMNS,
    sum_compound_scores,
    score_sentiment,
    compute_scores_by_key,
    sentiment_label,
)
from brackish.social.wordlists import WordLists
from brackish.sources.store import Draft

SCORED_COMMENTS = "sentiment/scored_comments"
SENTIMENT_SUMMARY = "reports/sentiment_summary"
COMMENTS_WITHOUT_ID = "rejected/comments_without_id"


def deduplicate_comments(comments: DataFrame) -> DataFrame:
    """Return the latest exported row for each non-null comment id."""
    return keep_latest_per_key(comments.filter(filled("id")), ["id"], ["row_no"])


def _clean_comments(comments: DataFrame, lists: WordLists) -> DataFrame:
    return comments.withColumn("body", clean_scoring_text(F.col("body"), lists.emoji))


def comment_scores(comments: DataFrame, lists: WordLists, *key_cols: str) -> DataFrame:
    """Return `key_cols`, the sentiment scores and the label `type` for each comment's cleaned `body`.

    `key_cols` should be narrow columns that together uniquely identify a comment.
    """
    scores = compute_scores_by_key(
        _clean_comments(comments, lists), lists.lexicon, key_cols, "body"
    )
    return scores.withColumn("type", sentiment_label(F.col("compound")))


def score_comments(
    comments: DataFrame, lists: WordLists, key_col: str = "id"
) -> DataFrame:
    """Clean each comment's `body` and add the sentiment scores and the label `type`. `key_col` must be unique."""
    scored = score_sentiment(
        _clean_comments(comments, lists), lists.lexicon, key_col, "body"
    )
    return scored.withColumn("type", sentiment_label(F.col("compound")))


def write_scored_comments(
    draft: Draft, comments: DataFrame, lists: WordLists
) -> DataFrame:
    """Write and return deduplicated comments with their scores and label. Comments with a null id are quarantined."""
    scored = score_comments(deduplicate_comments(comments), lists).select(
        "id", "community", "body", *SCORE_COLUMNS, "type"
    )
    tables = {
        SCORED_COMMENTS: scored,
        COMMENTS_WITHOUT_ID: comments.filter(F.isnull("id")),
    }
    return draft.replace_all(tables)[SCORED_COMMENTS]


def sentiment_summary(scored: DataFrame) -> DataFrame:
    """Return the comment count and share per label, with the overall mean compound score rounded to two decimals."""
    label_totals = scored.groupBy("type").agg(
        F.count("*").alias("n"), sum_compound_scores().alias("total")
    )
    global_window = Window.partitionBy()
    total_count = F.sum("n").over(global_window)
    overall_mean = rounded_ratio(
        F.sum("total").over(global_window), total_count, 2
    ).cast("double")
    return label_totals.select(
        "type",
        "n",
        (F.col("n") / total_count).alias("share"),
        overall_mean.alias("overall_mean"),
    ).orderBy("type")


def _sentiment_aggregates() -> list[Column]:
    compound = F.col("compound")
    return [
        F.count_if(compound < 0).alias("n_negative"),
        F.count_if(compound == 0).alias("n_neutral"),
        F.count_if(compound > 0).alias("n_positive"),
        (sum_compound_scores().cast("double") / F.count("*")).alias("mean_compound"),
    ]


def aggregate_monthly_sentiment(
    comments: DataFrame, lists: WordLists, topic: Topic = MICROPLASTICS_IN_WATER
) -> DataFrame:
    """Aggregate all comments by community and month into label counts, mean score and number of topic matches."""
    comments_with_month = (
        deduplicate_comments(comments)
        .filter(filled("body", "created_at"))
        .withColumn("month_start", F.trunc(date_of("created_at"), "month"))
        .withColumn("on_topic", on_topic(F.col("body"), topic))
    )
    return (
        comment_scores(
            comments_with_month, lists, "id", "community", "month_start", "on_topic"
        )
        .groupBy("community", "month_start")
        .agg(*_sentiment_aggregates(), F.count_if("on_topic").alias("n_keyword"))
    )


def aggregate_hashtag_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Aggregate post counts and sentiment by hashtag, ignoring case."""
    text = F.col("description")
    posts_with_hashtags = posts.filter(text.contains("#")).withColumn(
        "hashtags", distinct_hashtags(text)
    )
    return (
        score_sentiment(posts_with_hashtags, lexicon, "row_no", "description")
        .select(F.explode("hashtags").alias("hashtag"), "compound")
        .groupBy("hashtag")
        .agg(F.count("*").alias("n_posts"), *_sentiment_aggregates())
        .drop("n_neutral")
    )


def find_lexicon_candidates(comments: DataFrame, lists: WordLists) -> DataFrame:
    """Count the negative and positive comments containing each word, excluding lexicon entries and stop words.

    Opinion words of the same polarity tend to co-occur, so a strongly polarized word may belong in the lexicon.
    `leaning` is the z-score of a word's positive rate against the overall positive rate of all candidate words.
    """
    counts = materialize(
        score_comments(deduplicate_comments(comments).select("id", "body"), lists)
        .filter("compound != 0")
        .select(
            "compound",
            F.explode(F.array_distinct(extract_letter_runs(F.col("body")))).alias(
                "token"
            ),
        )
        .join(lists.lexicon, "token", "left_anti")
        .join(lists.stop_words, "token", "left_anti")
        .groupBy("token")
        .agg(
            F.expr("count_if(compound < 0) AS n_negative"),
            F.expr("count_if(compound > 0) AS n_positive"),
        ),
        "word-uses",
    )
    n_comments = F.col("n_negative") + F.col("n_positive")
    base_rate = counts.agg(F.sum("n_positive") / F.sum(n_comments)).scalar()
    z_score = F.try_divide(
        F.col("n_positive") - n_comments * base_rate,
        F.sqrt(n_comments * base_rate * (1 - base_rate)),
    )
    return counts.withColumn("leaning", z_score)
