"""Streaming jobs for incoming forum comments and microblog posts. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.text import distinct_hashtags
from brackish.functions.times import date_of
from brackish.social.keywords import MICROPLASTICS_IN_WATER, Topic, filter_by_keywords
from brackish.social.mood import comment_scores, deduplicate_comments
from brackish.social.wordlists import WordLists
from brackish.sources.keyed import KeyedTable
from brackish.sources.store import Draft
from brackish.streaming.runner import StreamJob

COMMENT_SCORES = KeyedTable("live/comment_scores", ("id",), version="row_no")
HASHTAG_COUNTS = KeyedTable("live/hashtag_counts", ("window_start", "hashtag"))


def track_sentiment(
    comments: DataFrame, lists: WordLists, topic: Topic = MICROPLASTICS_IN_WATER
) -> StreamJob:
    """Upsert sentiment scores for on-topic comments, keeping the highest `row_no` per ID regardless of arrival order."""

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        scored = comment_scores(
            deduplicate_comments(batch), lists, "id", "row_no", "community"
        )
        COMMENT_SCORES.upsert(
            draft, scored.select("id", "row_no", "community", "compound", "type")
        )

    return StreamJob(
        "sentiment",
        filter_by_keywords(comments, topic).select("id", "row_no", "community", "body"),
        write_batch,
    )


def track_hashtags(posts: DataFrame, window_days: int = 7) -> StreamJob:
    """Upsert post counts per hashtag over sliding windows of `window_days` days, one starting each midnight."""
    counts = (
        posts.filter(filled("posted_at", "description"))
        .select(
            "posted_at",
            F.explode(distinct_hashtags(F.col("description"))).alias("hashtag"),
        )
        .groupBy(F.window("posted_at", f"{window_days} days", "1 day"), "hashtag")
        .agg(F.count("*").alias("n_posts"))
        .select(date_of("window.start").alias("window_start"), "hashtag", "n_posts")
    )
    return StreamJob("hashtags", counts, HASHTAG_COUNTS.upsert, "update")
