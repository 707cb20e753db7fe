"""Tokenize raw comments and posts into content words and compute their top terms."""

from pyspark.sql import DataFrame

from brackish.operators.sizes import repartition_by_key
from brackish.social.cleaning import cleaned_comments, clean_posts
from brackish.social.mood import comment_scores, deduplicate_comments
from brackish.social.terms import top_terms_by, build_word_cloud
from brackish.social.wordlists import WordLists
from brackish.social.words import extract_content_tokens

FORUM_TERMS = "reports/forum_terms"
MICROBLOG_TERMS = "reports/microblog_terms"


def tokenize_comments(comments: DataFrame, lists: WordLists) -> DataFrame:
    """Return one row per noun, proper noun and adjective in each forum comment's cleaned `body`."""
    return extract_content_tokens(cleaned_comments(comments, lists.emoji), lists.tags)


def tokenize_posts(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Return one row per noun, proper noun and adjective in each microblog post's cleaned `description`."""
    return extract_content_tokens(clean_posts(posts, lists.emoji), lists.tags)


def build_comment_word_cloud(comments: DataFrame, lists: WordLists) -> DataFrame:
    """Return the top terms in forum comments. Repartitioning before tokenizing shuffles far less data."""
    return build_word_cloud(
        tokenize_comments(repartition_by_key(comments, "row_no"), lists),
        lists.stop_words,
    )


def build_post_word_cloud(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Return the top terms in microblog posts."""
    return build_word_cloud(
        tokenize_posts(repartition_by_key(posts, "row_no"), lists), lists.stop_words
    )


def top_terms_by_sentiment(comments: DataFrame, lists: WordLists) -> DataFrame:
    """Return the top terms per sentiment label (negative, neutral, positive), counting each comment once."""
    labels = comment_scores(
        deduplicate_comments(comments), lists, "id", "row_no"
    ).select("row_no", "type")
    labelled_comments = repartition_by_key(comments, "row_no").join(
        labels, "row_no", "left"
    )
    return top_terms_by(
        tokenize_comments(labelled_comments, lists), lists.stop_words, "type"
    )
