"""Text cleaning pipelines for sentiment scoring, forum comments and microblog posts.

Step order matters, since one step can create or break a pattern match for the next.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions import text as T
from brackish.functions.emoji import EmojiSet

# HTML-escaped remnant of the '>' blockquote marker.
_QUOTE_MARK = "&gt"


def clean_scoring_text(text: Column, emoji: EmojiSet) -> Column:
    """Lowercase text and strip links, HTML tags and emoji. Punctuation is kept because it signals emphasis."""
    return emoji.blank(T.strip_html(T.strip_links(T.lowercase(text))))


def normalize_forum_text(text: Column) -> Column:
    """Lowercase a forum comment and strip blockquote markers, links, HTML tags and user handles."""
    unquoted = T.blank_literal(T.lowercase(text), _QUOTE_MARK)
    return T.strip_forum_handles(T.strip_html(T.strip_links(unquoted)))


def normalize_microblog_text(text: Column) -> Column:
    """Lowercase a microblog post and strip links, HTML tags, blockquote markers, hashtags and mentions."""
    unquoted = T.blank_literal(
        T.strip_html(T.strip_links(T.lowercase(text))), _QUOTE_MARK
    )
    return T.strip_mentions(T.strip_hashtags(unquoted))


def strip_emoji_and_punctuation(text: Column, emoji: EmojiSet) -> Column:
    """Replace emoji and punctuation with spaces, and remove underscores."""
    return T.strip_underscores(T.blank_punctuation(emoji.blank(text)))


def cleaned_comments(comments: DataFrame, emoji: EmojiSet) -> DataFrame:
    """Clean forum comments, replacing `body` with `clean_text`."""
    return comments.withColumn(
        "clean_text",
        strip_emoji_and_punctuation(normalize_forum_text(F.col("body")), emoji),
    ).drop("body")


def clean_posts(posts: DataFrame, emoji: EmojiSet) -> DataFrame:
    """Drop microblog posts with null text and clean the rest, replacing `description` with `clean_text`."""
    text = F.col("description")
    return (
        posts.filter(text.isNotNull())
        .withColumn(
            "clean_text",
            strip_emoji_and_punctuation(normalize_microblog_text(text), emoji),
        )
        .drop(text)
    )
