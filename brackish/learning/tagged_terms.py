"""Top-term extraction that selects nouns and adjectives with a trained part-of-speech tagger instead of a word list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.emoji import EmojiSet
from brackish.functions.text import split_words
from brackish.learning.tagger import Tagger
from brackish.operators.sets import union_labelled
from brackish.social.cleaning import (
    strip_emoji_and_punctuation,
    normalize_forum_text,
    normalize_microblog_text,
)
from brackish.social.terms import top_terms_by
from brackish.social.wordlists import WordLists
from brackish.social.words import CONTENT_TAGS


def _explode_sentences(posts: DataFrame, text: Column, emoji: EmojiSet) -> DataFrame:
    """Return one row of cleaned `words` per sentence, since the tagger is trained on sentences."""
    sentences = posts.select(F.explode(F.split(text, r"[.!?\n]++")).alias("sentence"))
    return sentences.select(
        split_words(strip_emoji_and_punctuation(F.col("sentence"), emoji)).alias(
            "words"
        )
    )


def top_terms_by_source(
    tagger: Tagger, comments: DataFrame, posts: DataFrame, lists: WordLists
) -> DataFrame:
    """Return the top terms per `source` ('forum' or 'microblog'), with the source's share of each term."""
    sentences_by_source = {
        "forum": _explode_sentences(
            comments, normalize_forum_text(F.col("body")), lists.emoji
        ),
        "microblog": _explode_sentences(
            posts, normalize_microblog_text(F.col("description")), lists.emoji
        ),
    }
    tagged_words = tagger.tag(union_labelled(sentences_by_source, "source"), "source")
    content_words = tagged_words.filter(
        F.col("predicted").isin(*CONTENT_TAGS)
    ).withColumnRenamed("word", "token")
    return top_terms_by(content_words, lists.stop_words, "source")
