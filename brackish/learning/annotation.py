"""Batch inference on new posts using the saved tagger and sentiment classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.text import split_words
from brackish.learning.classifier import predict_with_saved_model
from brackish.learning.tagger import Tagger
from brackish.social.cleaning import clean_posts
from brackish.social.sentiment import score_sentiment
from brackish.social.wordlists import WordLists
from brackish.sources.store import StoredTables

ANNOTATED_POSTS = "annotated/posts"


def annotate(
    model_store: StoredTables, posts: DataFrame, lists: WordLists
) -> DataFrame:
    """Return `(row_no, tokens, tags, predicted)` for each post with a non-null `description`, without retraining.

    Tokens are the post's cleaned words, if any, each with a part-of-speech tag. Sentiment is predicted on the raw text.
    """
    posts = posts.select("row_no", "description").filter(filled("description"))
    sentences = clean_posts(posts, lists.emoji).select(
        "row_no", split_words(F.col("clean_text")).alias("words")
    )
    ordered_tokens = F.sort_array(
        F.collect_list(F.struct("word_no", "word", "predicted"))
    ).alias("tagged")
    tagged = (
        Tagger.load(model_store)
        .tag(sentences, "row_no")
        .groupBy("row_no")
        .agg(ordered_tokens)
    )

    scored = score_sentiment(
        posts.withColumnRenamed("description", "body"), lists.lexicon, "row_no", "body"
    )
    predictions = predict_with_saved_model(model_store, scored).select(
        "row_no", "predicted"
    )
    return predictions.join(tagged, "row_no", "left").select(
        "row_no",
        F.coalesce("tagged.word", F.array()).alias("tokens"),
        F.coalesce("tagged.predicted", F.array()).alias("tags"),
        "predicted",
    )
