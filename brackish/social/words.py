"""Tokenize cleaned posts into one row per word. Posts are keyed by `row_no`, and other columns are passed through."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions.text import (
    is_number,
    extract_letter_runs,
    lowercase,
    split_words,
)
from brackish.operators.graphs import weighted_pagerank

CONTENT_TAGS = ("ADJ", "NOUN", "PROPN")

# Number of intermediate tasks that merge the per-partition sketches before the final single-task merge.
SKETCH_MERGERS = 256


def tokenize(posts: DataFrame) -> DataFrame:
    """Explode `clean_text` into one row per `token`, with a 1-based `word_no`."""
    passthrough_cols = posts.drop("clean_text").columns
    words = posts.select(
        *passthrough_cols,
        F.posexplode(split_words(F.col("clean_text"))).alias("index", "token"),
    )
    return words.select(
        *passthrough_cols, (F.col("index") + 1).alias("word_no"), "token"
    )


def extract_content_tokens(
    posts: DataFrame, tags: DataFrame, allowed_tags: Sequence[str] = CONTENT_TAGS
) -> DataFrame:
    """Return tokens whose part-of-speech `tag` is in `allowed_tags`. Unknown tokens are NUM if numeric, else NOUN."""
    tokens = tokenize(posts)
    default_tag = F.when(is_number(F.col("token")), "NUM").otherwise("NOUN")
    tagged = tokens.join(tags, "token", "left").select(
        *tokens.columns, F.coalesce("tag", default_tag).alias("tag")
    )
    return tagged.filter(F.col("tag").isin(*allowed_tags))


def lead_in_post(column: str) -> Column:
    """Return the value of `column` for the next remaining token in the same post.

    This doesn't shuffle the tokens if the posts were partitioned by `row_no` before tokenization.
    """
    return F.lead(column).over(Window.partitionBy("row_no").orderBy("word_no"))


def compute_textrank(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Score words by running PageRank on the word adjacency graph (Mihalcea and Tarau, "TextRank", 2004)."""
    edges = (
        tokens.join(stop_words, "token", "left_anti")
        .withColumn("next_token", lead_in_post("token"))
        .filter(F.col("token") != F.col("next_token"))
        .groupBy(F.least("token", "next_token"), F.greatest("token", "next_token"))
        .count()
    )
    return weighted_pagerank(edges).withColumnRenamed("node", "token")


def estimate_frequent_words(
    df: DataFrame,
    text_col: str,
    stop_words: DataFrame,
    min_support: float = 1e-3,
    relative_error: float = 1e-4,
) -> DataFrame:
    """Use a fixed-size sketch to find the words that make up about `min_support` or more of all `n_total` words.

    `n_estimate` is within `relative_error * n_total` of the true count. The result includes every word at or above
    `min_support`, and none below `min_support - 2 * relative_error`. Only sketches are shuffled, regardless of
    vocabulary size.
    """
    # The sketch's relative error is at most 3.5 / hash table size, and the table's load factor is 0.75.
    max_tracked = math.ceil(3.5 * 0.75 / relative_error)
    top_k = math.ceil(1 / (min_support - 2 * relative_error))
    words = df.select(
        F.explode(extract_letter_runs(lowercase(F.col(text_col)))).alias("token")
    )
    return (
        words.join(stop_words, "token", "left_anti")
        .withColumn("merger", F.spark_partition_id() % SKETCH_MERGERS)
        .groupBy("merger")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(token, {max_tracked}) AS sketch"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.sum("n").alias("n_total"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (word, n_estimate)",
            "n_total",
        )
        .filter(
            F.col("n_estimate") >= (min_support - relative_error) * F.col("n_total")
        )
    )
