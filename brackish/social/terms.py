"""Term frequencies and collocations for word clouds.

A plural is normalized to its singular if the singular occurs anywhere in the input. To avoid a lookup per token, tokens
are grouped by `stem`, the token without its plural 's'. The resulting term is the stem if any token matched it exactly,
and the plural otherwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions.text import is_number
from brackish.operators.sets import union_labelled
from brackish.scratch import materialize
from brackish.social.words import lead_in_post

CLOUD_SIZE = 100
COLLOCATION_THRESHOLD = 30
# Lower bound on probabilities, to avoid log(0).
_MIN_PROBABILITY = 1e-10


def _stem_tokens(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop numeric tokens and add `stem` and `is_singular`. Stop words keep their position but get a null stem."""
    token = F.col("token")
    is_plural = token.endswith("s") & ~token.endswith("ss")
    stem = F.when(is_plural, F.left(token, F.length(token) - 1)).otherwise(token)
    return (
        tokens.join(stop_words.withColumn("is_stop_word", F.lit(True)), "token", "left")
        .filter(~is_number(token))
        .withColumns(
            {"stem": F.when(F.isnull("is_stop_word"), stem), "is_singular": ~is_plural}
        )
    )


def _stem_and_drop_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    return _stem_tokens(tokens, stop_words).filter(F.isnull("is_stop_word"))


def _term(has_singular: Column) -> Column:
    return (
        F.when(has_singular, F.col("stem"))
        .otherwise(F.concat("stem", F.lit("s")))
        .alias("term")
    )


def count_terms(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each `term` with its total count `n` and document frequency `n_posts`."""
    return (
        _stem_and_drop_stop_words(tokens, stop_words)
        .groupBy("row_no", "stem")
        .agg(F.bool_or("is_singular").alias("is_singular"), F.count("*").alias("n"))
        .groupBy("stem")
        .agg(
            _term(F.bool_or("is_singular")),
            F.sum("n").alias("n"),
            F.count("*").alias("n_posts"),
        )
        .drop("stem")
    )


def _count_unigrams_and_bigrams(
    tokens: DataFrame, stop_words: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Count unigrams `(stem, term, n)` and bigrams `(stem, next_stem, n)` in a single pass over the posts."""
    bigrams = materialize(
        _stem_tokens(tokens, stop_words)
        .withColumn("next_stem", lead_in_post("stem"))
        .filter(F.isnotnull("stem"))
        .groupBy("stem", "next_stem")
        .agg(F.count("*").alias("n"), F.bool_or("is_singular").alias("is_singular")),
        "word-pairs",
    )
    unigrams = bigrams.groupBy("stem").agg(
        _term(F.bool_or("is_singular")), F.sum("n").alias("n")
    )
    return materialize(unigrams, "words"), bigrams.filter(
        F.isnotnull("next_stem")
    ).drop("is_singular")


def _likelihood_ratio(
    n_bigram: Column, n_first: Column, n_second: Column, total: Column
) -> Column:
    """Return the log-likelihood ratio for the hypothesis that a bigram's second word depends on its first.

    See Dunning, "Accurate Methods for the Statistics of Surprise and Coincidence" (1993).
    """

    def log_likelihood(hits: Column, trials: Column, rate: Column) -> Column:
        log_p, log_q = (
            F.log(F.greatest(prob, F.lit(_MIN_PROBABILITY)))
            for prob in (rate, 1 - rate)
        )
        return hits * log_p + (trials - hits) * log_q

    def log_ratio(hits: Column, trials: Column) -> Column:
        return log_likelihood(
            hits, trials, F.try_divide(hits, trials)
        ) - log_likelihood(hits, trials, n_second / total)

    ratio = 2 * (
        log_ratio(n_bigram, n_first) + log_ratio(n_second - n_bigram, total - n_first)
    )
    return F.when((n_first == total) | (n_second == total), 0.0).otherwise(ratio)


def _select_collocations(
    unigrams: DataFrame, bigrams: DataFrame, threshold: float
) -> DataFrame:
    total = unigrams.agg(F.sum("n")).first()[0] or 1
    score = _likelihood_ratio(
        F.col("n"), F.col("n_first"), F.col("n_second"), F.lit(total)
    )
    return (
        bigrams.join(unigrams.toDF("stem", "first_word", "n_first"), "stem")
        .join(unigrams.toDF("next_stem", "second_word", "n_second"), "next_stem")
        .select("first_word", "second_word", "n", score.alias("score"))
        .filter(F.col("score") > threshold)
    )


def find_collocations(
    tokens: DataFrame, stop_words: DataFrame, threshold: float = COLLOCATION_THRESHOLD
) -> DataFrame:
    """Return the bigrams that occur significantly more or less often than expected by chance."""
    return _select_collocations(
        *_count_unigrams_and_bigrams(tokens, stop_words), threshold
    )


def top_terms(counts: DataFrame, size: int = CLOUD_SIZE) -> DataFrame:
    """Rank the `size` most frequent terms in `(term, n)`, adding a `weight` relative to the highest count."""
    sort_cols = [F.desc("n"), F.asc("term")]
    rank_window = Window.orderBy(*sort_cols)
    weight = F.col("n") / F.first("n").over(rank_window)
    top_counts = counts.orderBy(*sort_cols).limit(size)
    return top_counts.select(
        "term",
        F.row_number().over(rank_window).alias("term_rank"),
        "n",
        weight.alias("weight"),
    )


def build_word_cloud(
    tokens: DataFrame,
    stop_words: DataFrame,
    size: int = CLOUD_SIZE,
    threshold: float = COLLOCATION_THRESHOLD,
) -> DataFrame:
    """Return the top terms, treating each collocation as one term and subtracting its count from both of its words."""
    unigrams, bigrams = _count_unigrams_and_bigrams(tokens, stop_words)
    count_deltas = _select_collocations(unigrams, bigrams, threshold).selectExpr(
        "stack(3, concat(first_word, ' ', second_word), n, first_word, -n, second_word, -n) AS (term, n)"
    )
    counts = (
        unigrams.drop("stem")
        .unionByName(count_deltas)
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )
    return top_terms(counts.filter(F.col("n") > 0), size)


def top_terms_by(
    tokens: DataFrame, stop_words: DataFrame, label_col: str, size: int = CLOUD_SIZE
) -> DataFrame:
    """Return the top terms per label, with the label's `share` of each term's labelled occurrences.

    Intended for low-cardinality labels. Tokens with a null label aren't counted, but their singular forms are still
    used to normalize plurals. Spark limits each partition to its local top terms before ranking within a label.
    """
    stem_window = Window.partitionBy("stem")
    labelled_total = F.sum(F.when(F.isnotnull(label_col), F.col("n"))).over(stem_window)
    rank = F.row_number().over(
        Window.partitionBy(label_col).orderBy(F.desc("n"), "term")
    )
    return (
        _stem_and_drop_stop_words(tokens, stop_words)
        .groupBy("stem", label_col)
        .agg(F.bool_or("is_singular").alias("is_singular"), F.count("*").alias("n"))
        .withColumn("share", F.col("n") / labelled_total)
        .select(
            label_col, _term(F.bool_or("is_singular").over(stem_window)), "n", "share"
        )
        .filter(F.isnotnull(label_col))
        .select(label_col, "term", rank.alias("term_rank"), "n", "share")
        .filter(F.col("term_rank") <= size)
    )


def contrast_terms(
    forum: DataFrame, microblog: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return each term's count per platform and the `ratio` of its relative frequencies, with add-one smoothing."""
    sources = {
        "n_forum": forum.select("token"),
        "n_microblog": microblog.select("token"),
    }
    count_exprs = [
        F.count_if(F.col("counted_in") == name).alias(name) for name in sources
    ]
    counts = materialize(
        _stem_and_drop_stop_words(union_labelled(sources, "counted_in"), stop_words)
        .groupBy("stem")
        .agg(_term(F.bool_or("is_singular")), *count_exprs)
        .drop("stem"),
        "terms",
    )
    forum_rate, microblog_rate = (
        (F.col(name) + 1) / counts.agg(F.sum(F.col(name) + 1)).scalar()
        for name in sources
    )
    return counts.withColumn("ratio", forum_rate / microblog_rate)
