"""A part-of-speech tagger that uses context to handle out-of-vocabulary and ambiguous words.

Training is a single aggregation that counts tags per feature: the word, its suffixes, and the suffixes of adjacent
words. Word counts are smoothed with those of successively shorter suffixes (as in Brants, "TnT", 2000), then combined
with the context features using naive Bayes. The model consists of two tables. The small suffix table is broadcast, as
are the frequent words, so tagging shuffles at most the rare words, and only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.learning.evaluation import evaluate_accuracy, evaluation_table_name
from brackish.operators.costly import with_column_once
from brackish.operators.joins import join_skewed_lookup
from brackish.scratch import materialize
from brackish.sources.store import Draft, MultiTableRows, StoredTables, TableStore

MODEL = "word_tagger"
WORD_WEIGHTS = f"models/{MODEL}_words"
SUFFIX_WEIGHTS = f"models/{MODEL}_endings"

# The tag set is capped because every model row stores one weight per tag.
MAX_TAGS = 1000

# Word features, ordered from most general to most specific.
_SUFFIX_LENGTHS = {"ending_1": 1, "ending_2": 2, "ending_3": 3}
_WORD_FEATURES = (*_SUFFIX_LENGTHS, "word")
_CONTEXT_FEATURES = ("before", "after")
# Pseudo-counts that weight the backoff estimate against a feature's own counts.
_OWN_SMOOTHING, _NEIGHBOUR_SMOOTHING = 1.0, 5.0


def filter_valid_sentences(sentences: DataFrame) -> DataFrame:
    """Keep sentences with exactly one tag per word and no nulls."""
    has_no_nulls = ~F.exists("words", F.isnull) & ~F.exists("tags", F.isnull)
    return sentences.filter(
        has_no_nulls & (F.array_size("words") == F.array_size("tags"))
    )


def _extract_word_features(sentences: DataFrame) -> DataFrame:
    """Explode `words` to one row per word, with the sentence columns, a 1-based `word_no` and the feature columns."""
    words = sentences.selectExpr(
        "*", "posexplode_outer(words) AS (index, word)"
    ).filter("word IS NOT NULL")
    return words.selectExpr(
        "*",
        "index + 1 AS word_no",
        *(
            f"right(word, {length}) AS {suffix_col}"
            for suffix_col, length in _SUFFIX_LENGTHS.items()
        ),
        "coalesce(right(get(words, index - 1), 3), '') AS before",
        "coalesce(right(get(words, index + 1), 3), '') AS after",
    )


def _gold_tag() -> Column:
    return F.get("tags", "index").alias("tag")


def _argmax_tag(tags: Sequence[str], scores_col: str) -> Column:
    """Return the tag with the highest score in the array column `scores_col`. Ties go to the first tag."""
    position = F.expr(f"int(array_position({scores_col}, array_max({scores_col}))) - 1")
    return F.get(F.lit(list(tags)).cast("array<string>"), position)


def _smoothed_probability_sql(
    counts_col: str, backoff_sql: str, pseudo_count: float
) -> str:
    """Build SQL for the probability of tag `i` given a feature, smoothed towards `backoff_sql` for rare features."""
    return f"(coalesce({counts_col}.by_tag[i], 0) + {pseudo_count}D * {backoff_sql}) / (coalesce({counts_col}.total, 0) + {pseudo_count}D)"


def _compute_feature_weights(
    feature_tag_counts: DataFrame, tag_totals: Mapping[str, int]
) -> DataFrame:
    """Compute model weights from `(clue, value, tag, count)` rows, smoothing once per feature rather than per word."""
    tags = sorted(tag_totals)
    by_tag = F.array(
        *(F.sum(F.when(F.col("tag") == tag, F.col("count"))) for tag in tags)
    ).cast("array<double>")
    counts_struct = F.struct(by_tag.alias("by_tag"), F.sum("count").alias("total"))
    features = counts = materialize(
        feature_tag_counts.groupBy("clue", "value").agg(counts_struct.alias("seen")),
        "clue-counts",
    )

    backoff_sql = "prior"
    for suffix_col, length in _SUFFIX_LENGTHS.items():
        suffix_counts = (
            counts.filter(F.col("clue") == suffix_col)
            .select("value", "seen")
            .toDF(suffix_col, f"{suffix_col}_seen")
        )
        suffix = F.when(
            F.col("clue").isin(*_WORD_FEATURES[length:]),
            F.right("value", F.lit(length)),
        )
        features = features.withColumn(suffix_col, suffix).join(
            suffix_counts, suffix_col, "left"
        )
        backoff_sql = _smoothed_probability_sql(
            f"{suffix_col}_seen", backoff_sql, _OWN_SMOOTHING
        )
    probability_sql = _smoothed_probability_sql("seen", backoff_sql, _OWN_SMOOTHING)
    lift_sql = (
        f"{_smoothed_probability_sql('seen', 'prior', _NEIGHBOUR_SMOOTHING)} / prior"
    )
    weights = F.expr(
        f"transform(priors, (prior, i) -> if(clue IN {_CONTEXT_FEATURES}, {lift_sql}, {probability_sql})) AS weights"
    )
    priors = F.lit([tag_totals[tag] / sum(tag_totals.values()) for tag in tags]).cast(
        "array<double>"
    )
    most_frequent_tag = _argmax_tag(tags, "seen.by_tag").alias("usual_tag")
    return features.withColumn("priors", priors).select(
        "clue", "value", weights, most_frequent_tag, "seen.total"
    )


@dataclass(frozen=True)
class Tagger:
    """Part-of-speech tagger backed by word and suffix tables with schema `(clue, value, weights, usual_tag, total)`.

    Weights are ordered by tag name: probabilities for word and suffix features, and multipliers for context features.
    """

    words: DataFrame
    endings: DataFrame
    tag_totals: Mapping[str, int]

    @classmethod
    def train(cls, draft: Draft, sentences: DataFrame) -> Tagger:
        """Train on valid sentences with `words` and `tags`, save the model, and return the saved copy."""
        feature_cols = [*_WORD_FEATURES, *_CONTEXT_FEATURES]
        words = _extract_word_features(sentences).select(_gold_tag(), *feature_cols)
        feature_tag_counts = (
            words.unpivot("tag", feature_cols, "clue", "value")
            .groupBy("clue", "value", "tag")
            .count()
        )
        feature_tag_counts = materialize(feature_tag_counts, "sightings")
        tag_totals = dict(
            feature_tag_counts.filter("clue = 'ending_1'")
            .groupBy("tag")
            .sum("count")
            .take(MAX_TAGS + 1)
        )
        if len(tag_totals) > MAX_TAGS:
            raise ValueError(
                f"A tagger can tell at most {MAX_TAGS} word classes apart."
            )
        weights = _compute_feature_weights(feature_tag_counts, tag_totals)
        routed = weights.withColumn("table_no", F.expr("int(clue != 'word')"))
        draft.replace_routed(
            MultiTableRows(
                routed, dict.fromkeys((WORD_WEIGHTS, SUFFIX_WEIGHTS), weights.columns)
            )
        )
        draft.set_note(WORD_WEIGHTS, tag_totals)
        return cls.load(draft)

    @classmethod
    def load(cls, store: StoredTables) -> Tagger:
        """Load the most recently trained tagger from `store`."""
        return cls(
            store.read(WORD_WEIGHTS),
            store.read(SUFFIX_WEIGHTS),
            store.note(WORD_WEIGHTS),
        )

    def tag(self, sentences: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Return one row per word in `words`, with `passthrough_cols`, `word_no`, `word` and two tag columns.

        `predicted` is the most likely tag in context, and is null only if the training data had no tags. `usual_tag` is
        the word's most frequent training tag, with ties broken by name, and is null for out-of-vocabulary words.
        """
        words = _extract_word_features(sentences)
        # Join on the word first, so that rows are still narrow if a shuffle is needed. Project the passthrough
        # columns before joining, so that the sentence arrays aren't shuffled with every word.
        feature_cols = ["word", *_SUFFIX_LENGTHS, *_CONTEXT_FEATURES]
        passthrough_names = words.select(*passthrough_cols).columns
        words = words.select(*passthrough_cols, "word_no", *feature_cols)
        for feature in feature_cols:
            lookup = (
                (self.words if feature == "word" else self.endings)
                .filter(F.col("clue") == feature)
                .drop("clue")
            )
            words = join_skewed_lookup(
                words,
                lookup.toDF(feature, f"{feature}_weights", f"{feature}_tag", "total"),
                [feature],
                "total",
            )
        words = words.withColumn(
            "own_weights",
            F.coalesce(*(f"{feature}_weights" for feature in reversed(_WORD_FEATURES))),
        )
        tags = sorted(self.tag_totals)
        scores_sql = ", ".join(
            f"coalesce(own_weights[{index}], {self.tag_totals[tag]})"
            f" * coalesce(before_weights[{index}], 1) * coalesce(after_weights[{index}], 1)"
            for index, tag in enumerate(tags)
        )
        scored = with_column_once(
            words, "scores", F.expr(f"cast(array({scores_sql}) AS array<double>)")
        )
        predicted = _argmax_tag(tags, "scores").alias("predicted")
        return scored.select(
            *passthrough_names,
            "word_no",
            "word",
            predicted,
            F.col("word_tag").alias("usual_tag"),
        )


def backtest(store: TableStore, sentences: DataFrame) -> DataFrame:
    """Train on the 'train' fold, save the tagger, and tag the 'test' fold with the saved copy.

    The stored evaluation reports accuracy for the tagger and a most-frequent-tag baseline ('NOUN' for unseen words).
    """
    training, test = (
        filter_valid_sentences(sentences).filter(F.col("fold") == fold)
        for fold in ("train", "test")
    )
    with store.draft() as draft:
        tagged = materialize(
            Tagger.train(draft, training).tag(test, "sentence_id", _gold_tag()),
            "tagged-words",
        )
        baseline = F.coalesce("usual_tag", F.lit("NOUN"))
        draft.replace(
            evaluation_table_name(MODEL),
            evaluate_accuracy(tagged, F.col("tag"), F.col("predicted"), baseline),
        )
    return tagged.select("sentence_id", "word_no", "word", "tag", "predicted")
