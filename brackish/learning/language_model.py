"""A bigram language model, pretrained on unlabelled text and fine-tuned per sentiment on a small hand-labelled set.

Pretraining counts bigrams to estimate their expected frequency in any sample. Fine-tuning computes each label's ratio
of observed to expected counts, first for unigrams and then for bigrams such as 'not good'. Each text is assigned its
maximum-likelihood label. The model uses no lexicon, so it is an independent check on the rule-based labels.

The model is stored as tables, so neither vocabulary size nor text length is limited. Scoring uses two lookup joins,
which shuffle at most the rare words and bigrams. Training and scoring are separate and share only the saved model.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.text import extract_letter_runs
from brackish.functions.times import date_of
from brackish.learning.classifier import summarise_label_agreement, is_labelled
from brackish.learning.evaluation import evaluation_table_name
from brackish.operators.joins import join_skewed_lookup
from brackish.operators.sets import union_all
from brackish.scratch import materialize, materialize_measured
from brackish.social.cleaning import clean_scoring_text
from brackish.social.sentiment import LABELS, compute_scores_by_key, sentiment_label
from brackish.social.wordlists import WordLists
from brackish.sources.store import Draft, StoredTables, TableStore

MODEL = "language_model"
BIGRAM_COUNTS = f"models/{MODEL}_pair_counts"
WORD_WEIGHTS = f"models/{MODEL}_word_weights"
BIGRAM_WEIGHTS = f"models/{MODEL}_pair_weights"
MODEL_LABELS = "sentiment/model_labels"

_BIGRAM_KEYS = ["before", "word"]
# Pseudocounts added to both observed and expected counts to limit the influence of rare words and bigrams.
WORD_SMOOTHING, PAIR_SMOOTHING = 20, 10


def _explode_bigrams(texts: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `body` into one `(before, word)` row per bigram. An empty string marks the start and end of the text."""
    tokenized = texts.select(
        *keep_cols,
        F.array_append(extract_letter_runs(F.col("body")), "").alias("words"),
    )
    words = tokenized.selectExpr("*", "posexplode_outer(words) AS (index, word)")
    return words.selectExpr(
        *keep_cols, "coalesce(get(words, index - 1), '') AS before", "word"
    )


def _prefix_weight_columns(weights: DataFrame, prefix: str) -> DataFrame:
    return weights.withColumnsRenamed({label: f"{prefix}_{label}" for label in LABELS})


def pretrain(draft: Draft, texts: DataFrame) -> None:
    """Count the bigrams in the cleaned `body` column and store the counts. No labels are required."""
    draft.replace(
        BIGRAM_COUNTS,
        _explode_bigrams(texts).groupBy(*_BIGRAM_KEYS).agg(F.count("*").alias("n")),
    )


def fine_tune(
    draft: Draft,
    labelled: DataFrame,
    word_smoothing: float = WORD_SMOOTHING,
    pair_smoothing: float = PAIR_SMOOTHING,
) -> None:
    """Store per-label word and bigram weights: the smoothed log ratio of observed to expected counts."""
    label_counts = [
        F.count_if(F.col("hand_label") == label).alias(label) for label in LABELS
    ]
    counts = (
        _explode_bigrams(labelled, "hand_label")
        .groupBy(*_BIGRAM_KEYS)
        .agg(*label_counts)
    )
    sums = {name: F.zeroifnull(F.sum(name)).alias(name) for name in ("n", *LABELS)}
    pairs = (
        union_all([draft.read(BIGRAM_COUNTS), counts], fill_missing=True)
        .groupBy(*_BIGRAM_KEYS)
        .agg(*sums.values())
    )
    pairs, totals = materialize_measured(pairs, "pair-counts", **sums)
    expected = {
        label: F.col("n") * (totals[label] / max(totals["n"], 1)) for label in LABELS
    }

    word_weights = [
        F.log(
            (F.col(label) + word_smoothing) / (expected[label] + word_smoothing)
        ).alias(label)
        for label in LABELS
    ]
    words = draft.replace(
        WORD_WEIGHTS,
        pairs.groupBy("word").agg(*sums.values()).select("word", "n", *word_weights),
    )

    # A bigram's weight is the residual after adjusting its expected count for both word weights.
    adjusted = {
        label: expected[label] * F.expr(f"exp(first_{label} + second_{label})")
        for label in LABELS
    }
    pair_weights = [
        F.log(
            (F.col(label) + pair_smoothing) / (adjusted[label] + pair_smoothing)
        ).alias(label)
        for label in LABELS
    ]
    for join_key, prefix in zip(_BIGRAM_KEYS, ("first", "second")):
        weights = _prefix_weight_columns(words, prefix).withColumnsRenamed(
            {"word": join_key, "n": "uses"}
        )
        pairs = join_skewed_lookup(pairs, weights, [join_key], "uses")
    draft.replace(BIGRAM_WEIGHTS, pairs.select(*_BIGRAM_KEYS, "n", *pair_weights))


def predict(store: StoredTables, texts: DataFrame, key: str) -> DataFrame:
    """Score texts with the saved model, returning `key`, the `predicted` label and its probability as `confidence`."""
    logits = F.array(
        *(
            F.expr(f"sum(zeroifnull(word_{label}) + zeroifnull(pair_{label}))")
            for label in LABELS
        )
    )
    words = join_skewed_lookup(
        _explode_bigrams(texts, key),
        _prefix_weight_columns(store.read(WORD_WEIGHTS), "word"),
        ["word"],
        "n",
    )
    return (
        join_skewed_lookup(
            words,
            _prefix_weight_columns(store.read(BIGRAM_WEIGHTS), "pair"),
            _BIGRAM_KEYS,
            "n",
        )
        .groupBy(key)
        .agg(logits.alias("evidence"))
        .selectExpr(
            key,
            f"elt(int(array_position(evidence, array_max(evidence))), {', '.join(map(repr, LABELS))}) AS predicted",
            "1 / reduce(evidence, 0D, (total, one) -> total + exp(one - array_max(evidence))) AS confidence",
        )
    )


def clean_comment_bodies(comments: DataFrame, lists: WordLists) -> DataFrame:
    """Drop comments with a null `body` and clean the text for model and rule-based scoring."""
    cleaned = comments.filter(filled("body")).withColumn(
        "body", clean_scoring_text(F.col("body"), lists.emoji)
    )
    return materialize(
        cleaned.select("row_no", "id", "created_at", "hand_label", "body"),
        "cleaned-comments",
    )


def train(
    store: TableStore, comments: DataFrame, lists: WordLists, cutoff: date
) -> None:
    """Pretrain on comments before `cutoff`, fine-tune on the labelled subset, and save the model."""
    train_df = clean_comment_bodies(
        comments.filter(date_of("created_at") < cutoff), lists
    )
    with store.draft() as draft:
        pretrain(draft, train_df)
        fine_tune(draft, train_df.filter(is_labelled()))
        draft.set_note(BIGRAM_WEIGHTS, cutoff.isoformat())


def label_comments(
    store: StoredTables, comments: DataFrame, lists: WordLists
) -> DataFrame:
    """Label each comment that has a body using a saved model (no retraining), alongside its rule-based score and label.

    `tuned_on` flags labelled comments from before the model's cutoff, which must be excluded from evaluation.
    """
    cleaned = clean_comment_bodies(comments, lists)
    predictions = predict(store, cleaned, "row_no")
    tuned_on = is_labelled() & (
        date_of("created_at") < date.fromisoformat(store.note(BIGRAM_WEIGHTS))
    )
    keys = ["row_no", "id", "hand_label", "tuned_on"]
    scores = compute_scores_by_key(
        cleaned.withColumn("tuned_on", tuned_on.eqNullSafe(True)),
        lists.lexicon,
        keys,
        "body",
    )
    joined = scores.join(predictions, "row_no").withColumn(
        "by_rule", sentiment_label(F.col("compound"))
    )
    return joined.selectExpr(
        *keys,
        "predicted",
        "confidence",
        "compound",
        "by_rule",
        "predicted = by_rule AS agrees",
    )


def compare_with_rules(
    store: TableStore, comments: DataFrame, lists: WordLists, cutoff: date
) -> DataFrame:
    """Run `train`, then store the `label_comments` output and a label agreement report excluding fine-tuning rows."""
    train(store, comments, lists, cutoff)
    with store.draft() as draft:
        comparison = draft.replace(MODEL_LABELS, label_comments(store, comments, lists))
        draft.replace(
            evaluation_table_name(MODEL),
            summarise_label_agreement(comparison.filter("NOT tuned_on")),
        )
    return comparison
