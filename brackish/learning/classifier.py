"""Sentiment classifier trained on hand-labelled comments, as an alternative to using the sign of the rule-based score.

The model is a multinomial logistic regression on the rule-based scores and hashed word features. With few
labels it mostly learns the annotators' decision boundaries on the scores; with many it also learns words that are
missing from the lexicon.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.text import extract_letter_runs, lowercase
from brackish.functions.times import date_of
from brackish.learning.evaluation import evaluate_accuracy, evaluation_table_name
from brackish.learning.registry import load_model, save_model
from brackish.scratch import materialize
from brackish.social.mood import deduplicate_comments
from brackish.social.sentiment import (
    LABELS,
    SCORE_COLUMNS,
    score_sentiment,
    sentiment_label,
)
from brackish.sources.store import Draft, StoredTables, TableStore

MODEL = "sentiment_classifier"

# Number of feature hashing buckets, independent of corpus size.
NUM_WORD_FEATURES = 2**16


def is_labelled() -> Column:
    """Check whether a comment's `hand_label` exactly matches one of the three sentiment labels."""
    return F.col("hand_label").isin(*LABELS)


def _with_features(scored: DataFrame) -> DataFrame:
    """Add a `features` vector derived only from the body and its rule-based scores."""
    rule_flags = {
        f"rule_{label}": (sentiment_label(F.col("compound")) == label).cast("double")
        for label in LABELS
    }
    df = scored.withColumns(
        {**rule_flags, "words": extract_letter_runs(lowercase(F.col("body")))}
    )
    df = HashingTF(
        inputCol="words",
        outputCol="present",
        numFeatures=NUM_WORD_FEATURES,
        binary=True,
    ).transform(df)
    df = Normalizer(inputCol="present", outputCol="vocabulary").transform(df)
    return VectorAssembler(
        inputCols=[*SCORE_COLUMNS, *rule_flags, "vocabulary"], outputCol="features"
    ).transform(df)


def train(scored: DataFrame) -> LogisticRegressionModel | None:
    """Fit the classifier on scored comments with a valid `hand_label`, or return None if there are none."""
    labelled = scored.filter(is_labelled())
    if labelled.isEmpty():
        return None
    label = F.array_position(F.lit(list(LABELS)), F.col("hand_label")) - 1.0
    estimator = LogisticRegression(
        family="multinomial",
        regParam=0.003,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    return estimator.fit(
        _with_features(labelled).select("features", label.alias("label"))
    )


def predict(model: LogisticRegressionModel | None, scored: DataFrame) -> DataFrame:
    """Add the `predicted` label to scored comments, falling back to the rule-based label if `model` is None."""
    if model is None:
        return scored.withColumn("predicted", sentiment_label(F.col("compound")))
    predicted = F.get(F.lit(list(LABELS)), F.col("prediction").cast("int"))
    return model.transform(_with_features(scored)).select(
        *scored.columns, predicted.alias("predicted")
    )


def _score_comments(
    comments: DataFrame, lexicon: DataFrame, condition: Column
) -> DataFrame:
    filtered = deduplicate_comments(comments).filter(
        filled("body", "created_at") & condition
    )
    scored = score_sentiment(
        filtered.select("id", "created_at", "body", "hand_label"), lexicon, "id", "body"
    )
    return materialize(scored, "scored-comments")


def train_and_save(
    draft: Draft, comments: DataFrame, lexicon: DataFrame, cutoff: date
) -> None:
    """Train on the labelled comments before `cutoff` and save the model."""
    save_model(
        draft,
        MODEL,
        train(
            _score_comments(
                comments, lexicon, is_labelled() & (date_of("created_at") < cutoff)
            )
        ),
    )


def predict_with_saved_model(store: StoredTables, scored: DataFrame) -> DataFrame:
    """Run `predict` with the latest model saved in the store."""
    return predict(load_model(store, MODEL, LogisticRegressionModel), scored)


def backtest(
    store: TableStore, comments: DataFrame, lexicon: DataFrame, cutoff: date
) -> DataFrame:
    """Train on comments before `cutoff`, save the model, and use the saved copy to label those from `cutoff` onwards.

    The stored evaluation compares the model's accuracy with a majority-class baseline from the training set.
    """
    is_test = date_of("created_at") >= cutoff
    scored = _score_comments(comments, lexicon, is_test | is_labelled())
    train_df = scored.filter(~is_test)
    with store.draft() as draft:
        save_model(draft, MODEL, train(train_df))
        test_df = predict_with_saved_model(draft, scored.filter(is_test))
        baseline = train_df.agg(F.mode("hand_label", deterministic=True)).scalar()
        report = evaluate_accuracy(
            test_df.filter(is_labelled()),
            F.col("hand_label"),
            F.col("predicted"),
            baseline,
        )
        draft.replace(evaluation_table_name(MODEL), report)
    return test_df


def summarise_label_agreement(labelled: DataFrame) -> DataFrame:
    """Count comments per pair of rule-based and predicted labels, and how often each matches the hand label."""
    hand_label = F.col("hand_label")
    return (
        labelled.withColumn("by_rule", sentiment_label(F.col("compound")))
        .groupBy("by_rule", "predicted")
        .agg(
            F.count("*").alias("n_comments"),
            F.count_if(is_labelled()).alias("n_labelled"),
            F.count_if(hand_label == F.col("by_rule")).alias("n_rule_right"),
            F.count_if(hand_label == F.col("predicted")).alias("n_model_right"),
        )
    )
