"""Evaluate models against a baseline on held-out data. Each report is a single row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluation_table_name(model_name: str) -> str:
    """Return the table name for a model's evaluation report."""
    return f"reports/{model_name}_evaluation"


def evaluate_mse(
    test_df: DataFrame, train_df: DataFrame, label: Column, prediction: Column
) -> DataFrame:
    """Compute the mean squared error of the predictions and of a baseline that predicts the training mean."""
    eval_df = test_df.select(
        label.alias("truth"),
        prediction.alias("prediction"),
        train_df.agg(F.avg(label)).scalar().alias("baseline"),
    )
    return eval_df.selectExpr(
        "count(truth) AS n_held_out",
        "avg(pow(prediction - truth, 2)) AS error",
        "avg(pow(baseline - truth, 2)) AS baseline_error",
    )


def evaluate_accuracy(
    test_df: DataFrame, label: Column, prediction: Column, baseline: Column
) -> DataFrame:
    """Compute the accuracy of the predictions and of the baseline."""
    eval_df = test_df.select(
        (prediction == label).alias("hit"), (baseline == label).alias("baseline_hit")
    )
    return eval_df.selectExpr(
        "count(*) AS n_held_out",
        "avg(int(hit)) AS accuracy",
        "avg(int(baseline_hit)) AS baseline_accuracy",
    )
