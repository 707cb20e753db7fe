"""Forecast next-day hypoxia at each station using logistic regression on its last few days of readings."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions.numbers import clamp
from brackish.functions.oxygen import HYPOXIA_LIMITS, is_hypoxic
from brackish.functions.times import date_of, encode_season
from brackish.learning.evaluation import evaluation_table_name, evaluate_mse
from brackish.learning.registry import load_model, save_model
from brackish.monitoring.oxygen import filter_oxygen_readings
from brackish.operators.keys import keep_latest_per_key
from brackish.scratch import materialize
from brackish.sources.store import StoredTables, TableStore

MODEL = "bloom_forecast"

_STATION_KEYS = ("waterbody", "station")
# Oxygen is normalized by its unit's hypoxia limit and capped here, since any higher level indicates healthy water.
_HEALTHY_LEVEL = 3.0


def station_days(readings: DataFrame) -> DataFrame:
    """Aggregate oxygen readings per station and day into end-of-day features (`signs`) and an `alert_next_day` label.

    The label is null if the next day has no oxygen readings, which is always the case for the latest day.
    """
    limit = F.coalesce(
        *(
            F.when(F.col("units") == unit, limit)
            for unit, limit in HYPOXIA_LIMITS.items()
        )
    )
    level = clamp(F.col("value").cast("double") / limit, 0.0, _HEALTHY_LEVEL)
    daily_stats = (
        filter_oxygen_readings(readings)
        .withColumns({"level": level, "hypoxic": is_hypoxic().cast("double")})
        .groupBy(*_STATION_KEYS, date_of("timestamp").alias("reading_date"))
        .agg(
            F.max("hypoxic").alias("alert"),
            F.avg("hypoxic").alias("hypoxic_share"),
            F.avg("level").alias("mean_level"),
            F.max_by("level", F.struct("timestamp", -F.col("level"))).alias(
                "closing_level"
            ),
        )
        .withColumn("day_no", F.unix_date("reading_date"))
    )
    station_window = Window.partitionBy(*_STATION_KEYS).orderBy("day_no")
    alert = F.col("alert")
    closing_level = F.col("closing_level")
    prior_week_alerts = F.zeroifnull(
        F.sum(alert).over(station_window.rangeBetween(-7, -1))
    )
    features = F.array(
        alert,
        "hypoxic_share",
        "mean_level",
        closing_level,
        (closing_level <= 1).cast("double"),
        F.avg("mean_level").over(station_window.rangeBetween(-2, 0)),
        prior_week_alerts,
        alert * prior_week_alerts,
        *encode_season(F.col("reading_date")),
    )
    label = F.max(alert).over(station_window.rangeBetween(1, 1)) > 0
    return daily_stats.select(
        *_STATION_KEYS,
        "reading_date",
        label.alias("alert_next_day"),
        features.alias("signs"),
    )


def train(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model on labelled station-day rows, or return None if there are none."""
    if examples.isEmpty():
        return None
    label = F.col("alert_next_day").cast("double").alias("label")
    train_df = examples.select(array_to_vector("signs").alias("features"), label)
    return LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    ).fit(train_df)


def predict(model: LogisticRegressionModel | None, days: DataFrame) -> DataFrame:
    """Predict the next-day alert `probability` for each station-day row, defaulting to 0.5 if `model` is None."""
    passthrough_cols = days.drop("signs").columns
    if model is None:
        return days.select(*passthrough_cols, F.lit(0.5).alias("probability"))
    scored = model.transform(days.withColumn("features", array_to_vector("signs")))
    return scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias("probability")
    )


def outlook(store: StoredTables, readings: DataFrame) -> DataFrame:
    """Use the saved model to predict next-day alert `probability` from each station's latest day of oxygen readings."""
    model = load_model(store, MODEL, LogisticRegressionModel)
    if model is None:
        raise ValueError(
            f"No forecast model is stored under {store.root}; train one first."
        )
    return predict(
        model,
        keep_latest_per_key(
            station_days(readings), _STATION_KEYS, ["reading_date"]
        ).drop("alert_next_day"),
    )


def backtest(store: TableStore, readings: DataFrame, cutoff: date) -> DataFrame:
    """Train on readings before `cutoff`, save the model, and forecast the labelled days from `cutoff` onwards.

    The stored evaluation compares the mean squared error with a baseline that predicts the training set's alert rate.
    """
    examples = materialize(
        station_days(readings).filter(F.isnotnull("alert_next_day")), "station-days"
    )
    train_df = examples.filter(F.date_add("reading_date", 1) < cutoff)
    with store.draft() as draft:
        save_model(draft, MODEL, train(train_df))
        model = load_model(draft, MODEL, LogisticRegressionModel)
        forecasts = predict(model, examples.filter(F.col("reading_date") >= cutoff))
        label = F.col("alert_next_day").cast("double")
        draft.replace(
            evaluation_table_name(MODEL),
            evaluate_mse(forecasts, train_df, label, F.col("probability")),
        )
    return forecasts
