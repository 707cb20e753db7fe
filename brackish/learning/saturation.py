"""Regression model that estimates missing daily oxygen saturation from temperature, depth, season and waterbody."""

from datetime import date
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.numbers import clamp, float_mean
from brackish.functions.oxygen import OXYGEN, PERCENT_SATURATION, TEMPERATURE
from brackish.functions.times import date_of, encode_season
from brackish.learning.evaluation import evaluation_table_name, evaluate_mse
from brackish.learning.registry import save_model
from brackish.parallel import run_in_parallel
from brackish.scratch import materialize
from brackish.sources.store import TableStore

MODEL = "oxygen_estimate"
WATERBODY_OFFSETS = f"models/{MODEL}_offsets"

# Temperatures outside this range indicate error codes or faulty probes.
_PLAUSIBLE_CELSIUS = (-5, 40)
# Depth is capped at this value, which also stops mistyped depths from distorting the fit.
_DEEP_METRES = 50.0
_SATURATED = 100.0
# Shrinkage search grid. Consecutive days are highly correlated, so an effect needs `shrinkage` samples for half weight.
SHRINKAGE_CANDIDATES = (10, 100, 1000)
_VALIDATION_FRACTION = 0.25


def daily_cases(readings: DataFrame) -> DataFrame:
    """Average temperature and `observed` saturation (if any) per station, depth and day with a temperature reading."""
    location_keys = ["waterbody", "station", "depth"]
    value = F.col("value")
    is_temperature = F.col("variable") == TEMPERATURE
    is_saturation = (F.col("variable") == OXYGEN) & (
        F.col("units") == PERCENT_SATURATION
    )
    return (
        readings.filter(
            (is_temperature | is_saturation)
            & filled(*location_keys, "timestamp", "value")
        )
        .groupBy(*location_keys, date_of("timestamp").alias("reading_date"))
        .agg(
            float_mean(F.when(is_saturation, value)).alias("observed"),
            float_mean(
                F.when(is_temperature & value.between(*_PLAUSIBLE_CELSIUS), value)
            ).alias("temperature"),
            F.bool_or(is_temperature).alias("logs_temperature"),
        )
        .filter("logs_temperature")
        .drop("logs_temperature")
    )


def _feature_vector() -> Column:
    temperature = F.zeroifnull("temperature")
    is_missing = F.isnull("temperature").cast("double")
    depth = clamp(F.col("depth").cast("double"), 0.0, _DEEP_METRES)
    return array_to_vector(
        F.array(
            temperature,
            is_missing,
            depth,
            temperature * depth,
            *encode_season(F.col("reading_date")),
        )
    )


def train(samples: DataFrame, shrinkage: float) -> LinearRegressionModel | None:
    """Fit a ridge regression on the labelled samples, if any. The normal equation solver needs only one pass."""
    labelled = samples.filter(filled("observed"))
    n_samples, label_stddev = labelled.agg(
        F.count("*"), F.stddev_pop("observed")
    ).first()
    if not n_samples:
        return None
    # Spark divides the penalty by the standard deviation of the labels.
    regression = LinearRegression(
        labelCol="observed",
        solver="normal",
        regParam=label_stddev * shrinkage / n_samples,
    )
    return regression.fit(labelled.withColumn("features", _feature_vector()))


def _with_prediction(
    model: LinearRegressionModel | None, samples: DataFrame
) -> DataFrame:
    if model is None:
        return samples.withColumn("prediction", F.lit(_SATURATED))
    return model.transform(samples.withColumn("features", _feature_vector()))


def compute_waterbody_offsets(
    model: LinearRegressionModel | None, samples: DataFrame, shrinkage: float
) -> DataFrame:
    """Compute each waterbody's mean residual against the global model, shrunk towards zero."""
    offset = F.expr(f"sum(observed - prediction) / (count(*) + {shrinkage}) AS offset")
    return (
        _with_prediction(model, samples.filter(filled("observed")))
        .groupBy("waterbody")
        .agg(offset)
    )


def predict(
    model: LinearRegressionModel | None, offsets: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return the samples with their saturation `estimate`. Assumes full saturation if there is no model."""
    estimate = (F.col("prediction") + F.zeroifnull("offset")).alias("estimate")
    predictions = _with_prediction(model, samples).join(offsets, "waterbody", "left")
    return predictions.select(*samples.drop("temperature").columns, estimate)


def tune_shrinkage(samples: DataFrame) -> float:
    """Return the `SHRINKAGE_CANDIDATES` value with the lowest MSE, holding out the latest 25% of labelled samples."""
    labelled = samples.filter(filled("observed"))
    day = F.unix_date("reading_date")
    split_day = labelled.agg(F.percentile(day, 1 - _VALIDATION_FRACTION)).first()[0]
    training = labelled.filter(day < split_day)
    validation = labelled.filter(day >= split_day)

    def compute_validation_mse(shrinkage: float) -> float:
        model = train(training, shrinkage)
        estimates = predict(
            model, compute_waterbody_offsets(model, training, shrinkage), validation
        )
        return estimates.selectExpr(
            "zeroifnull(avg(pow(estimate - observed, 2)))"
        ).first()[0]

    return min(
        zip(
            run_in_parallel(
                samples.sparkSession,
                [
                    partial(compute_validation_mse, shrinkage)
                    for shrinkage in SHRINKAGE_CANDIDATES
                ],
            ),
            SHRINKAGE_CANDIDATES,
        )
    )[1]


def backtest(store: TableStore, readings: DataFrame, cutoff: date) -> DataFrame:
    """Train on the days before `cutoff`, save the model and its evaluation, and return estimates from `cutoff` on."""
    samples = materialize(daily_cases(readings), "daily-cases")
    training = samples.filter(F.col("reading_date") < cutoff)
    shrinkage = tune_shrinkage(training)
    model = train(training, shrinkage)
    with store.draft() as draft:
        save_model(draft, MODEL, model)
        offsets = draft.replace(
            WATERBODY_OFFSETS, compute_waterbody_offsets(model, training, shrinkage)
        )
        estimates = predict(
            model, offsets, samples.filter(F.col("reading_date") >= cutoff)
        )
        draft.replace(
            evaluation_table_name(MODEL),
            evaluate_mse(estimates, training, F.col("observed"), F.col("estimate")),
        )
    return estimates
