"""K-means clustering of stations into water regimes, used to find comparable sites."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.numbers import float_mean
from brackish.functions.oxygen import OXYGEN, PERCENT_SATURATION, TEMPERATURE
from brackish.scratch import materialize_measured

FEATURE_COLUMNS = ("mean_temp", "sd_temp", "mean_oxygen")

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def build_station_features(readings: DataFrame) -> DataFrame:
    """Compute `FEATURE_COLUMNS` for each station with both temperature and oxygen saturation readings."""
    is_temperature = F.col("variable") == TEMPERATURE
    is_saturation = (F.col("variable") == OXYGEN) & (
        F.col("units") == PERCENT_SATURATION
    )
    temperature, saturation = (
        F.when(condition, F.col("value"))
        for condition in (is_temperature, is_saturation)
    )
    return (
        readings.filter(
            (is_temperature | is_saturation) & filled("waterbody", "station", "value")
        )
        .groupBy("waterbody", "station")
        .agg(
            float_mean(temperature).alias("mean_temp"),
            F.stddev_pop(temperature).alias("sd_temp"),
            float_mean(saturation).alias("mean_oxygen"),
        )
        .filter(filled(*FEATURE_COLUMNS))
    )


def assign_regimes(
    station_features: DataFrame, n_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add a 1-based cluster ID as `regime`. Features are standardised first so that they carry equal weight."""
    stations, stats = materialize_measured(
        station_features,
        "stations",
        n=F.count("*"),
        **{f"{name}_centre": F.avg(name) for name in FEATURE_COLUMNS},
        **{f"{name}_spread": F.stddev_pop(name) for name in FEATURE_COLUMNS},
    )
    if not stats["n"]:
        return stations.withColumn("regime", F.lit(1))

    def standardise(name: str) -> Column:
        mean = stats[f"{name}_centre"]
        stddev = stats[f"{name}_spread"]
        return (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)

    scaled = stations.withColumn(
        "features", array_to_vector(F.array(*map(standardise, FEATURE_COLUMNS)))
    )
    model = KMeans(k=n_clusters, seed=seed, maxIter=100).fit(scaled)
    return model.transform(scaled).select(
        *station_features.columns, (F.col("prediction") + 1).alias("regime")
    )
