"""Backfill each streaming job from an input table in the data directory and return the job's stored output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brackish.social.wordlists import WordLists
from brackish.sources.store import TableStore
from brackish.sources.tables import read_table
from brackish.streaming import posts, readings
from brackish.streaming.arrivals import backfill
from brackish.streaming.runner import StreamJob, estimate_state_partitions


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    make_job: Callable[[DataFrame], StreamJob],
) -> TableStore:
    state_partitions = estimate_state_partitions(read_table(spark, data_dir, table))
    return make_job(backfill(spark, data_dir, table)).catch_up(
        TableStore.fresh(spark), state_partitions
    )


def stream_reading_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readings as a stream and return totals for the staged and quarantined rows."""
    return readings.ingest_totals(
        _run_backfill(spark, data_dir, "readings", readings.ingest)
    )


def stream_bloom_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised during the backfill, one per distinct hypoxic reading."""
    return _run_backfill(spark, data_dir, "readings", readings.raise_alerts).read(
        readings.RAISED_ALERTS
    )


def stream_depth_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of daily mean temperatures by waterbody and depth."""
    return readings.DAILY_MEANS.read(
        _run_backfill(spark, data_dir, "readings", readings.track_daily_means)
    )


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of each sensor's latest station and value."""
    return readings.SENSOR_STATUS.read(
        _run_backfill(spark, data_dir, "readings", readings.track_sensors)
    )


def stream_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of hypoxia incidents per station."""
    return readings.INCIDENTS.read(
        _run_backfill(spark, data_dir, "readings", readings.track_incidents)
    )


def stream_comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table of scores for the comments on microplastics in water."""
    make_job = partial(posts.track_sentiment, lists=WordLists(spark, data_dir))
    return posts.COMMENT_SCORES.read(
        _run_backfill(spark, data_dir, "forum_comments", make_job)
    )


def stream_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of hashtag counts per 7-day sliding window."""
    return posts.HASHTAG_COUNTS.read(
        _run_backfill(spark, data_dir, "microblog_posts", posts.track_hashtags)
    )
