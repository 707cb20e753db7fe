"""Check that streaming jobs produce the same tables regardless of arrival order or where they were interrupted."""

import random
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from brackish.social.wordlists import WordLists
from brackish.sources.store import TableStore
from brackish.sources.tables import table_path
from brackish.streaming import posts, readings
from brackish.streaming.arrivals import read_file_stream, backfill
from brackish.streaming.runner import append_batch
from tests.support import assert_matches_sql, column, make_df, oxygen, collect_rows

# Maps each plain SQL statement name to (input table, job factory, result reader).
JOBS = {
    "stream_reading_ingest": ("readings", readings.ingest, readings.ingest_totals),
    "stream_bloom_alerts": (
        "readings",
        readings.raise_alerts,
        lambda store: store.read(readings.RAISED_ALERTS),
    ),
    "stream_depth_means": (
        "readings",
        readings.track_daily_means,
        readings.DAILY_MEANS.read,
    ),
    "stream_sensor_status": (
        "readings",
        readings.track_sensors,
        readings.SENSOR_STATUS.read,
    ),
    "stream_alert_incidents": (
        "readings",
        readings.track_incidents,
        readings.INCIDENTS.read,
    ),
    "stream_comment_sentiment": (
        "forum_comments",
        posts.track_sentiment,
        posts.COMMENT_SCORES.read,
    ),
    "stream_hashtag_counts": (
        "microblog_posts",
        posts.track_hashtags,
        posts.HASHTAG_COUNTS.read,
    ),
}


class FailAfterCommit(TableStore):
    """A store that fails after a batch is committed to the tables, but before Spark checkpoints it as complete."""

    @contextmanager
    def draft(self):
        with super().draft() as draft:
            yield draft
        raise InterruptedError


def inject_failure_before_commit(job):
    def write_then_fail(draft, batch):
        job.write(draft, batch)
        raise InterruptedError

    return replace(job, write=write_then_fail)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_data_and_restarts_do_not_change_result(
    spark, store, tmp_path, awkward_dir, name
):
    table, make_job, read_result = JOBS[name]
    rows = parquet.read_table(table_path(awkward_dir, table))
    shuffled_indices = random.Random(12).sample(range(len(rows)), len(rows))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    extra_args = [WordLists(spark, awkward_dir)] if table == "forum_comments" else []
    job = make_job(
        read_file_stream(spark, str(input_dir), table, files_per_batch=1), *extra_args
    )

    parquet.write_table(rows.take(shuffled_indices[::2]), input_dir / "first.parquet")
    with pytest.raises(StreamingQueryException):
        job.catch_up(FailAfterCommit(spark, store.root))
    parquet.write_table(rows.take(shuffled_indices[1::2]), input_dir / "second.parquet")
    with pytest.raises(StreamingQueryException):
        inject_failure_before_commit(job).catch_up(TableStore(spark, store.root))

    assert_matches_sql(
        read_result(job.catch_up(TableStore(spark, store.root))), awkward_dir, name
    )


def test_late_reading_merges_adjacent_incidents(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")

    def ingest_and_get_incidents(*times: str) -> list[tuple]:
        make_df(
            spark, [oxygen(5, timestamp=time) for time in times], "readings"
        ).write.parquet(input_dir, mode="append")
        readings.track_incidents(
            read_file_stream(spark, input_dir, "readings")
        ).catch_up(store)
        incidents = readings.INCIDENTS.read(store)
        return sorted(
            collect_rows(
                incidents.selectExpr("day(started_at)", "day(ended_at)", "n_readings")
            )
        )

    assert ingest_and_get_incidents("2020-05-01 12:00", "2020-05-03 12:00") == [
        (1, 1, 1),
        (3, 3, 1),
    ]
    assert ingest_and_get_incidents("2020-05-02 12:00", "2020-05-04 12:00:01") == [
        (1, 3, 3),
        (4, 4, 1),
    ]


def test_backfill_runs_in_multiple_batches(spark, store, awkward_dir):
    readings.raise_alerts(backfill(spark, awkward_dir, "readings", batches=3)).catch_up(
        store
    )
    assert len(store.folders(readings.RAISED_ALERTS)) == 3


def test_appended_batches_are_compacted(spark, store):
    folder_counts = []
    for batch_id in range(10):
        with store.draft() as draft:
            append_batch(
                draft, {"numbers": spark.range(batch_id, batch_id + 1)}, merge_every=3
            )
        folder_counts.append(len(store.folders("numbers")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert column(store.read("numbers"), "id") == list(range(10))
