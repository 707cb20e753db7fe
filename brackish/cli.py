"""Command-line interface for end-to-end jobs, warehouse maintenance, models, streaming jobs and named queries."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brackish.catalog import discover_queries
from brackish.learning.queries import CUTOFF
from brackish.plans import models, roster, social_text, water_quality
from brackish.scratch import materialize_to_parquet
from brackish.session import build_session, session_settings
from brackish.social.wordlists import WordLists
from brackish.sources.headers import load_by_header
from brackish.sources.inference import infer_folder
from brackish.sources.store import KEEP_SETTING, TableStore
from brackish.streaming import posts, readings
from brackish.streaming.arrivals import read_file_stream

# Maps each stream name to its input table and job factory.
STREAMS = {
    "ingest": ("readings", readings.ingest),
    "alerts": ("readings", readings.raise_alerts),
    "daily-means": ("readings", readings.track_daily_means),
    "sensor-status": ("readings", readings.track_sensors),
    "incidents": ("readings", readings.track_incidents),
    "sentiment": ("forum_comments", posts.track_sentiment),
    "hashtags": ("microblog_posts", posts.track_hashtags),
}


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None,
    keep_tables: str | None,
) -> DataFrame:
    """Run a named query on a data directory, optionally saving its result and intermediate tables."""
    with session_settings(spark, {KEEP_SETTING: keep_tables} if keep_tables else {}):
        result = discover_queries()[name](spark, data_dir)
    return materialize_to_parquet(result, output) if output else result


def load_csv(
    spark: SparkSession, input_dir: str, output_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load CSV columns by header name into 'source/records', writing invalid records to 'rejected/records'."""
    column_mapping = {header: header.replace(".", "_") for header in columns}
    with TableStore(spark, output_dir).draft() as draft:
        return load_by_header(
            draft, input_dir, column_mapping, "source/records", "rejected/records"
        )


def run_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str,
    word_lists: str | None,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    """Run a streaming job that updates a stored table as Parquet files arrive in a directory."""
    table, job_factory = STREAMS[name]
    if name == "sentiment" and not word_lists:
        raise SystemExit("The sentiment stream needs --word-lists.")
    extra_args = [WordLists(spark, word_lists)] if name == "sentiment" else []
    job = job_factory(
        read_file_stream(spark, input_dir, table, files_per_batch), *extra_args
    )
    job.start(TableStore(spark, output_dir), every).awaitTermination()


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brackish", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *args: str, choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help="one of: %(choices)s"
            )
        for arg in args:
            subparser.add_argument(arg)
        return subparser

    add_command("water-quality", water_quality.run, "input_dir", "output_dir")
    add_command(
        "add-deliveries", water_quality.add_deliveries, "input_dir", "output_dir"
    )
    add_command("apply-edits", water_quality.apply_edits, "edits_path", "output_dir")
    add_command("correct", water_quality.correct_readings, "input_dir", "output_dir")
    add_command("sql", water_quality.query_views, "output_dir", "statement")
    add_command("publish", water_quality.publish_to_catalog, "output_dir")
    social = add_command(
        "social-text",
        social_text.run,
        "exports_dir",
        "posts_path",
        "word_lists_dir",
        "output_dir",
    )
    social.add_argument(
        "--by-header",
        action="store_true",
        help="find the exports' columns by their names",
    )
    add_command("roster", roster.run, "input_dir", "output_dir")
    add_command("infer-csv", infer_folder, "input_dir")
    add_command("load-csv", load_csv, "input_dir", "output_dir").add_argument(
        "columns", nargs="+"
    )

    train = add_command(
        "train", models.train, "data_dir", "output_dir", choices=models.MODELS
    )
    train.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=CUTOFF,
        help="first date to hold out",
    )
    add_command("outlook", models.bloom_outlook, "data_dir", "output_dir")
    add_command(
        "annotate",
        models.annotate_posts,
        "models_dir",
        "posts_path",
        "word_lists_dir",
        "output_dir",
    )
    add_command(
        "label-comments", models.label_comments, "models_dir", "data_dir", "output_dir"
    )
    add_command(
        "tagged-terms", models.tagged_terms, "models_dir", "data_dir", "output_dir"
    )

    stream = add_command(
        "stream", run_stream, "input_dir", "output_dir", choices=list(STREAMS)
    )
    stream.add_argument("--word-lists", help="folder with the word lists")
    stream.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="take at most this many files at a time"
    )

    query = add_command(
        "query", run_query, "data_dir", choices=list(discover_queries())
    )
    query.add_argument("--output", help="new Parquet folder for the result")
    query.add_argument(
        "--keep-tables",
        help="folder in which to keep quarantines, reports, models and other tables",
    )
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        action=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = vars(_build_parser().parse_args(argv))
    action = args.pop("action")
    if action is None:
        for name, query in discover_queries().items():
            print(f"{name}: {_get_doc_summary(query)}")
        return
    result = action(SparkSession.getActiveSession() or build_session(), **args)
    if result is not None:
        result.show(truncate=60)
