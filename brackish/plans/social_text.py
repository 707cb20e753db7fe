"""Social-text job: compute comment scores, sentiment distribution and top terms from forum and microblog data."""

from pyspark.sql import DataFrame, SparkSession

from brackish.operators.profile import profile_tables
from brackish.operators.sets import union_labelled
from brackish.parallel import run_in_parallel
from brackish.plans.steps import Step, run_steps
from brackish.social.clouds import (
    FORUM_TERMS,
    MICROBLOG_TERMS,
    build_comment_word_cloud,
    build_post_word_cloud,
)
from brackish.social.exports import (
    COMMENTS,
    with_export_row_number,
    load_exports_by_header,
    load_exports,
    read_export_files,
)
from brackish.social.keywords import filter_by_keywords, count_matches
from brackish.social.mood import (
    SENTIMENT_SUMMARY,
    sentiment_summary,
    write_scored_comments,
)
from brackish.social.wordlists import WordLists
from brackish.sources.files import folder_fingerprint, contains_csv
from brackish.sources.headers import load_by_header
from brackish.sources.store import Draft, StoredTables, TableStore
from brackish.sources.tables import SCHEMAS

COLUMN_PROFILE = "reports/column_profile"
MATCH_COUNTS = "reports/keyword_match_counts"
POSTS = "source/posts"
REJECTED_POSTS = "rejected/post_records"


def run(
    spark: SparkSession,
    exports_dir: str,
    posts_path: str,
    word_lists_dir: str,
    output_dir: str,
    by_header: bool = False,
) -> DataFrame:
    """Analyse the CSV exports under `exports_dir` and the posts at `posts_path`, and return a summary.

    Exports have the standard five columns or, with `by_header`, any that include id, community.name and body. Posts
    are Parquet, or CSV files with a `description` column. A rerun on unchanged files skips completed steps.
    """

    def load_comments(draft: Draft) -> DataFrame:
        if by_header:
            return load_exports_by_header(draft, exports_dir)
        return load_exports(draft, read_export_files(spark, exports_dir))

    lists = WordLists(spark, word_lists_dir)
    version = f"{folder_fingerprint(spark, exports_dir, posts_path, *lists.paths())} {by_header}"
    return process(
        TableStore(spark, output_dir),
        load_comments,
        lambda draft: read_posts(draft, posts_path),
        lists,
        version,
    )


def read_posts(draft: Draft, path: str) -> DataFrame:
    """Read microblog posts from Parquet, or load them from CSV files of any size and quarantine malformed records."""
    if not contains_csv(draft.spark, path):
        return draft.spark.read.schema(SCHEMAS["microblog_posts"]).parquet(path)
    return with_export_row_number(
        load_by_header(
            draft, path, {"description": "description"}, POSTS, REJECTED_POSTS
        )
    )


def process(
    store: TableStore,
    load_comments: Step,
    get_posts: Step,
    lists: WordLists,
    input_version: str | None = None,
) -> DataFrame:
    """Run the job. `load_comments` writes the comments and `get_posts` returns the posts; each runs only if needed."""
    steps = {
        "load": load_comments,
        "analyse": lambda draft: _analyse(draft, get_posts(draft), lists),
    }
    run_steps(store, "social_text", steps, input_version)
    return summarize_results(store)


def _analyse(draft: Draft, posts: DataFrame, lists: WordLists) -> None:
    comments = draft.read(COMMENTS)
    matches = filter_by_keywords(with_export_row_number(comments))
    run_in_parallel(
        draft.spark,
        [
            lambda: draft.replace(MICROBLOG_TERMS, build_post_word_cloud(posts, lists)),
            lambda: draft.replace(
                FORUM_TERMS, build_comment_word_cloud(matches, lists)
            ),
            lambda: draft.replace(
                SENTIMENT_SUMMARY,
                sentiment_summary(write_scored_comments(draft, matches, lists)),
            ),
            lambda: draft.replace(
                COLUMN_PROFILE, profile_tables({"comments": comments, "posts": posts})
            ),
            lambda: draft.replace(MATCH_COUNTS, count_matches(comments)),
        ],
    )


def summarize_results(store: StoredTables) -> DataFrame:
    """Union the stored sentiment distribution and both term rankings as `(section, item, n)` rows."""
    sections = {
        "sentiment": store.read(SENTIMENT_SUMMARY).selectExpr("type AS item", "n"),
        "forum_terms": store.read(FORUM_TERMS).selectExpr("term AS item", "n"),
        "microblog_terms": store.read(MICROBLOG_TERMS).selectExpr("term AS item", "n"),
    }
    return union_labelled(sections, "section")
