"""Roster job: generate account names and a manifest from staff lists. Lists with duplicates produce no accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.roster.accounts import (
    generate_account_names,
    exclude_lists_with_duplicates,
)
from brackish.roster.lists import find_duplicate_lines, parse_lines
from brackish.sources.files import read_numbered_lines
from brackish.sources.store import TableStore

ACCOUNTS = "accounts"
MANIFEST = "manifest"
DUPLICATES = "reports/duplicate_entries"
ACCOUNTS_PER_LIST = "reports/accounts_per_list"
MALFORMED_LINES = "rejected/malformed_lines"


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Process the text files under `input_dir`, one list each, into the store at `output_dir`. Returns the accounts."""
    lines = read_numbered_lines(spark, input_dir).withColumnRenamed(
        "file_id", "list_id"
    )
    return process(TableStore(spark, output_dir), lines)


def process(store: TableStore, lines: DataFrame) -> DataFrame:
    """Run the job on `(list_id, line_no, line)` rows, replacing all outputs atomically."""
    with store.draft() as draft:
        parsed = parse_lines(
            exclude_lists_with_duplicates(
                lines, draft.replace(DUPLICATES, find_duplicate_lines(lines))
            )
        )
        malformed = parsed.filter(~F.col("well_formed")).select(
            "list_id", "line_no", "clean_line"
        )
        accounts = draft.replace_all(
            {ACCOUNTS: generate_account_names(parsed), MALFORMED_LINES: malformed}
        )[ACCOUNTS]
        draft.replace(
            MANIFEST,
            accounts.select(F.col("manifest_line").alias("value")),
            file_format="text",
        )
        draft.replace(
            ACCOUNTS_PER_LIST,
            accounts.groupBy("list_id").agg(F.count("*").alias("n_accounts")),
        )
    return accounts
