"""Named validation queries over the staff rosters in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from brackish.roster import accounts, lists
from brackish.sources.tables import read_table


def parse_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each roster entry into its name stems and email."""
    return lists.parse_lines(read_table(spark, data_dir, "roster_lines"))


def roster_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate entries that would cause their roster to be rejected."""
    return lists.find_duplicate_lines(read_table(spark, data_dir, "roster_lines"))


def roster_adjacent_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive duplicate lines in each roster."""
    return lists.find_adjacent_duplicates(read_table(spark, data_dir, "roster_lines"))


def account_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account names that would be assigned to more than one person."""
    lines = read_table(spark, data_dir, "roster_lines")
    accepted_lines = accounts.exclude_lists_with_duplicates(
        lines, lists.find_duplicate_lines(lines)
    )
    return accounts.find_name_collisions(
        accounts.generate_account_names(lists.parse_lines(accepted_lines))
    )
