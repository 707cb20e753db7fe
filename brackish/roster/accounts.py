"""Generate account names from staff rosters. Does not create passwords or accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.operators.joins import anti_join

SUFFIX_DIGITS = 2


def generate_account_names(
    parsed_lines: DataFrame, suffix_digits: int = SUFFIX_DIGITS
) -> DataFrame:
    """Generate an account name for each well-formed line.

    The name is the two name stems followed by the first hex digits of a hash of the stems and the email.
    """
    digest = F.sha2(F.concat("first_stem", "last_stem", "email"), 256)
    account_name = F.concat(
        "first_stem", "last_stem", F.substring(digest, 1, suffix_digits)
    )
    return (
        parsed_lines.filter("well_formed")
        .select("list_id", "line_no", account_name.alias("account_name"), "email")
        .withColumn(
            "manifest_line",
            F.concat(F.lit("username: "), "account_name", F.lit(" email: "), "email"),
        )
    )


def find_name_collisions(accounts: DataFrame) -> DataFrame:
    """Find account names that map to more than one email. A longer suffix makes collisions less likely."""
    return (
        accounts.groupBy("account_name")
        .agg(
            F.count_distinct("email").alias("n_emails"),
            F.count("*").alias("n_lines"),
            F.count_distinct("list_id").alias("n_lists"),
            F.min("email").alias("first_email"),
        )
        .filter(F.col("n_emails") > 1)
    )


def exclude_lists_with_duplicates(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop all lines of any roster that contains a duplicate entry."""
    return anti_join(lines, duplicates, "list_id")
