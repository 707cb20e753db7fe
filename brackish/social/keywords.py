"""Filter posts by topic using substring matches on raw text. Matching is case-sensitive and ignores word boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import all_of, any_of
from brackish.operators.profile import profile_table

# A post matches a topic if it contains at least one keyword from each group.
Topic = Sequence[Sequence[str]]

MICROPLASTICS_IN_WATER: Topic = (
    ("microplastic", "micro-plastic", "Microplastic", "Micro-plastic"),
    ("ocean", "lake", "water", "Ocean", "Lake", "Water"),
)


def on_topic(text: Column, topic: Topic = MICROPLASTICS_IN_WATER) -> Column:
    """Return whether `text` contains at least one keyword from each of the topic's groups."""
    return all_of(
        any_of(text.contains(keyword) for keyword in group) for group in topic
    )


def filter_by_keywords(
    comments: DataFrame, topic: Topic = MICROPLASTICS_IN_WATER, text_col: str = "body"
) -> DataFrame:
    """Return the rows whose `text_col` matches the topic. Null text never matches."""
    return comments.filter(on_topic(F.col(text_col), topic))


def count_matches(
    comments: DataFrame,
    topic: Topic = MICROPLASTICS_IN_WATER,
    columns: Sequence[str] = ("body", "community"),
) -> DataFrame:
    """Count the non-null values in each of `columns` across the matching comments."""
    return profile_table(filter_by_keywords(comments, topic).select(*columns)).select(
        "column_name", "non_null"
    )
