"""Lookup tables for the four word lists used by the text jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.functions.emoji import EmojiSet
from brackish.operators.sizes import input_bytes
from brackish.sources.tables import read_table, table_path

# Roughly two million distinct words when stored as Parquet.
MAX_BROADCAST_BYTES = 2**24


@dataclass(frozen=True)
class WordLists:
    """Word lists loaded lazily from a directory. All tokens are lowercase.

    Lists of up to `MAX_BROADCAST_BYTES` are broadcast in joins to avoid shuffling the post tokens.
    """

    spark: SparkSession
    folder: str

    def paths(self) -> list[str]:
        """Return the paths of the four word lists."""
        table_names = ("sentiment_lexicon", "word_tags", "stop_words", "emoji_names")
        return [table_path(self.folder, name) for name in table_names]

    @cached_property
    def lexicon(self) -> DataFrame:
        """Sentiment lexicon `(token, kind, valence)`. `kind` is 'valence', 'booster', 'dampener' or 'negation'."""
        return self._lookup_table("sentiment_lexicon")

    @cached_property
    def tags(self) -> DataFrame:
        """Each word's most common part-of-speech tag, as `(token, tag)`."""
        return self._lookup_table("word_tags")

    @cached_property
    def stop_words(self) -> DataFrame:
        """Stop words to exclude from term counts, as `(token)`."""
        return self._lookup_table("stop_words")

    @cached_property
    def emoji(self) -> EmojiSet:
        """Known emoji and their text descriptions."""
        return EmojiSet.from_table(read_table(self.spark, self.folder, "emoji_names"))

    def _lookup_table(self, name: str) -> DataFrame:
        table = read_table(self.spark, self.folder, name)
        return (
            F.broadcast(table) if input_bytes(table) <= MAX_BROADCAST_BYTES else table
        )
