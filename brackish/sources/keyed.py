"""Merge-on-read upserts whose cost scales with the size of the changes rather than the size of the table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions.nulls import all_of
from brackish.operators.sets import union_all
from brackish.operators.sizes import input_bytes
from brackish.sources.store import Draft, StoredTables


@dataclass(frozen=True)
class KeyedTable:
    """A stored table in which newer rows replace all older rows with the same key.

    Each upsert appends a delta directory. Reads compare versions only for keys in the deltas; the base directory is
    just filtered, which avoids a shuffle as long as the changed keys can be broadcast. If `version` is set, that column
    determines the latest row, regardless of write order.
    """

    name: str
    key: Sequence[str]
    version: str | None = None
    max_folders: int = 16

    def read(self, store: StoredTables, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in `keys`."""
        return self._current(self._scans(store), keys)

    def upsert(self, draft: Draft, changes: DataFrame) -> None:
        """Upsert `changes` by key, creating the table if it doesn't exist.

        Once `max_folders` is reached, directories are compacted from newest to oldest, stopping before one that is
        larger than all newer ones combined. A large directory is therefore not rewritten until the deltas match its size.
        """
        draft.append(self.name, changes)
        if len(draft.folders(self.name)) >= max(self.max_folders, 2):
            scans = self._scans(draft)
            sizes, n_merged = list(map(input_bytes, scans)), 2
            while n_merged < len(sizes) and sizes[-n_merged - 1] <= sum(
                sizes[-n_merged:]
            ):
                n_merged += 1
            draft.merge_latest(self.name, n_merged, self._current(scans[-n_merged:]))

    def compact(self, draft: Draft) -> None:
        """Compact the table into a single directory of current rows that any Parquet reader can use directly."""
        if len(draft.folders(self.name)) > 1:
            draft.replace(self.name, self.read(draft))

    def _scans(self, store: StoredTables) -> list[DataFrame]:
        return [
            store.read_folders(self.name, [folder])
            for folder in store.folders(self.name)
        ]

    def _current(
        self, scans: Sequence[DataFrame], keys: DataFrame | None = None
    ) -> DataFrame:
        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys is None else self._filter(df, keys, "left_semi")

        if len(scans) == 1:
            return filter_by_keys(scans[0])
        base, *deltas = (
            scan.withColumn("_upsert", F.lit(i)) for i, scan in enumerate(scans)
        )
        candidates = changes = union_all(deltas)
        if self.version:
            candidates = changes.union(self._filter(base, changes, "left_semi"))
        sort_cols = [self.version, "_upsert"] if self.version else ["_upsert"]
        recency_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(*map(F.desc, sort_cols))
        )
        latest = (
            filter_by_keys(candidates)
            .withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
        return (
            self._filter(filter_by_keys(base), changes, "left_anti")
            .union(latest)
            .drop("_upsert")
        )

    def _filter(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Apply a null-safe semi or anti join on the key columns."""
        join_keys = keys.select(
            *(F.col(name).alias(f"_other_{name}") for name in self.key)
        )
        return df.join(
            join_keys,
            all_of(F.equal_null(name, f"_other_{name}") for name in self.key),
            how,
        )
