"""A directory of named Parquet tables with atomic multi-table commits.

Every write goes to a new folder, `<root>/<table>/<unique name>`, and becomes visible when a small JSON manifest that
lists the folders of each table is committed to `<root>/_manifests`. A job that fails midway therefore leaves the
previous tables readable, and a job can read a table while writing its replacement. Nothing is ever overwritten or
deleted; `unused_folders` lists what a retention job can remove. A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brackish.operators.sets import union_all
from brackish.parallel import run_in_parallel
from brackish.scratch import new_scratch_path
from brackish.session import session_settings
from brackish.sources.filesystem import SharedPath

KEEP_SETTING = "spark.brackish.keepTablesIn"

_FILE_NAME = "_metadata.file_name"


class MultiTableRows(NamedTuple):
    """Rows for multiple tables. Their `table_no` column indexes into `columns`, which maps tables to their columns."""

    rows: DataFrame
    columns: Mapping[str, Sequence[str]]


class StoredTables:
    """The tables and metadata in one manifest. Table names may have a layer prefix, as in 'source/readings'."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        manifest: dict,
        scans: Mapping[str, DataFrame],
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifest = manifest
        # Opening a table lists all its files, so reuse each DataFrame until the table changes.
        self._scans = dict(scans)

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def names(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._manifest["tables"])

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data folders, oldest first."""
        return [
            f"{self.root}/{posixpath.normpath(f'{name}/{folder}')}"
            for folder in self._entry(name)["folders"]
        ]

    def schema(self, name: str) -> StructType:
        """Return the schema a table was written with."""
        return StructType.fromJson(self._entry(name)["schema"])

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table. Later changes to the table don't affect the result."""
        if name not in self._scans:
            self._scans[name] = self.read_folders(name, self.folders(name))
        return self._scans[name]

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """Read a subset of a table's folders."""
        entry = self._entry(name)
        # Spark's partition discovery only works under a single base path.
        path_groups = (
            [[folder] for folder in folders] if entry.get("partition_by") else [folders]
        )
        scans = (
            self.spark.read.load(paths, entry["format"], self.schema(name))
            for paths in path_groups
        )
        retired_files = entry.get("retired_files")
        return union_all(
            (
                scan.filter(~F.col(_FILE_NAME).isin(retired_files))
                if retired_files
                else scan
            )
            for scan in scans
        )

    def partition_columns(self, name: str) -> list[str]:
        """Return a table's partition columns."""
        return self._entry(name).get("partition_by", [])

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value that a job stored with its tables, such as the ID of its last completed batch."""
        return self._manifest["notes"].get(key, default)

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise KeyError(f"No table {name!r} is stored under {self.root}.")
        return self._manifest["tables"][name]


class Draft(StoredTables):
    """Uncommitted changes to a store, visible only to the writer."""

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Replace a table's contents with `df` and return the stored table."""
        folder = self._write(name, df, partition_by, file_format)
        self.withdraw(name)
        self._enlist(
            name, df.schema, folder, format=file_format, partition_by=list(partition_by)
        )
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows as stored."""
        if name not in self:
            return self.replace(name, df)
        self._enlist(
            name,
            df.schema,
            self._write(
                name, df, self.partition_columns(name), self._entry(name)["format"]
            ),
        )
        return self.read_folders(name, self.folders(name)[-1:])

    def append_routed(self, routed: MultiTableRows) -> dict[str, DataFrame]:
        """Append to multiple tables in a single pass. The new folders share a parent folder under the first table."""
        first_table = next(iter(routed.columns))
        # Concurrent writers, one per table, let Spark skip sorting the rows first.
        with session_settings(
            routed.rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "8"}
        ):
            shared_folder = self._write(
                first_table, routed.rows, ["table_no"], "parquet"
            )
        for table_no, (name, columns) in enumerate(routed.columns.items()):
            folder = f"{first_table}/{shared_folder}/table_no={table_no}"
            SharedPath(self.spark, f"{self.root}/{folder}").make_folder()
            self._enlist(
                name,
                routed.rows.select(*columns).schema,
                posixpath.relpath(folder, name),
                format="parquet",
            )
        return {
            name: self.read_folders(name, self.folders(name)[-1:])
            for name in routed.columns
        }

    def replace_routed(self, routed: MultiTableRows) -> dict[str, DataFrame]:
        """Replace multiple tables in a single pass over the rows."""
        self.withdraw(*routed.columns)
        return self.append_routed(routed)

    def merge_latest(
        self, name: str, n_folders: int, df: DataFrame | None = None
    ) -> None:
        """Compact a table's latest `n_folders` folders into one containing `df`, which defaults to all their rows."""
        entry = self._entry(name)
        df = (
            self.read_folders(name, self.folders(name)[-n_folders:])
            if df is None
            else df
        )
        entry["folders"][-n_folders:] = [
            self._write(name, df, self.partition_columns(name), entry["format"])
        ]
        self._scans.pop(name, None)

    def rewrite_files(
        self, name: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the files that contain any of the keys, applying `transform`. The table must be unpartitioned."""
        df, file_name = self.read(name), F.col(_FILE_NAME)
        matched = df.select(*keys.columns, file_name).join(
            keys, keys.columns, "left_semi"
        )
        if files := [
            row.file_name for row in matched.select("file_name").distinct().collect()
        ]:
            self.append(
                name, transform(df.filter(file_name.isin(files))).select(df.columns)
            )
            self._entry(name).setdefault("retired_files", []).extend(files)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace multiple tables in parallel."""
        return dict(
            zip(
                tables,
                run_in_parallel(
                    self.spark,
                    [partial(self.replace, *table) for table in tables.items()],
                ),
            )
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to multiple tables in parallel."""
        return dict(
            zip(
                tables,
                run_in_parallel(
                    self.spark,
                    [partial(self.append, *table) for table in tables.items()],
                ),
            )
        )

    def withdraw(self, *names: str) -> None:
        """Drop tables from the manifest without deleting their files."""
        for name in names:
            self._manifest["tables"].pop(name, None)
            self._scans.pop(name, None)

    def set_note(self, key: str, value: Any) -> None:
        """Set a small JSON metadata value to commit with the tables."""
        self._manifest["notes"][key] = value

    def _enlist(
        self, name: str, schema: StructType, folder: str, **layout: Any
    ) -> None:
        self._manifest["tables"].setdefault(
            name, {"schema": schema.jsonValue(), "folders": [], **layout}
        )
        stored_schema = self.schema(name).simpleString()
        incoming_schema = schema.simpleString()
        if stored_schema != incoming_schema:
            raise ValueError(
                f"Cannot append {incoming_schema} to {name!r}, which holds {stored_schema}."
            )
        self._entry(name)["folders"].append(folder)
        self._scans.pop(name, None)

    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str], file_format: str
    ) -> str:
        folder = f"v-{uuid.uuid4().hex[:12]}"
        df.write.save(
            f"{self.root}/{name}/{folder}",
            file_format,
            partitionBy=list(partition_by) or None,
        )
        return folder


class TableStore(StoredTables):
    """The committed tables in a directory, as of when it was opened or of the last commit through this instance."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._manifests = SharedPath(spark, root) / "_manifests"
        manifest_files = [
            name for name in self._manifests.child_names() if name.endswith(".json")
        ]
        self._version = max(
            (int(name.removesuffix(".json")) for name in manifest_files), default=0
        )
        empty_manifest = {"tables": {}, "notes": {}}
        super().__init__(
            spark,
            root,
            (
                json.loads(self._file(self._version).read_text())
                if manifest_files
                else empty_manifest
            ),
            {},
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> TableStore:
        """Create an empty store. It only outlives the application if `KEEP_SETTING` specifies a directory for it."""
        persistent_dir = spark.conf.get(KEEP_SETTING, None)
        return cls(
            spark,
            (
                f"{persistent_dir}/store-{uuid.uuid4().hex[:12]}"
                if persistent_dir
                else new_scratch_path(spark, "store")
            ),
        )

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Open a transaction and commit its changes atomically if the block exits without an error."""
        draft = Draft(self.spark, self.root, copy.deepcopy(self._manifest), self._scans)
        yield draft
        self._file(self._version + 1).publish_text(json.dumps(draft._manifest))
        self._version += 1
        self._manifest, self._scans = draft._manifest, draft._scans

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a single table, commit, and return the stored table."""
        with self.draft() as draft:
            return draft.replace(name, df)

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded or uncommitted versions of the stored tables."""
        referenced = {folder for name in self.names() for folder in self.folders(name)}
        written = {
            f"{self.root}/{name}/{folder}"
            for name in self.names()
            for folder in SharedPath(self.spark, f"{self.root}/{name}").child_names()
            if folder.startswith("v-")
        }
        return sorted(written - referenced - set(map(posixpath.dirname, referenced)))

    def _file(self, version: int) -> SharedPath:
        return self._manifests / f"{version:010d}.json"
