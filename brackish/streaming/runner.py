"""Write a stream to a table store with exactly-once semantics.

Spark's checkpoint tracks the files in each micro-batch and replays the last batch after a restart. The store commits
the batch ID atomically with the tables, so a replayed batch is detected and leaves the tables unchanged.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brackish.operators.sizes import input_bytes
from brackish.session import session_settings
from brackish.sources.store import Draft, TableStore

# Target minimum and maximum input size per state partition.
_LEAST_BYTES_PER_PARTITION = 2**21
_MOST_BYTES_PER_PARTITION = 2**30
COMPACTION_INTERVAL = 32


def estimate_state_partitions(history: DataFrame) -> int:
    """Estimate the number of state partitions a stream needs to process the given table.

    Every partition writes to the checkpoint in every micro-batch, and Spark never adjusts the partition count.
    """
    size_bytes = input_bytes(history)
    n_cores = history.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(n_cores, math.ceil(size_bytes / _LEAST_BYTES_PER_PARTITION)),
        size_bytes // _MOST_BYTES_PER_PARTITION,
    )


def append_batch(
    draft: Draft,
    tables: Mapping[str, DataFrame],
    merge_every: int = COMPACTION_INTERVAL,
) -> None:
    """Append a micro-batch to stored tables, compacting periodically to avoid accumulating one folder per batch."""
    compact_batches(draft, draft.append_all(tables), merge_every)


def compact_batches(
    draft: Draft, table_names: Iterable[str], merge_every: int = COMPACTION_INTERVAL
) -> None:
    """Increment each table's batch count and compact its latest folders when due.

    Compaction is tiered: every `merge_every` batches are merged into one folder, as are every `merge_every` of those
    folders, and so on. Folder count and write amplification therefore grow only logarithmically with the batch count.
    """
    for name in table_names:
        n_batches = draft.note(f"batches/{name}", 0) + 1
        draft.set_note(f"batches/{name}", n_batches)
        while n_batches % merge_every == 0:
            draft.merge_latest(name, merge_every)
            n_batches //= merge_every


@dataclass(frozen=True)
class StreamJob:
    """A change stream and the function that writes each micro-batch to a store. `name` must be unique per store."""

    name: str
    changes: DataFrame
    write: Callable[[Draft, DataFrame], object]
    output_mode: str = "append"

    def start(
        self,
        store: TableStore,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. It stops once caught up, unless given a `trigger_interval` such as '1 minute'.

        `state_partitions` is fixed on the first start and defaults to the session's shuffle partition count.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with session_settings(self.changes.sparkSession, settings):
            return (
                self.changes.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{store.root}/_checkpoints/{self.name}")
                .foreachBatch(
                    lambda batch, batch_id: self._write_once(store, batch, batch_id)
                )
                .trigger(**trigger)
                .start()
            )

    def catch_up(
        self, store: TableStore, state_partitions: int | None = None
    ) -> TableStore:
        """Process all available files, then stop."""
        self.start(store, state_partitions=state_partitions).awaitTermination()
        return store

    def _write_once(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        last_batch_key = f"last_batch/{self.name}"
        if batch_id <= store.note(last_batch_key, -1):
            # This batch is already committed, but Spark only updates its state store if the rows are consumed.
            batch.write.format("noop").mode("append").save()
            return
        with store.draft() as draft:
            self.write(draft, batch)
            draft.set_note(last_batch_key, batch_id)
