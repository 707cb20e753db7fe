"""Resumable jobs made of named, checkpointed steps."""

from collections.abc import Callable, Mapping
from functools import partial

from brackish.parallel import run_in_parallel
from brackish.sources.store import Draft, TableStore

Step = Callable[[Draft], object]


def parallel_step(*steps: Step) -> Step:
    """Combine steps into one that runs them concurrently. They must not read each other's tables."""
    return lambda draft: run_in_parallel(
        draft.spark, [partial(step, draft) for step in steps]
    )


def run_steps(
    store: TableStore,
    job: str,
    steps: Mapping[str, Step],
    input_version: str | None = None,
) -> list[str]:
    """Run the steps in order and return the names of those that ran.

    A step's tables are committed atomically with its checkpoint. If the previous run had the same `input_version`,
    its completed steps are skipped. Without an `input_version`, every step runs and replaces its tables.
    """
    checkpoint = store.note(job, {})
    can_resume = (
        input_version is not None and checkpoint.get("input_version") == input_version
    )
    completed = list(checkpoint["done"]) if can_resume else []
    pending = [name for name in steps if name not in completed]
    for name in pending:
        with store.draft() as draft:
            steps[name](draft)
            completed = [*completed, name]
            draft.set_note(job, {"input_version": input_version, "done": completed})
    return pending
