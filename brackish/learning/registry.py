"""Model registry that persists trained models in a table store, alongside their evaluation reports."""

import uuid
from typing import TypeVar

from pyspark.ml import Model

from brackish.sources.store import Draft, StoredTables

Loaded = TypeVar("Loaded", bound=Model)


def save_model(draft: Draft, name: str, model: Model | None) -> None:
    """Save `model` as the current version of `name`. Passing None records that there was no training data."""
    model_path = None
    if model is not None:
        model_path = f"models/{name}/v-{uuid.uuid4().hex[:12]}"
        model.save(f"{draft.root}/{model_path}")
    draft.set_note(f"model/{name}", model_path)


def load_model(
    store: StoredTables, name: str, model_class: type[Loaded]
) -> Loaded | None:
    """Load the current version of the named model, or return None if it had no training data."""
    model_path = store.note(f"model/{name}", default="")
    if model_path == "":
        raise ValueError(
            f"No model {name!r} is stored under {store.root}; train one first."
        )
    return model_class.load(f"{store.root}/{model_path}") if model_path else None
