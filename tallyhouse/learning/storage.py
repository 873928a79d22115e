"""Persist MLlib models in a warehouse. A new model becomes active only after it is fully saved."""

from typing import Any
from uuid import uuid4

from pyspark.ml import Model

from tallyhouse.sources.warehouse import NotStoredError, Warehouse


def save_model(
    warehouse: Warehouse, name: str, model: Model | None, **metadata: Any
) -> None:
    """Save a model with JSON-serialisable `metadata`. `model` is None if nothing could be fit."""
    model_dir = None
    if model is not None:
        model_dir = f"models/{name}/{uuid4().hex}"
        model.save(warehouse.folder / model_dir)
    with warehouse.transaction() as tx:
        tx.notes[f"{name}/model"] = {"folder": model_dir, "facts": metadata}


def load_model(
    warehouse: Warehouse, name: str, model_class: type[Model]
) -> tuple[Model | None, dict[str, Any]]:
    """Load the latest model and metadata saved under `name`."""
    entry = warehouse.snapshot().notes.get(f"{name}/model")
    if entry is None:
        raise NotStoredError(f"{name} has not been trained in {warehouse.path}")
    return (
        model_class.load(warehouse.folder / entry["folder"])
        if entry["folder"]
        else None
    ), entry["facts"]
