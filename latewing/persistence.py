"""Save recipes and fitted models as JSON, with their lookup tables as Parquet beside it.

The same JSON form, ``{"kind": <class name>, <field>: <value>, ...}``, is how users write recipes.
Nothing is pickled.
"""

from __future__ import annotations

import dataclasses
import importlib
import json
from collections.abc import Callable
from typing import Any

from pyspark.ml.param import Params
from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from latewing.sources import storage
from latewing.sources.staging import StagedTable

_MANIFEST = "manifest.json"
_TYPE_REGISTRY: dict[str, type] = {}

# Two kinds besides class names: something saved beside the manifest, and a dict with a key "kind".
_PART, _PAIRS = "part", "pairs"


class Storable:
    """Base of the dataclasses that can be saved. A field with ``compare=False`` is left out."""

    def __init_subclass__(cls, **kwargs):
        super().__init_subclass__(**kwargs)
        _TYPE_REGISTRY[cls.__name__] = cls


@dataclasses.dataclass(frozen=True)
class StoredModel:
    """An MLlib model that stays on shared storage, and takes memory only while it is in use."""

    path: str
    model_class: type

    @classmethod
    def of(cls, spark: SparkSession, model: MLWritable) -> StoredModel:
        """Write a model to scratch storage, where it lasts until the application ends."""
        path = storage.join(storage.create_scratch_folder(spark), "model")
        model.save(path)
        return cls(path, type(model))

    def load(self) -> Any:
        return self.model_class.load(self.path)


def to_document(value: Any, save_part: Callable[[Any], dict] | None = None) -> Any:
    """The JSON form of a value. Tables and MLlib objects go to ``save_part``, or are outlined."""
    if isinstance(value, Storable):
        names = [field.name for field in dataclasses.fields(value) if field.compare]
        fields = {name: to_document(getattr(value, name), save_part) for name in names}
        return {"kind": type(value).__name__, **fields}
    if isinstance(value, StagedTable | StoredModel | MLWritable):
        return (
            {"kind": _PART, **save_part(value)} if save_part else _describe_part(value)
        )
    if isinstance(value, dict) and "kind" in value:
        return {"kind": _PAIRS, "items": to_document(list(value.items()), save_part)}
    if isinstance(value, dict):
        return {key: to_document(item, save_part) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [to_document(item, save_part) for item in value]
    return value


def _describe_part(part: StagedTable | StoredModel | MLWritable) -> dict:
    """Enough to tell two differently configured MLlib stages apart."""
    params = part.extractParamMap() if isinstance(part, Params) else {}
    chosen = sorted(
        (param.name, str(params[param])) for param in params if part.isSet(param)
    )
    return {"kind": type(part).__name__, **dict(chosen)}


def from_document(document: Any, load_part: Callable[[dict], Any] | None = None) -> Any:
    """Rebuild a value from its JSON form; lists become tuples."""
    if isinstance(document, list):
        return tuple(from_document(item, load_part) for item in document)
    if not isinstance(document, dict):
        return document
    if load_part and document.get("kind") == _PART:
        return load_part(document)
    fields = {key: from_document(item, load_part) for key, item in document.items()}
    if (kind := fields.pop("kind", None)) is None:
        return fields
    if kind == _PAIRS:
        return dict(fields["items"])
    if kind not in _TYPE_REGISTRY:
        raise ValueError(
            f"Unknown kind {kind!r}; known kinds are {', '.join(sorted(_TYPE_REGISTRY))}."
        )
    return _TYPE_REGISTRY[kind](**fields)


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Whether a save to this folder has finished."""
    return storage.exists(spark, storage.join(folder, _MANIFEST))


def save(spark: SparkSession, value: Storable, folder: str) -> None:
    """Save to a folder. The manifest comes last, so a save that was stopped can be repeated."""
    if is_saved(spark, folder):
        raise FileExistsError(folder)

    def save_part(part: StagedTable | StoredModel | MLWritable) -> dict:
        name = storage.generate_unique_name("part")
        if isinstance(part, StagedTable):
            part.rows.write.parquet(storage.join(folder, name))
            schema = part.rows.schema.jsonValue()
            return {
                "path": name,
                "schema": schema,
                "n_rows": part.n_rows,
                "n_bytes": part.n_bytes,
            }
        if isinstance(part, StoredModel):
            storage.copy(spark, part.path, storage.join(folder, name))
            kind = part.model_class
            return {
                "path": name,
                "module": kind.__module__,
                "class": kind.__name__,
                "stored": True,
            }
        part.save(storage.join(folder, name))
        return {
            "path": name,
            "module": type(part).__module__,
            "class": type(part).__name__,
        }

    manifest = json.dumps(to_document(value, save_part), indent=1)
    storage.write_text(spark, storage.join(folder, _MANIFEST), manifest)


def replace(spark: SparkSession, value: Storable, folder: str) -> None:
    """Save to a folder in place of whatever was saved there before."""
    with storage.replacing(spark, folder) as draft:
        save(spark, value, draft)


def load(spark: SparkSession, folder: str) -> Any:
    """Load what ``save`` wrote. Lookup tables and stored models are read only when needed."""

    def load_part(entry: dict) -> Any:
        path = storage.join(folder, entry["path"])
        if "schema" in entry:
            rows = spark.read.schema(StructType.fromJson(entry["schema"])).parquet(path)
            return StagedTable(rows, entry["n_rows"], entry["n_bytes"])
        kind = getattr(importlib.import_module(entry["module"]), entry["class"])
        return StoredModel(path, kind) if entry.get("stored") else kind.load(path)

    manifest = storage.read_text(spark, storage.join(folder, _MANIFEST))
    return from_document(json.loads(manifest), load_part)
