"""Numbered versions of a fitted text model, one of which is in use.

A version gets its number once it is saved completely, and a version is put into use in one
step.  So a save that is cut short leaves the model in use as it was, and going back to an
older version is as easy as going forward.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tonality.ml import text_model as tm
from tonality.operators.resources import Resources
from tonality.sources.storage import Register


class ModelStore:
    """Model versions under ``folder``, counted from 1, each with its word-preparation resources."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.register = Register(spark, f"{folder}/register")

    def _state(self) -> dict:
        return json.loads(self.register.read() or '{"versions": [], "in_use": null}')

    def save(self, model: PipelineModel, resources: Resources) -> int:
        """Save a new version without using it yet; returns its number."""
        name = f"model-{uuid.uuid4().hex}"
        tm.save_model(self.spark, model, f"{self.folder}/{name}", resources)
        state = self._state()
        state["versions"].append(name)
        self.register.replace(json.dumps(state))
        return len(state["versions"])

    def use(self, version: int) -> None:
        """Put a saved version into use, a newer or an older one."""
        state = self._state()
        if not 1 <= version <= len(state["versions"]):
            raise ValueError(f"there is no model version {version} in {self.folder}")
        self.register.replace(json.dumps(state | {"in_use": version}))

    def version_in_use(self) -> int | None:
        """Number of the version in use; None before the first is put into use."""
        return self._state()["in_use"]

    def path(self, version: int) -> str:
        return f"{self.folder}/{self._state()['versions'][version - 1]}"

    def load(self, version: int) -> tuple[PipelineModel, Resources]:
        path = self.path(version)
        return tm.load_model(path), tm.load_resources_beside(self.spark, path)
