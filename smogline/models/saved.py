"""Persistence of fitted models for later scoring."""

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from smogline.storage import SharedPath


class SavedModel:
    """Mixin that persists a small model dataclass as JSON. `save` adds a version and `load` reads the latest."""

    def save(self, spark: SparkSession, path: str) -> None:
        folder = SharedPath(spark, path)
        folder.add_text(
            f"{len(folder.names()):06d}.json", json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        folder = SharedPath(spark, path)
        versions = folder.names()
        if not versions:
            raise FileNotFoundError(f"no model has been saved in {path}")
        return cls(**json.loads((folder / versions[-1]).read_text()))
