"""Versioned store of fitted models: a pipeline with the settings that scoring needs beside it.

A version is ``<name>/v=<n>`` with the pipeline under ``model`` and one row of
settings (a threshold, the levels of a category, the training time) under
``settings``. Settings are written last, so a version that died half-way is
never loaded.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from ledgerline.sources.store import TableStore


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.tables = spark, TableStore(spark, root)

    def versions(self, name: str) -> list[int]:
        """Complete versions, oldest first."""
        return [v for v in self._taken(name) if self.tables._complete(f"{self._path(name, v)}/settings")]

    def _taken(self, name: str) -> list[int]:
        entries = self.tables._list(self.tables.table_dir(name))
        return sorted(int(e[2:]) for e in entries if e.startswith("v=") and e[2:].isdigit())

    def _path(self, name: str, version: int) -> str:
        return f"{self.tables.table_dir(name)}/v={version}"

    def save(self, name: str, model: PipelineModel, settings: dict) -> int:
        """Save the next version of ``name``; ``settings`` must fit JSON. Returns its number."""
        version = max(self._taken(name), default=0) + 1
        model.save(f"{self._path(name, version)}/model")
        saved = dt.datetime.now(dt.timezone.utc).isoformat()
        row = [(json.dumps(settings | {"saved_at": saved}),)]
        self.spark.createDataFrame(row, "settings string").coalesce(1).write.parquet(f"{self._path(name, version)}/settings")
        return version

    def load(self, name: str, version: int | None = None) -> tuple[PipelineModel, dict] | None:
        """The pipeline and settings of a version, the latest by default; None when there is none."""
        known = self.versions(name)
        if not known or version is not None and version not in known:
            return None
        path = self._path(name, version or known[-1])
        settings = json.loads(self.spark.read.parquet(f"{path}/settings").first()[0])
        return PipelineModel.load(f"{path}/model"), settings
