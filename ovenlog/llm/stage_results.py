"""Checkpoints of pipeline stage outputs, so that an interrupted run can resume.

Each stage writes its rows to a new Parquet directory, then commits a ``NAME.json`` manifest that points to
it. Output from an attempt without a manifest is never read. Nothing is deleted or overwritten.
"""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ovenlog.sources.storage import Storage


@dataclass(frozen=True)
class StageResults:
    """Stage outputs for the ``corpus`` directory, stored in a ``folder`` shared by all executors.

    Concurrent runs are not supported.
    """

    spark: SparkSession
    folder: str
    corpus: str

    def has(self, stage: str) -> bool:
        """Return True if the stage has completed. Raises if its output came from a different corpus directory."""
        return Storage(self.spark).exists(self._note_path(stage)) and bool(
            self._note(stage)
        )

    def write(self, stage: str, df: DataFrame) -> None:
        """Write ``df``, even if empty, as the stage's output. Raises if the stage has already completed."""
        if self.has(stage):
            raise FileExistsError(self._note_path(stage))
        table = f"{stage}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{table}", compression="zstd")
        manifest = {
            "corpus": self._corpus_path(),
            "table": table,
            "schema": df.schema.jsonValue(),
        }
        Storage(self.spark).create_text(self._note_path(stage), json.dumps(manifest))

    def read(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        manifest = self._note(stage)
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            f"{self.folder}/{manifest['table']}"
        )

    def _note(self, stage: str) -> dict[str, Any]:
        manifest = json.loads(Storage(self.spark).read_text(self._note_path(stage)))
        if manifest["corpus"] != self._corpus_path():
            raise ValueError(
                f"{self.folder} holds results of {manifest['corpus']}, not of {self.corpus}."
            )
        return manifest

    def _note_path(self, stage: str) -> str:
        return f"{self.folder}/{stage}.json"

    def _corpus_path(self) -> str:
        return Storage(self.spark).qualified(self.corpus)
