"""Storage for trained models and their evaluation reports."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playshelf.sources.stored import StoredTable

log = logging.getLogger(__name__)


class SavedModel:
    """A model's parameters and report, published atomically so that they always match."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._table = StoredTable(spark, f"{root}/learned/{name}")

    def publish(self, parameters: Mapping, report: DataFrame) -> None:
        """Replace the model. `parameters` must be JSON-serializable and `report` must be small."""
        saved_report = self._table.replace(report, {"parameters": parameters})
        if log.isEnabledFor(logging.INFO):
            for row in saved_report.collect():
                log.info("%s: %s", self._table.path, row.asDict())

    def parameters(self) -> dict:
        return self._table.properties()["parameters"]

    def report(self) -> DataFrame:
        return self._table.read()

    def new_folder(self) -> str:
        """Return a unique path for large model artifacts, which the parameters then reference."""
        return f"{self._table.path}/model-{uuid.uuid4().hex}"
