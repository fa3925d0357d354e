"""A folder of published model versions, for swapping models under a running stream.

``publish`` writes a model's two tables into a new version folder and then
appends the version id to ``published`` (append-only, nothing is replaced);
``latest`` reads the newest id.  A stream's ``foreachBatch`` asks for the
latest version at the start of every micro-batch, so a refreshed model takes
over at the next batch without stopping the stream, and every output row
records the version that scored it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sentiframe.operators import model as nb


class ModelRegistry:
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._loaded: dict[str, nb.NaiveBayesModel] = {}

    def publish(self, spark: SparkSession, model: nb.NaiveBayesModel) -> str:
        version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        nb.save(model, f"{self.path}/versions/{version}")
        spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(
            f"{self.path}/published"
        )
        return version

    def latest_version(self, spark: SparkSession) -> str:
        return spark.read.parquet(f"{self.path}/published").agg(F.max("version")).first()[0]

    def latest(self, spark: SparkSession) -> tuple[str, nb.NaiveBayesModel]:
        version = self.latest_version(spark)
        if version not in self._loaded:
            self._loaded[version] = nb.load(spark, f"{self.path}/versions/{version}")
        return version, self._loaded[version]
