"""Intermediate tables of multi-step operators, kept in the session's shared checkpoint folder."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.sinks import checkpoint_root


#: Bytes of a row group of staged tables.
ROW_GROUP = 32 << 20


class Staging:
    """Parquet tables of one operator run, under a folder of its own.

    A table that was put here no longer depends on the executors that computed it. ``drop`` frees a
    table that no later step reads; it only ever removes folders this object wrote itself.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/tillroll/{name}-{uuid.uuid4().hex}"
        self._written: dict[str, str] = {}

    def put(self, df: DataFrame, name: str) -> DataFrame:
        if name in self._written:
            raise ValueError(f"{name} is staged already")
        path = f"{self.root}/{name}"
        # A writer holds a whole row group in memory; with long texts the usual size is a large part of an executor.
        df.write.option("compression", "zstd").option("parquet.block.size", str(ROW_GROUP)).parquet(path)
        self._written[name] = path
        # Executors keep the shuffle files of a finished step until the driver collects its garbage.
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
